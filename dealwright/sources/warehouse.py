"""Directory layout of the daily run's output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.dates import month_start
from dealwright.sources.export import LoadedExport
from dealwright.sources.scratch import new_scratch_path
from dealwright.sources.tables import UNPARTITIONED, Table

PARTITIONING = {
    "clean_activities": month_start("activity_date"),
    "deal_daily_snapshots": month_start("snapshot_date"),
    "lead_daily_snapshots": month_start("snapshot_date"),
    "model_metrics": "model",
}


class MissingTableError(LookupError):
    """Raised when a required table has not been written yet."""


@dataclass(frozen=True)
class Warehouse:
    """A directory with the loaded export in `raw/`, derived tables in `tables/` and JSON files in `documents/`."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse scoped to the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def raw(self) -> LoadedExport:
        """The loaded copy of the export, with the same read interface as the source export."""
        return LoadedExport(self.spark, f"{self.folder}/raw")

    def table(self, name: str) -> Table:
        """Return a handle to the named derived table, which may not exist yet."""
        return Table(
            self.spark,
            f"{self.folder}/tables/{name}",
            PARTITIONING.get(name, UNPARTITIONED),
        )

    def ledger(self, name: str) -> Table:
        """Return the ledger table in which merges record the lineage of a derived table's rows."""
        return Table(self.spark, f"{self.folder}/ledgers/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a derived table, raising `MissingTableError` if it does not exist."""
        table = self.table(name)
        if not table.exists():
            raise MissingTableError(
                f"{table.path} is missing; run the step that writes it first"
            )
        return table.read()

    def document_path(self, name: str) -> str:
        """Return the path of the named JSON document."""
        return f"{self.folder}/documents/{name}.json"
