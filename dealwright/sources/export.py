"""The daily CRM export: one Parquet file or directory per table, plus the export date."""

import json
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealwright.functions.sql import literal
from dealwright.sources import files
from dealwright.sources.schemas import COLUMNS, CRM_TABLES, get_schema_ddl
from dealwright.sources.scratch import create_local_df
from dealwright.sources.tables import Table


class ExportDayError(ValueError):
    """Raised when the export date is missing or invalid."""


@dataclass(frozen=True)
class Export:
    """A directory of exported tables, each named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path_of(self, table: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw exported table using its declared schema."""
        return (
            self.spark.read.schema(get_schema_ddl(name))
            .parquet(self.path_of(name))
            .selectExpr(*COLUMNS[name])
        )

    def optional_table(self, name: str) -> DataFrame:
        """Read an exported table, or return an empty DataFrame with its schema if it is missing."""
        if files.exists(self.spark, self.path_of(name)):
            return self.table(name)
        return create_local_df(self.spark, [], get_schema_ddl(name))

    def size(self) -> int:
        """Return the total size of the exported CRM tables in bytes."""
        return sum(
            files.get_size_bytes(self.spark, self.path_of(name)) for name in CRM_TABLES
        )

    def digest(self) -> str:
        """Hash the file listing of the CRM tables and export metadata for change detection."""
        table_paths = [self.path_of(name) for name in (*CRM_TABLES, "export_info")]
        return files.hash_file_listing(
            self.spark, [*table_paths, f"{self.folder}/export_info.json"]
        )

    @cached_property
    def day(self) -> date:
        """The last day covered in full: `data_through` of export_info.parquet, or else of export_info.json."""
        if files.exists(self.spark, self.path_of("export_info")):
            rows = self.table("export_info").take(2)
            if len(rows) != 1 or rows[0].data_through is None:
                raise ExportDayError(
                    f"{self.path_of('export_info')} must hold exactly one data_through"
                )
            return rows[0].data_through
        path = f"{self.folder}/export_info.json"
        if not files.exists(self.spark, path):
            raise ExportDayError(
                f"{self.folder} has neither export_info.parquet nor export_info.json"
            )
        try:
            return date.fromisoformat(
                json.loads(files.read_text(self.spark, path))["data_through"]
            )
        except (ValueError, KeyError, TypeError) as error:
            raise ExportDayError(
                f"{path} must be a JSON object with an ISO date as data_through"
            ) from error


class LoadedExport(Export):
    """A copy of an export that stores each table, with exactly its declared columns, in a `table=<name>` directory.

    Spark treats these directories as partitions of their parent, so it replaces one only after its write completes.
    """

    def path_of(self, table: str) -> str:
        """Return the path of the table's partition directory."""
        return f"{self.folder}/table={table}"

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite a table with `rows`."""
        Table(
            self.spark, self.folder, literal(table), partition_column="table"
        ).replace(rows, [table])
