"""Output tables: plain Parquet directories that are overwritten in full or by partition.

Writes use dynamic partition overwrite. Spark stages the new files and commits them only when the
job succeeds, so a failed job leaves the existing data intact. A table without a natural
partition key has the single partition `part=all`.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.sources import files

UNPARTITIONED = "'all'"


@dataclass(frozen=True)
class Table:
    """A partitioned Parquet table. `partition_by` is a SQL expression that must be non-null and low-cardinality."""

    spark: SparkSession
    path: str
    partition_by: str = UNPARTITIONED
    partition_column: str = "part"

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return any(self._folders())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        df = self.spark.read.parquet(self.path)
        if partitions is not None:
            df = df.filter(
                F.col(self.partition_column).cast("string").isin(list(partitions))
            )
        return df.drop(self.partition_column)

    def read_from(self, start_date: date) -> DataFrame:
        """Read the partitions on or after `start_date` from a date-partitioned table."""
        partition_filter = (
            F.col(self.partition_column).cast("string") >= start_date.isoformat()
        )
        return (
            self.spark.read.parquet(self.path)
            .filter(partition_filter)
            .drop(self.partition_column)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`."""
        return [
            row[0]
            for row in rows.selectExpr(f"string({self.partition_by})")
            .distinct()
            .collect()
        ]

    def belongs_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in any of the given partitions."""
        return F.expr(f"string({self.partition_by})").isin(list(partitions))

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the table, or only the given partitions, with `rows`. All rows must belong to those partitions."""
        previous_files = {
            folder: files.find_data_file(self.spark, folder)
            for folder in self._folders(partitions)
        }
        (
            rows.selectExpr("*", f"{self.partition_by} AS {self.partition_column}")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=self.partition_column)
        )
        # Dynamic overwrite skips partitions that receive no rows, and writes no schema if the input is empty.
        folders_to_truncate = [
            folder
            for folder, file in previous_files.items()
            if file and files.exists(self.spark, file)
        ]
        if not any(self._folders(partitions or None)):
            folders_to_truncate = [
                self._folder_of(
                    quote(min(partitions), safe="") if partitions else "all"
                )
            ]
        for folder in folders_to_truncate:
            rows.limit(0).write.parquet(folder, mode="overwrite")

    def put_partition(self, rows: DataFrame, partition_id: int) -> None:
        """Overwrite a single numbered partition with `rows`, without listing or reading the others."""
        rows.write.parquet(self._folder_of(partition_id), mode="overwrite")

    def _folder_of(self, partition: str | int) -> str:
        return f"{self.path}/{self.partition_column}={partition}"

    def _folders(self, partitions: Collection[str] | None = None) -> Iterator[str]:
        for name in files.list_folder(self.spark, self.path):
            column, _, value = name.partition("=")
            if column == self.partition_column and (
                partitions is None or unquote(value) in partitions
            ):
                yield self._folder_of(value)
