"""Streaming file sources. A feed is a directory that receives new Parquet files for one exported table."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.sources.schemas import get_schema_ddl


def read_feed(
    spark: SparkSession, table: str, folder: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed with the table's declared schema. `max_bytes_per_batch` splits a backlog into micro-batches."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(folder)
