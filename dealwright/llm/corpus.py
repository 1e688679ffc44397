"""Helpers for a corpus directory, which holds one Parquet file or directory per table, named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings, pages or conversations."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` cast to string, modulo `folds`, equals `fold`. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
