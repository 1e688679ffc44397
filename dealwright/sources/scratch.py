"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import io
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from types import ModuleType
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import dealwright
from dealwright.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
# The scope is stored as a Spark local property so that worker threads inherit it.
SCOPE_PROPERTY = "dealwright.scratch.scope"


@cache
def _session_scratch_path(spark: SparkSession) -> str:
    """Create a scratch directory on shared storage: in the checkpoint directory if set, else in the SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return files.make_temporary_folder(
        spark, checkpoint_dir or spark.conf.get(WAREHOUSE_SETTING), "dealwright"
    )


def _new_session_scoped_path(spark: SparkSession, prefix: str) -> str:
    return f"{_session_scratch_path(spark)}/{prefix}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared-storage path, cleaned up with the active `scratch_scope` or else on application exit."""
    scope_dir = spark.sparkContext.getLocalProperty(SCOPE_PROPERTY)
    return (
        f"{scope_dir}/{prefix}-{uuid4().hex}"
        if scope_dir
        else _new_session_scoped_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context when it exits. They must not be read afterwards."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(SCOPE_PROPERTY)
    with files.temporary_folder(
        spark, _session_scratch_path(spark), "scope"
    ) as scope_dir:
        sc.setLocalProperty(SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(SCOPE_PROPERTY, outer_scope_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage, and each downstream query
    scans only the columns it needs.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow embeds them in the plan, so Spark knows their size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@cache
def ship_package(spark: SparkSession, package: ModuleType = dealwright) -> None:
    """Zip and distribute a package so Python tasks can import it without it being installed on the executors."""
    package_dir = Path(package.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{_new_session_scoped_path(spark, package.__name__)}.zip"
    files.write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
