"""Helpers for running NumPy code over a text column in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.llm.arrays import lengths_to_offsets, iter_bounded_slices
from dealwright.sources.scratch import ship_package

# Bytes of text a task processes at a time. A larger text gets its own chunk and is never split.
CHUNK_BYTES = 5 << 20
# Spark's default Arrow batches are much larger than a chunk, and both the JVM and Python hold copies of each batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]


def sanitize_text(text: str | Column = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each covering about `CHUNK_BYTES`."""
    return iter_bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), CHUNK_BYTES
    )


def iter_text_chunks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            yield batch[chunk_slice]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library so executors do not need it installed."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF. Other columns stay in the JVM."""
    _configure_session(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text())


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at about one chunk, unless a limit is already set."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
