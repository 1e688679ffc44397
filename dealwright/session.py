"""Spark session setup for the CLI, and a helper to run independent jobs concurrently in any session."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Above this export size, scale the partition count with the input and cap the size of coalesced partitions.
SMALL_EXPORT_BYTES = 32 * 2**20
EXPORT_BYTES_PER_PARTITION = 8 * 2**20
TASK_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * 2**20,
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**19,
}
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Executor count and memory are left to the cluster configuration.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Date spans are exploded to daily rows after the shuffle, so even a small partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A daily run compiles several hundred stages, and model fitting repeats the same ones.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("dealwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_partition_sizes(spark: SparkSession, export_bytes: int) -> None:
    """Scale partition count rather than partition size for large exports. Finer existing settings are preserved.

    Spark sizes tasks by compressed bytes. One megabyte of events or snapshots grows to about 100 MB once
    exploded to daily rows and sorted, so default-sized tasks would spill several times their input size.
    """
    if export_bytes <= SMALL_EXPORT_BYTES:
        return
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for name, max_bytes in TASK_SIZE_SETTINGS.items():
        spark.conf.set(name, min(max_bytes, parse_bytes(spark.conf.get(name))))
    num_partitions = int(
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    spark.conf.set(
        PARTITIONS_SETTING,
        max(num_partitions, math.ceil(export_bytes / EXPORT_BYTES_PER_PARTITION)),
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    This overlaps one job's query planning and straggler tasks with the tasks of other jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
