"""Tests that task count scales with export size while task size stays bounded."""

from dealwright.plans.analysis import Analysis
from dealwright.sources.export import Export

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def write_dummy_export(export_dir, size_mb: int) -> str:
    """Create an export with one table of the given size. The data file is zero-filled and never read."""
    (export_dir / "activities.parquet").mkdir(parents=True)
    with open(export_dir / "activities.parquet" / "part-0", "wb") as file:
        file.truncate(size_mb * 2**20)
    return str(export_dir)


def test_shuffle_partitions_scale_with_export_size(spark, tmp_path):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "1b")
    for size_mb in (1, 160, 480):
        Analysis.of(session, write_dummy_export(tmp_path / str(size_mb), size_mb))
        partition_counts.append(
            session.range(5000).repartition("id").rdd.getNumPartitions()
        )
    assert partition_counts == [8, 20, 60]


def test_partition_size_is_limited_only_for_large_exports(spark, tmp_path):
    session = spark.newSession()
    Analysis.of(session, write_dummy_export(tmp_path / "small", 1))
    assert session.conf.get(ADVISORY_PARTITION_SIZE_KEY, None) is None
    Analysis(
        Export(session, str(tmp_path / "unloaded")),
        delivery=Export(session, write_dummy_export(tmp_path / "large", 100)),
    )
    assert int(session.conf.get(ADVISORY_PARTITION_SIZE_KEY)) == 4 * 2**20
    assert int(session.conf.get("spark.sql.files.maxPartitionBytes")) == 8 * 2**20
