"""Tests for streaming job edge cases and failure scenarios."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dealwright import cli
from dealwright.plans.analysis import Analysis
from dealwright.sources.tables import Table
from dealwright.streaming.feeds import read_feed
from dealwright.streaming.jobs import JOBS
from dealwright.streaming.target import Target
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import timestamp_days_ago, day, write_export, write_table


class StreamHarness:
    """Runs a streaming job with its own source and sink, restarting the query for each input file."""

    def __init__(self, spark, export: str, job: str, base_dir: Path):
        self.static = Analysis.of(spark, export)
        self.job = JOBS[job]
        self.feed = base_dir / "feed"
        self.target = Target(spark, str(base_dir / "target"), until_drained=True)
        self.deliveries = 0

    def deliver(self, rows: list[dict]) -> None:
        self.deliveries += 1
        write_table(self.feed / f"{self.deliveries}.parquet", self.job.table, rows)
        self.catch_up()

    def catch_up(self) -> None:
        feed = read_feed(self.static.spark, self.job.table, str(self.feed))
        self.job.start(feed, self.target, self.static).awaitTermination()


def make_partially_failing_write(write):
    """Wrap a table write so that it overwrites its partitions with just one of the new rows, then raises."""

    def write_and_fail(table, df, partitions):
        write(table, df.limit(1), partitions)
        raise OSError("the machine went away")

    return write_and_fail


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_late_arriving_responses_update_then_retract_alert(spark, tmp_path):
    export = write_export(
        tmp_path / "export",
        deals=[{"deal_id": 1, "created_at": timestamp_days_ago(40)}],
    )
    stream = StreamHarness(spark, export, "silent_deals", tmp_path)
    reply = {"deal_id": 1, "direction": "inbound"}

    stream.deliver([])
    assert collect_sorted_tuples(stream.target.read()) == [(1, day(40), day(19), None)]
    stream.deliver([reply | {"activity_id": 1, "activity_at": timestamp_days_ago(10)}])
    assert collect_sorted_tuples(stream.target.read()) == [
        (1, day(40), day(19), day(10))
    ]
    stream.deliver([reply | {"activity_id": 2, "activity_at": timestamp_days_ago(19)}])
    assert collect_sorted_tuples(stream.target.read()) == []


def test_small_batch_writes_only_its_own_rows(spark, empty_export, tmp_path):
    stream = StreamHarness(spark, empty_export, "deal_state", tmp_path)
    stream.deliver([{"history_id": i, "deal_id": i} for i in range(500)])
    stream.deliver([{"history_id": 600, "deal_id": 1, "to_stage": "Demo"}])
    compacted = set(Path(stream.target.table.path).glob("part=1/*.parquet"))
    stream.deliver([{"history_id": 601, "deal_id": 1, "to_stage": "Proposal"}])

    files = set(Path(stream.target.table.path).rglob("*.parquet"))
    assert [
        sum(pq.read_metadata(file).num_rows for file in group)
        for group in (compacted, files - compacted)
    ] == [500, 1]
    assert collect_sorted_tuples(stream.target.read().groupBy("stage").count()) == [
        ("Proposal", 1),
        ("Prospecting", 499),
    ]


def test_backlog_is_split_into_micro_batches(spark, awkward_export, tmp_path):
    for i in range(2):
        rows = [{"activity_id": 7}, {"activity_id": i}]
        write_table(tmp_path / "feed" / f"{i}.parquet", "activities", rows)
    paths = [str(tmp_path / "feed"), str(tmp_path / "target")]
    options = ["--until-drained", "--max-bytes-per-batch", "1"]
    assert (
        cli.main(["stream", awkward_export, "clean_activities", *paths, *options]) == 0
    )
    assert collect_sorted_tuples(Target(spark, paths[1]).read(), "activity_id") == [
        (0,),
        (1,),
        (7,),
    ]
    assert len(list((tmp_path / "target" / "table").glob("part=*"))) == 2


def test_rejects_state_from_different_export_date(spark, awkward_export, tmp_path):
    stream = StreamHarness(spark, awkward_export, "account_engagement", tmp_path)
    stream.target.pin("export_day", day(1).isoformat())
    with pytest.raises(ValueError, match="use a new target"):
        stream.deliver([])
