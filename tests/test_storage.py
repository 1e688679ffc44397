"""Tests for the storage layer: exports, tables, merges, documents and metrics."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Row
from dealwright.session import run_concurrently
from dealwright.sources import scratch
from dealwright.sources.documents import read_document, to_json, write_document
from dealwright.sources.export import Export, ExportDayError
from dealwright.sources.merge import merge_changed, with_merge_action
from dealwright.sources.metrics import read_decoded_metrics, load_metrics, save_metrics
from dealwright.sources.scratch import create_local_df
from dealwright.sources.tables import Table
from dealwright.sources.warehouse import MissingTableError, Warehouse
from tests.support.compare import collect_sorted_tuples
from tests.support.exports import TODAY, write_export

SCHEMA = "shelf string, id int, a int, b int"


def list_data_files(table_path) -> set[Path]:
    return set(Path(table_path).glob("part=*/*.parquet"))


def test_reads_export_date_from_json(spark, tmp_path):
    (tmp_path / "export_info.json").write_text('{\n "data_through": "2025-02-28"\n}')
    assert Export(spark, str(tmp_path)).day == date(2025, 2, 28)


def test_empty_export_info_raises_export_day_error(spark, tmp_path):
    with pytest.raises(ExportDayError):
        _ = Export(spark, write_export(tmp_path, export_info=[])).day


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('disk on fire')) AS id"
            )
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_replace_clears_partitions_missing_from_new_data(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "shelf")
    assert not table.exists()
    for rows in ([], [("a/b: c", 1, 1, 1), ("b", 2, 2, 2)], [("b", 3, 3, 3)], []):
        table.replace(create_local_df(spark, rows, SCHEMA))
        assert table.exists()
        assert collect_sorted_tuples(table.read()) == rows


class MergeHarness:
    """Merges rows into a table without transforming them and records the IDs built by the last merge."""

    def __init__(self, spark, base_dir: Path):
        self.table = Table(spark, str(base_dir / "table"), "shelf")
        self.ledger = Table(spark, str(base_dir / "ledger"))
        self.key, self.built = ["shelf", "id"], []

    def merge(self, rows: list[tuple]):
        inputs = [create_local_df(self.table.spark, rows, SCHEMA)]
        return merge_changed(self.table, self.ledger, self.key, inputs, self.build)

    def build(self, df):
        self.built = [entity_id for (entity_id,) in collect_sorted_tuples(df, "id")]
        return df


def test_merge_builds_only_changed_entities_and_rewrites_only_their_partitions(
    spark, tmp_path
):
    harness = MergeHarness(spark, tmp_path)
    before = [
        ("gone", 1, 1, 1),
        ("kept", 2, None, None),
        ("mixed", 3, None, 7),
        ("mixed", 4, 1, 1),
    ]
    after = [
        ("kept", 2, None, None),
        ("mixed", 3, 7, None),
        ("mixed", 4, 1, 1),
        ("new", 5, 1, 1),
    ]
    assert harness.merge(before).count() == len(before)
    initial_files = list_data_files(harness.table.path)

    changes_df = harness.merge(after)
    assert harness.built == [3, 5]
    assert collect_sorted_tuples(changes_df) == [
        ("gone", 1, "deleted"),
        ("mixed", 3, "updated"),
        ("new", 5, "inserted"),
    ]
    assert collect_sorted_tuples(harness.table.read()) == after
    assert {
        file.parent.name for file in initial_files & list_data_files(harness.table.path)
    } == {"part=kept"}
    actions = collect_sorted_tuples(
        with_merge_action(harness.table.read(), changes_df, harness.key),
        "id",
        "merge_action",
    )
    assert actions == [
        (2, "unchanged"),
        (3, "updated"),
        (4, "unchanged"),
        (5, "inserted"),
    ]

    merged_files = list_data_files(harness.table.path)
    assert harness.merge(after).isEmpty()
    assert harness.built == []
    assert list_data_files(harness.table.path) == merged_files


def test_with_merge_action_keeps_each_entity_in_one_partition(spark, many_partitions):
    df = spark.range(400).selectExpr(
        "id % 40 AS day", "id DIV 40 AS lead", "id AS value"
    )
    changes_df = create_local_df(
        spark,
        [(3, 1, "updated"), (99, 1, "deleted")],
        "day long, lead long, merge_action string",
    )
    merged = (
        with_merge_action(df, changes_df, ["day", "lead"])
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert len({(row.lead, row.task) for row in merged}) == 10
    actions = sorted((row.value, row.merge_action) for row in merged)
    assert actions == [
        (value, "updated" if value == 43 else "unchanged") for value in range(400)
    ]


def test_merge_recovers_from_partial_write_regardless_of_ledger_state(spark, tmp_path):
    harness = MergeHarness(spark, tmp_path)
    expected = [("a", 1, 2, 2), ("b", 2, 2, 2), ("c", 3, 2, 2)]
    harness.merge(expected)
    partially_merged_rows = [("a", 1, 2, 2), ("c", 3, 1, 1)]
    harness.table.replace(create_local_df(spark, partially_merged_rows, SCHEMA))
    harness.merge(expected)
    assert harness.built == [2, 3]
    assert collect_sorted_tuples(harness.table.read()) == expected


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="deal_scores"):
        Warehouse(spark, str(tmp_path)).read("deal_scores")


def test_to_json_converts_values_to_native_json_types():
    row = Row(
        on=TODAY,
        share=0.00625,
        odd=[float("nan"), float("inf")],
        inner=Row(n=2**60, name="é"),
    )
    expected = {
        "on": "2025-06-30",
        "share": 0.0062,
        "odd": [None, None],
        "inner": {"n": 2**60, "name": "é"},
    }
    assert json.loads(to_json({30: [row]})) == {"30": [expected]}


def test_write_document_overwrites_existing_file(spark, tmp_path):
    path = tmp_path / "documents" / "note.json"
    for content in (["a rather long first version"], {"name": "ミ"}):
        write_document(spark, str(path), content)
        assert (
            read_document(spark, str(path))
            == json.loads(path.read_text(encoding="utf-8"))
            == content
        )
    assert [file.name for file in path.parent.glob("[!.]*")] == ["note.json"]


def test_save_metrics_overwrites_only_the_given_model(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert load_metrics(warehouse) == {}
    save_metrics(
        warehouse, "leads", TODAY, {"auc": 2 / 3, "cutoff": "12", "rate": None}
    )
    save_metrics(warehouse, "deals", TODAY, {"auc": 0.5, "note": "draft"})
    save_metrics(warehouse, "deals", TODAY, {"kind": 'a "b"'})
    assert load_metrics(warehouse) == {
        "deals": {"kind": 'a "b"'},
        "leads": {"auc": 0.6667, "cutoff": "12", "rate": None},
    }
    assert collect_sorted_tuples(
        read_decoded_metrics(warehouse), "metric", "value_text", "value_number"
    ) == [
        ("auc", None, 0.6667),
        ("cutoff", "12", None),
        ("kind", 'a "b"', None),
        ("rate", None, None),
    ]


class SessionStub:
    """Minimal SparkSession stub for resolving the scratch directory."""

    def __init__(self, settings: dict[str, str]):
        self.conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"} | settings
        self.sparkContext = SimpleNamespace(
            getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
        )


@pytest.mark.parametrize(
    ("settings", "folder"),
    [
        ({"spark.checkpoint.dir": "hdfs:///shared"}, "hdfs:///shared/"),
        ({}, "hdfs:///warehouse/"),
    ],
)
def test_scratch_path_uses_checkpoint_dir_or_falls_back_to_warehouse(
    monkeypatch, settings, folder
):
    monkeypatch.setattr(
        scratch.files,
        "make_temporary_folder",
        lambda _, parent, prefix: f"{parent}/{prefix}",
    )
    assert scratch.new_scratch_path(SessionStub(settings), "table").startswith(folder)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [inner_df] = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        inner_file = inner_df.inputFiles()[0]
        assert scratch.files.exists(spark, inner_file)
    assert not scratch.files.exists(spark, inner_file)
    assert outer_df.count() == scratch.materialize(outer_df).count() == 3
