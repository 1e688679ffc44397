"""Tests for training weights computed before deals are exploded into daily rows."""

import re

from dealwright.operators import labels
from dealwright.plans import deals
from dealwright.plans.analysis import Analysis
from tests.support.compare import assert_same_rows


def test_precomputed_weights_match_daily_weights_without_sorting(
    spark, awkward_export, monkeypatch, capsys
):
    monkeypatch.setattr(deals, "materialize", lambda df: df)
    analysis = Analysis.of(spark, awkward_export)
    labelled_df = deals.labelled(analysis)
    labelled_df.explain("formatted")
    assert re.findall("Generate|Sort|Window|Exchange", capsys.readouterr().out)[:3] == [
        "Generate",
        "Window",
        "Window",
    ]
    expected_df = labels.with_labels(
        deals.recorded_snapshots(analysis), labels.DEAL_LABEL_RULE, analysis.as_of
    )
    assert_same_rows(labelled_df, expected_df.select(*labelled_df.columns))
