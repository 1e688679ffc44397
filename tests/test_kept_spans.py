"""Tests that model snapshots are materialized as date spans, so long inactive periods add no write cost."""

import pyarrow.parquet as pq
import pytest

from dealwright.operators import labels
from dealwright.plans import base, deals, leads
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("kept", "snapshots", "rule"),
    [
        pytest.param(
            leads.labelled,
            base.lead_daily_snapshots,
            labels.LEAD_LABEL_RULE,
            id="leads",
        ),
        pytest.param(
            deals.labelled, deals.recorded_snapshots, labels.DEAL_LABEL_RULE, id="deals"
        ),
    ],
)
def test_spans_preserve_all_daily_snapshots_with_fewer_rows_written(
    shared_analysis, kept, snapshots, rule
):
    shared_analysis.stored.clear()
    daily_df = kept(shared_analysis)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in daily_df.inputFiles()
    )
    assert 0 < rows_written < daily_df.count() / 2
    expected_df = labels.with_labels(
        snapshots(shared_analysis), rule, shared_analysis.as_of
    )
    assert_same_rows(daily_df, expected_df.select(*daily_df.columns))
