"""Labels, sample weights and time-based splits for training on snapshots.

Everything is point-in-time correct: outcomes after an as-of date never leak into the labels for that date.
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from dealwright.functions.dates import days_before
from dealwright.functions.sql import case_when, literal

HORIZONS = (30, 90)


@dataclass(frozen=True)
class LabelRule:
    """Defines when the outcome of a lead or deal is considered known.

    A label matures `settle_days` after the entity's creation and is negative if there has been no success. Newer
    entities are excluded unless they have ended and `counts_early_endings` is set. The backtest cutoff is
    `backtest_days` before the as-of date. `days_through` is a SQL template counting an entity's snapshots up to `{day}`.
    """

    key: str
    succeeded: str
    ended_on: str
    settle_days: int
    counts_early_endings: bool
    backtest_days: int
    days_through: str

    def cutoff(self, as_of: date) -> date:
        """Return the training cutoff date for a backtest."""
        return as_of - timedelta(self.backtest_days)

    def is_known(self, as_of: date) -> str:
        """Return a SQL predicate for snapshots eligible for training on `as_of`."""
        condition = f"created_date <= {days_before(as_of, self.settle_days)}"
        if self.counts_early_endings:
            condition += f" OR {self.ended_on} <= {literal(as_of)}"
        return f"coalesce(snapshot_date <= {literal(as_of)} AND ({condition}), false)"

    def is_tested(self, as_of: date) -> str:
        """Return a SQL predicate for test snapshots: entities too new to train on at the cutoff but mature by `as_of`."""
        train_cohort_end = days_before(
            self.cutoff(as_of), 0 if self.counts_early_endings else self.settle_days
        )
        cohort = f"created_date > {train_cohort_end} AND created_date <= {days_before(as_of, self.settle_days)}"
        return f"({cohort} AND snapshot_date <= {literal(as_of)})"

    def label(self, as_of: date) -> str:
        """Return a SQL expression that is 1 if the entity had succeeded by `as_of`, otherwise 0."""
        return f"if({self.succeeded} AND {self.ended_on} <= {literal(as_of)}, 1, 0)"

    def weight(self, as_of: date) -> str:
        """Return a SQL expression that weights every entity equally, regardless of how long it was open."""
        return f"try_divide(1, {self.days_through.format(day=literal(as_of))})"


LEAD_LABEL_RULE = LabelRule(
    key="lead_id",
    succeeded="outcome_converted",
    ended_on="outcome_resolved_date",
    settle_days=60,
    counts_early_endings=True,
    backtest_days=120,
    # A lead's snapshots have no gaps, so their count can be derived from its dates.
    days_through="datediff(least(outcome_resolved_date - 1, {day}), created_date) + 1",
)

# Deals that close quickly are not representative, so recent deals are excluded even when closed.
DEAL_LABEL_RULE = LabelRule(
    key="deal_id",
    succeeded="outcome_is_won",
    ended_on="outcome_closed_date",
    settle_days=200,
    counts_early_endings=False,
    backtest_days=90,
    days_through="count_if(snapshot_date <= {day}) OVER (PARTITION BY deal_id)",
)


def with_labels(snapshots: DataFrame, rule: LabelRule, as_of: date) -> DataFrame:
    """Add the label, weight and split columns used by `select_training_rows` and `select_backtest_rows`.

    `as_of` must be on or before the export date. Both label sets are added in one pass so that the snapshots are
    partitioned by entity only once, or not at all if a `days_through` map column already holds their counts for
    `as_of` and its cutoff.
    """
    if "days_through" in snapshots.columns:
        rule = replace(rule, days_through="days_through[{day}]")
    cutoff = rule.cutoff(as_of)
    split_expr = case_when(
        [(rule.is_known(cutoff), "'train'"), (rule.is_tested(as_of), "'test'")]
    )
    return snapshots.selectExpr(
        "*", "snapshot_date - int(days_since_created) AS created_date"
    ).selectExpr(
        "*",
        f"{rule.is_known(as_of)} AS in_training",
        f"{rule.label(as_of)} AS label",
        f"{rule.weight(as_of)} AS weight",
        f"{split_expr} AS split",
        f"{rule.label(cutoff)} AS cutoff_label",
        f"{rule.weight(cutoff)} AS cutoff_weight",
    )


def select_training_rows(labelled: DataFrame) -> DataFrame:
    """Return the snapshots with a known outcome, including `label` and `weight`."""
    return labelled.filter("in_training")


def select_backtest_rows(labelled: DataFrame) -> DataFrame:
    """Return the 'train' split with `label` and `weight` as of the cutoff, and the 'test' split with final values."""
    return labelled.filter("split IS NOT NULL").selectExpr(
        "* EXCEPT (label, weight)",
        "if(split = 'train', cutoff_label, label) AS label",
        "if(split = 'train', cutoff_weight, weight) AS weight",
    )


def won_within(days: int | str) -> str:
    """Return a SQL expression that is 1 if the deal was won at most `days` after the snapshot, otherwise 0."""
    return f"if(outcome_is_won AND outcome_days_until_close <= {days}, 1, 0)"


def horizon_labels(deal_snapshots: DataFrame, as_of: date) -> DataFrame:
    """Return a won-within-horizon label for each snapshot and horizon that has fully elapsed by `as_of`."""
    return (
        deal_snapshots.selectExpr(
            "*", f"explode(array({', '.join(map(str, HORIZONS))})) AS horizon_days"
        )
        .filter(f"snapshot_date + horizon_days <= {literal(as_of)}")
        .selectExpr(
            "horizon_days",
            "snapshot_date",
            "deal_id",
            f"{won_within('horizon_days')} AS label",
        )
    )
