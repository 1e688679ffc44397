"""Win probability model training and open deal scoring."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from dealwright.models.boosting import NUM_TREES, fit_boosting
from dealwright.models.logistic import LogisticModel, fit_logistic
from dealwright.models.selection import (
    BOOSTING,
    ModelChoice,
    ModelComparison,
    compare_models,
    predict_logistic_test_split,
)
from dealwright.operators import deal_scores, deal_snapshots, labels
from dealwright.operators.deal_scores import FACTORS, INPUTS
from dealwright.plans import base
from dealwright.plans.analysis import Analysis, derived
from dealwright.sources.scratch import materialize


def recorded_snapshots(
    analysis: Analysis, counted_through: Sequence[date] = ()
) -> DataFrame:
    """Return deal snapshots with point-in-time owner performance stats.

    If the snapshots are not stored, owner stats are joined to deal states and days are counted before expanding to daily rows.
    """
    if "deal_daily_snapshots" in analysis.stored:
        return deal_snapshots.with_owner_stats(
            base.deal_daily_snapshots(analysis), base.recorded_day_states(analysis)
        )
    return deal_snapshots.expand_to_snapshots(
        _build_spans_with_owner_stats(analysis, counted_through)
    )


def _build_spans_with_owner_stats(
    analysis: Analysis, counted_through: Sequence[date]
) -> DataFrame:
    states = base.recorded_day_states(analysis)
    facts = base.activity_facts(analysis, "deal_id")
    return deal_snapshots.build_snapshot_spans(
        base.described_deals(analysis), states, facts, counted_through
    )


@derived()
def labelled(analysis: Analysis) -> DataFrame:
    """Return deal snapshots with labels and owner stats, materialized for downstream reuse.

    If the snapshots are not stored, only spans are materialized: expanding them is cheaper than writing and reading daily rows.
    """
    if "deal_daily_snapshots" in analysis.stored:
        return materialize(_with_labels(analysis, recorded_snapshots(analysis)))
    spans = _build_spans_with_owner_stats(
        analysis, [analysis.as_of, labels.DEAL_LABEL_RULE.cutoff(analysis.as_of)]
    )
    return _with_labels(
        analysis, deal_snapshots.expand_to_snapshots(materialize(spans))
    )


def _with_labels(analysis: Analysis, snapshots: DataFrame) -> DataFrame:
    unused_columns = (
        "activities_total",
        "created_date",
        "days_through",
        "outcome_is_closed",
        "outcome_closed_date",
    )
    return labels.with_labels(snapshots, labels.DEAL_LABEL_RULE, analysis.as_of).drop(
        *unused_columns
    )


@derived()
def labelled_days(analysis: Analysis) -> DataFrame:
    """Return labelled snapshots without engagement features, for queries that need no model."""
    return labels.with_labels(
        base.deal_days(analysis), labels.DEAL_LABEL_RULE, analysis.as_of
    )


@derived()
def rows_to_score(analysis: Analysis) -> DataFrame:
    """Materialize the export date's deal snapshots, including owner stats, for scoring."""
    return materialize(base.filter_to_export_day(analysis, labelled(analysis)))


def open_deals(analysis: Analysis) -> DataFrame:
    """Return the deal snapshots for the export date."""
    if "deal_daily_snapshots" in analysis.stored:
        return base.filter_to_export_day(analysis, base.deal_daily_snapshots(analysis))
    return rows_to_score(analysis)


@derived()
def logistic_model(analysis: Analysis) -> LogisticModel:
    """Fit logistic regression on all training data available as of the export date."""
    return fit_logistic(labels.select_training_rows(labelled(analysis)), INPUTS)


def comparison(analysis: Analysis, trees: int = NUM_TREES) -> ModelComparison:
    """Compare logistic regression and boosted trees on the backtest split."""
    return compare_models(
        labels.select_backtest_rows(labelled(analysis)), INPUTS, "deal_id", trees
    )


@derived()
def backtest_chances(analysis: Analysis) -> DataFrame:
    """Return the backtest's test split with the logistic model's predicted probabilities."""
    return predict_logistic_test_split(
        labels.select_backtest_rows(labelled(analysis)), INPUTS
    )


@derived()
def stuck_thresholds(analysis: Analysis) -> DataFrame:
    """Compute the number of days in each stage after which a deal is flagged as stuck."""
    return materialize(
        deal_scores.compute_stuck_thresholds(
            labels.select_training_rows(labelled(analysis))
        )
    )


@derived(stored_in="deal_scores")
def rated(analysis: Analysis) -> DataFrame:
    """Return open deals with their stage, amount, and model and rep win probabilities."""
    model, scoring_df = analysis.together(logistic_model, rows_to_score)
    return deal_scores.with_probabilities(model.score(scoring_df))


@derived(stored_in="deal_scores")
def flagged(analysis: Analysis) -> DataFrame:
    """Add risk flags to the scored deals from `rated`."""
    return deal_scores.with_risk_flags(*analysis.together(rated, stuck_thresholds))


def scores_by(analysis: Analysis, choice: ModelChoice) -> DataFrame:
    """Build the score table with the selected model type. Explanations always come from the logistic model."""
    explainer, scoring_df, thresholds = analysis.together(
        logistic_model, rows_to_score, stuck_thresholds
    )
    model = explainer
    if choice.kind == BOOSTING:
        model = fit_boosting(
            labels.select_training_rows(labelled(analysis)),
            INPUTS,
            "deal_id",
            choice.trees,
        )
    flagged_df = deal_scores.with_risk_flags(
        deal_scores.with_probabilities(model.score(scoring_df)), thresholds
    )
    return deal_scores.build_score_table(
        explainer.explain(flagged_df, FACTORS, weighted=True),
        base.tidy_deals(analysis),
        base.tidy_accounts(analysis),
        base.clean_reps(analysis),
        analysis.as_of,
        choice.kind,
    )


@derived(stored_in="deal_scores")
def scores(analysis: Analysis) -> DataFrame:
    """Return the score table stored by the scoring step, or build it with logistic regression."""
    return scores_by(analysis, ModelChoice())
