"""Lead model training and open lead scoring."""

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
from dealwright.operators import labels, lead_scores, lead_snapshots
from dealwright.operators.lead_scores import FACTORS, INPUTS
from dealwright.plans import base
from dealwright.plans.analysis import Analysis, derived
from dealwright.sources.scratch import materialize, create_local_df


@derived(stored_in="lead_daily_snapshots")
def kept_snapshots(analysis: Analysis) -> DataFrame:
    """Build lead snapshots for downstream reuse, materializing the spans rather than the daily rows."""
    spans = lead_snapshots.build_snapshot_spans(
        base.described_leads(analysis), base.activity_facts(analysis, "lead_id")
    )
    return lead_snapshots.expand_to_snapshots(materialize(spans))


@derived()
def labelled(analysis: Analysis) -> DataFrame:
    """Return lead snapshots with their labels."""
    return labels.with_labels(
        kept_snapshots(analysis), labels.LEAD_LABEL_RULE, analysis.as_of
    )


@derived()
def open_leads(analysis: Analysis) -> DataFrame:
    """Materialize the lead snapshots for the export date."""
    return materialize(base.filter_to_export_day(analysis, kept_snapshots(analysis)))


@derived()
def logistic_model(analysis: Analysis) -> LogisticModel:
    """Fit logistic regression on all training data available as of the export date."""
    return fit_logistic(labels.select_training_rows(labelled(analysis)), INPUTS)


def comparison(analysis: Analysis, trees: int = NUM_TREES) -> ModelComparison:
    """Compare logistic regression and boosted trees on the backtest split."""
    return compare_models(
        labels.select_backtest_rows(labelled(analysis)), INPUTS, "lead_id", trees
    )


@derived()
def backtest_chances(analysis: Analysis) -> DataFrame:
    """Return the backtest's test split with the logistic model's predicted probabilities."""
    return predict_logistic_test_split(
        labels.select_backtest_rows(labelled(analysis)), INPUTS
    )


@derived(stored_in="lead_score_drivers")
def effects(analysis: Analysis) -> DataFrame:
    """Return each feature's effect on a lead's log-odds in the logistic model."""
    return create_local_df(
        analysis.spark,
        logistic_model(analysis).effects().items(),
        "feature string, effect double",
    )


@derived()
def explained(analysis: Analysis) -> DataFrame:
    """Return open leads with score explanations, which always come from the logistic model."""
    model, scoring_df = analysis.together(logistic_model, open_leads)
    return model.explain(scoring_df, FACTORS, weighted=False)


def scores_by(analysis: Analysis, choice: ModelChoice) -> DataFrame:
    """Build the score table with the selected model type, fitted on all training data as of the export date."""
    explained_df = explained(analysis)
    if choice.kind == BOOSTING:
        model = fit_boosting(
            labels.select_training_rows(labelled(analysis)),
            INPUTS,
            "lead_id",
            choice.trees,
        )
    else:
        model = logistic_model(analysis)
    graded_df = lead_scores.with_grade(model.score(explained_df))
    return lead_scores.build_score_table(
        graded_df, base.tidy_leads(analysis), analysis.as_of, choice.kind
    )


@derived(stored_in="lead_scores")
def scores(analysis: Analysis) -> DataFrame:
    """Return the score table stored by the scoring step, or build it with logistic regression."""
    return scores_by(analysis, ModelChoice())
