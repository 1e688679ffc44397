"""Backtest-based model selection between logistic regression and gradient-boosted trees."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealwright.functions.numbers import weighted_mean
from dealwright.functions.sql import literal
from dealwright.models import evaluation
from dealwright.models.boosting import NUM_TREES, ConstantModel, fit_boosting
from dealwright.models.inputs import FeatureSpec
from dealwright.models.logistic import fit_logistic
from dealwright.operators.joins import union_all
from dealwright.session import run_concurrently
from dealwright.sources.scratch import materialize, create_local_df

BASELINE = "baseline"
LOGISTIC = "logistic regression"
BOOSTING = "gradient boosting"

# Boosted trees are harder to explain, so their log loss must be below this fraction of the logistic model's.
MAX_LOSS_RATIO = 0.99

EVALUATION_METRICS = ("auc", "log_loss", "brier")


@dataclass(frozen=True)
class ModelChoice:
    """The selected model kind and the number of boosted trees used in the backtest."""

    kind: str = LOGISTIC
    trees: int = NUM_TREES


@dataclass(frozen=True)
class ModelComparison:
    """Backtest results. `test_chances` holds the selected model's predictions for the test split."""

    train_entities: int
    test_entities: int
    measures: Mapping[str, Mapping[str, float | None]]
    choice: ModelChoice
    test_chances: DataFrame

    def table(self, entity_name: str) -> DataFrame:
        """Return one row of metrics per model. `entity_name` is the count column suffix, as in 'train_leads'."""
        rows = [
            (
                kind,
                self.train_entities,
                self.test_entities,
                *metrics.values(),
                kind == self.choice.kind,
            )
            for kind, metrics in self.measures.items()
        ]
        count_fields = f"train_{entity_name} bigint, test_{entity_name} bigint"
        schema = f"model string, {count_fields}, auc double, log_loss double, brier double, chosen boolean"
        return create_local_df(self.test_chances.sparkSession, rows, schema)


def predict_logistic_test_split(
    backtest_df: DataFrame, features: FeatureSpec
) -> DataFrame:
    """Fit a logistic regression on the 'train' split and return the scored 'test' split."""
    train_df, test_df = _split_train_test(backtest_df)
    return fit_logistic(train_df, features).score(test_df)


def compare_models(
    backtest_df: DataFrame, features: FeatureSpec, key: str, trees: int = NUM_TREES
) -> ModelComparison:
    """Fit both models on the 'train' split and evaluate them, with a mean-label baseline, on the 'test' split."""
    train_df, test_df = _split_train_test(backtest_df)
    stats_exprs = (
        f"count(DISTINCT {key}) AS entities",
        f"coalesce({weighted_mean('label')}, 0D) AS rate",
    )
    boosted, logistic, train_stats, test_stats = run_concurrently(
        backtest_df.sparkSession,
        [
            lambda: fit_boosting(train_df, features, key, trees),
            lambda: fit_logistic(train_df, features),
            train_df.selectExpr(*stats_exprs).first,
            test_df.selectExpr(*stats_exprs).first,
        ],
    )
    models = {
        BASELINE: ConstantModel(train_stats.rate),
        LOGISTIC: logistic,
        BOOSTING: boosted,
    }
    scores = {kind: model.score(test_df) for kind, model in models.items()}
    # Scoring with hundreds of trees costs far more than reading the result back, and several reports may reuse it.
    scores[BOOSTING] = materialize(scores[BOOSTING])
    all_scores_df = union_all(
        df.selectExpr(f"{literal(kind)} AS model", "chance", "label", "weight")
        for kind, df in scores.items()
    )
    metric_rows = {
        row.model: row.asDict()
        for row in evaluation.quality(all_scores_df, ["model"]).collect()
    }
    metrics = {
        kind: {name: metric_rows.get(kind, {}).get(name) for name in EVALUATION_METRICS}
        for kind in models
    }
    kind = select_model_kind(
        metrics[LOGISTIC]["log_loss"], metrics[BOOSTING]["log_loss"]
    )
    return ModelComparison(
        train_stats.entities,
        test_stats.entities,
        metrics,
        ModelChoice(kind, trees),
        scores[kind],
    )


def select_model_kind(logistic_loss: float | None, boosting_loss: float | None) -> str:
    """Select boosting if its log loss is below `MAX_LOSS_RATIO` times the logistic loss, else logistic regression."""
    if logistic_loss is None or boosting_loss is None:
        return LOGISTIC
    return BOOSTING if boosting_loss < MAX_LOSS_RATIO * logistic_loss else LOGISTIC


def _split_train_test(backtest_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test splits.

    The test split is materialised because the generated code to build, filter and score it in one stage is too large
    for the JVM to JIT-compile.
    """
    return backtest_df.filter("split = 'train'"), materialize(
        backtest_df.filter("split = 'test'")
    )
