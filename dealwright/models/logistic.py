"""Logistic regression with explainable predictions.

Numeric features are standardised and categorical features are one-hot encoded. Training minimises the weighted
log loss plus an L2 penalty that excludes the intercept. Scores and reasons are plain SQL expressions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.sql import literal
from dealwright.models import newton
from dealwright.models.batches import cached_batches
from dealwright.models.design import DesignMatrixSpec, Solution, Target
from dealwright.models.inputs import ScoreFactor, FeatureSpec
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import create_local_df

MAX_DISPLAY_REASONS = 3
# Categorical features up to this cardinality have their coefficients inlined as literals in the query plan.
MAX_INLINE_VALUES = 32


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model."""

    design: DesignMatrixSpec
    solution: Solution

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability as `chance`, using a SQL expression with the coefficients as literals."""
        return _with_probability(self._attached_to(df), self.design.inputs)

    def effects(self) -> dict[str, float]:
        """Return the effect of each feature on the log-odds.

        Numeric effects are per standard deviation. Categorical effects are per level, with keys like 'source_referral'.
        """
        names = [
            *self.design.inputs.numbers,
            *(f"{category}_{level}" for category, level in self.design.levels),
        ]
        return dict(
            zip(
                names,
                (self.solution.coefficients * self.solution.scales)[1:].tolist(),
                strict=True,
            )
        )

    def explain(
        self, df: DataFrame, factors: Sequence[ScoreFactor], weighted: bool
    ) -> DataFrame:
        """Add `reasons`: the three factors that move a row's log-odds furthest from the training mean.

        Each has `factor`, `contribution`, `effect` and `detail`. Ties go to the factor that is listed first.
        """
        terms = _build_log_odds_terms(self.design.inputs)
        mean_terms = self.solution.coefficients * (
            self.solution.weighted_means if weighted else self.solution.means
        )
        contributions = []
        for factor in factors:
            baseline = mean_terms[
                [source in factor.inputs for source in self.design.sources]
            ].sum()
            contributions.append(
                f"{' + '.join(terms[name] for name in factor.inputs)} - ({literal(baseline)})"
            )
        contributions_expr = f"array({', '.join(contributions)})"
        ranked_expr = "array_sort(transform(_contributions, (value, place) -> struct(-abs(value), place, value)))"
        reason_expr = f"""struct(
            array({", ".join(literal(factor.name) for factor in factors)})[it.place] AS factor,
            it.value AS contribution,
            if(it.value > 0, 'raises', 'lowers') AS effect,
            elt(it.place + 1, {", ".join(factor.detail for factor in factors)}) AS detail)"""
        return (
            self._attached_to(df)
            .selectExpr(
                _exclude_coefficients_expr(self.design.inputs),
                f"{contributions_expr} AS _contributions",
            )
            .selectExpr(
                "* EXCEPT (_contributions)",
                f"transform(slice({ranked_expr}, 1, {MAX_DISPLAY_REASONS}), it -> {reason_expr}) AS reasons",
            )
        )

    def _attached_to(self, df: DataFrame) -> DataFrame:
        fields = ", ".join(
            f"{literal(value)} AS {name}"
            for name, value in _get_numeric_coefficients(self).items()
        )
        return _with_level_coefficients(
            df.selectExpr("*", f"struct(0 AS _number, {fields}) AS _model"), [self]
        )


def fit_logistic(df: DataFrame, features: FeatureSpec) -> LogisticModel:
    """Fit a single model on a DataFrame with `snapshot_date`, `label` and `weight` columns."""
    return fit_logistic_models(df, features, [Target()], weight="weight")[0]


def fit_logistic_models(
    df: DataFrame, features: FeatureSpec, targets: Sequence[Target], weight: str = "1"
) -> list[LogisticModel]:
    """Fit one model per target, each using only that target's training rows.

    A model trained on a single class always predicts that class. A model with no training rows predicts 0.
    """
    label_columns = {
        target.label: f"_label_{index}" for index, target in enumerate(targets)
    }
    label_exprs = (f"{label} AS {column}" for label, column in label_columns.items())
    train_df = features.select(
        df, "snapshot_date", f"double({weight}) AS weight", *label_exprs
    )
    aliased_targets = [
        Target(label_columns[target.label], target.through) for target in targets
    ]
    with cached_batches(train_df, newton.BATCH_ROWS) as batches:
        design = DesignMatrixSpec(features, batches.text_values())
        solutions = newton.solve(batches, design, aliased_targets)
    return [LogisticModel(design, solution) for solution in solutions]


def score_by_key(
    df: DataFrame, models: Mapping[tuple, LogisticModel], key_schema: Mapping[str, str]
) -> DataFrame:
    """Add `chance` to each row using the model that matches its key columns. Unmatched rows are dropped."""
    features = next(iter(models.values())).design.inputs
    model_type = f"struct<_number: int, {', '.join(f'{name}: double' for name in ('_intercept', *features.numbers))}>"
    rows = [
        (*key, {"_number": index} | _get_numeric_coefficients(models[key]))
        for index, key in enumerate(models)
    ]
    lookup_df = create_local_df(
        df.sparkSession, rows, _to_ddl_schema({**key_schema, "_model": model_type})
    )
    joined_df = df.join(F.broadcast(lookup_df), list(key_schema))
    return _with_probability(
        _with_level_coefficients(joined_df, list(models.values())), features
    )


def _to_ddl_schema(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def _get_numeric_coefficients(model: LogisticModel) -> dict[str, float]:
    names = ["_intercept", *model.design.inputs.numbers]
    return dict(
        zip(names, model.solution.coefficients[: len(names)].tolist(), strict=True)
    )


def _with_level_coefficients(
    df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Add a coefficient column per categorical feature, looked up in the model at index `_model._number`.

    A broadcast join allocates a full memory page regardless of table size, so only high-cardinality features are
    joined. Spark broadcasts the lookup table only if it estimates that it is small enough.
    """
    for category in models[0].design.inputs.categories:
        name, coefs_by_model = f"_of_{category}", [
            _get_level_coefficients(model, category) for model in models
        ]
        levels = list(
            dict.fromkeys(level for coefs in coefs_by_model for level in coefs)
        )
        if len(levels) <= MAX_INLINE_VALUES:
            df = df.withColumn(
                name, _inline_coefficient_lookup(category, levels, coefs_by_model)
            )
        else:
            rows = [
                (index, *entry)
                for index, coefs in enumerate(coefs_by_model)
                for entry in coefs.items()
            ]
            lookup_df = create_local_df(
                df.sparkSession, rows, f"_number int, _level string, {name} double"
            )
            join_keys = {"_number": F.col("_model._number"), "_level": F.col(category)}
            df = lookup_join(
                df.withColumns(join_keys), lookup_df, list(join_keys)
            ).drop(*join_keys)
    return df


def _get_level_coefficients(model: LogisticModel, category: str) -> dict[str, float]:
    columns = model.design.level_columns.items()
    return {
        level: model.solution.coefficients[column]
        for (name, level), column in columns
        if name == category
    }


def _inline_coefficient_lookup(
    category: str, levels: list[str], coef_maps: Sequence[Mapping[str, float]]
) -> Column:
    """Look up a coefficient in per-model array literals, each starting with a 0 for values not in `levels`."""
    coef_lists = (
        ", ".join(["0D", *(literal(coefs.get(level, 0.0)) for level in levels)])
        for coefs in coef_maps
    )
    coefficients = F.expr(
        f"array({', '.join(f'array({coef_list})' for coef_list in coef_lists)})[_model._number]"
    )
    position = F.array_position(F.lit(levels).cast("array<string>"), F.col(category))
    return coefficients[F.coalesce(position, F.lit(0))]


def _build_log_odds_terms(features: FeatureSpec) -> dict[str, str]:
    """Return the SQL log-odds term for each feature. Levels not seen in training contribute 0."""
    numeric_terms = {
        name: f"_model.{name} * ({sql})" for name, sql in features.numbers.items()
    }
    return numeric_terms | {
        name: f"coalesce(_of_{name}, 0)" for name in features.categories
    }


def _exclude_coefficients_expr(features: FeatureSpec) -> str:
    return f"* EXCEPT ({', '.join(['_model', *(f'_of_{name}' for name in features.categories)])})"


def _with_probability(df: DataFrame, features: FeatureSpec) -> DataFrame:
    log_odds = " + ".join(
        ["_model._intercept", *_build_log_odds_terms(features).values()]
    )
    return df.selectExpr(
        _exclude_coefficients_expr(features), f"1 / (1 + exp(-({log_odds}))) AS chance"
    )
