"""Exact evaluation metrics for predicted probabilities. Input rows have `chance`, a binary `label` and a `weight`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.numbers import clamp, total, weighted_mean
from dealwright.functions.sql import exprs, case_when, literal
from dealwright.operators.joins import combine_single_rows
from dealwright.operators.ordering import compute_exact_quantiles, with_running_total

# Probabilities are clipped to [EPSILON, 1 - EPSILON] in the log loss.
EPSILON = 1e-15

HIGH_CONFIDENCE_THRESHOLD = 0.9
TOP_QUINTILE_CUTOFF = 0.8


def quality(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the weighted AUC, log loss, Brier score, mean prediction and mean label per group.

    AUC is the fraction of correctly ranked positive-negative pairs, with ties counting half. It is computed from a
    running total over the distinct probabilities, so no pairs are materialised. It is null if a class is missing.
    """
    histogram_df = df.groupBy(*group_cols, "chance").agg(
        *exprs(
            "sum(weight * label) AS positives", "sum(weight * (1 - label)) AS negatives"
        )
    )
    clipped = clamp("chance", EPSILON, 1 - EPSILON)
    mean_expr = "try_divide(sum({}), sum(positives + negatives))".format
    return (
        with_running_total(histogram_df, group_cols, "chance", "negatives")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "try_divide(sum(positives * (total_before + negatives / 2)), sum(positives) * sum(negatives)) AS auc",
                f"{mean_expr(f'-positives * ln({clipped}) - negatives * ln(1 - {clipped})')} AS log_loss",
                f"{mean_expr('positives * pow(1 - chance, 2) + negatives * pow(chance, 2)')} AS brier",
                f"{mean_expr('(positives + negatives) * chance')} AS mean_predicted",
                f"{mean_expr('positives')} AS mean_actual",
            )
        )
    )


def evaluate_with_counts(df: DataFrame, entity: str) -> DataFrame:
    """Return one row with the snapshot count, the distinct lead or deal (`entity`) count and the `quality` metrics."""
    return combine_single_rows(
        df.selectExpr(
            f"count(*) AS {entity}_days", f"count(DISTINCT {entity}_id) AS {entity}s"
        ),
        quality(df),
    )


def calibration(df: DataFrame, edges: Sequence[float], entity: str) -> DataFrame:
    """Compare the mean prediction with the mean label in each non-empty probability band (lower, upper].

    Out-of-range probabilities are dropped after grouping. Filtering the rows would re-evaluate the model per edge.
    """
    band_expr = case_when(
        (f"chance <= {literal(edge)}", str(index)) for index, edge in enumerate(edges)
    )
    edges_expr = f"array({', '.join(map(literal, edges))})"
    return (
        df.selectExpr("*", f"{band_expr} AS band_no")
        .groupBy("band_no")
        .agg(
            *exprs(
                f"get({edges_expr}, band_no - 1) AS band_low",
                f"get({edges_expr}, band_no) AS band_high",
                f"count(*) AS {entity}_days",
                f"sum(weight) AS {entity}s",
                f"least(greatest({weighted_mean('chance')}, min(chance)), max(chance)) AS predicted",
                f"{weighted_mean('label')} AS actual",
            )
        )
        .filter(
            f"predicted > {literal(edges[0])} AND predicted <= {literal(edges[-1])}"
        )
    )


def get_creation_day_snapshots(df: DataFrame) -> DataFrame:
    """Return each entity's creation-day snapshot, when the least information is available, with weight 1."""
    return df.filter("days_since_created = 0").withColumn("weight", F.lit(1.0))


def compute_creation_day_lift(new_leads_df: DataFrame) -> DataFrame:
    """Return one row with the AUC and top-quintile conversion lift for leads from `get_creation_day_snapshots`."""
    threshold = (
        compute_exact_quantiles(
            new_leads_df, [], "chance", {"top_cut": TOP_QUINTILE_CUTOFF}
        )
        .first()
        .top_cut
    )
    is_top_quintile = f"chance >= {literal(threshold)}"
    rates_df = new_leads_df.selectExpr(
        "count(*) AS new_leads",
        "avg(label) AS avg_conversion_rate",
        f"count_if({is_top_quintile}) AS top_leads",
        f"avg(label) FILTER (WHERE {is_top_quintile}) AS top_conversion_rate",
    )
    return combine_single_rows(
        rates_df, quality(new_leads_df).select("auc")
    ).selectExpr(
        "new_leads",
        "avg_conversion_rate",
        "auc",
        f"double({literal(threshold)}) AS top_cut",
        "top_leads",
        "top_conversion_rate",
        "try_divide(top_conversion_rate, avg_conversion_rate) AS lift",
    )


def audit_high_confidence_deals(df: DataFrame) -> DataFrame:
    """Return one row summarising the outcomes of deals that scored 90% or higher on any day."""
    is_high_confidence = f"chance >= {literal(HIGH_CONFIDENCE_THRESHOLD)}"
    per_deal_df = df.groupBy("deal_id").agg(
        *exprs(
            "max(label) AS label",
            "count(*) AS days",
            f"count_if({is_high_confidence}) AS top_days",
            f"sum(weight) FILTER (WHERE {is_high_confidence}) AS top_weight",
            f"sum(weight * chance) FILTER (WHERE {is_high_confidence}) AS top_chances",
        )
    )
    return per_deal_df.selectExpr(
        f"{total('days')} AS test_deal_days",
        "count(*) AS test_deals",
        f"{total('top_days')} AS top_deal_days",
        "count_if(top_days > 0) AS top_deals",
        "count_if(top_days > 0 AND label = 1) AS top_deals_won",
        "try_divide(sum(top_chances), sum(top_weight)) AS top_predicted",
        f"{weighted_mean('label', 'top_weight')} AS top_won_rate",
    )


def compare_with_benchmark(
    df: DataFrame, benchmark_df: DataFrame, join_key: str
) -> DataFrame:
    """Return one row comparing the model's AUC with that of a benchmark `probability`, on the rows that have one."""
    scores_df = df.join(
        benchmark_df.select(join_key, "probability").dropna(), join_key
    ).selectExpr(
        "label",
        "weight",
        "stack(2, 'model', chance, 'benchmark', double(probability)) AS (rater, chance)",
    )
    counts_df = scores_df.filter("rater = 'model'").selectExpr(
        "count(*) AS cases", "count_if(label = 1) AS successes"
    )
    auc_df = quality(scores_df, ["rater"]).selectExpr(
        *(
            f"max(auc) FILTER (WHERE rater = '{rater}') AS {rater}_auc"
            for rater in ("model", "benchmark")
        )
    )
    return combine_single_rows(counts_df, auc_df)
