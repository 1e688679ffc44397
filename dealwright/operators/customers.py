"""Customer segmentation: clustering features, segment profiles and segment names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.crm import weighted_amount
from dealwright.functions.dates import days_between
from dealwright.functions.numbers import log_scale, total
from dealwright.functions.sql import exprs, case_when, literal, map_constants
from dealwright.functions.text import format_template
from dealwright.operators import engagement
from dealwright.operators.joins import union_all
from dealwright.operators.ordering import compute_exact_quantiles

# An unknown size band defaults to Mid-Market.
SIZE_BAND_ORDINALS = {"SMB": 1, "Mid-Market": 2, "Enterprise": 3}

FEATURES = {
    "z_revenue": log_scale("lifetime_revenue_usd"),
    "z_won_deals": "won_deals",
    "z_days_since_last_win": "coalesce(days_since_last_win, 0)",
    "z_customer_days": "coalesce(customer_days, 0)",
    "z_activity": log_scale("activities_90d"),
    "z_responses": log_scale("buyer_responses_90d"),
    "z_open_value": log_scale("open_value_usd"),
    "z_size": map_constants("size_band", SIZE_BAND_ORDINALS, default=2),
}

# The first matching rule names a segment (default 'Core'). Revenue thresholds are quantiles over all customers.
REVENUE_QUANTILES = {"low_revenue": 0.4, "high_revenue": 0.6}
SEGMENT_RULES = {
    "Expanding": "open_deals_share >= 0.5",
    "Repeat buyers": "won_deals_mean >= 1.5",
    "New customers": "days_since_last_win_median <= 90",
    "High-value": "revenue_median >= high_revenue",
    "Small": "revenue_median <= low_revenue",
}
IS_ENGAGED = "activities_90d_median >= 5"

_MEDIANS = {
    "revenue_median": "lifetime_revenue_usd",
    "days_since_last_win_median": "days_since_last_win",
    "activities_90d_median": "activities_90d",
}


def customers(accounts: DataFrame, deals: DataFrame, as_of: date) -> DataFrame:
    """Return the cleaned accounts that have a won deal, with their lifetime revenue and recency."""
    win_stats = (
        deals.filter("is_won")
        .groupBy("account_id")
        .agg(
            *exprs(
                f"{total('amount_usd')} AS revenue",
                "count(*) AS won_deals",
                "max(closed_date) AS last_win",
            )
        )
    )
    return accounts.join(win_stats, "account_id").selectExpr(
        "account_id",
        "account_name",
        "industry",
        "size_band",
        "region",
        "owner_rep_id",
        "customer_since",
        "revenue AS lifetime_revenue_usd",
        "won_deals",
        f"{days_between('customer_since', literal(as_of))} AS customer_days",
        f"{days_between('last_win', literal(as_of))} AS days_since_last_win",
    )


def with_engagement_and_pipeline(
    customers_df: DataFrame, facts: DataFrame, scored_deals: DataFrame, as_of: date
) -> DataFrame:
    """Add each customer's recent engagement and the number and model-weighted value of its open deals."""
    recent_engagement = engagement.totals(
        facts.filter(engagement.is_recent(as_of)), "account_id", as_of
    )
    open_pipeline = scored_deals.groupBy("account_id").agg(
        *exprs(
            "count(*) AS open_deals",
            f"sum({weighted_amount('win_probability_pct')}) AS open_value_usd",
        )
    )
    metric_columns = (
        "activities_90d",
        "buyer_responses_90d",
        "open_deals",
        "open_value_usd",
    )
    return (
        customers_df.join(recent_engagement, "account_id", "left")
        .join(open_pipeline, "account_id", "left")
        .selectExpr(
            *customers_df.columns,
            *(f"coalesce({column}, 0) AS {column}" for column in metric_columns),
        )
    )


def with_z_scores(profiles: DataFrame) -> DataFrame:
    """Add a z-score column for each of the `FEATURES`. Constant features get a z-score of 0."""
    feature_stats = profiles.selectExpr(
        *(
            f"struct(avg({feature}), if(min({feature}) < max({feature}), stddev_pop({feature}), NULL))"
            for feature in FEATURES.values()
        )
    ).first()
    z_score_exprs = (
        (
            f"({feature} - ({literal(mean)})) / {literal(stddev)} AS {name}"
            if stddev
            else f"0D AS {name}"
        )
        for (name, feature), (mean, stddev) in zip(
            FEATURES.items(), feature_stats, strict=True
        )
    )
    return profiles.selectExpr("*", *z_score_exprs)


def segment_profiles(clustered: DataFrame) -> DataFrame:
    """Return one row per `cluster` with summary statistics, a name, and an ID ranked by descending total revenue.

    The window functions run only on these few aggregated rows.
    """
    cluster_stats = clustered.groupBy("cluster").agg(
        *exprs(
            "count(*) AS customers",
            "sum(lifetime_revenue_usd) AS revenue_total",
            "avg(won_deals) AS won_deals_mean",
            "avg(int(open_deals > 0)) AS open_deals_share",
            "avg(int(size_band = 'Enterprise')) AS enterprise_share",
            "min(account_id) AS first_account_id",
        )
    )
    segment_type = case_when(
        ((condition, literal(name)) for name, condition in SEGMENT_RULES.items()),
        "'Core'",
    )
    name_occurrence = "row_number() OVER (PARTITION BY name ORDER BY segment_id)"
    return (
        cluster_stats.join(
            F.broadcast(_compute_cluster_quantiles(clustered)), "cluster"
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY revenue_total DESC, first_account_id) AS segment_id",
            format_template(
                "{} - {}", segment_type, f"if({IS_ENGAGED}, 'engaged', 'quiet')"
            )
            + " AS name",
        )
        .selectExpr("*", f"nullif({name_occurrence}, 1) AS repeat")
        .selectExpr(
            "cluster",
            "segment_id",
            f"concat(name, {format_template(' ({})', 'repeat', if_null='')}) AS segment_name",
            "customers",
            "revenue_median",
            "revenue_total",
            "won_deals_mean",
            "days_since_last_win_median",
            "activities_90d_median",
            "open_deals_share",
            "enterprise_share",
        )
    )


def with_segment(clustered: DataFrame, profiles: DataFrame, as_of: date) -> DataFrame:
    """Add each customer's segment and select the output columns. `profiles` has one row per cluster."""
    return clustered.join(
        F.broadcast(profiles.select("cluster", "segment_id", "segment_name")), "cluster"
    ).selectExpr(
        f"{literal(as_of)} AS as_of_date", f"* EXCEPT (cluster, {', '.join(FEATURES)})"
    )


def _compute_cluster_quantiles(clustered: DataFrame) -> DataFrame:
    """Compute per-cluster medians and global revenue thresholds in a single exact-quantile pass."""
    stack_args = ", ".join(
        f"{literal(name)}, double({column})" for name, column in _MEDIANS.items()
    )
    per_cluster = clustered.selectExpr(
        "cluster", f"stack({len(_MEDIANS)}, {stack_args}) AS (measure, value)"
    )
    overall = clustered.selectExpr(
        "'all_revenue' AS measure", "lifetime_revenue_usd AS value"
    )
    quantiles = compute_exact_quantiles(
        union_all([per_cluster, overall]),
        ["cluster", "measure"],
        "value",
        {"median": 0.5, **REVENUE_QUANTILES},
    )
    return (
        quantiles.groupBy("cluster")
        .agg(
            *exprs(
                *(
                    f"max(median) FILTER (WHERE measure = {literal(name)}) AS {name}"
                    for name in _MEDIANS
                ),
                *(
                    f"max({name}) FILTER (WHERE measure = 'all_revenue') AS {name}"
                    for name in REVENUE_QUANTILES
                ),
            )
        )
        .selectExpr(
            "cluster",
            *_MEDIANS,
            *(f"max({name}) OVER () AS {name}" for name in REVENUE_QUANTILES),
        )
    )
