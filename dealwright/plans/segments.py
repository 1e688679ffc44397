"""Customer profiles and k-means segmentation."""

from pyspark.sql import DataFrame

from dealwright.models import kmeans
from dealwright.models.batches import cached_batches
from dealwright.models.kmeans import Clustering, Coreset
from dealwright.models.silhouette import mean_silhouettes
from dealwright.operators import customers
from dealwright.plans import base, deals
from dealwright.plans.analysis import Analysis, derived
from dealwright.sources.scratch import materialize, create_local_df

NUM_SEGMENTS = 5
CANDIDATE_SEGMENT_COUNTS = range(3, 8)

FEATURE_COLUMNS = tuple(customers.FEATURES)


@derived(stored_in="customer_segments")
def customer_accounts(analysis: Analysis) -> DataFrame:
    """Return accounts that have a won deal, with their revenue and recency."""
    return customers.customers(
        base.clean_accounts(analysis), base.tidy_deals(analysis), analysis.as_of
    )


@derived()
def customer_profiles(analysis: Analysis) -> DataFrame:
    """Enrich customer accounts with engagement and open pipeline metrics."""
    scored_df = deals.rated(analysis).select(
        "deal_id", "amount_usd", "win_probability_pct"
    )
    account_deals_df = scored_df.join(
        deals.open_deals(analysis).select("deal_id", "account_id"), "deal_id"
    )
    facts = base.recent_activity_facts(analysis, "account_id")
    return materialize(
        customers.with_engagement_and_pipeline(
            customer_accounts(analysis), facts, account_deals_df, analysis.as_of
        )
    )


@derived()
def standardised(analysis: Analysis) -> DataFrame:
    """Add standardised clustering features (z-scores) to the customer profiles."""
    return customers.with_z_scores(customer_profiles(analysis))


@derived()
def _points(analysis: Analysis) -> tuple[DataFrame, Coreset]:
    points = materialize(
        kmeans.distinct_points(standardised(analysis), "account_id", FEATURE_COLUMNS)
    )
    return points, kmeans.draw_coreset(points, FEATURE_COLUMNS)


@derived()
def clustering(analysis: Analysis) -> Clustering | None:
    """Fit k-means with k = min(`NUM_SEGMENTS`, distinct feature vectors). Return None if there are no customers."""
    points, coreset = _points(analysis)
    k = min(NUM_SEGMENTS, len(coreset.weights))
    with cached_batches(points) as batches:
        return (
            kmeans.fit_kmeans(batches, FEATURE_COLUMNS, coreset, [k])[k] if k else None
        )


@derived()
def silhouette_sweep(analysis: Analysis) -> DataFrame:
    """Compute cost and mean silhouette score for each candidate k below the number of distinct feature vectors."""
    points, coreset = _points(analysis)
    k_values = [k for k in CANDIDATE_SEGMENT_COUNTS if k < len(coreset.weights)]
    with cached_batches(points) as batches:
        models = kmeans.fit_kmeans(batches, FEATURE_COLUMNS, coreset, k_values)
        silhouettes = (
            mean_silhouettes(
                batches, FEATURE_COLUMNS, coreset, [models[k] for k in k_values]
            )
            if k_values
            else []
        )
    num_customers = customer_profiles(analysis).count()
    rows = [
        (k, num_customers, k == NUM_SEGMENTS, models[k].cost, score)
        for k, score in zip(k_values, silhouettes, strict=True)
    ]
    return create_local_df(
        analysis.spark,
        rows,
        "k int, customers bigint, is_used boolean, cost double, silhouette double",
    )


@derived()
def clustered(analysis: Analysis) -> DataFrame:
    """Assign a cluster index to each customer."""
    model = clustering(analysis)
    return standardised(analysis).selectExpr(
        "*", f"{model.cluster_of(FEATURE_COLUMNS) if model else 0} AS cluster"
    )


@derived()
def cluster_profiles(analysis: Analysis) -> DataFrame:
    """Return each cluster's segment ID, name and summary statistics."""
    return materialize(customers.segment_profiles(clustered(analysis)))


@derived(stored_in="segment_profiles")
def segment_profiles(analysis: Analysis) -> DataFrame:
    """Return each segment's name and summary statistics."""
    return cluster_profiles(analysis).drop("cluster")


@derived(stored_in="customer_segments")
def customer_segments(analysis: Analysis) -> DataFrame:
    """Return each customer's profile and assigned segment."""
    return customers.with_segment(
        clustered(analysis), cluster_profiles(analysis), analysis.as_of
    )
