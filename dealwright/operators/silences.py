"""Detect periods with no buyer response on open deals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.crm import NO_RESPONSE_THRESHOLD_DAYS


def response_days(activity_facts: DataFrame) -> DataFrame:
    """Collect the distinct buyer response dates per deal. Duplicate activities don't affect the result."""
    return (
        activity_facts.filter("is_response")
        .groupBy("deal_id")
        .agg(F.collect_set("activity_date").alias("response_days"))
    )


def build_silence_alerts(deals: DataFrame) -> DataFrame:
    """Return one alert per no-response period that reached 21 days while the deal was open.

    `deals` must have `first_day`, `last_day` and `response_days` (null if there are no responses). A period starts
    on `first_day` and on every open day with a response. `ended_on` is the start of the next period.
    """
    later_responses = "filter(coalesce(response_days, array()), day -> day > first_day AND day <= last_day)"
    periods_expr = "inline(transform(starts, (day, n) -> struct(day AS silent_since, get(starts, n + 1) AS ended_on)))"
    return (
        deals.selectExpr(
            "deal_id",
            "last_day",
            f"sort_array(array_append({later_responses}, first_day)) AS starts",
        )
        .selectExpr("deal_id", "last_day", periods_expr)
        .selectExpr("*", f"silent_since + {NO_RESPONSE_THRESHOLD_DAYS} AS alert_date")
        .filter("alert_date <= coalesce(ended_on - 1, last_day)")
        .select("deal_id", "silent_since", "alert_date", "ended_on")
    )
