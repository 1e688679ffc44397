"""Recommend the next action for each open lead, open deal and idle customer, valued in USD and ranked.

The ranking shows where attention is most valuable. It does not predict the effect of an action.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.crm import (
    DAYS_WITHOUT_ACTIVITY,
    DAYS_WITHOUT_RESPONSE,
    EARLY_STAGES,
    OPTIMISM_GAP_THRESHOLD,
    NO_RESPONSE_THRESHOLD_DAYS,
    SLIPPAGE_PUSH_THRESHOLD,
)
from dealwright.functions.dates import days_before
from dealwright.functions.numbers import round_half_even
from dealwright.functions.sql import (
    exprs,
    case_when,
    is_in,
    literal,
    map_constants,
    case_by_value,
)
from dealwright.functions.text import (
    join_clauses,
    format_count,
    format_dollars,
    format_template,
)
from dealwright.operators.cleaning import STALE_LEAD_DAYS
from dealwright.operators.deal_scores import has_risk
from dealwright.operators.joins import lookup_join, combine_single_rows
from dealwright.operators.labels import DEAL_LABEL_RULE
from dealwright.operators.ordering import (
    SortOrder,
    compute_exact_quantiles,
    top,
    with_ranks,
)

# Multipliers applied to an action's value to get its priority. Hygiene actions have a weight of zero.
URGENCY_WEIGHTS = {
    "push_to_close": 1.5,
    "call_today": 1.5,
    "re_engage": 1.3,
    "reset_close_date": 1.2,
    "close_plan": 1.2,
    "unstick": 1.1,
    "follow_up": 1.0,
    "requalify": 1.0,
    "pitch_expansion": 1.0,
    "strengthen": 1.0,
    "qualify": 0.9,
    "keep_momentum": 0.8,
    "decide": 0.6,
    "nurture": 0.5,
}
HYGIENE_ACTIONS = ("retire_lead", "close_as_lost", "onboarding")

# Tie-break order for actions with equal priority.
OBJECT_ORDER = {"lead": 1, "deal": 2, "customer": 3}
RANK_PARTITION_COLUMNS = {"rank_overall": [], "rank_for_rep": ["owner_rep_id"]}

TODO_LIST_LENGTH = 5

# Columns that explain an action, as opposed to the rule inputs that selected it.
JUSTIFICATION_COLUMNS = ("reason", "figure")

# A deal is not considered on track if the rep's probability exceeds the model's by at least this many percentage points.
OVERCONFIDENCE_THRESHOLD = 15


class ActionRule(NamedTuple):
    """An action with SQL expressions for its condition, reason text and key metric.

    The first matching rule applies. Missing values are omitted from the reason text.
    """

    action: str
    applies: str
    reason: str
    figure: str = "NULL"


_LEAD_SCORE_TEXT = format_template(
    "a score of {} and grade {} ({})", round_half_even("score"), "grade", "top_reasons"
)
_DAYS_SINCE_RESPONSE_TEXT = format_count("days_since_response", "day")
_NO_RESPONSE_TEXT = format_template(
    "the buyer has not responded in {}", _DAYS_SINCE_RESPONSE_TEXT
)
_WIN_PCT = "win_probability_pct"
_WIN_30D_PCT = "100 * p_won_30d"
_PROBABILITY_GAP = f"rep_probability_pct - {_WIN_PCT}"
_IS_REP_OVERCONFIDENT = f"{_PROBABILITY_GAP} >= {OVERCONFIDENCE_THRESHOLD}"
_MODEL_VS_REP_TEXT = format_template(
    "the model gives it {}% and the rep {}%",
    round_half_even(_WIN_PCT),
    "rep_probability_pct",
)
_WEAKNESS_TEXT = case_when(
    [
        (
            _IS_REP_OVERCONFIDENT,
            format_template(
                "the rep is {} points above the model",
                round_half_even(_PROBABILITY_GAP),
            ),
        )
    ],
    format_template("a chance of {}% is not safe", round_half_even(_WIN_PCT)),
)
_TENURE_TEXT = format_template(
    "became a customer {} ago", format_count("customer_days", "day")
)

LEAD_RULES = (
    ActionRule(
        "retire_lead",
        "is_stale",
        literal(
            f"still open, but without any activity for over {STALE_LEAD_DAYS} days"
        ),
        literal(STALE_LEAD_DAYS),
    ),
    ActionRule(
        "call_today",
        "grade = 'A' AND days_since_response <= 7",
        format_template(
            "{} and quiet for only {}", _LEAD_SCORE_TEXT, _DAYS_SINCE_RESPONSE_TEXT
        ),
        "score",
    ),
    ActionRule("follow_up", "grade IN ('A', 'B')", _LEAD_SCORE_TEXT, "score"),
    ActionRule(
        "nurture", "true", format_template("only {}", _LEAD_SCORE_TEXT), "score"
    ),
)

# Blockers are evaluated first: a deal that keeps slipping needs a close plan more than a push to close.
DEAL_RULES = (
    ActionRule(
        "close_as_lost",
        f"days_since_response >= 90 OR {_WIN_PCT} < 2",
        join_clauses(
            format_template("{} without a response", _DAYS_SINCE_RESPONSE_TEXT),
            format_template("a chance of {}%", _WIN_PCT),
            format_template(
                "{} to take out of the pipeline", format_dollars("expected_amount")
            ),
        ),
        "days_since_response",
    ),
    ActionRule(
        "re_engage",
        f"days_since_response >= {NO_RESPONSE_THRESHOLD_DAYS}",
        _NO_RESPONSE_TEXT,
        "days_since_response",
    ),
    ActionRule(
        "reset_close_date",
        "is_close_date_past",
        format_template("its close date of {} has passed", "expected_close_date"),
    ),
    ActionRule(
        "close_plan",
        f"close_date_pushes >= {SLIPPAGE_PUSH_THRESHOLD}",
        format_template(
            "its close date has been changed {}",
            format_count("close_date_pushes", "time"),
        ),
        "close_date_pushes",
    ),
    ActionRule(
        "requalify",
        f"{_PROBABILITY_GAP} >= {OPTIMISM_GAP_THRESHOLD}",
        format_template("the rep is far more hopeful: {}", _MODEL_VS_REP_TEXT),
    ),
    ActionRule(
        "push_to_close",
        "p_won_30d >= 0.6",
        format_template(
            "{}% likely to be won in 30 days", round_half_even(_WIN_30D_PCT)
        ),
        _WIN_30D_PCT,
    ),
    ActionRule(
        "unstick",
        "is_stuck",
        format_template(
            "{} in {} is unusually long", format_count("days_in_stage", "day"), "stage"
        ),
        "days_in_stage",
    ),
    ActionRule(
        "follow_up",
        "days_since_activity >= 14",
        format_template(
            "nothing has been logged in {}", format_count("days_since_activity", "day")
        ),
        "days_since_activity",
    ),
    ActionRule(
        "decide",
        f"{_WIN_PCT} < 10",
        format_template(
            "a chance of {}% may not repay the effort", round_half_even(_WIN_PCT)
        ),
        _WIN_PCT,
    ),
    ActionRule(
        "qualify",
        is_in("stage", EARLY_STAGES),
        format_template("it has not got past {}", "stage"),
    ),
    ActionRule(
        "keep_momentum",
        f"{_WIN_PCT} >= 50 AND NOT {_IS_REP_OVERCONFIDENT}",
        format_template("going well: {}", _MODEL_VS_REP_TEXT),
    ),
    ActionRule(
        "strengthen",
        "true",
        format_template("nothing blocks it, but {}", _WEAKNESS_TEXT),
        f"if({_IS_REP_OVERCONFIDENT}, {_PROBABILITY_GAP}, {_WIN_PCT})",
    ),
)

CUSTOMER_RULES = (
    ActionRule("onboarding", "customer_days < 90", _TENURE_TEXT, "customer_days"),
    ActionRule(
        "pitch_expansion",
        "true",
        join_clauses(
            _TENURE_TEXT,
            format_template(
                "has bought for {}", format_dollars("lifetime_revenue_usd")
            ),
            "'has no open deal'",
        ),
        "customer_days",
    ),
)


def compute_value_benchmarks(
    deals: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Return the win rates and typical amounts used to value leads and expansions, one row per size band."""
    deals_with_band = lookup_join(
        deals, accounts.select("account_id", "size_band"), "account_id", "inner"
    )
    is_new = "deal_type = 'New Business'"
    is_expansion = "deal_type = 'Expansion'"
    has_settled = f"created_date <= {days_before(as_of, DEAL_LABEL_RULE.settle_days)}"
    win_rates = deals_with_band.selectExpr(
        f"avg(int(is_won)) FILTER (WHERE {is_new} AND {has_settled}) AS new_business_win_rate",
        f"avg(int(is_won)) FILTER (WHERE {is_expansion} AND is_closed) AS expansion_win_rate",
    )
    # A null size band represents the rollup across all bands.
    won_deals = deals_with_band.filter(
        f"is_won AND ({is_new} OR {is_expansion})"
    ).selectExpr(
        "deal_type",
        "amount_usd",
        f"explode(if({is_new}, array(size_band, NULL), array(NULL))) AS size_band",
    )
    medians = compute_exact_quantiles(
        won_deals, ["deal_type", "size_band"], "amount_usd", {"median": 0.5}
    )
    overall_medians = medians.filter("size_band IS NULL").selectExpr(
        f"max(median) FILTER (WHERE {is_new}) AS new_business_median_usd",
        f"max(median) FILTER (WHERE {is_expansion}) AS expansion_median_usd",
    )
    overall_metrics = combine_single_rows(win_rates, overall_medians).first().asDict()
    scaled_expansion = "try_divide(expansion_median_usd * typical_first_deal_usd, new_business_median_usd)"
    return (
        accounts.select("size_band")
        .distinct()
        .join(medians, "size_band", "left")
        .selectExpr(
            "size_band",
            *(
                f"double({literal(value)}) AS {name}"
                for name, value in overall_metrics.items()
            ),
            "median",
        )
        .selectExpr(
            "* EXCEPT (median)",
            "coalesce(median, new_business_median_usd) AS typical_first_deal_usd",
        )
        .selectExpr(
            "*",
            f"coalesce({scaled_expansion}, expansion_median_usd) AS typical_expansion_usd",
        )
    )


def build_lead_actions(
    scores: DataFrame, open_leads: DataFrame, leads: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Return one action per scored lead, valued as conversion probability times the value of a converted lead."""
    response_recency = open_leads.selectExpr(
        "lead_id", f"{DAYS_WITHOUT_RESPONSE} AS days_since_response"
    )
    rule_inputs = scores.join(response_recency, "lead_id").join(
        leads.select("lead_id", "is_stale"), "lead_id"
    )
    valued_leads = lookup_join(rule_inputs, benchmarks, "size_band").selectExpr(
        "*",
        "coalesce(new_business_win_rate * typical_first_deal_usd, 0) AS converted_value_usd",
    )
    detail_columns = (
        "score",
        "grade",
        "is_stale",
        "days_since_response",
        "converted_value_usd",
    )
    value_expr = "score / 100 * converted_value_usd"
    return _apply_rules(
        valued_leads,
        LEAD_RULES,
        value_expr,
        ["lead_id", "account_id", "owner_rep_id", *detail_columns],
    )


def with_close_forecast(
    scored_deals: DataFrame, close_forecast: DataFrame
) -> DataFrame:
    """Add each deal's `expected_amount` and `p_won_30d`, capping the latter at the overall win probability."""
    deal_forecasts = close_forecast.groupBy("deal_id").agg(
        *exprs(
            "max(p_won) FILTER (WHERE horizon_days = 30) AS p_won_30d",
            "max(expected_amount) FILTER (WHERE horizon_days = 90) AS expected_amount",
        )
    )
    return scored_deals.join(deal_forecasts, "deal_id").withColumn(
        "p_won_30d", F.expr("least(p_won_30d, win_probability_pct / 100)")
    )


def build_deal_actions(
    flagged_deals: DataFrame, open_deals: DataFrame, close_forecast: DataFrame
) -> DataFrame:
    """Return one action per open deal, valued as win probability times expected amount."""
    scores = flagged_deals.selectExpr(
        "deal_id",
        "win_probability_pct",
        "rep_probability_pct",
        f"{has_risk('stuck')} AS is_stuck",
    )
    rule_inputs = with_close_forecast(
        open_deals.join(scores, "deal_id"), close_forecast
    ).selectExpr(
        "*",
        f"{DAYS_WITHOUT_RESPONSE} AS days_since_response",
        f"{DAYS_WITHOUT_ACTIVITY} AS days_since_activity",
    )
    passthrough_columns = (
        "deal_id",
        "account_id",
        "owner_rep_id",
        "stage",
        "win_probability_pct",
        "rep_probability_pct",
        "p_won_30d",
        "expected_amount",
        "days_since_response",
        "days_since_activity",
        "is_close_date_past",
        "close_date_pushes",
        "is_stuck",
    )
    return _apply_rules(
        rule_inputs,
        DEAL_RULES,
        "win_probability_pct / 100 * expected_amount",
        passthrough_columns,
    )


def build_customer_actions(
    customers: DataFrame, open_deals: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Return one action per customer without an open deal. Other customers are already covered by deal actions."""
    idle_customers = customers.join(
        open_deals.select("account_id").distinct(), "account_id", "left_anti"
    )
    return _apply_rules(
        lookup_join(idle_customers, benchmarks, "size_band"),
        CUSTOMER_RULES,
        "coalesce(expansion_win_rate * typical_expansion_usd, 0)",
        ("account_id", "owner_rep_id", "size_band", "customer_days"),
    )


def _apply_rules(
    df: DataFrame,
    rules: Sequence[ActionRule],
    value_expr: str,
    passthrough_columns: Sequence[str],
) -> DataFrame:
    action_expr = case_when((rule.applies, literal(rule.action)) for rule in rules)
    is_hygiene = is_in("action", HYGIENE_ACTIONS)
    return df.selectExpr("*", f"{action_expr} AS action").selectExpr(
        *passthrough_columns,
        "action",
        f"if({is_hygiene}, 'hygiene', 'revenue') AS category",
        f"if({is_hygiene}, 0, {value_expr}) AS value_usd",
        f"{case_by_value('action', {rule.action: rule.reason for rule in rules})} AS reason",
        f"double({case_by_value('action', {rule.action: rule.figure for rule in rules})}) AS figure",
    )


def prioritise_actions(
    actions: DataFrame, object_type: str, key_column: str
) -> DataFrame:
    """Project one object type's actions onto the common schema, with priority computed as value times urgency."""
    urgency = map_constants("action", URGENCY_WEIGHTS, default=0.0)
    return actions.selectExpr(
        f"{literal(object_type)} AS object_type",
        f"{key_column} AS object_id",
        "account_id",
        "owner_rep_id",
        "action",
        "category",
        *JUSTIFICATION_COLUMNS,
        "rint(value_usd) AS value_usd",
        f"{urgency} AS urgency",
        f"rint(value_usd * {urgency}) AS priority",
    )


def with_owner(actions: DataFrame, reps: DataFrame) -> DataFrame:
    """Add the owner's name and status, and a reassignment note if the rep has left. Unknown reps default to active."""
    owners = reps.selectExpr(
        "rep_id AS owner_rep_id", "name AS owner_name", "is_active AS owner_is_active"
    )
    reassignment_reason = format_template(
        "{}. Reassign it: {} has left", "reason", "owner_name"
    )
    return (
        lookup_join(actions, owners, "owner_rep_id")
        .fillna({"owner_is_active": True})
        .withColumn(
            "reason", F.expr(f"if(owner_is_active, reason, {reassignment_reason})")
        )
    )


def rank_actions(actions: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Build the output table from prioritised actions with owners, ranking revenue actions overall and per rep."""
    enriched_actions = lookup_join(
        actions, accounts.select("account_id", "account_name"), "account_id"
    )
    return _select_output_columns(
        with_ranks(enriched_actions, _priority_order(), RANK_PARTITION_COLUMNS), as_of
    )


def with_rank_for_rep(actions: DataFrame) -> DataFrame:
    """Add only the `rank_for_rep` column, as computed by `rank_actions`."""
    ranked_actions = with_ranks(
        actions,
        _priority_order(),
        {"rank_for_rep": RANK_PARTITION_COLUMNS["rank_for_rep"]},
    )
    return ranked_actions.selectExpr(
        *actions.columns, _revenue_rank_expr("rank_for_rep")
    )


def get_top_actions(
    actions: DataFrame, accounts: DataFrame, as_of: date, limit: int
) -> DataFrame:
    """Return the top `limit` rows of `rank_actions` without ranking the rest, which cannot affect their ranks."""
    top_actions = top(
        actions.filter("category = 'revenue'"), _priority_order(), limit
    ).selectExpr(
        "*",
        "position AS rank_overall",
        "rank() OVER (PARTITION BY owner_rep_id ORDER BY position) AS rank_for_rep",
    )
    return _select_output_columns(
        top_actions.join(
            accounts.select("account_id", "account_name"), "account_id", "left"
        ),
        as_of,
    )


def _priority_order() -> SortOrder:
    revenue_first = F.expr("category = 'hygiene'")
    return [
        revenue_first,
        F.desc("priority"),
        F.expr(map_constants("object_type", OBJECT_ORDER)),
        "object_id",
    ]


def _revenue_rank_expr(rank: str) -> str:
    return f"if(category = 'revenue', bigint({rank}), NULL) AS {rank}"


def _select_output_columns(ranked_actions: DataFrame, as_of: date) -> DataFrame:
    return ranked_actions.selectExpr(
        f"{literal(as_of)} AS as_of_date",
        "object_type",
        "object_id",
        "account_id",
        "account_name",
        "owner_rep_id",
        "owner_name",
        "owner_is_active",
        "action",
        "category",
        "reason",
        "value_usd",
        "urgency",
        "priority",
        *map(_revenue_rank_expr, RANK_PARTITION_COLUMNS),
    )


def get_top_priority_deals(actions: DataFrame, limit: int) -> DataFrame:
    """Return the deals with the highest-priority revenue actions, along with their `position`."""
    deal_actions = actions.filter(
        "object_type = 'deal' AND category = 'revenue'"
    ).selectExpr("object_id AS deal_id", "action", "reason", "value_usd", "priority")
    return top(deal_actions, [F.desc("priority"), "deal_id"], limit)


def summarise_actions(actions: DataFrame) -> DataFrame:
    """Return the count, total value and inactive-owner count per action. The result has at most 17 rows."""
    importance_order = (
        "ORDER BY category = 'hygiene', value_usd DESC, actions DESC, action"
    )
    return (
        actions.groupBy("category", "action")
        .agg(
            *exprs(
                "count(*) AS actions",
                "sum(value_usd) AS value_usd",
                "count_if(NOT owner_is_active) AS owner_left",
                "count_if(NOT owner_is_active AND object_type = 'customer') AS owner_left_customers",
            )
        )
        .selectExpr("*", f"row_number() OVER ({importance_order}) AS position")
    )


def build_todo_lists(actions: DataFrame) -> DataFrame:
    """Return each active rep's top revenue actions and full workload totals, flagging the busiest rep by value."""
    workload = actions.filter("category = 'revenue' AND owner_is_active")
    rep_totals = workload.groupBy("owner_rep_id").agg(
        *exprs("count(*) AS owner_actions", "sum(value_usd) AS owner_value_usd")
    )
    busiest_rep_id = rep_totals.selectExpr(
        "min_by(owner_rep_id, struct(-owner_value_usd, owner_rep_id))"
    ).scalar()
    return (
        workload.filter(f"rank_for_rep <= {TODO_LIST_LENGTH}")
        .join(rep_totals, "owner_rep_id")
        .select(
            "owner_rep_id",
            "owner_name",
            "rank_for_rep",
            "object_type",
            "object_id",
            "account_name",
            "action",
            "value_usd",
            "priority",
            "owner_actions",
            "owner_value_usd",
            (F.col("owner_rep_id") == busiest_rep_id).alias("is_busiest"),
        )
    )
