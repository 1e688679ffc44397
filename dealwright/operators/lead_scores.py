"""Lead model features, and the scores, grades and reasons derived from conversion probabilities."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.numbers import log_scale, to_percent
from dealwright.functions.sql import case_when, literal, map_constants
from dealwright.functions.text import (
    format_count,
    join_list,
    format_template,
    split_list,
)
from dealwright.models.inputs import ScoreFactor, FeatureSpec
from dealwright.operators.joins import lookup_join
from dealwright.operators.ordering import top

# Minimum score for each grade; anything lower is a D.
GRADE_THRESHOLDS = {"A": 40, "B": 25, "C": 12}

CALIBRATION_EDGES = (0.0, 0.1, 0.2, 0.3, 0.45, 1.0)

TOP_LEADS = 15
TOP_EFFECTS_PER_DIRECTION = 6

INPUTS = FeatureSpec(
    categories=("source", "industry", "size_band", "region", "seniority"),
    numbers={
        "is_existing_customer": "int(is_existing_customer)",
        "job_title_missing": "int(job_title_missing)",
        "age_log": log_scale("least(days_since_created, 180)"),
        "touches_log": log_scale("touches_total"),
        "days_since_touch": "int(least(coalesce(days_since_last_touch, days_since_created), 90))",
        "responses_log": log_scale("buyer_responses_total"),
        "responses_7d_log": log_scale("buyer_responses_7d"),
        "days_since_response": "int(least(coalesce(days_since_buyer_response, 90), 90))",
        "meetings_log": log_scale("meetings_total"),
    },
)

INPUT_LABELS = {
    "source": "Lead source",
    "industry": "Industry",
    "size_band": "Company size",
    "region": "Region",
    "seniority": "Contact seniority",
    "is_existing_customer": "Company has bought before",
    "job_title_missing": "No job title on record",
    "age_log": "Time since arrival",
    "touches_log": "Touches by the rep",
    "days_since_touch": "Time since the last touch",
    "responses_log": "Buyer responses so far",
    "responses_7d_log": "Buyer responses in the last week",
    "days_since_response": "Time since the last response",
    "meetings_log": "Meetings so far",
}


def _category_factor(category: str, template: str) -> ScoreFactor:
    """Build a factor for a categorical feature, replacing semicolons because they delimit the published reasons."""
    return ScoreFactor(
        category,
        [category],
        format_template(template, f"replace({category}, ';', ',')"),
    )


FACTORS = (
    _category_factor("source", "came in through {}"),
    _category_factor("industry", "industry is {}"),
    _category_factor("size_band", "company size is {}"),
    _category_factor("region", "based in {}"),
    _category_factor("seniority", "contact's seniority is {}"),
    ScoreFactor(
        "customer",
        ["is_existing_customer"],
        "if(is_existing_customer, 'has bought before', 'has not bought yet')",
    ),
    ScoreFactor(
        "job_title",
        ["job_title_missing"],
        "if(job_title_missing, 'job title unknown', 'job title on record')",
    ),
    ScoreFactor(
        "age",
        ["age_log"],
        format_template("open for {}", format_count("days_since_created", "day")),
    ),
    ScoreFactor(
        "rep_effort",
        ["touches_log", "days_since_touch"],
        format_template(
            "{}, the last {} ago",
            format_count("touches_total", "rep touch", "rep touches"),
            format_count("days_since_last_touch", "day"),
            if_null="no rep touches yet",
        ),
    ),
    ScoreFactor(
        "engagement",
        ["responses_log", "responses_7d_log", "days_since_response", "meetings_log"],
        format_template(
            "{} and {}, last heard from {} ago",
            format_count("buyer_responses_total", "buyer response"),
            format_count("meetings_total", "meeting"),
            format_count("days_since_buyer_response", "day"),
            if_null="no buyer responses yet",
        ),
    ),
)


def with_grade(predictions: DataFrame) -> DataFrame:
    """Replace the `chance` probability with a `score` from 0 to 100 and a `grade` from A to D."""
    grade_expr = case_when(
        (
            (f"score >= {min_score}", literal(grade))
            for grade, min_score in GRADE_THRESHOLDS.items()
        ),
        "'D'",
    )
    return predictions.selectExpr(
        "* EXCEPT (chance)", f"{to_percent('chance')} AS score"
    ).selectExpr("*", f"{grade_expr} AS grade")


def build_score_table(
    scored_leads: DataFrame, leads: DataFrame, as_of: date, model_kind: str
) -> DataFrame:
    """Build the published table of open leads with their scores, grades, reasons and current owners."""
    reasons_expr = "transform(reasons, it -> concat(if(it.effect = 'raises', '+ ', '- '), it.detail))"
    return scored_leads.join(
        leads.select("lead_id", "owner_rep_id"), "lead_id"
    ).selectExpr(
        f"{literal(as_of)} AS as_of_date",
        "lead_id",
        "account_id",
        "owner_rep_id",
        "source",
        "industry",
        "size_band",
        "days_since_created",
        "buyer_responses_total",
        "score",
        "grade",
        f"{join_list(reasons_expr)} AS top_reasons",
        f"{literal(model_kind)} AS model",
    )


def count_by_grade(scores: DataFrame) -> DataFrame:
    """Count open leads per grade, omitting grades with no leads."""
    return scores.groupBy("grade").agg(F.expr("count(*) AS leads"))


def top_leads(scores: DataFrame, accounts: DataFrame, reps: DataFrame) -> DataFrame:
    """Return the top-scoring leads that have a known owner, with account and owner names and an array of reasons."""
    with_owner = lookup_join(
        scores,
        reps.selectExpr("rep_id AS owner_rep_id", "name AS owner_name"),
        "owner_rep_id",
        "inner",
    )
    top_scores = top(with_owner, [F.desc("score"), "lead_id"], TOP_LEADS)
    return top_scores.join(
        accounts.select("account_id", "account_name"), "account_id"
    ).selectExpr(
        "position",
        "lead_id",
        "account_name",
        "owner_name",
        "source",
        "industry",
        "size_band",
        "days_since_created",
        "score",
        "grade",
        f"{split_list('top_reasons')} AS top_reasons",
    )


def get_top_feature_effects(effects: DataFrame) -> DataFrame:
    """Return the features that raise and lower scores most, with display labels. `effects` has one row per feature."""
    rank_window = Window.orderBy(F.desc("effect"), "feature")
    category_label = case_when(
        (
            f"startswith(feature, {literal(category + '_')})",
            format_template(
                INPUT_LABELS[category] + ": {}", f"substr(feature, {len(category) + 2})"
            ),
        )
        for category in INPUTS.categories
    )
    return (
        effects.withColumns(
            {
                "place": F.row_number().over(rank_window),
                "inputs": F.expr("count(*) OVER ()"),
            }
        )
        .filter(
            f"place <= {TOP_EFFECTS_PER_DIRECTION} OR place > inputs - {TOP_EFFECTS_PER_DIRECTION}"
        )
        .selectExpr(
            "row_number() OVER (ORDER BY place) AS position",
            f"if(place <= {TOP_EFFECTS_PER_DIRECTION}, 'top', 'bottom') AS side",
            "feature",
            "effect",
            f"coalesce({category_label}, {map_constants('feature', INPUT_LABELS)}) AS label",
        )
    )
