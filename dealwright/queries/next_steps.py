"""Next-best-action recommendations for leads, deals and customers."""

from pyspark.sql import DataFrame, SparkSession

from dealwright.operators import actions, explanations, reports
from dealwright.plans import base, deals, recommendations, segments
from dealwright.plans.analysis import Analysis
from dealwright.sources.scratch import materialize


def action_value_benchmarks(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return win rates and typical first and expansion deal amounts by company size, used to value actions."""
    return recommendations.benchmarks(Analysis.of(spark, export_dir))


def lead_actions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the recommended action for each open lead, with its value and supporting facts."""
    return recommendations.lead_actions(Analysis.of(spark, export_dir)).drop(
        *actions.JUSTIFICATION_COLUMNS
    )


def deal_actions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the recommended action for each open deal, with its value and supporting facts."""
    return recommendations.deal_actions(Analysis.of(spark, export_dir)).drop(
        *actions.JUSTIFICATION_COLUMNS
    )


def customer_actions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Recommend an onboarding check or an expansion pitch for each customer without an open deal."""
    analysis = Analysis.of(spark, export_dir)
    customers_df, benchmarks_df = analysis.together(
        segments.customer_accounts, recommendations.benchmarks
    )
    open_deals_df = base.deal_days_on(analysis, base.export_day(analysis))
    return actions.build_customer_actions(
        customers_df, open_deals_df, benchmarks_df
    ).drop(*actions.JUSTIFICATION_COLUMNS)


def deal_explanations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Describe each open deal: risks with their metrics, next action and rationale, and rep vs. model probability."""
    analysis = Analysis.of(spark, export_dir)
    return explanations.build_deal_explanations(
        *analysis.together(deals.flagged, recommendations.deal_priorities)
    )


def action_explanations(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every lead, deal and customer action with a display title and a reason citing its supporting facts."""
    analysis = Analysis.of(spark, export_dir)
    actions_df, customers_df = analysis.together(
        recommendations.justified_actions, segments.customer_segments
    )
    return explanations.build_action_explanations(
        actions.with_rank_for_rep(actions_df), customers_df
    )


def action_agenda(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every revenue action as a human-readable agenda item for its owner, in priority order."""
    return explanations.build_agenda(
        recommendations.ranked_actions(Analysis.of(spark, export_dir))
    )


def action_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the count and value of actions by type, and the number whose owner has left the company."""
    return actions.summarise_actions(
        recommendations.owned_actions(Analysis.of(spark, export_dir))
    )


def top_actions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the 15 highest-value actions across all reps."""
    analysis = Analysis.of(spark, export_dir)
    actions_df = recommendations.owned_actions(analysis)
    return actions.get_top_actions(
        actions_df, base.tidy_accounts(analysis), analysis.as_of, reports.TOP_ACTIONS
    )


def rep_todo_lists(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each active rep's five highest-value actions, with reps ranked by value at stake."""
    return actions.build_todo_lists(
        materialize(recommendations.ranked_actions(Analysis.of(spark, export_dir)))
    )
