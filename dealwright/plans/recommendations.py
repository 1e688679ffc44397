"""Next best action recommendations for leads, deals and customers."""

from pyspark.sql import DataFrame

from dealwright.operators import actions
from dealwright.operators.joins import union_all
from dealwright.plans import base, deals, leads, revenue, segments
from dealwright.plans.analysis import Analysis, derived


@derived()
def benchmarks(analysis: Analysis) -> DataFrame:
    """Compute win rates and typical deal amounts by company size."""
    return actions.compute_value_benchmarks(
        base.tidy_deals(analysis), base.tidy_accounts(analysis), analysis.as_of
    )


@derived()
def lead_actions(analysis: Analysis) -> DataFrame:
    """Recommend one action per open lead."""
    return actions.build_lead_actions(
        *analysis.together(
            leads.scores, leads.open_leads, base.lead_staleness, benchmarks
        )
    )


@derived()
def deal_actions(analysis: Analysis) -> DataFrame:
    """Recommend one action per open deal."""
    return actions.build_deal_actions(
        *analysis.together(deals.flagged, deals.open_deals, revenue.close_forecast)
    )


@derived()
def customer_actions(analysis: Analysis) -> DataFrame:
    """Recommend one action per customer without an open deal."""
    return actions.build_customer_actions(
        *analysis.together(segments.customer_accounts, deals.open_deals, benchmarks)
    )


@derived(stored_in="next_best_actions")
def deal_priorities(analysis: Analysis) -> DataFrame:
    """Return deal actions with priority and owner. Unlike ranks, these don't depend on lead or customer actions."""
    return actions.with_owner(
        actions.prioritise_actions(deal_actions(analysis), "deal", "deal_id"),
        base.clean_reps(analysis),
    )


@derived()
def justified_actions(analysis: Analysis) -> DataFrame:
    """Return all actions with priority, owner and the internal `figure` column (each reason's leading number)."""
    lead_actions_df, deal_actions_df, customer_actions_df = analysis.together(
        lead_actions, deal_actions, customer_actions
    )
    all_actions_df = union_all(
        [
            actions.prioritise_actions(lead_actions_df, "lead", "lead_id"),
            actions.prioritise_actions(deal_actions_df, "deal", "deal_id"),
            actions.prioritise_actions(customer_actions_df, "customer", "account_id"),
        ]
    )
    return actions.with_owner(all_actions_df, base.clean_reps(analysis))


@derived(stored_in="next_best_actions")
def owned_actions(analysis: Analysis) -> DataFrame:
    """Return all actions with priority and owner."""
    return justified_actions(analysis).drop("figure")


@derived(stored_in="next_best_actions")
def ranked_actions(analysis: Analysis) -> DataFrame:
    """Rank all actions, both overall and per rep."""
    return actions.rank_actions(
        owned_actions(analysis), base.tidy_accounts(analysis), analysis.as_of
    )
