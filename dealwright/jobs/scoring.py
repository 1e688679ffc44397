"""Steps 3 and 4: backtest both model types, refit the better one, and score open leads and deals."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row

from dealwright.jobs.reporting import report
from dealwright.models import evaluation
from dealwright.models.boosting import NUM_TREES
from dealwright.models.selection import BASELINE, ModelComparison
from dealwright.operators import deal_scores, labels, lead_scores
from dealwright.plans import deals, leads
from dealwright.plans.analysis import Analysis
from dealwright.session import run_concurrently
from dealwright.sources.metrics import Metric, save_metrics


def score_leads(
    analysis: Analysis, benchmark_path: str | None = None, trees: int = NUM_TREES
) -> DataFrame:
    """Score open leads and write the scores, score drivers, and backtest reports and metrics.

    `benchmark_path` is an optional Parquet path with `lead_id` and an external `probability`, used only for evaluation.
    """
    comparison, effects, _ = analysis.together(
        partial(leads.comparison, trees=trees), leads.effects, leads.open_leads
    )
    preds = comparison.test_chances
    scored_df, reports = _score_and_report(
        analysis,
        partial(leads.scores_by, analysis, comparison.choice),
        {
            "lead_model_comparison": lambda: comparison.table("leads"),
            "lead_calibration": lambda: evaluation.calibration(
                preds, lead_scores.CALIBRATION_EDGES, "lead"
            ),
            "lead_arrival_lift": lambda: evaluation.compute_creation_day_lift(
                evaluation.get_creation_day_snapshots(preds)
            ),
            "lead_score_drivers": lambda: effects,
        },
    )
    published_df = analysis.publish("lead_scores", scored_df)

    [lift] = reports["lead_arrival_lift"]
    metrics = _build_backtest_metrics(
        analysis, comparison, labels.LEAD_LABEL_RULE, benchmark_path
    ) | {
        "test_leads": comparison.test_entities,
        "auc_at_creation": lift.auc,
        "top20_conversion_rate": lift.top_conversion_rate,
        "avg_conversion_rate": lift.avg_conversion_rate,
    }
    save_metrics(analysis.warehouse, "lead_scoring", analysis.as_of, metrics)
    return published_df


def score_deals(
    analysis: Analysis, benchmark_path: str | None = None, trees: int = NUM_TREES
) -> DataFrame:
    """Score open deals and write the scores and backtest reports and metrics, including the selected model type.

    `benchmark_path` is an optional Parquet path with `deal_id` and an external `probability`, used only for evaluation.
    """
    comparison, *_ = analysis.together(
        partial(deals.comparison, trees=trees),
        deals.logistic_model,
        deals.rows_to_score,
        deals.stuck_thresholds,
    )
    preds = comparison.test_chances
    rep_preds = deal_scores.rep_test_chances(
        labels.select_backtest_rows(deals.labelled(analysis))
    )
    scored_df, reports = _score_and_report(
        analysis,
        partial(deals.scores_by, analysis, comparison.choice),
        {
            "deal_model_comparison": lambda: comparison.table("deals"),
            "deal_calibration": lambda: evaluation.calibration(
                preds, deal_scores.CALIBRATION_EDGES, "deal"
            ),
            "deal_top_band_audit": lambda: evaluation.audit_high_confidence_deals(
                preds
            ),
            "rep_probability_metrics": lambda: evaluation.evaluate_with_counts(
                rep_preds, "deal"
            ),
            "rep_probability_calibration": lambda: evaluation.calibration(
                rep_preds, deal_scores.REP_CALIBRATION_EDGES, "deal"
            ),
        },
    )
    published_df = analysis.publish("deal_scores", scored_df)

    [rep_metrics], [audit] = (
        reports["rep_probability_metrics"],
        reports["deal_top_band_audit"],
    )
    metrics = _build_backtest_metrics(
        analysis, comparison, labels.DEAL_LABEL_RULE, benchmark_path
    ) | {
        "test_deals": comparison.test_entities,
        "rep_auc": rep_metrics.auc,
        "rep_log_loss": rep_metrics.log_loss,
        "rep_brier": rep_metrics.brier,
        "p90_plus_deals": audit.top_deals,
        "p90_plus_deals_won": audit.top_deals_won,
        "p90_plus_predicted": audit.top_predicted,
        "p90_plus_won": audit.top_won_rate,
    }
    save_metrics(analysis.warehouse, "win_probability", analysis.as_of, metrics)
    return published_df


def compare_with_benchmark_file(
    preds: DataFrame, benchmark_path: str, join_key: str
) -> DataFrame:
    """Compare backtest predictions on each entity's creation day with external probabilities from a Parquet file."""
    benchmark_df = preds.sparkSession.read.parquet(benchmark_path)
    return evaluation.compare_with_benchmark(
        evaluation.get_creation_day_snapshots(preds), benchmark_df, join_key
    )


def _score_and_report(
    analysis: Analysis,
    score_fn: Callable[[], DataFrame],
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> tuple[DataFrame, dict[str, list[Row]]]:
    """Fit and score concurrently with writing backtest reports, as both run many short jobs that leave cores idle."""
    tasks = [
        lambda name=name: report(analysis, name, report_builders[name]())
        for name in report_builders
    ]
    scored_df, *report_rows = run_concurrently(analysis.spark, [score_fn, *tasks])
    return scored_df, dict(zip(report_builders, report_rows, strict=True))


def _build_backtest_metrics(
    analysis: Analysis,
    comparison: ModelComparison,
    label_rule: labels.LabelRule,
    benchmark_path: str | None,
) -> dict[str, Metric]:
    metrics = {
        "backtest_cutoff": label_rule.cutoff(analysis.as_of).isoformat(),
        "chosen_model": comparison.choice.kind,
        "boosted_trees": comparison.choice.trees,
        "baseline_log_loss": comparison.measures[BASELINE]["log_loss"],
        **comparison.measures[comparison.choice.kind],
    }
    if benchmark_path:
        auc_row = compare_with_benchmark_file(
            comparison.test_chances, benchmark_path, label_rule.key
        ).first()
        metrics |= {
            "benchmark_auc_at_creation": auc_row.benchmark_auc,
            "auc_against_benchmark": auc_row.model_auc,
        }
    return metrics
