"""Daily pipeline orchestration: nine steps from the raw export to the dashboard document."""

import logging
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dealwright.jobs import briefing, dashboard, load, outlook, scoring, transform
from dealwright.jobs.progress import Progress, Receipt
from dealwright.models.boosting import NUM_TREES
from dealwright.operators.checks import CheckResults
from dealwright.plans.analysis import Analysis
from dealwright.sources import files
from dealwright.sources.export import Export
from dealwright.sources.scratch import create_local_df
from dealwright.sources.warehouse import Warehouse
from dealwright.writers import Writer
from dealwright.writers.template import TemplateWriter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Options:
    """Options for a pipeline run. With `waive_checks`, failed data quality checks warn instead of stopping the run.

    `trees` is the number of trees in the boosted models compared against logistic regression. With `resume`, the
    initial required steps are skipped if a previous run completed them with the same input files and tree count.
    """

    waive_checks: bool = False
    writer: Writer = TemplateWriter()
    lead_benchmark: str | None = None
    deal_benchmark: str | None = None
    trees: int = NUM_TREES
    resume: bool = False


class StepResult(NamedTuple):
    """Output of a step that wrote all its tables, with its data quality check results, if any."""

    rows: DataFrame
    verdict: CheckResults = CheckResults({})


@dataclass(frozen=True)
class Step:
    """A pipeline step. `hands_over` lists the tables read downstream. Only a required step's failure stops the run."""

    name: str
    run: Callable[[Analysis, Options], StepResult]
    hands_over: Sequence[str] = ()
    is_required: bool = True


class StepReport(NamedTuple):
    """Execution summary of a step. `status` is 'ok', 'warning', 'failed', or 'not_run' after an upstream failure."""

    step_no: int
    step: str
    is_required: bool
    status: str
    result_rows: int | None
    seconds: float


def _run_transform(analysis: Analysis, options: Options) -> StepResult:
    result = transform.transform_export(analysis)
    return StepResult(result.manifest, result.verdict)


STEPS = (
    Step(
        "load_export",
        lambda analysis, _: StepResult(
            load.load_export(analysis.delivery, analysis.warehouse)
        ),
    ),
    Step("transform_export", _run_transform, hands_over=transform.TABLES),
    Step(
        "lead_scoring",
        lambda analysis, options: StepResult(
            scoring.score_leads(analysis, options.lead_benchmark, options.trees)
        ),
        hands_over=("lead_scores", "lead_score_drivers"),
    ),
    Step(
        "deal_scoring",
        lambda analysis, options: StepResult(
            scoring.score_deals(analysis, options.deal_benchmark, options.trees)
        ),
        hands_over=("deal_scores",),
    ),
    Step(
        "revenue_forecast",
        lambda analysis, _: StepResult(outlook.forecast_revenue(analysis)),
        hands_over=(
            "forecast_backtest",
            "forecast_accuracy",
            "deal_close_forecast",
            "revenue_forecast",
        ),
    ),
    Step(
        "customer_segmentation",
        lambda analysis, _: StepResult(outlook.segment_customers(analysis)),
        hands_over=("customer_segments", "segment_profiles"),
    ),
    Step(
        "next_best_actions",
        lambda analysis, _: StepResult(outlook.recommend_actions(analysis)),
        hands_over=("next_best_actions",),
    ),
    Step(
        "deal_briefings",
        lambda analysis, options: StepResult(
            briefing.brief_deals(analysis, options.writer)
        ),
        is_required=False,
    ),
    Step(
        "dashboard_export",
        lambda analysis, _: StepResult(dashboard.export_dashboard(analysis)),
    ),
)


def run_steps(
    export: Export,
    warehouse: Warehouse,
    options: Options = Options(),
    selected_steps: Collection[str] | None = None,
    steps: Sequence[Step] = STEPS,
) -> Iterator[StepReport]:
    """Run the steps in order and yield a report after each one.

    If `selected_steps` is set, all other steps are skipped and their tables from a previous run are reused. Each
    step overwrites its own tables, so the pipeline can be rerun or restarted on the same warehouse. On resume, a
    completed step's recorded check failures still stop the run or log a warning, as if the step had run again.
    """
    analysis = Analysis(warehouse.raw, warehouse, delivery=export)
    progress = Progress(warehouse, _get_source_signature(export, options))
    aborted = False
    for step_no, step in enumerate(steps, start=1):
        if selected_steps is None or step.name in selected_steps:
            start_time = time.monotonic()
            status, rows = (
                ("not_run", None)
                if aborted
                else _try_run_step(step_no, step, analysis, options, progress)
            )
            aborted = aborted or status == "failed"
            elapsed_seconds = time.monotonic() - start_time
            log.info(
                "Step %d of %d, %s: %s in %.1f s",
                step_no,
                len(steps),
                step.name,
                status,
                elapsed_seconds,
            )
            yield StepReport(
                step_no, step.name, step.is_required, status, rows, elapsed_seconds
            )
        analysis.stored.update(step.hands_over)


def run_daily(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    options: Options = Options(),
    selected_steps: Collection[str] | None = None,
) -> list[StepReport]:
    """Run all steps, or only `selected_steps`, on the export in `export_dir`, writing to `output_dir`."""
    return list(
        run_steps(
            Export(spark, export_dir),
            Warehouse(spark, output_dir),
            options,
            selected_steps,
        )
    )


def load_analysis_before_step(
    spark: SparkSession, export_dir: str, output_dir: str, step_name: str
) -> Analysis:
    """Return the Analysis that `step_name` would receive, reading its upstream tables from a previous run."""
    warehouse = Warehouse(spark, output_dir)
    analysis = Analysis(warehouse.raw, warehouse, delivery=Export(spark, export_dir))
    for step in takewhile(lambda step: step.name != step_name, STEPS):
        analysis.stored.update(step.hands_over)
    return analysis


def get_exit_code(reports: Iterable[StepReport]) -> int:
    """Return 1 if a required step failed, otherwise 0."""
    return int(any(report.status == "failed" for report in reports))


def build_report_table(spark: SparkSession, reports: Iterable[StepReport]) -> DataFrame:
    """Convert a run's reports to a DataFrame with one row per step."""
    schema = "step_no int, step string, is_required boolean, status string, result_rows bigint, seconds double"
    return create_local_df(spark, reports, schema)


def _get_source_signature(export: Export, options: Options) -> str:
    """Return a fingerprint of all inputs and options that affect the required steps' tables."""
    benchmarks = (options.lead_benchmark, options.deal_benchmark)
    digests = (
        files.hash_file_listing(export.spark, [path]) if path else "none"
        for path in benchmarks
    )
    return f"export {export.digest()}, {options.trees} trees, benchmarks {' and '.join(digests)}"


def _execute_step(
    step_no: int, step: Step, analysis: Analysis, options: Options, progress: Progress
) -> Receipt:
    if (
        options.resume
        and step.is_required
        and (checkpoint := progress.finished(step_no, step.name, step.hands_over))
    ):
        log.info("%s: keeping the tables of the earlier run", step.name)
        return checkpoint
    progress.begin(step_no)
    with analysis.step():
        result = step.run(analysis, options)
        row_count = result.rows.count()
    return progress.finish(
        step_no, step.name, step.hands_over, row_count, result.verdict.failures
    )


def _try_run_step(
    step_no: int, step: Step, analysis: Analysis, options: Options, progress: Progress
) -> tuple[str, int | None]:
    try:
        checkpoint = _execute_step(step_no, step, analysis, options, progress)
        if not options.waive_checks:
            CheckResults(checkpoint.failed_checks).enforce()
    except Exception:
        log.log(
            logging.ERROR if step.is_required else logging.WARNING,
            "%s failed",
            step.name,
            exc_info=True,
        )
        return ("failed" if step.is_required else "warning"), None
    if checkpoint.failed_checks:
        log.warning(
            "%s: waived failed checks: %s",
            step.name,
            ", ".join(checkpoint.failed_checks),
        )
    return ("warning" if checkpoint.failed_checks else "ok"), checkpoint.result_rows
