"""The command line. Every command returns a non-zero exit status if it could not do its job."""

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

import dealwright
from dealwright import queries
from dealwright.jobs import briefing, daily, transform
from dealwright.plans import quality
from dealwright.plans.analysis import Analysis
from dealwright.session import build_session
from dealwright.streaming.feeds import read_feed
from dealwright.streaming.jobs import JOBS
from dealwright.streaming.target import Target
from dealwright.writers.chat_client import API_KEY_ENV_VAR, ChatClient
from dealwright.writers.hosted import HostedWriter
from dealwright.writers.template import TemplateWriter

STEP_NAMES = [step.name for step in daily.STEPS]
MAX_DISPLAY_ROWS = 40


def run(spark: SparkSession, arguments: Namespace) -> int:
    """Run the daily steps: all of them, some, or those from one step on."""
    writer = TemplateWriter()
    if arguments.writer_url:
        writer = HostedWriter(ChatClient(arguments.writer_url), arguments.writer_models)
    benchmarks = (arguments.lead_benchmark, arguments.deal_benchmark)
    options = daily.Options(
        arguments.waive_checks, writer, *benchmarks, arguments.trees, arguments.resume
    )
    only = (
        STEP_NAMES[STEP_NAMES.index(arguments.start_at) :]
        if arguments.start_at
        else arguments.only
    )
    reports = daily.run_daily(spark, arguments.export, arguments.output, options, only)
    for report in reports:
        print(
            f"{report.step_no}  {report.step:<22} {report.status:<8} {report.seconds:8.1f} s"
        )
    return daily.get_exit_code(reports)


def check(spark: SparkSession, arguments: Namespace) -> int:
    """Run the data checks on an export without writing any table."""
    verdict = quality.verdict(Analysis.of(spark, arguments.export))
    for name, bad_rows in verdict.bad_rows.items():
        print(f"{name:<36} {f'{bad_rows} bad rows' if bad_rows else 'passed'}")
    return int(bool(verdict.failures))


def query(spark: SparkSession, arguments: Namespace) -> int:
    """Answer one question straight from an export."""
    rows = discover_queries()[arguments.name](spark, arguments.export)
    if arguments.save:
        rows.write.parquet(arguments.save)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def merge_snapshots(spark: SparkSession, arguments: Namespace) -> int:
    """Update the stored snapshots from a newer export, rebuilding only the leads and deals that changed."""
    analysis = Analysis.of(spark, arguments.export, arguments.output)
    for table in transform.SNAPSHOT_BUILDERS:
        counts = sorted(
            transform.merge_snapshots(analysis, table)
            .groupBy("merge_action")
            .count()
            .collect()
        )
        print(
            f"{table}: {', '.join(f'{rows} {action}' for action, rows in counts) or 'unchanged'}"
        )
    return 0


def preview_briefing(spark: SparkSession, arguments: Namespace) -> int:
    """Show the request for the most important deal of the last run; nothing is sent or published."""
    analysis = daily.load_analysis_before_step(
        spark, arguments.export, arguments.output, "deal_briefings"
    )
    print(briefing.preview_request(analysis) or "There is no deal to brief.")
    return 0


def stream(spark: SparkSession, arguments: Namespace) -> int:
    """Keep a table up to date from a folder in which new activities or change-log rows arrive."""
    job = JOBS[arguments.job]
    rows = read_feed(spark, job.table, arguments.feed, arguments.max_bytes_per_batch)
    target = Target(spark, arguments.target, arguments.until_drained)
    job.start(rows, target, Analysis.of(spark, arguments.export)).awaitTermination()
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the `queries` package that need nothing but a session and an export."""
    modules = [
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(function) == ["spark", "export_dir"]
    }


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets `command` to the function that carries it out."""
    parser = ArgumentParser(prog="dealwright", description=dealwright.__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, with_output: bool = False) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        sub.add_argument("export", help="folder with the exported Parquet tables")
        if with_output:
            sub.add_argument("output", help="folder for the tables and documents")
        return sub

    sub = add(run, with_output=True)
    selection = sub.add_mutually_exclusive_group()
    selection.add_argument(
        "--only",
        nargs="+",
        choices=STEP_NAMES,
        metavar="STEP",
        help=", ".join(STEP_NAMES),
    )
    selection.add_argument(
        "--start-at",
        choices=STEP_NAMES,
        metavar="STEP",
        help="reuse what earlier steps wrote",
    )
    selection.add_argument(
        "--resume",
        action="store_true",
        help="go on where a run on the same export stopped",
    )
    sub.add_argument(
        "--waive-checks",
        action="store_true",
        help="let failed data checks warn instead of stopping",
    )
    sub.add_argument(
        "--writer-url",
        help=f"chat-completions endpoint for briefings; the key is in {API_KEY_ENV_VAR}",
    )
    sub.add_argument(
        "--writer-models",
        nargs="+",
        metavar="MODEL",
        help="the preferred model, then its fallbacks",
    )
    sub.add_argument(
        "--lead-benchmark",
        help="Parquet with lead_id and an outside probability to compare with",
    )
    sub.add_argument(
        "--deal-benchmark",
        help="Parquet with deal_id and an outside probability to compare with",
    )
    sub.add_argument(
        "--trees",
        type=int,
        default=daily.Options.trees,
        help="size of the boosted models",
    )

    add(check)
    add(merge_snapshots, with_output=True)
    add(preview_briefing, with_output=True)

    sub = add(query)
    names = sorted(discover_queries())
    sub.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    sub.add_argument(
        "--save",
        help=f"new folder for all rows as Parquet; without it, {MAX_DISPLAY_ROWS} rows are shown",
    )

    sub = add(stream)
    sub.add_argument("job", choices=JOBS)
    sub.add_argument("feed", help="folder in which the new Parquet files arrive")
    sub.add_argument("target", help="folder for the job's table and checkpoint")
    sub.add_argument(
        "--until-drained",
        action="store_true",
        help="stop after catching up with the feed",
    )
    sub.add_argument(
        "--max-bytes-per-batch",
        type=int,
        help="limit on the files that one batch takes in",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command and return its exit status."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is run and bool(arguments.writer_url) != bool(
        arguments.writer_models
    ):
        parser.error("--writer-url and --writer-models go together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(dealwright.__name__).setLevel(logging.INFO)
    return arguments.command(
        SparkSession.getActiveSession() or build_session(), arguments
    )
