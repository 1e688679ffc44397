"""Test that resuming a pipeline reruns only the steps whose output tables are missing or stale."""

from dataclasses import replace
from functools import partial

import pytest

from dealwright.jobs import daily
from dealwright.operators.checks import CheckResults
from dealwright.sources.export import Export
from dealwright.sources.warehouse import Warehouse
from tests.support.exports import generate_edge_case_tables, write_export

STEP_NAMES = ["load", "check", "score", "brief", "show"]


class PipelineHarness:
    """Run a five-step test pipeline against one warehouse. The second step fails a check and the fourth is optional."""

    def __init__(self, export: Export, warehouse: Warehouse):
        self.export, self.warehouse = export, warehouse

    def run(
        self, selected_steps=None, broken=None, **overrides
    ) -> tuple[list[str], list[str]]:
        """Run the pipeline and return the names of the executed steps and the status of every step."""
        executed_steps = []

        def run_step(name, analysis, _):
            executed_steps.append(name)
            if name == broken:
                raise RuntimeError("out of order")
            published = analysis.publish(
                name, analysis.spark.range(0, 3, numPartitions=1)
            )
            return daily.StepResult(
                published, CheckResults({"unique keys": int(name == "check")})
            )

        steps = [
            daily.Step(name, partial(run_step, name), [name], name != "brief")
            for name in STEP_NAMES
        ]
        options = replace(daily.Options(waive_checks=True, resume=True), **overrides)
        reports = list(
            daily.run_steps(self.export, self.warehouse, options, selected_steps, steps)
        )
        assert all(
            report.result_rows == 3 for report in reports if report.status == "ok"
        )
        return executed_steps, [report.status for report in reports]


@pytest.fixture
def runs(spark, tmp_path, tmp_path_factory) -> PipelineHarness:
    return PipelineHarness(
        Export(spark, write_export(tmp_path)),
        Warehouse(spark, str(tmp_path_factory.mktemp("output"))),
    )


def test_failed_checks_block_resume_until_waived(runs):
    blocked_statuses = ["ok", "failed", *["not_run"] * 3]
    assert runs.run(waive_checks=False) == (STEP_NAMES[:2], blocked_statuses)
    assert runs.run(waive_checks=False) == ([], blocked_statuses)
    assert runs.run() == (STEP_NAMES[2:], ["ok", "warning", *["ok"] * 3])


def test_optional_step_and_downstream_steps_always_rerun(runs):
    runs.run()
    assert runs.run(broken="brief") == (
        STEP_NAMES[3:],
        ["ok", "warning", "ok", "warning", "ok"],
    )


def test_step_reruns_when_resume_is_disabled_or_input_or_options_change(runs, tmp_path):
    runs.run(STEP_NAMES[:1])
    assert runs.run(STEP_NAMES[:1], resume=False)[0] == STEP_NAMES[:1]
    write_export(tmp_path, **generate_edge_case_tables())
    assert runs.run(STEP_NAMES[:1])[0] == STEP_NAMES[:1]
    assert runs.run(STEP_NAMES[:1], trees=7)[0] == STEP_NAMES[:1]


def test_failure_or_modified_output_reruns_step_and_downstream_steps(runs):
    runs.run(STEP_NAMES[:3])
    runs.run(["check"], broken="check", resume=False)
    assert runs.run(STEP_NAMES[:3])[0] == STEP_NAMES[1:3]
    runs.warehouse.table("check").replace(runs.export.spark.range(1))
    assert runs.run(STEP_NAMES[:3])[0] == STEP_NAMES[1:3]
