import os
from collections.abc import Callable, Iterator
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession

from dealwright.plans.analysis import Analysis
from dealwright.session import build_session
from tests.support.compare import DuckDbReference
from tests.support.exports import generate_edge_case_tables, write_export

SPARK_CONF = {
    "spark.driver.memory": "6g",
    # Tests run many tiny jobs that finish long before code generation and JIT optimisation would pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        SPARK_CONF | {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session settings, and restore them on teardown."""
    original_settings: dict[str, str | None] = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing, which would merge small test data into one partition and hide cross-partition bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def sample_export() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def plain(awkward_export: str) -> DuckDbReference:
    """Return a DuckDB reference for running SQL against the edge-case export."""
    return DuckDbReference(awkward_export)


@pytest.fixture(scope="session")
def shared_analysis(spark: SparkSession, awkward_export: str) -> Analysis:
    return Analysis.of(spark, awkward_export)


@pytest.fixture(scope="session")
def ask(
    spark: SparkSession, awkward_export: str, shared_analysis: Analysis
) -> Callable[[Callable], DataFrame]:
    """Return a function that runs a query on the edge-case export. Queries share models but not published results."""

    def run_query(query: Callable) -> DataFrame:
        shared_analysis.stored.clear()
        with patch.object(Analysis, "of", return_value=shared_analysis):
            return query(spark, awkward_export)

    return run_query
