import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dealwright import cli
from tests.support.compare import DuckDbReference, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_query_prints_result(sample_export, capsys):
    assert cli.main(["query", sample_export, "monthly_bookings"]) == 0
    assert "|won_deals|" in capsys.readouterr().out


def test_query_saves_all_rows_and_does_not_overwrite_existing_output(
    sample_export, tmp_path
):
    command = [
        "query",
        sample_export,
        "clean_accounts",
        "--save",
        str(tmp_path / "accounts"),
    ]
    assert cli.main(command) == 0
    assert_same_rows(
        pq.read_table(tmp_path / "accounts"),
        DuckDbReference(sample_export).result("clean_accounts"),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "export", "no_such_question"],
        ["run", "export", "output", "--only", "no_such_step"],
        ["run", "export", "output", "--writer-url", "https://writer.example/chat"],
    ],
)
def test_rejects_invalid_arguments_before_running(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in cli.discover_queries().values())
