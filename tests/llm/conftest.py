import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter


@pytest.fixture(scope="session")
def sample_corpus(sample_export: str) -> str:
    return sample_export


@pytest.fixture
def spread(configure) -> None:
    """Simulate large tables by forcing multiple shuffle partitions and disabling automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def only_native_tables(monkeypatch, capsys) -> Iterator[None]:
    """Fail the test if a Parquet write or explained plan uses a Python UDF, Cartesian product or nested loop join."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    yield
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
