"""Tests for resuming a multi-stage pipeline, using synthetic documents and an injected failure."""

import pytest

import corpus_pipeline
from dealwright.llm.stages import run_stages
from tests.llm.support import write_corpus


class FilterPipeline:
    """Stages that filter out IDs divisible by 2, 3 and 5. One can be set to fail while its output is being written."""

    def __init__(self, failing: int | None = None):
        self.failing, self.called = failing, []
        self.stages = [
            (f"without_{factor}", self._stage(factor)) for factor in (2, 3, 5)
        ]

    def _stage(self, factor: int):
        def drop_multiples(spark, docs, corpus_dir):
            self.called.append(factor)
            last_row_expr = (
                "raise_error('lost')" if factor == self.failing else "doc_id"
            )
            return docs.filter(
                f"if(doc_id < 29, doc_id, {last_row_expr}) % {factor} != 0"
            )

        return drop_multiples


def write_numbered_corpus(corpus_dir, size: int) -> str:
    corpus_dir.mkdir()
    return write_corpus(
        corpus_dir, documents=[{"doc_id": doc_id} for doc_id in range(size)]
    )


def test_resumes_from_failed_stage(spark, tmp_path):
    paths = (write_numbered_corpus(tmp_path / "corpus", 30), str(tmp_path / "output"))
    with pytest.raises(Exception, match="lost"):
        run_stages(spark, FilterPipeline(failing=3).stages, *paths)

    resumed = FilterPipeline()
    results = run_stages(spark, resumed.stages, *paths)
    assert [result.rows for result in results] == [15, 10, 8]
    assert {row.doc_id for row in spark.read.parquet(results[-1].path).collect()} == {
        1,
        7,
        11,
        13,
        17,
        19,
        23,
        29,
    }
    assert run_stages(spark, resumed.stages, *paths) == results
    assert resumed.called == [3, 5]


def test_cli_reruns_all_stages_when_input_changes(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", FilterPipeline().stages)
    for size in (30, 1):
        corpus_pipeline.main(
            [
                write_numbered_corpus(tmp_path / f"corpus{size}", size),
                str(tmp_path / "output"),
            ]
        )
    assert [int(line.split()[1]) for line in capsys.readouterr().out.splitlines()] == [
        15,
        10,
        8,
        0,
        0,
        0,
    ]
