"""Build training sequences from raw documents: toxicity and language filters, deduplication, decontamination, packing.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
filters rows and preserves the input columns, including any extra ones. All stages return an empty DataFrame for
empty input. Documents are always evaluated on their full text.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealwright.llm import decontamination, language, queries, simhash, toxicity
from dealwright.llm.corpus import read_table
from dealwright.llm.stages import run_stages
from dealwright.session import build_session
from dealwright.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels of `docs` and drop likely toxic rows. Null and empty texts are kept."""
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return model.accepted(docs, TOXICITY_THRESHOLD)


def drop_unidentified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on `docs` and drop unidentified texts, including nulls and texts without letters."""
    return language.fit_language_model(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row per near-duplicate cluster: the one with the lowest doc_id, even if that row is repeated."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of token IDs, one per row. A null or empty text yields only the EOS token."""
    return queries.training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage.

    Results in `output_dir` persist after the application exits, and a rerun with that directory skips completed stages.
    """
    results = run_stages(
        spark, STAGES, sf_dir, output_dir or new_scratch_path(spark, "pipeline")
    )
    return spark.read.parquet(results[-1].path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for the results; stages that finished there are not repeated",
    )
    arguments = parser.parse_args(argv)
    for result in run_stages(
        build_session(), STAGES, arguments.corpus, arguments.output
    ):
        print(f"{result.stage:<16} {result.rows:>14,} rows  {result.path}")


if __name__ == "__main__":
    main()
