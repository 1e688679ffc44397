"""A pipeline of corpus stages that checkpoints to Parquet and can resume after an application failure.

Each stage attempt writes to a new directory and only then writes a manifest, `<stage>.json`, that identifies this
directory and its input files. Partial output is therefore never read, and nothing has to be deleted.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dealwright.llm.corpus import read_table
from dealwright.sources import files
from dealwright.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """Output metadata for a completed stage. `source` is a hash of its input document file paths."""

    stage: str
    source: str
    path: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Run the named stages in order on the corpus documents, each reading the previous stage's checkpoint.

    A stage is skipped if its manifest matches its input document files. Once one stage reruns, all downstream stages
    rerun too. Files are compared by path only, so use a new `output_dir` after editing any table or setting in place.
    """
    documents = read_table(spark, corpus_dir, "documents")
    results = []
    for name, stage in stages:
        manifest_path = f"{output_dir}/{name}.json"
        input_hash = _hash_input_paths(documents)
        result = (
            StageResult(**json.loads(files.read_text(spark, manifest_path)))
            if files.exists(spark, manifest_path)
            else None
        )
        if result is None or result.source != input_hash:
            output_path = f"{output_dir}/{name}-{uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, documents, corpus_dir).write.parquet(output_path)
            result = StageResult(
                name, input_hash, output_path, spark.read.parquet(output_path).count()
            )
            files.write_file(
                spark, manifest_path, json.dumps(asdict(result), indent=2).encode()
            )
        documents = spark.read.parquet(result.path)
        results.append(result)
    return results


def _hash_input_paths(df: DataFrame) -> str:
    return sha256("\n".join(sorted(df.inputFiles())).encode()).hexdigest()
