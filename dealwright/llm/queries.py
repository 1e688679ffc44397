"""Queries that run each corpus operator with its production settings, given a Spark session and a corpus directory.

Each of the three classifiers is trained with one fold of the documents held out. That fold is flagged `held_out` in
the output, so accuracy can be evaluated directly from the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from dealwright.llm.corpus import in_fold, read_table
from dealwright.llm.tokenizing import DocumentEncoder, get_tokenizer_path
from dealwright.llm.url_filter import ALLOW, BLOCK, UrlRule
from dealwright.sources.scratch import new_scratch_path

MAX_SEQUENCE_LENGTH = 2048
QUERY_ID_STRIDE = 20
NUM_NEIGHBOURS = 20
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def token_file_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    documents = read_table(spark, corpus_dir, "documents")
    token_dataset = token_files.write_token_files(
        documents, new_scratch_path(spark, "tokens"), encoder
    )
    return token_dataset.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    return neighbours.find_nearest_neighbours(
        embeddings, queries, NUM_NEIGHBOURS
    ).matches


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked by the longest matching URL rule, falling back to the character models."""
    return url_filter.classify_urls(read_table(spark, corpus_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return document chunks with their token ids and checksum. Each chunk fills its sequence, so its offset is 0."""
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    path = new_scratch_path(documents.sparkSession, "sequences")
    return packing.pack_documents(
        documents, path, encoder, MAX_SEQUENCE_LENGTH
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "ids",
    )


def sequence_digests(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split all documents into sequences with power-of-two lengths and return each sequence's source and checksum."""
    return training_sequences(
        read_table(spark, corpus_dir, "documents"), tokenizer_dir
    ).drop("ids")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether the prediction is rejected."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(2, folds=4)
    model = language.fit_language_model(documents.filter(~held_out))
    return model.identify(documents).select(
        "doc_id", held_out.alias("held_out"), "language.*"
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return documents containing an exact or fuzzy match of a benchmark item, with the item and match position."""
    documents, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the 0.7 threshold."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, folds=3)
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(model.score(documents), held_out, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, scaled to 0.3 at the quantile separating low from high quality."""
    documents = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, folds=5)
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    return _apply_threshold(
        quality.score_quality(documents, labels, pass_mark=QUALITY_THRESHOLD),
        held_out,
        QUALITY_THRESHOLD,
    )


def _apply_threshold(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
