"""Helpers for building test corpora: text in synthetic languages and edge-case rows."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dealwright.llm.tokenizing import get_tokenizer_path
from dealwright.sources.scratch import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = {
    "aa": "ka ma lo ni pu te sa vi ho ru".split(),
    "bb": "sch ein berg ung ach tz ver keit lich ö".split(),
    "cc": "eau qu oi ment é ille on aux ç ier".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?!",
    "one",
    "Two  Words ",
    "It's ÉCOLE\u00a0 \u2003x,\r\n\n 世界 😀 e\u0301 <|endoftext|> \x00 ΟΔΟΣ\x0bend",
    "x" * 3000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences from the syllables of a synthetic language."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def insert_words(rng: random.Random, text: str, new_words: list[str]) -> str:
    words = text.split(" ")
    for new_word in new_words:
        words.insert(rng.randint(0, len(words)), new_word)
    return " ".join(words)


def table(
    spark: SparkSession,
    rows: list[tuple],
    schema: str = DOCUMENT_SCHEMA,
    clashing: str = "",
) -> DataFrame:
    """Create a three-partition DataFrame, with a dummy column per name in `clashing` to test name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns({name: F.lit("?") for name in clashing.split()})
        .repartition(3)
    )


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(corpus_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(corpus_dir, f"{name}.parquet")).to_pylist()


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, eos_token_id: int) -> list[int]:
    """Encode the text without chunking and return its token ids followed by the EOS token id."""
    return [
        *_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
