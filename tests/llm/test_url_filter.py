"""All URLs in these tests are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dealwright.llm.queries import URL_RULES
from dealwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModelConfig,
    UrlRule,
    classify_urls,
    apply_rules,
)
from tests.llm.support import table

PAGE_SCHEMA = "page_id long, url string"
RULES = (UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "bad.example"))


class ReferenceNgramModel:
    """An in-memory character 5-gram model with Witten-Bell smoothing."""

    def __init__(self, addresses):
        self.following = defaultdict(Counter)
        for address in addresses:
            for context, character in self.steps(address):
                for size in range(5):
                    self.following[context[4 - size :]][character] += 1

    @staticmethod
    def steps(address: str) -> list[tuple[str, str]]:
        padded = f"####{address}?"
        return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]

    def chance(self, context: str, character: str) -> float:
        backoff_prob = self.chance(context[1:], character) if context else 1 / 256
        counts = self.following[context]
        return (
            (counts[character] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts.total() >= 2
            else backoff_prob
        )

    def mean_log(self, address: str) -> float:
        return sum(math.log(self.chance(*ngram)) for ngram in self.steps(address)) / (
            len(address) + 1
        )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTPS://WWW.Example.ORG/es/x?q=/en/1#f": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/15": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?a=/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "x://com/fr/://b.org/": ("com", "/fr/://b.org/", "com/fr/", ALLOW),
        "://Ä.com/de/\nÖ": ("Ä.com", "/de/\nÖ", "com/de/", BLOCK),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = sorted(
        apply_rules(
            table(spark, list(enumerate(cases)), PAGE_SCHEMA), URL_RULES
        ).collect()
    )
    assert [row[1:] for row in rows] == list(cases.values())


def test_ngram_models_match_reference_and_classify_unmatched_hosts(
    spark, spread, only_native_tables
):
    rng = random.Random(7)
    topics = {
        "good": ["news", "science", "library", "música"],
        "bad": ["casino", "pills", "jackpot", "xxx😀"],
    }
    urls = [
        f"http://{host}.example/{rng.choice(words)}-{rng.choice(words)}/{rng.randrange(99)}"
        for category, words in topics.items()
        for host in [category] * 60
        + [f"{rng.choice(words)}.{category}" for _ in range(60)]
        + ["other"] * 20
    ]
    urls += [urls[0]] * 140 + [None, "", "http://other.example/" + "casino" * 2000]
    pages = table(
        spark,
        [*enumerate(urls), (None, urls[1])],
        PAGE_SCHEMA,
        clashing="host rule verdict key gram",
    )
    classified = classify_urls(pages, RULES, UrlModelConfig(hot_grams=25))
    classified.explain()
    rows = classified.withColumn(
        "held_out", F.expr("pmod(xxhash64(host || path), 5) = 0")
    ).collect()
    assert Counter(row.page_id for row in rows) == Counter([*range(len(urls)), None])

    allow_model, block_model = (
        ReferenceNgramModel(
            {
                row.host + row.path
                for row in rows
                if row.rule == rule.name and not row.held_out
            }
        )
        for rule in RULES
    )
    for row in rows:
        address = row.host + row.path
        assert row.log_ratio == pytest.approx(
            block_model.mean_log(address) - allow_model.mean_log(address), abs=1e-6
        )
        assert 0 <= row.block_probability <= 1
        if row.host:
            assert row.verdict == (
                BLOCK if any(word in row.path for word in topics["bad"]) else ALLOW
            )
        else:
            assert row.verdict in (ALLOW, BLOCK)


def test_labelled_examples_train_models_without_overriding_rules(spark):
    examples = [
        (f"http://listed.example/{word}/{number}", verdict)
        for word, verdict in (
            ("library", ALLOW),
            ("casino", BLOCK),
            ("library-hours", "unsure"),
        )
        for number in range(40)
    ]
    examples += [(None, None), ("http://good.example/casino", BLOCK)]
    urls = [
        "http://new.example/library/77",
        "http://new.example/casino/77",
        "http://good.example/casino",
    ]
    examples_df = table(
        spark, examples, "url string, verdict string", clashing="host path address"
    )
    classified = classify_urls(
        table(spark, list(enumerate(urls)), PAGE_SCHEMA), RULES, examples=examples_df
    )
    assert sorted(classified.select("page_id", "verdict").collect()) == [
        (0, ALLOW),
        (1, BLOCK),
        (2, ALLOW),
    ]


def test_falls_back_to_rules_when_training_data_is_missing_a_class(spark):
    pages = table(
        spark,
        [(1, "http://bad.example/a"), (2, "http://bad.example.net/a")],
        PAGE_SCHEMA,
    )
    classified = classify_urls(pages, RULES).select(
        "page_id", "verdict", "block_probability"
    )
    assert sorted(classified.collect()) == [(1, BLOCK, None), (2, ALLOW, None)]


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(table(spark, [], PAGE_SCHEMA), []).collect() == []
