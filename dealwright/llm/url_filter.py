"""Allow or block URLs using rules, plus character language models trained on rule matches and labelled URLs.

One variable-order Markov model is trained on allowed URLs and another on blocked URLs. Probabilities are
interpolated from the longest context down with Witten-Bell smoothing, and rare contexts are pruned from each model.
A URL that matches no rule is scored by its per-character log-likelihood ratio, which is calibrated to a probability
on held-out URLs.

The implementation uses only DataFrame operations. The models are tables of n-gram counts over all distinct URLs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions.sql import exprs
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Neither marker can occur in a host or a path.
START_MARK, END_MARK = "#", "?"
UNSEEN_CHARACTER_PROBABILITY = 1 / 256
# Log ratios are summed as fixed-point integers so that verdicts do not depend on row order.
UNITS_PER_NAT = 10**9
CALIBRATION_STRIDE = 5
MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"a verdict is one of {VERDICTS}")

    @property
    def name(self) -> str:
        """The host followed by the path. If several rules match a URL, the longest name takes precedence."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate that tests whether the rule matches the `host` and `path` columns."""
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModelConfig:
    """Settings for the URL language models.

    Each character is predicted from up to `order - 1` preceding ones, using contexts seen at least `min_context`
    times. A URL is blocked if its block probability exceeds `block_above`. To limit join skew, the `hot_grams` most
    frequent n-grams are broadcast, so no shuffled n-gram accounts for more than 1 / `hot_grams` of all occurrences.
    """

    order: int = 5
    min_context: int = 2
    block_above: float = 0.5
    hot_grams: int = 100_000


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: UrlModelConfig = UrlModelConfig(),
    examples: DataFrame | None = None,
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) as allowed or blocked.

    The output columns are page_id, host, path, rule, verdict, log_ratio and block_probability.

    The host runs from the first `://` to the next `/`, `?` or `#` and is lowercased (ASCII only); the path continues
    to `?` or `#`. A null URL or one without `://` gets an empty host and path and is classified as usual. The longest
    matching rule sets the verdict, with ties going to the first. If none matches, `rule` is null and the models are
    used. If either model has no training data, the probability is null and unmatched URLs are allowed. URLs are
    deduplicated for training and never truncated. Other columns are ignored, and empty input returns no rows.

    The models are trained on pages that match a rule and on all `examples` (url, verdict), such as reviewed lists.
    A URL labelled with both verdicts counts as blocked in training, and examples with neither are ignored.
    """
    address = F.concat("host", "path")
    join_key = F.unhex(F.md5("address"))
    keyed_pages = (
        apply_rules(pages, rules)
        .withColumn("address", address)
        .withColumn("key", join_key)
    )
    all_addresses = keyed_pages.select("address", "verdict")
    if examples is not None:
        valid_examples = examples.filter(F.col("verdict").isin(*VERDICTS)).select(
            *_parse_host_and_path(), "verdict"
        )
        all_addresses = all_addresses.union(valid_examples.select(address, "verdict"))
    is_held_out = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_STRIDE)) == 0
    addresses = materialize(
        _deduplicate_addresses(all_addresses).withColumns(
            {"key": join_key, "held_out": is_held_out}
        )
    )

    ngrams = _explode_ngrams(addresses, config.order)
    train_count_exprs = (
        f"count_if(verdict = '{verdict}' AND NOT held_out) AS {verdict}"
        for verdict in VERDICTS
    )
    counts = materialize(
        ngrams.groupBy("gram").agg(*exprs("count(*) AS uses", *train_count_exprs))
    )
    scores = materialize(
        _compute_mean_log_ratios(
            ngrams,
            materialize(_compute_ngram_log_ratios(counts, config)),
            config.hot_grams,
        )
    )

    model_verdict = F.when(
        F.col("block_probability") > config.block_above, BLOCK
    ).otherwise(ALLOW)
    return (
        lookup_join(keyed_pages, scores.select("key", "log_ratio"), "key")
        .withColumn("block_probability", _calibrate_block_probability(scores))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "log_ratio",
            "block_probability",
        )
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return page_id, host, path, and the name and verdict of the longest matching rule (null if none matches)."""
    outcomes = (
        F.when(
            rule.fits(),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return (
        pages.select("page_id", *_parse_host_and_path())
        .withColumn(
            "outcome",
            F.coalesce(
                *outcomes, F.lit(None).cast("struct<rule: string, verdict: string>")
            ),
        )
        .select("page_id", "host", "path", "outcome.*")
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _deduplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Return one row per address. Block takes precedence over allow, and both over a null verdict."""
    is_blocked = F.max(F.col("verdict") == BLOCK)
    return addresses.groupBy("address").agg(
        F.when(is_blocked, BLOCK).when(~is_blocked, ALLOW).alias("verdict")
    )


def _explode_ngrams(addresses: DataFrame, order: int) -> DataFrame:
    """Explode each address into n-gram rows, one ending at each character and one at the end marker."""
    padded_address = F.concat(
        F.lit(START_MARK * (order - 1)), "address", F.lit(END_MARK)
    )
    # A regex lookahead extracts all n-grams in one pass; a substring per position would take quadratic time.
    ngrams = F.regexp_extract_all(padded_address, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)
    return addresses.select(
        "key", "verdict", "held_out", F.explode_outer(ngrams).alias("gram")
    )


def _compute_ngram_log_ratios(counts: DataFrame, config: UrlModelConfig) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character."""
    suffixes = (
        counts.selectExpr("*", f"explode(sequence(1, {config.order})) AS size")
        .selectExpr("*", "right(gram, size) AS ending")
        .selectExpr("*", "left(ending, size - 1) AS context")
    )
    suffix_counts = (
        suffixes.filter(f"{ALLOW} + {BLOCK} > 0")
        .groupBy("ending", "context")
        .agg(*exprs(*(f"sum({verdict}) AS {verdict}_count" for verdict in VERDICTS)))
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *exprs(*(f"sum({verdict}_count) AS {verdict}_total" for verdict in VERDICTS)),
        *exprs(
            *(
                f"count_if({verdict}_count > 0) AS {verdict}_kinds"
                for verdict in VERDICTS
            )
        ),
    )
    suffix_stats = lookup_join(
        lookup_join(suffixes, suffix_counts.drop("context"), "ending"),
        context_counts,
        "context",
    )

    def interpolate_probability(verdict: str) -> Column:
        probability = F.lit(UNSEEN_CHARACTER_PROBABILITY)
        for size in range(1, config.order + 1):
            in_model = f"size = {size} AND {verdict}_total >= {config.min_context}"
            count, total, n_distinct = (
                F.expr(
                    f"coalesce(max(if({in_model}, {verdict}_{stat}, NULL)), {default})"
                )
                for stat, default in (("count", 0), ("total", 0), ("kinds", 1))
            )
            probability = (count + n_distinct * probability) / (total + n_distinct)
        return probability

    log_ratio = F.log(interpolate_probability(BLOCK) / interpolate_probability(ALLOW))
    return suffix_stats.groupBy("gram", "uses").agg(
        F.rint(log_ratio * UNITS_PER_NAT).cast("long").alias("units")
    )


def _compute_mean_log_ratios(
    ngrams: DataFrame, log_ratios: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Compute the mean n-gram log ratio of each address."""
    hot_ratios = F.broadcast(
        log_ratios.orderBy(F.desc("uses"), "gram").limit(broadcast_limit).drop("uses")
    )
    cold_ngrams = ngrams.join(hot_ratios, "gram", "left_anti").join(
        log_ratios.drop("uses"), "gram"
    )
    return (
        ngrams.join(hot_ratios, "gram")
        .unionByName(cold_ngrams)
        .groupBy("key", "verdict", "held_out")
        .agg(F.expr(f"sum(units) / count(*) / {UNITS_PER_NAT} AS log_ratio"))
    )


def _calibrate_block_probability(scores: DataFrame) -> Column:
    """Return the posterior block probability from two Gaussians with pooled variance, fitted to held-out log ratios.

    Falls back to the raw log ratio as the log-odds if the held-out set lacks a class or does not separate the two.
    """
    moments = exprs(
        "count(*) AS urls", "avg(log_ratio) AS mean", "var_pop(log_ratio) AS variance"
    )
    rows = (
        scores.filter("verdict IS NOT NULL")
        .groupBy("verdict", "held_out")
        .agg(*moments)
        .collect()
    )
    group_stats = {(row.verdict, row.held_out): row for row in rows}
    if any((verdict, False) not in group_stats for verdict in VERDICTS):
        return F.lit(None).cast("double")
    log_odds = F.col("log_ratio")
    allowed, blocked = (group_stats.get((verdict, True)) for verdict in VERDICTS)
    if allowed and blocked and blocked.mean > allowed.mean:
        variance = (
            allowed.urls * allowed.variance + blocked.urls * blocked.variance
        ) / (allowed.urls + blocked.urls)
        slope = (blocked.mean - allowed.mean) / max(variance, MIN_VARIANCE)
        log_odds = (log_odds - (allowed.mean + blocked.mean) / 2) * slope + math.log(
            blocked.urls / allowed.urls
        )
    return 1 / (1 + F.exp(-log_odds))
