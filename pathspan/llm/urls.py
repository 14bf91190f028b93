"""Rule-based URL filtering, with a character language model fallback for unmatched URLs.

Two variable-order Markov models with Witten-Bell interpolation are trained, one on rule-allowed
URLs and one on rule-blocked URLs. A URL's score is its mean log-likelihood ratio per character,
calibrated to a probability on held-out URLs. Everything is implemented as DataFrame expressions.
"""

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathspan.operators.skew import broadcast_if_small, lookup_join, null_safe_join
from pathspan.workspace import materialize_to_parquet

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 128
_FOLDS = 5
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class UrlModelConfig:
    """URL model settings. Each character is predicted from up to ``order - 1`` preceding ones.

    A model backs off to a shorter context if a context occurs fewer than ``min_context`` times.
    """

    order: int = 5
    min_context: int = 2


def build_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build a ``(rule, verdict)`` DataFrame from a small mapping of rules to verdicts."""
    columns = {"rule": list(rules), "verdict": list(rules.values())}
    arrays = [
        F.lit(values).cast("array<string>").alias(name)
        for name, values in columns.items()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*arrays)))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.5,
    models: UrlModelConfig = UrlModelConfig(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and scores for each ``(page_id, url)`` row.

    ``rules`` can be any size. Each ``rule`` is a host and path, such as ``example.org/fr/``, with a
    ``verdict`` of ``allow`` or ``block``; anything else raises ``ValueError``. A rule matches its
    host and all subdomains by path prefix. The longest match takes precedence, with ties broken by
    longer host, then in favour of ``block``. An unmatched URL is blocked if its
    ``block_probability``, calibrated from ``log_ratio``, exceeds ``threshold``.

    URLs that are null or lack ``://`` get an empty host and path and fall back to the models. All
    probabilities are 0.5 unless the rules both allow and block at least one URL. Duplicate rows get
    the same result and URLs are not truncated. Extra columns are ignored; empty input gives empty
    output.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        _normalise_url(url).alias("shape"),
    )
    urls = null_safe_join(urls, _match_rules(urls, rules), ["host", "path"], "left")
    urls = materialize_to_parquet(urls.withColumn("key", F.xxhash64("shape")), "urls")
    url_counts = urls.groupBy("key", "shape").agg(
        *[
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in VERDICTS
        ]
    )
    scores = materialize_to_parquet(
        _log_ratios(materialize_to_parquet(url_counts, "url-shapes"), models),
        "url-scores",
    )
    scores = scores.select(
        "key", "log_ratio", _calibrated_probability(scores).alias("block_probability")
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return null_safe_join(urls, broadcast_if_small(scores), ["key"]).select(
        *("page_id", "host", "path", "rule"),
        F.coalesce("verdict", predicted_verdict).alias("verdict"),
        *("log_ratio", "block_probability"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_url(url: Column) -> Column:
    """Normalise a URL for the models: lowercase it, strip the scheme and replace digits with 0."""
    return F.translate(
        F.regexp_replace(F.lower(url), "^[a-z]+://", ""), "123456789", "0" * 9
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match.

    Each URL is joined on its host suffixes, then on its path truncated to each prefix length used
    by those domains' rules, so the cost per URL does not grow with the number of rules.
    """
    rule, verdict = F.col("rule"), F.col("verdict")
    domain = F.substring_index(rule, "/", 1)
    is_valid = (rule.contains("/") & verdict.isin(*VERDICTS)).eqNullSafe(True)
    invalid_count, max_depth = rules.agg(
        F.count_if(~is_valid), F.max(F.size(F.split(domain, "[.]")))
    ).first()
    if invalid_count:
        raise ValueError(f"each rule must be host/path, and lead to one of {VERDICTS}")
    prefix = F.substr(rule, F.length(domain) + 1).alias("prefix")
    parsed_rules = rules.select(
        rule, verdict, _lower_ascii(domain).alias("domain"), prefix
    )
    prefix_lengths = parsed_rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    host_suffixes = [
        F.substring_index("host", ".", -1 - dots) for dots in range(max_depth or 1)
    ]
    domains = F.explode(F.array_distinct(F.array(*host_suffixes))).alias("domain")
    candidates = lookup_join(
        urls.select("host", "path", domains), prefix_lengths, ["domain"]
    )
    prefixes = F.explode(F.transform("lengths", lambda length: F.left("path", length)))
    matches = lookup_join(
        candidates.withColumn("prefix", prefixes), parsed_rules, ["domain", "prefix"]
    )
    best_rule = F.max(
        F.struct(F.length(rule), F.length("domain"), verdict, rule)
    ).alias("best")
    best_matches = matches.groupBy("host", "path").agg(best_rule)
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _is_held_out() -> Column:
    return F.pmod("key", F.lit(_FOLDS)) == 0


def _log_ratios(url_counts: DataFrame, models: UrlModelConfig) -> DataFrame:
    """Compute each normalised URL's mean block/allow log-likelihood ratio per character."""
    padded = F.concat(F.lit(_START * (models.order - 1)), "shape", F.lit(_END))
    windows = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{models.order}}}))."), 1)
    ngrams = url_counts.select("key", *VERDICTS, F.explode(windows).alias("gram"))
    counts = ngrams.groupBy("gram").agg(
        *[
            F.sum(F.when(_is_held_out(), 0).otherwise(F.col(v))).alias(v)
            for v in VERDICTS
        ]
    )
    weights = materialize_to_parquet(_ngram_weights(counts, models), "url-model")
    weighted = null_safe_join(ngrams, broadcast_if_small(weights), ["gram"])
    return weighted.groupBy("key", *VERDICTS).agg(
        F.avg("weight").cast("double").alias("log_ratio")
    )


def _ngram_weights(counts: DataFrame, models: UrlModelConfig) -> DataFrame:
    """Compute the block/allow log probability ratio of each full-order n-gram's last character."""
    lengths = F.explode(F.sequence(F.lit(1), F.lit(models.order)))
    suffixes = counts.withColumn("length", lengths).withColumn(
        "gram", F.right("gram", "length")
    )
    ngram_stats = suffixes.groupBy("length", "gram").agg(
        *[F.sum(v).alias(v) for v in VERDICTS]
    )
    # A context has one row per next character, so window partitions are bounded by alphabet size.
    context_window = Window.partitionBy(F.left("gram", F.col("length") - 1))
    for verdict in VERDICTS:
        context_count = F.sum(verdict).over(context_window)
        type_count = F.count_if(F.col(verdict) > 0).over(context_window)
        total = F.when(
            context_count >= max(models.min_context, 1), context_count + type_count
        )
        discounted_prob = F.zeroifnull(F.col(verdict) / total)
        backoff_weight = F.coalesce(type_count / total, F.lit(1.0))
        ngram_stats = ngram_stats.withColumns(
            {f"{verdict}_own": discounted_prob, f"{verdict}_passed": backoff_weight}
        )
    ngram_stats = materialize_to_parquet(ngram_stats.drop(*VERDICTS), "url-grams")

    interpolated = [F.expr(f"{v}_own + {v}_passed * {v} AS {v}") for v in VERDICTS]
    uniform = dict.fromkeys(VERDICTS, F.lit(1 / _ALPHABET_SIZE))
    probabilities = (
        ngram_stats.filter("length = 1")
        .withColumns(uniform)
        .select("gram", *interpolated)
    )
    for length in range(2, models.order + 1):
        higher_order = ngram_stats.filter(F.col("length") == length)
        higher_order = higher_order.withColumn("suffix", F.substring("gram", 2, length))
        probabilities = higher_order.join(
            probabilities.withColumnRenamed("gram", "suffix"), "suffix"
        )
        probabilities = probabilities.select("gram", *interpolated)
    # Cast to decimal so that the mean is deterministic regardless of summation order.
    log_ratio = F.log(F.col(BLOCK) / F.col(ALLOW)).cast("decimal(8,5)")
    return probabilities.select("gram", log_ratio.alias("weight"))


def _calibrated_probability(scores: DataFrame) -> Column:
    """Estimate P(block | ``log_ratio``) using equal-variance Gaussians fitted to held-out URLs.

    A verdict with no held-out URLs falls back to its training URLs.
    """
    log_ratio, moments = F.col("log_ratio"), []
    for verdict in VERDICTS:
        for weight in (F.when(_is_held_out(), F.col(verdict)), F.col(verdict)):
            moments.append(
                F.array(*[F.sum(weight * log_ratio**power) for power in range(3)])
            )
    allow_held_out, allow_all, block_held_out, block_all = scores.agg(*moments).first()
    if not allow_all[0] or not block_all[0]:
        return F.lit(0.5)
    moment_pairs = ((allow_held_out, allow_all), (block_held_out, block_all))
    class_moments = [
        held_out if held_out[0] else overall for held_out, overall in moment_pairs
    ]
    allow_mean, block_mean = (total / count for count, total, _ in class_moments)
    scatter = sum(
        sum_squares - total**2 / count for count, total, sum_squares in class_moments
    )
    variance = max(scatter / sum(count for count, *_ in class_moments), _MIN_VARIANCE)
    slope = max(block_mean - allow_mean, 0) / variance
    prior_log_odds = math.log(block_all[0] / allow_all[0])
    return F.round(
        1
        / (
            1
            + F.exp(
                -slope * (log_ratio - (allow_mean + block_mean) / 2) - prior_log_odds
            )
        ),
        9,
    )
