"""Classify document quality by perplexity under a reference model, with per-language thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathspan.llm.kneser_ney import KneserNeyModel, cross_entropies
from pathspan.operators.histograms import quantile, with_quantile_flags
from pathspan.operators.skew import null_safe_join
from pathspan.workspace import materialize_to_parquet

# Entropies are quantized to this many buckets per nat, so a histogram can cover all documents.
_STEPS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    keep_percent: int = 90,
    passes: int = 4,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` for each row.

    The threshold is the ``keep_percent`` percentile over all rows of the language, rounded up by at
    most 0.1%. A row is kept if its perplexity does not exceed it, so ties are kept together.
    More ``passes`` reduce peak disk usage. Each pass reads ``docs``, so use a materialized table.

    If ``labels`` ``(doc_id, quality)`` are given for a random sample, a language with both good and
    bad labels instead uses the quantile that minimizes estimated errors, taking the lowest on ties.
    Quality 0 is bad, null is unlabelled, and an id with multiple labels uses the minimum.

    Null text is treated as empty and scored by the probability of an immediate EOS. Long texts are
    not truncated. Null languages form their own group, null ids are treated like any other id, and
    rows are not deduplicated. Extra columns are ignored, and empty input produces empty output.
    """
    if not 0 < keep_percent <= 100 or passes < 1:
        raise ValueError("keep_percent must be from 1 to 100, and passes at least 1")
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    doc_keys = docs.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), text_hash
    )
    scored = null_safe_join(
        doc_keys, cross_entropies(docs, model, passes), ["doc_id", "text_hash"]
    )
    entropy_bucket = F.ceil(F.col("entropy") * _STEPS_PER_NAT)
    scored = materialize_to_parquet(
        scored.withColumn("step", entropy_bucket), "perplexities"
    )

    thresholds = compute_language_thresholds(scored, keep_percent, labels)
    return null_safe_join(
        scored, materialize_to_parquet(thresholds, "perplexity-limits"), ["lang"]
    ).select(
        "doc_id",
        "lang",
        F.exp("entropy").alias("perplexity"),
        F.exp(F.col("limit") / _STEPS_PER_NAT).alias("threshold"),
        (F.col("step") <= F.col("limit")).alias("kept"),
    )


def compute_language_thresholds(
    scored: DataFrame, keep_percent: int, labels: DataFrame | None
) -> DataFrame:
    """Compute ``limit``, the highest entropy bucket (``step``) to keep, for each ``lang``.

    The model was trained on the texts labelled good, so their scores are not representative of
    other good texts. The number of bad rows up to each bucket is therefore extrapolated from the
    bad labels, and the remaining rows are assumed good.
    """
    if labels is None:
        scored = scored.withColumn("is_bad", F.lit(None).cast("boolean"))
    else:
        doc_labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        doc_labels = doc_labels.agg((F.min("quality") == 0).alias("is_bad"))
        scored = null_safe_join(scored, doc_labels, ["doc_id"], "left")
    histogram = scored.groupBy("lang", "step").agg(
        F.count("*").alias("count"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    lang_window = Window.partitionBy("lang")
    num_rows, num_labelled, num_bad = (
        F.sum(name).over(lang_window) for name in ("count", "labelled", "bad")
    )
    num_kept, num_bad_kept = (
        F.sum(name).over(lang_window.orderBy("step")) for name in ("count", "bad")
    )
    # Gain is good rows kept minus bad rows kept; maximizing it minimizes classification errors.
    gain = F.when(
        (num_bad > 0) & (num_bad < num_labelled),
        num_kept - 2 * num_bad_kept * F.try_divide(num_rows, num_labelled),
    )
    flagged = with_quantile_flags(
        histogram, ["lang"], "step", "count", is_enough=keep_percent
    )
    with_gain = flagged.withColumn("gain", gain)
    best_bucket = F.max_by(
        "step", F.when(F.isnotnull("gain"), F.struct("gain", -F.col("step")))
    )
    return with_gain.groupBy("lang").agg(
        F.coalesce(best_bucket, quantile("step", "is_enough")).alias("limit")
    )
