"""Tests for sharded perplexity and quality thresholds, using a reference modified Kneser-Ney model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pathspan.llm.compression import pack_keys, unpack_keys
from pathspan.llm.kneser_ney import cross_entropies, train_kneser_ney
from pathspan.llm.quality import classify_quality, compute_language_thresholds
from pathspan.llm.queries import quality_verdicts, read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df
from tests.test_recovery import losing_the_executor

SCHEMA = "doc_id bigint, text string, lang string"


def trigrams(text: str | None) -> list[tuple]:
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def fit_reference_model(texts: list):
    counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    context_totals = Counter()
    backoff_mass = defaultdict(float)
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        discounts[order] = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[order][min(count, 3)]

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        count = counts[len(ngram)][ngram]
        lower_order_prob = probability(ngram[1:])
        discounted_count = count - discounts[len(ngram)][min(count, 3)]
        total = context_totals[ngram[:-1]]
        return (
            (discounted_count + backoff_mass[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def perplexity(text: str | None) -> float:
        ngrams = trigrams(text)
        return math.exp(
            -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
        )

    return perplexity


def generate_zipf_text(rng: random.Random, num_words: int) -> str:
    ranks = range(1, 700)
    return " ".join(
        f"w{rank}" for rank in rng.choices(ranks, [r**-1.3 for r in ranks], k=num_words)
    )


def test_perplexities_and_thresholds_match_reference_model(spark, configure):
    rng = random.Random(1)
    train_texts = [
        None,
        *(generate_zipf_text(rng, rng.randint(1, 80)) for _ in range(200)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[:20],
        *(generate_zipf_text(rng, 2**power) for power in range(15)),
    ]
    rows = [
        (doc_id, text, rng.choice(["en", "fr", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[-3], (None, "w1 w2", "en")]
    model = train_kneser_ney(documents(spark, train_texts))
    # With this many shuffle partitions, each shard gets two replicas.
    configure("spark.sql.shuffle.partitions", 64)
    actual = classify_quality(
        make_df(spark, rows, SCHEMA), model, 70, passes=2
    ).collect()

    reference_perplexity = fit_reference_model(train_texts)
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        assert row.perplexity == pytest.approx(
            reference_perplexity(text_by_id[row.doc_id]), rel=1e-5
        )
        lang_perplexities = sorted(
            other.perplexity for other in actual if other.lang == row.lang
        )
        assert row.threshold == pytest.approx(
            lang_perplexities[-(-70 * len(lang_perplexities) // 100) - 1], rel=1.1e-3
        )
        assert row.kept == (row.perplexity <= row.threshold)


def test_out_of_vocabulary_words_do_not_collide_with_known_words(spark):
    train_texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(500))
        for doc_id in range(200)
    ]
    model = train_kneser_ney(documents(spark, train_texts))
    unseen_df = documents(spark, [f"unseen{i}" for i in range(500)])
    assert (
        cross_entropies(unseen_df, model, passes=1).select("entropy").distinct().count()
        == 1
    )


@pytest.mark.parametrize("broadcast_words", [0, 20])
def test_non_broadcast_words_retain_individual_counts(spark, broadcast_words):
    rng = random.Random(2)
    train_texts = [generate_zipf_text(rng, rng.randint(1, 80)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts[:20],
        *(generate_zipf_text(rng, 2**power) for power in range(12)),
    ]
    model = train_kneser_ney(
        documents(spark, train_texts), broadcast_words=broadcast_words
    )
    assert len(model.vocabulary.frequent.value[0]) <= broadcast_words
    actual = (
        cross_entropies(documents(spark, texts), model, passes=1)
        .orderBy("doc_id")
        .collect()
    )
    expected = list(map(fit_reference_model(train_texts), texts))
    assert [math.exp(row.entropy) for row in actual] == pytest.approx(
        expected, rel=1e-5
    )


def test_entropy_is_unaffected_by_shard_count_and_executor_loss(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    train_df = docs_df.filter("doc_id % 2 = 0")
    baseline_model = train_kneser_ney(train_df)
    small_shard_model = train_kneser_ney(train_df, shard_tokens=50)
    assert small_shard_model.vocabulary.shards > 10 * baseline_model.vocabulary.shards
    with losing_the_executor(spark) as executor_losses:
        actual = cross_entropies(docs_df, small_shard_model, passes=2).collect()
    assert executor_losses
    assert_same_rows(
        actual, cross_entropies(docs_df, baseline_model, passes=1).collect()
    )


def test_packed_keys_round_trip():
    fields = np.random.default_rng(1).choice([0, 1, 2, 300, 2**21 - 1], (3, 400))
    keys = np.sort(fields[0] << 42 | fields[1] << 21 | fields[2])
    for subset in (keys, keys[200:], keys[:0]):
        assert unpack_keys(pack_keys(subset, 21), 21).tolist() == subset.tolist()


def test_empty_tables(spark):
    model = train_kneser_ney(documents(spark, []))
    row = classify_quality(
        make_df(spark, [(1, "a b", "en")], SCHEMA), model, passes=1
    ).first()
    assert row.kept and row.perplexity == pytest.approx(2, rel=1e-5)
    assert classify_quality(make_df(spark, [], SCHEMA), model, passes=1).collect() == []


def test_labels_determine_per_language_thresholds(spark):
    first_bad_steps = {"en": 70, None: 96, "fr": 100, "de": None}
    rows = []
    labels = []
    for lang, cutoff in first_bad_steps.items():
        for step in range(100):
            rows.append((len(rows), lang, step))
            if cutoff and step % 2 == 0:
                labels.append((rows[-1][0], int(step < cutoff)))
    scored_df = spark.createDataFrame(rows, "doc_id bigint, lang string, step bigint")
    labels_df = make_df(
        spark, [*labels, labels[0], (1, None)], "doc_id bigint, quality int"
    )
    thresholds = dict(compute_language_thresholds(scored_df, 90, labels_df).collect())
    assert thresholds == {"en": 69, None: 95, "fr": 89, "de": 89}
    assert dict(
        compute_language_thresholds(scored_df, 90, None).collect()
    ) == dict.fromkeys(first_bad_steps, 89)


def test_keeps_held_out_high_quality_documents_and_drops_most_low_quality(
    spark, medium_dir
):
    labels_df = read_table(spark, medium_dir, "labels")
    predictions_df = quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    eval_df = predictions_df.filter("held_out OR quality = 0").selectExpr(
        "quality", "int(kept)"
    )
    retention_rates = dict(eval_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.1
