"""Toxicity scoring using FTRL-proximal logistic regression over hashed n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Features are binary per text and are selected only if they are associated with toxic texts, so
adding benign words neither dilutes a toxic score nor accumulates into a false positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.llm.arrays import (
    GOLDEN,
    HashIndex,
    splitmix64,
    sizes_to_offsets,
    sorted_distinct,
)
from pathspan.llm.words import PUNCTUATION_TABLE, hash_words, text_chunks, select_texts
from pathspan.workspace import materialize_to_parquet

Batches = Iterator[pa.RecordBatch]

# Word offsets for each feature type, relative to its first word: 1- to 3-grams and skip-grams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_BATCH_EXAMPLES = 16


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser with per-weight learning rate ``alpha / (beta + sqrt(sum(grad^2)))``."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 10

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Train on arrays of active binary feature indices and return the weights, bias last."""
        z = np.zeros(num_features + 1)
        n = np.zeros(num_features + 1)
        l1_penalty = np.append(np.full(num_features, self.l1), 0)

        def compute_weights(indices: np.ndarray) -> np.ndarray:
            thresholded = np.maximum(np.abs(z[indices]) - l1_penalty[indices], 0)
            return (
                -np.sign(z[indices])
                * thresholded
                / ((self.beta + np.sqrt(n[indices])) / self.alpha + self.l2)
            )

        minibatches = []
        for start in range(0, len(examples), _BATCH_EXAMPLES):
            batch = [
                np.append(row, num_features)
                for row in examples[start : start + _BATCH_EXAMPLES]
            ]
            rows = np.repeat(np.arange(len(batch)), [len(row) for row in batch])
            active, columns = np.unique(np.concatenate(batch), return_inverse=True)
            minibatches.append(
                (active, rows, columns, labels[start : start + _BATCH_EXAMPLES])
            )
        for active, rows, columns, batch_labels in minibatches * self.epochs:
            weights = compute_weights(active)
            gradients = (_sigmoid(np.bincount(rows, weights[columns])) - batch_labels)[
                rows
            ]
            updated_n = n[active] + np.bincount(columns, gradients**2)
            sigma = (np.sqrt(updated_n) - np.sqrt(n[active])) / self.alpha
            z[active] += np.bincount(columns, gradients) - sigma * weights
            n[active] = updated_n
        return compute_weights(np.arange(num_features + 1))


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: sorted ``features`` hashes, their non-zero ``weights``, and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the full text's toxicity probability. Null or empty texts use only the bias."""

        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = HashIndex(self.features)
            for texts in text_chunks(batches):
                rows, feature_indices = _match_features(texts, index)
                logits = (
                    np.bincount(rows, self.weights[feature_indices], len(texts))
                    + self.bias
                )
                yield pa.array(_sigmoid(logits))

        return predict_toxicity(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 1_000_000,
    min_support: int = 3,
    min_lift: float = 20.0,
    optimiser: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` ``(doc_id, toxic)``.

    At most ``max_examples`` labelled ids are sampled by hash. A feature is selected if it occurs in
    at least ``min_support`` toxic texts and its rate in toxic texts is at least ``min_lift`` times
    its rate in clean ones. Only the top ``max_features`` by support are considered, which bounds
    the model size.

    Null ids and labels are ignored. Ids are deduplicated, keeping the maximum label and the text
    that sorts last. With no training examples, every text scores just under 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    sample = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    sample = materialize_to_parquet(
        sample.agg(F.max("text").alias("text")), "toxicity-sample"
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if not class_counts:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -1e-6)

    features, toxic_counts = _find_frequent_features(
        sample.filter("toxic = 1"), min_support, max_features
    )
    clean_counts = _document_frequencies(sample.filter("toxic = 0"), features)
    # Features absent from all clean texts always pass the lift filter.
    features = features[
        toxic_counts * class_counts.get(0, 0)
        >= min_lift * clean_counts * class_counts.get(1, 0)
    ]

    *weights, bias = optimiser.fit(
        *_build_training_examples(sample, features), len(features)
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        features[nonzero_indices], np.array(weights)[nonzero_indices], float(bias)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row, duplicates included.

    ``predicted`` is 1 if ``score >= threshold``. Texts are not truncated, and null or empty texts
    are scored as having no features. Extra columns are ignored; empty input gives empty output.
    """
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(model.score(F.col("text")) < threshold)


def _find_frequent_features(
    toxic_docs: DataFrame, min_support: int, max_features: int
) -> list[np.ndarray]:
    """Return the top features meeting ``min_support`` and their document counts, sorted by hash."""

    def extract_distinct_features(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            rows, features = _extract_features(chunk["text"])
            order = np.argsort(rows, kind="stable")
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))
            doc_features = [
                sorted_distinct(features[order[start:end]])
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch({"feature": np.concatenate(doc_features)})

    counts = (
        toxic_docs.mapInArrow(extract_distinct_features, "feature bigint")
        .groupBy("feature")
        .count()
    )
    top_features = (
        counts.filter(F.col("count") >= min_support)
        .orderBy(F.desc("count"), "feature")
        .limit(max_features)
    )
    return [
        column.to_numpy()
        for column in top_features.toArrow().sort_by("feature").columns
    ]


def _document_frequencies(docs: DataFrame, features: np.ndarray) -> np.ndarray:
    """Count the documents containing each of the sorted ``features``."""

    def count_documents(batches: Batches) -> Batches:
        index = HashIndex(features)
        counts = np.zeros(len(features), np.int64)
        for chunk in text_chunks(batches):
            np.add.at(counts, _match_features(chunk["text"], index)[1], 1)
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        docs.mapInArrow(count_documents, "place bigint, texts bigint")
        .groupBy("place")
        .sum("texts")
    )
    feature_indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(feature_indices, counts, len(features))


def _build_training_examples(
    sample: DataFrame, features: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the feature indices and labels of the sampled texts, shuffled deterministically."""

    @F.arrow_udf("array<int>")
    def get_feature_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = HashIndex(features)
        for texts in text_chunks(batches):
            rows, feature_indices = _match_features(texts, index)
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
            yield pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32))

    training_data = sample.select(
        F.xxhash64("doc_id").alias("turn"), get_feature_indices("text"), "toxic"
    )
    _, examples, labels = training_data.toArrow().sort_by("turn").columns
    return list(examples.to_numpy()), labels.to_numpy()


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
    )
    word_hashes, word_counts = hash_words(normalised, PUNCTUATION_TABLE)
    word_rows = np.repeat(np.arange(len(texts), dtype=np.int32), word_counts)
    rows, features = [], []
    for seed, offsets in enumerate(NGRAM_OFFSETS):
        num_windows = max(len(word_hashes) - offsets[-1], 0)
        hashes = np.full(num_windows, seed, np.uint64)
        for offset in offsets:
            hashes *= GOLDEN
            hashes += word_hashes[offset : offset + num_windows]
        is_same_row = word_rows[:num_windows] == word_rows[offsets[-1] :]
        rows.append(word_rows[:num_windows][is_same_row])
        features.append(splitmix64(hashes)[is_same_row])
    return np.concatenate(rows), np.concatenate(features).view(np.int64)


def _match_features(texts: pa.Array, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature index) pairs for features found in ``index``."""
    rows, features = _extract_features(texts)
    hits, feature_indices = index.find(features)
    return np.divmod(
        sorted_distinct(rows[hits].astype(np.int64) << 32 | feature_indices), 1 << 32
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
