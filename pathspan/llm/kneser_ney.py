"""An interpolated modified Kneser-Ney trigram model with counts sharded across the cluster.

Smoothing follows Chen and Goodman (1998). A trigram ``u v w`` is sharded by its middle word, which
co-locates all bigram and trigram counts needed for its probability. To mitigate skew, a frequent
middle word is salted by ``u`` into several slices, and its lower orders are replicated to each.

The vocabulary is unbounded. A word's id is its 64-bit hash, or a short dictionary code if the word
is frequent. Only frequent words are broadcast. This saves space without affecting probabilities.

Counts and lookup requests are shuffled as compressed blocks of sorted codes, plus the hashes of
words without a code. Requests reference texts by row index within a chunk, and responses are
grouped by that chunk, so document ids are sent once regardless of the number of shards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pathspan.llm.arrays import (
    expand_list_indices,
    lookup_sorted,
    splitmix64,
    release_memory,
    run_bounds,
)
from pathspan.llm.compression import pack, pack_keys, unpack, unpack_keys
from pathspan.llm.words import hash_words, text_chunks, select_texts
from pathspan.operators.skew import task_count
from pathspan.workspace import materialize_to_parquet

Batches = Iterator[pa.RecordBatch]

# N-grams as one row of word ids per position, paired with one or more rows of counts.
Counts = tuple[np.ndarray, np.ndarray]

_CODE_BITS = 21
_CODES = 1 << _CODE_BITS

# ``_EDGE`` is the boundary token: BOS in a context and EOS as the last word. In a block,
# ``_HASHED`` is the placeholder for a word without a code.
_EDGE, _HASHED, _FIRST_WORD = range(3)

_CHUNK_BYTES = 1 << 22
_MIN_SHARDS = 16
_SLICES_PER_SHARD = 4
_MERGE_KEYS = 1 << 21
_RESPONSES_PER_BATCH = 64

# Log-probabilities are summed as fixed-point integers, so the result is independent of order.
_UNITS_PER_NAT = 1_000_000

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)

# ``tally`` holds the counts of counts: how many of a block's n-grams have count 1, 2, 3, 4 and 5+.
_NGRAM_SCHEMA = pa.schema(
    {"codes": pa.binary(), "hashes": pa.binary(), "values": pa.binary()}
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("shard", "int64"),
        ("order", "int64"),
        *_NGRAM_SCHEMA,
        ("tally", pa.list_(pa.int64())),
    ]
)

# Only the first block of a chunk sets ``texts``, which lists each text with its trigram count.
_TEXT_LIST_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64(), "n": pa.int64()})
)
_RESPONSE_SCHEMA = pa.schema(
    {"chunk": pa.int64(), "values": pa.binary(), "texts": _TEXT_LIST_TYPE}
)
_REQUEST_SCHEMA = pa.schema(
    [
        ("shard", "int64"),
        ("lane", "int64"),
        ("chunk", "int64"),
        *_NGRAM_SCHEMA,
        ("texts", _TEXT_LIST_TYPE),
    ]
)

_CHANGED_INPUT_MESSAGE = (
    "a retried task met the documents in a different order; store them in a table"
)


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes and codes of the frequent words, and the number of shards each is salted over."""

    frequent: Broadcast
    slices: np.ndarray
    shards: int

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of each trigram ``u v w`` as ``v u w``, and its text's row index."""
        hashes, counts = hash_words(texts)
        words = pa.array(hashes.view(np.int64)).dictionary_encode()
        unique_hashes = words.dictionary.to_numpy()
        ids = lookup_sorted(*self.frequent.value, unique_hashes, unique_hashes)[
            words.indices.to_numpy()
        ]
        ids = np.insert(ids, np.cumsum(counts), _EDGE)
        row_indices, positions = expand_list_indices(counts + 1)
        middle, first = (
            np.where(positions >= lag, np.roll(ids, lag), _EDGE) for lag in (1, 2)
        )
        return np.stack([middle, first, ids]), row_indices

    def slices_of(self, words: np.ndarray) -> np.ndarray:
        return self.slices.take(_word_codes(words), mode="clip")

    def home_shards(self, words: np.ndarray) -> np.ndarray:
        return (splitmix64(words) % self.shards).view(np.int64)

    def trigram_shards(self, ngrams: np.ndarray) -> np.ndarray:
        middle, first, _ = ngrams
        return (self.home_shards(middle) + first % self.slices_of(middle)) % self.shards


@dataclass(frozen=True)
class KneserNeyModel:
    """Blocks of trigram and continuation counts, with the counts of counts for each order.

    Each bigram stores two counts: its own and that of its last word.
    """

    vocabulary: Vocabulary
    trigrams: DataFrame
    bigrams: DataFrame
    unigrams: DataFrame
    tallies: dict[int, np.ndarray]


def train_kneser_ney(
    train_docs: DataFrame,
    shard_tokens: int = 1_500_000,
    broadcast_words: int = 1_000_000,
) -> KneserNeyModel:
    """Train a model on ``train_docs``, with about ``shard_tokens`` tokens per shard.

    Each ``text`` is one sentence, split on ASCII whitespace with A-Z lowercased. Every word is
    counted separately, whether or not it is among the ``broadcast_words`` most frequent. Null text
    is treated as empty, and rows are not deduplicated. Empty input produces a uniform model.
    """
    if not 0 <= broadcast_words <= _CODES - _FIRST_WORD:
        raise ValueError(f"broadcast_words must be from 0 to {_CODES - _FIRST_WORD}")
    texts = train_docs.select(F.col("text").cast("string"))
    vocabulary = _build_vocabulary(texts, shard_tokens, broadcast_words)

    def count_trigrams(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            ngrams, counts = _count_ngrams(vocabulary.trigrams(chunk["text"])[0])
            yield _build_blocks(ngrams, counts, vocabulary.trigram_shards(ngrams))

    def count_bigram_continuations(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            ngrams, counts = _count_ngrams(_extract_bigrams(_unpack_ngrams(row)[0]))
            yield _build_blocks(ngrams, counts, vocabulary.home_shards(ngrams[1]))

    def count_unigram_continuations(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            words, counts = _count_ngrams(_unpack_ngrams(row)[0][1:])
            yield _build_blocks(words, counts, vocabulary.home_shards(words[0]))

    def add_word_counts(batches: Batches) -> Batches:
        for row in _iter_rows(batches):
            ngrams, counts = _unpack_ngrams(row)
            _, word_indices, word_counts = np.unique(
                ngrams[1], return_inverse=True, return_counts=True
            )
            counts = np.vstack([counts, word_counts[word_indices]])
            yield _build_blocks(ngrams, counts, vocabulary.home_shards(ngrams[0]))

    trigrams = _aggregate_by_shard(texts, count_trigrams, "trigrams")
    bigrams_by_last_word = _aggregate_by_shard(
        trigrams, count_bigram_continuations, "bigrams-by-last-word"
    )
    bigrams = _aggregate_by_shard(bigrams_by_last_word, add_word_counts, "bigrams")
    unigrams = materialize_to_parquet(
        bigrams_by_last_word.mapInArrow(
            count_unigram_continuations, from_arrow_schema(_BLOCK_SCHEMA)
        ),
        "unigrams",
    )
    counts_of_counts = {
        1: _sum_counts_of_counts(unigrams),
        2: _sum_counts_of_counts(bigrams),
        3: _sum_counts_of_counts(trigrams),
    }
    return KneserNeyModel(vocabulary, trigrams, bigrams, unigrams, counts_of_counts)


def cross_entropies(docs: DataFrame, model: KneserNeyModel, passes: int) -> DataFrame:
    """Compute ``entropy`` in nats per word, including EOS, per distinct ``(doc_id, text_hash)``.

    Texts are joined to the counts in ``passes`` passes, so only one subset is on disk at a time.
    Read ``docs`` from a table so that retried tasks produce the same chunks.
    """
    vocabulary = model.vocabulary
    counts_of_counts = model.tallies
    # Replicate a small model, one replica per ``lane``, so a large corpus can still use every task.
    num_replicas = max(task_count(docs.sparkSession) // (vocabulary.shards * passes), 1)

    def generate_requests(batches: Batches) -> Batches:
        for chunk_index, chunk in enumerate(text_chunks(batches, _CHUNK_BYTES)):
            yield _build_requests(chunk, chunk_index, vocabulary, num_replicas)

    def generate_responses(batches: Batches) -> Batches:
        for _, rows in groupby(_iter_rows(batches), itemgetter("shard", "lane")):
            responses = _score_requests(rows, counts_of_counts)
            while response_batch := list(islice(responses, _RESPONSES_PER_BATCH)):
                chunk_ids, values, texts = zip(*response_batch)
                yield pa.record_batch(
                    [chunk_ids, values, _text_lists(texts)], _RESPONSE_SCHEMA
                )

    lower_orders = model.unigrams.union(model.bigrams)
    replicated = lower_orders.mapInArrow(
        partial(_replicate_to_slices, vocabulary), from_arrow_schema(_BLOCK_SCHEMA)
    )
    counts = replicated.union(model.trigrams)
    counts = counts.drop("tally").selectExpr(
        "*", f"explode(sequence(0, {num_replicas - 1})) AS lane"
    )
    metadata_columns = {
        "text_hash": F.xxhash64("text"),
        "partition": F.spark_partition_id(),
    }
    pass_results = []
    for pass_index in range(passes):
        texts = select_texts(docs).filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == pass_index
        )
        requests = texts.withColumns(metadata_columns).mapInArrow(
            generate_requests, from_arrow_schema(_REQUEST_SCHEMA)
        )
        colocated = counts.unionByName(requests, allowMissingColumns=True).repartition(
            "shard", "lane"
        )
        sorted_blocks = colocated.sortWithinPartitions(
            "shard", "lane", F.asc_nulls_last("order")
        )
        responses = sorted_blocks.mapInArrow(
            generate_responses, from_arrow_schema(_RESPONSE_SCHEMA)
        ).repartition("chunk")
        sorted_responses = responses.sortWithinPartitions("chunk", F.isnull("texts"))
        entropies = sorted_responses.mapInArrow(
            _aggregate_entropies, "doc_id bigint, text_hash bigint, entropy double"
        )
        pass_results.append(materialize_to_parquet(entropies.distinct(), "entropies"))
    return reduce(lambda acc, df: acc.union(df), pass_results)


def estimate_discounts(counts_of_counts: Iterable[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    n = np.array(list(counts_of_counts), float)
    if n.all():
        counts = np.arange(1, 4)
        estimates = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (estimates > 0).all():
            return np.array([0, *estimates])
    return np.array([0, *_DEFAULT_DISCOUNTS])


class _NgramTable:
    """Lookup table for n-grams of one order, sorted by key. The context is all but the last word."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, counts_of_counts: np.ndarray
    ) -> None:
        self.keys = _ngram_keys(ngrams)
        self.last_word_counts = counts[-1]
        self.contexts, context_indices = np.unique(
            _ngram_keys(ngrams[:-1]), return_inverse=True
        )
        discounts = estimate_discounts(counts_of_counts[:4])[np.minimum(counts[0], 3)]
        totals = np.bincount(context_indices, counts[0])
        self.kept = (counts[0] - discounts) / totals[context_indices]
        self.passed = np.bincount(context_indices, discounts) / totals

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        backoff_weights = lookup_sorted(
            self.contexts, self.passed, _ngram_keys(ngrams[:-1]), 1
        )
        return (
            lookup_sorted(self.keys, self.kept, _ngram_keys(ngrams))
            + backoff_weights * lower_order_probs
        )

    def word_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the last word's continuation count per unigram or bigram; 0 for unseen n-grams."""
        return lookup_sorted(self.keys, self.last_word_counts, _ngram_keys(ngrams))


def _unigram_probabilities(
    counts: np.ndarray, counts_of_counts: dict[int, np.ndarray]
) -> np.ndarray:
    """Compute unigram probabilities from continuation counts.

    The discounted mass is spread uniformly over the training words, EOS and the unknown word.
    """
    discounts = estimate_discounts(counts_of_counts[1][:4])
    total = counts_of_counts[2].sum()
    if not total:
        return np.full(len(counts), 1 / 2)
    uniform_mass = (
        counts_of_counts[1]
        @ discounts[[1, 2, 3, 3, 3]]
        / (counts_of_counts[1].sum() + 1)
    )
    return (counts - discounts[np.minimum(counts, 3)] + uniform_mass) / total


def _word_codes(words: np.ndarray) -> np.ndarray:
    return np.where(words >> _CODE_BITS, _HASHED, words)


def _concat_codes(codes: np.ndarray) -> np.ndarray:
    keys = np.zeros(codes.shape[1], np.int64)
    for row in codes:
        keys <<= _CODE_BITS
        keys |= row
    return keys


def _ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's concatenated codes, or a 64-bit hash of its ids if a word has no code."""
    keys = _concat_codes(ngrams)
    hashed_indices = np.flatnonzero(np.bitwise_or.reduce(ngrams) >> _CODE_BITS)
    hashes = np.zeros(len(hashed_indices), np.int64)
    for words in ngrams:
        hashes = splitmix64(hashes ^ words[hashed_indices]).view(np.int64)
    keys[hashed_indices] = hashes
    return keys


def _extract_bigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams[::2]


def _build_vocabulary(
    texts: DataFrame, shard_tokens: int, broadcast_words: int
) -> Vocabulary:
    def count_words(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            hashes = hash_words(chunk["text"])[0].view(np.int64)
            yield pa.record_batch(
                pa.array(hashes).value_counts().flatten(), ["word", "n"]
            )

    partial_counts = texts.mapInArrow(count_words, "word bigint, n bigint")
    word_counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    frequencies, num_words = (column.to_numpy() for column in histogram.columns)
    frequency_cutoff = int(
        frequencies[np.cumsum(num_words) > broadcast_words].max(initial=0)
    )
    frequent_words = (
        word_counts.filter(F.col("n") > frequency_cutoff).toArrow().sort_by("word")
    )
    hashes, counts = (column.to_numpy() for column in frequent_words.columns)
    order = np.argsort(-counts, kind="stable")
    codes = _FIRST_WORD + np.argsort(order)
    total_tokens = max(int(frequencies @ num_words), 1)
    num_shards = max(-(-total_tokens // shard_tokens), _MIN_SHARDS)
    required_slices = np.minimum(
        np.ceil(counts[order] / total_tokens * num_shards * _SLICES_PER_SHARD),
        num_shards,
    )
    slice_counts = np.array(
        [*[1] * _FIRST_WORD, *required_slices[required_slices > 1], 1], np.int64
    )
    return Vocabulary(
        texts.sparkSession.sparkContext.broadcast((hashes, codes)),
        slice_counts,
        num_shards,
    )


def _aggregate_by_shard(
    df: DataFrame, count_fn: Callable[[Batches], Batches], name: str
) -> DataFrame:
    """Apply ``count_fn`` to ``df``, sum the partial counts and materialize one block per shard."""

    def merge(batches: Batches) -> Batches:
        for shard, blocks in groupby(_iter_rows(batches), itemgetter("shard")):
            ngrams, counts = _merge_blocks(blocks)
            yield _build_blocks(ngrams, counts, np.full(ngrams.shape[1], shard))

    schema = from_arrow_schema(_BLOCK_SCHEMA)
    partitioned = (
        df.mapInArrow(count_fn, schema)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return materialize_to_parquet(partitioned.mapInArrow(merge, schema), name)


def _sum_counts_of_counts(blocks: DataFrame) -> np.ndarray:
    sums = [F.zeroifnull(F.sum(F.col("tally")[i])) for i in range(5)]
    return np.array(blocks.agg(*sums).first())


def _replicate_to_slices(vocabulary: Vocabulary, batches: Batches) -> Batches:
    """Replicate each word's unigram or bigrams to every shard holding a slice of its trigrams."""
    for row in _iter_rows(batches):
        ngrams, counts = _unpack_ngrams(row)
        slice_counts = vocabulary.slices_of(ngrams[0])
        for salt in range(slice_counts.max()):
            ngrams, counts, slice_counts = (
                a.compress(slice_counts > salt, -1)
                for a in (ngrams, counts, slice_counts)
            )
            shard = (row["shard"] + salt) % vocabulary.shards
            yield _build_blocks(ngrams, counts, np.full(len(slice_counts), shard))


def _build_requests(
    chunk: pa.RecordBatch, chunk_index: int, vocabulary: Vocabulary, num_replicas: int
) -> pa.RecordBatch:
    """Build one lookup request per shard with a chunk's trigrams and their texts' row indices."""
    ngrams, row_indices = vocabulary.trigrams(chunk["text"])
    fields = [chunk["doc_id"], chunk["text_hash"], np.bincount(row_indices)]
    texts = pa.StructArray.from_arrays(fields, fields=_TEXT_LIST_TYPE.value_type.fields)
    # Derive the chunk id from its position and rows, so responses never match the wrong texts.
    key_columns = [
        chunk[name].fill_null(0).to_numpy()
        for name in ("partition", "doc_id", "text_hash")
    ]
    hashes = splitmix64(np.concatenate([[chunk_index], *key_columns]))
    chunk_id = (
        int(splitmix64(hashes + np.arange(len(hashes), dtype=np.uint64)).sum()) >> 1
    )
    blocks = [
        (
            shard,
            chunk_id % num_replicas,
            chunk_id,
            *_pack_ngrams(ngrams.take(indices, 1), row_indices[None, indices]),
        )
        for shard, indices in _group_by_shard(vocabulary.trigram_shards(ngrams))
    ]
    texts_column = _text_lists([texts, *[None] * (len(blocks) - 1)])
    return pa.record_batch([*zip(*blocks), texts_column], _REQUEST_SCHEMA)


def _score_requests(
    rows: Iterator[dict], counts_of_counts: dict[int, np.ndarray]
) -> Iterator[tuple]:
    """Load a shard's counts, then sum negative log-probabilities per text for each request.

    The shard of ``u v w`` has the unigram probability of ``w`` only if ``v w`` was seen; otherwise
    that probability is just a multiplicative factor. It is therefore always divided out, then
    multiplied back in by the next trigram, whose middle word is ``w``. The first trigram of a text
    does this for EOS.
    """
    empty = np.empty((3, 0), np.int64)
    tables = {
        order: _NgramTable(empty[:order], empty, counts_of_counts[order])
        for order in counts_of_counts
    }
    for order, blocks in groupby(rows, itemgetter("order")):
        if order:
            tables[order] = _NgramTable(*_merge_blocks(blocks), counts_of_counts[order])
            continue
        for block in blocks:
            ngrams, (row_indices,) = _unpack_ngrams(block)
            bigrams = _extract_bigrams(ngrams)
            middle_probs = _unigram_probabilities(
                tables[1].word_counts(ngrams[:1]), counts_of_counts
            )
            last_probs = _unigram_probabilities(
                tables[2].word_counts(bigrams), counts_of_counts
            )
            trigram_probs = tables[3].interpolate(
                ngrams, tables[2].interpolate(bigrams, last_probs)
            )
            neg_log_probs = np.rint(
                -np.log(trigram_probs / last_probs * middle_probs) * _UNITS_PER_NAT
            )
            counts = np.bincount(row_indices)
            unique_rows = np.flatnonzero(counts)
            sums = np.bincount(row_indices, neg_log_probs)[unique_rows].astype(np.int64)
            values = pack(
                np.diff(unique_rows, prepend=0),
                counts[unique_rows],
                np.abs(sums),
                sums < 0,
            )
            yield block["chunk"], values, block["texts"]


def _aggregate_entropies(batches: Batches) -> Batches:
    """Aggregate each chunk's responses into entropies. The one with ``texts`` must come first."""
    for _, blocks in groupby(_iter_rows(batches), itemgetter("chunk")):
        first_block = next(blocks)
        if first_block["texts"] is None:
            raise RuntimeError(_CHANGED_INPUT_MESSAGE)
        doc_ids, hashes, expected_counts = first_block["texts"].flatten()
        totals = np.zeros((2, len(doc_ids)), np.int64)
        for block in chain([first_block], blocks):
            row_deltas, counts, sums, is_negative = unpack(block["values"])
            totals[:, np.cumsum(row_deltas)] += [
                counts,
                np.where(is_negative, -sums, sums),
            ]
        counts, neg_log_probs = totals
        if not np.array_equal(counts, expected_counts):
            raise RuntimeError(_CHANGED_INPUT_MESSAGE)
        entropies = neg_log_probs / counts / _UNITS_PER_NAT
        yield pa.record_batch(
            [doc_ids, hashes, entropies], ["doc_id", "text_hash", "entropy"]
        )


def _text_lists(arrays: Sequence[pa.Array | None]) -> pa.Array:
    """Build a list column with one list of texts per array, mapping ``None`` to null."""
    null_list = pa.nulls(1, _TEXT_LIST_TYPE)
    return pa.concat_arrays(
        [
            (
                null_list
                if a is None
                else pa.ListArray.from_arrays([0, len(a)], a, _TEXT_LIST_TYPE)
            )
            for a in arrays
        ]
    )


def _count_ngrams(ngrams: np.ndarray) -> Counts:
    return _sum_counts([(ngrams, np.ones((1, ngrams.shape[1]), np.int64))])


def _sum_counts(partial_counts: list[Counts]) -> Counts:
    """Return the distinct n-grams in ``partial_counts``, sorted by key, with their summed counts."""
    ngrams, counts = (
        partial_counts[0]
        if len(partial_counts) == 1
        else map(np.hstack, zip(*partial_counts))
    )
    keys = _ngram_keys(ngrams)
    order = np.argsort(keys)
    starts = run_bounds(keys[order])[:-1]
    return ngrams.take(order[starts], 1), np.add.reduceat(
        counts.take(order, 1), starts, 1
    )


def _merge_blocks(blocks: Iterable[dict]) -> Counts:
    """Sum the counts in ``blocks``, merging incrementally to limit duplicate n-grams in memory."""
    partial_counts, num_buffered = [], 0
    for block in blocks:
        partial_counts.append(_unpack_ngrams(block))
        num_buffered += partial_counts[-1][0].shape[1]
        if num_buffered > _MERGE_KEYS:
            partial_counts = [_sum_counts(partial_counts)]
            num_buffered = 0
    return _sum_counts(partial_counts)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def _group_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    for start, end in pairwise(run_bounds(shard_ids[order])):
        yield int(shard_ids[order[start]]), order[start:end]


def _build_blocks(
    ngrams: np.ndarray, counts: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Serialize ``ngrams`` and their ``counts`` into one block per shard."""
    rows = []
    for shard, indices in _group_by_shard(shard_ids):
        packed = _pack_ngrams(ngrams.take(indices, 1), counts.take(indices, 1))
        rows.append(
            (shard, len(ngrams), *packed, _counts_of_counts(counts[0, indices]))
        )
    return pa.record_batch(list(map(list, zip(*rows))), _BLOCK_SCHEMA)


def _iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict of Python values, leaving lists as Arrow arrays."""
    for batch in batches:
        for scalars in zip(*batch.columns):
            values = [
                s.values if isinstance(s, pa.ListScalar) else s.as_py() for s in scalars
            ]
            yield dict(zip(batch.column_names, values))
    release_memory()


def _pack_ngrams(ngrams: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Serialize a block's sorted ``codes``, ``hashes`` of words without a code, and ``values``."""
    codes = _concat_codes(_word_codes(ngrams))
    order = np.argsort(codes)
    hashes = [
        words[order[_word_codes(words)[order] == _HASHED]].tobytes() for words in ngrams
    ]
    return (
        pack_keys(codes[order], _CODE_BITS),
        b"".join(hashes),
        pack(*values.take(order, 1)),
    )


def _unpack_ngrams(block: dict) -> Counts:
    """Deserialize a block's n-grams and values. Requests have a null ``order`` and hold trigrams."""
    shifts = _CODE_BITS * np.arange(block["order"] or 3)[::-1, None]
    ngrams = unpack_keys(block["codes"], _CODE_BITS) >> shifts
    ngrams &= _CODES - 1
    ngrams[ngrams == _HASHED] = np.frombuffer(block["hashes"], np.int64)
    return ngrams, np.stack(unpack(block["values"]))
