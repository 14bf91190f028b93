"""Partition shingle sets by prefix filtering, so that every similar pair shares a neighbourhood.

Shingles are ordered by ascending frequency. Two sets with Jaccard similarity t share at least a
fraction t of each set, so their first shared shingle is no later than the start of the last
fraction t of either. Each shingle maps to a neighbourhood keyed by its anchor, the minimum tag of
the sets containing it, and a set is assigned to the neighbourhoods of its prefix shingles.
Near-duplicates are thus compared in a few neighbourhoods rather than once per shingle, and a widely
quoted passage only groups texts that contain little else.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathspan.llm.arrays import HashIndex, binary_column, sizes_to_offsets, run_bounds
from pathspan.llm.shingles import ShingleSets, first_occurrence_mask, shingle_sets
from pathspan.llm.words import text_chunks

CHUNK_BYTES = 1 << 21
COMMON_TOKENS_TYPE = "array<struct<token: bigint, sets: bigint>>"

# A shingle is sharded by its high bits and counted by its token, the low 32 bits. Collisions within
# a shard inflate frequencies but cannot separate two similar sets.
_TOKEN_MASK = (1 << 32) - 1
_SHARD_SHINGLES = 3_000_000
_MIN_SHARDS = 64

# A token is common if it occurs in at least this many sets of one chunk. The most common tokens are
# salted across all shards, and the rest are counted normally.
_COMMON_TOKEN_THRESHOLD = 4
_MAX_SALTED_TOKENS = 500_000

_SEGMENT_DTYPE = np.dtype([("tag", "<i8"), ("size", "<i4"), ("length", "<i4")])
_SHARED_COUNTS_SCHEMA = (
    "tag bigint, size bigint, frequency bigint, anchor bigint, shingles bigint"
)


def find_common_tokens(sets: ShingleSets) -> pa.Array:
    """Return a chunk's common tokens, each listed under the lowest-tagged set that contains it."""
    shingles, set_indices = sets.without_copies()
    tag_order = np.argsort(sets.tags)
    entries = np.sort(
        (shingles << np.uint64(32)) | np.argsort(tag_order).view(np.uint64)[set_indices]
    )
    bounds = run_bounds(entries >> np.uint64(32))
    is_common = np.diff(bounds) >= _COMMON_TOKEN_THRESHOLD
    first_entries = entries[bounds[:-1][is_common]]
    counts = np.diff(bounds)[is_common]
    anchor_indices = tag_order[first_entries & _TOKEN_MASK]
    order = np.argsort(anchor_indices)
    tokens = (first_entries >> np.uint64(32)).view(np.int64)
    token_counts = pa.StructArray.from_arrays(
        [tokens[order], counts[order]], ["token", "sets"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(anchor_indices, minlength=len(tag_order))),
        token_counts,
    )


def assign_neighbourhoods(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the memberships ``(anchor, tag, size)`` of the distinct shingle sets of ``texts``.

    ``sets`` provides each set's ``tag``, ``size`` and ``common`` tokens.
    """
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    num_shards = max(_MIN_SHARDS, -(-total_shingles // _SHARD_SHINGLES))
    salted_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_tokens_to_salt(sets)
    )

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salted_index = HashIndex(salted_broadcast.value[0])
        for chunk in text_chunks(batches, CHUNK_BYTES):
            yield _partition_tokens(
                shingle_sets(chunk["text"], width), num_shards, salted_index
            )

    def count_shared_tokens(blocks: pa.Table) -> pa.Table:
        return _count_shared(blocks, *salted_broadcast.value)

    blocks = texts.select("text").mapInArrow(
        shard_batches, "shard bigint, segments binary, tokens binary"
    )
    partial_counts = blocks.groupBy("shard").applyInArrow(
        count_shared_tokens, _SHARED_COUNTS_SCHEMA
    )
    shingle_counts = (
        partial_counts.repartition("tag", "size")
        .groupBy("tag", "size", "frequency", "anchor")
        .agg(F.sum("shingles").alias("shingles"))
    )
    suffix_window = Window.partitionBy("tag", "size").orderBy(
        F.desc("frequency"), "anchor"
    )
    cumulative_counts = shingle_counts.withColumn(
        "from_end", F.sum("shingles").over(suffix_window)
    )
    prefixes = cumulative_counts.filter(
        100 * F.col("from_end") >= percent * F.col("size")
    )
    return prefixes.select("anchor", "tag", "size").distinct()


def _find_tokens_to_salt(sets: DataFrame) -> list[np.ndarray]:
    """Return the sorted hot tokens that would skew a shard, with their frequencies and anchors."""
    common_tokens = sets.select("tag", F.inline("common"))
    totals = common_tokens.groupBy("token").agg(
        F.sum("sets").alias("sets"), F.min("tag")
    )
    hot_tokens = totals.orderBy(F.desc("sets"), "token").limit(_MAX_SALTED_TOKENS)
    return [
        column.to_numpy() for column in hot_tokens.toArrow().sort_by("token").columns
    ]


def _partition_tokens(
    sets: ShingleSets, num_shards: int, salted_index: HashIndex
) -> pa.RecordBatch:
    """Build one block per shard with its tokens and the segments mapping them to their sets."""
    shingles, set_indices = sets.without_copies()
    tokens = shingles.astype(np.uint32)
    shard_ids = (shingles >> np.uint64(32)).astype(np.uint32)
    hot_indices, _ = salted_index.find(tokens)
    shard_ids[hot_indices] += sets.tags[set_indices[hot_indices]].astype(np.uint32)
    shard_ids = (shard_ids % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order].astype(np.int64)
    set_indices = set_indices[order]

    segment_bounds = run_bounds(shard_ids * len(sets.sizes) + set_indices)
    segment_sets = set_indices[segment_bounds[:-1]]
    shard_ids = shard_ids[segment_bounds[:-1]]
    fields = [
        sets.tags[segment_sets],
        sets.sizes[segment_sets],
        np.diff(segment_bounds),
    ]
    shard_bounds = run_bounds(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[shard_bounds[:-1]],
            "segments": binary_column(
                np.rec.fromarrays(fields, _SEGMENT_DTYPE), shard_bounds
            ),
            "tokens": binary_column(tokens[order], segment_bounds[shard_bounds]),
        }
    )


def _count_shared(
    blocks: pa.Table,
    salted_tokens: np.ndarray,
    salted_frequencies: np.ndarray,
    salted_anchors: np.ndarray,
) -> pa.Table:
    """Count a shard's shared tokens, grouped by set, frequency and anchor."""
    segments = np.frombuffer(b"".join(blocks["segments"].to_pylist()), _SEGMENT_DTYPE)
    entries = np.frombuffer(b"".join(blocks["tokens"].to_pylist()), np.uint32).astype(
        np.uint64
    )
    entries <<= np.uint64(32)
    entries |= np.repeat(np.arange(len(segments), dtype=np.uint32), segments["length"])
    is_first = first_occurrence_mask(segments["tag"], segments["size"])
    entries = entries[np.repeat(is_first, segments["length"])]
    entries.sort()

    salted_index = HashIndex(salted_tokens)
    segment_indices, tokens = entries.view("<u4").reshape(-1, 2).T
    duplicate_indices = np.flatnonzero(tokens[1:] == tokens[:-1])
    is_shared = np.zeros(len(tokens), bool)
    is_shared[
        np.concatenate(
            (duplicate_indices, duplicate_indices + 1, salted_index.find(tokens)[0])
        )
    ] = True
    token_segments = segments[segment_indices[is_shared]]
    tokens = tokens[is_shared]

    bounds = run_bounds(tokens)
    run_lengths = np.diff(bounds)
    frequencies = run_lengths.copy()
    anchors = np.minimum.reduceat(token_segments["tag"], bounds[:-1])
    hot_indices, salted_positions = salted_index.find(tokens[bounds[:-1]])
    frequencies[hot_indices], anchors[hot_indices] = (
        salted_frequencies[salted_positions] + _SHARD_SHINGLES,
        salted_anchors[salted_positions],
    )
    columns = {
        "tag": token_segments["tag"].copy(),
        "size": token_segments["size"].astype(np.int64),
        "frequency": np.repeat(frequencies, run_lengths),
        "anchor": np.repeat(anchors, run_lengths),
    }
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "shingles"}
    )
