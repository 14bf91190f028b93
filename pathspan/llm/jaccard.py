"""Exact Jaccard similarity join of documents on word shingles, using count-vector R-trees.

1. Convert each text to a set of hashed shingles and a count vector, and deduplicate the sets.
2. Partition the vectors with ``assign_neighbourhoods``, which never separates a similar pair. One
   tree over the whole corpus would not scale: in so many dimensions, the search is quadratic.
3. In each neighbourhood, use a ``count_tree`` to prune the sets that have no candidate match.
4. Fetch only the remaining sets, and verify the candidate pairs on their shingles.

An oversized neighbourhood is split into tiles. Every tile is first compared with tile 0, which
connects a large cluster of near-duplicates in linear time. The residual sets outside the largest
component are then compared with every tile.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    run_bounds,
    union_pairs,
    rebatch_by_key,
)
from pathspan.llm.count_tree import COUNT_TYPE, find_candidates, count_vectors
from pathspan.llm.neighbourhoods import (
    CHUNK_BYTES,
    COMMON_TOKENS_TYPE,
    find_common_tokens,
    assign_neighbourhoods,
)
from pathspan.llm.shingles import shingle_sets
from pathspan.llm.words import text_chunks, select_texts
from pathspan.operators.graph import connected_components
from pathspan.operators.groups import first_per_key, filter_by_keys, with_group_totals
from pathspan.operators.skew import null_safe_join
from pathspan.workspace import materialize_to_parquet

Batches = Iterator[pa.RecordBatch]

_SET_KEY = ["tag", "size"]

# Per-row overhead, in shingles, used when sizing tiles. Limits the rows in a tile of short texts.
_ROW_WEIGHT = 256


def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_shingles: int = 1_000_000
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set holds its distinct
    ``width``-word shingles, compared by 64-bit hash. Two texts match if their intersection is at
    least ``percent`` of their union, and ``component_id`` is the lowest id in the component. A task
    holds two tiles of about ``tile_shingles`` shingles at a time.

    A text shorter than ``width`` words is a single shingle. A null or blank text has no shingles
    and matches nothing, and long texts are not truncated. Rows with the same id share a component.
    A row with a null id matches nothing and has a null component. Extra columns are ignored, and
    empty input gives empty output.
    """
    sets, roots = _compute_sets_and_roots(
        select_texts(docs), width, percent, tile_shingles
    )
    return sets.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, tile_shingles: int = 1_000_000
) -> DataFrame:
    """Keep the row with the lowest id in each of the ``jaccard_components``, with all its columns.

    Ties on id go to the row whose text sorts first. All rows with a null id are kept.
    """
    _, roots = _compute_sets_and_roots(
        select_texts(docs), width, percent, tile_shingles
    )
    has_id = F.col("doc_id").isNotNull()
    unique_by_id = first_per_key(docs.filter(has_id), ["doc_id"], F.struct("text"))
    deduplicated = unique_by_id.join(
        roots.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"
    )
    return docs.filter(~has_id).unionByName(deduplicated)


def _compute_sets_and_roots(
    texts: DataFrame, width: int, percent: int, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set summary, and a ``(node, root)`` mapping for non-root ids."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    schema = f"doc_id bigint, tag bigint, size bigint, counts binary, common {COMMON_TOKENS_TYPE}"
    sets = materialize_to_parquet(
        texts.mapInArrow(partial(_summarize_shingle_sets, width=width), schema),
        "shingle-sets",
    )
    valid_sets = sets.filter(F.col("doc_id").isNotNull() & (F.col("size") > 0))
    distinct_sets = valid_sets.groupBy(*_SET_KEY).agg(
        F.min("doc_id").alias("doc_id"), F.first("counts").alias("counts")
    )
    tile_count = F.ceil(F.sum(F.col("size") + _ROW_WEIGHT) / tile_shingles)

    members = assign_neighbourhoods(texts, sets, width, percent).join(
        distinct_sets, _SET_KEY
    )
    members = with_group_totals(
        materialize_to_parquet(members, "neighbourhoods"), ["anchor"], tiles=tile_count
    )
    members = members.withColumn("tile", F.pmod(F.xxhash64("tag"), F.col("tiles")))
    members = members.withColumn("group", F.xxhash64("anchor", "tile"))
    filtered = _map_groups(
        members, partial(_filter_candidates, percent=percent), members.schema
    )
    candidates = materialize_to_parquet(
        filtered.drop("counts", "group"), "surviving-sets"
    )

    edges = _find_verified_edges(
        texts, _with_first_tile_partners(candidates), width, percent
    )
    exact_match_edges = with_group_totals(
        valid_sets, _SET_KEY, root=F.min("doc_id")
    ).select("doc_id", "root")
    roots = connected_components(edges.union(exact_match_edges))

    # With one or two tiles, the first pass has already covered every pair.
    oversized = candidates.filter(F.col("tiles") > 2)
    if not oversized.isEmpty():
        second_pass = materialize_to_parquet(
            _with_residual_partners(oversized, roots, tile_count), "outsiders"
        )
        roots = connected_components(
            roots.union(_find_verified_edges(texts, second_pass, width, percent))
        )
    return sets, roots


def _with_first_tile_partners(members: DataFrame) -> DataFrame:
    """Add a ``partners`` column that pairs tile 0 with every tile in its neighbourhood."""
    last_tile = F.col("tiles") - 1
    partners = F.when(
        F.col("tile") == 0, F.sequence(F.least(F.lit(1), last_tile), last_tile)
    )
    return members.withColumn("partners", partners.otherwise(F.array(F.lit(0))))


def _with_residual_partners(
    members: DataFrame, roots: DataFrame, tile_count: Column
) -> DataFrame:
    """Add a ``partners`` column that pairs residual sets with all sets in their neighbourhood.

    Residual sets are those outside the neighbourhood's largest component. They are reassigned to
    separate tiles, numbered downwards from -1.
    """
    labelled = members.join(roots, F.col("doc_id") == F.col("node"), "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "doc_id"))
    sizes = labelled.groupBy("anchor", "root").count()
    largest = sizes.groupBy("anchor").agg(
        F.max_by("root", F.struct("count", "root")).alias("main")
    )
    labelled = materialize_to_parquet(
        null_safe_join(labelled, largest, ["anchor"]), "crowded-sets"
    )
    is_residual = F.col("root") != F.col("main")
    residual_tile_counts = (
        labelled.filter(is_residual).groupBy("anchor").agg(tile_count.alias("extra"))
    )
    residual_tile = F.when(is_residual, -1 - F.pmod(F.xxhash64("tag"), F.col("extra")))
    tile = residual_tile.otherwise(F.col("tile"))
    last_tile = F.when(is_residual, F.col("tiles") - 1).otherwise(-1)
    partners = F.array_remove(F.sequence(-F.col("extra"), last_tile), tile)
    return null_safe_join(labelled, residual_tile_counts, ["anchor"]).select(
        "anchor", "doc_id", *_SET_KEY, tile.alias("tile"), partners.alias("partners")
    )


def _find_verified_edges(
    texts: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return edges connecting the similar sets in each pair of a ``tile`` and its ``partners``."""
    member_texts = filter_by_keys(texts, members.select("doc_id").distinct())
    sets = member_texts.mapInArrow(
        partial(_serialize_shingle_sets, width=width),
        "tag bigint, size bigint, set binary",
    )
    exploded = members.withColumn("partner", F.explode("partners"))
    pair_key = F.xxhash64(
        "anchor", F.least("tile", "partner"), F.greatest("tile", "partner")
    )
    df = exploded.join(sets.dropDuplicates(_SET_KEY), _SET_KEY)
    df = df.select(pair_key.alias("group"), "doc_id", "size", "set")
    return _map_groups(
        df, partial(_verify_candidates, percent=percent), "node bigint, root bigint"
    )


def _map_groups(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` to batches of complete groups, with each group sorted by ``doc_id``."""
    ordered = df.repartition("group").sortWithinPartitions("group", "doc_id")
    return ordered.mapInArrow(
        lambda batches: func(rebatch_by_key(batches, "group")), schema
    )


def _summarize_shingle_sets(batches: Batches, width: int) -> Batches:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        sets = shingle_sets(chunk["text"], width)
        counts = binary_column(*count_vectors(sets.shingles, sets.sizes))
        columns = [
            chunk["doc_id"],
            sets.tags,
            sets.sizes,
            counts,
            find_common_tokens(sets),
        ]
        yield pa.record_batch(columns, ["doc_id", *_SET_KEY, "counts", "common"])


def _serialize_shingle_sets(batches: Batches, width: int) -> Batches:
    for chunk in text_chunks(batches):
        shingles, sizes, tags = shingle_sets(chunk["text"], width)
        columns = [tags, sizes, binary_column(shingles, sizes_to_offsets(sizes))]
        yield pa.record_batch(columns, [*_SET_KEY, "set"])


def _filter_candidates(batches: Batches, percent: int) -> Batches:
    """Keep sets with a candidate match in the tree, and all sets in multi-tile neighbourhoods."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        is_candidate = batch["tiles"].to_numpy() > 1
        for start, end in pairwise(run_bounds(batch["group"].to_numpy())):
            if end - start > 1 and not is_candidate[start]:
                buffers = batch["counts"][start:end].to_pylist()
                vectors = [np.frombuffer(buf, COUNT_TYPE) for buf in buffers]
                roots = np.arange(end - start)
                for i, candidates in find_candidates(
                    vectors, sizes[start:end], percent, roots
                ):
                    union_pairs(roots, candidates, np.full_like(candidates, i))
                is_candidate[start:end] = np.bincount(roots)[roots] > 1
        yield batch.filter(is_candidate)


def _verify_candidates(batches: Batches, percent: int) -> Batches:
    """Verify each group's candidate pairs, and map non-root ids to their component's lowest id."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        root_ids = ids.copy()
        for start, end in pairwise(run_bounds(batch["group"].to_numpy())):
            sets = [
                np.frombuffer(buf, np.uint64)
                for buf in batch["set"][start:end].to_pylist()
            ]
            root_ids[start:end] = ids[
                start + _cluster_similar_sets(sets, sizes[start:end], percent)
            ]
        yield pa.record_batch({"node": ids, "root": root_ids}).filter(ids != root_ids)


def _cluster_similar_sets(
    sets: list[np.ndarray], sizes: np.ndarray, percent: int
) -> np.ndarray:
    counts, offsets = count_vectors(np.concatenate(sets), sizes)
    roots = np.arange(len(sets))
    for i, candidates in find_candidates(
        np.split(counts, offsets[1:-1]), sizes, percent, roots
    ):
        shingles = np.concatenate([sets[candidate] for candidate in candidates])
        is_shared = (
            sets[i].take(np.searchsorted(sets[i], shingles), mode="clip") == shingles
        )
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap >= percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        union_pairs(roots, matches, np.full_like(matches, i))
    return roots
