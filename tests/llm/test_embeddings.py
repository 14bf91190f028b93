"""Tests that the grid order join finds exactly the same pairs as a brute-force comparison."""

import math

import numpy as np
import pytest

from pathspan.llm.embeddings import (
    max_rows_per_block,
    find_close_intervals,
    embedding_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, compute_component_ids

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(vectors: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = compute_component_ids(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "per_block"), [(24, 0.9, 600), (3, 0.995, 25)]
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, length, threshold, per_block
):
    rng = np.random.default_rng(length)
    base_vectors = rng.normal(size=(600, length))
    near_duplicates = base_vectors[rng.integers(0, 20, 300)] + rng.normal(
        scale=0.35, size=(300, length)
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, near_duplicates, base_vectors[[0] * 400]])
    )
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = embedding_duplicates(
        embeddings_df, threshold, block_bytes=per_block * length * 8
    )
    assert_same_rows(result_df.collect(), brute_force_clusters(vectors, threshold))


def test_distinguishes_cosines_near_threshold_at_either_block_precision(spark):
    angles = [math.acos(0.9 + 1e-12), -math.acos(0.9 - 1e-12)]
    vectors = np.array(
        [[1, 0], *([math.cos(angle), math.sin(angle)] for angle in angles)]
    )
    result_df = embedding_duplicates(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA), block_bytes=1
    )
    assert_same_rows(
        result_df.collect(), [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)]
    )


def test_block_size_scales_with_row_count_up_to_byte_limit(spark):
    dfs = [
        spark.range(n).selectExpr("array(1D, 0D) AS embedding")
        for n in (8000, 40000, 90000)
    ]
    assert [max_rows_per_block(df, 16 * 15000) for df in dfs] == [2000, 10000, 15000]


def test_distant_intervals_are_skipped():
    rows = range(256 * 64)
    pairs = list(
        find_close_intervals(np.linspace(-1, 1, len(rows))[:, None], rows, rows, 0.01)
    )
    assert len(pairs) == 64 + 63


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors, 20))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (1, [1.0, 0.0, 0.0]),
    ]
    expected += [(3, 2, 2, False), (2, 2, 2, True), (2, 2, 2, True), (1, 0, 1, True)]
    result_df = embedding_duplicates(
        make_df(spark, [*rows, (None, [1.0, 0.0])], SCHEMA)
    )
    assert_same_rows(result_df.collect(), [*expected, (None, 0, None, True)])


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(make_df(spark, [], SCHEMA)).collect() == []
