"""Tests that the Jaccard join finds exactly the same connected components as brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pathspan.llm.count_tree import find_candidates, count_vectors
from pathspan.llm.jaccard import drop_near_duplicates, jaccard_components
from pathspan.llm.shingles import shingle_sets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_df,
    compute_component_ids,
    generate_text,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def find_similar_pairs(doc_shingles: list[set], percent: int) -> set[tuple[int, int]]:
    pairs = combinations([(doc_id, s) for doc_id, s in enumerate(doc_shingles) if s], 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }


def brute_force_clusters(texts: list, width: int, percent: int) -> list[tuple]:
    doc_shingles = [shingles(text, width) for text in texts]
    component_ids = compute_component_ids(
        range(len(doc_shingles)), find_similar_pairs(doc_shingles, percent)
    )
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in enumerate(doc_shingles)
    ]


def generate_near_duplicate_texts(seed: int) -> list:
    """Generate variants above and below the threshold, texts sharing a prefix, and an edit chain."""
    rng = random.Random(seed)
    texts = EDGE_CASE_TEXTS * 2
    for length in (6, 30, 64, 126, 132, 260, 515, 3000):
        base = generate_text(rng, length)
        texts += [base, base.upper(), base + " " + generate_text(rng, length // 5)]
        texts += [
            replace_random_words(rng, base, rng.randint(1, 1 + length // 30))
            for _ in range(8)
        ]
    cluster_base = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 90)
    texts += [
        replace_random_words(rng, cluster_base, rng.randint(0, 5)) for _ in range(120)
    ]
    texts += [
        shared_prefix + " " + generate_text(rng, rng.randint(1, 60)) for _ in range(60)
    ]
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(5, 80, 10**6), (5, 80, 3000), (2, 55, 9000)]
)
def test_components_match_brute_force(spark, width, percent, tile):
    texts = generate_near_duplicate_texts(seed=tile)
    result_df = jaccard_components(documents(spark, texts), width, percent, tile)
    assert_same_rows(result_df.collect(), brute_force_clusters(texts, width, percent))


def test_similarity_threshold_is_inclusive(spark):
    tokens = [f"w{i}" for i in range(40)]
    # 8 of 10 shingles are shared in the first pair, and 15 of 19 in the second.
    token_lists = [tokens[:12], tokens[:14], tokens[17:36], tokens[17:40]]
    result_df = jaccard_components(documents(spark, map(" ".join, token_lists)))
    assert sorted(result_df.collect()) == [
        (0, 8, 0),
        (1, 10, 0),
        (2, 15, 2),
        (3, 19, 3),
    ]


def test_count_tree_finds_all_similar_pairs_and_prunes_most_disjoint_pairs():
    texts = [
        text for text in generate_near_duplicate_texts(seed=3) if text and text.strip()
    ]
    tokens, sizes, _ = shingle_sets(pa.array(texts), 5)
    counts, offsets = count_vectors(tokens, sizes)
    candidates = find_candidates(
        np.split(counts, offsets[1:-1]), sizes, 80, np.arange(len(texts))
    )
    candidate_pairs = {
        tuple(sorted((left_id, right_id)))
        for left_id, right_ids in candidates
        for right_id in right_ids
    }
    doc_shingles = [shingles(text, 5) for text in texts]
    assert find_similar_pairs(doc_shingles, 80) <= candidate_pairs
    assert sum(not doc_shingles[a] & doc_shingles[b] for a, b in candidate_pairs) < 10


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (7, "a b c"),
        (7, "a b c"),
        (9, "A  b c"),
        (None, "a b c"),
        (4, None),
        (5, None),
    ]
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(), [rows[0], *rows[3:]]
    )
    expected = [(7, 1, 7), (7, 1, 7), (9, 1, 7), (None, 1, None), (4, 0, 4), (5, 0, 5)]
    assert_same_rows(jaccard_components(docs_df).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
