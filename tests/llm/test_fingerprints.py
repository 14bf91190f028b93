"""Tests for Order MinHash correctness and the effect of edits on fingerprint similarity."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathspan.llm.arrays import hash_windows, splitmix64
from pathspan.llm.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_df,
    generate_text,
)


def reference_fingerprint(text: str, minhash: OrderMinHash) -> str:
    kmers = (
        hash_windows(np.array(list(map(ord, text)), np.uint64), minhash.k) >> 32
    ).tolist()
    occurrences, numbered_kmers = Counter(), []
    for kmer in kmers:
        numbered_kmers.append(kmer << 32 | occurrences[kmer])
        occurrences[kmer] += 1
    hashes = splitmix64(np.array(numbered_kmers, np.uint64)).tolist()
    signature = []
    for multiplier in (splitmix64(np.arange(minhash.slots)) | 1).tolist():
        ranked_indices = sorted(
            range(len(kmers)), key=lambda i: hashes[i] * multiplier % 2**32
        )
        selected_kmers = [kmers[i] for i in sorted(ranked_indices[: minhash.picks])]
        signature.append(
            hash_windows(np.array(selected_kmers, np.uint64), minhash.picks)[0]
        )
    return np.array(signature).astype("<u4").tobytes().hex()


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(1)
    minhash = OrderMinHash(k=4, picks=3, slots=16)
    texts = [
        "ababababab",
        "é😀 mixed widths",
        generate_text(rng, 50),
        generate_text(rng, 5000),
    ]
    rows = sorted(fingerprint_documents(documents(spark, texts), minhash).collect())
    assert [row.fingerprint for row in rows] == [
        reference_fingerprint(text, minhash) for text in texts
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    rng = random.Random(2)
    minhash = OrderMinHash(slots=512)
    text = generate_text(rng, 2000)
    midpoint = len(text) // 2
    variants = [
        replace_random_words(rng, text, num_edits) for num_edits in (0, 20, 200, 2000)
    ]
    variants += [text[midpoint:] + text[:midpoint], text * 2]
    pairs_df = make_df(
        spark,
        [(n, text, variant) for n, variant in enumerate(variants)],
        "n int, a string, b string",
    )
    similarity_col = fingerprint_similarity(
        minhash.fingerprint(F.col("a")), minhash.fingerprint(F.col("b"))
    )
    rows = sorted(pairs_df.select("n", similarity_col).collect())
    identical, few_edits, many_edits, all_replaced, swapped, doubled = (
        similarity for _, similarity in rows
    )
    assert 1 == identical > few_edits > many_edits > all_replaced == 0
    assert swapped == pytest.approx(0.5, abs=0.12) and doubled == pytest.approx(
        0.25, abs=0.07
    )


def test_handles_edge_case_texts(spark):
    rows = sorted(
        fingerprint_documents(documents(spark, EDGE_CASE_TEXTS * 2)).collect()
    )
    fingerprints = [row.fingerprint for row in rows]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
