"""Tests that sequence packing preserves each document's token IDs and leaves no gaps."""

import os
import random
import string
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pathspan.llm.packing import OpenBins, assemble_sequences, pack_documents
from pathspan.llm.token_ids import ID_TYPE, Encoder
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_df, generate_text


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_tokenizer_output_and_are_densely_packed(spark, name):
    rng, capacity = random.Random(1), 256
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> e\u0301 \u0301 ΟΔΟΣ a\x1cb",
        "a " * (capacity - 1),
    ]
    rows = [
        *enumerate(
            texts + [generate_text(rng, rng.randint(1, 300)) for _ in range(400)]
        )
    ]
    rows += [rows[20], (None, "no id")]
    docs_df = make_df(spark, rows, "doc_id bigint, text string")
    chunks = pack_documents(docs_df, get_tokenizer_path(name), capacity).collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk_tokens = token_ids[start : start + capacity]
            expected.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens)
            )
    actual = [
        (*chunk[:4], np.frombuffer(chunk.token_ids, ID_TYPE).tolist())
        for chunk in chunks
    ]
    assert_same_rows(actual, expected)

    placements = sorted(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    sequences = [
        list(group) for _, group in groupby(placements, lambda placement: placement[0])
    ]
    for sequence in sequences:
        end_offsets = [offset + length for _, offset, length in sequence]
        assert [offset for _, offset, _ in sequence] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    assert len(sequences) <= 1.02 * sum(chunk.length for chunk in chunks) / capacity


def test_assembled_sequences_split_into_original_chunks(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, [None, "", *(generate_text(rng, rng.randint(1, 60)) for _ in range(100))]
    )
    chunks_df = pack_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), 64, position=docs_df.doc_id
    )
    actual = []
    for row in assemble_sequences(chunks_df).collect():
        token_ids = np.frombuffer(row.token_ids, ID_TYPE)
        assert len(token_ids) == row.length <= 64 and row.position == min(row.doc_ids)
        actual += zip(
            row.doc_ids,
            (chunk.tobytes() for chunk in np.split(token_ids, row.offsets[1:])),
        )
    assert sorted(actual) == sorted(
        (row.doc_id, row.token_ids) for row in chunks_df.collect()
    )
    assert assemble_sequences(chunks_df.limit(0)).collect() == []


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_search(limit):
    rng, bins, free_spaces = random.Random(limit), OpenBins(100, limit), []
    for length in rng.choices(range(1, 101), k=3000):
        best_fit = min((space for space in free_spaces if space >= length), default=100)
        assert bins.place(length)[1] == 100 - best_fit
        if best_fit < 100:
            free_spaces.remove(best_fit)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit - length]))[-limit:]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_wordwise_encoding_matches_tokenizer():
    rng = random.Random(1)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    symbols = [*string.punctuation, *"astdJÉéßİµΣ😀19  \t\n\x0b\x1c\u0301\u0338\u00a0"]
    symbols.append("<|endoftext|>")
    texts = ["".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(5000)]
    encoder = Encoder(Path(tokenizer_path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    actual = [
        np.frombuffer(token_ids, ID_TYPE).tolist()
        for token_ids in encoder.encode(pa.array(texts))
    ]
    assert encoder.is_wordwise
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
