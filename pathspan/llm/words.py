"""Vectorized word splitting and hashing over Arrow text buffers."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.llm.arrays import (
    GOLDEN,
    expand_list_indices,
    splitmix64,
    sizes_to_offsets,
    release_memory,
    run_bounds,
)

# Definition of a word for word counts and shingling.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def make_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def text_chunks(batches: Iterator[Rows], chunk_bytes: int = 1 << 18) -> Iterator[Rows]:
    """Split text arrays, or record batches with a ``text`` column, into chunks.

    Each chunk holds at most ``chunk_bytes`` bytes of text, plus one additional text.
    """
    for batch in batches:
        release_memory()
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(sizes_to_offsets(lengths)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)
    release_memory()


class WordSpans(NamedTuple):
    """Word and text offsets into ``data``, the translated and padded bytes of a batch of texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def find_words(texts: pa.Array, table: bytes) -> WordSpans:
    """Translate bytes with ``table`` and locate space-delimited words. Null texts have no words."""
    text_bytes = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *text_bytes, b" " * 8]).translate(table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    text_starts = sizes_to_offsets(np.array([len(text) + 1 for text in text_bytes])) + 1
    return WordSpans(data, boundaries[::2], boundaries[1::2], text_starts)


def hash_words(
    texts: pa.Array, table: bytes = WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text."""
    data, starts, ends, text_starts = find_words(texts, table)
    # Read each word in 8-byte blocks, truncating the last block at the end of the word.
    block_counts = (ends - starts + 7) >> 3
    word_indices, block_indices = expand_list_indices(block_counts)
    byte_offsets = starts[word_indices] + 8 * block_indices
    remaining_bytes = ends[word_indices] - byte_offsets
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[byte_offsets]
    blocks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    blocks += remaining_bytes.astype(np.uint64) * GOLDEN
    hashes = np.add.reduceat(splitmix64(blocks), sizes_to_offsets(block_counts)[:-1])
    return hashes, np.diff(np.searchsorted(starts, text_starts))
