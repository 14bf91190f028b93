"""Word shingle sets for batches of texts, stored as sorted 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pathspan.llm.arrays import hash_windows, sizes_to_offsets
from pathspan.llm.words import hash_words


class ShingleSets(NamedTuple):
    """Sets concatenated in ``shingles``. Equal sets have equal checksums (``tags``) and ``sizes``."""

    shingles: np.ndarray
    sizes: np.ndarray
    tags: np.ndarray

    def without_copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate sets, keeping the first, and return the shingles with their set indices."""
        is_first = first_occurrence_mask(self.tags, self.sizes)
        set_indices = np.repeat(np.flatnonzero(is_first), self.sizes[is_first])
        return self.shingles[np.repeat(is_first, self.sizes)], set_indices


def first_occurrence_mask(checksums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each (checksum, size) pair."""
    order = np.lexsort((sizes, checksums))
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = (np.diff(checksums[order]) != 0) | (
        np.diff(sizes[order]) != 0
    )
    return is_first


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Compute the distinct ``width``-word shingles of each text.

    A text with fewer words yields one shingle, and a text with no words yields an empty set.
    """
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad each text so that a short one still fills a single shingle.
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
    window_hashes = hash_windows(padded, width)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    mask_run_lengths = np.column_stack(
        (shingle_counts, word_counts + width - shingle_counts)
    ).ravel()
    is_valid = np.repeat(np.tile([True, False], len(shingle_counts)), mask_run_lengths)
    shingles = window_hashes[is_valid[: len(window_hashes)]]

    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    shingles = shingles[distinct_indices]
    offsets = np.searchsorted(distinct_indices, offsets)
    checksums = np.diff(sizes_to_offsets(shingles.view(np.int64))[offsets])
    return ShingleSets(shingles, np.diff(offsets), checksums)
