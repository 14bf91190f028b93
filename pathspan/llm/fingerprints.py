"""Order MinHash fingerprints, whose similarity decreases with the edit distance between two texts.

Each k-mer of code points is tagged with its occurrence number, so that repeats count. For each
slot, a random permutation selects the few lowest-ranked tagged k-mers, which are hashed in text
order. Two texts match on a slot only if they share those k-mers in the same order, so unlike plain
MinHash it detects reordered passages.
See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.llm.arrays import hash_windows, splitmix64, run_bounds

_SLOT_DIGITS = 8
_SENTINEL_CODE_POINT = 0x110000
_RANK_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``slots`` hashes, each over ``picks`` k-mers of ``k`` code points."""

    k: int = 8
    picks: int = 2
    slots: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.slots) < 1:
            raise ValueError("k, picks and slots must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text, with eight hex digits per slot.

        A null text is treated as empty, and a text too short for ``picks`` k-mers is padded.
        """

        @F.arrow_udf("string")
        def order_min_hash(texts: pa.Array) -> pa.Array:
            multipliers = (
                splitmix64(np.arange(self.slots)).astype(np.uint32)[:, None] | 1
            )
            fingerprints = [
                self._sign(text.as_py() or "", multipliers) for text in texts
            ]
            return pa.array(fingerprints, pa.string())

        return order_min_hash(text.cast("string"))

    def _sign(self, text: str, multipliers: np.ndarray) -> str:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        if (pad_length := self.k + self.picks - 1 - len(code_points)) > 0:
            code_points = np.append(code_points, [_SENTINEL_CODE_POINT] * pad_length)
        # The high 32 bits of an entry hold the k-mer hash. The low 32 bits hold its position for
        # the sort, then its occurrence number.
        entries = hash_windows(code_points.astype(np.uint64), self.k)
        low_bits, kmers = entries.view("<u4").reshape(-1, 2).T
        low_bits[:] = indices = np.arange(len(entries))
        entries.sort()
        positions = low_bits.copy()
        bounds = run_bounds(kmers)
        low_bits[:] = indices - np.repeat(bounds[:-1], np.diff(bounds))
        entry_hashes = splitmix64(entries).astype(np.uint32)

        selected = np.empty((self.slots, self.picks), np.int64)
        batch_size = max(_RANK_BATCH_SIZE // len(entry_hashes), 1)
        for start in range(0, self.slots, batch_size):
            ranks = multipliers[start : start + batch_size] * entry_hashes
            for pick in range(self.picks):
                selected[start : start + batch_size, pick] = min_indices = ranks.argmin(
                    1
                )
                ranks[np.arange(len(ranks)), min_indices] = 0xFFFFFFFF
        in_text_order = np.take_along_axis(selected, positions[selected].argsort(1), 1)
        hashes = hash_windows(kmers[in_text_order].ravel(), self.picks)[:: self.picks]
        return hashes.astype("<u4").tobytes().hex()


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates.

    Identical texts get identical fingerprints. No shuffle is needed. Extra columns are ignored, and
    empty input gives empty output.
    """
    return docs.select("doc_id", hasher.fingerprint(F.col("text")).alias("fingerprint"))


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null.

    Both fingerprints must use the same ``OrderMinHash`` parameters.
    """
    left, right = (
        F.regexp_extract_all(c, F.lit(f".{{{_SLOT_DIGITS}}}"), 0) for c in (a, b)
    )
    matches = F.filter(
        F.zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return F.array_size(matches) * _SLOT_DIGITS / F.length(a)
