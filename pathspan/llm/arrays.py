"""NumPy steps that tasks share: hashing, runs of equal keys, lookups and disjoint sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64-bit hashes, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive ``values``, of which there must be that many."""
    count = len(values) - width + 1
    hashes = values[:count].astype(np.uint64)
    for step in range(1, width):
        hashes *= GOLDEN
        hashes += values[step : step + count]
    return splitmix64(hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_list_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of lists of these sizes: the number of its list, and its place in that list."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal ``keys`` starts, and where the last one ends."""
    edges = np.ones(len(keys) + 1, bool)
    edges[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(edges)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values`` in order. For hashes, sorting is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default=0
) -> np.ndarray:
    """The value of each ``wanted`` key among the sorted ``keys``, or ``default``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


class HashIndex:
    """Finds hashes among sorted ``keys``, behind a bitmap that turns most absent ones away."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.mask = (16 << len(keys).bit_length()) - 1
        self.occupied = np.zeros(self.mask + 1, bool)
        self.occupied[keys & self.mask] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the hits in ``wanted``, and their places in ``keys``."""
        likely = np.flatnonzero(self.occupied[wanted & self.mask])
        places = np.minimum(
            np.searchsorted(self.keys, wanted[likely]), len(self.keys) - 1
        )
        found = self.keys[places] == wanted[likely]
        return likely[found], places[found]


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place. ``roots`` maps every item to the lowest of its set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of ``values`` between consecutive ``offsets``, one cell each."""
    ends = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` afresh, so that no group spans two of them."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last = run_bounds(batch[key].to_numpy())[-2]
        if last or (waiting and waiting[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.concat_batches(waiting)


def release_memory() -> None:
    """Hand freed memory back to the system, since a Python worker outlives its tasks.

    Arrow and NumPy have an allocator each, and each would else keep its own peak for good.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
