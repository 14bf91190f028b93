"""Compression for arrays of mostly small integers, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

# Byte plane header: value count, column index, byte index and compressed size.
_PLANE_HEADER_DTYPE = np.dtype(
    [("count", "<u4"), ("column", "u1"), ("byte", "u1"), ("size", "<u4")]
)


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers, one byte plane at a time."""
    parts = []
    for col_idx, values in enumerate(columns):
        for byte_idx in range(max(int(values.max(initial=0)).bit_length() + 7 >> 3, 1)):
            plane = pa.compress(
                (values >> 8 * byte_idx).astype(np.uint8), "zstd", asbytes=True
            )
            parts += [
                np.array(
                    (len(values), col_idx, byte_idx, len(plane)), _PLANE_HEADER_DTYPE
                ).tobytes(),
                plane,
            ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into the original columns."""
    columns, offset = {}, 0
    while offset < len(packed):
        count, col_idx, byte_idx, size = np.frombuffer(
            packed, _PLANE_HEADER_DTYPE, 1, offset
        ).item()
        offset += _PLANE_HEADER_DTYPE.itemsize + size
        plane = np.frombuffer(
            pa.decompress(packed[offset - size : offset], count, "zstd"), np.uint8
        )
        columns[col_idx] = (
            columns.get(col_idx, 0) | plane.astype(np.int64) << 8 * byte_idx
        )
    return list(columns.values())


def pack_keys(keys: np.ndarray, bits: int) -> bytes:
    """Compress sorted keys made up of three fields, each ``bits`` wide.

    Each field is delta-encoded against the previous key, unless a higher-order field has changed.
    """
    columns = []
    for shift in (2 * bits, bits, 0):
        prefixes = keys >> shift
        fields = prefixes & (1 << bits) - 1
        columns.append(np.minimum(np.diff(prefixes, prepend=0), fields))
    return pack(*columns)


def unpack_keys(packed: bytes, bits: int) -> np.ndarray:
    """Decode the output of ``pack_keys`` into the original keys."""
    high_deltas, *lower_fields = unpack(packed)
    keys = np.cumsum(high_deltas)
    resets = high_deltas > 0
    for deltas in lower_fields:
        prefix_sums = np.cumsum(deltas)
        keys = keys << bits | prefix_sums - np.maximum.accumulate(
            (prefix_sums - deltas) * resets
        )
        resets |= deltas > 0
    return keys
