"""Exact near-duplicate detection for embeddings, using an epsilon grid order join.

For unit vectors, a cosine similarity of t equals a distance of epsilon = sqrt(2 - 2t). Vectors are
sorted by their epsilon-wide grid cells on the leading principal axes. The sorted sequence is then
self-joined recursively: two intervals are split further only while their bounding boxes lie within
epsilon. Projection never increases a distance, so no match is missed. Spark recurses from the whole
sequence down to block pairs, and tasks recurse within each pair.
See Böhm et al., "Epsilon Grid Order" (2001).

How much is pruned depends on the data. If the variance is spread evenly over many dimensions,
nearly all blocks are within epsilon on the leading axes, and the work grows quadratically.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce
from itertools import product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pathspan.llm.arrays import union_pairs
from pathspan.operators.graph import connected_components
from pathspan.operators.ordered import with_row_number
from pathspan.operators.skew import null_safe_join, task_count
from pathspan.workspace import checkpoint, materialize_to_parquet

_LEAF_ROWS = 256
_MIN_BLOCK_ROWS = 4 * _LEAF_ROWS
_FAN_OUT = 32

# Positions are shuffled in single precision, so pad epsilon by more than the rounding error.
_ROUNDING_TOLERANCE = 1e-6

# ``length`` is the number of elements per vector, and ``width`` is the bytes per element.
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "length": pa.int32(),
        "width": pa.int32(),
        "points": pa.binary(),
    }
)


def embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    dimensions: int = 8,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the lowest id in the component, and that row is marked ``kept``. The grid
    has ``dimensions`` axes, and a task holds two blocks of at most ``block_bytes`` of vectors at a
    time. Matches are counted in ``n_links`` but never materialized, and identical vectors are
    compared only once.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing.
    Vectors of different lengths never match. Duplicate rows match like any identical vectors, and
    rows with the same id share a component. A row with a null id matches nothing, has a null
    component and is kept. Extra columns are ignored, and empty input gives empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be a cosine below 1")
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.concat_ws(
        ":", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")
    )
    df = df.withColumn("digest", F.when(is_valid, digest))
    points = df.filter(F.col("digest").isNotNull()).groupBy("digest", "embedding")
    points = points.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))

    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE
    points = materialize_to_parquet(points, "distinct-vectors")
    block = F.expr(f"(rank - 1) div {max_rows_per_block(points, block_bytes)}")
    ranked = _rank_by_grid_cell(points, dimensions, epsilon).withColumn("block", block)
    ranked = materialize_to_parquet(ranked, "grid-order")
    blocks = ranked.groupBy("block").applyInArrow(
        _pack_block, from_arrow_schema(_BLOCK_SCHEMA)
    )
    pair_sides = _find_candidate_block_pairs(ranked, dimensions, epsilon).withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )

    def compare_blocks(pair: pa.Table) -> pa.Table:
        return _join_blocks(pair, dimensions, threshold, epsilon)

    pairs = pair_sides.join(blocks.hint("merge"), "block").groupBy(
        "low", "high", "length"
    )
    matches = pairs.applyInArrow(
        compare_blocks, "rank bigint, links bigint, node bigint, root bigint"
    )
    matches = materialize_to_parquet(matches, "vector-links")

    link_counts = matches.groupBy("rank").agg(F.sum("links").alias("links"))
    point_stats = ranked.join(link_counts, "rank", "left").select(
        "digest", "first_id", "copies", "links"
    )
    df = materialize_to_parquet(
        null_safe_join(df.drop("embedding"), point_stats, ["digest"], "left"), "vectors"
    )
    edges = matches.select("node", "root").union(df.select("vec_id", "first_id"))
    labelled = df.join(
        connected_components(edges), F.col("vec_id") == F.col("node"), "left"
    )
    return labelled.select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def max_rows_per_block(points: DataFrame, block_bytes: int) -> int:
    """Return the maximum rows per block that fit in ``block_bytes`` and give every task a pair.

    A vector is shuffled once for each block that is close to its own, so fewer blocks cost less.
    """
    num_points, max_length = points.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_blocks = math.ceil(math.sqrt(2 * task_count(points.sparkSession)))
    row_limit = max(block_bytes // (np.float64().itemsize * (max_length or 1)), 1)
    return min(max(math.ceil(num_points / num_blocks), _MIN_BLOCK_ROWS), row_limit)


def _rank_by_grid_cell(points: DataFrame, dimensions: int, epsilon: float) -> DataFrame:
    """Add each point's ``position`` on the leading axes, and its ``rank`` by grid cell."""
    principal_axes = _principal_axes(points, dimensions)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        positions = np.zeros((len(embeddings), dimensions))
        for mask, matrix in _matrices_by_length(embeddings):
            length = matrix.shape[1]
            axes = (
                principal_axes
                if length == len(principal_axes)
                else np.eye(length, dimensions)
            )
            positions[mask, : axes.shape[1]] = _unit_vectors(matrix) @ axes
        offsets = np.arange(len(embeddings) + 1) * dimensions
        return pa.ListArray.from_arrays(offsets, positions.ravel())

    cell = F.transform("position", lambda x: F.floor(x / epsilon))
    projected = points.withColumn("position", project("embedding"))
    projected = projected.withColumns({"length": F.size("embedding"), "cell": cell})
    return with_row_number(
        projected, ["length", "cell", "position", "digest"], "rank"
    ).drop("cell")


def _principal_axes(points: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading principal axes, as columns, of the vectors with the most common length."""
    length = points.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    if length is None:
        return np.empty((0, num_axes))

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a 1 to each vector so one Gram matrix holds the count, sums and sums of products.
        gram = np.zeros((length + 1, length + 1))
        for batch in batches:
            for _, matrix in _matrices_by_length(batch["embedding"]):
                augmented = np.column_stack(
                    (_unit_vectors(matrix), np.ones(len(matrix)))
                )
                gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.flatnonzero(gram), "value": gram[gram != 0]})

    embeddings = points.filter(F.size("embedding") == length).select("embedding")
    totals = (
        embeddings.mapInArrow(compute_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    flat_indices, values = (column.to_numpy() for column in totals.toArrow().columns)
    gram = np.bincount(flat_indices, values).reshape(length + 1, -1)
    moments = gram / gram[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :num_axes]


def _find_candidate_block_pairs(
    ranked: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Find block pairs ``low <= high`` with bounding boxes within ``epsilon``, level by level."""
    axes = range(dimensions)

    def bounding_box(low_col: str, high_col: str) -> Column:
        low = F.array(*[F.min(F.col(low_col)[axis]) for axis in axes]).alias("low")
        high = F.array(*[F.max(F.col(high_col)[axis]) for axis in axes]).alias("high")
        return F.struct(low, high).alias("box")

    def axis_distance(axis: int) -> Column:
        a, b = F.col("low_box"), F.col("high_box")
        return F.greatest(
            a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0)
        )

    boxes = checkpoint(
        ranked.groupBy("block").agg(bounding_box("position", "position"))
    )
    last_block = boxes.agg(F.max("block")).first()[0] or 0
    spans = [1]
    while spans[-1] * _FAN_OUT <= last_block:
        spans.append(spans[-1] * _FAN_OUT)
    is_close = reduce(add, [axis_distance(axis) ** 2 for axis in axes]) <= epsilon**2
    pairs = ranked.sparkSession.range(1).selectExpr("id AS low", "id AS high")
    for span in reversed(spans):
        intervals = boxes.groupBy(F.expr(f"block div {span}").alias("part"))
        intervals = intervals.agg(bounding_box("box.low", "box.high"))
        for side in ("low", "high"):
            children = intervals.selectExpr(
                f"part div {_FAN_OUT} AS {side}", "part", f"box AS {side}_box"
            )
            pairs = (
                pairs.join(children, side).drop(side).withColumnRenamed("part", side)
            )
        pairs = pairs.filter((F.col("low") <= F.col("high")) & is_close).select(
            "low", "high"
        )
    return pairs


def _matrices_by_length(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and a matrix of the selected vectors for each distinct vector length."""
    lengths = embeddings.value_lengths().to_numpy()
    for length in np.unique(lengths):
        mask = lengths == length
        yield mask, embeddings.filter(mask).flatten().to_numpy().reshape(-1, length)


def _unit_vectors(matrix: np.ndarray) -> np.ndarray:
    normalized = matrix.astype(np.float64)
    # Scale first to avoid overflow and underflow when the elements are squared.
    normalized /= np.abs(normalized).max(1, keepdims=True)
    normalized /= np.linalg.norm(normalized, axis=1, keepdims=True)
    return normalized


def _point_dtype(length: int, width: int, dimensions: int) -> np.dtype:
    metadata_fields = [(name, "<i8") for name in ("rank", "first_id", "copies")]
    coordinate_fields = [
        ("position", "<f4", (dimensions,)),
        ("vector", f"<f{width}", (length,)),
    ]
    return np.dtype(metadata_fields + coordinate_fields)


def _pack_block(block: pa.Table) -> pa.Table:
    """Serialize a block's points in rank order, as one binary value per vector length.

    Vectors are stored in single precision when the conversion is lossless.
    """
    block, packed = block.sort_by("rank"), []
    positions = (
        block["position"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    for mask, matrix in _matrices_by_length(block["embedding"].combine_chunks()):
        metadata = [
            block[name].to_numpy()[mask] for name in ("rank", "first_id", "copies")
        ]
        with np.errstate(over="ignore"):
            width = 4 if (matrix.astype(np.float32) == matrix).all() else 8
        dtype = _point_dtype(matrix.shape[1], width, positions.shape[1])
        points = np.rec.fromarrays([*metadata, positions[mask], matrix], dtype)
        packed.append(
            (block["block"][0].as_py(), matrix.shape[1], width, points.tobytes())
        )
    return pa.table(list(map(list, zip(*packed))), schema=_BLOCK_SCHEMA)


def _join_blocks(
    pair: pa.Table, dimensions: int, threshold: float, epsilon: float
) -> pa.Table:
    """Join two blocks, or self-join one. Return each matched point's link count and local root."""
    sides = [
        np.frombuffer(
            side["points"], _point_dtype(side["length"], side["width"], dimensions)
        )
        for side in pair.to_pylist()
    ]
    ranks, ids, copies, positions = (
        np.concatenate([side[name] for side in sides])
        for name in ("rank", "first_id", "copies", "position")
    )
    normalized = np.concatenate([_unit_vectors(side["vector"]) for side in sides])
    first = range(len(sides[0]))
    second = range(len(first), len(normalized)) or first
    # A single-precision prefilter prunes intervals in half the time. This margin covers its error.
    approx = normalized.astype(np.float32)
    approx_threshold = threshold - (normalized.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    link_counts = np.zeros(len(normalized), np.int64)
    roots = np.arange(len(normalized))
    for a, b in find_close_intervals(
        positions.astype(np.float64), first, second, epsilon
    ):
        if (
            approx[a.start : a.stop] @ approx[b.start : b.stop].T
        ).max() < approx_threshold:
            continue
        cosines = normalized[a.start : a.stop] @ normalized[b.start : b.stop].T
        left, right = np.divmod(np.flatnonzero(cosines >= threshold), len(b))
        in_upper_triangle = left + a.start < right + b.start
        left = left[in_upper_triangle] + a.start
        right = right[in_upper_triangle] + b.start
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_pairs(roots, left, right)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    columns = {"rank": ranks, "links": link_counts, "node": ids, "root": min_ids[roots]}
    return pa.table(columns).filter(link_counts > 0)


def find_close_intervals(
    positions: np.ndarray, first: range, second: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Recursively split two equal or disjoint intervals, yielding leaf pairs within ``epsilon``."""

    @cache
    def bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        points = positions[interval.start : interval.stop]
        return points.min(0), points.max(0)

    def split(interval: range) -> list[range]:
        middle = len(interval) // 2
        return (
            [interval[:middle], interval[middle:]]
            if len(interval) > _LEAF_ROWS
            else [interval]
        )

    def join(a: range, b: range) -> Iterator[tuple[range, range]]:
        (a_low, a_high), (b_low, b_high) = bounding_box(a), bounding_box(b)
        axis_distances = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
        if axis_distances @ axis_distances > epsilon**2:
            return
        if max(len(a), len(b)) <= _LEAF_ROWS:
            yield a, b
            return
        for left, right in product(split(a), split(b)):
            if left.start <= right.start:
                yield from join(left, right)

    return join(first, second)
