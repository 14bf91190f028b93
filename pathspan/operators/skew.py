"""Hot key detection and skew-aware joins."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_COUNT_SETTING = "spark.sql.shuffle.partitions"

# Keys at or below this row count are never worth splitting across tasks.
HOT_KEY_ROWS_SETTING = "spark.pathspan.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 3000

# A lookup within both of these limits is broadcast instead of shuffled.
MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_BYTES = 32 << 20

_SLICE = "_slice"
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Skew profile of the key ``columns``, mapping hot key hashes to slice (salt bucket) counts.

    Marking a key as hot only affects partitioning, never the result, so a profile of an input can
    be reused for DataFrames derived from it.
    """

    columns: tuple[str, ...]
    slices: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.columns).isin(list(self.slices))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key so aggregations, windows and joins on it share a shuffle.

        If any key is hot, return ``rows`` unchanged so each step can pre-aggregate or redistribute.
        """
        return rows if self else rows.repartition(*self.columns)

    def slice_count(self) -> Column:
        """Return the number of slices for a row's key, which is 1 unless the key is hot."""
        counts = F.map_from_arrays(
            F.lit(list(self.slices)), F.lit(list(self.slices.values()))
        )
        num_slices = counts.cast("map<bigint,int>")[F.xxhash64(*self.columns)]
        return F.when(self.matches(), num_slices).otherwise(1)

    def slice_of(self, rows: DataFrame) -> Column:
        """Compute each row's salt from its values and partition ID.

        The partition ID distinguishes identical rows. Neither input depends on row order, so a
        retried task assigns every row the same salt.
        """
        return F.pmod(F.hash(*rows.columns, F.spark_partition_id()), self.slice_count())


def task_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(TASK_COUNT_SETTING))


def static_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a table or streaming state, which Spark cannot coalesce later.

    Local mode needs no more partitions than cores. On a cluster, some executors may not have
    registered yet, so ``task_count`` is used.
    """
    context = spark.sparkContext
    is_local = context.master.startswith("local")
    return (
        min(task_count(spark), context.defaultParallelism)
        if is_local
        else task_count(spark)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> HotKeys:
    """Find the keys that would each fill more than half of an average shuffle partition.

    Runs one pre-aggregated pass that reads only ``keys``. A row that will be exploded later counts
    as ``weight`` rows.
    """
    spark = df.sparkSession
    num_tasks = task_count(df.sparkSession)
    row_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    hashed = df.select(F.xxhash64(*keys).alias("key_hash"), F.lit(weight).alias("size"))
    counts = hashed.rollup("key_hash").agg(F.sum("size").alias("size"))
    candidates = counts.filter(f"size > {row_threshold}").orderBy(
        F.desc("size"), "key_hash"
    )
    # The grand total sorts first, and at most 2 * num_tasks keys can each fill half a partition.
    sizes = dict(candidates.limit(2 * num_tasks + 1).collect())
    total = sizes.pop(None, 0)
    # Slices are hash-partitioned, so several per task are needed to balance the load.
    slice_counts = {
        key: _SLICES_PER_TASK * num_tasks * size // total for key, size in sizes.items()
    }
    hot_slice_counts = {
        key: count
        for key, count in slice_counts.items()
        if count > _SLICES_PER_TASK // 2
    }
    return HotKeys(tuple(keys), hot_slice_counts)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether ``lookup`` is within the broadcast limits for rows and bytes (as text)."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_count, total_bytes = lookup.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return row_count <= MAX_BROADCAST_KEYS and total_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup`` if it ``is_broadcastable``; otherwise it is shuffled.

    Checkpoint the lookup first if it is expensive to compute twice.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a ``lookup`` with few rows per key, broadcasting if small and salting otherwise."""
    if is_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, operator.eq, how)
    return salted_join(rows, lookup, find_hot_keys(rows, keys), how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows`` on ``hot_keys.columns`` to a ``lookup`` that has few rows per key.

    Rows with a hot key are salted into slices, and its lookup rows are replicated to each slice.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an additional
    join predicate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup rows that were copied")
    keys = list(hot_keys.columns)
    if hot_keys:
        rows = rows.withColumn(_SLICE, hot_keys.slice_of(rows))
        lookup = lookup.withColumn(
            _SLICE, F.explode(F.sequence(F.lit(0), hot_keys.slice_count() - 1))
        )
        keys.append(_SLICE)
    return _join(rows, lookup, keys, operator.eq, how, condition).drop(_SLICE)


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality.

    Spark reshuffles both sides for this join, even a side just grouped by ``keys``. That plan
    shape lets adaptive query execution (AQE) split a skewed partition.
    """
    return _join(rows, lookup, keys, lambda left, right: left.eqNullSafe(right), how)


def _join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    equals: Callable[[Column, Column], Column],
    how: str,
    condition: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        equals(F.col(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), reduce(operator.and_, predicates), how
    )
    return joined.drop(*key_aliases.values())
