"""Skew-aware window operations that avoid sorting a hot key in a single task.

Non-skewed keys use a regular window. Rows with hot keys are range-partitioned into blocks that are
contiguous in the sort order. Each block is windowed independently, then adjusted with values
carried over from the other blocks, which requires one summary row per block.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.operators.skew import HotKeys, null_safe_join, task_count
from pathspan.workspace import checkpoint

_BLOCK = "_block"

# How to merge two partial results of each aggregate. Null represents an empty set of rows.
_COMBINE = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}


def with_preceding_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    **aggregates: tuple[Callable, Column | str],
) -> DataFrame:
    """Add running aggregates per key over the rows preceding the current row in ``order_by``.

    Each is given as ``name=(function, column)`` with ``F.sum``, ``F.min`` or ``F.max``, and is null
    where no preceding row has a value. Ties in ``order_by`` are broken arbitrarily.
    """
    keys = hot_keys.columns

    def build_preceding_window(
        partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ):
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def build_running_aggregates(partition_cols: Sequence[str]) -> dict[str, Column]:
        window = build_preceding_window(partition_cols, order_by)
        return {
            name: fn(value).over(window) for name, (fn, value) in aggregates.items()
        }

    if not hot_keys:
        return df.withColumns(build_running_aggregates(keys))

    blocks = _range_partition(df.filter(hot_keys.matches()), [*keys, *order_by])
    totals = blocks.groupBy(*keys, _BLOCK).agg(
        *[fn(value).alias(name) for name, (fn, value) in aggregates.items()]
    )
    cross_block_window = build_preceding_window(keys, [_BLOCK])
    carries = [
        fn(name).over(cross_block_window).alias(_carry_column_name(name))
        for name, (fn, _) in aggregates.items()
    ]
    block_aggregates = build_running_aggregates([*keys, _BLOCK])
    adjusted_cols = {
        name: _COMBINE[fn](block_aggregates[name], F.col(_carry_column_name(name)))
        for name, (fn, _) in aggregates.items()
    }
    return _apply_block_carries(
        df, hot_keys, blocks, totals.select(*keys, _BLOCK, *carries), adjusted_cols
    )


def with_lag_lead(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[str],
    previous: dict[str, str] | None = None,
    following: dict[str, str] | None = None,
) -> DataFrame:
    """Add lag and lead columns within each key.

    ``previous`` (lag) and ``following`` (lead) map each output column to its source column.
    ``order_by`` sorts ascending with nulls first, and must be unique within a key.
    """
    keys = hot_keys.columns
    shifts = {
        name: (F.lag, F.max_by, source) for name, source in (previous or {}).items()
    }
    shifts |= {
        name: (F.lead, F.min_by, source) for name, source in (following or {}).items()
    }
    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {n: shift(c).over(key_window) for n, (shift, _, c) in shifts.items()}
        )

    blocks = _range_partition(df.filter(hot_keys.matches()), [*keys, *order_by])
    boundaries = blocks.groupBy(*keys, _BLOCK).agg(
        *[
            agg_fn(source, F.struct(*order_by)).alias(name)
            for name, (_, agg_fn, source) in shifts.items()
        ]
    )
    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carries = [
        shift(name).over(cross_block_window).alias(_carry_column_name(name))
        for name, (shift, *_) in shifts.items()
    ]
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    adjusted_cols = {
        name: F.when(
            shift(F.lit(True)).over(block_window).isNull(),
            F.col(_carry_column_name(name)),
        ).otherwise(shift(source).over(block_window))
        for name, (shift, _, source) in shifts.items()
    }
    return _apply_block_carries(
        df, hot_keys, blocks, boundaries.select(*keys, _BLOCK, *carries), adjusted_cols
    )


def with_islands(
    df: DataFrame, hot_keys: HotKeys, start: str, end: str, output_col: str
) -> DataFrame:
    """Assign each period an island number, starting at 1 per key (gaps and islands).

    An island is a set of periods that overlap or touch, directly or transitively. No period may
    end before it starts.
    """
    # Break ties on all columns so that the same row starts each island if a task is retried.
    order_by = [
        start,
        end,
        *[c for c in df.columns if c not in (*hot_keys.columns, start, end)],
    ]
    with_max_end = with_preceding_aggregates(
        df, hot_keys, order_by, _reach=(F.max, end)
    )
    flagged = with_max_end.withColumn(
        "_opens", F.when(F.col(start) <= F.col("_reach"), 0).otherwise(1)
    )
    counted = with_preceding_aggregates(
        flagged, hot_keys, [*order_by, F.desc("_opens")], _opened=(F.sum, "_opens")
    )
    island_number = F.coalesce("_opened", F.lit(0)) + F.col("_opens")
    return counted.select(*df.columns, island_number.alias(output_col))


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``order_by``, using a distributed sort."""
    blocks = _range_partition(df, order_by)
    block_sizes = dict(blocks.groupBy(_BLOCK).count().collect())
    ordered_sizes = [
        block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))
    ]
    offset = F.get(
        F.lit(list(accumulate(ordered_sizes, initial=0))), F.col(_BLOCK)
    ).cast("bigint")
    row_in_block = F.row_number().over(Window.partitionBy(_BLOCK).orderBy(*order_by))
    return blocks.select(*df.columns, (offset + row_in_block).alias(output_col))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by ``order_by`` into one block per task.

    Partition boundaries are sampled, so the result is checkpointed to keep them the same for all
    downstream reads.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_by)
    return checkpoint(partitioned.withColumn(_BLOCK, F.spark_partition_id()))


def _apply_block_carries(
    df: DataFrame,
    hot_keys: HotKeys,
    blocks: DataFrame,
    carries: DataFrame,
    output_cols: dict[str, Column],
) -> DataFrame:
    """Add ``output_cols`` to ``df``, treating each non-skewed key as one block with no carry."""
    # Safe to broadcast: blocks are key ranges, so there are at most three carry rows per task.
    with_carries = null_safe_join(
        blocks, F.broadcast(carries), [*hot_keys.columns, _BLOCK]
    )
    combined = with_carries.unionByName(
        df.filter(~hot_keys.matches()), allowMissingColumns=True
    )
    return combined.select(
        *df.columns, *[value.alias(name) for name, value in output_cols.items()]
    )


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"
