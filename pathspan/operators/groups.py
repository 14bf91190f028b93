"""Per-group row selection and group-level filtering.

Every operator uses map-side reduction or salting, so it scales even if one group holds most rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    null_safe_join,
    salted_join,
)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Fastest with a selective key first."""
    return _one_per_key(df, keys, F.min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key."""
    return _one_per_key(df, keys, F.max_by, order_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable, order_by: Column | str
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that would buffer the whole group."""
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return null_safe_join(df, aggregated, keys)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows matching the distinct keys in ``keys_df``, using a null-safe semi join.

    A small key set, typical of a single batch, is broadcast to avoid shuffling ``df``.
    """
    return null_safe_join(df, broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def filter_groups(
    df: DataFrame, key: str, condition: Column, unless: Column | None = None
) -> DataFrame:
    """Keep all rows of groups where any row matches ``condition`` and none matches ``unless``.

    Rows with a null key belong to no group and are dropped.
    """
    keep_group = F.count_if(condition) > 0
    if unless is not None:
        keep_group &= F.count_if(unless) == 0
    matching_keys = (
        df.groupBy(key).agg(keep_group.alias("_chosen")).filter("_chosen").select(key)
    )
    return salted_join(df, matching_keys, find_hot_keys(df, [key]), "left_semi")
