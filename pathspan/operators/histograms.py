"""Exact statistics for day counts, computed from a histogram with one row per key and value.

Each key's histogram size is bounded by the date range, regardless of the input row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_quantile_flags(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    **percentiles: int
) -> DataFrame:
    """Flag the values whose cumulative count reaches a given percentage of their key's total.

    Specify each flag as ``name=percentile``. The lowest flagged value is that quantile.
    """
    key_window = Window.partitionBy(*keys)
    cumulative = F.sum(count_col).over(key_window.orderBy(value_col))
    total = F.sum(count_col).over(key_window)
    return histogram.withColumns(
        {
            name: cumulative * 100 >= total * percentile
            for name, percentile in percentiles.items()
        }
    )


def quantile(value_col: str, flag_col: str) -> Column:
    """Return an aggregate for the quantile that ``with_quantile_flags`` marked in ``flag_col``."""
    return F.min(F.when(F.col(flag_col), F.col(value_col)))


def mean(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the histogram's weighted mean, which is null if the total count is 0."""
    return F.try_divide(F.sum(F.col(value_col) * F.col(count_col)), F.sum(count_col))
