"""Operators for rows that represent an inclusive date range, ``first_day`` through ``last_day``.

Jobs clip, join and count these ranges and explode them to one row per day last, if at all, so
shuffle size does not grow with the length of the ranges.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, day_of, timestamp_literal

RANGE_COLUMNS = ("first_day", "last_day")

_NON_EMPTY_RANGE = "first_day <= last_day"
_MONTHS_PER_UNIT = {"month": 1, "year": 12}


def number_series(spark: SparkSession, count: int) -> DataFrame:
    """Return the integers ``n`` from 0 up to, but not including, ``count``."""
    return spark.range(max(count, 0)).select(F.col("id").cast("int").alias("n"))


def date_spine(
    spark: SparkSession, start: date, end: date, output_col: str = "day"
) -> DataFrame:
    """Return one row per day from ``start`` through ``end``, or no rows if ``start > end``."""
    offsets = number_series(spark, (end - start).days + 1)
    return offsets.select(F.date_add(F.lit(start), "n").alias(output_col))


def fill_open_ends(df: DataFrame, columns: Sequence[str], as_of: datetime) -> DataFrame:
    """Close open-ended periods by filling nulls in ``columns`` with ``as_of``."""
    return df.withColumns(
        {name: F.coalesce(name, timestamp_literal(as_of)) for name in columns}
    )


def truncate_to_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Truncate the timestamps in ``columns`` to dates."""
    return df.withColumns({name: day_of(name) for name in columns})


def with_range(df: DataFrame, period: Period) -> DataFrame:
    """Set each row's range to ``period`` and drop rows whose range is empty."""
    return df.withColumns(period.columns()).filter(_NON_EMPTY_RANGE)


def clip_ranges(df: DataFrame, period: Period) -> DataFrame:
    """Intersect each range with ``period``."""
    return with_range(df, Period.of_row() & period)


def explode_ranges(df: DataFrame, *ranges: Column) -> DataFrame:
    """Explode each row into one row per non-empty range, given as ``Period.tagged`` structs."""
    other_cols = [name for name in df.columns if name not in RANGE_COLUMNS]
    return df.select(*other_cols, F.inline(F.array(*ranges))).filter(_NON_EMPTY_RANGE)


def day_ranges(df: DataFrame, start: str, end: str, max_days: int) -> DataFrame:
    """Replace ``start`` with the range from ``start`` through ``end``, capped at ``max_days``."""
    uncapped = Period.between(start, end)
    capped = Period(
        uncapped.first, F.least(uncapped.last, F.date_add(uncapped.first, max_days - 1))
    )
    return with_range(df, capped).drop(start)


def distinct_day_ranges(
    df: DataFrame, start: str, end: str, max_days: int
) -> DataFrame:
    """Like ``day_ranges``, but deduplicate days across rows that differ only in ``start``.

    Such rows have the same end, so a later start only adds days beyond the previous start's cap.
    Each group collects at most one value per calendar date, regardless of its row count.
    """
    group_cols = [name for name in df.columns if name != start]
    starts = df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_set(day_of(start))).alias("_starts")
    )
    exploded = starts.select("*", F.posexplode("_starts").alias("_index", start))
    first_new_day = F.date_add(F.get("_starts", F.col("_index") - 1), max_days)
    uncovered = Period(F.greatest("first_day", first_new_day), F.col("last_day"))
    return with_range(day_ranges(exploded, start, end, max_days), uncovered).drop(
        "_starts", "_index"
    )


def explode_days(df: DataFrame, output_col: str) -> DataFrame:
    """Explode each range into one row per day, with the date in ``output_col``."""
    offsets = (
        f"if({_NON_EMPTY_RANGE}, sequence(0, datediff(last_day, first_day)), NULL)"
    )
    days = df.selectExpr("*", f"explode({offsets}) AS _offset")
    return days.withColumn(output_col, F.date_add("first_day", "_offset")).drop(
        "_offset", *RANGE_COLUMNS
    )


def split_ranges(df: DataFrame, unit: str) -> DataFrame:
    """Split ranges by ``month`` or ``year``, adding that unit's first date as ``<unit>_start``."""
    start_col = f"{unit}_start"
    months = _MONTHS_PER_UNIT[unit]
    origin = f"trunc(first_day, '{unit}')"
    month_span = (
        f"(year(last_day) - year({origin})) * 12 + month(last_day) - month({origin})"
    )
    exploded = df.selectExpr(
        "*", f"explode(sequence(0, {month_span}, {months})) AS _months"
    )
    return exploded.selectExpr(
        "* EXCEPT (first_day, last_day, _months)",
        f"add_months({origin}, _months) AS {start_col}",
        f"greatest(first_day, {start_col}) AS first_day",
        f"least(last_day, add_months({start_col}, {months}) - 1) AS last_day",
    )


def month_masks(df: DataFrame) -> DataFrame:
    """Split each range into one row per ``month_start``, with its days in the bitmask ``day_mask``.

    ``bit_or`` can then union days on the map side, and ``bit_count`` gives the distinct count.
    """
    return (
        split_ranges(df, "month")
        .withColumn("day_mask", Period.of_row().day_mask())
        .drop(*RANGE_COLUMNS)
    )


def sum_overlapping_ranges(
    df: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Return disjoint ranges per key, summing ``weights`` over the rows that cover each range.

    Days on which the first weight sums to zero are excluded. Boundary deltas are pre-aggregated by
    date, so the window processes at most one row per key and calendar date.
    """
    start_deltas = ", ".join(weights)
    end_deltas = ", ".join(f"-{weight}" for weight in weights)
    boundaries = f"stack(2, first_day, {start_deltas}, last_day + 1, {end_deltas}) AS (first_day, {start_deltas})"
    per_date = df.selectExpr(*keys, boundaries).groupBy(*keys, "first_day")
    deltas = per_date.agg(*[F.expr(f"sum({weight}) AS {weight}") for weight in weights])
    window_sql = f"PARTITION BY {', '.join(keys)} ORDER BY first_day"
    segments = deltas.selectExpr(
        *keys,
        "first_day",
        f"lead(first_day) OVER ({window_sql}) - 1 AS last_day",
        *[
            f"sum({w}) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS {w}"
            for w in weights
        ],
    )
    return segments.filter(f"{weights[0]} != 0")


def daily_totals(
    df: DataFrame, keys: Sequence[str], weights: Sequence[str], date_col: str
) -> DataFrame:
    """Return one row per key and covered day, summing ``weights`` over the rows that cover it.

    The window is also partitioned by year, so ``keys`` may be empty.
    """
    segments = sum_overlapping_ranges(
        split_ranges(df, "year"), [*keys, "year_start"], weights
    )
    return explode_days(segments, date_col).select(*keys, date_col, *weights)
