"""Custody gaps caused by temporary releases.

A gap covers the dates strictly between a temporary release and the booking's next arrival, so the
release and return dates both count as held. A gap with no next arrival is open-ended.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, max_date_sentinel, min_date_sentinel
from pathspan.functions.text import norm_code
from pathspan.operators.intervals import (
    sum_overlapping_ranges,
    explode_ranges,
    fill_open_ends,
    truncate_to_dates,
)
from pathspan.operators.ordered import with_lag_lead
from pathspan.operators.rows import repeat_rows
from pathspan.operators.skew import HotKeys, find_hot_keys, salted_join, task_count

_SEGMENT_ORDER = ("credit_arrive_dt", "credit_release_dt", "release_type")
_PREVIOUS = "previous_credit_released"
_NEXT = "next_credit_arrived"

# Writing this many daily rows takes about as long as passing one row through the shuffles.
_DAYS_PER_ROW = 30

# Lag/lead values by position in a run of identical segments: only, first, middle and last row.
_DUPLICATE_GAPS_EXPR = f"""stack(4,
    release_before,    arrival_after,    bigint(twins = 1),
    release_before,    credit_arrive_dt, bigint(twins > 1),
    credit_release_dt, credit_arrive_dt, twins - 2,
    credit_release_dt, arrival_after,    bigint(twins > 1)
) AS ({_PREVIOUS}, {_NEXT}, copies)"""


def is_temporary_release() -> Column:
    """Whether a segment ends in a temporary release."""
    return norm_code("release_type") == "TEMPORARY RELEASE"


def find_hot_bookings(stays: DataFrame, segments: DataFrame) -> HotKeys:
    """Find booking numbers with enough stays or segments to cause skew."""
    booking_numbers = stays.select("booking_number").union(
        segments.select("booking_number")
    )
    return find_hot_keys(booking_numbers, ["booking_number"])


def find_hot_bookings_by_fanout(ranges: DataFrame, segments: DataFrame) -> HotKeys:
    """Like ``find_hot_bookings``, but also find bookings whose ``ranges`` explode into many days.

    Each day can appear once per temporary release in its booking.
    """
    day_counts = ranges.select("booking_number", Period.of_row().days().alias("days"))
    gap_flags = segments.select(
        "booking_number", is_temporary_release().alias("is_gap")
    )
    copies = F.greatest(F.count_if("is_gap"), F.lit(1))
    load = F.ceil(
        F.count("*") + F.zeroifnull(F.sum("days")) / _DAYS_PER_ROW * copies
    ).alias("load")
    booking_loads = (
        day_counts.unionByName(gap_flags, allowMissingColumns=True)
        .groupBy("booking_number")
        .agg(load)
    )
    return find_hot_keys(booking_loads, ["booking_number"], F.col("load"))


def release_gaps(segments: DataFrame, as_of: datetime) -> DataFrame:
    """Each temporary release, with the booking's release before it and its arrival after it."""
    hot_keys = find_hot_keys(segments, ["booking_number"])

    def repartition_by_all_columns(df: DataFrame) -> DataFrame:
        return df.repartition(task_count(df.sparkSession), *df.columns)

    return repeat_rows(
        _count_release_gaps(segments, as_of, hot_keys),
        "copies",
        repartition_by_all_columns if hot_keys else None,
    )


def _count_release_gaps(
    segments: DataFrame, as_of: datetime, hot_keys: HotKeys
) -> DataFrame:
    """Return the rows of ``release_gaps`` with a ``copies`` count instead of duplicates.

    Identical segments are aggregated before sorting. They would be adjacent in sort order, so only
    the first has a different predecessor and only the last has a different successor. Segments with
    a null booking number get null lag and lead values.
    """
    closed_segments = fill_open_ends(
        hot_keys.gather(segments), ["credit_release_dt"], as_of
    )
    segment_counts = closed_segments.groupBy("booking_number", *_SEGMENT_ORDER).agg(
        F.count("*").alias("twins")
    )
    releases = with_lag_lead(
        segment_counts,
        hot_keys,
        _SEGMENT_ORDER,
        previous={"release_before": "credit_release_dt"},
        following={"arrival_after": "credit_arrive_dt"},
    ).filter(is_temporary_release())
    stacked = releases.selectExpr("*", _DUPLICATE_GAPS_EXPR).filter("copies > 0")
    has_booking = F.isnotnull("booking_number")
    stacked = stacked.withColumns(
        {c: F.when(has_booking, stacked[c]) for c in (_PREVIOUS, _NEXT)}
    )
    truncated = truncate_to_dates(
        stacked, [_PREVIOUS, "credit_arrive_dt", "credit_release_dt", _NEXT]
    )
    return truncated.select(
        _PREVIOUS, "booking_number", *_SEGMENT_ORDER, _NEXT, "copies"
    )


def build_gap_timeline(
    segments: DataFrame, as_of: datetime, hot_keys: HotKeys
) -> DataFrame:
    """Build a timeline spanning all dates for each booking with gaps, split at gap boundaries.

    Each interval, from ``piece_first`` through ``piece_last``, has the booking's total ``gaps`` and
    the number ``covering`` that interval. A booking's intervals never overlap.
    """
    gap = Period(
        F.date_add("credit_release_dt", 1),
        F.coalesce(F.date_sub(_NEXT, 1), max_date_sentinel()),
    )
    unbounded = Period(min_date_sentinel(), max_date_sentinel())
    copies = F.col("copies")
    releases = _count_release_gaps(
        segments.dropna(subset="booking_number"), as_of, hot_keys
    )
    weighted_ranges = explode_ranges(
        releases,
        unbounded.tagged(gaps=copies, covering=0),
        gap.tagged(gaps=0, covering=copies),
    )
    intervals = sum_overlapping_ranges(
        weighted_ranges, ["booking_number"], ["gaps", "covering"]
    )
    return intervals.withColumnsRenamed(
        {"first_day": "piece_first", "last_day": "piece_last"}
    )


def split_ranges_at_gaps(
    ranges: DataFrame, segments: DataFrame, as_of: datetime, hot_keys: HotKeys
) -> DataFrame:
    """Split date ranges at their booking's gap boundaries, adding ``gaps`` and ``covering``.

    Each range joins only to the overlapping intervals from ``build_gap_timeline``, rather than to
    every gap in its booking.
    """
    overlap = Period.of_row() & Period(F.col("piece_first"), F.col("piece_last"))
    timeline = build_gap_timeline(segments, as_of, hot_keys)
    joined = salted_join(ranges, timeline, hot_keys, "left", overlap.has_days())
    # Unmatched rows have null interval bounds, which leaves their range unchanged.
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("gaps", "covering")}
    return joined.withColumns(overlap.columns() | counts).drop(
        "piece_first", "piece_last"
    )


def exclude_gaps(ranges: DataFrame, strict: bool = False) -> DataFrame:
    """Filter the output of ``split_ranges_at_gaps`` to held ranges, adding a ``copies`` count.

    By default a day counts once for each gap in its booking that does not cover it, so two gaps
    double-count held days and reintroduce released days. With ``strict`` a day counts once, and
    only if no gap covers it.
    """
    copies = F.expr(
        "bigint(covering = 0)" if strict else "greatest(gaps, 1) - covering"
    )
    return (
        ranges.withColumn("copies", copies)
        .filter("copies > 0")
        .drop("gaps", "covering")
    )
