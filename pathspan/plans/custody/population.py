"""Jail population metrics: daily counts, time served per booking and peak occupancy."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, day_of
from pathspan.operators.intervals import (
    daily_totals,
    explode_ranges,
    fill_open_ends,
    with_range,
)
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.skew import find_hot_keys
from pathspan.plans.custody.bookings import aggregate_bookings
from pathspan.plans.holds.gaps import split_ranges_at_gaps


def _split_booking_ranges(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Split each booking into disjoint date ranges, flagging temporary releases as ``away``."""
    hot_keys = find_hot_keys(segments, ["booking_number"])
    ranges = split_ranges_at_gaps(
        aggregate_bookings(stays, as_of), segments, as_of, hot_keys
    )
    return ranges.withColumn("away", F.col("covering") > 0)


def compute_time_served(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Each booking's days on the books, out on temporary release, and really served."""
    days = Period.of_row().days()
    is_away = F.col("away")
    by_booking = _split_booking_ranges(stays, segments, as_of).groupBy("booking_number")
    return by_booking.agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum(days).alias("booked_days"),
        F.sum(F.when(is_away, days).otherwise(0)).alias("released_days"),
        F.sum(F.when(is_away, 0).otherwise(days)).alias("served_days"),
    )


def compute_daily_population(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Per date: bookings on the books, admitted, released, out on temporary release and inside."""
    measures = ("on_books", "admissions", "releases", "away")

    def tag_measure(period: Period, measure: str) -> Column:
        return period.tagged(**{name: int(name == measure) for name in measures})

    row_period = Period.of_row()
    release_day = Period.between("ended_at", "ended_at").when(~F.col("is_open"))
    tagged_ranges = explode_ranges(
        _split_booking_ranges(stays, segments, as_of).withColumnRenamed(
            "away", "is_away"
        ),
        tag_measure(row_period, "on_books"),
        tag_measure(
            row_period & Period.between("started_at", "started_at"), "admissions"
        ),
        tag_measure(row_period & release_day, "releases"),
        tag_measure(row_period.when(F.col("is_away")), "away"),
    )
    totals = daily_totals(tagged_ranges, [], measures, "census_date")
    return totals.withColumn("in_custody", F.col("on_books") - F.col("away"))


def peak_occupancy(segments: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each date's midnight occupancy, peak occupancy and earliest time of the peak.

    The peak is the number of bookings in custody at midnight plus the day's largest cumulative
    increase. Increases are aggregated by hour and then by day, which avoids a global running total
    over all arrivals and releases.
    """
    periods = _merge_custody_periods(segments, as_of)
    epsilon = F.expr("INTERVAL 1 MICROSECOND")
    midnights = Period(
        F.date_add(day_of(F.col("since") - epsilon), 1),
        day_of(F.col("until") - epsilon),
    )
    overnight_ranges = with_range(periods, midnights).withColumn(
        "at_midnight", F.lit(1)
    )
    midnight_counts = daily_totals(overnight_ranges, [], ["at_midnight"], "census_date")

    events = periods.selectExpr("stack(2, since, 1, until, -1) AS (at, net)")
    midnight = F.col("census_date").cast("timestamp_ntz")
    deltas = (
        events.groupBy("at")
        .agg(F.sum("net").alias("net"))
        .withColumns(
            {"rise": F.col("net"), "census_date": day_of("at"), "hour": F.hour("at")}
        )
        .filter(F.col("at") > midnight)
    )
    daily_deltas = _aggregate_occupancy_deltas(
        _aggregate_occupancy_deltas(deltas, ["census_date", "hour"]), ["census_date"]
    )

    daily_stats = midnight_counts.join(daily_deltas, "census_date", "full").fillna(0)
    return daily_stats.select(
        "census_date",
        "at_midnight",
        (F.col("at_midnight") + F.greatest("rise", F.lit(0))).alias("peak"),
        F.when(F.col("rise") > 0, F.col("at")).otherwise(midnight).alias("peak_at"),
    )


def _merge_custody_periods(segments: DataFrame, as_of: datetime) -> DataFrame:
    """Return each booking's time in custody as non-overlapping ``[since, until)`` intervals."""
    periods = fill_open_ends(segments, ["credit_release_dt"], as_of).select(
        "booking_number",
        F.col("credit_arrive_dt").alias("since"),
        F.col("credit_release_dt").alias("until"),
    )
    has_duration = F.col("since") < F.col("until")
    periods = periods.dropna().filter(has_duration)
    hot_keys = find_hot_keys(periods, ["booking_number"])
    by_arrival = hot_keys.gather(periods).groupBy("booking_number", "since")
    longest_periods = by_arrival.agg(F.max("until").alias("until"))
    ordered = with_preceding_aggregates(
        longest_periods, hot_keys, ["since"], covered_until=(F.max, "until")
    )
    trimmed = ordered.select(
        F.greatest("since", "covered_until").alias("since"), "until"
    )
    return trimmed.filter(has_duration)


def _aggregate_occupancy_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate consecutive occupancy deltas by ``keys``.

    Input and output rows hold a ``net`` change, the largest cumulative increase (``rise``) and the
    time it was first reached (``at``).
    """
    running_total = F.sum("net").over(Window.partitionBy(*keys).orderBy("at"))
    cumulative = deltas.withColumn("rise", running_total - F.col("net") + F.col("rise"))
    return cumulative.groupBy(*keys).agg(
        F.sum("net").alias("net"),
        F.max("rise").alias("rise"),
        F.min_by("at", F.struct(-F.col("rise"), "at")).alias("at"),
    )
