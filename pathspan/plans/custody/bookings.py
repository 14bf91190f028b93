"""Aggregate stay rows into bookings by booking number."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, day_of, timestamp_literal
from pathspan.functions.text import code_label


def aggregate_bookings(
    stays: DataFrame, as_of: datetime, **aggregates: Column
) -> DataFrame:
    """Return one row per booking, spanning its earliest ``in_date`` to its latest ``out_date``.

    If any row has a null ``out_date``, the booking is flagged ``is_open`` and ends at ``as_of``.
    ``started_at`` and ``ended_at`` are timestamps, ``first_day`` and ``last_day`` are their dates,
    and ``n_days`` is the inclusive day count. Bookings that have no start or end before they start
    are dropped. ``aggregates`` maps additional column names to aggregate expressions.
    """
    is_open = F.count("out_date") < F.count("*")
    by_booking = stays.dropna(subset="booking_number").groupBy("booking_number")
    bookings = by_booking.agg(
        F.min("in_date").alias("started_at"),
        F.when(is_open, timestamp_literal(as_of))
        .otherwise(F.max("out_date"))
        .alias("ended_at"),
        is_open.alias("is_open"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    period = Period(day_of("started_at"), day_of("ended_at"))
    valid_bookings = bookings.filter(F.col("started_at") <= F.col("ended_at"))
    return valid_bookings.withColumns(period.columns() | {"n_days": period.days()})


def aggregate_court_bookings(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Explode the output of ``aggregate_bookings`` to one row per booking and ``court``."""
    with_courts = aggregate_bookings(
        stays, as_of, courts=F.collect_set(code_label("court_code"))
    )
    return with_courts.withColumn("court", F.explode("courts")).drop("courts")
