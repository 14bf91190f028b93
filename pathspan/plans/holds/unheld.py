"""Custody days with no court hold, which indicate unbilled beds or overdue releases."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.dates import Period
from pathspan.operators.intervals import RANGE_COLUMNS, sum_overlapping_ranges
from pathspan.plans.holds.days import build_stay_ranges
from pathspan.plans.holds.gaps import (
    split_ranges_at_gaps,
    exclude_gaps,
    find_hot_bookings,
)
from pathspan.plans.holds.rules import (
    apply_disposition_filter,
    apply_recognizance_filter,
)


def find_unheld_runs(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Find each inmate's runs of consecutive custody days with no hold under the strict rules.

    Each run reports its bounds, ``n_days``, the previous and next held days, and whether it
    includes the ``as_of`` date. Operates on ranges, at most one per inmate and calendar date.
    """
    valid_stays = stays.dropna(subset="inmate_number")
    stay_ranges = build_stay_ranges(valid_stays, as_of)
    columns = ("inmate_number", "booking_number", *RANGE_COLUMNS)
    eligible = apply_disposition_filter(
        apply_recognizance_filter(stay_ranges, strict=True), strict=True
    )
    combined = stay_ranges.selectExpr(*columns, "1 AS inside", "0 AS holds")
    combined = combined.union(
        eligible.selectExpr(*columns, "0 AS inside", "1 AS holds")
    )
    split_ranges = split_ranges_at_gaps(
        combined, segments, as_of, find_hot_bookings(valid_stays, segments)
    )
    disjoint_ranges = sum_overlapping_ranges(
        exclude_gaps(split_ranges, strict=True), ["inmate_number"], ["inside", "holds"]
    )

    by_inmate = Window.partitionBy("inmate_number")
    is_held = F.col("holds") > 0
    asc_window = by_inmate.orderBy("first_day")
    desc_window = by_inmate.orderBy(F.desc("first_day"))
    cumulative_unheld_days = F.sum(F.when(~is_held, Period.of_row().days())).over(
        asc_window
    )
    annotated = disjoint_ranges.withColumns(
        {
            "last_held_day": F.max(F.when(is_held, F.col("last_day"))).over(asc_window),
            "next_held_day": F.min(F.when(is_held, F.col("first_day"))).over(
                desc_window
            ),
            # Gaps and islands: the date minus cumulative unheld days is constant within a run.
            "run": F.unix_date("last_day") - cumulative_unheld_days,
        }
    )
    run = Period(F.min("first_day"), F.max("last_day"))
    runs = annotated.filter(~is_held).groupBy("inmate_number", "run")
    return runs.agg(
        run.first.alias("first_day"),
        run.last.alias("last_day"),
        run.days().cast("bigint").alias("n_days"),
        F.max("last_held_day").alias("last_held_day"),
        F.min("next_held_day").alias("next_held_day"),
        F.lit(as_of.date()).between(run.first, run.last).alias("at_clock"),
    ).drop("run")
