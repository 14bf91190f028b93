"""Length-of-stay, case processing time and readmission metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.dates import day_of, timestamp_literal
from pathspan.functions.text import code_label, is_blank
from pathspan.operators import histograms
from pathspan.operators.ordered import with_islands, with_lag_lead
from pathspan.operators.skew import find_hot_keys
from pathspan.plans.custody.bookings import aggregate_court_bookings
from pathspan.plans.custody.corrections import RECORD_KEYS

READMISSION_DAYS = (30, 90, 365)


def summarize_length_of_stay(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize the length of completed stays by court and release year.

    Reports the booking count and the mean, exact median, 90th percentile and maximum in days.
    """
    group_keys = ["court", "release_year"]
    completed = aggregate_court_bookings(stays, as_of).filter(~F.col("is_open"))
    with_release_year = completed.withColumn("release_year", F.year("last_day"))
    histogram = with_release_year.groupBy(*group_keys, "n_days").count()
    flagged = histograms.with_quantile_flags(
        histogram, group_keys, "n_days", "count", p50=50, p90=90
    )
    return flagged.groupBy(*group_keys).agg(
        F.sum("count").alias("bookings"),
        histograms.mean("n_days", "count").alias("mean_days"),
        histograms.quantile("n_days", "p50").alias("median_days"),
        histograms.quantile("n_days", "p90").alias("p90_days"),
        F.max("n_days").alias("max_days"),
    )


def compute_survival_curve(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier survival probability at each observed length of stay, by court.

    Open bookings are right-censored: they stay in the risk set for their duration so far.
    """
    by_duration = aggregate_court_bookings(stays, as_of).groupBy("court", "n_days")
    counts = by_duration.agg(
        F.count_if(~F.col("is_open")).alias("released"),
        F.count_if("is_open").alias("still_open"),
    )
    court_window = Window.partitionBy("court")
    at_risk = F.sum(F.col("released") + F.col("still_open")).over(
        court_window.orderBy(F.desc("n_days"))
    )
    survival = F.product(1 - F.col("released") / F.col("at_risk")).over(
        court_window.orderBy("n_days")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "court",
        "n_days",
        "at_risk",
        "released",
        "still_open",
        survival.alias("survival"),
    )


def readmission_rates(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Compute 30-, 90- and 365-day readmission counts and the 90-day rate by release month.

    An inmate's overlapping or contiguous stays are merged into one episode, which counts as a
    release once all of its stays are closed.
    """
    valid_stays = stays.dropna(subset=["inmate_number", "booking_number", "in_date"])
    hot_keys = find_hot_keys(valid_stays, ["inmate_number"])
    periods = (
        hot_keys.gather(valid_stays)
        .withColumn("until", F.coalesce("out_date", timestamp_literal(as_of)))
        .filter(F.col("in_date") <= F.col("until"))
        .groupBy("inmate_number", "in_date")
        .agg(
            F.max("until").alias("until"),
            F.bool_or(F.isnull("out_date")).alias("is_open"),
        )
    )
    episodes = (
        with_islands(periods, hot_keys, "in_date", "until", "episode")
        .groupBy("inmate_number", "episode")
        .agg(
            F.min("in_date").alias("since"),
            F.max("until").alias("until"),
            F.bool_or("is_open").alias("is_open"),
        )
    )
    with_next_admission = with_lag_lead(
        episodes, hot_keys, ["episode"], following={"back_at": "since"}
    )
    days_to_readmission = F.datediff("back_at", "until")
    monthly_counts = (
        with_next_admission.filter(~F.col("is_open"))
        .groupBy(F.trunc(day_of("until"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("releases"),
            *[
                F.count_if(days_to_readmission <= days).alias(f"back_{days}")
                for days in READMISSION_DAYS
            ],
        )
    )
    return monthly_counts.withColumn("rate_90", F.col("back_90") / F.col("releases"))


def compute_case_processing_times(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize days from booking to disposition and count undecided cases, by court."""
    cases = (
        stays.dropna(subset=list(RECORD_KEYS))
        .groupBy(*RECORD_KEYS, code_label("court_code").alias("court"))
        .agg(
            F.min("in_date").alias("opened"),
            F.min("date_of_dispo").alias("decided"),
            F.bool_and(is_blank("disposition")).alias("is_undecided"),
        )
        .dropna(subset="opened")
    )
    is_undecided = F.col("is_undecided")
    elapsed_days = F.datediff("decided", "opened")
    is_stale = F.datediff(F.lit(as_of.date()), "opened") > 90
    case_durations = cases.withColumn(
        "days", F.when(~is_undecided & (elapsed_days >= 0), elapsed_days)
    )
    counts = {
        "cases": F.count("*"),
        "undecided": F.count_if(is_undecided),
        "undecided_over_90": F.count_if(is_undecided & is_stale),
        "timed": F.count("days"),
    }
    histogram = case_durations.groupBy("court", "days").agg(
        *[c.alias(name) for name, c in counts.items()]
    )
    flagged = histograms.with_quantile_flags(
        histogram, ["court"], "days", "timed", p50=50
    )
    return flagged.groupBy("court").agg(
        *[F.sum(name).alias(name) for name in counts],
        histograms.mean("days", "timed").alias("mean_days"),
        histograms.quantile("days", "p50").alias("median_days"),
    )
