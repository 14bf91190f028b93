"""Data quality checks for custody extract rows that reports would drop or misinterpret."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import timestamp_literal
from pathspan.functions.text import is_blank, norm_code
from pathspan.operators.intervals import fill_open_ends
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.skew import find_hot_keys
from pathspan.plans.holds.days import MAX_STAY_DAYS
from pathspan.plans.holds.rules import SENTENCED, has_disposition
from pathspan.schemas import STAYS_SCHEMA, TEXT, check_schema, build_schema
from pathspan.sources.tables import Table


def stay_validation_errors(as_of: datetime) -> Column:
    """Return a stay's validation errors as a comma-separated string, or ``''`` if it is valid."""
    as_of_ts = timestamp_literal(as_of)
    stay_days = F.datediff(F.coalesce("out_date", as_of_ts), "in_date") + 1
    billed_days = (
        F.datediff(F.coalesce("billing_end_date", as_of_ts), "billing_start_date") + 1
    )
    error_conditions = {
        "missing_id": (
            F.isnull("inmate_number")
            | F.isnull("booking_number")
            | F.isnull("offense_number")
        ),
        "missing_court": is_blank("court_code"),
        "missing_in_date": F.isnull("in_date"),
        "reversed_stay": stay_days < 1,
        "over_day_limit": stay_days > MAX_STAY_DAYS,
        "missing_billing_start": F.isnull("billing_start_date"),
        "reversed_billing": billed_days < 1,
        "sentence_without_start": has_disposition(SENTENCED)
        & F.isnull("sentence_start_date"),
    }
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in error_conditions.items()]
    )


def validate_stays(
    stays: DataFrame, folder: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split an extract into the ``accepted_stays`` and ``quarantined_stays`` tables; return both.

    Raises ``ValueError`` if the extract does not match ``STAYS_SCHEMA``.
    """
    check_schema(stays.schema, STAYS_SCHEMA)
    spark = stays.sparkSession
    accepted_table = Table(spark, f"{folder}/accepted_stays", STAYS_SCHEMA)
    quarantine_table = Table(
        spark, f"{folder}/quarantined_stays", build_schema(STAYS_SCHEMA, faults=TEXT)
    )
    validated = stays.withColumn("faults", stay_validation_errors(as_of))
    is_valid = F.col("faults") == ""
    quarantine_table.refresh(validated.filter(~is_valid))
    accepted_table.refresh(validated.filter(is_valid))
    return accepted_table.read(), quarantine_table.read()


def segment_audit(segments: DataFrame, stays: DataFrame, as_of: datetime) -> DataFrame:
    """Find bookings with missing, orphaned, duplicate, reversed, tied or overlapping segments."""
    keyed_segments = segments.dropna(subset="booking_number")
    hot_keys = find_hot_keys(keyed_segments, ["booking_number"])
    deduplicated = (
        hot_keys.gather(keyed_segments)
        .groupBy(*keyed_segments.columns)
        .agg(F.count("*").alias("copies"))
    )
    arrival = F.col("credit_arrive_dt")
    release = F.col("credit_release_dt")
    arrivals = (
        fill_open_ends(deduplicated, ["credit_release_dt"], as_of)
        .groupBy("booking_number", arrival)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.count_if(release < arrival).alias("reversed"),
            F.max(F.when(arrival.isNotNull(), release)).alias("last_release"),
        )
    )
    with_prior_release = with_preceding_aggregates(
        arrivals, hot_keys, [arrival], inside_until=(F.max, "last_release")
    )

    def count_distinct_segments(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("variants")))

    error_counts = {
        "repeats": F.sum("copies") - F.sum("variants"),
        "no_arrival": count_distinct_segments(arrival.isNull()),
        "reversed": F.sum("reversed"),
        "tied": count_distinct_segments(arrival.isNotNull() & (F.col("variants") > 1)),
        "overlapping": count_distinct_segments(arrival < F.col("inside_until")),
    }
    segment_stats = with_prior_release.groupBy("booking_number").agg(
        F.sum("copies").alias("n_segments"),
        *[count.alias(name) for name, count in error_counts.items()],
    )
    stay_bookings = (
        stays.select("booking_number")
        .dropna()
        .distinct()
        .withColumn("in_stays", F.lit(True))
    )
    bookings = (
        stay_bookings.join(segment_stats, "booking_number", "full")
        .fillna(0)
        .fillna(False)
    )
    return bookings.filter(
        ~F.col("in_stays")
        | (F.col("n_segments") == 0)
        | (F.greatest(*error_counts) > 0)
    )


def reconcile_roster(roster: DataFrame, stays: DataFrame) -> DataFrame:
    """Check that each inmate appears in both the roster and the open stays with the same courts."""
    roster_rows = roster.select(
        "inmate_number", "court", F.lit(True).alias("on_roster")
    )
    open_stays = stays.filter(F.isnull("out_date"))
    stay_rows = open_stays.select("inmate_number", "court_code", F.lit(False))
    on_roster = F.col("on_roster")

    def collect_courts(source_filter: Column) -> Column:
        court_code = F.when(source_filter & ~is_blank("court"), norm_code("court"))
        return F.array_join(F.sort_array(F.collect_set(court_code)), ",")

    by_inmate = (
        roster_rows.union(stay_rows)
        .dropna(subset="inmate_number")
        .groupBy("inmate_number")
    )
    status = (
        F.when(F.col("open_stay_rows") == 0, "roster_only")
        .when(F.col("roster_rows") == 0, "stays_only")
        .when(F.col("roster_courts") == F.col("stay_courts"), "agree")
        .otherwise("courts_differ")
    )
    return by_inmate.agg(
        F.count_if(on_roster).alias("roster_rows"),
        F.count_if(~on_roster).alias("open_stay_rows"),
        collect_courts(on_roster).alias("roster_courts"),
        collect_courts(~on_roster).alias("stay_courts"),
    ).withColumn("status", status)
