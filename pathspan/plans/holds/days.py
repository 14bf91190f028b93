"""Build and maintain the hold-day table: one row per stay and day chargeable to the stay's court.

Eligibility rules and the temporary-release join operate on date ranges. Ranges are exploded into
individual days only just before the write.
"""

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.dates import Period
from pathspan.functions.text import code_label, flatten_newlines
from pathspan.operators.groups import filter_by_keys
from pathspan.operators.intervals import (
    day_ranges,
    distinct_day_ranges,
    explode_days,
    fill_open_ends,
    split_ranges,
    truncate_to_dates,
)
from pathspan.operators.rows import repeat_rows
from pathspan.operators.skew import (
    HotKeys,
    broadcast_if_small,
    null_safe_join,
    task_count,
)
from pathspan.plans.custody.corrections import apply_stay_changes
from pathspan.plans.holds.gaps import (
    split_ranges_at_gaps,
    exclude_gaps,
    find_hot_bookings,
    find_hot_bookings_by_fanout,
)
from pathspan.plans.holds.rules import (
    apply_disposition_filter,
    apply_recognizance_filter,
)
from pathspan.schemas import DATE, HOLD_DAYS_SCHEMA, STAY_CHANGES_SCHEMA, STAYS_SCHEMA
from pathspan.sources.tables import Table
from pathspan.workspace import checkpoint

# Only the first 10,000 days of a stay are counted. Stay validation reports longer stays.
MAX_STAY_DAYS = 10_000

OPEN_END_COLUMNS = ("out_date", "billing_end_date")

_DATE_COLUMNS = [
    f.name
    for f in HOLD_DAYS_SCHEMA
    if f.dataType == DATE and f.name in STAYS_SCHEMA.names
]


def build_stay_ranges(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Convert each stay to a date range, keeping duplicates. Open periods end at ``as_of``."""
    closed_stays = fill_open_ends(stays, OPEN_END_COLUMNS, as_of)
    return day_ranges(closed_stays, "in_date", "out_date", MAX_STAY_DAYS)


def build_distinct_stay_ranges(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Build stay ranges, deduplicating days across stays that differ at most in ``in_date``."""
    closed_stays = fill_open_ends(stays, OPEN_END_COLUMNS, as_of)
    return distinct_day_ranges(closed_stays, "in_date", "out_date", MAX_STAY_DAYS)


def explode_booking_days(stays: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per distinct stay and day, without applying release or eligibility rules."""
    return explode_days(build_distinct_stay_ranges(stays, as_of), "booking_day").select(
        *HOLD_DAYS_SCHEMA.names
    )


def filter_eligible_ranges(
    ranges: DataFrame,
    segments: DataFrame,
    as_of: datetime,
    hot_keys: HotKeys,
    strict: bool,
) -> DataFrame:
    """Trim stay ranges to their hold days, adding each range's multiplicity as ``copies``."""
    eligible = apply_disposition_filter(
        apply_recognizance_filter(ranges, strict), strict
    )
    return exclude_gaps(
        split_ranges_at_gaps(eligible, segments, as_of, hot_keys), strict
    )


def _build_hold_ranges(
    stays: DataFrame,
    segments: DataFrame,
    as_of: datetime,
    hot_keys: HotKeys,
    strict: bool,
) -> DataFrame:
    # Deduplicate on the raw values, before truncating timestamps and flattening newlines.
    ranges = truncate_to_dates(
        build_distinct_stay_ranges(hot_keys.gather(stays), as_of), _DATE_COLUMNS
    )
    eligible = filter_eligible_ranges(ranges, segments, as_of, hot_keys, strict)
    return eligible.withColumn("offense_notes", flatten_newlines("offense_notes"))


def _build_partitioned_hold_days(
    stays: DataFrame,
    segments: DataFrame,
    as_of: datetime,
    strict: bool,
    partitioner: Callable[[DataFrame, HotKeys], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Build hold ranges, distribute them with ``partitioner``, then explode them into days."""
    if hot_keys is None:
        hot_keys = find_hot_bookings_by_fanout(
            build_stay_ranges(stays, as_of), segments
        )
    ranges = _build_hold_ranges(stays, segments, as_of, hot_keys, strict)
    if hot_keys:
        ranges = split_ranges(ranges, "month")
    replicated = repeat_rows(ranges, "copies", lambda df: partitioner(df, hot_keys))
    return explode_days(replicated, "booking_day")


def compute_hold_days(
    stays: DataFrame, segments: DataFrame, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Compute the rows of the hold-day table.

    Only hot bookings incur extra shuffles to mitigate skew. All other stays are shuffled once.
    """

    def repartition_if_skewed(ranges: DataFrame, hot_keys: HotKeys) -> DataFrame:
        num_partitions = task_count(ranges.sparkSession)
        return (
            ranges.repartition(
                num_partitions, "booking_number", hot_keys.slice_of(ranges)
            )
            if hot_keys
            else ranges
        )

    def build_days(booking_filter: Column, hot_keys: HotKeys) -> DataFrame:
        extracts = stays.filter(booking_filter), segments.filter(booking_filter)
        return _build_partitioned_hold_days(
            *extracts, as_of, strict, repartition_if_skewed, hot_keys
        ).select(*HOLD_DAYS_SCHEMA.names)

    hot_keys = find_hot_bookings_by_fanout(build_stay_ranges(stays, as_of), segments)
    non_skewed_days = build_days(~hot_keys.matches(), HotKeys(hot_keys.columns, {}))
    return (
        non_skewed_days.union(build_days(hot_keys.matches(), hot_keys))
        if hot_keys
        else non_skewed_days
    )


def get_hold_day_table(spark: SparkSession, folder: str) -> Table:
    """Return the hold-day table in ``folder``. Files are sorted by inmate, booking and day."""
    sort_columns = ("inmate_number", "booking_number", "booking_day", "offense_number")
    return Table.bucketed(
        spark, f"{folder}/hold_days", HOLD_DAYS_SCHEMA, "booking_number", sort_columns
    )


def read_hold_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current hold days. Raises ``ValueError`` if the table has never been refreshed."""
    table = get_hold_day_table(spark, folder)
    if not table.properties():
        raise ValueError(f"{folder} has no hold-day table")
    return table.read()


def refresh_hold_days(
    stays: DataFrame,
    segments: DataFrame,
    folder: str,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fully refresh the hold-day table and return it. ``as_of`` defaults to now.

    The extracts are treated as a new snapshot, so corrections from earlier updates are discarded.
    """
    table = get_hold_day_table(stays.sparkSession, folder)
    as_of = as_of or datetime.now()
    hold_days = _build_partitioned_hold_days(
        stays, segments, as_of, strict, table.cluster
    )
    properties = {
        "as_of": as_of.isoformat(),
        "strict": strict,
        "extract": uuid.uuid4().hex,
    }
    table.refresh(hold_days, clustered=True, **properties)
    return table.read()


def update_hold_days(
    stays: DataFrame,
    changes: DataFrame,
    segments: DataFrame,
    folder: str,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Recompute only the bookings affected by ``changes`` and return the hold-day table.

    The extracts must be those of the last refresh. Changes may arrive in batches, in any order, and
    are persisted to a change log. Raises ``ValueError`` if ``strict`` or an explicit ``as_of`` does
    not match the table properties.
    """
    table, change_log, table_as_of = _load_table_state(
        stays.sparkSession, folder, strict
    )
    if as_of not in (None, table_as_of):
        raise ValueError(
            f"the hold-day table is as of {table_as_of}; advance it to {as_of} first"
        )
    bookings = checkpoint(changes.select("booking_number").distinct())
    change_log.append(changes)
    change_log.compact()
    return _replace_bookings(
        table, bookings, stays, change_log.read(), segments, table_as_of, strict
    )


def advance_hold_days(
    stays: DataFrame,
    segments: DataFrame,
    folder: str,
    as_of: datetime,
    strict: bool = False,
) -> DataFrame:
    """Advance the hold-day table to a new ``as_of``, preserving its corrections, and return it.

    The extracts must be those of the last refresh. Only bookings with an open stay, billing period
    or segment depend on ``as_of``. Raises ``ValueError`` if ``strict`` does not match the table
    properties.
    """
    table, change_log, _ = _load_table_state(stays.sparkSession, folder, strict)
    changes = change_log.read()
    stay_versions = stays.unionByName(changes.select(*STAYS_SCHEMA.names))
    open_stays = stay_versions.filter(
        F.isnull("out_date") | F.isnull("billing_end_date")
    )
    open_segments = segments.filter(F.isnull("credit_release_dt"))
    booking_numbers = open_stays.select("booking_number").union(
        open_segments.select("booking_number")
    )
    bookings = checkpoint(booking_numbers.distinct())
    return _replace_bookings(table, bookings, stays, changes, segments, as_of, strict)


def _load_table_state(
    spark: SparkSession, folder: str, strict: bool
) -> tuple[Table, Table, datetime]:
    """Return the hold-day table, its change log since the last refresh, and its as-of time."""
    table = get_hold_day_table(spark, folder)
    properties = table.properties()
    if properties.get("strict") != strict:
        raise ValueError(
            f"{folder} has no hold-day table that was refreshed with strict={strict}"
        )
    change_log = Table(
        spark,
        f"{folder}/hold_day_corrections/{properties['extract']}",
        STAY_CHANGES_SCHEMA,
    )
    return table, change_log, datetime.fromisoformat(properties["as_of"])


def _replace_bookings(
    table: Table,
    bookings: DataFrame,
    stays: DataFrame,
    changes: DataFrame,
    segments: DataFrame,
    as_of: datetime,
    strict: bool,
) -> DataFrame:
    lookup = broadcast_if_small(bookings)
    stays, changes, segments = (
        null_safe_join(df, lookup, bookings.columns, "left_semi")
        for df in (stays, changes, segments)
    )
    corrected_stays = checkpoint(apply_stay_changes(stays, changes))
    hold_days = _build_partitioned_hold_days(
        corrected_stays, segments, as_of, strict, table.cluster
    )
    table.replace_keys(hold_days, bookings, clustered=True, as_of=as_of.isoformat())
    return table.read()


def hold_day_adjustments(
    stays: DataFrame,
    changes: DataFrame,
    segments: DataFrame,
    as_of: datetime,
    strict: bool = False,
) -> DataFrame:
    """Count the hold-day rows that ``changes`` add and remove, per affected court and month.

    ``bookings`` counts the bookings that gain or lose rows, for restating issued statements.
    """
    bookings = changes.select("booking_number").distinct()
    original_stays = filter_by_keys(stays, bookings)
    affected_segments = filter_by_keys(segments, bookings)
    hot_keys = find_hot_bookings(
        original_stays.unionByName(changes.select(*STAYS_SCHEMA.names)),
        affected_segments,
    )

    def count_monthly_rows(snapshot: DataFrame, sign: int) -> DataFrame:
        monthly_ranges = split_ranges(
            _build_hold_ranges(snapshot, affected_segments, as_of, hot_keys, strict),
            "month",
        )
        signed_count = Period.of_row().days() * F.col("copies") * sign
        court = code_label("court_code").alias("court")
        return monthly_ranges.select(
            court, "month_start", "booking_number", signed_count.alias("net")
        )

    deltas = count_monthly_rows(apply_stay_changes(original_stays, changes), 1).union(
        count_monthly_rows(original_stays, -1)
    )
    group_keys = ["court", "month_start"]
    net = F.col("net")
    per_booking = deltas.groupBy(*group_keys, "booking_number").agg(
        F.sum(net).alias("net")
    )
    by_court_month = per_booking.filter(net != 0).groupBy(*group_keys)
    return by_court_month.agg(
        F.count("*").alias("bookings"),
        F.sum(F.greatest(net, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-net, F.lit(0))).alias("rows_removed"),
        F.sum(net).alias("net_rows"),
    )
