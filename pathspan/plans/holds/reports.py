"""Reports that count the inmates held by each court.

Reports operate on date ranges of hold days. Days are deduplicated by OR-ing monthly bitmasks, which
supports map-side aggregation and avoids collecting an inmate's rows, even for skewed keys.
"""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, timestamp_literal
from pathspan.functions.text import code_label, code_list, is_listed, norm_code
from pathspan.operators.groups import top_per_key
from pathspan.operators.intervals import (
    RANGE_COLUMNS,
    clip_ranges,
    sum_overlapping_ranges,
    daily_totals,
    explode_ranges,
    month_masks,
)
from pathspan.operators.ordered import with_islands
from pathspan.operators.skew import HotKeys, broadcast_if_small, salted_join, task_count
from pathspan.plans.holds.days import filter_eligible_ranges, build_stay_ranges
from pathspan.plans.holds.gaps import find_hot_bookings
from pathspan.plans.holds.rules import SENTENCED, has_disposition
from pathspan.workspace import checkpoint

ALL_COURTS = "ALL"

_MAX_DAYS_IN_MONTH = 31


def build_held_ranges(
    stays: DataFrame, segments: DataFrame, as_of: datetime, strict: bool = False
) -> DataFrame:
    """Build the report input: possibly overlapping hold ranges with a non-null inmate number.

    ``court`` is the label for ``court_code``. ``sentenced_from`` is set only for sentenced cases.
    """
    ranges = build_stay_ranges(stays, as_of)
    hot_keys = find_hot_bookings(stays, segments)
    return _prepare_report_ranges(
        filter_eligible_ranges(ranges, segments, as_of, hot_keys, strict)
    )


def convert_hold_days_to_ranges(hold_days: DataFrame) -> DataFrame:
    """Convert hold-day rows to single-day ranges with the schema of ``build_held_ranges``."""
    day = F.col("booking_day")
    return _prepare_report_ranges(hold_days.withColumns(Period(day, day).columns()))


def _prepare_report_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.filter(F.col("inmate_number").isNotNull()).select(
        "inmate_number",
        "booking_number",
        "court_code",
        code_label("court_code").alias("court"),
        F.when(has_disposition(SENTENCED), F.col("sentence_start_date")).alias(
            "sentenced_from"
        ),
        *RANGE_COLUMNS,
    )


def _aggregate_inmate_months(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge day bitmasks into one mask per key, inmate and month."""
    grouped = masks.groupBy(*keys, "inmate_number", "month_start")
    return grouped.agg(F.bit_or("day_mask").alias("day_mask"))


def _day_count(mask: Column | str = "day_mask") -> Column:
    return F.sum(F.bit_count(mask))


def _aggregate_court_inmates(holds: DataFrame) -> DataFrame:
    """Count distinct ``hold_days`` and ``bookings`` per court and inmate."""
    keys = ["court", "inmate_number"]
    by_month = [*keys, "month_start"]
    by_booking = [*keys, "booking_number"]
    grouped = month_masks(holds).groupingSets(
        [by_month, by_booking], *by_month, "booking_number"
    )
    per_inmate = grouped.agg(F.bit_or("day_mask").alias("day_mask")).groupBy(*keys)
    return per_inmate.agg(
        _month_days().alias("hold_days"), F.count("booking_number").alias("bookings")
    )


def _month_days() -> Column:
    """Count days using only the grouping sets that include ``month_start``."""
    return _day_count(F.when(F.col("month_start").isNotNull(), F.col("day_mask")))


def count_holds_by_court(
    holds: DataFrame, courts: str, start: date, end: date
) -> DataFrame:
    """Count distinct inmates, bookings and inmate-days per listed court, plus an ``ALL`` total.

    ``courts`` is a comma-separated list. The output preserves its original spelling.
    """
    court_names = F.array_distinct(F.lit(courts.split(",")))
    matching_names = F.filter(
        court_names, lambda name: norm_code(name) == F.col("court")
    )
    in_range = clip_ranges(holds, Period(F.lit(start), F.lit(end)))
    filtered = in_range.filter(is_listed("court_code", courts))
    exploded = filtered.withColumn(
        "court", F.explode(F.array_append(matching_names, ALL_COURTS))
    )

    inmate = "inmate_number"
    month = "month_start"
    booking = "booking_number"
    grouping_sets = [["court", inmate], ["court", inmate, month], ["court", booking]]
    grouped = month_masks(exploded).groupingSets(
        grouping_sets, "court", inmate, month, booking
    )
    counts = (
        grouped.agg(F.bit_or("day_mask").alias("day_mask"))
        .groupBy("court")
        .agg(
            # Two grouping sets include the inmate; subtract the monthly rows to count each once.
            (F.count(inmate) - F.count(month)).alias("inmates"),
            F.count(booking).alias("bookings"),
            _month_days().alias("inmate_days"),
        )
    )
    court_labels = F.explode(F.array_append(court_names, ALL_COURTS)).alias("court")
    return (
        holds.sparkSession.range(1)
        .select(court_labels)
        .join(counts, "court", "left")
        .fillna(0)
    )


def count_holds(
    stays: DataFrame,
    segments: DataFrame,
    courts: str,
    start: date,
    end: date,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run ``count_holds_by_court`` directly on the source extracts.

    The date filter is pushed down to the scan, and gaps are computed only for matching bookings.
    """
    as_of = as_of or datetime.now()
    starts_by_end = F.col("in_date") <= timestamp_literal(
        datetime.combine(end, time.max)
    )
    ends_before_start = F.col("out_date") < timestamp_literal(
        datetime.combine(start, time.min)
    )
    in_range = stays.filter(starts_by_end & (F.isnull("out_date") | ~ends_before_start))
    court_stays = in_range.filter(is_listed("court_code", courts))
    hot_keys = find_hot_bookings(court_stays, segments)
    court_segments = salted_join(
        segments, court_stays.select("booking_number").distinct(), hot_keys, "left_semi"
    )
    holds = filter_eligible_ranges(
        build_stay_ranges(court_stays, as_of), court_segments, as_of, hot_keys, strict
    )
    return count_holds_by_court(_prepare_report_ranges(holds), courts, start, end)


def count_stored_holds(
    hold_days: DataFrame, courts: str, start: date, end: date
) -> DataFrame:
    """Run ``count_holds_by_court`` on the hold-day table, including any applied corrections."""
    in_range = hold_days.filter(F.col("booking_day").between(start, end))
    return count_holds_by_court(
        convert_hold_days_to_ranges(in_range), courts, start, end
    )


def process_hold_requests(holds: DataFrame, requests: DataFrame) -> DataFrame:
    """Count inmates, inmate-days and peak daily inmates for all ``holds`` requests in one batch."""
    hold_requests = requests.filter(F.col("report_kind") == "holds")
    request_courts = hold_requests.filter(
        F.col("start_date") <= F.col("end_date")
    ).select(
        "request_id",
        "start_date",
        "end_date",
        F.explode(code_list("courts")).alias("court"),
    )
    inmate_months = _aggregate_inmate_months(
        month_masks(holds.dropna(subset="court_code")), ["court"]
    )
    month_period = Period(F.col("month_start"), F.last_day("month_start"))
    requested_period = month_period & Period(F.col("start_date"), F.col("end_date"))
    # Repartition by inmate before the join fans out, so merging courts needs no extra shuffle.
    matched = (
        inmate_months.repartition(task_count(holds.sparkSession), "inmate_number")
        .join(broadcast_if_small(request_courts), "court")
        .filter(requested_period.has_days())
        .withColumn(
            "day_mask", F.col("day_mask").bitwiseAND(requested_period.day_mask())
        )
        .filter(F.col("day_mask") != 0)
    )
    daily_counts = [
        F.expr(f"sum(getbit(day_mask, {bit}))") for bit in range(_MAX_DAYS_IN_MONTH)
    ]
    day_metrics = (
        _aggregate_inmate_months(matched, ["request_id"])
        .groupBy("request_id", "month_start")
        .agg(_day_count().alias("days"), F.greatest(*daily_counts).alias("peak"))
        .groupBy("request_id")
        .agg(F.sum("days").alias("inmate_days"), F.max("peak").alias("peak_inmates"))
    )
    inmate_counts = matched.groupBy("request_id").agg(
        F.count_distinct("inmate_number").alias("inmates")
    )
    metrics = inmate_counts.join(day_metrics, "request_id")
    return (
        hold_requests.select("request_id").join(metrics, "request_id", "left").fillna(0)
    )


def count_daily_court_holds(holds: DataFrame) -> DataFrame:
    """Count inmates per court and day, with a sentencing breakdown and a 30-day rolling average."""
    hold_period = Period.of_row()
    sentenced_period = hold_period & Period.between("sentenced_from", "last_day")
    ranges = explode_ranges(
        holds,
        hold_period.tagged(rows=1, serving=0),
        sentenced_period.tagged(rows=0, serving=1),
    )
    per_inmate = sum_overlapping_ranges(
        ranges, ["inmate_number", "court"], ["rows", "serving"]
    ).withColumns(
        {"inmates": F.lit(1), "sentenced": (F.col("serving") > 0).cast("int")}
    )
    daily_counts = daily_totals(
        per_inmate, ["court"], ["inmates", "sentenced"], "booking_day"
    )
    window_30d = (
        Window.partitionBy("court")
        .orderBy(F.unix_date("booking_day"))
        .rangeBetween(-29, 0)
    )
    return daily_counts.withColumns(
        {
            "unsentenced": F.col("inmates") - F.col("sentenced"),
            "average_30_days": F.sum("inmates").over(window_30d) / 30,
        }
    )


def bed_day_shares(holds: DataFrame) -> DataFrame:
    """Allocate monthly bed-days to courts, splitting shared days equally among them."""
    partition_keys = ["inmate_number", "month_start"]
    inmate_months = _aggregate_inmate_months(month_masks(holds), ["court"]).repartition(
        *partition_keys
    )
    bits = F.explode(F.sequence(F.lit(0), F.lit(_MAX_DAYS_IN_MONTH - 1)))
    days = inmate_months.withColumn("bit", bits).filter(
        F.getbit("day_mask", "bit") == 1
    )
    # Each window partition has one row per court and reuses the partitioning above.
    court_days = days.withColumn(
        "courts", F.count("*").over(Window.partitionBy(*partition_keys, "bit"))
    )

    day_count = F.col("count")
    court_count = F.col("courts")
    allocations = (
        court_days.groupBy("court", "month_start", "courts")
        .count()
        .groupBy("court", "month_start")
        .agg(
            F.sum(day_count).alias("held_days"),
            F.sum(F.when(court_count == 1, day_count).otherwise(0)).alias("sole_days"),
            F.sum(day_count / court_count).alias("charged_days"),
        )
    )
    bed_days = F.round(F.sum("charged_days").over(Window.partitionBy("month_start")))
    return allocations.withColumn("month_share", F.col("charged_days") / bed_days)


def compute_court_overlap(holds: DataFrame) -> DataFrame:
    """Measure how often each pair of courts holds the same inmate on the same day.

    The self-join is on inmate and month, where each court has one row regardless of case count.
    """
    inmate_months = checkpoint(
        _aggregate_inmate_months(
            month_masks(holds.filter(F.col("court") != "")), ["court"]
        )
    )
    totals = inmate_months.groupBy("court").agg(_day_count().alias("days"))

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {c: f"{c}_{suffix}" for c in ("court", "day_mask", "days")}
        )

    overlap_mask = F.col("day_mask_a").bitwiseAND(F.col("day_mask_b"))
    pairs = (
        add_suffix(inmate_months, "a")
        .join(add_suffix(inmate_months, "b"), ["inmate_number", "month_start"])
        .filter((F.col("court_a") < F.col("court_b")) & (overlap_mask != 0))
        .groupBy("court_a", "court_b")
        .agg(
            _day_count(overlap_mask).alias("shared_days"),
            F.count_distinct("inmate_number").alias("shared_inmates"),
        )
    )
    union_days = F.col("days_a") + F.col("days_b") - F.col("shared_days")
    return (
        pairs.join(add_suffix(totals, "a"), "court_a")
        .join(add_suffix(totals, "b"), "court_b")
        .select(*pairs.columns, "days_a", "days_b")
        .withColumn("overlap", F.col("shared_days") / union_days)
    )


def compute_hold_spells(holds: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Merge consecutive hold days into spells per inmate and court, across bookings and offenses.

    ``hot_keys`` is the skew profile for ``inmate_number`` and ``court``.
    """
    ranges = holds.select("inmate_number", "court", "booking_number", *RANGE_COLUMNS)
    deduped = (
        hot_keys.gather(ranges)
        .distinct()
        .withColumn("day_after", F.date_add("last_day", 1))
    )
    islands = with_islands(deduped, hot_keys, "first_day", "day_after", "spell_no")
    spell = Period(F.min("first_day"), F.max("last_day"))
    spell_no = F.col("spell_no").cast("int").alias("spell_no")
    return islands.groupBy("inmate_number", "court", spell_no).agg(
        spell.first.alias("first_day"),
        spell.last.alias("last_day"),
        spell.days().cast("bigint").alias("n_days"),
        F.count_distinct("booking_number").alias("bookings"),
    )


def top_inmates_by_court(holds: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each court's top inmates by hold days, with their cumulative share of its total."""
    inmates = checkpoint(_aggregate_court_inmates(holds))
    totals = inmates.groupBy("court").agg(F.sum("hold_days").alias("court_days"))
    top_inmates = top_per_key(
        inmates, ["court"], [F.desc("hold_days"), "inmate_number"], top_n, "place"
    )
    cumulative_days = F.sum("hold_days").over(
        Window.partitionBy("court").orderBy("place")
    )
    share = (cumulative_days / F.col("court_days")).alias("cumulative_share")
    ranked = top_inmates.join(totals, "court")
    return ranked.select(
        "court", "place", "inmate_number", "hold_days", "bookings", share
    )
