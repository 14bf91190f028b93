"""Entry points that run hold-day jobs and reports on a folder of input tables.

Jobs that persist tables write them to a new folder under ``spark.checkpoint.dir``.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pathspan.functions.dates import timestamp_literal
from pathspan.functions.text import code_label
from pathspan.operators.skew import find_hot_keys
from pathspan.plans.defaults import AS_OF, TRANSFER_COURTS
from pathspan.plans.holds import days, explain, gaps, publish, reports, unheld
from pathspan.sources.inputs import read_input
from pathspan.workspace import checkpoint, new_run_folder

_REPORT_COURTS = "DST1,DST2,MUN01,MUN12"
_REPORT_YEAR = (date(2024, 1, 1), date(2024, 12, 31))
_LAST_TWELVE_MONTHS = (date(2024, 3, 1), date(2025, 2, 28))
_PUBLISH_AS_OF_TIMES = [AS_OF + timedelta(days=offset) for offset in (0, 2, 8)]


def _read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "stays"), read_input(
        spark, data_dir, "custody_segments"
    )


def _load_held_ranges(spark: SparkSession, data_dir: str, strict: bool) -> DataFrame:
    return reports.build_held_ranges(*_read_extracts(spark, data_dir), AS_OF, strict)


def hold_days_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hold-day table with the default rules used by existing reports."""
    folder = new_run_folder(spark, "holds")
    return days.refresh_hold_days(*_read_extracts(spark, data_dir), folder, AS_OF)


def hold_days_refresh_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hold-day table with the documented rules: no released or double-counted days."""
    folder = new_run_folder(spark, "holds")
    return days.refresh_hold_days(
        *_read_extracts(spark, data_dir), folder, AS_OF, strict=True
    )


def hold_days_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hold-day table, then incrementally update only the corrected bookings."""
    stays, segments = _read_extracts(spark, data_dir)
    changes = read_input(spark, data_dir, "stay_changes")
    folder = new_run_folder(spark, "holds")
    days.refresh_hold_days(stays, segments, folder, AS_OF)
    return days.update_hold_days(stays, changes, segments, folder, AS_OF)


def hold_days_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hold-day table as of a week earlier, then roll only the open bookings forward."""
    extracts = _read_extracts(spark, data_dir)
    folder = new_run_folder(spark, "holds")
    days.refresh_hold_days(*extracts, folder, AS_OF - timedelta(weeks=1))
    return days.advance_hold_days(*extracts, folder, AS_OF)


def hold_day_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hold-day rows added and removed by the week's corrections, by court and month."""
    stays, segments = _read_extracts(spark, data_dir)
    changes = read_input(spark, data_dir, "stay_changes")
    return days.hold_day_adjustments(stays, changes, segments, AS_OF)


def booking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stays into one row per day, without applying any rules."""
    return days.explode_booking_days(read_input(spark, data_dir, "stays"), AS_OF)


def release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temporary release with its booking's previous release and next arrival."""
    return gaps.release_gaps(read_input(spark, data_dir, "custody_segments"), AS_OF)


def court_hold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holds report: inmates, bookings and inmate-days for four courts in 2024."""
    return reports.count_holds(
        *_read_extracts(spark, data_dir), _REPORT_COURTS, *_REPORT_YEAR, AS_OF
    )


def hold_report_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holds report for the last twelve months using only the stored, corrected table."""
    hold_days = hold_days_incremental(spark, data_dir)
    return reports.count_stored_holds(hold_days, _REPORT_COURTS, *_LAST_TWELVE_MONTHS)


def custody_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hold days and the roster at three as-of times, returning control totals per run."""
    table_names = ("stays", "stay_changes", "custody_segments", "roster")
    inputs = [read_input(spark, data_dir, name) for name in table_names]
    destination = new_run_folder(spark, "published")
    run_totals = []
    for as_of in _PUBLISH_AS_OF_TIMES:
        publish.publish_custody_tables(*inputs, destination, TRANSFER_COURTS, as_of)
        totals = publish.compute_control_totals(spark, destination)
        run_totals.append(
            checkpoint(totals.select(timestamp_literal(as_of).alias("run_at"), "*"))
        )
    return reduce(DataFrame.union, run_totals)


def custody_without_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an inmate is in custody without a court hold."""
    return unheld.find_unheld_runs(*_read_extracts(spark, data_dir), AS_OF)


def hold_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all requested holds reports in one batch, each with its own courts and date range."""
    requests = read_input(spark, data_dir, "report_requests")
    return reports.process_hold_requests(
        _load_held_ranges(spark, data_dir, strict=False), requests
    )


def daily_court_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sentenced and unsentenced inmates per court and day, with a 30-day moving average."""
    return reports.count_daily_court_holds(
        _load_held_ranges(spark, data_dir, strict=True)
    )


def bed_day_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's bed-days across courts, charging each bed-day once."""
    return reports.bed_day_shares(_load_held_ranges(spark, data_dir, strict=True))


def court_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often two courts hold the same inmate on the same day."""
    return reports.compute_court_overlap(
        _load_held_ranges(spark, data_dir, strict=True)
    )


def hold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hold days into contiguous date ranges per inmate and court."""
    stays = read_input(spark, data_dir, "stays").withColumn(
        "court", code_label("court_code")
    )
    hot_keys = find_hot_keys(stays, ["inmate_number", "court"])
    return reports.compute_hold_spells(
        _load_held_ranges(spark, data_dir, strict=True), hot_keys
    )


def top_inmates_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inmates by hold days for each court."""
    return reports.top_inmates_by_court(_load_held_ranges(spark, data_dir, strict=True))


def hold_day_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the booked days that each rule includes or excludes, per court."""
    return explain.hold_day_reasons(*_read_extracts(spark, data_dir), AS_OF)


def hold_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hold days under the default and strict rules, by court and month."""
    return explain.compare_hold_rules(*_read_extracts(spark, data_dir), AS_OF)


def recognizance_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean offense notes and flag those that mention release on recognizance."""
    return explain.flag_recognizance_notes(read_input(spark, data_dir, "stays"))


def offense_note_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the notes to help find spellings that the recognizance rule misclassifies."""
    return explain.count_offense_note_words(read_input(spark, data_dir, "stays"))
