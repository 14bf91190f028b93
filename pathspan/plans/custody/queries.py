"""Entry points that run custody jobs, audits, statistics and models on a folder of input tables.

Jobs that persist tables write them to a new folder under ``spark.checkpoint.dir``.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.dates import timestamp_literal
from pathspan.plans.custody import (
    audits,
    durations,
    forecasts,
    long_stays,
    population,
    summaries,
)
from pathspan.plans.custody.corrections import StayStore
from pathspan.plans.defaults import AS_OF
from pathspan.sources.inputs import read_input
from pathspan.workspace import new_run_folder

_SECOND_BATCH_START = AS_OF + timedelta(days=3)
_TRAINING_CUTOFF = date(2024, 8, 15)
_SCORING_DATE_RANGE = (date(2024, 9, 1), date(2025, 1, 31))
_FORECAST_CUTOFF = date(2025, 1, 31)


def _read_extracts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "stays"), read_input(
        spark, data_dir, "custody_segments"
    )


def stay_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stays, merge the week's corrections in two batches, then replay the first batch."""
    store = StayStore(spark, new_run_folder(spark, "stays"))
    store.reset(read_input(spark, data_dir, "stays"))
    changes = read_input(spark, data_dir, "stay_changes")
    is_first_batch = F.col("changed_at") < timestamp_literal(_SECOND_BATCH_START)
    for batch_filter in (is_first_batch, ~is_first_batch, is_first_batch):
        store.apply(changes.filter(batch_filter))
    return store.read()


def stay_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stays the hold-day job would drop or truncate, and return their failed checks."""
    raw_stays = read_input(spark, data_dir, "stays", as_found=True)
    _, quarantined = audits.validate_stays(
        raw_stays, new_run_folder(spark, "validation"), AS_OF
    )
    return quarantined.select(
        "inmate_number",
        "booking_number",
        "offense_number",
        "in_date",
        "out_date",
        "faults",
    )


def segment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bookings whose custody segments would distort their temporary-release gaps."""
    stays, segments = _read_extracts(spark, data_dir)
    return audits.segment_audit(segments, stays, AS_OF)


def roster_stay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the roster against open bookings and check whether their courts match."""
    roster, stays = (read_input(spark, data_dir, name) for name in ("roster", "stays"))
    return audits.reconcile_roster(roster, stays)


def booking_time_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days that each booking spent in custody, with temporary releases taken out."""
    return population.compute_time_served(*_read_extracts(spark, data_dir), AS_OF)


def daily_jail_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily population, with admissions, releases and people on temporary release."""
    return population.compute_daily_population(*_read_extracts(spark, data_dir), AS_OF)


def peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak concurrent occupancy for each day."""
    return population.peak_occupancy(
        read_input(spark, data_dir, "custody_segments"), AS_OF
    )


def length_of_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and p90 length of completed stays by court and release year."""
    return durations.summarize_length_of_stay(
        read_input(spark, data_dir, "stays"), AS_OF
    )


def stay_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, by court, the probability that a booking lasts longer than each number of days."""
    return durations.compute_survival_curve(read_input(spark, data_dir, "stays"), AS_OF)


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-, 90- and 365-day readmission rates by release month."""
    return durations.readmission_rates(read_input(spark, data_dir, "stays"), AS_OF)


def case_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each court's time to disposition and its number of undecided cases."""
    return durations.compute_case_processing_times(
        read_input(spark, data_dir, "stays"), AS_OF
    )


def approx_inmates_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct inmates booked by court and month, with subtotals, from stored sketches."""
    stays = read_input(spark, data_dir, "stays")
    folder = new_run_folder(spark, "sketches")
    return summaries.estimate_inmates(summaries.refresh_inmate_sketches(stays, folder))


def booking_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 bookings per court."""
    return summaries.sample_bookings_for_audit(read_input(spark, data_dir, "stays"))


def long_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of stays over two weeks on earlier bookings, then score later ones."""
    stays = read_input(spark, data_dir, "stays")
    model_path = new_run_folder(spark, "stay-model")
    long_stays.train_long_stay_model(stays, AS_OF, _TRAINING_CUTOFF, model_path)
    return long_stays.predict_long_stays(stays, AS_OF, *_SCORING_DATE_RANGE, model_path)


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each court's February 2025 population from all prior days, alongside actuals."""
    stays = read_input(spark, data_dir, "stays")
    return forecasts.forecast_population(stays, AS_OF, _FORECAST_CUTOFF)


def bed_need_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project bed demand for each of the next ten years, with lower and upper bounds."""
    return forecasts.project_bed_need(*_read_extracts(spark, data_dir), AS_OF)
