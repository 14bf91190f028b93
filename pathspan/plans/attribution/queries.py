"""Entry points that run the attribution jobs and audits on a folder of input tables.

Jobs that persist tables write them to a new folder under ``spark.checkpoint.dir``.
"""

from contextlib import nullcontext, suppress
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.plans.attribution import audits, credit, load, refetch
from pathspan.plans.attribution.backfill import backfill_attribution
from pathspan.plans.attribution.events import attribute_events
from pathspan.plans.attribution.flatten import refresh_path_rows
from pathspan.plans.defaults import AS_OF, FIRST_REPORT_DAY, LAST_REPORT_DAY
from pathspan.sources.inputs import input_path, read_input
from pathspan.sources.pages import VIEW_DAY_KEYS, read_report_pages
from pathspan.workspace import cached, checkpoint, new_run_folder

_SECOND_BATCH_START = date(2025, 1, 1)


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return input_path(data_dir, "site_list"), input_path(data_dir, "report_pages")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report_pages(spark, input_path(data_dir, "report_pages"))


def _make_loader(spark: SparkSession, data_dir: str) -> partial:
    folder = new_run_folder(spark, "attribution")
    return partial(load.load_attribution, spark, *_get_input_paths(data_dir), folder)


def attribution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each channel's share of each transaction from the site list and the saved pages."""
    return _make_loader(spark, data_dir)(FIRST_REPORT_DAY, LAST_REPORT_DAY)


def attribution_load_string_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the attribution load with paths as delimited strings, to match legacy data."""
    return _make_loader(spark, data_dir)(
        FIRST_REPORT_DAY, LAST_REPORT_DAY, string_paths=True
    )


def attribution_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier days, append yesterday's data, and summarize the table by day and site."""
    run_load = _make_loader(spark, data_dir)
    before = run_load(FIRST_REPORT_DAY, LAST_REPORT_DAY - timedelta(days=1))
    return load.summarize_load(before, run_load(as_of=AS_OF))


def attribution_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in a backfill's second batch, rerun it twice, and return the table."""

    def fail_on_second_batch(batch_dates: list[date]) -> None:
        if FIRST_REPORT_DAY not in batch_dates:
            raise InterruptedError

    folder = new_run_folder(spark, "backfill")
    backfill_args = (
        spark,
        *_get_input_paths(data_dir),
        folder,
        FIRST_REPORT_DAY,
        LAST_REPORT_DAY,
    )
    with suppress(InterruptedError):
        backfill_attribution(*backfill_args, on_written=fail_on_second_batch)
    backfill_attribution(*backfill_args)
    backfill_attribution(*backfill_args)
    return load.read_attribution(spark, folder)


def attribution_refetch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each view-day's earliest fetch, merge its latest, and return the credit diff."""
    pages = _read_pages(spark, data_dir)
    folder = new_run_folder(spark, "refetch")
    earliest_fetches = pages.groupBy(*VIEW_DAY_KEYS).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    before = refetch.merge_fetches(
        refetch.filter_pages_by_fetch(pages, earliest_fetches), folder
    )
    return refetch.diff_credit(before, refetch.merge_fetches(pages, folder))


def position_credit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute position-based credit for all paths and overwrite the date partitions they cover."""
    table = load.get_attribution_table(
        spark, folder or new_run_folder(spark, "history")
    )
    paths = read_input(spark, data_dir, "conversion_paths")
    attribution = credit.position_credit(paths).withColumn(
        "view_id", F.lit(None).cast("string")
    )
    table.replace_partitions(
        attribution, table.partitions_of(paths) if table.folders() else ()
    )
    return credit.select_attribution_columns(table.read())


def report_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all saved pages and write them as one ordered table of path strings."""
    pages = _read_pages(spark, data_dir)
    return refresh_path_rows(pages, new_run_folder(spark, "flatten"))


def revenue_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's revenue to its channels in whole cents that sum to the exact total."""
    return credit.allocate_revenue(read_input(spark, data_dir, "conversion_paths"))


def path_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per path touchpoint, with its channel key and attribution role."""
    return credit.touch_roles(read_input(spark, data_dir, "conversion_paths"))


def event_path_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase in the event log to the preceding event types by position."""
    return attribute_events(read_input(spark, data_dir, "events"))


def site_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of the site list and quarantine those without a view ID."""
    site_lines = read_input(spark, data_dir, "site_list")
    load.quarantine_site_lines(site_lines, new_run_folder(spark, "sites"))
    return audits.validate_site_lines(site_lines)


def site_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days are missing or corrupt and need refetching for each listed site."""
    site_lines = read_input(spark, data_dir, "site_list")
    pages = _read_pages(spark, data_dir)
    return audits.site_day_coverage(
        site_lines, pages, FIRST_REPORT_DAY, LAST_REPORT_DAY
    )


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fetch's pagination is complete and matches the reported row count."""
    return audits.page_chain_audit(_read_pages(spark, data_dir))


def path_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the paths per site that attribution would drop, truncate or parse incorrectly."""
    return audits.path_quality_audit(read_input(spark, data_dir, "conversion_paths"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transactions and their overcounted value."""
    return audits.duplicate_transactions(
        read_input(spark, data_dir, "conversion_paths")
    )
