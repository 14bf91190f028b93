"""Backfill a long date range in batches, so that an interrupted run can be safely restarted."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.credit import STANDARD_WEIGHTS, Weights
from pathspan.operators.intervals import date_spine
from pathspan.plans.attribution.load import (
    attribute_conversions,
    get_attribution_table,
    select_latest_pages,
    quarantine_pages,
    quarantine_site_lines,
)
from pathspan.schemas import DATE, TEXT, build_schema
from pathspan.sources.pages import parse_pages, read_report_pages
from pathspan.sources.sites import get_listed_sites, read_site_list
from pathspan.sources.tables import Table
from pathspan.workspace import cached, checkpoint

_SITE_DAY_SCHEMA = build_schema(website=TEXT, view_id=TEXT, ga_date=DATE)


def backfill_attribution(
    spark: SparkSession,
    site_file: str,
    pages_path: str,
    folder: str,
    start: date,
    end: date,
    *,
    days_per_step: int = 7,
    weights: Weights = STANDARD_WEIGHTS,
    string_paths: bool = False,
    on_written: Callable[[list[date]], None] | None = None,
) -> list[date]:
    """Load the site-days in a range that are not yet marked finished, and return their dates.

    A site-day is one view of one listed website on one day. Each batch overwrites its site-days in
    the attribution table, then records them in ``finished_site_days`` even if they had no rows. A
    failure between the two writes only causes the batch to be rerun. ``on_written`` is called
    between the writes with the batch's dates; if it raises, they remain pending.
    """
    progress_table = Table(spark, f"{folder}/finished_site_days", _SITE_DAY_SCHEMA)
    lines = read_site_list(spark, site_file)
    all_days = date_spine(spark, start, end).agg(F.collect_list("day")).scalar()
    sites = get_listed_sites(lines).withColumn("days", all_days)
    site_days = sites.withColumn("ga_date", F.explode("days")).drop("days")
    pending_site_days = checkpoint(
        site_days.join(progress_table.read(), _SITE_DAY_SCHEMA.names, "left_anti")
    )
    pending_days = sorted(
        day for (day,) in pending_site_days.select("ga_date").distinct().collect()
    )
    if not pending_days:
        return pending_days

    table = get_attribution_table(spark, folder)
    pages = read_report_pages(spark, pages_path)
    quarantine_site_lines(lines, folder)
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        in_batch = F.col("ga_date").isin(batch_days)
        batch_site_days = pending_site_days.filter(in_batch)
        with cached(
            parse_pages(select_latest_pages(pages.filter(in_batch), batch_site_days))
        ) as parsed:
            quarantine_pages(parsed, folder)
            attributed = attribute_conversions(parsed, weights, string_paths)
            table.replace_keys(
                attributed,
                _find_site_days_to_replace(table.read(batch_days), batch_site_days),
            )
        if on_written:
            on_written(batch_days)
        progress_table.append(batch_site_days)
        progress_table.compact()
    return pending_days


def _find_site_days_to_replace(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Find stored site-days that ``batch`` replaces. A null view matches any view of its site."""
    existing = target.select(*_SITE_DAY_SCHEMA.names).distinct()
    view_matches = existing["view_id"].isNull() | (
        existing["view_id"] == batch["view_id"]
    )
    key_conditions = [existing[name] == batch[name] for name in ("website", "ga_date")]
    return existing.join(batch, [*key_conditions, view_matches], "left_semi")
