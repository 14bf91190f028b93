"""Reconcile the attribution table against the saved pages and repair mismatches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.credit import STANDARD_WEIGHTS, Weights
from pathspan.operators.groups import filter_by_keys
from pathspan.plans.attribution.credit import select_attribution_columns
from pathspan.plans.attribution.load import (
    attribute_conversions,
    get_attribution_table,
    select_latest_pages,
)
from pathspan.schemas import ATTRIBUTION_SCHEMA
from pathspan.sources.pages import parse_pages, read_report_pages
from pathspan.sources.sites import get_listed_sites, read_site_list
from pathspan.workspace import checkpoint, materialize_to_parquet

_SITE_DAY_KEYS = ["website", "ga_date"]


def repair_attribution(
    spark: SparkSession,
    site_file: str,
    pages_path: str,
    folder: str,
    start: date,
    end: date,
    *,
    weights: Weights = STANDARD_WEIGHTS,
    string_paths: bool = False,
) -> DataFrame:
    """Overwrite the site-days that differ from a fresh load of the date range.

    Returns those site-days with their before, after, missing and surplus row counts. Duplicate rows
    are counted. Pass the full site list, since all rows of an unlisted site are treated as surplus.
    """
    table = get_attribution_table(spark, folder)
    in_range = F.col("ga_date").between(start, end)
    pages = read_report_pages(spark, pages_path).filter(in_range)
    parsed_pages = parse_pages(
        select_latest_pages(pages, get_listed_sites(read_site_list(spark, site_file)))
    )
    expected = materialize_to_parquet(
        attribute_conversions(parsed_pages, weights, string_paths),
        "expected-attribution",
    )

    mismatches = checkpoint(
        _find_mismatched_site_days(table.read().filter(in_range), expected)
    )
    site_days = mismatches.select(*_SITE_DAY_KEYS)
    table.replace_keys(filter_by_keys(expected, site_days), site_days)

    repaired_by_site_day = table.read().filter(in_range).groupBy(*_SITE_DAY_KEYS)
    counts_after = repaired_by_site_day.agg(F.count("*").alias("rows_after"))
    return mismatches.join(counts_after, _SITE_DAY_KEYS, "left").fillna(0)


def _find_mismatched_site_days(actual: DataFrame, expected: DataFrame) -> DataFrame:
    signed_rows = select_attribution_columns(actual).withColumn("sign", F.lit(1))
    signed_rows = signed_rows.union(
        select_attribution_columns(expected).withColumn("sign", F.lit(-1))
    )
    row_counts = signed_rows.groupBy(*ATTRIBUTION_SCHEMA.names).agg(
        F.count_if(F.col("sign") > 0).alias("held"), F.sum("sign").alias("excess")
    )
    site_days = row_counts.groupBy(*_SITE_DAY_KEYS).agg(
        F.sum("held").alias("rows_before"),
        F.sum(F.greatest(-F.col("excess"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest("excess", F.lit(0))).alias("surplus_rows"),
    )
    return site_days.filter("missing_rows + surplus_rows > 0")
