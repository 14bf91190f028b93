"""Load the attribution table from the site list and saved report pages."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.credit import STANDARD_WEIGHTS, Weights
from pathspan.functions.dates import yesterday
from pathspan.operators.rows import repeat_rows
from pathspan.operators.skew import lookup_join, null_safe_join
from pathspan.plans.attribution.credit import (
    select_attribution_columns,
    position_credit,
)
from pathspan.schemas import ATTRIBUTION_SCHEMA, SITE_LIST_SCHEMA, TEXT, build_schema
from pathspan.sources.pages import (
    FETCH_KEYS,
    UNREADABLE_PAGES_SCHEMA,
    VIEW_DAY_KEYS,
    flatten_pages,
    page_order,
    parse_pages,
    read_report_pages,
    filter_unreadable_pages,
)
from pathspan.sources.sites import (
    get_listed_sites,
    read_site_list,
    filter_invalid_site_lines,
)
from pathspan.sources.tables import Table
from pathspan.workspace import cached, checkpoint


def get_attribution_table(spark: SparkSession, folder: str) -> Table:
    """Return the attribution table, partitioned by date. Loaded rows also include ``view_id``."""
    return Table(
        spark,
        f"{folder}/attribution",
        build_schema(ATTRIBUTION_SCHEMA, view_id=TEXT),
        "ga_date",
    )


def read_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Read the seven reporting columns of the attribution table."""
    return select_attribution_columns(get_attribution_table(spark, folder).read())


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the quarantine table of unreadable pages and their failure reasons."""
    return Table(spark, f"{folder}/unreadable_pages", UNREADABLE_PAGES_SCHEMA)


def get_rejected_lines_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of lines missing a view ID in the most recently read site list."""
    return Table(spark, f"{folder}/rejected_site_lines", SITE_LIST_SCHEMA)


def quarantine_pages(parsed_pages: DataFrame, folder: str) -> None:
    """Append unreadable pages to the quarantine table, skipping those already quarantined."""
    table = get_quarantine_table(parsed_pages.sparkSession, folder)
    page_keys = [*FETCH_KEYS, "page_id"]
    unreadable_pages = filter_unreadable_pages(parsed_pages).distinct()
    table.append(
        null_safe_join(
            unreadable_pages, table.read().select(*page_keys), page_keys, "left_anti"
        )
    )
    table.compact()


def quarantine_site_lines(site_lines: DataFrame, folder: str) -> None:
    """Overwrite the rejected lines table with the site lines that have no view ID."""
    get_rejected_lines_table(site_lines.sparkSession, folder).refresh(
        filter_invalid_site_lines(site_lines)
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest fetch per view and day. It supersedes earlier ones even if unreadable."""
    return pages.groupBy(*VIEW_DAY_KEYS).agg(F.max("fetched_at").alias("fetched_at"))


def select_latest_pages(pages: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the pages from each listed view's latest fetches, joined to their site.

    The selection does not read page bodies. ``sites`` comes from ``get_listed_sites``. If it also
    has a ``ga_date`` column, only those dates are selected.
    """
    latest_fetches = get_latest_fetches(pages).join(
        sites, [key for key in VIEW_DAY_KEYS if key in sites.columns]
    )
    return lookup_join(pages, checkpoint(latest_fetches), FETCH_KEYS)


def attribute_pages(
    parsed_pages: DataFrame,
    report_keys: Sequence[str] = VIEW_DAY_KEYS,
    weights: Weights = STANDARD_WEIGHTS,
    string_paths: bool = False,
) -> DataFrame:
    """Compute position-based credit from pages containing one fetch per ``report_keys`` group.

    Transactions are deduplicated within each group, keeping the first row in page order.
    """
    order_cols = [
        column.alias(f"part_{index}") for index, column in enumerate(page_order())
    ]
    paths = flatten_pages(parsed_pages).withColumn(
        "row_ord", F.struct(*order_cols, "row_in_page")
    )
    return position_credit(
        paths, weights, ["transaction_id", *report_keys], string_paths
    )


def attribute_conversions(
    parsed_pages: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    string_paths: bool = False,
) -> DataFrame:
    """Build attribution rows, including ``view_id``, from the selected and parsed pages.

    For a site listed more than once, credit is computed once and the rows are repeated per listing.
    """
    shares = attribute_pages(
        parsed_pages, [*VIEW_DAY_KEYS, "website", "listings"], weights, string_paths
    )
    return repeat_rows(shares, "listings")


def load_attribution(
    spark: SparkSession,
    site_file: str,
    pages_path: str,
    folder: str,
    start: date | None = None,
    end: date | None = None,
    *,
    as_of: datetime | None = None,
    weights: Weights = STANDARD_WEIGHTS,
    string_paths: bool = False,
) -> DataFrame:
    """Append the days from ``start`` through ``end`` to the attribution table, and return it.

    Both dates default to the day before ``as_of``, which defaults to now. Selected pages that are
    unreadable and site lines without a view ID are quarantined in ``folder``. The load is not
    idempotent: loading a day twice duplicates its rows. Use ``backfill_attribution`` for reruns.
    """
    default_day = yesterday(as_of or datetime.now())
    start = start or default_day
    end = end or default_day
    in_range = F.col("ga_date").between(start, end)
    site_lines = read_site_list(spark, site_file)
    quarantine_site_lines(site_lines, folder)
    pages = read_report_pages(spark, pages_path).filter(in_range)
    with cached(
        parse_pages(select_latest_pages(pages, get_listed_sites(site_lines)))
    ) as parsed_pages:
        quarantine_pages(parsed_pages, folder)
        attribution = attribute_conversions(parsed_pages, weights, string_paths)
        get_attribution_table(spark, folder).append(attribution, clustered=start == end)
    return read_attribution(spark, folder)


def summarize_load(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return post-load attribution totals and the number of rows added, per day and site."""
    site_day_keys = ["ga_date", "website"]
    totals = after.groupBy(*site_day_keys).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("revenue_proportion").cast("decimal(20,5)").alias("credit"),
    )
    counts_before = before.groupBy(*site_day_keys).agg(
        F.count("*").alias("rows_before")
    )
    rows_added = F.col("n_rows") - F.coalesce("rows_before", F.lit(0))
    return totals.join(counts_before, site_day_keys, "left").select(
        *totals.columns, rows_added.alias("rows_added")
    )
