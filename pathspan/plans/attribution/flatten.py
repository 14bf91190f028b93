"""Flatten saved report pages into one ordered table of path strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from pathspan.functions.paths import NODE_LISTS, node_count, path_to_string
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.plans.attribution.load import quarantine_pages
from pathspan.schemas import DATE, LONG, MONEY, TEXT, TIMESTAMP, build_schema
from pathspan.sources.pages import (
    flatten_pages,
    find_hot_fetches,
    page_order,
    parse_pages,
)
from pathspan.sources.tables import Table
from pathspan.workspace import cached

PATH_ROWS_SCHEMA = build_schema(
    page_id=LONG,
    row_in_page=IntegerType(),
    view_id=TEXT,
    ga_date=DATE,
    fetched_at=TIMESTAMP,
    row_in_fetch=LONG,
    source_path=TEXT,
    medium_path=TEXT,
    campaign_path=TEXT,
    transaction_id=TEXT,
    conversion_value=MONEY,
)


def path_rows(parsed: DataFrame) -> DataFrame:
    """Flatten readable pages into rows, numbered within their page and within their fetch.

    Only pages are sorted. ``row_in_fetch`` is the page's row offset plus ``row_in_page``.
    """
    hot_keys = find_hot_fetches(parsed)
    non_empty_pages = parsed.filter(node_count("paths") > 0).drop("body")
    pages = with_preceding_aggregates(
        non_empty_pages, hot_keys, page_order(), rows_before=(F.sum, F.size("paths"))
    )
    row_in_fetch = F.coalesce("rows_before", F.lit(0)) + F.col("row_in_page")
    columns = {name: path_to_string(name) for name in NODE_LISTS} | {
        "row_in_fetch": row_in_fetch
    }
    return flatten_pages(pages).withColumns(columns).select(*PATH_ROWS_SCHEMA.names)


def refresh_path_rows(pages: DataFrame, folder: str) -> DataFrame:
    """Overwrite and return the ``path_rows`` table in ``folder``, quarantining unreadable pages."""
    table = Table(pages.sparkSession, f"{folder}/path_rows", PATH_ROWS_SCHEMA)
    with cached(parse_pages(pages)) as parsed:
        quarantine_pages(parsed, folder)
        table.refresh(path_rows(parsed))
    return table.read()
