"""Update attribution as report pages arrive, handling late, duplicate and refetched pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathspan.operators.groups import filter_by_keys
from pathspan.plans.attribution.credit import select_attribution_columns
from pathspan.plans.attribution.load import attribute_conversions, select_latest_pages
from pathspan.schemas import ATTRIBUTION_SCHEMA, TEXT, build_schema
from pathspan.sources.pages import (
    PARSED_PAGES_SCHEMA,
    UNREADABLE_PAGES_SCHEMA,
    VIEW_DAY_KEYS,
    parse_pages,
    filter_unreadable_pages,
)
from pathspan.sources.sites import get_listed_sites, read_site_list
from pathspan.sources.tables import Table
from pathspan.streaming.inbox import start_foreach_batch
from pathspan.workspace import cached, checkpoint


def _get_attribution_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/live_attribution",
        build_schema(ATTRIBUTION_SCHEMA, view_id=TEXT),
        "ga_date",
    )


def read_page_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current attribution, equivalent to a batch load of all pages processed so far."""
    return select_attribution_columns(_get_attribution_table(spark, folder).read())


def start_page_attribution(
    pages: DataFrame,
    site_file: str,
    folder: str,
    start: date = date.min,
    end: date = date.max,
) -> StreamingQuery:
    """Attribute conversions in a stream of pages dated ``start`` through ``end``, inclusive.

    A new page can supersede a transaction on an earlier page, or that page's entire fetch. Parsed
    pages are therefore stored, and each affected view-day is recomputed from all of its pages.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        quarantine_table = Table(
            spark, f"{folder}/quarantined_pages", UNREADABLE_PAGES_SCHEMA
        )
        pages_table = Table(
            spark, f"{folder}/parsed_pages", PARSED_PAGES_SCHEMA, "ga_date"
        )
        with cached(parse_pages(batch_df)) as parsed_pages:
            for table, rows in (
                (quarantine_table, filter_unreadable_pages(parsed_pages)),
                (pages_table, parsed_pages),
            ):
                table.append(rows, batch_id)
                table.compact()
        affected_view_days = checkpoint(batch_df.select(*VIEW_DAY_KEYS).distinct())
        partition_pages = pages_table.read(
            pages_table.partitions_of(affected_view_days)
        )
        sites = get_listed_sites(read_site_list(spark, site_file))
        with cached(
            filter_by_keys(partition_pages, affected_view_days)
        ) as affected_pages:
            rows = attribute_conversions(select_latest_pages(affected_pages, sites))
            _get_attribution_table(spark, folder).replace_keys(
                rows, affected_view_days, batch_id
            )

    pages_in_range = pages.filter(
        F.col("ga_date").between(start.isoformat(), end.isoformat())
    )
    return start_foreach_batch(
        pages_in_range, process_batch, f"{folder}/live_attribution_progress"
    )
