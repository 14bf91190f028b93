"""Incrementally merge refetched days into the stored attribution credit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.paths import CHANNEL
from pathspan.operators.skew import find_hot_keys, salted_join
from pathspan.plans.attribution.load import attribute_pages, get_latest_fetches
from pathspan.schemas import CHANNEL_SHARE_SCHEMA, DATE, TEXT, TIMESTAMP, build_schema
from pathspan.sources.pages import FETCH_KEYS, VIEW_DAY_KEYS, parse_pages
from pathspan.sources.tables import Table
from pathspan.workspace import checkpoint

_VIEW_DAY_SCHEMA = build_schema(view_id=TEXT, ga_date=DATE)


def get_view_credit_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of channel shares per transaction, view and day."""
    return Table(
        spark,
        f"{folder}/view_credit",
        build_schema(_VIEW_DAY_SCHEMA, CHANNEL_SHARE_SCHEMA),
        "ga_date",
    )


def filter_pages_by_fetch(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the pages that belong to one of ``fetches``."""
    return salted_join(pages, fetches, find_hot_keys(pages, FETCH_KEYS), "left_semi")


def merge_fetches(pages: DataFrame, folder: str) -> DataFrame:
    """Merge ``pages`` into the credit table and return the updated table.

    A view-day is parsed and attributed only if its latest fetch is newer than any stored one. That
    fetch replaces all of the view-day's rows, even if it is empty. The merge is idempotent.
    """
    spark = pages.sparkSession
    credit_table = get_view_credit_table(spark, folder)
    merge_log = Table(
        spark,
        f"{folder}/merged_fetches",
        build_schema(_VIEW_DAY_SCHEMA, fetched_at=TIMESTAMP),
    )
    stored_fetches = get_latest_fetches(merge_log.read()).withColumnRenamed(
        "fetched_at", "stored_at"
    )
    is_newer = F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at"))
    newer_fetches = (
        get_latest_fetches(pages)
        .join(stored_fetches, list(VIEW_DAY_KEYS), "left")
        .filter(is_newer)
    )
    fetches = checkpoint(newer_fetches.select(*FETCH_KEYS))
    shares = attribute_pages(parse_pages(filter_pages_by_fetch(pages, fetches)))
    credit_table.replace_keys(shares, fetches.select(*VIEW_DAY_KEYS))
    merge_log.append(fetches)
    return credit_table.read()


def diff_credit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare channel shares before and after a merge, labeling each with the merge ``action``."""
    old_share = F.col("old_proportion")
    new_share = F.col("new_proportion")
    action = (
        F.when(old_share.isNull(), "inserted")
        .when(new_share.isNull(), "deleted")
        .when(old_share != new_share, "updated")
        .otherwise("unchanged")
    )
    joined = before.withColumnRenamed("revenue_proportion", "old_proportion").join(
        after.withColumnRenamed("revenue_proportion", "new_proportion"),
        [*VIEW_DAY_KEYS, "transaction_id", *CHANNEL],
        "full",
    )
    return joined.withColumn("action", action)
