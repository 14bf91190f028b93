"""Data quality checks on the site list, saved pages and path history, used to validate a load."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import Period
from pathspan.functions.paths import (
    NODE_LISTS,
    UNSET_TRANSACTION,
    node_count,
    touch_count,
)
from pathspan.functions.text import is_blank
from pathspan.operators.groups import filter_by_keys, with_group_totals
from pathspan.operators.intervals import explode_days, with_range
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.skew import find_hot_keys
from pathspan.plans.attribution.credit import drop_unset_transactions
from pathspan.sources.pages import FETCH_KEYS, VIEW_DAY_KEYS, parse_pages
from pathspan.sources.sites import get_listed_sites, parse_site_lines
from pathspan.workspace import checkpoint


def validate_site_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and assign a ``status``: blank, no_view_id, repeat, view_reused or ok."""
    parsed = parse_site_lines(lines)
    parsed = with_group_totals(parsed, ["view_id"], first_of_view=F.min("line_no"))
    parsed = with_group_totals(
        parsed, ["view_id", "website"], first_of_site=F.min("line_no")
    )
    status = (
        F.when(is_blank("line_text"), "blank")
        .when(F.col("view_id").isNull(), "no_view_id")
        .when(F.col("first_of_site") < F.col("line_no"), "repeat")
        .when(F.col("first_of_view") < F.col("line_no"), "view_reused")
        .otherwise("ok")
    )
    return parsed.select(
        "line_no", "website", "view_id", "extra_fields", status.alias("status")
    )


def site_day_grid(sites: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per site and ``ga_date`` from ``start`` through ``end``."""
    return explode_days(with_range(sites, Period(F.lit(start), F.lit(end))), "ga_date")


def site_day_coverage(
    lines: DataFrame, pages: DataFrame, start: date, end: date
) -> DataFrame:
    """Classify each listed site-day as missing, damaged, empty or ok based on its latest fetch."""
    fetches = parse_pages(pages.filter(F.col("ga_date").between(start, end))).groupBy(
        *FETCH_KEYS
    )
    counts = F.struct(
        F.count("*").alias("n_pages"),
        F.sum(node_count("paths")).alias("n_rows"),
        F.count("reason").alias("unreadable"),
    )
    view_days = (
        fetches.agg(counts.alias("counts"))
        .groupBy(*VIEW_DAY_KEYS)
        .agg(
            F.count("*").alias("fetches"),
            F.max_by("counts", "fetched_at").alias("latest"),
        )
        .select(*VIEW_DAY_KEYS, "fetches", "latest.*")
    )
    grid = site_day_grid(get_listed_sites(lines), start, end)
    status = (
        F.when(F.col("fetches") == 0, "missing")
        .when(F.col("unreadable") > 0, "damaged")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return (
        grid.join(view_days, list(VIEW_DAY_KEYS), "left")
        .fillna(0)
        .select(
            "website",
            *VIEW_DAY_KEYS,
            "fetches",
            "n_pages",
            "n_rows",
            status.alias("status"),
        )
    )


def page_chain_audit(pages: DataFrame) -> DataFrame:
    """Check that each fetch's pagination is complete and its row count matches ``total_results``.

    Readable pages with the same ``next_index`` are deduplicated, keeping the first one saved.
    """
    page_links = (
        parse_pages(pages)
        .groupBy(*FETCH_KEYS, F.col("reason").isNull().alias("readable"), "next_index")
        .agg(
            F.count("*").alias("pages"),
            F.min_by(node_count("paths"), "page_id").alias("n_rows"),
            F.min_by("total_results", "page_id").alias("total_results"),
        )
    )
    is_readable = F.col("readable")
    next_index = F.col("next_index")
    with_offsets = with_preceding_aggregates(
        page_links,
        find_hot_keys(pages, FETCH_KEYS),
        [next_index.asc_nulls_last()],
        rows_before=(F.sum, "n_rows"),
    )
    cumulative_rows = F.coalesce("rows_before", F.lit(0)) + F.col("n_rows")
    is_complete = (
        (F.count_if(is_readable & next_index.isNull()) > 0)
        & (F.count_if(next_index != cumulative_rows + 1) == 0)
        & F.sum("n_rows").eqNullSafe(F.max("total_results"))
    )
    return with_offsets.groupBy(*FETCH_KEYS).agg(
        F.sum("pages").alias("n_pages"),
        F.sum(F.when(is_readable, 0).otherwise(F.col("pages"))).alias(
            "unreadable_pages"
        ),
        F.sum(F.when(is_readable, F.col("pages") - 1).otherwise(0)).alias(
            "repeated_pages"
        ),
        F.sum("n_rows").alias("rows_found"),
        F.max("total_results").alias("total_results"),
        is_complete.alias("complete"),
    )


def path_quality_audit(paths: DataFrame) -> DataFrame:
    """Count rows per site with each issue that makes attribution drop, truncate or misread paths."""
    nodes = F.concat(*[F.coalesce(name, F.array()) for name in NODE_LISTS])
    min_length = touch_count(*NODE_LISTS)
    issue_flags = {
        "unset_id": F.coalesce(
            F.col("transaction_id") == UNSET_TRANSACTION, F.lit(True)
        ),
        "no_touches": min_length == 0,
        "uneven_lists": min_length
        != F.greatest(*[node_count(name) for name in NODE_LISTS]),
        "empty_node": F.exists("nodes", lambda n: n.isNull() | (n == "")),
        "separator_in_node": F.exists(
            "nodes", lambda n: n.contains("/") | n.contains(">")
        ),
        "padded_node": F.exists("nodes", lambda n: n.startswith(" ") | n.endswith(" ")),
        "bad_value": F.coalesce(F.col("conversion_value") < 0, F.lit(True)),
    }
    flagged = paths.withColumn("nodes", nodes).withColumns(issue_flags)
    return flagged.groupBy("website").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(name).alias(name) for name in issue_flags],
        F.count_if(~reduce(operator.or_, map(F.col, issue_flags))).alias("clean"),
    )


def duplicate_transactions(paths: DataFrame) -> DataFrame:
    """Find duplicate transactions and the value double-counted after their first day."""
    keys = ["website", "transaction_id"]
    paths_with_id = drop_unset_transactions(paths)
    daily_stats = paths_with_id.groupBy(*keys, "ga_date").agg(
        F.count("*").alias("n_rows"),
        F.min("row_ord").alias("row_ord"),
        F.min_by(F.coalesce("conversion_value", F.lit(0)), "row_ord").alias("value"),
    )
    double_counted_value = F.sum("value") - F.min_by("value", "ga_date")
    totals = daily_stats.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_days"),
        F.min("ga_date").alias("first_date"),
        F.min_by("row_ord", "ga_date").alias("first_row_ord"),
        double_counted_value.cast("decimal(22,2)").alias("recounted_value"),
    )
    duplicates = checkpoint(totals.filter(F.col("n_rows") > 1))
    duplicate_groups = filter_by_keys(paths_with_id, duplicates.select(*keys)).groupBy(
        *keys
    )
    path_counts = duplicate_groups.agg(
        F.count_distinct(F.struct(*NODE_LISTS)).alias("n_paths")
    )
    return duplicates.join(path_counts, keys).select(
        *keys,
        "n_rows",
        "n_days",
        "n_paths",
        "first_date",
        "first_row_ord",
        "recounted_value",
    )
