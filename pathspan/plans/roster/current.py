"""Roster report of inmates eligible for transfer because they are held only for selected courts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import timestamp_literal
from pathspan.functions.text import is_blank, is_listed, norm_code, norm_name
from pathspan.operators.groups import filter_groups
from pathspan.operators.ordered import with_row_number
from pathspan.operators.skew import find_hot_keys, salted_join
from pathspan.schemas import ROSTER_SCHEMA
from pathspan.sources.tables import Table

NAME_COLUMNS = ("last_nm", "first_nm", "mid_nm")


def sentence_end() -> Column:
    """Return the sentence's scheduled completion time, or null if the row is not sentenced."""
    return F.when(norm_code("disposition") == "SENTENCED", F.col("scheduled_cmp_dt"))


def is_active_sentence(as_of: datetime) -> Column:
    """Check whether a row is a sentence that ends at or after ``as_of``. Never null."""
    return F.coalesce(sentence_end() >= timestamp_literal(as_of), F.lit(False))


def is_undecided() -> Column:
    """Check whether a row has no disposition yet, and so could still become a sentence."""
    return is_blank("disposition")


def is_qualifying_sentence(courts: str, as_of: datetime) -> Column:
    """Check whether a row is an active sentence from one of the comma-separated ``courts``."""
    return is_listed("court", courts) & is_active_sentence(as_of)


def is_blocking(courts: str, as_of: datetime) -> Column:
    """Check whether a row is an active or undecided case in an unlisted, non-null court."""
    return ~is_listed("court", courts) & (is_active_sentence(as_of) | is_undecided())


def filter_qualifying_inmates(
    roster: DataFrame, courts: str, as_of: datetime
) -> DataFrame:
    """Keep all rows, in any location, of inmates with a qualifying sentence and no blocking case."""
    qualifying = is_qualifying_sentence(courts, as_of)
    blocking = is_blocking(courts, as_of)
    return filter_groups(roster, "inmate_number", qualifying, unless=blocking)


def sort_by_name(df: DataFrame) -> DataFrame:
    """Sort rows by name and inmate number, adding the sort key's dense rank as ``sort_rank``."""
    sort_key = F.struct(
        *[norm_name(column).alias(column) for column in NAME_COLUMNS], "inmate_number"
    )
    keyed = df.withColumn("sort_key", sort_key)
    ranks = with_row_number(
        keyed.select("sort_key").distinct(), ["sort_key"], "sort_rank"
    )
    hot_keys = find_hot_keys(keyed, ["sort_key"])
    # The salt only breaks ties. Sorting by it lets one inmate's rows span several partitions.
    sort_order = ["sort_rank", hot_keys.slice_of(df)] if hot_keys else ["sort_rank"]
    return salted_join(keyed, ranks, hot_keys).orderBy(*sort_order).drop("sort_key")


def current_roster(
    roster: DataFrame, courts: str, locations: str, as_of: datetime
) -> DataFrame:
    """Return all offenses of qualifying inmates in the listed ``locations``, sorted by name.

    Locations are facilities, which the extract stores in ``category1``. The location filter is
    applied last, since a case in another facility still blocks the inmate's transfer.
    """
    return _build_report(filter_qualifying_inmates(roster, courts, as_of), locations)


def refresh_roster(
    roster: DataFrame,
    courts: str,
    locations: str,
    folder: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the ``qualifying_inmates`` table and build the current roster report from it."""
    table = Table(roster.sparkSession, f"{folder}/qualifying_inmates", ROSTER_SCHEMA)
    table.refresh(filter_qualifying_inmates(roster, courts, as_of or datetime.now()))
    return _build_report(table.read(), locations)


def _build_report(qualifying_inmates: DataFrame, locations: str) -> DataFrame:
    return sort_by_name(qualifying_inmates.filter(is_listed("category1", locations)))
