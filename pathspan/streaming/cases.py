"""Maintain open and pending case counts per court from the stream of stay corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from pathspan.functions.text import code_label
from pathspan.operators.groups import filter_by_keys
from pathspan.plans.custody.corrections import (
    RECORD_KEYS,
    is_deletion,
    get_latest_changes,
)
from pathspan.plans.holds.rules import PENDING, has_disposition
from pathspan.schemas import LONG, TEXT, build_schema
from pathspan.sources.tables import Table
from pathspan.streaming.inbox import start_foreach_batch
from pathspan.workspace import checkpoint

_OPEN_CASES_SCHEMA = build_schema(
    booking_number=LONG, offense_number=LONG, court=TEXT, pending=BooleanType()
)
_COURT_COUNTS_SCHEMA = build_schema(
    court=TEXT, open_bookings=LONG, open_cases=LONG, pending_cases=LONG
)

_TRACKED_COLUMNS = (
    "change_id",
    "changed_at",
    "change_type",
    "out_date",
    "court_code",
    "disposition",
)


def _get_cases_table(spark: SparkSession, folder: str) -> Table:
    return Table.bucketed(
        spark, f"{folder}/open_cases", _OPEN_CASES_SCHEMA, "booking_number"
    )


def _get_counts_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/open_case_counts", _COURT_COUNTS_SCHEMA)


def read_open_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts for every court with at least one open case."""
    return _get_counts_table(spark, folder).read()


def get_open_cases(stays: DataFrame) -> DataFrame:
    """Group stays with no ``out_date`` by court, booking and offense, adding a ``pending`` flag."""
    open_stays = stays.filter(F.isnull("out_date")).dropna(subset=list(RECORD_KEYS))
    by_case = open_stays.groupBy(*RECORD_KEYS, code_label("court_code").alias("court"))
    return by_case.agg((F.count_if(has_disposition(PENDING)) > 0).alias("pending"))


def count_cases_by_court(cases: DataFrame) -> DataFrame:
    """Count bookings, cases and pending cases per court in the output of ``get_open_cases``."""
    return cases.groupBy("court").agg(
        F.count_distinct("booking_number").alias("open_bookings"),
        F.count("*").alias("open_cases"),
        F.count_if("pending").alias("pending_cases"),
    )


def start_open_case_counts(
    changes: DataFrame, stays: DataFrame, folder: str
) -> StreamingQuery:
    """Bootstrap the tables from ``stays`` on the first run only, then apply streamed ``changes``.

    Streaming state holds the latest change for each corrected record, so stale out-of-order changes
    have no effect. Open cases are stored in a table, and each batch updates the counts
    incrementally from the cases of the affected bookings.
    """
    initial_cases_table = _get_cases_table(stays.sparkSession, folder)
    initial_counts_table = _get_counts_table(stays.sparkSession, folder)
    if not initial_counts_table.folders():
        initial_cases_table.refresh(get_open_cases(stays))
        initial_counts_table.refresh(count_cases_by_court(initial_cases_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_changes = checkpoint(batch_df)
        cases_table = _get_cases_table(batch_df.sparkSession, folder)
        counts_table = _get_counts_table(batch_df.sparkSession, folder)
        changed_keys = batch_changes.select(*RECORD_KEYS)
        upserts = get_open_cases(batch_changes.filter(~is_deletion()))
        affected_bookings = batch_changes.select("booking_number").distinct()
        old_cases = checkpoint(filter_by_keys(cases_table.read(), affected_bookings))
        new_cases = old_cases.join(
            changed_keys, list(RECORD_KEYS), "left_anti"
        ).unionByName(upserts)
        # Commit the counts first: a retry after a failure between the writes needs the old cases.
        counts_table.refresh(
            _apply_count_deltas(counts_table.read(), old_cases, new_cases), batch_id
        )
        cases_table.replace_keys(upserts, changed_keys, batch_id)

    latest_changes = get_latest_changes(changes.select(*RECORD_KEYS, *_TRACKED_COLUMNS))
    return start_foreach_batch(
        latest_changes, process_batch, f"{folder}/open_cases_progress"
    )


def _apply_count_deltas(
    counts: DataFrame, old_cases: DataFrame, new_cases: DataFrame
) -> DataFrame:
    """Adjust ``counts`` for bookings whose cases changed from ``old_cases`` to ``new_cases``."""
    measures = _COURT_COUNTS_SCHEMA.names[1:]
    retractions = count_cases_by_court(old_cases).select(
        "court", *[-F.col(name) for name in measures]
    )
    by_court = (
        counts.union(count_cases_by_court(new_cases))
        .union(retractions)
        .groupBy("court")
    )
    return by_court.agg(*[F.sum(name).alias(name) for name in measures]).filter(
        "open_cases > 0"
    )
