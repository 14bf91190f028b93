"""Streaming job tests for late data, duplicates, and a crash between batch write and commit."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pathspan.sources.pages import UNREADABLE_PAGES_SCHEMA
from pathspan.sources.tables import Table
from pathspan.streaming import cases, leaves, movements, pages, revenue
from pathspan.streaming.inbox import read_inbox
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    FETCHED_AT,
    make_arrow_table,
    make_page_body,
    make_df,
    make_january_timestamp,
    make_page,
    path,
    make_segment,
)


@pytest.fixture
def feed(spark, folder, monkeypatch):
    """Write each batch to the inbox and process it in a separate run of the job.

    On the last batch, inject a crash right after the first table write, then restart the job.
    """
    original_publish = Table._publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("crash made up for the test")

    def run_query(table_name, start_query):
        query = start_query(read_inbox(spark, f"{folder}/inbox", table_name))
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def process_batches(table_name, start_query, *batches):
        Path(folder, "inbox").mkdir()
        for batch_number, rows in enumerate(batches, 1):
            pq.write_table(
                make_arrow_table(table_name, rows),
                f"{folder}/inbox/{batch_number}.parquet",
            )
            if batch_number == len(batches):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(Table, "_publish", publish_and_crash)
                    run_query(table_name, start_query)
            run_query(table_name, start_query)

    return process_batches


def test_late_pages_and_newer_fetches_update_attribution(spark, folder, feed):
    Path(folder, "sites.txt").write_text("a.example;1\nb.example;2\nc.example;3")
    newer_ts = FETCHED_AT + timedelta(hours=1)
    older_ts = FETCHED_AT - timedelta(hours=1)
    feed(
        "report_pages",
        lambda stream_df: pages.start_page_attribution(
            stream_df, f"{folder}/sites.txt", folder
        ),
        [
            make_page(int(view_id), make_page_body([path("B")]), view_id=view_id)
            for view_id in "123"
        ],
        [
            make_page(4, make_page_body([path("A")], next_index=2)),
            make_page(5, make_page_body([path("X", 2)]), fetched_at=older_ts),
            make_page(6, None, view_id="2", fetched_at=newer_ts),
        ],
    )
    actual_df = pages.read_page_attribution(spark, folder).select("website", "source")
    assert_same_rows(actual_df.collect(), [("a.example", "A"), ("c.example", "B")])
    assert (
        Table(spark, f"{folder}/quarantined_pages", UNREADABLE_PAGES_SCHEMA)
        .read()
        .count()
        == 1
    )


def test_duplicate_transactions_add_no_revenue(spark, folder, feed):
    value_override = {"conversion_value": Decimal("7.00")}
    duplicates = [path("C", 3, transaction_id="T1"), path("C", 4, transaction_id="T2")]
    feed(
        "conversion_paths",
        lambda stream_df: revenue.start_medium_revenue(stream_df, folder),
        [path("AB", 1, **value_override), path("", 2)],
        [
            *duplicates,
            path("A", 5, **value_override),
            path("C", 6, transaction_id="T5"),
        ],
    )
    expected = [(DAY, "A", 2, 10 / 7, 10.0), (DAY, "B", 1, 4 / 7, 4.0)]
    assert_same_rows(revenue.read_medium_revenue(spark, folder).collect(), expected)


def test_late_arriving_segment_updates_leave(spark, folder, feed):
    departures = [
        make_segment(booking, make_january_timestamp(1), make_january_timestamp(2))
        for booking in (1, 2)
    ]
    feed(
        "custody_segments",
        lambda stream_df: leaves.start_leaves(stream_df, folder),
        [*departures, make_segment(1, make_january_timestamp(9), None, None)],
        [
            departures[0],
            make_segment(
                1, make_january_timestamp(5), make_january_timestamp(6), "Bail"
            ),
            make_segment(2, make_january_timestamp(2), None, None),
        ],
    )
    expected = [
        (1, make_january_timestamp(2), make_january_timestamp(5), False, 2),
        (2, make_january_timestamp(2), None, True, 17),
    ]
    assert_same_rows(
        leaves.read_leaves(spark, folder, make_january_timestamp(20)).collect(),
        expected,
    )


def test_movements_are_deduplicated_and_counted_by_shift(spark, folder, feed):
    feed(
        "custody_segments",
        lambda stream_df: movements.start_shift_counts(stream_df, folder),
        [
            make_segment(
                1, make_january_timestamp(5, 7), make_january_timestamp(5, 8), "Bail"
            ),
            make_segment(None, make_january_timestamp(5), None),
        ],
        [
            make_segment(1, make_january_timestamp(5, 7), make_january_timestamp(5, 8)),
            make_segment(2, make_january_timestamp(1, 23), None),
        ],
    )
    expected = [
        (make_january_timestamp(1, 16), 1, 0, 0),
        (make_january_timestamp(5), 1, 0, 0),
        (make_january_timestamp(5, 8), 0, 1, 1),
    ]
    assert_same_rows(movements.read_shift_counts(spark, folder).collect(), expected)
    assert "RocksDB" in Path(folder, "shift_counts_progress/offsets/0").read_text()


def test_closed_moved_and_deleted_cases_decrement_counts(spark, folder, feed):
    def make_case(booking: int, court: str, day: int = 1, **overrides) -> dict:
        cdc_metadata = {
            "change_id": booking * day,
            "changed_at": make_january_timestamp(day),
            "change_type": "U",
        }
        return (
            cdc_metadata
            | dict(booking_number=booking, offense_number=1, court_code=court)
            | overrides
        )

    stays_df = make_df(
        spark,
        "stays",
        [make_case(1, "A"), make_case(2, "A"), make_case(3, "B"), make_case(4, "C")],
    )
    feed(
        "stay_changes",
        lambda stream_df: cases.start_open_case_counts(stream_df, stays_df, folder),
        [make_case(1, "A", 5, change_type="D"), make_case(3, "c ", 5, disposition="")],
        [
            make_case(1, "A", 2),
            make_case(2, "A", 2, out_date=make_january_timestamp(2)),
        ],
    )
    assert cases.read_open_case_counts(spark, folder).collect() == [("C", 2, 2, 1)]
