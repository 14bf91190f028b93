"""Test hold day calculations against manually computed results."""

from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pathspan.catalog import QUERIES
from pathspan.plain_sql import load_query_sql
from pathspan.plans.defaults import AS_OF
from pathspan.plans.holds import days, reports
from pathspan.plans.holds.rules import mentions_recognizance
from pathspan.sources.inputs import read_input
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.rows import make_df, make_january_timestamp, make_segment

CLOCK = datetime(2016, 3, 1, 12)
ALL_DAYS = list(range(1, 11))
OUT, BACK = "Temporary Release", "Final Release"

# Segments as (arrival, release, type), then the expected default and strict days of a ten-day stay.
GAP_CASES = [
    ([], ALL_DAYS, ALL_DAYS),
    (
        [(1, 3, OUT), (6, 10, BACK)],
        [1, 2, 3, 6, 7, 8, 9, 10],
        [1, 2, 3, 6, 7, 8, 9, 10],
    ),
    ([(1, 3, OUT)], [1, 2, 3], [1, 2, 3]),
    ([(1, 3, OUT), (4, 10, BACK)], ALL_DAYS, ALL_DAYS),
    ([(1, 3, BACK), (6, 10, BACK)], ALL_DAYS, ALL_DAYS),
    (
        [(1, 2, OUT), (5, 6, OUT), (9, 10, BACK)],
        [1, 1, 2, 2, 3, 4, 5, 5, 6, 6, 7, 8, 9, 9, 10, 10],
        [1, 2, 5, 6, 9, 10],
    ),
]

CASE_DATES = {
    "offense_date": make_january_timestamp(2, 15),
    "billing_start_date": make_january_timestamp(3, 15),
    "date_of_dispo": make_january_timestamp(4, 15),
    "sentence_start_date": make_january_timestamp(6, 15),
    "billing_end_date": make_january_timestamp(8),
    "sent_prj_cmp_dt": make_january_timestamp(9),
}

# Each case is (disposition, CASE_DATES overrides, expected default days, expected strict days).
RULE_CASES = [
    ("", {}, [2, 3, 4, 5, 6, 7, 8], [2, 3, 4, 5, 6, 7, 8]),
    ("  ", {"offense_date": None}, [3, 4, 5, 6, 7, 8], [3, 4, 5, 6, 7, 8]),
    (
        "",
        {"date_of_dispo": make_january_timestamp(10)},
        ALL_DAYS[1:],
        [2, 3, 4, 5, 6, 7, 8],
    ),
    ("sen ", {}, [2, 3, 4, 6, 7, 8, 9], [2, 3, 4, 6, 7, 8, 9]),
    ("SEN", {"sent_prj_cmp_dt": None}, [2, 3, 4, 6, 7, 8], [2, 3, 4, 6, 7, 8]),
    ("SEN", {"date_of_dispo": None}, ALL_DAYS[1:9], ALL_DAYS[1:9]),
    ("SEN", {"offense_notes": "PR bond"}, [3, 4, 6, 7, 8], [3, 4, 6, 7, 8]),
    ("SEN", {"offense_notes": "PR"}, [2, 3, 4, 6, 7, 8, 9], [3, 4, 6, 7, 8]),
    ("DIS", {}, [2, 3, 4], [2, 3, 4]),
    ("DIS", {"date_of_dispo": None}, [2, 3, 4, 5, 6], []),
    (None, {}, [2, 3, 4], []),
]


def stay(booking_number: int, **overrides) -> dict:
    default_dates = {
        "in_date": make_january_timestamp(1, 9),
        "out_date": make_january_timestamp(10, 8),
        "offense_date": make_january_timestamp(1),
    }
    return (
        {"booking_number": booking_number, "disposition": ""}
        | default_dates
        | overrides
    )


def group_days_by_booking(df) -> dict[int, list[date]]:
    days_by_booking = defaultdict(list)
    for booking_number, day in sorted(
        df.select("booking_number", "booking_day").collect()
    ):
        days_by_booking[booking_number].append(day)
    return days_by_booking


@pytest.mark.parametrize("strict", [False, True])
def test_hold_days_apply_release_gaps_and_disposition_rules(spark, strict):
    stays = [stay(booking_number) for booking_number in range(len(GAP_CASES))]
    for disposition, overrides, *_ in RULE_CASES:
        stays.append(
            stay(len(stays), disposition=disposition, **CASE_DATES | overrides)
        )
    segments = [
        make_segment(
            booking_number,
            make_january_timestamp(arrival, 9),
            make_january_timestamp(release, 17),
            release_type,
        )
        for booking_number, (periods, *_) in enumerate(GAP_CASES)
        for arrival, release, release_type in periods
    ]
    inputs = make_df(spark, "stays", stays), make_df(
        spark, "custody_segments", segments
    )
    actual = group_days_by_booking(days.compute_hold_days(*inputs, CLOCK, strict))
    for booking_number, (*case, default_days, strict_days) in enumerate(
        GAP_CASES + RULE_CASES
    ):
        assert [day.day for day in actual[booking_number]] == (
            strict_days if strict else default_days
        ), case


def test_stays_expand_by_calendar_date(spark):
    cases = [
        (make_january_timestamp(1, 23), make_january_timestamp(2, 1), 2),
        (make_january_timestamp(1, 18), make_january_timestamp(1, 9), 1),
        (make_january_timestamp(3), make_january_timestamp(1), 0),
        (None, make_january_timestamp(1), 0),
        (datetime(2016, 2, 27, 8), None, 4),
        (datetime(1980, 1, 1), make_january_timestamp(1), 10_000),
    ]
    stays = [
        stay(n, in_date=start, out_date=end) for n, (start, end, _) in enumerate(cases)
    ]
    actual = group_days_by_booking(
        days.explode_booking_days(make_df(spark, "stays", stays * 2), CLOCK)
    )
    assert [len(actual[n]) for n in range(len(cases))] == [count for *_, count in cases]
    assert actual[5][-1] == date(2007, 5, 18)


def test_detects_recognizance_mentions(spark):
    expected = dict.fromkeys(
        ["PR bond", "on pr", "(P/R)", "1PR2", "PR\n", "\nPR"], (True, True)
    )
    expected |= dict.fromkeys(["PR", "p/r"], (False, True))
    expected |= dict.fromkeys(
        ["APRIL", "PRIOR", "CPR", "P R", "P//R", "", None], (False, False)
    )
    notes = spark.createDataFrame([(note,) for note in expected], "note string")
    flags = [mentions_recognizance(F.col("note"), strict) for strict in (False, True)]
    assert dict(notes.select("note", F.struct(*flags)).collect()) == expected


def test_refresh_is_idempotent_and_writes_sorted_files_usable_by_reports(
    spark, small_dir, folder
):
    inputs = [
        read_input(spark, small_dir, name) for name in ("stays", "custody_segments")
    ]
    first_run = days.refresh_hold_days(*inputs, folder, AS_OF)
    second_run = days.refresh_hold_days(*inputs, folder, AS_OF)
    assert_same_rows(to_tuples(second_run.toArrow()), to_tuples(first_run.toArrow()))

    table = days.get_hold_day_table(spark, folder)
    files = [
        file
        for subdir in table.folders()
        for file in Path(table.path, subdir).glob("*.parquet")
    ]
    assert files
    for file in files:
        sort_keys = to_tuples(pq.ParquetFile(file).read(list(table.sort_by)))
        assert sort_keys == sorted(
            sort_keys, key=lambda row: [(value is not None, value) for value in row]
        )

    request = ("dst1 ,SUP1,ZZ9", date(2024, 1, 1), date(2024, 6, 30))
    counts_from_table, counts_from_inputs = (
        reports.count_holds_by_court(held_ranges, *request).collect()
        for held_ranges in (
            reports.convert_hold_days_to_ranges(second_run),
            reports.build_held_ranges(*inputs, AS_OF),
        )
    )
    assert_same_rows(counts_from_table, counts_from_inputs)
    has_inmates = {row.court: row.inmates > 0 for row in counts_from_table}
    assert has_inmates == {"dst1 ": True, "SUP1": True, "ZZ9": False, "ALL": True}


def test_update_writes_only_corrected_days_and_is_idempotent(spark, folder):
    stays = make_df(spark, "stays", [stay(n, offense_number=1) for n in range(30)])
    segments = make_df(spark, "custody_segments", [])
    change = stay(
        7,
        offense_number=1,
        out_date=make_january_timestamp(2),
        change_id=1,
        changed_at=CLOCK,
    )
    changes = make_df(spark, "stay_changes", [change | {"change_type": "U"}])
    days.refresh_hold_days(stays, segments, folder, CLOCK)
    initial_dirs = set(days.get_hold_day_table(spark, folder).folders())
    for _ in range(2):
        actual = group_days_by_booking(
            days.update_hold_days(stays, changes, segments, folder, CLOCK)
        )
        assert [len(actual[n]) for n in range(30)] == [10] * 7 + [2] + [10] * 22
    table = days.get_hold_day_table(spark, folder)
    new_dirs = [
        Path(table.path, subdir) for subdir in set(table.folders()) - initial_dirs
    ]
    assert initial_dirs < set(table.folders())
    assert [
        pq.read_metadata(f).num_rows
        for subdir in new_dirs
        for f in subdir.glob("part*")
    ] == [2, 2]


def test_advancing_as_of_preserves_corrections_and_extends_open_stays(spark, folder):
    def make_change(booking_number: int, day: int, **overrides) -> dict:
        metadata = {
            "change_id": booking_number * 100 + day,
            "changed_at": make_january_timestamp(day),
            "change_type": "U",
        }
        return stay(booking_number, offense_number=1, **metadata, **overrides)

    open_ended = {"out_date": None, "billing_end_date": None}
    rows = [stay(1, **open_ended), stay(2, **open_ended), stay(3), stay(4)]
    stays = make_df(spark, "stays", [row | {"offense_number": 1} for row in rows])
    segments = make_df(spark, "custody_segments", [])
    days.refresh_hold_days(stays, segments, folder, make_january_timestamp(12))
    newer_batch = [
        make_change(2, 14, out_date=make_january_timestamp(3)),
        make_change(3, 14, **open_ended),
    ]
    older_batch = [make_change(2, 13)]
    for batch in (newer_batch, older_batch):
        changes = make_df(spark, "stay_changes", batch)
        days.update_hold_days(stays, changes, segments, folder)
    actual = group_days_by_booking(
        days.advance_hold_days(stays, segments, folder, make_january_timestamp(20))
    )
    assert [len(actual[booking_number]) for booking_number in (1, 2, 3, 4)] == [
        20,
        3,
        20,
        10,
    ]

    for mismatched_kwargs in ({"as_of": make_january_timestamp(12)}, {"strict": True}):
        with pytest.raises(ValueError):
            days.update_hold_days(stays, changes, segments, folder, **mismatched_kwargs)


def test_each_publish_reflects_corrections_and_open_stays_at_its_as_of_time(
    spark, messy_dir
):
    tables = {
        "hold_days": ("court_code", load_query_sql(QUERIES["hold_days_incremental"])),
        "qualifying_roster": (
            "court",
            load_query_sql(QUERIES["current_roster"]).replace(
                "WHERE located AND", "WHERE"
            ),
        ),
    }
    expected = []
    for as_of in (AS_OF.replace(day=day) for day in (1, 3, 9)):
        for name, (court_col, base_sql) in tables.items():
            changes_sql = f"(SELECT * FROM stay_changes WHERE changed_at <= '{as_of}')"
            snapshot_sql = base_sql.replace(str(AS_OF), str(as_of)).replace(
                "stay_changes", changes_sql
            )
            counts_sql = f"""SELECT coalesce(upper(rtrim({court_col}, ' ')), ''), count(*),
                count(DISTINCT t), count(DISTINCT inmate_number) FROM ({snapshot_sql}) t GROUP BY 1"""
            expected += [
                (as_of, name, *row) for row in to_tuples(run_sql(counts_sql, messy_dir))
            ]
    assert_same_rows(
        QUERIES["custody_tables_publish"](spark, messy_dir).collect(), expected
    )
