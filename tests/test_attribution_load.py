"""Tests for reading report pages and site lists, and for the attribution load jobs."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest

from pathspan.plans.attribution import load, queries
from pathspan.plans.attribution.backfill import backfill_attribution
from pathspan.plans.attribution.load import get_attribution_table, load_attribution
from pathspan.plans.attribution.refetch import merge_fetches, get_view_credit_table
from pathspan.plans.attribution.repair import repair_attribution
from pathspan.sources import files
from pathspan.sources.pages import (
    flatten_pages,
    next_start_index,
    parse_pages,
    read_report_pages,
)
from pathspan.sources.sites import read_site_list
from tests.rows import (
    DAY,
    FETCHED_AT,
    make_arrow_table,
    make_page_body,
    make_df,
    make_page,
    path,
)

DAYS = [DAY + timedelta(days=offset) for offset in range(3)]


@pytest.fixture
def saved(tmp_path) -> tuple[str, str]:
    """Write a site list and JSON pages, and return their paths. Day 2 of 3 has no conversions."""
    (tmp_path / "sites.txt").write_text("a.example;1;extra\n\nno-view.example\n")
    pages = [
        make_page(1, make_page_body([path("B", transaction_id="T1"), path("C", 2)])),
        make_page(2, make_page_body([path("A", transaction_id="T1")], next_index=2)),
        make_page(3, '{"rows": [['),
        make_page(
            4,
            make_page_body([path("X", 9)]),
            fetched_at=FETCHED_AT - timedelta(hours=1),
        ),
        make_page(5, make_page_body([path("X", 9)]), view_id="01"),
        make_page(6, make_page_body([]), ga_date=DAYS[1]),
        make_page(7, make_page_body([path("E", 3)]), ga_date=DAYS[2]),
        make_page(8, "<html>", fetched_at=FETCHED_AT - timedelta(hours=1)),
        make_page(9, make_page_body([path("Y", 9)]), view_id="a+b c"),
        make_page(10, "", view_id="a+b c", fetched_at=FETCHED_AT + timedelta(hours=1)),
    ]
    for row in pages:
        partition_dirs = [
            f"{key}={quote(str(row[key]))}"
            for key in ("ga_date", "view_id", "fetched_at")
        ]
        file = tmp_path.joinpath("pages", *partition_dirs, f"{row['page_id']}.json")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(row["body"])
    return str(tmp_path / "sites.txt"), str(tmp_path / "pages")


def collect_sources(df) -> list[str]:
    return sorted(row.source for row in df.collect())


def test_loads_attribution_from_site_list_and_json_pages(spark, saved, folder):
    assert collect_sources(
        load_attribution(spark, *saved, folder, DAYS[0], DAYS[1])
    ) == ["A", "C"]
    quarantined_df = load.get_quarantine_table(spark, folder).read()
    assert quarantined_df.collect() == [
        (3, "1", DAY, FETCHED_AT, '{"rows": [[', "malformed_body")
    ]
    rejected_df = load.get_rejected_lines_table(spark, folder).read()
    assert rejected_df.collect() == [(3, "no-view.example")]

    existing_dirs = get_attribution_table(spark, folder).folders()
    next_run_time = datetime(2025, 2, 23, 6)
    assert collect_sources(
        load_attribution(spark, *saved, folder, as_of=next_run_time)
    ) == ["A", "C", "E"]
    assert get_attribution_table(spark, folder).folders()[:-1] == existing_dirs


def test_page_files_are_excluded_from_session_file_index(spark, saved):
    pages_df = read_report_pages(spark, saved[1])
    assert sorted(row.page_id for row in pages_df.collect()) == list(range(1, 11))
    assert not [name for name in pages_df.inputFiles() if name.endswith(".json")]


@pytest.mark.parametrize("place", ["saved pagés", "saved*"])
def test_parses_page_keys_from_directory_or_file_names(
    spark, tmp_path, monkeypatch, configure, place
):
    monkeypatch.setattr(files, "_BYTES_PER_BATCH", 1)
    configure("spark.sql.shuffle.partitions", 1)
    day = f"ga_date={DAY}"
    fetch = f"fetched_at={quote(str(FETCHED_AT))}"
    file_contents = {
        f"{day}/view_id=a,b/{fetch}/1.json": "é\n",
        f"7/view_id=007/{day},{fetch},2.json": "",
        f"view_id=%2541+%2F%2C,{day},{fetch},3.json": "{}",
        f"_drafts/view_id=1,{day},{fetch},4.json": "{}",
        f"{day}/notes.txt": "no page",
    }
    for name, text in file_contents.items():
        file = tmp_path / "saved pagés" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    assert sorted(read_report_pages(spark, f"{tmp_path}/{place}").collect()) == [
        (1, "a,b", DAY, FETCHED_AT, "é\n"),
        (2, "007", DAY, FETCHED_AT, None),
        (3, "%41+/,", DAY, FETCHED_AT, "{}"),
    ]


def test_empty_directory_returns_no_pages(spark, folder):
    assert read_report_pages(spark, folder).collect() == []


def test_backfill_resumes_without_missing_or_duplicate_days(spark, saved, folder):
    def interrupt_on_last_day(days):
        if DAYS[2] in days:
            raise InterruptedError

    args = (spark, *saved, folder, DAYS[0], DAYS[2])
    with pytest.raises(InterruptedError):
        backfill_attribution(*args, days_per_step=2, on_written=interrupt_on_last_day)
    assert backfill_attribution(*args) == [DAYS[2]]
    assert backfill_attribution(*args) == []
    assert collect_sources(get_attribution_table(spark, folder).read()) == [
        "A",
        "C",
        "E",
    ]


def test_backfilling_new_sites_preserves_existing_sites(spark, saved, folder):
    def interrupt(days):
        raise InterruptedError

    def run_backfill(site_list: str, **options) -> list[str]:
        Path(saved[0]).write_text(site_list)
        backfill_attribution(spark, *saved, folder, DAYS[0], DAYS[2], **options)
        return collect_sources(load.read_attribution(spark, folder))

    with pytest.raises(InterruptedError):
        run_backfill("a.example;1", on_written=interrupt)
    assert run_backfill("a.example;1") == ["A", "C", "E"]
    assert run_backfill("a.example;01") == ["A", "C", "E", "X"]
    # The latest fetch of the third view consists of a single empty file.
    assert run_backfill("a.example;1\nb.example;01\nc.example;a+b c") == [
        "A",
        "C",
        "E",
        "X",
        "X",
    ]
    quarantined_df = (
        load.get_quarantine_table(spark, folder).read().select("page_id", "reason")
    )
    assert sorted(quarantined_df.collect()) == [
        (3, "malformed_body"),
        (10, "missing_body"),
    ]


def test_repair_fixes_duplicate_and_missing_days_and_is_idempotent(
    spark, saved, folder
):
    for _ in range(2):
        load_attribution(spark, *saved, folder, DAYS[0], DAYS[0])
    args = (spark, *saved, folder, DAYS[0], DAYS[2])
    expected = [("a.example", DAYS[0], 4, 0, 2, 2), ("a.example", DAYS[2], 0, 1, 0, 1)]
    assert sorted(repair_attribution(*args).collect()) == expected
    assert collect_sources(load.read_attribution(spark, folder)) == ["A", "C", "E"]
    assert repair_attribution(*args).isEmpty()


def test_newer_empty_fetch_clears_day_and_stale_replay_is_ignored(spark, folder):
    initial_fetch = [
        make_page(1, make_page_body([path("A")])),
        make_page(2, make_page_body([path("B")]), ga_date=DAYS[1]),
    ]
    empty_fetch = [
        make_page(3, make_page_body([]), fetched_at=FETCHED_AT + timedelta(days=1))
    ]
    assert collect_sources(
        merge_fetches(make_df(spark, "report_pages", initial_fetch), folder)
    ) == ["A", "B"]
    assert collect_sources(
        merge_fetches(make_df(spark, "report_pages", empty_fetch), folder)
    ) == ["B"]
    existing_dirs = get_view_credit_table(spark, folder).folders()
    merge_fetches(make_df(spark, "report_pages", initial_fetch), folder)
    assert get_view_credit_table(spark, folder).folders() == existing_dirs


def test_position_credit_rerun_overwrites_only_days_in_input(spark, folder):
    def run_position_credit(name: str, paths: list[dict]):
        Path(folder, name).mkdir()
        table = make_arrow_table("conversion_paths", paths)
        pq.write_table(table, f"{folder}/{name}/conversion_paths.parquet")
        return collect_sources(
            queries.position_credit(spark, f"{folder}/{name}", folder)
        )

    assert run_position_credit(
        "old", [path(source, i, ga_date=DAYS[i]) for i, source in enumerate("ABC")]
    ) == list("ABC")
    assert run_position_credit("new", [path("X", 1), path("", 2, ga_date=DAYS[1])]) == [
        "C",
        "X",
    ]


def test_invalid_pages_get_quarantine_reasons(spark):
    # Synthetic response bodies, intentionally malformed.
    malformed = [
        "",
        "null",
        "[{}]",
        "{} {}",
        "{}]}",
        "{},{}",
        "{'a': 1}",
        '{"rows": [[1]]}',
        "<p>",
    ]
    expected = dict.fromkeys(malformed, "malformed_body") | {
        None: "missing_body",
        '{"error": {"code": 503}}': "error_response",
        '{"error": null, "rows": []}': "error_response",
        ' {\n"unknown": [1]}\n': None,
        '{"rows": [null, [null, {}]]}': None,
    }
    bodies = list(expected)
    parsed_df = parse_pages(
        make_df(spark, "report_pages", [make_page(*row) for row in enumerate(bodies)])
    )
    assert {bodies[row.page_id]: row.reason for row in parsed_df.collect()} == expected
    assert flatten_pages(parsed_df).count() == 2


def test_values_round_half_away_from_zero_or_become_null(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "n/a": None,
        "1e11": None,
    }
    body = make_page_body(
        [path("A", transaction_id=value, conversion_value=value) for value in expected]
    )
    flattened_df = flatten_pages(
        parse_pages(make_df(spark, "report_pages", [make_page(1, body)]))
    )
    assert (
        dict(flattened_df.select("transaction_id", "conversion_value").collect())
        == expected
    )


def test_extracts_start_index_from_link(spark):
    expected = {
        "https://r.example/?start-index=11": 11,
        "https://r.example/?f=(not set)&start-index=9000000000&n=2": 9_000_000_000,
        "https://r.example/?restart-index=3": None,
        "https://r.example/?start-index=x": None,
        None: None,
    }
    links_df = spark.createDataFrame([(link,) for link in expected], "link string")
    assert dict(links_df.select("link", next_start_index("link")).collect()) == expected


def test_site_list_line_numbers_are_preserved_across_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    lines = [f'"site{number}.example;{number}' for number in range(100)]
    (tmp_path / "sites.txt").write_text("\r\n".join(lines))
    numbered_lines = read_site_list(spark, str(tmp_path / "sites.txt")).collect()
    assert sorted(numbered_lines) == list(enumerate(lines, 1))
