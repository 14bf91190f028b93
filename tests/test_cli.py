"""Test the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pathspan.cli import main
from pathspan.plans.attribution.load import get_attribution_table
from pathspan.plans.holds.days import get_hold_day_table
from pathspan.streaming.movements import read_shift_counts
from tests.rows import make_arrow_table, make_january_timestamp, make_segment

AS_OF_ARGS = ["--as-of", "2025-03-01T12:00"]


def test_prints_reports_to_stdout(spark, small_dir, folder, capsys):
    main(
        ["count-holds", small_dir, "DST1,SUP1", "2024-01-01", "2024-12-31", *AS_OF_ARGS]
    )
    main(["roster", small_dir, folder, "DST1", "MAIN JAIL", *AS_OF_ARGS])
    main(["query", "roster_headcounts", small_dir])
    stdout = capsys.readouterr().out
    assert all(
        column in stdout for column in ("inmate_days", "sort_rank", "offense_rows")
    )


def test_stream_once_processes_available_files_and_exits(spark, folder):
    Path(folder, "inbox").mkdir()
    segments = make_arrow_table(
        "custody_segments", [make_segment(1, make_january_timestamp(1, 9), None)]
    )
    pq.write_table(segments, f"{folder}/inbox/first.parquet")
    main(["stream-movements", f"{folder}/inbox", folder, "--once"])
    assert read_shift_counts(spark, folder).collect() == [
        (make_january_timestamp(1, 8), 1, 0, 0)
    ]


@pytest.mark.parametrize(
    "arguments", [[], ["query", "unknown", "data"], ["count-holds", "data"]]
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
