"""CLI with one subcommand per scheduled job, plus ``query`` for the predefined reports."""

import csv
import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.catalog import QUERIES
from pathspan.functions.credit import STANDARD_WEIGHTS, Weights
from pathspan.plans.attribution.backfill import backfill_attribution
from pathspan.plans.attribution.delivery import deliver_attribution, delivered_totals
from pathspan.plans.attribution.load import get_attribution_table, load_attribution
from pathspan.plans.attribution.repair import repair_attribution
from pathspan.plans.custody.differences import compare_extracts
from pathspan.plans.custody.staging import (
    CUSTODY_EXTRACTS,
    load_profile,
    stage_extracts,
)
from pathspan.plans.holds.days import (
    advance_hold_days,
    read_hold_days,
    refresh_hold_days,
    update_hold_days,
)
from pathspan.plans.holds.publish import publish_custody_tables, compute_control_totals
from pathspan.plans.holds.reports import count_holds, count_stored_holds
from pathspan.plans.roster.current import refresh_roster
from pathspan.session import build_session
from pathspan.sources.exports import export_folder
from pathspan.sources.inputs import read_input
from pathspan.sources.jdbc import Database, refresh_table
from pathspan.sources.tables import unused_folders
from pathspan.streaming import cases, leaves, movements, pages, revenue
from pathspan.streaming.inbox import read_inbox

_DATE_ARG = {"type": date.fromisoformat}
_DATETIME_ARG = {"type": datetime.fromisoformat}

_ARGUMENTS = {
    "site_file": {
        "help": "text file of website;view_id lines, or a .parquet table of them"
    },
    "pages": {"help": "folder of saved JSON pages, or a .parquet table of them"},
    "data": {"help": "folder of input tables, or one that stage-extracts has filled"},
    "folder": {"help": "folder that holds the job's tables"},
    "newer_data": {"help": "such a folder with a later extract"},
    "destination": {"help": "folder from which report tools read"},
    "stored_table": {"help": "path of one table in a job's folder, as out/hold_days"},
    "inbox": {"help": "folder in which Parquet files land"},
    "start": _DATE_ARG | {"help": "first day, as 2025-02-15"},
    "end": _DATE_ARG | {"help": "last day"},
    "courts": {"help": "comma-separated court codes"},
    "locations": {"help": "comma-separated facilities"},
    "url": {"help": "JDBC URL of the database"},
    "table": {"help": "table in the database"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--start": _DATE_ARG | {"help": "first day (default: yesterday)"},
    "--end": _DATE_ARG | {"help": "last day (default: yesterday)"},
    "--as-of": _DATETIME_ARG
    | {"help": "the clock of the run, as 2025-03-01T12:00 (default: now)"},
    "--weights": {
        "type": Weights.parse,
        "default": STANDARD_WEIGHTS,
        "help": "as 30-30-40",
    },
    "--string-paths": {
        "action": "store_true",
        "help": "handle paths as delimited text",
    },
    "--strict": {
        "action": "store_true",
        "help": "apply the hold rules as they are documented",
    },
    "--truncate": {
        "action": "store_true",
        "help": "empty the table by TRUNCATE, not by DELETE",
    },
    "--once": {
        "action": "store_true",
        "help": "stop when the inbox has been worked off",
    },
    "--login": {
        "type": Path,
        "help": "JSON file of connection properties, such as the user",
    },
    "--queries": {
        "type": Path,
        "help": "JSON file that maps extracts to their source queries",
    },
    "--output": {
        "help": "new folder to write the result to (default: print it as CSV)"
    },
    "--format": {"choices": ("parquet", "csv", "json"), "default": "parquet"},
}


def _load_attribution(spark: SparkSession, args: Namespace) -> None:
    """Compute attribution for a date range and append it to the attribution table."""
    paths = args.site_file, args.pages, args.folder
    load_attribution(
        spark, *paths, args.start, args.end, as_of=args.as_of, **_model_options(args)
    )


def _backfill_attribution(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in batches. Rerun to resume after an interruption."""
    paths = args.site_file, args.pages, args.folder
    loaded_days = backfill_attribution(
        spark, *paths, args.start, args.end, **_model_options(args)
    )
    print(f"days loaded: {len(loaded_days)}")


def _repair_attribution(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the stored site-days that differ from the saved pages, and report them."""
    paths = args.site_file, args.pages, args.folder
    return repair_attribution(
        spark, *paths, args.start, args.end, **_model_options(args)
    )


def _deliver_attribution(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append a stored date range to a database table, and report that table's daily totals."""
    attribution_df = get_attribution_table(spark, args.folder).read()
    filtered_df = attribution_df.filter(F.col("ga_date").between(args.start, args.end))
    deliver_attribution(filtered_df, _build_database(args), args.table)
    return delivered_totals(spark, _build_database(args), args.table)


def _stage_extracts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the custody extracts from the source database, and report their data profile."""
    overrides = _read_json_file(args.queries)
    extracts = [
        replace(e, query=overrides.get(e.name, e.query)) for e in CUSTODY_EXTRACTS
    ]
    return load_profile(
        stage_extracts(spark, _build_database(args), args.folder, args.as_of, extracts)
    )


def _compare_stays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store and report the differences between two full stay extracts."""
    old_df, new_df = (
        read_input(spark, path, "stays") for path in (args.data, args.newer_data)
    )
    return compare_extracts(old_df, new_df, args.folder)


def _refresh_holds(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the hold-day table."""
    stays, segments = _read_inputs(spark, args, "stays", "custody_segments")
    refresh_hold_days(stays, segments, args.folder, args.as_of, args.strict)


def _update_holds(spark: SparkSession, args: Namespace) -> None:
    """Recompute the hold days of corrected bookings."""
    inputs = _read_inputs(spark, args, "stays", "stay_changes", "custody_segments")
    update_hold_days(*inputs, args.folder, args.as_of, args.strict)


def _advance_holds(spark: SparkSession, args: Namespace) -> None:
    """Advance the hold-day table to a new as-of time, recomputing only open bookings."""
    stays, segments = _read_inputs(spark, args, "stays", "custody_segments")
    advance_hold_days(
        stays, segments, args.folder, args.as_of or datetime.now(), args.strict
    )


def _count_holds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count inmates and inmate-days held for the given courts and dates, from the extracts."""
    stays, segments = _read_inputs(spark, args, "stays", "custody_segments")
    return count_holds(
        stays, segments, args.courts, args.start, args.end, args.as_of, args.strict
    )


def _report_holds(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report hold counts for the given courts and dates, from the corrected hold-day table."""
    hold_days = read_hold_days(spark, args.folder)
    return count_stored_holds(hold_days, args.courts, args.start, args.end)


def _export_holds(spark: SparkSession, args: Namespace) -> None:
    """Export the current hold-day table as plain Parquet, overwriting the hold_days directory."""
    export_folder(read_hold_days(spark, args.folder), args.destination, "hold_days")


def _deliver_holds(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with the current rows of the hold-day table."""
    hold_days = read_hold_days(spark, args.folder)
    refresh_table(hold_days, _build_database(args), args.table, args.truncate)


def _publish_custody(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the hold-day and roster reporting exports, and report control totals by court."""
    inputs = _read_inputs(
        spark, args, "stays", "stay_changes", "custody_segments", "roster"
    )
    publish_custody_tables(
        *inputs, args.destination, args.courts, args.as_of, args.strict
    )
    return compute_control_totals(spark, args.destination)


def _report_roster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report inmates at the given facilities who are held only for the given courts."""
    roster = read_input(spark, args.data, "roster")
    return refresh_roster(roster, args.courts, args.locations, args.folder, args.as_of)


def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Update attribution from a stream of report pages."""
    start_query = partial(pages.start_page_attribution, site_file=args.site_file)
    _run_stream(spark, args, "report_pages", start_query)


def _stream_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update daily revenue per medium from a stream of conversion paths."""
    _run_stream(spark, args, "conversion_paths", revenue.start_medium_revenue)


def _stream_leaves(spark: SparkSession, args: Namespace) -> None:
    """Update temporary leaves from a stream of custody segments."""
    _run_stream(spark, args, "custody_segments", leaves.start_leaves)


def _stream_movements(spark: SparkSession, args: Namespace) -> None:
    """Update arrival and release counts per shift from a stream of custody segments."""
    _run_stream(spark, args, "custody_segments", movements.start_shift_counts)


def _stream_cases(spark: SparkSession, args: Namespace) -> None:
    """Update open case counts per court from a stream of stay corrections."""
    start_query = partial(
        cases.start_open_case_counts, stays=read_input(spark, args.data, "stays")
    )
    _run_stream(spark, args, "stay_changes", start_query)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List a stored table's unused directories, which can be deleted while no job is running."""
    for folder in unused_folders(spark, args.stored_table):
        print(f"{args.stored_table}/{folder}")


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query with its default parameters."""
    return QUERIES[args.name](spark, args.data)


_LOAD = "site_file pages folder --weights --string-paths"
_RESULT = "--output --format"

_COMMANDS = {
    "load-attribution": (_load_attribution, f"{_LOAD} --start --end --as-of"),
    "backfill-attribution": (_backfill_attribution, f"{_LOAD} start end"),
    "repair-attribution": (_repair_attribution, f"{_LOAD} start end {_RESULT}"),
    "deliver-attribution": (
        _deliver_attribution,
        f"folder start end url table --login {_RESULT}",
    ),
    "stage-extracts": (
        _stage_extracts,
        f"url folder --login --queries --as-of {_RESULT}",
    ),
    "compare-stays": (_compare_stays, f"data newer_data folder {_RESULT}"),
    "refresh-holds": (_refresh_holds, "data folder --as-of --strict"),
    "update-holds": (_update_holds, "data folder --as-of --strict"),
    "advance-holds": (_advance_holds, "data folder --as-of --strict"),
    "count-holds": (_count_holds, f"data courts start end --as-of --strict {_RESULT}"),
    "report-holds": (_report_holds, f"folder courts start end {_RESULT}"),
    "export-holds": (_export_holds, "folder destination"),
    "deliver-holds": (_deliver_holds, "folder url table --login --truncate"),
    "publish-custody": (
        _publish_custody,
        f"data destination courts --as-of --strict {_RESULT}",
    ),
    "roster": (_report_roster, f"data folder courts locations --as-of {_RESULT}"),
    "stream-pages": (_stream_pages, "site_file inbox folder --once"),
    "stream-revenue": (_stream_revenue, "inbox folder --once"),
    "stream-leaves": (_stream_leaves, "inbox folder --once"),
    "stream-movements": (_stream_movements, "inbox folder --once"),
    "stream-cases": (_stream_cases, "data inbox folder --once"),
    "unused-folders": (_list_unused_folders, "stored_table"),
    "query": (_run_query, f"name data {_RESULT}"),
}


def _model_options(args: Namespace) -> dict:
    return {"weights": args.weights, "string_paths": args.string_paths}


def _build_database(args: Namespace) -> Database:
    return Database(args.url, _read_json_file(args.login))


def _read_json_file(path: Path | None) -> dict[str, str]:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}


def _read_inputs(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    return [read_input(spark, args.data, name) for name in names]


def _run_stream(
    spark: SparkSession, args: Namespace, name: str, start_query: Callable
) -> None:
    query = start_query(read_inbox(spark, args.inbox, name), folder=args.folder)
    try:
        if args.once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(
        prog="pathspan", description="Attribution and custody jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write or print its result, if any."""
    args = build_parser().parse_args(argv)
    result = args.run(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
