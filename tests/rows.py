"""Helpers for building small test inputs. All names, notes and pages are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pathspan.functions.paths import DIRECT_CHANNEL, NODE_LISTS
from pathspan.schemas import INPUT_SCHEMAS

DAY = date(2025, 2, 20)
FETCHED_AT = datetime(2025, 2, 21, 3)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the input schema of ``table_name``. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_january_timestamp(day: int | None, hour: int = 0) -> datetime | None:
    return None if day is None else datetime(2016, 1, day, hour)


def path(channel_codes: str, row_ord: int = 1, **overrides) -> dict:
    """Build a conversion path row with one touch per character. ``D`` is the direct channel."""
    touches = [DIRECT_CHANNEL if code == "D" else (code,) * 3 for code in channel_codes]
    node_lists = {
        column: [touch[index] for touch in touches]
        for index, column in enumerate(NODE_LISTS)
    }
    keys = {"row_ord": row_ord, "website": "a.example", "ga_date": DAY}
    return keys | {"transaction_id": f"T{row_ord}"} | node_lists | overrides


def make_page_body(
    paths: Iterable[dict], next_index: int | None = None, total: int | None = None
) -> str:
    """Serialize ``paths`` as the JSON body of a report page."""
    rows = [
        [
            {"conversionPathValue": [{"nodeValue": n} for n in row[c] or []]}
            for c in NODE_LISTS
        ]
        + [{"primitiveValue": row["transaction_id"]}]
        + [{"primitiveValue": str(row.get("conversion_value"))}]
        for row in paths
    ]
    payload = {"totalResults": len(rows) if total is None else total}
    if rows:
        payload["rows"] = rows
    if next_index is not None:
        payload["nextLink"] = (
            f"https://reports.example/?f=(not set)&start-index={next_index}&n=2"
        )
    return json.dumps(payload, indent=1)


def make_page(page_id: int, body_text: str | None, **overrides) -> dict:
    keys = {
        "page_id": page_id,
        "view_id": "1",
        "ga_date": DAY,
        "fetched_at": FETCHED_AT,
    }
    return keys | {"body": body_text} | overrides


def make_segment(
    booking_number: int | None,
    arrival,
    release,
    release_type: str | None = "Temporary Release",
) -> dict:
    return dict(
        zip(
            INPUT_SCHEMAS["custody_segments"].names,
            (booking_number, arrival, release, release_type),
        )
    )
