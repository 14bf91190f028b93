"""Test that each query with a SQL equivalent returns the same columns and rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pathspan.catalog import QUERIES
from pathspan.operators.skew import HOT_KEY_ROWS_SETTING
from pathspan.plain_sql import load_query_sql
from tests.compare import assert_matches_sql

MAIN_JOBS = (
    "attribution_load",
    "position_credit",
    "hold_days_refresh",
    "current_roster",
)

CASES = [("sample", name) for name in MAIN_JOBS]
CASES += [("messy", name) for name, query in QUERIES.items() if load_query_sql(query)]


def compare(name: str, spark: SparkSession, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_query_sql(QUERIES[name]), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, medium_dir, messy_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since each is dominated by single-threaded planning.

    The messy dataset uses a low hot-key threshold, so a few rows trigger skew handling.
    """
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_ROWS_SETTING, "5")
    inputs = {"sample": (spark, medium_dir), "messy": (skew_session, messy_dir)}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (dataset, name): pool.submit(compare, name, *inputs[dataset])
            for dataset, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
