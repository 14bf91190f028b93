"""Test the physical plan properties that determine whether jobs scale."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.catalog import QUERIES
from pathspan.operators.groups import with_group_totals
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.rows import pairs_within
from pathspan.operators.skew import find_hot_keys, salted_join
from pathspan.plans.attribution.credit import position_credit
from pathspan.plans.attribution.load import select_latest_pages
from pathspan.plans.defaults import AS_OF
from pathspan.plans.holds.days import compute_hold_days
from pathspan.sources.inputs import read_input
from pathspan.sources.pages import parse_pages
from pathspan.sources.sites import get_listed_sites
from tests.rows import make_df, make_segment

ROW_COUNT = 60_000


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.struct("*"))
    )
    row_counts = [row[1] for row in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def hot_rows(spark, configure) -> DataFrame:
    """Return rows where half share one key, and disable auto-broadcast and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return spark.range(0, ROW_COUNT, 1, 8).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


@pytest.mark.parametrize(
    "name",
    [
        "site_day_coverage",
        "medium_credit_trend",
        "source_pair_lift",
        "hold_requests_batch",
        "daily_jail_population",
        "peak_occupancy",
        "current_roster",
        "roster_requests_batch",
        "transfer_pool_outlook",
        "transfer_gain_by_court",
    ],
)
def test_grids_and_running_totals_avoid_cross_joins_and_global_windows(
    spark, small_dir, name
):
    plan_text = plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)
    assert not re.search(r"(Sort|Window) .*\n.*Exchange SinglePartition", plan_text)


def test_position_credit_shuffles_once(spark, small_dir):
    plan_text = plan(position_credit(read_input(spark, small_dir, "conversion_paths")))
    assert plan_text.count("Exchange") == 1
    assert "partial_min_by" in plan_text and "conversion_value" not in plan_text


def test_hold_days_are_expanded_after_one_shuffle_of_each_input(
    spark, small_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = [
        read_input(spark, small_dir, name) for name in ("stays", "custody_segments")
    ]
    plan_text = plan(compute_hold_days(*inputs, AS_OF))
    assert plan_text.count("Exchange") == 2
    assert plan_text.rindex("_offset") < plan_text.index("Exchange")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("release_gaps", 1), ("event_path_attribution", 1), ("segment_audit", 2)],
)
def test_each_input_is_shuffled_once_without_hot_keys(spark, small_dir, name, shuffles):
    assert (
        plan(QUERIES[name](spark, small_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


def test_holds_report_prunes_name_columns_and_pushes_down_date_filters(
    spark, small_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    plan_text = plan(QUERIES["court_hold_counts"](spark, small_dir))
    assert "last_nm" not in plan_text
    assert (
        "LessThanOrEqual(in_date" in plan_text
        and "GreaterThanOrEqual(out_date" in plan_text
    )
    assert plan_text.rindex("lead(credit_arrive_dt") < plan_text.rindex("LeftSemi")


def test_latest_pages_are_selected_before_json_parsing(spark, small_dir):
    pages, site_list = (
        read_input(spark, small_dir, name) for name in ("report_pages", "site_list")
    )
    plan_text = plan(
        parse_pages(select_latest_pages(pages, get_listed_sites(site_list)))
    )
    assert plan_text.rindex("from_json") < plan_text.index("Join")


@pytest.mark.parametrize(
    "name", ["top_conversion_paths", "top_inmates_by_court", "booking_audit_sample"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, name):
    plan_text = plan(QUERIES[name](spark, small_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


def test_windows_and_joins_distribute_hot_key_across_partitions(hot_rows):
    hot_keys = find_hot_keys(hot_rows, ["key"])
    counts = hot_rows.groupBy("key").count()
    assert get_max_partition_fraction(hot_rows.join(counts, "key")) > 0.5
    assert get_max_partition_fraction(salted_join(hot_rows, counts, hot_keys)) < 0.25
    assert (
        get_max_partition_fraction(
            with_preceding_aggregates(hot_rows, hot_keys, ["id"], total=(F.sum, "id"))
        )
        < 0.25
    )


def test_pairs_from_large_array_are_distributed_across_partitions(spark):
    pairs = pairs_within(
        spark.range(1).selectExpr("sequence(1, 1500) AS items"), "items"
    )
    assert pairs.count() == pairs.distinct().count() == 1500 * 1499 / 2
    assert get_max_partition_fraction(pairs) < 0.25


def test_high_fanout_booking_is_distributed_across_partitions(spark):
    start = datetime(2000, 1, 1)
    stay = {
        "booking_number": 1,
        "in_date": start,
        "offense_date": start,
        "disposition": "",
    }
    arrivals = [start + timedelta(days=2 * n) for n in range(20)]
    segments = make_df(
        spark, "custody_segments", [make_segment(1, day, day) for day in arrivals]
    )
    hold_days = compute_hold_days(make_df(spark, "stays", [stay]), segments, AS_OF)
    assert get_max_partition_fraction(hold_days.select("booking_day")) < 0.25


def test_aqe_skew_join_applies_to_group_totals(hot_rows, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    totals_df = with_group_totals(hot_rows, ["key"], size=F.count("*"))
    assert len(totals_df.collect()) == ROW_COUNT
    assert "skew=true" in plan(totals_df)
