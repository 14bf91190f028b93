"""Test the generic operators against brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pathspan.operators import graph, groups, intervals, ordered, rows, skew
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark, split_hot_keys):
    """Return a DataFrame with two hot keys (one null) and many rare keys. ``at`` is unique."""
    rng = random.Random(0)
    data = [
        (
            rng.choice((0, None, rng.randrange(1, 80))),
            at,
            rng.choice((None, rng.randrange(9))),
        )
        for at in rng.sample(range(1000), 300)
    ]
    return spark.createDataFrame(data, "key int, at int, value int")


@pytest.fixture
def ranges(spark):
    rng = random.Random(0)
    start_dates = [
        date(2023, 11, 1) + timedelta(days=rng.randrange(500)) for _ in range(40)
    ]
    data = [
        (rng.choice("ab"), day, day + timedelta(rng.choice((0, 9, 70))), 2)
        for day in start_dates
    ]
    return spark.createDataFrame(
        data, "key string, first_day date, last_day date, weight int"
    )


def test_hot_key_threshold_scales_with_rows_per_task(skewed, configure):
    hot_keys = skew.find_hot_keys(skewed, ["key"])
    assert {row.key for row in skewed.filter(hot_keys.matches()).collect()} == {0, None}
    assert not skew.find_hot_keys(
        skewed.sparkSession.range(5000).selectExpr("id % 100 k"), ["k"]
    )
    configure(skew.TASK_COUNT_SETTING, 800)
    uniform_df = skewed.sparkSession.range(12_000).selectExpr("id % 1200 k")
    assert len(skew.find_hot_keys(uniform_df, ["k"]).slices) == 1200


def test_lookup_with_few_wide_rows_is_not_broadcast(
    spark, skewed, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    for width in (10, 2000):
        lookup = spark.range(1).selectExpr("int(id) key", f"repeat('x', {width}) note")
        joined = skew.lookup_join(skewed, lookup, ["key"])
        assert ("Broadcast" in joined._jdf.queryExecution().toString()) == (width == 10)
        assert joined.count() == skewed.filter("key = 0").count()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.createDataFrame(
        [(0, "x"), (0, "y"), (None, "z"), (5, "w")], "key int, t string"
    )
    salted = skew.salted_join(skewed, lookup, skew.find_hot_keys(skewed, ["key"]), how)
    assert_same_rows(salted.collect(), skewed.join(lookup, "key", how).collect())


def test_skew_aware_windows_match_native_windows(skewed):
    hot_keys = skew.find_hot_keys(skewed, ["key"])
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "total": (F.sum, "value"),
        "low": (F.min, "value"),
        "high": (F.max, "value"),
    }
    expected = skewed.select(
        "*", *[fn(column).over(preceding_window) for fn, column in aggregates.values()]
    )
    actual = ordered.with_preceding_aggregates(skewed, hot_keys, ["at"], **aggregates)
    assert_same_rows(actual.collect(), expected.collect())

    expected = skewed.select(
        "*", F.lag("value").over(window), F.lead("value").over(window)
    )
    actual = ordered.with_lag_lead(
        skewed, hot_keys, ["at"], {"a": "value"}, {"b": "value"}
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_islands_group_periods_that_overlap_or_share_an_endpoint(spark, split_hot_keys):
    islands = [
        [(1, 9), (2, 3), (5, 6), (9, 9), (9, 12)],
        [(13, 13)] * 3,
        [(14, 20), (14, 15)],
    ]
    expected = [
        (0, *period, n) for n, island in enumerate(islands, 1) for period in island
    ]
    periods = spark.createDataFrame(
        [row[:3] for row in expected], "key int, a int, b int"
    )
    actual = ordered.with_islands(
        periods, skew.find_hot_keys(periods, ["key"]), "a", "b", "n"
    )
    assert_same_rows(actual.collect(), expected)


def test_filter_groups_includes_or_excludes_groups_with_a_matching_row(skewed):
    data = skewed.collect()
    is_three = F.col("value") == 3
    matching_keys = {row.key for row in data if row.value == 3} - {None}
    matched_rows = groups.filter_groups(skewed, "key", is_three).collect()
    unmatched_rows = groups.filter_groups(
        skewed, "key", F.lit(True), unless=is_three
    ).collect()
    assert_same_rows(matched_rows, [row for row in data if row.key in matching_keys])
    assert_same_rows(
        matched_rows + unmatched_rows, [row for row in data if row.key is not None]
    )


@pytest.mark.parametrize("delimiter", [",", ".", "\\", "|", "\U0001f600"])
def test_split_to_rows_accepts_any_single_character_delimiter(spark, delimiter):
    tokens = {
        "A,,B,": ["A", "", "B", ""],
        " A , B  ": [" A ", " B"],
        "": [""],
        None: [None],
    }
    data = [(text, text and text.replace(",", delimiter)) for text in tokens]
    df = spark.createDataFrame(data, "name string, text string")
    actual = rows.split_to_rows(df, "text", delimiter).drop("text").collect()
    expected = [
        (name, *token) for name in tokens for token in enumerate(tokens[name], 1)
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("place", [None, lambda df: df.repartition(3)])
def test_repeat_rows_emits_requested_number_of_copies(spark, place):
    counts = (0, 1, 999, 1000, 1001, 2500)
    df = spark.createDataFrame(
        [(count, count) for count in counts], "id int, copies int"
    )
    actual = rows.repeat_rows(df, "copies", place).groupBy("id").count()
    assert dict(actual.collect()) == {count: count for count in counts if count}


def test_date_spine_includes_both_bounds(spark):
    bounds = date(2024, 2, 28), date(2024, 3, 1)
    assert [row.day.day for row in intervals.date_spine(spark, *bounds).collect()] == [
        28,
        29,
        1,
    ]
    assert intervals.date_spine(spark, *reversed(bounds)).isEmpty()


def test_daily_totals_and_month_masks_match_expanded_ranges(ranges):
    expected = Counter()
    for key, first_day, last_day, weight in ranges.collect():
        for offset in range((last_day - first_day).days + 1):
            expected[key, first_day + timedelta(offset)] += weight
    totals = intervals.daily_totals(ranges, ["key"], ["weight"], "day").collect()
    assert_same_rows(
        totals, [(*key_day, weight) for key_day, weight in expected.items()]
    )

    decoded_days = {
        (row.key, row.month_start + timedelta(bit))
        for row in intervals.month_masks(ranges).collect()
        for bit in range(64)
        if row.day_mask >> bit & 1
    }
    assert decoded_days == set(expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(150), 150)
    cycle = [500, 503, 501, 502]
    edges = list(zip(chain, chain[1:])) + list(zip(cycle, cycle[1:] + cycle[:1]))
    edges += [(400, leaf) for leaf in range(300, 400)] + [(900, 900)]
    roots = graph.connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    components = (range(150), range(300, 401), range(500, 504))
    expected = [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    assert_same_rows(roots.collect(), expected)
