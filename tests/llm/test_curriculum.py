"""Tests for per-source mixing targets and schedule-based training order."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathspan.llm.curriculum import (
    mix_sources,
    schedule_quantile,
    plan_mix,
    assign_schedules_round_robin,
)
from pathspan.llm.queries import SOURCE_SCHEDULES
from tests.compare import assert_same_rows
from tests.llm.corpus import make_df, generate_text

SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources sort by code point as B, a, b, é, null. With 1,000 words, B is capped first, then é.
    source_sizes = {"B": 10, "a": 400, "b": 300, "é": 140, None: 150}
    rows = [
        (1, "w\tw " * 5, source)
        for source, size in source_sizes.items()
        for _ in range(size // 10)
    ]
    docs_df = make_df(spark, [*rows, (None, None, "a"), (3, " ", "b")], SCHEMA)
    plan_df = plan_mix(docs_df, assign_schedules_round_robin(docs_df, SOURCE_SCHEDULES))
    totals = plan_df.groupBy("source_size", "target").sum("taken").collect()
    expected = [(10, 30.0, 30), (140, 420.0, 420), (400, 220.0, 220), (300, 110.0, 110)]
    assert_same_rows(totals, [*expected, (150, 220.0, 220)])
    assert (
        plan_df.filter("size = 0").select("taken", "positions").collect()
        == [(0, [])] * 2
    )


def test_stream_follows_schedules_regardless_of_partitioning(spark, split_hot_keys):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randint(1, 40)), rng.choice("aaab"))
        for n in range(1500)
    ]
    docs_df = make_df(spark, rows, SCHEMA)
    schedules_df = assign_schedules_round_robin(docs_df, [(2, 0), (0, 2)])
    mixed_df = mix_sources(docs_df, schedules_df)
    stream_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns

    word_counts = np.array([len(row.text.split()) for row in stream_rows])
    progress = word_counts.cumsum() / word_counts.sum()
    cumulative_b_fraction = (
        word_counts * [row.source == "b" for row in stream_rows]
    ).cumsum() / word_counts.sum()
    assert np.abs(cumulative_b_fraction - progress**2 / 2).max() < 0.002
    assert abs(word_counts.sum() - sum(len(text.split()) for _, text, _ in rows)) <= 1

    plan_rows = plan_mix(
        make_df(spark, rows[::-1], SCHEMA, parts=5), schedules_df
    ).collect()
    scheduled_docs = sorted(
        (position, row.doc_id) for row in plan_rows for position in row.positions
    )
    assert Counter(doc_id for _, doc_id in scheduled_docs) == Counter(
        row.doc_id for row in stream_rows
    )
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in plan_rows
    )


@pytest.mark.parametrize(
    "schedule", [[1.0, 1.0], [7.0, 5.0, 3.0], [0.0, 0.0, 4.0, 0.0, 1.0]]
)
def test_schedule_quantile_inverts_cdf(spark, schedule):
    quantile_col = schedule_quantile(F.lit(schedule), F.col("id") / 20)
    quantiles = [row[0] for row in spark.range(21).select(quantile_col).collect()]
    grid = np.linspace(0, 1, 100_001)
    cumulative_weights = np.interp(
        grid, np.linspace(0, 1, len(schedule)), schedule
    ).cumsum()
    cdf_values = np.interp(quantiles, grid, cumulative_weights / cumulative_weights[-1])
    assert cdf_values == pytest.approx(np.arange(21) / 20, abs=1e-4)


def test_excludes_unscheduled_sources_and_counts_duplicate_rows(spark):
    docs_df = make_df(
        spark, [(1, "a b", "x"), (1, "a b", "x"), (2, "c " * 50, "y")], SCHEMA
    )
    schedules_df = make_df(
        spark, [("x", [1.0]), ("z", [9.0])], "source string, schedule array<double>"
    )
    assert [row.doc_id for row in mix_sources(docs_df, schedules_df).collect()] == [
        1
    ] * 6


def test_empty_input_returns_no_rows(spark):
    docs_df = make_df(spark, [], SCHEMA)
    assert (
        plan_mix(
            docs_df, assign_schedules_round_robin(docs_df, SOURCE_SCHEDULES)
        ).collect()
        == []
    )
