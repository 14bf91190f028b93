"""Test custody queries with no SQL equivalent against exact counts, synthetic data or holdouts."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathspan.plans.custody import forecasts, long_stays, queries
from pathspan.plans.custody.bookings import aggregate_court_bookings
from pathspan.plans.custody.summaries import sample_bookings_for_audit
from pathspan.plans.defaults import AS_OF
from pathspan.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.rows import make_df, make_segment


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_normalized_court_code(stay) -> str:
    return (stay.court_code or "").rstrip(" ").upper()


def test_sketches_approximate_distinct_counts_for_every_subtotal(spark, data_dir):
    stays_df = read_input(spark, data_dir, "stays")
    groups = defaultdict(list)
    for stay in stays_df.dropna(subset=["inmate_number", "in_date"]).collect():
        for court in (get_normalized_court_code(stay), None):
            for month in (stay.in_date.date().replace(day=1), None):
                groups[court, month].append(stay.inmate_number)
    estimates = queries.approx_inmates_by_court(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in estimates} == {
        key: len(v) for key, v in groups.items()
    }
    for row in estimates:
        assert row.approx_inmates == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_audit_sample_is_uniform_and_deterministic_per_seed(spark, data_dir):
    stays_df = read_input(spark, data_dir, "stays")
    bookings_by_court = defaultdict(set)
    for stay in stays_df.dropna(subset="booking_number").collect():
        bookings_by_court[get_normalized_court_code(stay)].add(stay.booking_number)
    sample = queries.booking_audit_sample(spark, data_dir).collect()
    percentile_ranks = []
    for court, bookings in bookings_by_court.items():
        court_sample, size = [row for row in sample if row.court == court], min(
            25, len(bookings)
        )
        assert sorted(row.draw_no for row in court_sample) == list(range(1, size + 1))
        assert len({row.booking_number for row in court_sample} & bookings) == size
        assert {row[3:] for row in court_sample} == {
            (len(bookings), len(bookings) / size)
        }
        ranked = sorted(bookings)
        percentile_ranks += [
            (ranked.index(row.booking_number) + 0.5) / len(ranked)
            for row in court_sample
        ]
    assert np.mean(percentile_ranks) == pytest.approx(0.5, abs=0.05)

    assert_same_rows(
        sample_bookings_for_audit(stays_df.union(stays_df).repartition(5)).collect(),
        sample,
    )
    assert set(sample_bookings_for_audit(stays_df, seed=1).collect()) != set(sample)


def test_long_stay_model_meets_auc_threshold_and_is_deterministic(spark, medium_dir):
    predictions = queries.long_stay_model(spark, medium_dir).collect()
    assert all(0 <= row.probability <= 1 for row in predictions)
    long_scores, short_scores = (
        [row.probability for row in predictions if row.long_stay is label]
        for label in (True, False)
    )
    auc = (np.sign(np.subtract.outer(long_scores, short_scores)).mean() + 1) / 2
    assert auc >= 0.68
    assert sorted(queries.long_stay_model(spark, medium_dir).collect()) == sorted(
        predictions
    )


def test_long_stay_model_learns_known_rates_from_dirty_data(spark, folder):
    def make_booking(number, start, hours, court=None):
        end = None if hours is None else start + timedelta(hours=hours)
        return {
            "booking_number": number,
            "in_date": start,
            "out_date": end,
            "court_code": court,
        }

    rng = random.Random(0)
    rates = {"SUP1": 0.8, "MUN01": 0.1}
    train_start = datetime(2024, 1, 1)
    test_start = datetime(2024, 10, 1)
    courts = rng.choices(list(rates), k=2000)
    rows = [
        make_booking(
            -number, train_start, 500 if rng.random() < rates[court] else 5, court
        )
        for number, court in enumerate(courts)
    ]
    rows += [
        make_booking(1, test_start, 14 * 24, "sup1 "),
        make_booking(2, test_start, 14 * 24 + 1, "MUN01"),
    ] * 2
    rows += [
        make_booking(3, test_start, None),
        make_booking(4, test_start, -1),
        make_booking(5, None, None),
    ]
    stays_df = make_df(spark, "stays", [*rows, make_booking(None, test_start, 5)])
    long_stays.train_long_stay_model(
        stays_df, AS_OF, test_start.date(), f"{folder}/model"
    )
    date_range = test_start.date(), test_start.date()
    predictions = sorted(
        long_stays.predict_long_stays(
            stays_df, AS_OF, *date_range, f"{folder}/model"
        ).collect()
    )
    assert [row[:2] for row in predictions] == [(1, False), (2, True), (3, True)]
    assert [row.probability for row in predictions[:2]] == pytest.approx(
        [0.8, 0.1], abs=0.04
    )


def test_forecast_captures_weekly_seasonality_and_is_zero_for_inactive_court(spark):
    saturdays = [datetime(2023, 1, 7, 9) + timedelta(weeks=week) for week in range(112)]
    rows = [
        {"court_code": "A", "in_date": day, "out_date": day + timedelta(days=1)}
        for day in saturdays * 10
    ]
    rows += [{"in_date": datetime(2001, 1, 1), "out_date": datetime(2001, 1, 2)}]
    rows += [
        {"court_code": "NEW", "in_date": datetime(2025, 2, 2)},
        {"court_code": "NO START"},
    ]
    stays_df = make_df(
        spark, "stays", [row | {"booking_number": n} for n, row in enumerate(rows)]
    )
    predictions = forecasts.forecast_population(
        stays_df, AS_OF, date(2025, 1, 31)
    ).collect()
    assert {(row.court, row.actual) for row in predictions} == {
        ("A", 10),
        ("A", 0),
        ("", 0),
    }
    assert all(abs(row.forecast - row.actual) < 0.1 for row in predictions)


def test_forecast_is_accurate_and_does_not_leak_future_data(spark, medium_dir):
    stays_df = read_input(spark, medium_dir, "stays")
    predictions = queries.population_forecast(spark, medium_dir).collect()
    spans = (
        aggregate_court_bookings(stays_df, AS_OF)
        .select("court", "first_day", "last_day")
        .collect()
    )
    for row in predictions:
        in_custody = [
            c == row.court and first <= row.census_date <= last
            for c, first, last in spans
        ]
        assert row.actual == sum(in_custody) and row.forecast >= 0
    assert len(predictions) == 28 * len({court for court, *_ in spans})
    mean = np.mean([row.actual for row in predictions])
    assert (
        np.mean([abs(row.forecast - row.actual) for row in predictions])
        <= 0.05 * mean + mean**0.5
    )

    future_stays_df = stays_df.withColumns(
        {
            "booking_number": -F.col("booking_number"),
            "in_date": F.expr("TIMESTAMP_NTZ '2025-02-01 00:00:00'"),
        }
    )
    rerun_df = forecasts.forecast_population(
        stays_df.union(future_stays_df), AS_OF, date(2025, 1, 31)
    )
    assert_same_rows(
        rerun_df.drop("actual").collect(),
        [(*row[:2], row.forecast) for row in predictions],
    )


def run_population_projection(spark, admissions_per_day, nights=lambda day: 10) -> list:
    """Project jail population and bed need from three years of synthetic history."""
    arrivals = [
        datetime(2022, 3, 1, 9) + timedelta(days=offset)
        for offset in range(3 * 365 + 1)
    ]
    starts = [
        arrival for arrival in arrivals for _ in range(admissions_per_day(arrival))
    ]
    ends = [start + timedelta(days=nights(start), hours=6) for start in starts]
    spans = [
        (n, starts[n], end if end <= AS_OF else None) for n, end in enumerate(ends)
    ]
    stays = [
        dict(zip(("booking_number", "in_date", "out_date"), span)) for span in spans
    ]
    segments_df = make_df(
        spark, "custody_segments", [make_segment(*span, "Bail") for span in spans]
    )
    projection_df = forecasts.project_bed_need(
        make_df(spark, "stays", stays), segments_df, AS_OF
    )
    return sorted(projection_df.collect())


def test_steady_state_bed_need_equals_daily_peak(spark):
    projection = run_population_projection(spark, lambda day: 2)
    assert [row.years_ahead for row in projection] == list(range(1, 11))
    for row in projection:
        assert (row.average_population, row.mean_stay_days) == pytest.approx((20, 10))
        assert (row.beds_low, row.beds, row.beds_high) == (22, 22, 22)


def test_rising_admissions_produce_damped_population_growth(spark):
    projection = run_population_projection(
        spark, lambda day: 11 if day >= datetime(2024, 3, 1) else 10
    )
    assert projection[0].admissions == pytest.approx(11 * 365.25 * 1.1)
    growth = np.diff(np.log([row.average_population for row in projection]))
    assert (growth > 0).all() and (np.diff(growth) < 0).all()


@pytest.mark.parametrize("usual", [20, 80])
def test_longer_stays_increase_bed_need_regardless_of_baseline_length(spark, usual):
    projection = run_population_projection(
        spark, lambda day: 1, lambda day: usual * (1.5 if day.year >= 2024 else 1)
    )
    assert 1.5 * usual < projection[0].beds < projection[-1].beds
    assert projection[0].mean_stay_days < projection[-1].mean_stay_days


def test_forecast_uses_history_older_than_one_year(spark):
    def get_mean_forecast(*ends) -> float:
        spans = [(n, datetime(2023, 1, 1), end) for n, end in enumerate(ends)]
        rows = [
            dict(zip(("booking_number", "in_date", "out_date"), span)) for span in spans
        ]
        forecast_df = forecasts.forecast_population(
            make_df(spark, "stays", rows), AS_OF, date(2025, 1, 31)
        )
        return forecast_df.agg(F.avg("forecast")).first()[0]

    assert get_mean_forecast(None, None) == pytest.approx(2)
    assert 1.5 < get_mean_forecast(None, None, *[datetime(2024, 1, 1)] * 5) < 1.99


def test_bed_need_interval_widens_with_horizon(spark, medium_dir):
    projection = sorted(queries.bed_need_projection(spark, medium_dir).collect())
    assert all(0 < row.beds_low < row.beds < row.beds_high for row in projection)
    assert all(row.beds > row.average_population for row in projection)
    assert (np.diff([row.beds_high / row.beds_low for row in projection]) > 0).all()
