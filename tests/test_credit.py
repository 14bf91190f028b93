"""Test position-based attribution against manually calculated credit shares."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from pathspan.functions.credit import Weights
from pathspan.plans.attribution.credit import allocate_revenue, position_credit
from tests.rows import DAY, make_df, path

EXPECTED_SHARES = {
    "A": {"A": "1.00000"},
    "AB": {"A": "0.42857", "B": "0.57143"},
    "AA": {"A": "1.00000"},
    "ABC": {"A": "0.30000", "B": "0.30000", "C": "0.40000"},
    "ABA": {"A": "0.70000", "B": "0.30000"},
    "ABCE": {"A": "0.30000", "B": "0.15000", "C": "0.15000", "E": "0.40000"},
    "DADB": {"A": "0.42857", "B": "0.57143"},
    "DDD": {"(direct)": "1.00000"},
    "ABCEFGHIJ": {"A": "0.30000", "J": "0.40000"} | dict.fromkeys("BCEFGHI", "0.04286"),
    # With 32 middle touches, shares hit exact rounding ties. Only the last-touch channel rounds up.
    "AB"
    + "C" * 31
    + "E": {"A": "0.30000", "B": "0.00937", "C": "0.29062", "E": "0.40000"},
    "AE" + "C" * 31 + "E": {"A": "0.30000", "C": "0.29062", "E": "0.40938"},
}


def compute_credit_shares(spark, paths, **options) -> dict[str, dict[str, str]]:
    shares = defaultdict(dict)
    for row in position_credit(
        make_df(spark, "conversion_paths", paths), **options
    ).collect():
        shares[row.transaction_id][row.source] = str(row.revenue_proportion)
    return shares


def test_assigns_shares_by_touch_position(spark):
    paths = [
        path(channel_codes, n, transaction_id=channel_codes)
        for n, channel_codes in enumerate(EXPECTED_SHARES)
    ]
    assert compute_credit_shares(spark, paths) == EXPECTED_SHARES


def test_applies_custom_weights(spark):
    assert compute_credit_shares(
        spark, [path("AB", 1), path("ABC", 2)], weights=Weights(10, 30, 60)
    ) == {
        "T1": {"A": "0.14286", "B": "0.85714"},
        "T2": {"A": "0.10000", "B": "0.30000", "C": "0.60000"},
    }


@pytest.mark.parametrize(
    "parts", [(30, 30, 30), (0, 100, 0), (-10, 70, 40), (29.5, 30.5, 40)]
)
def test_rejects_invalid_weights(parts):
    with pytest.raises(ValueError):
        Weights(*parts)


def test_deduplication_keeps_first_path_per_transaction_and_day(spark):
    paths = [
        path("B", 2, transaction_id="T"),
        path("A", 1, transaction_id="T"),
        path("C", 3, transaction_id="T", ga_date=DAY + timedelta(days=1)),
        path("", 4, transaction_id="touchless first"),
        path("A", 5, transaction_id="touchless first"),
        path("A", 6, transaction_id="(not set)"),
        path("A", 7, transaction_id=None),
    ]
    assert compute_credit_shares(spark, paths) == {
        "T": {"A": "1.00000", "C": "1.00000"}
    }


def test_truncates_node_lists_to_shortest_length(spark):
    paths = [
        path("ABC", 1, medium_path=["A", None]),
        path("ABC", 2, campaign_path=None),
    ]
    assert compute_credit_shares(spark, paths) == {"T1": EXPECTED_SHARES["AB"]}


@pytest.mark.parametrize(
    ("string_paths", "channel"),
    [
        (False, ("x.example/blog", "referral", "A")),
        (True, ("x.example", "blog", "referral")),
    ],
)
def test_slash_is_a_delimiter_only_in_string_paths(spark, string_paths, channel):
    row = path("A", source_path=["x.example/blog"], medium_path=["referral"])
    credit_df = position_credit(
        make_df(spark, "conversion_paths", [row]), string_paths=string_paths
    )
    assert credit_df.select("source", "medium", "campaign").collect() == [channel]


def test_allocation_preserves_totals_including_large_orders_on_long_paths(spark):
    max_value = Decimal("9999999999.99")
    paths = [
        path("ABCE", 1, conversion_value=Decimal("-0.10")),
        path("ABC" * 70_000, 2, conversion_value=max_value),
    ]
    allocations = allocate_revenue(make_df(spark, "conversion_paths", paths)).collect()
    small_order_amounts = {
        row.source: str(row.amount) for row in allocations if row.row_ord == 1
    }
    assert small_order_amounts == {
        "A": "-0.03",
        "B": "-0.02",
        "C": "-0.01",
        "E": "-0.04",
    }
    assert sum(row.amount for row in allocations if row.row_ord == 2) == max_value
