"""Source transition tests with hand-calculated expected counts."""

import re

from pathspan.plans.marketing import routes
from tests.compare import assert_same_rows
from tests.rows import make_df, path
from tests.test_plans import plan


def test_counts_paths_per_transition_without_grouping_by_transaction(
    spark, monkeypatch
):
    monkeypatch.setattr(routes, "checkpoint", lambda df: df)
    paths = [
        path("ABAB", 1),
        path("AAAB", 2),
        path("B", 3, transaction_id="T1"),
        path("", 4),
    ]
    transitions_df = routes.compute_source_transitions(
        make_df(spark, "conversion_paths", paths)
    )
    assert not re.search(
        r"HashAggregate\(keys=\[[^\]]*transaction_id", plan(transitions_df)
    )
    expected = [
        ("start", None, "A", 2, 2, 1.0),
        ("next", "A", "A", 2, 1, 0.4),
        ("next", "A", "B", 3, 2, 0.6),
        ("next", "B", "A", 1, 1, 1 / 3),
        ("conversion", "B", None, 2, 2, 2 / 3),
    ]
    assert_same_rows(transitions_df.collect(), expected)
