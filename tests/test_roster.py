"""Roster report tests with hand-calculated expected results."""

from collections import Counter
from datetime import datetime

from pathspan.plans.roster.current import current_roster
from tests.rows import make_df

AS_OF = datetime(2016, 3, 1, 12)
PAST = datetime(2016, 3, 1)

SERVING = {
    "court": "C1",
    "disposition": "Sentenced",
    "scheduled_cmp_dt": datetime(2016, 9, 1),
    "category1": "MAIN",
}

# One case per inmate: (overrides of SERVING for each input row, expected output row count).
CASES = [
    ([{}], 1),
    ([{"court": "c1  ", "disposition": "SENTENCED ", "category1": "Main "}], 1),
    ([{"scheduled_cmp_dt": AS_OF}], 1),
    ([{"scheduled_cmp_dt": PAST}], 0),
    ([{"category1": "ANNEX", "location": "MAIN"}], 0),
    ([{}, {"court": "C9"}], 0),
    ([{}, {"court": "C9", "category1": "ANNEX"}], 0),
    ([{}, {"court": "C9", "disposition": ""}], 0),
    ([{}, {"court": "C9", "disposition": None}], 0),
    ([{}, {"court": ""}], 0),
    ([{}, {"court": "C9", "scheduled_cmp_dt": PAST}], 2),
    ([{}, {"court": "C9", "scheduled_cmp_dt": None}], 2),
    ([{}, {"court": "C2", "disposition": ""}], 2),
    ([{}, {"court": None}], 2),
    ([{"inmate_number": None}], 0),
]


def test_includes_only_eligible_inmates(spark):
    rows = [
        SERVING | {"inmate_number": inmate_number} | overrides
        for inmate_number, (row_overrides, _) in enumerate(CASES)
        for overrides in row_overrides
    ]
    report_df = current_roster(make_df(spark, "roster", rows), "C1,C2", "MAIN", AS_OF)
    actual_counts = Counter(row.inmate_number for row in report_df.collect())
    assert actual_counts == {
        inmate_number: count for inmate_number, (_, count) in enumerate(CASES) if count
    }


def test_sorts_by_name_with_dense_ranks(spark):
    # All names are fictional.
    expected = [(None, "z", 9), ("ash", None, 8), ("ASH ", "b", 3), ("Ash", "B", 4)]
    expected += [("Zed", "a", 2)] + [("Émile", "a", 1)] * 3
    columns = ("last_nm", "first_nm", "inmate_number")
    rows = [SERVING | dict(zip(columns, person)) for person in reversed(expected)]
    report_rows = current_roster(
        make_df(spark, "roster", rows), "C1", "MAIN", AS_OF
    ).collect()
    assert [tuple(row[name] for name in columns) for row in report_rows] == expected
    assert [row.sort_rank for row in report_rows] == [1, 2, 3, 4, 5, 6, 6, 6]
