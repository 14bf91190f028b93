"""Test control totals and shuffle volume for the published custody tables."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from pathspan.plans.defaults import AS_OF
from pathspan.plans.holds.days import compute_hold_days
from pathspan.plans.holds.publish import compute_control_totals
from pathspan.schemas import HOLD_DAYS_SCHEMA
from tests.rows import make_df


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count rows written by shuffles that include ``column``. ``df`` must be collected first."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames()):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    return sum(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_control_totals_are_exact_without_shuffling_daily_rows(spark, folder):
    days = [date(1969, 1, 1) + timedelta(days=offset) for offset in range(1000)]
    stay = {"inmate_number": 1, "court_code": "sup1 "}
    rows = [stay | {"booking_day": day} for day in [*days, *days[:70], None, None]]
    rows += [
        stay | {"booking_day": days[0], "offense_notes": ""},
        {"booking_day": days[0]},
    ]
    spark.createDataFrame(rows, HOLD_DAYS_SCHEMA).write.parquet(f"{folder}/hold_days")
    roster = make_df(spark, "roster", [{"inmate_number": 1, "court": "SUP1"}] * 2)
    roster.write.parquet(f"{folder}/qualifying_roster")
    control_totals = compute_control_totals(spark, folder)
    assert sorted(control_totals.collect()) == [
        ("hold_days", "", 1, 1, 0),
        ("hold_days", "SUP1", 1073, 1002, 1),
        ("qualifying_roster", "SUP1", 2, 1, 1),
    ]
    assert 0 < count_shuffled_rows(control_totals, "offense_notes") < 200


def test_hot_booking_key_adds_no_shuffle_for_other_stays(
    spark, configure, split_hot_keys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    day = datetime(2024, 1, 1)
    stay = {"in_date": day, "out_date": day, "offense_date": day, "disposition": ""}
    stays = [
        stay | {"booking_number": max(n, 99), "offense_number": n} for n in range(500)
    ]
    inputs = make_df(spark, "stays", stays), make_df(spark, "custody_segments", [])
    hold_days = compute_hold_days(*inputs, AS_OF)
    assert sorted(row.offense_number for row in hold_days.collect()) == list(range(500))
    assert 500 < count_shuffled_rows(hold_days, "last_nm") <= 400 + 3 * 100
