"""Test corrections, validation and occupancy calculations for custody extracts."""

import pytest
from pyspark.sql import functions as F

from pathspan.plans.custody.audits import validate_stays
from pathspan.plans.custody.corrections import StayStore
from pathspan.plans.custody.differences import compare_extracts, get_diff_table
from pathspan.plans.custody.population import peak_occupancy
from pathspan.plans.defaults import AS_OF
from pathspan.sources.inputs import read_input
from tests.compare import assert_same_rows
from tests.rows import make_df, make_january_timestamp, make_segment


def make_offense_row(booking_number: int | None, note: str | None) -> dict:
    return {
        "booking_number": booking_number,
        "offense_number": 1,
        "offense_notes": note,
    }


def make_change_record(
    change_id: int,
    day: int,
    change_type: str,
    booking_number: int,
    note: str | None = None,
) -> dict:
    metadata = {
        "change_id": change_id,
        "changed_at": make_january_timestamp(day),
        "change_type": change_type,
    }
    return metadata | make_offense_row(booking_number, note)


def test_late_and_replayed_batches_do_not_overwrite_newer_changes(spark, folder):
    store = StayStore(spark, folder)
    store.reset(
        make_df(
            spark,
            "stays",
            [
                make_offense_row(booking_number, "as extracted")
                for booking_number in (1, 2, 2, None)
            ],
        )
    )
    newer_batch = [
        make_change_record(1, 9, "D", 1),
        make_change_record(5, 5, "U", 2, "higher id"),
    ]
    older_batch = [
        make_change_record(7, 2, "U", 1, "revived"),
        make_change_record(4, 5, "D", 2),
        make_change_record(6, 1, "U", 3, "added"),
    ]
    for batch in (newer_batch, older_batch, older_batch):
        store.apply(make_df(spark, "stay_changes", batch))
    actual = store.read().select("booking_number", "offense_notes").collect()
    assert_same_rows(actual, [(2, "higher id"), (3, "added"), (None, "as extracted")])


def test_compare_extracts_detects_inserts_updates_and_deletes(spark, folder):
    old_rows = [
        make_offense_row(1, "same"),
        make_offense_row(2, "gone"),
        make_offense_row(3, "twice"),
        make_offense_row(None, None),
    ]
    new_rows = [
        make_offense_row(1, "same"),
        make_offense_row(3, "twice"),
        make_offense_row(3, "twice"),
        make_offense_row(4, "new"),
    ]
    new_rows.append(make_offense_row(None, "") | {"last_nm": "OAK"})
    diff_df = compare_extracts(
        make_df(spark, "stays", old_rows), make_df(spark, "stays", new_rows), folder
    )
    expected = [(2, 1, "deleted", 1, 0, None), (3, 1, "updated", 1, 2, "")]
    expected += [(4, 1, "inserted", 0, 1, None)]
    expected += [(None, 1, "updated", 1, 1, "last_nm,offense_notes")]
    assert_same_rows(diff_df.collect(), expected)
    stored_df = (
        get_diff_table(spark, folder).read().select("booking_number", "offense_notes")
    )
    assert_same_rows(
        stored_df.collect(), [(2, None), *[(3, "twice")] * 2, (4, "new"), (None, "")]
    )


def test_validation_accepts_or_quarantines_every_row(spark, messy_dir, folder):
    stays = read_input(spark, messy_dir, "stays")
    accepted_df, quarantined_df = validate_stays(stays, folder, AS_OF)
    assert not accepted_df.isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("faults")).collect(), stays.collect()
    )


def test_rejects_extract_with_schema_mismatch(spark, folder):
    mismatched_df = make_df(spark, "stays", []).withColumn("in_date", F.lit("soon"))
    with pytest.raises(ValueError, match="in_date:string"):
        validate_stays(mismatched_df, folder, AS_OF)


def test_simultaneous_release_and_arrival_do_not_increase_peak_occupancy(spark):
    segments = [
        make_segment(1, make_january_timestamp(1, 8), make_january_timestamp(1, 12)),
        make_segment(1, make_january_timestamp(1, 9), make_january_timestamp(1, 10)),
        make_segment(2, make_january_timestamp(1, 12), make_january_timestamp(4)),
        make_segment(3, make_january_timestamp(3), make_january_timestamp(3, 1)),
    ]
    actual = peak_occupancy(
        make_df(spark, "custody_segments", segments), AS_OF
    ).collect()
    assert sorted((day.day, *rest) for day, *rest in actual) == [
        (1, 0, 1, make_january_timestamp(1, 8)),
        (2, 1, 1, make_january_timestamp(2)),
        (3, 2, 2, make_january_timestamp(3)),
    ]
