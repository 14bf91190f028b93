"""Report tests on small inputs with hand-calculated expected values. All names are fictional."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pathspan.catalog import QUERIES
from pathspan.plans.defaults import AS_OF
from pathspan.schemas import INPUT_SCHEMAS
from pathspan.sources.inputs import input_path
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    FETCHED_AT,
    make_arrow_table,
    make_page_body,
    make_january_timestamp,
    make_page,
    path,
    make_segment,
)

JANUARY = date(2016, 1, 1)
LATER = datetime(2025, 6, 1)


@pytest.fixture
def check(spark, folder):
    """Run a query and assert that it returns the expected rows. Omitted input tables are empty."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for table in INPUT_SCHEMAS:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                input_path(folder, table),
            )
        assert_same_rows(QUERIES[query_name](spark, folder).collect(), expected)

    return assert_query_result


def day(day_of_month: int) -> date:
    return date(2016, 1, day_of_month)


def make_pending_stay(
    booking: int, first: int, last: int | None, court: str = "A", **overrides
) -> dict:
    """Build a January 2016 stay for inmate 1 in which every day counts as a hold day."""
    keys = {
        "inmate_number": 1,
        "booking_number": booking,
        "offense_number": 1,
        "court_code": court,
    }
    start_dates = dict.fromkeys(
        ["in_date", "offense_date", "billing_start_date"], make_january_timestamp(first)
    )
    end_dates = dict.fromkeys(
        ["out_date", "billing_end_date"], make_january_timestamp(last)
    )
    return keys | start_dates | end_dates | {"disposition": ""} | overrides


def make_roster_row(
    inmate: int, court: str, is_sentenced: bool = True, **overrides
) -> dict:
    """Build a main jail roster row with either an active sentence or a pending case."""
    sentence = (
        {"disposition": "Sentenced", "scheduled_cmp_dt": LATER} if is_sentenced else {}
    )
    return (
        {"inmate_number": inmate, "court": court, "category1": "MAIN JAIL"}
        | sentence
        | overrides
    )


def make_person(
    last: str, first: str, middle: str | None = None, born: int = 1
) -> dict:
    return {
        "last_nm": last,
        "first_nm": first,
        "mid_nm": middle,
        "bdate": date(1980, 1, born),
    }


def test_hold_day_adjustments(check):
    cdc_metadata = {"changed_at": AS_OF, "change_type": "U"}
    stays = [
        make_pending_stay(1, 1, 10),
        make_pending_stay(2, 1, 3),
        make_pending_stay(3, 1, 3),
    ]
    changes = [
        make_pending_stay(1, 1, 4),
        make_pending_stay(2, 1, 3, "B"),
        make_pending_stay(3, 1, 3, last_nm="RENAMED"),
    ]
    changes = [
        row | cdc_metadata | {"change_id": change_id}
        for change_id, row in enumerate(changes)
    ]
    expected = [("A", JANUARY, 2, 0, 9, -9), ("B", JANUARY, 1, 3, 0, 3)]
    check("hold_day_adjustments", expected, stays=stays, stay_changes=changes)


def test_transfer_identity_risks(check):
    person = make_person("Oak", "Ada")
    roster = [
        make_roster_row(5, "DST1", **person),
        make_roster_row(3, "SUP1", False, **person),
        make_roster_row(3, "SUP2", **person),
    ]
    roster += [make_roster_row(7, "DST1", **make_person("Oak", "Ada", born=2))]
    check("transfer_identity_risks", [(5, 3, 3, 1, 2)], roster=roster)


def test_campaign_credit_merged(check):
    campaign_names = ["spring_sale", "spring_sale", "Spring Sale", "winter"]
    paths = [
        path("A", index, campaign_path=[name], conversion_value=Decimal(10))
        for index, name in enumerate(campaign_names)
    ]
    expected = [("spring_sale", 2, 3.0, 30.0, 1.0), ("winter", 1, 1.0, 10.0, 0.0)]
    check("campaign_credit_merged", expected, conversion_paths=paths)


def test_event_path_attribution(check):
    event_types = ["view", "click", "view", "purchase", "purchase", "view"]
    events = [
        {
            "event_id": event_id,
            "ts": make_january_timestamp(event_id),
            "user_id": 9,
            "event_type": event_type,
        }
        for event_id, event_type in enumerate(event_types, 1)
    ]
    expected = [
        (9, 4, make_january_timestamp(4), "view", 2, Decimal("0.7")),
        (9, 4, make_january_timestamp(4), "click", 1, Decimal("0.3")),
        (9, 5, make_january_timestamp(5), "(direct)", 1, Decimal(1)),
    ]
    check("event_path_attribution", expected, events=events * 2)


def test_channel_revenue_rollup(check):
    paths = [path("AB", medium_path=["cpc", "cpc"], conversion_value=Decimal(7))]
    shares = map(Decimal, ("1", "0.42857", "0.57143"))
    total, first_touch, last_touch = ((1, share, 7 * share) for share in shares)
    expected = [
        (0, None, None, None, *total),
        (1, "cpc", None, None, *total),
        (2, "cpc", "A", None, *first_touch),
        (2, "cpc", "B", None, *last_touch),
        (3, "cpc", "A", "A", *first_touch),
        (3, "cpc", "B", "B", *last_touch),
    ]
    expected = [("a.example", *row) for row in expected]
    check("channel_revenue_rollup", expected, conversion_paths=paths)


def test_daily_jail_population(check):
    segments = [
        make_segment(1, make_january_timestamp(1), make_january_timestamp(2)),
        make_segment(1, make_january_timestamp(4), make_january_timestamp(4), "Bail"),
    ]
    expected = [
        (1, 1, 1, 0, 0, 1),
        (2, 2, 1, 0, 0, 2),
        (3, 2, 0, 1, 1, 1),
        (4, 1, 0, 1, 0, 1),
    ]
    check(
        "daily_jail_population",
        [(day(day_of_month), *counts) for day_of_month, *counts in expected],
        stays=[
            make_pending_stay(1, 1, 2),
            make_pending_stay(1, 2, 4),
            make_pending_stay(2, 2, 3),
        ],
        custody_segments=segments,
    )


def test_page_chain_audit(check):
    first_body = make_page_body([path("A"), path("B")], 3, total=3)
    last_body = make_page_body([path("C")], total=3)
    pages = [
        make_page(1, last_body),
        make_page(2, first_body),
        make_page(3, first_body),
    ]
    pages += [make_page(4, None, view_id="2"), make_page(5, last_body, view_id="2")]
    expected = [
        ("1", DAY, FETCHED_AT, 3, 0, 1, 3, 3, True),
        ("2", DAY, FETCHED_AT, 2, 1, 0, 1, 3, False),
    ]
    check("page_chain_audit", expected, report_pages=pages)


def test_segment_audit(check):
    intervals = [(1, 1, 2), (3, 1, 5), (3, 1, 5), (3, 1, 2), (3, 4, 3), (3, None, 9)]
    segments = [
        make_segment(
            booking, make_january_timestamp(start_day), make_january_timestamp(end_day)
        )
        for booking, start_day, end_day in intervals
    ]
    expected = [(2, True, 0, 0, 0, 0, 0, 0), (3, False, 5, 1, 1, 1, 2, 1)]
    stays = [make_pending_stay(1, 1, 2), make_pending_stay(2, 1, 2)]
    check("segment_audit", expected, stays=stays, custody_segments=segments)


def test_hold_day_reasons(check):
    sentence_dates = {
        "sentence_start_date": 3,
        "date_of_dispo": 3,
        "sent_prj_cmp_dt": 6,
    }
    sentenced_stay = make_pending_stay(
        1,
        1,
        9,
        disposition="SEN",
        **{k: make_january_timestamp(v) for k, v in sentence_dates.items()}
    )
    released_stay = make_pending_stay(
        2, 1, 7, offense_notes="PR", billing_end_date=make_january_timestamp(2)
    )
    days_by_reason = {
        "presentence": 2,
        "sentence": 4,
        "outside": 2,
        "temporary_release": 1,
    }
    days_by_reason |= {"pending": 2, "recognizance": 5}
    check(
        "hold_day_reasons",
        [("A", reason, days, 1) for reason, days in days_by_reason.items()],
        stays=[sentenced_stay, released_stay],
        custody_segments=[
            make_segment(1, make_january_timestamp(1), make_january_timestamp(8))
        ],
    )


def test_bed_day_shares(check):
    stays = [
        make_pending_stay(1, 1, 4),
        make_pending_stay(1, 1, 4, offense_number=2),
        make_pending_stay(2, 3, 5, "B"),
    ]
    expected = [("A", JANUARY, 4, 2, 3.0, 0.6), ("B", JANUARY, 3, 1, 2.0, 0.4)]
    check("bed_day_shares", expected, stays=stays)


def test_readmission_rates(check):
    march_admission = {"in_date": datetime(2016, 3, 1), "out_date": None}
    stays = [
        make_pending_stay(1, 1, 2),
        make_pending_stay(2, 2, 3),
        make_pending_stay(3, 20, 21),
        make_pending_stay(4, 1, 1, **march_admission),
    ]
    stays.append(make_pending_stay(5, 1, 2, inmate_number=2))
    check("readmission_rates", [(JANUARY, 3, 1, 2, 2, 2 / 3)], stays=stays)


def test_stay_survival_curve(check):
    censored_stay = make_pending_stay(4, 1, None, in_date=datetime(2025, 2, 27))
    stays = [
        make_pending_stay(1, 1, 2),
        make_pending_stay(2, 1, 5),
        make_pending_stay(3, 1, 9),
        censored_stay,
    ]
    expected = [
        (2, 4, 1, 0, 0.75),
        (3, 3, 0, 1, 0.75),
        (5, 2, 1, 0, 0.375),
        (9, 1, 1, 0, 0.0),
    ]
    check("stay_survival_curve", [("A", *row) for row in expected], stays=stays)


def test_inmate_identity_groups(check):
    names = [
        ("Oak", "Ada", "B"),
        ("OAK ", "ada", "C"),
        ("Elm", "Ada", "C"),
        ("Oak", "", ""),
    ]
    roster = [
        make_roster_row(inmate_number, "A", **make_person(*name))
        for inmate_number, name in enumerate(names, 1)
    ]
    check(
        "inmate_identity_groups",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
        roster=roster,
    )


def test_transfer_gain_by_court(check):
    roster = [
        make_roster_row(1, "DST1"),
        make_roster_row(2, "DST1"),
        make_roster_row(2, "SUP1", False),
        make_roster_row(3, "sup1 "),
    ]
    roster += [
        make_roster_row(4, "DST1"),
        make_roster_row(4, "SUP1"),
        make_roster_row(4, "SUP2"),
        make_roster_row(5, "SUP2", False),
    ]
    check(
        "transfer_gain_by_court", [("SUP1", 1, 3, 2), ("SUP2", 1, 1, 0)], roster=roster
    )


def test_hold_requests_batch(check):
    request_params = [("a,B,A", 2, 4), ("B", 1, 31), (" A", 1, 31), ("A", 5, 1)]
    requests = [
        {"request_id": request_id, "report_kind": "holds", "courts": courts}
        | {"start_date": day(start_day), "end_date": day(end_day)}
        for request_id, (courts, start_day, end_day) in enumerate(request_params)
    ]
    stays = [
        make_pending_stay(1, 1, 3),
        make_pending_stay(2, 3, 4, "B"),
        make_pending_stay(3, 4, 6, inmate_number=2),
    ]
    expected = [(0, 2, 4, 2), (1, 1, 2, 1), (2, 0, 0, 0), (3, 0, 0, 0)]
    check("hold_requests_batch", expected, stays=stays, report_requests=requests)


def test_roster_requests_batch(check):
    request_params = [("A", AS_OF), ("a,B", AS_OF), ("A,B", datetime(2025, 6, 2))]
    requests = [
        {"request_id": request_id, "report_kind": "roster", "courts": courts}
        | {"locations": "main jail", "requested_at": requested_at}
        for request_id, (courts, requested_at) in enumerate(request_params)
    ]
    roster = [
        make_roster_row(1, "A"),
        make_roster_row(1, "A"),
        make_roster_row(2, "A"),
        make_roster_row(2, "B", False, category1="ANNEX"),
    ]
    expected = [(0, 1, 2, LATER), (1, 1, 2, LATER), (1, 2, 1, LATER)]
    check("roster_requests_batch", expected, roster=roster, report_requests=requests)


def test_custody_without_hold(check):
    stays = [
        make_pending_stay(1, 1, 12, billing_end_date=make_january_timestamp(2)),
        make_pending_stay(2, 11, 11, "B"),
    ]
    segments = [
        make_segment(1, make_january_timestamp(1), make_january_timestamp(5)),
        make_segment(1, make_january_timestamp(8), make_january_timestamp(12), "Bail"),
    ]
    expected = [
        (1, day(3), day(5), 3, day(2), day(11), False),
        (1, day(8), day(10), 3, day(2), day(11), False),
        (1, day(12), day(12), 1, day(11), None, False),
    ]
    check("custody_without_hold", expected, stays=stays, custody_segments=segments)
