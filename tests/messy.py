"""Generate synthetic input tables with deliberate data quality issues.

Values are drawn from small domains, so nulls, ties, duplicates and overlaps are common. Keys are
skewed: one hot key holds about a third of each table's rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from pathspan.functions.paths import DIRECT_CHANNEL, NODE_LISTS
from pathspan.plans.defaults import AS_OF
from pathspan.schemas import INPUT_SCHEMAS, STAYS_SCHEMA, TIMESTAMP
from pathspan.sources.inputs import input_path
from tests.rows import make_arrow_table, make_page_body, make_page, make_segment

COURTS = (
    "DST1",
    "DST1",
    "dst1 ",
    "DST2",
    "MUN01  ",
    "MUN12",
    "SUP1",
    " SUP1",
    "",
    " ",
    None,
)
FACILITIES = ("MAIN JAIL", "main jail ", "WORK CENTER", "NORTH ANNEX", "", None)
NAMES = ("Ash", "ASH ", "Ásh", "Birch", "de Elm", "Fir", "Oak", "Yew", "", None)
NOTES = (
    None,
    "",
    "PR",
    "p/r",
    "PR ",
    "PR\n",
    "a\r\nPR",
    "APRIL prior",
    "éPR",
    "1pr2 ß ß",
    "seen",
)
EDGE_CASE_NODES = (
    None,
    "",
    "/",
    "a/b",
    "a > b",
    "a >",
    "a ",
    "(Direct)",
    "é",
    "\U0001f600",
    "￮",
)
CAMPAIGNS = (
    "spring_sale",
    "Spring-Sale",
    "springsales",
    "sprungsales",
    "prungsales",
    "sale",
)


class _MessyDataGenerator(random.Random):
    def key(self, upper_bound: int) -> int | None:
        return (
            1 if self.random() < 1 / 3 else self.choice([None, *range(2, upper_bound)])
        )

    def time(self, null_probability: float = 0.15) -> datetime | None:
        if self.random() < null_probability:
            return None
        return AS_OF + timedelta(
            days=self.randint(-20, 2) * 2, hours=self.choice((-12, 0, 4, 12))
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return [row for row in rows for _ in range(self.choice((1, 1, 1, 1, 2, 4)))]

    def path(self) -> dict:
        channels = [DIRECT_CHANNEL] * 3 + [
            (source, self.choice(("cpc", "email", "CPC")), self.choice(CAMPAIGNS))
            for source in "abc"
        ]
        touches = self.choices(channels, k=self.choice((0, 1, 1, 2, 2, 3, 3, 4, 5, 6)))
        row = {
            column: [touch[index] for touch in touches]
            for index, column in enumerate(NODE_LISTS)
        }
        for column, nodes in row.items():
            if nodes and self.random() < 0.15:
                nodes[self.randrange(len(nodes))] = self.choice(EDGE_CASE_NODES)
            elif self.random() < 0.06:
                row[column] = self.choice((None, nodes[1:]))
        amounts = ("0.00", "0.01", "-0.05", "10.00", "19.99", "-250.10", "99999.99")
        return row | {
            "transaction_id": self.choice(
                (None, "", "/", "(not set)", *[f"T{self.key(40)}"] * 16)
            ),
            "conversion_value": self.choice((None, *map(Decimal, amounts))),
        }

    def conversion_paths(self) -> list[dict]:
        days = [
            date(2024, 12, 1) + timedelta(days=offset)
            for offset in (0, 1, 7, 28, 29, 31, 45)
        ]
        sites = ("a.example", "a.example", "A.example", "")
        return [
            dict(
                row_ord=n,
                website=self.choice(sites),
                ga_date=self.choice(days),
                **self.path(),
            )
            for n in self.sample(range(-50, 5000), 600)
        ]

    def site_list(self) -> list[dict]:
        valid_lines = (
            "a.example;1",
            "a.example;1;x;",
            "b.example;1",
            ";2",
            "c;3",
            '"d;4"',
            "e;9",
        )
        invalid_lines = ("", "  ", "f.example", "f.example;", ";;", " ; ")
        shuffled = self.sample(
            valid_lines + invalid_lines, len(valid_lines + invalid_lines)
        )
        return [
            {"line_no": 3 * index, "line_text": text}
            for index, text in enumerate(shuffled)
        ]

    def report_pages(self) -> list[dict]:
        pages = []
        for page_id in self.sample(range(1000), 120):
            paths = [self.path() for _ in range(self.choice((0, 2, 2, 4)))]
            body = make_page_body(
                paths, self.choice((None, None, 3, 5, 11)), self.choice((None, 4))
            )
            invalid_bodies = (
                None,
                "",
                body[:-9],
                body + "}",
                f"[{body}]",
                '{"error":null}',
                '{"rows":7}',
            )
            row = make_page(
                page_id, self.choice(invalid_bodies) if self.random() < 0.2 else body
            )
            if self.random() > 1 / 3:
                row["view_id"] = self.choice("1235")
                row["ga_date"] = date(2025, 2, self.choice((14, 15, 27, 28)))
                row["fetched_at"] = datetime(2025, 3, 1, self.randint(1, 3))
            pages.append(row)
        return pages

    def events(self) -> list[dict]:
        event_types = (
            "purchase",
            "purchase",
            "Purchase",
            "click",
            "view",
            "(direct)",
            "",
            None,
        )
        rows = [
            {
                "event_id": self.randrange(4),
                "ts": self.time(0.05),
                "user_id": self.key(60),
                "event_type": self.choice(event_types),
            }
            for _ in range(300)
        ]
        return self.with_repeats(rows)

    def stay(self) -> dict:
        timestamps = {
            field.name: self.time()
            for field in STAYS_SCHEMA
            if field.dataType == TIMESTAMP
        }
        for column in (
            "in_date",
            "offense_date",
            "sentence_start_date",
            "billing_start_date",
        ):
            timestamps[column] = timestamps[column] and timestamps[column] - timedelta(
                days=self.choice((0, 5, 20))
            )
        return timestamps | {
            "inmate_number": self.key(40),
            "last_nm": self.choice(NAMES),
            "booking_number": self.key(90),
            "offense_number": self.key(5),
            "court_code": self.choice(COURTS),
            "disposition": self.choice(("", "  ", "SEN", "sen ", "DIS", None)),
            "offense_notes": self.choice(NOTES),
        }

    def stays(self) -> list[dict]:
        rows = [self.stay() for _ in range(200)]
        rows += [row | {"in_date": self.time()} for row in rows[:20]]
        rows += [
            rows[20] | {"offense_date": datetime(2025, 1, 5, hour)} for hour in (1, 2)
        ]
        long_open_stay = {
            "inmate_number": 7,
            "booking_number": 500,
            "offense_number": 1,
        }
        long_open_stay |= {
            "disposition": "",
            "billing_start_date": datetime(2020, 1, 1),
        }
        rows += [
            long_open_stay | {"in_date": datetime(year, 6, 1)} for year in (1993, 1994)
        ]
        return self.with_repeats(rows)

    def stay_changes(self) -> list[dict]:
        rows = [
            self.stay()
            | {
                "change_id": change_id,
                "changed_at": AS_OF + timedelta(days=self.choice((1, 2, 5))),
                "change_type": self.choice("UUUDd"),
                "booking_number": self.key(30) or 600,
                "offense_number": self.randint(1, 3),
            }
            for change_id in range(60)
        ]
        return self.with_repeats(rows)

    def custody_segments(self) -> list[dict]:
        release_types = (
            "Temporary Release",
            "temporary release  ",
            "Bail",
            "Final Release",
            "",
            None,
        )
        rows = []
        for _ in range(150):
            arrival = self.time(0.1)
            short_stay_end = arrival and arrival + timedelta(
                hours=self.choice((0, 8, 36))
            )
            release = self.choice((short_stay_end, short_stay_end, self.time(0.3)))
            rows.append(
                make_segment(
                    self.key(100), arrival, release, self.choice(release_types)
                )
            )
        return self.with_repeats(rows)

    def roster(self) -> list[dict]:
        dispositions = (
            "Sentenced",
            "Sentenced",
            "SENTENCED ",
            "Dismissed",
            "Dismissed",
            " ",
            None,
        )
        completion_times = [
            AS_OF + timedelta(hours=hours) for hours in (-1, 0, 23, 24, 100, 900, 5000)
        ]
        rows = [
            {
                "inmate_number": self.key(110),
                "last_nm": self.choice(NAMES),
                "first_nm": self.choice(NAMES),
                "mid_nm": self.choice(NAMES),
                "bdate": self.choice(
                    (None, *[date(1980, 1, day) for day in range(1, 9)])
                ),
                "category1": self.choice(FACILITIES),
                "court": self.choice(COURTS),
                "disposition": self.choice(dispositions),
                "scheduled_cmp_dt": self.choice((None, *completion_times)),
            }
            for _ in range(350)
        ]
        return self.with_repeats(rows)

    def report_requests(self) -> list[dict]:
        def generate_csv_list(values: tuple) -> str | None:
            tokens = self.choices(values, k=self.randint(1, 4))
            return (
                None if tokens[0] is None else ",".join(token or "" for token in tokens)
            )

        def generate_date() -> date | None:
            return (timestamp := self.time(0.1)) and timestamp.date()

        return [
            {
                "request_id": request_id,
                "requested_at": AS_OF + timedelta(hours=self.choice((0, 24, 200))),
                "report_kind": self.choice(
                    ("holds", "holds", "roster", "roster", "Holds")
                ),
                "courts": generate_csv_list(COURTS),
                "locations": generate_csv_list(FACILITIES),
                "start_date": generate_date(),
                "end_date": generate_date(),
            }
            for request_id in range(60)
        ]


def generate_messy_rows(table_name: str, seed: int = 1) -> list[dict]:
    """Generate messy rows for the input table ``table_name``."""
    return getattr(_MessyDataGenerator(f"{table_name}-{seed}"), table_name)()


def write_messy_tables(output_dir: str, seed: int) -> None:
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, generate_messy_rows(table_name, seed)),
            input_path(output_dir, table_name),
        )
