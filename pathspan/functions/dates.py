"""Clock values and arithmetic on inclusive ranges of calendar days."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(value: datetime) -> Column:
    """A wall-clock literal that does not depend on the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(c: Column | str) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(c)


def yesterday(as_of: datetime) -> date:
    """The last whole day before ``as_of``."""
    return as_of.date() - timedelta(days=1)


def min_date_sentinel() -> Column:
    """A date earlier than any real one, for ranges without a start."""
    return F.expr("DATE '0000-01-01'")


def max_date_sentinel() -> Column:
    """A date later than any real one, for ranges without an end."""
    return F.expr("DATE '+10000-01-01'")


@dataclass(frozen=True, eq=False)
class Period:
    """The days from ``first`` through ``last``, both non-null. Reversed bounds hold no days."""

    first: Column
    last: Column

    @classmethod
    def of_row(cls) -> "Period":
        """The range that a row carries in ``first_day`` and ``last_day``."""
        return cls(F.col("first_day"), F.col("last_day"))

    @classmethod
    def between(cls, first: Column | str, last: Column | str) -> "Period":
        """The days between two dates or timestamps; none if either is null."""
        return cls(
            F.coalesce(day_of(first), max_date_sentinel()),
            F.coalesce(day_of(last), min_date_sentinel()),
        )

    def __and__(self, second: "Period") -> "Period":
        """The days in both periods."""
        return Period(
            F.greatest(self.first, second.first), F.least(self.last, second.last)
        )

    def hull(self, second: "Period") -> "Period":
        """The shortest period that holds both."""
        return Period(
            F.least(self.first, second.first), F.greatest(self.last, second.last)
        )

    def when(self, condition: Column, otherwise: "Period | None" = None) -> "Period":
        """This period where ``condition`` is true; elsewhere ``otherwise``, or no days."""
        otherwise = otherwise or Period(max_date_sentinel(), min_date_sentinel())
        return Period(
            F.when(condition, self.first).otherwise(otherwise.first),
            F.when(condition, self.last).otherwise(otherwise.last),
        )

    def has_days(self) -> Column:
        """Whether the period holds at least one day."""
        return self.first <= self.last

    def days(self) -> Column:
        """The number of days held, never negative."""
        return F.greatest(F.datediff(self.last, self.first) + 1, F.lit(0))

    def day_mask(self) -> Column:
        """A non-empty period within one month as bits: bit 0 is the first of the month."""
        one = F.lit(1).cast("bigint")
        through_last = F.call_function("shiftleft", one, F.dayofmonth(self.last))
        return through_last - F.call_function(
            "shiftleft", one, F.dayofmonth(self.first) - 1
        )

    def columns(self) -> dict[str, Column]:
        """The bounds under the names that the range operators expect."""
        return {"first_day": self.first, "last_day": self.last}

    def tagged(self, **fields: Column | int | bool) -> Column:
        """A struct of the bounds and ``fields``, for ``explode_ranges``."""
        values = self.columns() | fields
        return F.named_struct(
            *[F.lit(part) for field in values.items() for part in field]
        )
