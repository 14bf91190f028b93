"""Planning reports on the roster. Each first reduces an inmate's rows to a few by aggregation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.dates import Period, max_date_sentinel, day_of
from pathspan.functions.text import code_label, code_list, is_listed, norm_code
from pathspan.operators.intervals import daily_totals, explode_ranges
from pathspan.operators.skew import broadcast_if_small, task_count
from pathspan.plans.roster.current import (
    is_active_sentence,
    is_blocking,
    is_undecided,
    is_qualifying_sentence,
    sentence_end,
)


def _drop_unidentified_inmates(roster: DataFrame) -> DataFrame:
    return roster.dropna(subset="inmate_number")


def _any(condition: Column) -> Column:
    return F.count_if(condition) > 0


def process_roster_requests(roster: DataFrame, requests: DataFrame) -> DataFrame:
    """The qualifying inmates of every ``roster`` request, each as of the time it was made."""
    asked = requests.filter(F.col("report_kind") == "roster")
    places = asked.select(
        "request_id", F.explode(code_list("locations")).alias("facility")
    )
    terms = asked.select(
        "request_id", "requested_at", code_list("courts").alias("courts")
    )
    rows = _drop_unidentified_inmates(roster)
    beds = rows.groupBy(
        "inmate_number", norm_code("category1").alias("facility")
    ).count()
    cases = rows.groupBy("inmate_number", norm_code("court").alias("court")).agg(
        F.max(sentence_end()).alias("completion"),
        _any(is_undecided()).alias("undecided"),
    )
    serving = cases.filter(
        F.col("completion") >= asked.agg(F.min("requested_at")).scalar()
    )
    # Inmates are placed before the requests multiply them. From here on an inmate has at most one
    # row per request, facility and court, and every step is by inmate.
    located = (
        beds.join(serving, "inmate_number", "left_semi")
        .repartition(task_count(roster.sparkSession), "inmate_number")
        .join(broadcast_if_small(places), "facility")
        .groupBy("inmate_number", "request_id")
        .agg(F.sum("count").alias("offense_rows"))
    )
    active = F.col("completion") >= F.col("requested_at")
    listed = F.array_contains("courts", F.col("court"))
    qualifies = _any(active & listed) & ~_any((active | F.col("undecided")) & ~listed)
    return (
        located.join(
            cases.filter("undecided OR completion IS NOT NULL"), "inmate_number"
        )
        .join(broadcast_if_small(terms), "request_id")
        .groupBy("request_id", "inmate_number", "offense_rows")
        .agg(F.max("completion").alias("last_completion"), qualifies.alias("qualifies"))
        .filter("qualifies")
        .drop("qualifies")
    )


def find_blocking_cases(roster: DataFrame, courts: str, as_of: datetime) -> DataFrame:
    """Which unlisted courts' cases keep sentenced inmates of ``courts`` from being moved."""
    rows = _drop_unidentified_inmates(roster)
    active = is_active_sentence(as_of)
    blocking = (
        rows.filter(is_blocking(courts, as_of))
        .groupBy("inmate_number", norm_code("court").alias("blocking_court"))
        .agg(
            F.count_if(active).alias("active_rows"),
            F.count_if(is_undecided()).alias("undecided_rows"),
            F.max(F.when(active, F.col("scheduled_cmp_dt"))).alias("last_completion"),
        )
    )
    wanted = (
        rows.filter(is_qualifying_sentence(courts, as_of))
        .select("inmate_number")
        .distinct()
    )
    return blocking.join(wanted, "inmate_number", "left_semi")


def compute_headcounts(roster: DataFrame, as_of: datetime) -> DataFrame:
    """Inmates and offenses by facility, court and status, with all subtotals. Null means all."""
    status = (
        F.when(is_active_sentence(as_of), "active")
        .when(is_undecided(), "undecided")
        .otherwise("closed")
    )
    cells = {
        "facility": code_label("category1"),
        "court": code_label("court"),
        "status": status,
    }
    subtotals = _drop_unidentified_inmates(roster).withColumns(cells).cube(*cells)
    return subtotals.agg(
        F.count_distinct("inmate_number").alias("inmates"),
        F.count("*").alias("offense_rows"),
    )


def project_transfer_eligibility(
    roster: DataFrame, courts: str, as_of: datetime, days: int = 90
) -> DataFrame:
    """Per facility, the inmates who are movable or blocked at this time on each of the next days.

    As sentences run out, an inmate is blocked, then movable, then gone. Those two ranges of days
    are summed; the roster is not judged again for each day.
    """
    time_of_day = as_of - datetime.combine(as_of.date(), datetime.min.time())
    last_active_day = day_of(sentence_end() - F.lit(time_of_day))
    last_blocking_day = F.when(is_undecided(), max_date_sentinel()).otherwise(
        last_active_day
    )
    listed = is_listed("court", courts)
    per_facility = (
        _drop_unidentified_inmates(roster)
        .groupBy("inmate_number", code_label("category1").alias("facility"))
        .agg(
            F.max(F.when(listed, last_active_day)).alias("wanted_until"),
            F.max(F.when(~listed, last_blocking_day)).alias("blocked_until"),
        )
    )
    inmate = Window.partitionBy("inmate_number")
    inmates = per_facility.withColumns(
        {name: F.max(name).over(inmate) for name in ("wanted_until", "blocked_until")}
    )
    today = F.lit(as_of.date())
    horizon = Period(today, F.lit(as_of.date() + timedelta(days=days - 1)))
    wanted = horizon & Period.between(today, "wanted_until")
    blocked = wanted & Period.between(today, "blocked_until")
    ranges = explode_ranges(
        inmates, wanted.tagged(wanted=1, blocked=0), blocked.tagged(wanted=0, blocked=1)
    )
    movable = (F.col("wanted") - F.col("blocked")).alias("movable")
    totals = daily_totals(ranges, ["facility"], ["wanted", "blocked"], "as_of_date")
    return totals.select("as_of_date", "facility", movable, "blocked")


def compute_transfer_gain(
    roster: DataFrame, courts: str, locations: str, as_of: datetime
) -> DataFrame:
    """How many more inmates could be moved if each unlisted court were added to ``courts``.

    Adding a court frees just the inmates whom it alone blocks, so one pass serves all courts.
    """
    blocker = F.when(is_blocking(courts, as_of), norm_code("court"))
    serving = _any(is_active_sentence(as_of) & F.col("court").isNotNull())
    inmates = _drop_unidentified_inmates(roster).groupBy("inmate_number")
    candidates = inmates.agg(
        F.min(blocker).alias("added_court"),
        F.min(blocker).eqNullSafe(F.max(blocker)).alias("one_blocker_at_most"),
        (serving & _any(is_listed("category1", locations))).alias("in_reach"),
    ).filter("one_blocker_at_most AND in_reach")
    freed = candidates.groupBy("added_court").agg(F.count("*").alias("gained"))
    movable_now = candidates.agg(F.count_if(F.isnull("added_court"))).scalar()

    unlisted = roster.filter(~is_listed("court", courts))
    added = unlisted.select(norm_code("court").alias("added_court")).filter(
        "added_court != ''"
    )
    gains = added.distinct().join(freed, "added_court", "left").fillna(0)
    after = (F.col("movable_now") + F.col("gained")).alias("movable_after")
    return gains.withColumn("movable_now", movable_now).select(
        "added_court", "movable_now", after, "gained"
    )
