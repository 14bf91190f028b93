"""Which days of a stay may be charged to its court.

Each rule is a period of the stay's own row, so it is applied to a range of days at once. By default
the rules behave as the established reports do; ``strict`` applies them as they are documented.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import Period
from pathspan.functions.text import norm_code
from pathspan.operators.intervals import explode_ranges

# The disposition codes of a case that is undecided and of one that is sentenced.
PENDING, SENTENCED = "", "SEN"

# Clerks write release on personal recognizance as PR or P/R, with no letter touching it. Looking
# back only once a P is found more than doubles the speed of the search.
_RECOGNIZANCE_PATTERN = "[Pp](?<![A-Za-z].)/?[Rr](?![A-Za-z])"
_NOT_WHOLE_NOTE_PATTERN = r"(?<!\A[Pp]/?[Rr]\z)"


def mentions_recognizance(notes: Column, strict: bool = False) -> Column:
    """Whether notes mention PR or P/R. Only ``strict`` counts a note that holds nothing else."""
    pattern = (
        _RECOGNIZANCE_PATTERN
        if strict
        else _RECOGNIZANCE_PATTERN + _NOT_WHOLE_NOTE_PATTERN
    )
    return F.coalesce(notes.rlike(pattern), F.lit(False))


def has_disposition(*codes: str) -> Column:
    """Whether a stay's disposition is one of ``codes``; null if it has none."""
    return norm_code("disposition").isin(*codes)


def billing_window() -> Period:
    """The period that is charged to the court."""
    return Period.between("billing_start_date", "billing_end_date")


def pending_window() -> Period:
    """For an undecided case: from the offense, or else billing start, to billing end."""
    return Period.between(
        F.coalesce("offense_date", "billing_start_date"), "billing_end_date"
    )


def sentence_window() -> Period:
    """From the start of a sentence to its projected completion, or else billing end."""
    return Period.between(
        "sentence_start_date", F.coalesce("sent_prj_cmp_dt", "billing_end_date")
    )


def presentence_window() -> Period:
    """From the offense to the disposition, or else the start of the sentence."""
    return Period.between(
        "offense_date", F.coalesce("date_of_dispo", "sentence_start_date")
    )


def disposed_window() -> Period:
    """For a case decided without a sentence: from the offense to the disposition."""
    return Period.between("offense_date", "date_of_dispo")


def apply_recognizance_filter(ranges: DataFrame, strict: bool = False) -> DataFrame:
    """Clip stays released on recognizance to their billing period, which may leave no days."""
    flagged = ranges.withColumn(
        "_released", mentions_recognizance(F.col("offense_notes"), strict)
    )
    stay = Period.of_row()
    allowed = (stay & billing_window()).when(F.col("_released"), otherwise=stay)
    return flagged.withColumns(allowed.columns()).drop("_released")


def apply_disposition_filter(ranges: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the days inside a window of the stay's disposition, as up to two disjoint ranges.

    By default the presentence window applies to every disposition, even a null one. With ``strict``
    it applies to sentenced cases alone.
    """
    sentenced = has_disposition(SENTENCED)
    current = pending_window().when(
        has_disposition(PENDING), sentence_window().when(sentenced)
    )
    earlier = presentence_window()
    if strict:
        decided = disposed_window().when(~has_disposition(PENDING, SENTENCED))
        earlier = earlier.when(sentenced, decided)

    stay = Period.of_row()
    windows = ranges.withColumns(
        {"_a": (stay & current).tagged(), "_b": (stay & earlier).tagged()}
    )
    a, b = (
        Period(F.col(f"{name}.first_day"), F.col(f"{name}.last_day"))
        for name in ("_a", "_b")
    )
    overlap = (a & b).has_days()
    parts = a.hull(b).when(overlap, otherwise=a).tagged(), b.when(~overlap).tagged()
    return explode_ranges(windows, *parts).drop("_a", "_b")
