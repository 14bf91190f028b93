"""Diagnostic reports for the hold-day rules: why days are counted and which notes match a rule."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.dates import Period
from pathspan.functions.text import ascii_upper, code_label, flatten_newlines
from pathspan.operators.intervals import month_masks
from pathspan.plans.holds import rules
from pathspan.plans.holds.days import build_distinct_stay_ranges, filter_eligible_ranges
from pathspan.plans.holds.gaps import split_ranges_at_gaps, find_hot_bookings


def hold_day_reasons(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the booked days and bookings that each strict rule includes or excludes, per court.

    Counts use date-range arithmetic, so ranges are never exploded into daily rows.
    """
    hot_keys = find_hot_bookings(stays, segments)
    ranges = split_ranges_at_gaps(
        build_distinct_stay_ranges(hot_keys.gather(stays), as_of),
        segments,
        as_of,
        hot_keys,
    )
    remaining = Period.of_row()
    in_custody = F.col("covering") == 0
    custody_ranges = ranges.withColumns(
        remaining.when(in_custody).columns() | {"booked": remaining.days()}
    )
    ranges = rules.apply_recognizance_filter(custody_ranges, strict=True)

    def count_days(window: Period, condition: Column) -> Column:
        return F.when(condition, (remaining & window).days()).otherwise(0)

    is_sentenced = rules.has_disposition(rules.SENTENCED)
    is_disposed = ~rules.has_disposition(rules.PENDING, rules.SENTENCED)
    sentence = rules.sentence_window()
    presentence = rules.presentence_window()
    included = {
        "pending": count_days(
            rules.pending_window(), rules.has_disposition(rules.PENDING)
        ),
        "sentence": count_days(sentence, is_sentenced),
        "presentence": count_days(presentence, is_sentenced)
        - count_days(presentence & sentence, is_sentenced),
        "disposed": count_days(rules.disposed_window(), is_disposed),
    }
    removed_days = F.col("booked") - remaining.days()
    excluded = {
        "temporary_release": F.when(~in_custody, removed_days),
        "recognizance": F.when(in_custody, removed_days),
        "outside": remaining.days() - sum(F.col(reason) for reason in included),
    }
    per_range = ranges.withColumns(included).withColumns(excluded)
    return (
        per_range.withColumn("court", code_label("court_code"))
        .unpivot(["court", "booking_number"], [*included, *excluded], "reason", "days")
        .filter(F.col("days") > 0)
        .groupBy("court", "reason")
        .agg(
            F.sum("days").alias("day_rows"),
            F.count_distinct("booking_number").alias("bookings"),
        )
    )


def compare_hold_rules(
    stays: DataFrame, segments: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare hold days under the default (``coded``) and ``strict`` rules, by court and month."""
    hot_keys = find_hot_bookings(stays, segments)
    ranges = build_distinct_stay_ranges(hot_keys.gather(stays), as_of)
    modes = {"coded": False, "strict": True}

    def build_monthly_masks(mode: str) -> DataFrame:
        return month_masks(
            filter_eligible_ranges(ranges, segments, as_of, hot_keys, modes[mode])
        ).select(
            code_label("court_code").alias("court"),
            "month_start",
            "inmate_number",
            (F.bit_count("day_mask") * F.col("copies")).alias(f"{mode}_rows"),
            F.when(F.col("inmate_number").isNotNull(), F.col("day_mask")).alias(
                f"{mode}_mask"
            ),
        )

    combined = build_monthly_masks("coded").unionByName(
        build_monthly_masks("strict"), allowMissingColumns=True
    )
    count_columns, mask_columns = (
        [f"{mode}_{measure}" for mode in modes] for measure in ("rows", "mask")
    )
    per_inmate = (
        combined.fillna(0, count_columns + mask_columns)
        .groupBy("court", "month_start", "inmate_number")
        .agg(
            *[F.sum(c).alias(c) for c in count_columns],
            *[F.bit_or(c).alias(c) for c in mask_columns],
        )
    )
    return per_inmate.groupBy("court", "month_start").agg(
        *[F.sum(c).alias(c) for c in count_columns],
        *[F.sum(F.bit_count(f"{mode}_mask")).alias(f"{mode}_days") for mode in modes],
        F.count_if(F.col("coded_mask") != F.col("strict_mask")).alias(
            "inmates_affected"
        ),
    )


def flag_recognizance_notes(stays: DataFrame) -> DataFrame:
    """Clean each stay's notes and flag recognizance mentions under the default and strict rules."""
    notes = F.col("offense_notes")
    return stays.select(
        "booking_number",
        "offense_number",
        flatten_newlines(notes).alias("clean_notes"),
        rules.mentions_recognizance(notes).alias("mentions_coded"),
        rules.mentions_recognizance(notes, strict=True).alias("mentions_strict"),
    )


def count_offense_note_words(stays: DataFrame) -> DataFrame:
    """Count each word's occurrences, the notes containing it, and those flagged for recognizance.

    Duplicate notes are tokenized once and weighted by their row count.
    """
    note_counts = stays.dropna(subset="offense_notes").groupBy("offense_notes").count()
    tokenized = note_counts.select(
        "count",
        rules.mentions_recognizance(F.col("offense_notes"), strict=True).alias(
            "flagged"
        ),
        F.sort_array(F.split(ascii_upper("offense_notes"), "[ \r\n]+")).alias("words"),
    )
    tokens = tokenized.select("*", F.posexplode_outer("words").alias("index", "word"))
    # Tokens are sorted, so a word's first occurrence in a note differs from the previous token.
    is_first_occurrence = ~F.col("word").eqNullSafe(F.get("words", F.col("index") - 1))
    count = F.col("count")
    by_word = tokens.filter(F.col("word") != "").groupBy("word")
    return by_word.agg(
        F.sum(count).alias("occurrences"),
        F.sum(F.when(is_first_occurrence, count)).alias("n_notes"),
        F.sum(F.when(is_first_occurrence & F.col("flagged"), count).otherwise(0)).alias(
            "flagged_notes"
        ),
    )
