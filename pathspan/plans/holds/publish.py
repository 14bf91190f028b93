"""Scheduled custody job that overwrites the two tables read by external reporting tools."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.functions.dates import timestamp_literal
from pathspan.functions.text import code_label
from pathspan.plans.custody.corrections import apply_stay_changes
from pathspan.plans.holds.days import compute_hold_days
from pathspan.plans.roster.current import filter_qualifying_inmates
from pathspan.sources.exports import export_folder


def publish_custody_tables(
    stays: DataFrame,
    changes: DataFrame,
    segments: DataFrame,
    roster: DataFrame,
    destination: str,
    courts: str,
    as_of: datetime | None = None,
    strict: bool = False,
) -> None:
    """Overwrite the Parquet folders ``hold_days`` and ``qualifying_roster`` in ``destination``.

    Both use the same ``as_of``, which defaults to now. Hold days include corrections made up to
    that time, and the roster contains all rows for inmates held only for ``courts``.
    """
    as_of = as_of or datetime.now()
    corrected_stays = apply_stay_changes(
        stays, changes.filter(F.col("changed_at") <= timestamp_literal(as_of))
    )
    export_folder(
        compute_hold_days(corrected_stays, segments, as_of, strict),
        destination,
        "hold_days",
    )
    export_folder(
        filter_qualifying_inmates(roster, courts, as_of),
        destination,
        "qualifying_roster",
    )


def compute_control_totals(spark: SparkSession, destination: str) -> DataFrame:
    """Compute both tables' control totals by court, reading plain Parquet as reporting tools do."""

    def summarize_table(
        table_name: str, court_column: str, count_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        row_counts = count_fn(spark.read.parquet(f"{destination}/{table_name}"))
        by_court = row_counts.groupBy(
            F.lit(table_name).alias("table_name"),
            code_label(court_column).alias("court"),
        )
        return by_court.agg(
            F.sum("count").alias("n_rows"),
            F.sum("distinct").alias("distinct_rows"),
            F.count_distinct("inmate_number").alias("inmates"),
        )

    hold_day_totals = summarize_table(
        "hold_days", "court_code", _count_rows_by_day_bitmask
    )
    return hold_day_totals.union(
        summarize_table("qualifying_roster", "court", _count_rows)
    )


def _count_rows(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).count().withColumn("distinct", F.lit(1))


def _count_rows_by_day_bitmask(rows: DataFrame) -> DataFrame:
    """Count total (``count``) and ``distinct`` rows per stay and 64-day block.

    Rows that differ only by day are combined into a bitmask before the shuffle, so a stay's columns
    are shuffled once per block instead of once per day. Null days form their own block.
    """
    stay_columns = [name for name in rows.columns if name != "booking_day"]
    epoch_day = F.unix_date("booking_day")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.zeroifnull(epoch_day).bitwiseAND(63)
    )
    by_block = rows.groupBy(*stay_columns, F.shiftright(epoch_day, 6).alias("block"))
    return by_block.agg(
        F.count("*").alias("count"), F.bit_count(F.bit_or(day_bit)).alias("distinct")
    )
