"""Track temporary leaves, closing them on return and correcting them as late segments arrive."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathspan.functions.dates import timestamp_literal
from pathspan.operators.groups import filter_by_keys
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.skew import find_hot_keys
from pathspan.schemas import LONG, TIMESTAMP, build_schema
from pathspan.sources.tables import Table
from pathspan.streaming.inbox import start_foreach_batch
from pathspan.streaming.movements import (
    ARRIVAL,
    MOVEMENTS_SCHEMA,
    TEMPORARY_RELEASE,
    extract_movements,
)
from pathspan.workspace import checkpoint

_LEAVES_SCHEMA = build_schema(
    booking_number=LONG, left_at=TIMESTAMP, returned_at=TIMESTAMP
)
_LOOKUP_RANGES = 32


def _get_leaves_table(spark: SparkSession, folder: str) -> Table:
    return Table.bucketed(spark, f"{folder}/leaves", _LEAVES_SCHEMA, "booking_number")


def read_leaves(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """Read leaves with their status and full days away until the return, or ``as_of`` if open."""
    full_days = (
        F.datediff(F.coalesce("returned_at", timestamp_literal(as_of)), "left_at") - 1
    )
    status_columns = {
        "still_out": F.isnull("returned_at"),
        "days_away": F.greatest(full_days, F.lit(0)),
    }
    return _get_leaves_table(spark, folder).read().withColumns(status_columns)


def start_leaves(segments: DataFrame, folder: str) -> StreamingQuery:
    """Match each temporary release with its booking's next arrival, whichever is seen first.

    A booking's movements can be any number, so they are rows of a table rather than one value of
    streaming state. Each batch matches the leaves of its own bookings again.
    """
    is_arrival = F.col("kind") == ARRIVAL

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        path = f"{folder}/leave_movements"
        sort_by = ["booking_number"]
        movements_table = Table.bucketed(
            spark, path, MOVEMENTS_SCHEMA, "booking_number", sort_by
        )
        movements_table.append(batch_df.distinct(), batch_id)
        movements_table.compact()
        affected_bookings = checkpoint(batch_df.select("booking_number").distinct())
        history = filter_by_keys(
            movements_table.read().filter(
                _build_booking_range_filter(affected_bookings)
            ),
            affected_bookings,
        )
        hot_keys = find_hot_keys(history, ["booking_number"])
        deduplicated = hot_keys.gather(history).distinct()
        # Sort by descending time, with leaves before arrivals on ties, so that the preceding
        # arrivals are those strictly later than the leave.
        next_arrival = (F.min, F.when(is_arrival, F.col("at")))
        matched = with_preceding_aggregates(
            deduplicated, hot_keys, [F.desc("at"), is_arrival], returned_at=next_arrival
        )
        leaves = matched.filter(~is_arrival).withColumnRenamed("at", "left_at")
        _get_leaves_table(spark, folder).replace_keys(
            leaves, affected_bookings, batch_id
        )

    leave_movements = extract_movements(segments).filter(
        F.col("kind").isin(ARRIVAL, TEMPORARY_RELEASE)
    )
    return start_foreach_batch(
        leave_movements, process_batch, f"{folder}/leaves_progress"
    )


def _build_booking_range_filter(bookings: DataFrame) -> Column:
    """Build a range predicate covering ``bookings`` for Parquet data skipping on sorted history."""
    booking_number = F.col("booking_number")
    min_booking, max_booking = bookings.agg(
        F.min(booking_number), F.max(booking_number)
    ).first()
    by_range = bookings.groupBy(
        F.width_bucket(
            booking_number, F.lit(min_booking), F.lit(max_booking), _LOOKUP_RANGES
        )
    )
    bounds = by_range.agg(F.min(booking_number), F.max(booking_number)).collect()
    return reduce(
        or_,
        [booking_number.between(lower, upper) for _, lower, upper in bounds],
        F.lit(False),
    )
