"""Count arrivals and releases per eight-hour shift, for staffing the booking desk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathspan.functions.dates import day_of
from pathspan.plans.holds.gaps import is_temporary_release
from pathspan.schemas import LONG, TEXT, TIMESTAMP, build_schema
from pathspan.sources.tables import Table
from pathspan.streaming.inbox import start_foreach_batch
from pathspan.workspace import checkpoint

ARRIVAL = "arrival"
RELEASE = "release"
TEMPORARY_RELEASE = "temporary_release"

MOVEMENTS_SCHEMA = build_schema(booking_number=LONG, kind=TEXT, at=TIMESTAMP)

SHIFT_HOURS = 8

_SHIFT_COUNTS_SCHEMA = build_schema(
    shift_start=TIMESTAMP, arrivals=LONG, releases=LONG, temporary_releases=LONG
)


def extract_movements(segments: DataFrame) -> DataFrame:
    """The times ``at`` which bookings arrive and leave. A temporary release is of two kinds."""
    event_times = {
        ARRIVAL: F.col("credit_arrive_dt"),
        RELEASE: F.col("credit_release_dt"),
        TEMPORARY_RELEASE: F.when(is_temporary_release(), F.col("credit_release_dt")),
    }
    return (
        segments.withColumns(event_times)
        .unpivot("booking_number", list(event_times), "kind", "at")
        .dropna()
    )


def shift_start(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the start of its shift."""
    start_hour = F.hour(timestamp) - F.hour(timestamp) % SHIFT_HOURS
    return F.timestamp_add("HOUR", start_hour, day_of(timestamp).cast(TIMESTAMP))


def _get_shift_counts_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark,
        f"{folder}/shift_counts",
        _SHIFT_COUNTS_SCHEMA,
        "year",
        F.year("shift_start"),
    )


def read_shift_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the counts for every shift with at least one movement."""
    return _get_shift_counts_table(spark, folder).read()


def start_shift_counts(segments: DataFrame, folder: str) -> StreamingQuery:
    """Count distinct movements per shift in streaming state, and upsert the shifts that change."""
    by_shift = (
        extract_movements(segments)
        .dropDuplicates()
        .groupBy(shift_start("at").alias("shift_start"))
    )
    kinds = (ARRIVAL, RELEASE, TEMPORARY_RELEASE)
    counts = by_shift.agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in kinds]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_counts = checkpoint(batch_df)
        table = _get_shift_counts_table(batch_df.sparkSession, folder)
        table.replace_keys(
            updated_counts, updated_counts.select("shift_start"), batch_id
        )

    return start_foreach_batch(counts, process_batch, f"{folder}/shift_counts_progress")
