"""Compute attribution directly from an event log, without prebuilt conversion paths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.credit import STANDARD_WEIGHTS, Weights
from pathspan.functions.paths import DIRECT_CHANNEL
from pathspan.operators.ordered import with_preceding_aggregates
from pathspan.operators.skew import find_hot_keys
from pathspan.plans.attribution.credit import revenue_proportion

_EVENT_ORDER = ("ts", "event_id", "event_type")


def attribute_events(
    events: DataFrame,
    conversion_type: str = "purchase",
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Attribute each conversion to the event types seen since the user's previous conversion.

    A conversion with no preceding touches is attributed to ``(direct)``. Events with null required
    fields are dropped and duplicates count once. Paths are never collected into arrays: credit
    depends only on each event type's count and first and last position, so any length is supported.
    """
    is_conversion = F.col("event_type") == conversion_type
    valid_events = events.select("user_id", *_EVENT_ORDER).dropna()
    hot_keys = find_hot_keys(valid_events, ["user_id"])
    numbered = with_preceding_aggregates(
        hot_keys.gather(valid_events).distinct(),
        hot_keys,
        _EVENT_ORDER,
        place=(F.sum, F.lit(1)),
        path_no=(F.sum, is_conversion.cast("int")),
    ).fillna(0, ["place", "path_no"])
    event_type_stats = numbered.groupBy("user_id", "path_no", "event_type").agg(
        F.count("*").alias("n_touches"),
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        F.max("event_id").alias("event_id"),
        F.max("ts").alias("ts"),
    )

    path_window = Window.partitionBy("user_id", "path_no")
    conversion_cols = {"event_id": "event_id", "ts": "ts", "path_end": "last_place"}
    with_path_bounds = event_type_stats.withColumns(
        {
            name: F.max(F.when(is_conversion, F.col(c))).over(path_window)
            for name, c in conversion_cols.items()
        }
        | {"path_start": F.min("first_place").over(path_window)}
    )
    path_length = F.col("path_end") - F.col("path_start")
    # For an empty path, the conversion row itself is used as the direct touch.
    channels = with_path_bounds.filter(is_conversion == (path_length == 0)).withColumns(
        {
            "channel": F.when(is_conversion, DIRECT_CHANNEL[0]).otherwise(
                F.col("event_type")
            ),
            "path_length": F.greatest(path_length, F.lit(1)),
            "opens": (F.col("first_place") == F.col("path_start")).cast("int"),
            "closes": (F.col("last_place") == F.col("path_end") - 1).cast("int"),
        }
    )
    touches = F.col("n_touches").alias("touches")
    return channels.select(
        "user_id", "event_id", "ts", "channel", touches, revenue_proportion(weights)
    )
