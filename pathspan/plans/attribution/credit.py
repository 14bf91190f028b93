"""Compute each channel's share of each transaction from conversion paths.

Deduplicating to a transaction's first path is the only shuffle. Every later aggregation groups by
the path key, so it reuses that partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.credit import (
    STANDARD_WEIGHTS,
    Weights,
    credit_fraction,
    unscaled_to_decimal,
    rounded_share,
    integer_divide,
)
from pathspan.functions.paths import (
    CHANNEL,
    FIELD_SEPARATOR,
    NODE_LISTS,
    UNSET_TRANSACTION,
    channel_key,
    drop_direct_touches,
    is_all_direct,
    is_direct,
    path_from_string,
    path_to_string,
    split_channel_key,
    touch_count,
    zip_touches,
)
from pathspan.operators.groups import first_per_key
from pathspan.schemas import ATTRIBUTION_SCHEMA, MONEY

# Transaction IDs are scoped to a site, and duplicates are only detected within a single day.
PATH_KEY = ("transaction_id", "website", "ga_date")


def drop_unset_transactions(paths: DataFrame) -> DataFrame:
    """Drop paths whose transaction ID is null or ``(not set)``."""
    return paths.filter(F.col("transaction_id") != UNSET_TRANSACTION)


def deduplicate_paths(paths: DataFrame, key: Sequence[str] = PATH_KEY) -> DataFrame:
    """Keep the first path by ``row_ord`` for each transaction that has an ID."""
    return first_per_key(drop_unset_transactions(paths), key, "row_ord")


def with_touches(paths: DataFrame, keep_direct: bool = False) -> DataFrame:
    """Replace the three node lists with an array of ``touches``."""
    zipped = paths.withColumn("touches", zip_touches(*NODE_LISTS)).drop(*NODE_LISTS)
    if keep_direct:
        return zipped
    return zipped.withColumn("touches", drop_direct_touches(F.col("touches")))


def _has_touches() -> Column:
    return touch_count(*NODE_LISTS) > 0


def _conversion_value_or_zero() -> Column:
    return F.coalesce("conversion_value", F.lit(0).cast(MONEY))


def get_attributable_paths(paths: DataFrame, keep_direct: bool = False) -> DataFrame:
    """Return the paths eligible for attribution, with their ``touches`` and ``value`` (0 if null).

    A transaction whose first path has no touches is dropped, with no fallback to a later path.
    """
    attributable = deduplicate_paths(paths).filter(_has_touches())
    return with_touches(attributable, keep_direct).withColumn(
        "value", _conversion_value_or_zero()
    )


def get_attributable_path_facts(
    paths: DataFrame, *facts: Column | str, keep_direct: bool = False
) -> DataFrame:
    """Like ``get_attributable_paths``, but return only the keys, ``row_ord`` and ``facts``.

    ``facts`` are expressions over a path's touches and value. They are computed before
    deduplication to avoid shuffling the node lists.
    """
    enriched = paths.withColumns(
        {"value": _conversion_value_or_zero(), "has_touches": _has_touches()}
    )
    projected = with_touches(enriched, keep_direct).select(
        *PATH_KEY, "row_ord", "has_touches", *facts
    )
    return deduplicate_paths(projected).filter("has_touches").drop("has_touches")


def explode_touches(paths: DataFrame) -> DataFrame:
    """Return one row per touch, with its channel, 0-based ``position`` and ``path_length``."""
    with_length = paths.selectExpr("*", "size(touches) AS path_length")
    # Paths are never empty here. posexplode_outer stops Spark recomputing the array to check that.
    exploded = with_length.selectExpr(
        "*", "posexplode_outer(touches) AS (position, touch)"
    )
    return exploded.selectExpr("* EXCEPT (touches, touch)", "touch.*")


def position_counts() -> list[Column]:
    """Count exploded touches: total (``n_touches``), first (``opens``) and last (``closes``)."""
    return [
        F.expr("count(*) AS n_touches"),
        F.expr("count_if(position = 0) AS opens"),
        F.expr("count_if(position = path_length - 1) AS closes"),
    ]


def exact_credit(weights: Weights = STANDARD_WEIGHTS) -> tuple[Column, Column]:
    """Return the credit numerator and denominator for ``position_counts`` of a ``path_length``."""
    counts = (F.col(name) for name in ("path_length", "n_touches", "opens", "closes"))
    return credit_fraction(*counts, weights)


def revenue_proportion(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Return a channel's credit within a path, rounded once after summing its touches."""
    return rounded_share(*exact_credit(weights), F.col("closes")).alias(
        "revenue_proportion"
    )


def channel_credit(
    paths: DataFrame, key: Sequence[str], weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute the ``revenue_proportion`` of each distinct channel in each path's ``touches``."""
    channels = explode_touches(paths).groupBy(*key, "path_length", *CHANNEL)
    return channels.agg(*position_counts()).select(
        *key, *CHANNEL, revenue_proportion(weights)
    )


def position_credit(
    paths: DataFrame,
    weights: Weights = STANDARD_WEIGHTS,
    key: Sequence[str] = PATH_KEY,
    string_paths: bool = False,
) -> DataFrame:
    """Compute each channel's share of each transaction, identified by ``key``.

    With ``string_paths``, paths and channels are round-tripped through delimited strings to match
    historical data loaded that way: a `` > `` inside a node splits it, and a ``/`` inside a value
    shifts the output columns.
    """
    paths = paths.select(*key, "row_ord", *NODE_LISTS)
    if not string_paths:
        attributable = deduplicate_paths(paths, key).filter(_has_touches())
        return channel_credit(with_touches(attributable), key, weights)

    reparsed_lists = {
        name: path_from_string(_blank_lone_slash(path_to_string(name)))
        for name in NODE_LISTS
    }
    normalized = paths.withColumn(
        "transaction_id", _blank_lone_slash(F.col("transaction_id"))
    )
    touch_paths = with_touches(
        deduplicate_paths(normalized, key).withColumns(reparsed_lists)
    )
    reparsed_touches = F.transform(
        "touches", lambda touch: split_channel_key(channel_key(touch))
    )
    shares = channel_credit(
        touch_paths.withColumn("touches", reparsed_touches), key, weights
    )
    return shares.withColumn(
        "campaign", F.substring_index("campaign", FIELD_SEPARATOR, 1)
    )


def _blank_lone_slash(text: Column) -> Column:
    return F.when(text == FIELD_SEPARATOR, "").otherwise(text)


def select_attribution_columns(shares: DataFrame) -> DataFrame:
    """Select the seven attribution table columns in schema order."""
    return shares.select(*ATTRIBUTION_SCHEMA.names)


def allocate_revenue(
    paths: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Allocate each order's value to its channels in whole cents that sum exactly to the total.

    Uses the largest remainder method: each channel's exact share is rounded towards zero, and the
    remaining cents go to the largest remainders, with ties broken by earliest touch.
    """
    channels = (
        explode_touches(get_attributable_paths(paths))
        .groupBy(*PATH_KEY, "row_ord", "value", "path_length", *CHANNEL)
        .agg(*position_counts(), F.min("position").alias("first_position"))
    )
    numerator, denominator = exact_credit(weights)
    channels = channels.withColumns(
        {
            "num": numerator,
            "den": denominator,
            "cents": (F.abs("value") * 100).cast("bigint"),
        }
    )
    num = F.col("num")
    den = F.col("den")
    cents = F.col("cents")
    # Divide out whole multiples of the denominator first to avoid 64-bit overflow.
    scaled_remainder = cents % den * num
    base_cents = integer_divide(cents, den) * num + integer_divide(
        scaled_remainder, den
    )
    allocations = channels.withColumns(
        {"floor": base_cents, "remainder": scaled_remainder % den}
    )

    path_window = Window.partitionBy("row_ord", *PATH_KEY)
    rank_window = path_window.orderBy(F.desc("remainder"), "first_position")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_cents = cents - F.sum("floor").over(unbounded_window)
    allocated_cents = F.col("floor") + (
        F.row_number().over(rank_window) <= remaining_cents
    ).cast("bigint")
    signed_cents = allocated_cents * F.signum("value").cast("bigint")
    return allocations.select(
        "row_ord",
        *CHANNEL,
        unscaled_to_decimal(signed_cents, 2).cast(MONEY).alias("amount")
    )


def touch_roles(paths: DataFrame) -> DataFrame:
    """Return every touch of every path, with its position and role after removing direct touches.

    Each path is processed within its own row, so no shuffle is needed.
    """

    def annotate_touch(touch: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("touch_no"),
            channel_key(touch).alias("channel_key"),
            is_direct(touch).alias("is_direct"),
        )

    def is_attributable(touch: Column) -> Column:
        return F.col("all_direct") | ~touch["is_direct"]

    annotated = with_touches(paths, keep_direct=True).select(
        "row_ord",
        is_all_direct("touches").alias("all_direct"),
        F.transform("touches", annotate_touch).alias("touches"),
    )
    classified = annotated.select(
        "row_ord",
        F.filter("touches", is_attributable).alias("kept"),
        F.filter("touches", lambda touch: ~is_attributable(touch)).alias("removed"),
    )
    exploded = classified.withColumn("n_kept", F.size("kept")).select(
        "row_ord",
        "n_kept",
        F.posexplode(F.concat("kept", "removed")).alias("index", "touch"),
    )
    position = F.col("index") + 1
    n_kept = F.col("n_kept")
    role = (
        F.when(position > n_kept, "removed")
        .when(n_kept == 1, "only")
        .when(position == 1, "first")
        .when(position == n_kept, "last")
        .otherwise("middle")
    )
    kept_no = F.when(position <= n_kept, position)
    return exploded.select(
        "row_ord", "touch.*", kept_no.alias("kept_no"), role.alias("touch_role")
    )
