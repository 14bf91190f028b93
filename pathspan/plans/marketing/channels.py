"""Channel attribution reports: totals, model and weight comparisons, trends and tagging alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.credit import STANDARD_WEIGHTS, Weights, credit_fraction
from pathspan.functions.dates import Period
from pathspan.functions.paths import CHANNEL, drop_direct_touches, is_all_direct
from pathspan.operators.intervals import explode_days
from pathspan.plans.attribution.credit import (
    PATH_KEY,
    channel_credit,
    exact_credit,
    explode_touches,
    get_attributable_path_facts,
    get_attributable_paths,
    position_counts,
)
from pathspan.workspace import checkpoint

WEIGHT_SCENARIOS = (
    Weights(30, 30, 40),
    Weights(40, 20, 40),
    Weights(50, 30, 20),
    Weights(20, 60, 20),
    Weights(10, 30, 60),
)


def build_medium_paths(paths: DataFrame) -> DataFrame:
    """Return attributable paths with their ``value``, keeping only the medium in ``touches``."""
    mediums = F.arrays_zip(F.col("touches.medium").alias("medium"))
    return get_attributable_path_facts(paths, "value", mediums.alias("touches"))


def aggregate_position_totals(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate counts and path values for all, first and last touches, per key and path length.

    These exact sums are sufficient for any weights, so credit can be computed after the shuffle.
    """
    position = F.col("position")
    value = F.col("value")
    is_last = position == F.col("path_length") - 1
    grouped = explode_touches(paths).groupBy(*keys, "path_length")
    return grouped.agg(
        *position_counts(),
        F.sum(value).alias("touched_value"),
        F.sum(F.when(position == 0, value).otherwise(0)).alias("opened_value"),
        F.sum(F.when(is_last, value).otherwise(0)).alias("closed_value"),
    )


def attributed_conversions(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Sum unrounded credit over ``aggregate_position_totals`` output."""
    numerator, denominator = exact_credit(weights)
    return F.sum(numerator / denominator)


def attributed_revenue(weights: Weights = STANDARD_WEIGHTS) -> Column:
    """Sum unrounded credit weighted by order value over ``aggregate_position_totals`` output."""
    values = (
        F.col(f"{role}_value").cast("double")
        for role in ("touched", "opened", "closed")
    )
    numerator, denominator = credit_fraction(F.col("path_length"), *values, weights)
    return F.sum(numerator / denominator)


def roll_up_revenue(paths: DataFrame, weights: Weights = STANDARD_WEIGHTS) -> DataFrame:
    """Roll up attributed conversions and revenue by site, medium, source and campaign.

    Each path has one representative channel row per rollup group. This reduces the distinct path
    count to a plain count at every depth, so subtotals can be derived from the finest grain.
    """
    levels = ("medium", "source", "campaign")
    shares = channel_credit(
        get_attributable_paths(paths), [*PATH_KEY, "value"], weights
    )
    path_window = Window.partitionBy(*PATH_KEY).orderBy(*levels)
    prev_medium, prev_source = (F.lag(level).over(path_window) for level in levels[:2])
    new_group_depth = (
        F.when(prev_medium.isNull(), 0)
        .when(prev_medium != F.col("medium"), 1)
        .when(prev_source != F.col("source"), 2)
        .otherwise(3)
    )
    share = F.col("revenue_proportion")
    leaf_totals = (
        shares.withColumn("opens_depth", new_group_depth)
        .groupBy("website", *levels, "opens_depth")
        .agg(
            F.count("*").alias("paths"),
            F.sum(share).alias("conversions"),
            F.sum(share * F.col("value")).alias("revenue"),
        )
    )
    depth = F.col("depth")
    depths = F.sequence(F.lit(0), F.lit(len(levels)))
    grouped = leaf_totals.withColumn("depth", F.explode(depths)).groupBy(
        "website",
        "depth",
        *[
            F.when(depth > index, F.col(level)).alias(level)
            for index, level in enumerate(levels)
        ],
    )
    return grouped.agg(
        F.sum(F.when(F.col("opens_depth") <= depth, F.col("paths"))).alias(
            "transactions"
        ),
        F.sum("conversions").cast("decimal(20,5)").alias("conversions"),
        F.sum("revenue").cast("decimal(30,7)").alias("revenue"),
    )


def compare_attribution_models(
    paths: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute credit per source and medium under five attribution models in a single pass."""
    touches = explode_touches(get_attributable_paths(paths))
    channels = touches.groupBy(*PATH_KEY, "path_length", *CHANNEL).agg(
        *position_counts()
    )
    counts = channels.withColumn(
        "channels", F.count("*").over(Window.partitionBy(*PATH_KEY))
    )
    return counts.groupBy("source", "medium").agg(
        F.sum("opens").alias("first_touch"),
        F.sum("closes").alias("last_touch"),
        F.sum(F.col("n_touches") / F.col("path_length")).alias("linear"),
        F.sum(1 / F.col("channels")).alias("equal_channel"),
        attributed_conversions(weights).alias("position_based"),
    )


def compute_weight_sensitivity(
    paths: DataFrame, scenarios: Sequence[Weights] = WEIGHT_SCENARIOS
) -> DataFrame:
    """Compute credit per medium for each weight scenario, with and without direct touches."""
    touches = F.col("touches")
    variants = get_attributable_paths(paths, keep_direct=True).select(
        "value",
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("direct_removed"), touches),
                F.struct(
                    F.lit(True).alias("direct_removed"),
                    drop_direct_touches(touches).alias("touches"),
                ),
            )
        ),
    )
    metrics = [
        F.struct(
            F.lit(str(weights)).alias("weights"),
            attributed_conversions(weights).alias("conversions"),
            attributed_revenue(weights).alias("revenue"),
        )
        for weights in scenarios
    ]
    keys = ["direct_removed", "medium"]
    totals = (
        aggregate_position_totals(variants, keys)
        .groupBy(*keys)
        .agg(F.array(*metrics).alias("all"))
    )
    return totals.select(*keys, F.inline("all")).select(
        "weights", *keys, "conversions", "revenue"
    )


def count_assisted_conversions(paths: DataFrame) -> DataFrame:
    """Count last-touch and assisted conversions per channel, with their order values."""
    touches = explode_touches(get_attributable_paths(paths))
    channels = touches.groupBy(*PATH_KEY, "value", *CHANNEL).agg(*position_counts())
    roles = {
        "closed": F.col("closes") == 1,
        "assisted": F.col("n_touches") > F.col("closes"),
    }
    totals = channels.groupBy(*CHANNEL).agg(
        *[F.count_if(condition).alias(role) for role, condition in roles.items()],
        *[
            F.sum(F.when(condition, F.col("value")).otherwise(0)).alias(f"{role}_value")
            for role, condition in roles.items()
        ],
    )
    return totals.withColumn("assist_ratio", F.try_divide("assisted", "closed"))


def medium_credit_trend(
    paths: DataFrame, weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Compute daily credit per medium, with trailing 7-day, prior 7-day and running totals."""
    keys = ["medium", "ga_date"]
    totals = aggregate_position_totals(build_medium_paths(paths), keys)
    daily = checkpoint(
        totals.groupBy(*keys).agg(attributed_conversions(weights).alias("credit"))
    )
    date_range = Period(
        *[daily.agg(agg_fn("ga_date")).scalar() for agg_fn in (F.min, F.max)]
    )
    mediums = daily.select("medium").distinct().withColumns(date_range.columns())
    daily_filled = (
        explode_days(mediums, "ga_date").join(daily, keys, "left").fillna(0.0)
    )

    def sum_credit(start: int, end: int) -> Column:
        window = Window.partitionBy("medium").orderBy("ga_date").rowsBetween(start, end)
        return F.coalesce(F.sum("credit").over(window), F.lit(0.0))

    return daily_filled.withColumns(
        {
            "last_7_days": sum_credit(-6, 0),
            "previous_7_days": sum_credit(-13, -7),
            "running_credit": sum_credit(Window.unboundedPreceding, 0),
        }
    )


def flag_direct_share_spikes(
    paths: DataFrame,
    baseline_days: int = 28,
    min_conversions: int = 3,
    min_baseline: int = 20,
) -> DataFrame:
    """Flag site-days whose all-direct share is 50+ percentage points above a trailing baseline."""
    flagged = get_attributable_path_facts(
        paths, is_all_direct("touches").alias("direct"), keep_direct=True
    )
    counts = flagged.groupBy("website", "ga_date").agg(
        F.count("*").alias("conversions"), F.count_if("direct").alias("all_direct")
    )
    site_window = Window.partitionBy("website").orderBy(F.unix_date("ga_date"))
    baseline_window = site_window.rangeBetween(-baseline_days, -1)
    metrics = ("conversions", "all_direct")
    with_baseline = counts.withColumns(
        {
            f"base_{name}": F.coalesce(F.sum(name).over(baseline_window), F.lit(0))
            for name in metrics
        }
    )
    # Cross-multiply the fractions as decimals to keep the comparison exact.
    total, direct, base_total, base_direct = (
        F.col(prefix + name).cast("decimal(18,0)")
        for prefix in ("", "base_")
        for name in metrics
    )
    is_spike = 2 * (direct * base_total - base_direct * total) >= total * base_total
    has_min_volume = (total >= min_conversions) & (base_total >= min_baseline)
    return with_baseline.withColumn("alert", has_min_volume & is_spike)
