"""Estimation of each site's first, middle and last touch weights from its order values.

Only converting paths are recorded, so the data can explain order value but not conversion itself.
Single-touch paths isolate each medium's effect on order value. In multi-touch paths, a position's
weight is the coefficient of its medium's effect in a regression on log order value. Two-touch
paths split the middle weight proportionally between first and last, which scales both up.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.functions.credit import STANDARD_WEIGHTS
from pathspan.operators.groups import with_group_totals
from pathspan.operators.skew import broadcast_if_small, null_safe_join
from pathspan.plans.attribution.credit import get_attributable_path_facts
from pathspan.workspace import checkpoint

POSITIONS = ("first", "middle", "last")

# Prior standard deviation of a site's weights around the global weights.
_WEIGHT_SPREAD = 0.15

# Prior strength: at this many single-touch orders, a medium's effect is shrunk by half.
_EFFECT_PRIOR_ORDERS = 10

_MOMENTS = {
    f"{a}_{b}": (a, b)
    for a, b in combinations_with_replacement((*POSITIONS, "log_value"), 2)
}
_SUM_COLUMNS = ("n_paths", *_MOMENTS, *[f"pair_{name}" for name in _MOMENTS])

# The two-touch scale factor depends on the weights, so the two are updated alternately.
_NUM_ITERATIONS = 4
_MAX_PAIR_SCALE = 10.0


def learn_position_weights(paths: DataFrame) -> DataFrame:
    """Fit each site's three position weights, which are non-negative and sum to 1.

    ``n_paths`` is the site's sample size: positive-value orders with two or more touches. Ridge
    regression shrinks each site towards the global weights, and those towards the standard
    weights, so a site with no such orders gets the global weights.
    """
    positive_orders = get_attributable_path_facts(
        paths, "touches.medium", F.log("value").alias("log_value")
    ).dropna()
    orders = checkpoint(
        positive_orders.select("row_ord", "website", "medium", "log_value")
    )
    site_moments = (
        paths.select("website")
        .distinct()
        .join(_compute_site_moments(orders), "website", "left")
    )
    site_moments = checkpoint(site_moments.fillna(0))

    pooled = site_moments.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    noise_variance = F.try_divide("log_value_log_value", "n_paths")
    pooled = pooled.withColumn(
        "pull", F.greatest(noise_variance / _WEIGHT_SPREAD**2, F.lit(1e-6))
    )
    standard_weights = [
        getattr(STANDARD_WEIGHTS, position) / 100 for position in POSITIONS
    ]
    ridge_penalty, *global_slopes = (
        _fit_nonnegative_slopes(pooled.fillna(0), standard_weights)
        .select("pull", *POSITIONS)
        .first()
    )

    fitted = _fit_nonnegative_slopes(
        site_moments.withColumn("pull", F.lit(ridge_penalty)), global_slopes
    )
    slope_sum = sum(F.col(position) for position in POSITIONS)
    weights = [
        F.coalesce(F.try_divide(position, slope_sum), F.lit(fallback)).alias(
            f"{position}_weight"
        )
        for position, fallback in zip(POSITIONS, standard_weights)
    ]
    return fitted.select("website", "n_paths", *weights)


def _estimate_medium_effects(orders: DataFrame) -> DataFrame:
    """Estimate each medium's effect on log value from single-touch orders, centred by site."""
    medium_stats = (
        orders.filter(F.size("medium") == 1)
        .groupBy("website", F.col("medium")[0].alias("medium"))
        .agg(F.count("*").alias("n"), F.sum("log_value").alias("total"))
    )
    with_site_mean = with_group_totals(
        medium_stats, ["website"], site_mean=F.sum("total") / F.sum("n")
    )
    residual_sum = F.sum(F.col("total") - F.col("n") * F.col("site_mean"))
    effect = residual_sum / (F.sum("n") + _EFFECT_PRIOR_ORDERS)
    return with_site_mean.groupBy("medium").agg(effect.alias("effect"))


def _compute_site_moments(orders: DataFrame) -> DataFrame:
    """Sum the cross-products of position effects and log value over each site's multi-touch paths.

    Values are centred within each path length to control for longer paths having larger orders.
    """
    path_columns = ["row_ord", "website", "length", "log_value"]
    multi_touch = orders.withColumn("length", F.size("medium")).filter("length >= 2")
    touches = multi_touch.select(
        *path_columns, F.posexplode("medium").alias("position", "medium")
    )
    effects = broadcast_if_small(checkpoint(_estimate_medium_effects(orders)))
    with_effects = null_safe_join(touches, effects, ["medium"], "left").fillna(
        0, "effect"
    )
    is_first = F.col("position") == 0
    is_last = F.col("position") == F.col("length") - 1
    position_filters = dict(zip(POSITIONS, (is_first, ~is_first & ~is_last, is_last)))
    examples = with_effects.groupBy(*path_columns).agg(
        *[
            F.avg(F.when(condition, F.col("effect"))).alias(name)
            for name, condition in position_filters.items()
        ]
    )
    moments_by_length = (
        examples.fillna(0, "middle")
        .groupBy("website", "length")
        .agg(
            F.count("*").alias("n_paths"),
            *[
                (F.covar_pop(*pair) * F.count("*")).alias(name)
                for name, pair in _MOMENTS.items()
            ],
        )
    )
    is_two_touch = F.col("length") == 2
    return moments_by_length.groupBy("website").agg(
        F.sum("n_paths").alias("n_paths"),
        *[F.sum(F.when(~is_two_touch, F.col(name))).alias(name) for name in _MOMENTS],
        *[
            F.sum(F.when(is_two_touch, F.col(name))).alias(f"pair_{name}")
            for name in _MOMENTS
        ],
    )


def _fit_nonnegative_slopes(moments: DataFrame, prior: list[float]) -> DataFrame:
    """Add the three position slopes fitted to each row's moments, clipped at zero."""
    fitted = moments.withColumns(
        {name: F.lit(slope) for name, slope in zip(POSITIONS, prior)}
    )
    scale = 1 + F.try_divide("middle", F.col("first") + F.col("last"))
    slopes = {
        name: F.greatest(slope, F.lit(0.0))
        for name, slope in zip(POSITIONS, _solve_ridge(prior))
    }
    combined_moments = {
        f"all_{name}": F.expr(
            f"{name} + pair_{name} * pow(scale, {2 - pair.count('log_value')})"
        )
        for name, pair in _MOMENTS.items()
    }
    for _ in range(_NUM_ITERATIONS):
        fitted = fitted.withColumn("scale", F.least(scale, F.lit(_MAX_PAIR_SCALE)))
        fitted = fitted.withColumns(combined_moments).withColumns(slopes)
    return fitted


def _solve_ridge(prior: list[float]) -> list[Column]:
    """Solve each row's normal equations, shrinking slopes towards ``prior`` by penalty ``pull``."""

    def build_moment_sql(a: str, b: str) -> str:
        name = f"{a}_{b}" if f"{a}_{b}" in _MOMENTS else f"{b}_{a}"
        return f"(all_{name} + pull)" if a == b else f"all_{name}"

    matrix = [[build_moment_sql(a, b) for b in POSITIONS] for a in POSITIONS]
    rhs = [f"(all_{a}_log_value + pull * {p}D)" for a, p in zip(POSITIONS, prior)]
    # Cramer's rule. The matrix is symmetric, so replacing a row is equivalent to replacing a column.
    return [
        _determinant([*matrix[:index], rhs, *matrix[index + 1 :]])
        / _determinant(matrix)
        for index in range(len(POSITIONS))
    ]


def _determinant(matrix: list[list[str]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return F.expr(
        f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})"
        f" + {c} * ({d} * {h} - {e} * {g})"
    )
