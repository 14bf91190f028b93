"""Per-site order value quantiles, and a model for imputing missing order values."""

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.functions.paths import NODE_LISTS, drop_direct_touches, zip_touches
from pathspan.operators.skew import broadcast_if_small, null_safe_join
from pathspan.plans.attribution.credit import PATH_KEY, deduplicate_paths
from pathspan.workspace import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Prior strength: at this many orders, a site's own mean and the global mean have equal weight.
_SITE_PRIOR_ORDERS = 2

# Paths have a few dozen common terms, so hash collisions are unlikely with this many features.
_NUM_HASH_FEATURES = 1 << 14

_SITE_LEVELS_SCHEMA = "website string, level double"


def estimate_value_quantiles(paths: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each site's order value ``QUANTILES`` to a relative rank error of ``1 / accuracy``.

    The sketches are merged map-side, so no single task has to sort all of a site's values.
    """
    values = deduplicate_paths(
        paths.select(*PATH_KEY, "row_ord", "conversion_value")
    ).dropna()
    estimates = F.percentile_approx(
        "conversion_value", list(QUANTILES.values()), accuracy
    )
    site_stats = values.groupBy("website").agg(
        F.count("*").alias("n_values"), estimates.alias("all")
    )
    quantiles = [
        F.col("all")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return site_stats.select("website", "n_values", *quantiles)


def train_value_model(paths: DataFrame, cutoff_date: date, model_folder: str) -> None:
    """Train and save a model of log order value on positive-value orders before ``cutoff_date``.

    The model is a per-site intercept plus a ridge regression on path features. The intercepts are
    stored in a table rather than as coefficients, so the model scales to any number of sites.
    """
    history = _extract_order_terms(paths.filter(F.col("ga_date") < cutoff_date))
    by_site_and_terms = history.filter("conversion_value > 0").groupBy(
        "website", "ends", "middle"
    )
    log_value_sum = F.sum(F.log("conversion_value"))
    order_stats = checkpoint(
        by_site_and_terms.agg(F.count("*").alias("n"), log_value_sum.alias("total"))
    )
    regression = _fit_path_regression(
        order_stats,
        _estimate_site_levels(order_stats.withColumn("prediction", F.lit(0.0))),
    )
    site_levels = _estimate_site_levels(
        regression.transform(_with_features(order_stats))
    )
    regression.save(f"{model_folder}/regression")
    site_levels.write.parquet(f"{model_folder}/site_levels")


def _estimate_site_levels(order_stats: DataFrame) -> DataFrame:
    """Estimate site intercepts (``level``) from residuals. A null website holds the global one."""
    residual_sum = F.expr("sum(total - n * prediction) AS total")
    site_totals = checkpoint(
        order_stats.rollup("website").agg(residual_sum, F.sum("n").alias("n"))
    )
    global_level = (
        site_totals.filter(F.isnull("website"))
        .agg(F.sum("total") / F.sum("n"))
        .scalar()
    )
    level = (F.col("total") + global_level * _SITE_PRIOR_ORDERS) / (
        F.col("n") + _SITE_PRIOR_ORDERS
    )
    return site_totals.select("website", level.alias("level"))


def _fit_path_regression(
    order_stats: DataFrame, site_levels: DataFrame
) -> LinearRegressionModel:
    """Subtract the site intercepts and regress the residuals on the path terms."""
    with_levels = null_safe_join(
        order_stats, broadcast_if_small(site_levels), ["website"]
    )
    residuals = with_levels.selectExpr(
        "ends", "middle", "n", "total - n * level AS total"
    )
    # Add one all-zero example so that the fit is defined when there is no training data yet.
    zero_example = order_stats.sparkSession.range(1).select(
        F.array(), F.array(), F.lit(1), F.lit(0.0)
    )
    by_terms = residuals.union(zero_example).groupBy("ends", "middle")
    examples = by_terms.agg(
        (F.sum("total") / F.sum("n")).alias("label"), F.sum("n").alias("n")
    )
    estimator = LinearRegression(
        solver="l-bfgs", regParam=0.01, weightCol="n", tol=1e-4
    )
    return estimator.fit(checkpoint(_with_features(examples)))


def predict_values(paths: DataFrame, model_folder: str) -> DataFrame:
    """Compute ``predicted_value`` for each transaction's first path using the saved model.

    Unseen sites fall back to the global intercept, which is stored under a null website.
    """
    regression = LinearRegressionModel.load(f"{model_folder}/regression")
    site_levels = paths.sparkSession.read.schema(_SITE_LEVELS_SCHEMA).parquet(
        f"{model_folder}/site_levels"
    )
    global_level = site_levels.filter(F.isnull("website")).agg(F.max("level")).scalar()
    scored = regression.transform(_with_features(_extract_order_terms(paths)))
    predicted_value = F.exp(
        F.col("prediction") + F.coalesce("level", global_level, F.lit(0.0))
    )
    return null_safe_join(scored, site_levels, ["website"], "left").select(
        "row_ord",
        "website",
        "conversion_value",
        predicted_value.alias("predicted_value"),
    )


def _extract_order_terms(paths: DataFrame) -> DataFrame:
    """Extract ``ends`` (endpoint and length) and ``middle`` (medium) terms per deduplicated path."""
    with_touches = paths.withColumn("touches", zip_touches(*NODE_LISTS))
    with_mediums = with_touches.withColumn(
        "mediums", drop_direct_touches(F.col("touches"))["medium"]
    )
    length = F.size("mediums")
    capped_length = F.least(length, F.lit(3))
    end_terms = F.array(
        F.concat_ws(":", F.lit("first"), capped_length, F.get("mediums", 0)),
        F.concat_ws(":", F.lit("last"), capped_length, F.get("mediums", length - 1)),
        F.concat_ws(":", F.lit("length"), F.round(2 * F.log2(F.size("touches") + 1))),
    )
    middle_terms = F.sort_array(F.slice("mediums", 2, F.greatest(length - 2, F.lit(0))))
    terms = end_terms.alias("ends"), middle_terms.alias("middle")
    return deduplicate_paths(
        with_mediums.select(*PATH_KEY, "row_ord", "conversion_value", *terms)
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Hash terms into a fixed-size feature vector, handling unseen mediums without a vocabulary."""
    stages = (
        HashingTF(
            inputCol="ends", outputCol="end_flags", numFeatures=_NUM_HASH_FEATURES
        ),
        HashingTF(
            inputCol="middle", outputCol="middle_counts", numFeatures=_NUM_HASH_FEATURES
        ),
        Normalizer(inputCol="middle_counts", outputCol="middle_shares", p=1.0),
        VectorAssembler(inputCols=["end_flags", "middle_shares"], outputCol="features"),
    )
    for stage in stages:
        df = stage.transform(df)
    return df
