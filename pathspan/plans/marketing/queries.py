"""Entry points that run the marketing reports and models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathspan.plans.marketing import channels, routes, values
from pathspan.plans.marketing.markov import compute_markov_attribution
from pathspan.plans.marketing.peers import assign_peer_groups
from pathspan.plans.marketing.sequences import mine_frequent_sequences
from pathspan.plans.marketing.spellings import (
    merge_campaign_credit,
    group_spelling_variants,
)
from pathspan.plans.marketing.weights import learn_position_weights
from pathspan.sources.inputs import read_input
from pathspan.workspace import new_run_folder

_PREDICTION_START_DATE = date(2025, 1, 1)


def _read_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "conversion_paths")


def channel_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up attributed conversions and revenue by site, medium, source and campaign."""
    return channels.roll_up_revenue(_read_paths(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-touch, last-touch, linear, equal-channel and position-based attribution."""
    return channels.compare_attribution_models(_read_paths(spark, data_dir))


def credit_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how position weights and direct-touch removal affect each medium's credit."""
    return channels.compute_weight_sensitivity(_read_paths(spark, data_dir))


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assisted and last-touch conversions per channel."""
    return channels.count_assisted_conversions(_read_paths(spark, data_dir))


def medium_credit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily credit per medium, with rolling 7-day and running totals."""
    return channels.medium_credit_trend(_read_paths(spark, data_dir))


def direct_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag site-days where a spike in the share of all-direct paths suggests broken tagging."""
    return channels.flag_direct_share_spikes(_read_paths(spark, data_dir))


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common medium sequences per site."""
    return routes.get_top_routes(_read_paths(spark, data_dir))


def path_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversion path lengths and direct touches per site."""
    return routes.summarize_path_lengths(_read_paths(spark, data_dir))


def source_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transitions between consecutive sources in conversion paths."""
    return routes.compute_source_transitions(_read_paths(spark, data_dir))


def source_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of sources that co-occur in a path."""
    return routes.source_pair_lift(_read_paths(spark, data_dir))


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete source paths that account for at least 0.2% of all rows."""
    return routes.find_frequent_routes(_read_paths(spark, data_dir))


def frequent_medium_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential patterns of mediums that occur in at least 3% of paths."""
    return mine_frequent_sequences(_read_paths(spark, data_dir))


def markov_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each site's conversions to mediums by their Markov removal effects."""
    return compute_markov_attribution(_read_paths(spark, data_dir))


def campaign_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each campaign's spelling variants to its canonical spelling."""
    return group_spelling_variants(_read_paths(spark, data_dir))


def campaign_credit_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit per campaign after merging spelling variants."""
    return merge_campaign_credit(_read_paths(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order values per site."""
    return values.estimate_value_quantiles(_read_paths(spark, data_dir))


def conversion_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on pre-2025 orders, then predict order values from 2025 onward."""
    paths = _read_paths(spark, data_dir)
    model_dir = new_run_folder(spark, "value-model")
    values.train_value_model(paths, _PREDICTION_START_DATE, model_dir)
    holdout_paths = paths.filter(F.col("ga_date") >= _PREDICTION_START_DATE)
    return values.predict_values(holdout_paths, model_dir)


def site_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into four peer groups by their mix of mediums."""
    return assign_peer_groups(_read_paths(spark, data_dir))


def learned_position_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each site's first-, middle- and last-touch weights from its order values."""
    return learn_position_weights(_read_paths(spark, data_dir))
