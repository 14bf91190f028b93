"""Conversion path analysis: frequent routes, path lengths, transitions and source co-occurrence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathspan.functions.paths import collapse_runs, is_direct, join_nodes, node_count
from pathspan.operators.groups import top_per_key, with_group_totals
from pathspan.operators.rows import pairs_within
from pathspan.operators.skew import broadcast_if_small, null_safe_join
from pathspan.plans.attribution.credit import PATH_KEY, get_attributable_path_facts
from pathspan.workspace import checkpoint

_MAX_ROUTE_COUNTERS = 1 << 16


def get_top_routes(paths: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's most common medium sequences, collapsing consecutive duplicates."""
    route = join_nodes(collapse_runs(F.col("medium"))).alias("route")
    with_mediums = get_attributable_path_facts(
        paths, "value", "touches.medium", keep_direct=True
    )
    routes = checkpoint(
        with_mediums.groupBy("website", route).agg(
            F.count("*").alias("conversions"), F.sum("value").alias("revenue")
        )
    )
    sort_order = [F.desc("conversions"), F.desc("revenue"), "route"]
    site_totals = routes.groupBy("website").agg(
        F.sum("conversions").alias("site_paths")
    )
    top_routes = top_per_key(routes, ["website"], sort_order, top_n, "place").join(
        site_totals, "website"
    )
    share = (F.col("conversions") / F.col("site_paths")).alias("site_share")
    return top_routes.select(
        "website", "place", "route", "conversions", "revenue", share
    )


def summarize_path_lengths(paths: DataFrame) -> DataFrame:
    """Aggregate paths by site and length after removing direct touches, and count the removals."""
    touch_counts = get_attributable_path_facts(
        paths,
        "value",
        F.size("touches").alias("full_length"),
        F.size(F.filter("touches", is_direct)).alias("direct"),
        keep_direct=True,
    )
    is_all_direct = F.col("direct") == F.col("full_length")
    n_removed = F.when(is_all_direct, 0).otherwise(F.col("direct"))
    length_totals = touch_counts.groupBy(
        "website", (F.col("full_length") - n_removed).alias("path_length")
    ).agg(
        F.count("*").alias("conversions"),
        F.sum("value").alias("revenue"),
        F.count_if(is_all_direct).alias("all_direct"),
        F.sum(n_removed).alias("direct_removed"),
    )
    site_window = Window.partitionBy("website")
    n_paths = F.sum("conversions")
    share = n_paths.over(site_window.orderBy("path_length")) / n_paths.over(site_window)
    return length_totals.withColumn("cumulative_share", share)


def explode_path_transitions(
    paths: DataFrame, field: str, keep_direct: bool = False
) -> DataFrame:
    """Explode attributable paths into one row per transition between their touches' ``field``.

    A null ``from_node`` marks the start of a path and a null ``to_node`` marks the conversion.
    Duplicate transitions within a path are flagged ``is_repeat``, except for one occurrence. The
    flag is computed from the path's own array, so counting distinct paths per transition needs no
    per-path aggregation state.
    """
    to_nodes = F.array_append(F.col(f"touches.{field}"), F.lit(None))
    nodes = get_attributable_path_facts(
        paths, to_nodes.alias("nodes"), keep_direct=keep_direct
    )

    def build_transition(node: Column, position: Column) -> Column:
        return F.struct(
            F.get("nodes", position - 1).alias("from_node"), node.alias("to_node")
        )

    sorted_steps = nodes.select(
        *PATH_KEY, F.sort_array(F.transform("nodes", build_transition)).alias("steps")
    )
    exploded = sorted_steps.select(
        "*", F.posexplode_outer("steps").alias("place", "step")
    )
    is_repeat = F.col("step").eqNullSafe(F.get("steps", F.col("place") - 1))
    return exploded.select(*PATH_KEY, "step.*", is_repeat.alias("is_repeat"))


def compute_source_transitions(paths: DataFrame) -> DataFrame:
    """Compute source-to-source transition counts and probabilities for converting visitors."""
    by_transition = explode_path_transitions(paths, "source", keep_direct=True).groupBy(
        "from_node", "to_node"
    )
    n_paths = F.count_if(~F.col("is_repeat"))
    transitions = checkpoint(
        by_transition.agg(F.count("*").alias("n_steps"), n_paths.alias("n_paths"))
    )
    step_kind = F.when(F.isnull("from_node"), "start").when(
        F.isnull("to_node"), "conversion"
    )
    return with_group_totals(
        transitions, ["from_node"], leaving=F.sum("n_steps")
    ).select(
        step_kind.otherwise("next").alias("step_kind"),
        F.col("from_node").alias("from_source"),
        F.col("to_node").alias("to_source"),
        "n_steps",
        "n_paths",
        (F.col("n_steps") / F.col("leaving")).alias("probability"),
    )


def source_pair_lift(paths: DataFrame, min_paths: int = 5) -> DataFrame:
    """Compute the lift of source pairs that co-occur in at least ``min_paths`` paths.

    Paths with the same source set are aggregated first, and sources below the minimum support are
    pruned. Pairs are generated only within each pruned set, and the pairs of a large set are
    distributed across tasks.
    """
    sources = F.sort_array(F.array_distinct("touches.source")).alias("sources")
    by_source_set = get_attributable_path_facts(paths, sources).groupBy("sources")
    source_sets = checkpoint(
        by_source_set.agg(F.min("row_ord").alias("set_id"), F.count("*").alias("paths"))
    )
    members = source_sets.select(
        "set_id", "paths", F.explode("sources").alias("source")
    )
    support = members.groupBy("source").agg(F.sum("paths").alias("support"))
    frequent_sources = broadcast_if_small(
        checkpoint(support.filter(F.col("support") >= min_paths))
    )
    pruned_sets = (
        null_safe_join(members, frequent_sources, ["source"])
        .groupBy("set_id", "paths")
        .agg(
            F.sort_array(F.collect_list(F.struct("source", "support"))).alias("members")
        )
    )
    pairs = (
        pairs_within(pruned_sets, "members")
        .select("paths", "a.*", "b.*")
        .toDF("paths", "source_a", "paths_a", "source_b", "paths_b")
        .groupBy("source_a", "source_b", "paths_a", "paths_b")
        .agg(F.sum("paths").alias("paths_both"))
        .filter(F.col("paths_both") >= min_paths)
    )
    total_paths = source_sets.agg(F.sum("paths")).scalar()
    lift = F.col("paths_both") / F.col("paths_a") * total_paths / F.col("paths_b")
    pair_counts = pairs.select(
        "source_a", "source_b", "paths_both", "paths_a", "paths_b"
    )
    return pair_counts.withColumn("lift", lift)


def find_frequent_routes(paths: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Find the full source paths that make up at least ``1 / inverse_support`` of non-empty paths.

    Counting every distinct route would shuffle most of the table, so the first pass counts rows in
    a fixed number of hash buckets. A bucket's count is an upper bound for each route in it, so the
    second pass counts only the routes in frequent buckets, with no false negatives.
    """
    non_empty_paths = paths.filter(node_count("source_path") > 0)
    routes = non_empty_paths.select(join_nodes("source_path").alias("route"))
    bucket = F.pmod(F.xxhash64("route"), F.lit(_MAX_ROUTE_COUNTERS))
    bucket_counts = routes.withColumn("counter", bucket).rollup("counter").count()
    # The grand total sorts first, and at most inverse_support buckets can meet the threshold.
    top_buckets = dict(
        bucket_counts.orderBy(F.desc("count")).limit(inverse_support + 1).collect()
    )
    total = top_buckets.pop(None, 0)
    frequent_buckets = [
        index
        for index, n_rows in top_buckets.items()
        if n_rows * inverse_support >= total
    ]
    route_counts = routes.filter(bucket.isin(frequent_buckets)).groupBy("route").count()
    return route_counts.filter(F.col("count") * inverse_support >= total).select(
        "route",
        F.col("count").alias("approx_count"),
        F.lit(total).cast("bigint").alias("n_total"),
    )
