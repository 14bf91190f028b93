"""Sequential pattern mining over the mediums of conversion paths, with gaps allowed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.functions.paths import join_nodes
from pathspan.operators.skew import broadcast_if_small
from pathspan.plans.attribution.credit import get_attributable_path_facts
from pathspan.workspace import checkpoint, materialize_to_parquet


def mine_frequent_sequences(paths: DataFrame, min_percent: int = 3) -> DataFrame:
    """Find all patterns, of any length, that occur in at least ``min_percent`` percent of paths.

    Patterns grow by one medium per pass, as in Pei et al., "PrefixSpan" (2001). Infrequent mediums
    are pruned first, and identical pruned paths are stored once as a weighted row. A match holds
    only the path ID, the pattern, and the end offset of the pattern's earliest occurrence.
    """
    by_sequence = get_attributable_path_facts(
        paths, F.col("touches.medium").alias("mediums")
    ).groupBy("mediums")
    distinct_paths = checkpoint(
        by_sequence.agg(F.min("row_ord").alias("path"), F.count("*").alias("paths"))
    )
    total_paths = distinct_paths.agg(F.sum("paths")).first()[0] or 0

    def find_frequent(df: DataFrame, key: str) -> DataFrame:
        support = df.groupBy(key).agg(F.sum("paths").alias("n_paths"))
        return checkpoint(
            support.filter(F.col("n_paths") * 100 >= total_paths * min_percent)
        )

    path_mediums = distinct_paths.withColumn(
        "medium", F.explode(F.array_distinct("mediums"))
    )
    pruned = materialize_to_parquet(
        _prune_paths(distinct_paths, find_frequent(path_mediums, "medium")),
        "medium-paths",
    )
    empty_pattern = F.array().cast("array<string>")
    matches = pruned.select(
        "path", empty_pattern.alias("pattern"), F.lit(0).alias("offset")
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = checkpoint(_extend_patterns(matches.join(pruned, "path")))
        levels.append(find_frequent(candidates, "pattern"))
        matches = candidates.drop("paths").join(
            broadcast_if_small(levels[-1]), "pattern", "left_semi"
        )
    return reduce(DataFrame.union, levels).select(
        join_nodes("pattern").alias("pattern"),
        F.size("pattern").alias("pattern_length"),
        "n_paths",
        (F.col("n_paths") / total_paths).alias("support"),
    )


def _prune_paths(paths: DataFrame, frequent_mediums: DataFrame) -> DataFrame:
    """Keep only ``frequent_mediums`` in each path, then merge duplicates and sum their counts."""
    touches = paths.select(
        "path", "paths", F.posexplode("mediums").alias("place", "medium")
    )
    by_path = touches.join(
        broadcast_if_small(frequent_mediums), "medium", "left_semi"
    ).groupBy("path", "paths")
    ordered_mediums = F.sort_array(F.collect_list(F.struct("place", "medium")))[
        "medium"
    ]
    by_sequence = by_path.agg(ordered_mediums.alias("mediums")).groupBy("mediums")
    return by_sequence.agg(F.min("path").alias("path"), F.sum("paths").alias("paths"))


def _extend_patterns(matches: DataFrame) -> DataFrame:
    """Extend each pattern by each medium in its suffix, advancing past the first occurrence."""
    suffixes = matches.withColumn(
        "rest", F.slice("mediums", F.col("offset") + 1, F.size("mediums"))
    )
    return suffixes.withColumn("medium", F.explode(F.array_distinct("rest"))).select(
        "path",
        "paths",
        F.array_append("pattern", F.col("medium")).alias("pattern"),
        (F.col("offset") + F.array_position("rest", F.col("medium")))
        .cast("int")
        .alias("offset"),
    )
