"""Cluster sites into peer groups by the mix of mediums in their conversion paths."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathspan.operators.groups import with_group_totals
from pathspan.operators.ordered import with_row_number
from pathspan.operators.skew import null_safe_join
from pathspan.schemas import build_schema
from pathspan.workspace import checkpoint

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_NUM_INITIALIZATIONS = 4


def assign_peer_groups(
    paths: DataFrame, num_clusters: int = 4, min_nodes: int = 100
) -> DataFrame:
    """Assign each site a ``peer_group`` and compute its Euclidean ``distance`` to the centroid.

    Features are each medium's share of the site's path nodes. Sites are weighted equally, and
    those with fewer than ``min_nodes`` nodes are excluded.
    """
    nodes = paths.select("website", F.explode("medium_path").alias("medium")).dropna()
    counts = nodes.groupBy("website", "medium").count()
    with_totals = with_group_totals(counts, ["website"], n_nodes=F.sum("count"))
    share = F.col("count") / F.col("n_nodes")
    medium_shares = checkpoint(
        with_totals.filter(F.col("n_nodes") >= min_nodes).withColumn("share", share)
    )
    assignments = _cluster_sites(medium_shares, num_clusters)

    members = medium_shares.join(assignments, "website")
    sizes = assignments.groupBy("peer_group").agg(F.count("*").alias("sites"))
    sums = members.groupBy("peer_group", "medium").agg(F.sum("share").alias("total"))
    centroids = sums.join(sizes, "peer_group").withColumn(
        "mean", F.col("total") / F.col("sites")
    )
    mean = F.col("mean")
    centroids = with_group_totals(centroids, ["peer_group"], all_squares=F.sum(mean**2))
    # A medium missing from a site has a share of zero, so it contributes the squared group mean.
    missing_squares = F.greatest(F.max("all_squares") - F.sum(mean**2), F.lit(0.0))
    distance = F.sqrt(F.sum((F.col("share") - mean) ** 2) + missing_squares)
    joined = null_safe_join(members, centroids, ["peer_group", "medium"])
    return joined.groupBy("website", "n_nodes", "peer_group").agg(
        distance.alias("distance")
    )


def _cluster_sites(medium_shares: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each ``website`` a ``peer_group`` using k-means, with one feature per medium."""
    mediums = with_row_number(
        medium_shares.select("medium").distinct(), ["medium"], "number"
    )
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("number") - 1).alias("index"), "share"))
    )
    sites = null_safe_join(medium_shares, mediums, ["medium"]).groupBy("website")
    features = _sparse_vector(mediums.count(), entries["index"], entries["share"])
    site_features = sites.agg(features.alias("features"))
    site_features = checkpoint(site_features.sortWithinPartitions("website"))

    num_clusters = (
        site_features.select("features").distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return site_features.select("website", F.lit(0).alias("peer_group"))
    kmeans = KMeans(
        k=num_clusters, predictionCol="peer_group", maxIter=100, tol=1e-9, solver="row"
    )
    kmeans.setInitSteps(num_clusters)
    models = [
        kmeans.setSeed(seed).fit(site_features) for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(site_features).select("website", "peer_group")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column by parsing JSON, the only built-in way to create one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), build_schema(vector=VectorUDT()))[
        "vector"
    ]
