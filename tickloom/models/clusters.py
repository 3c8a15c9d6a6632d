"""K-means clustering of stocks by intraday volume profile."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.functions.clock import SLOTS_PER_DAY
from tickloom.operators.market import aggregate_slot_activity
from tickloom.session import run_concurrently
from tickloom.sources.scratch import materialize, materialize_with_metrics

# Each k-means iteration lowers the cost, so it converges without an iteration limit.
_UNBOUNDED_ITERATIONS = 2**31 - 1


class ClusteringResult(NamedTuple):
    """Each symbol's cluster assignment and squared distance to the centroid, and each cluster's mean profile."""

    members: DataFrame
    centres: DataFrame


def compute_daily_profiles(bars: DataFrame) -> DataFrame:
    """Compute each symbol's share of volume per 15-minute slot of the day, excluding symbols with no volume."""
    return (
        aggregate_slot_activity(bars)
        .groupBy("symbol")
        .agg(
            *alias_columns(
                volume="sum(total_volume)",
                shares="map_from_entries(collect_list((slot, volume_share)))",
            )
        )
        .filter("volume > 0")
        .selectExpr(
            "symbol",
            "volume AS total_volume",
            f"transform(sequence(0, {SLOTS_PER_DAY - 1}), slot -> coalesce(shares[slot], 0D)) AS profile",
        )
    )


def cluster_profiles(
    bars: DataFrame, n_clusters: int = 4, n_init: int = 4
) -> ClusteringResult:
    """Cluster the symbols' daily profiles with k-means, keeping the best of ``n_init`` random initializations."""
    profiles, metrics = materialize_with_metrics(
        compute_daily_profiles(bars), symbols=F.count("*")
    )
    features = profiles.withColumn("features", array_to_vector("profile"))
    if metrics["symbols"]:
        # Each initialization step finds at least one new centroid if any remain. The row solver handles fewer than k.
        k_means = partial(
            KMeans,
            k=n_clusters,
            initSteps=n_clusters,
            maxIter=_UNBOUNDED_ITERATIONS,
            solver="row",
            predictionCol="cluster_no",
        )
        fit_tasks = [
            partial(k_means(seed=seed).fit, features) for seed in range(n_init)
        ]
        models = run_concurrently(bars.sparkSession, *fit_tasks)
        models.sort(key=lambda model: model.summary.trainingCost)
        assignments = next(filter(_has_no_empty_cluster, models), models[0]).transform(
            features
        )
    else:
        assignments = features.withColumn("cluster_no", F.lit(0))
    centroids = materialize(
        assignments.groupBy("cluster_no").agg(
            *alias_columns(
                symbols="count(*)",
                mean_profile=vector_to_array(Summarizer.mean(F.col("features"))),
            )
        )
    )
    squared_distance = "aggregate(zip_with(profile, mean_profile, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"
    # There is one centroid per cluster, so the broadcast size does not grow with the data.
    members = assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "symbol", "total_volume", "cluster_no", f"{squared_distance} AS distance"
    )
    return ClusteringResult(members, centroids)


def _has_no_empty_cluster(model: KMeansModel) -> bool:
    return all(model.summary.clusterSizes[: len(model.clusterCenters())])
