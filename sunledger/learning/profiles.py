"""Build each site's daily production profile and cluster sites with similar profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import utc_hour
from sunledger.functions.measures import EPSILON
from sunledger.session import checkpoint

HOURS_PER_DAY = 24
# Solar time shifts by four minutes per degree of longitude.
_SECONDS_PER_DEGREE = 240
_FIRST_PASSES = 300
_MAX_STARTS = 10


def build_solar_profiles(power_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Return a ``profile`` for each site with a longitude: the fraction of its positive power in each solar hour."""
    # Aggregate across devices first, so a site with thousands of them does not become a hot key in the join.
    site_power_df = (
        power_df.where("value > 0")
        .groupBy("timestamp_utc", "site_id")
        .agg(F.sum("value").alias("watts"))
    )
    solar_time = F.expr(
        f"timestamp_micros(unix_micros(timestamp_utc) + bigint(rint(longitude * {_SECONDS_PER_DEGREE}e6)))"
    )
    return (
        site_power_df.join(sites.select("site_id", "longitude").dropna(), "site_id")
        .groupBy("site_id", utc_hour(solar_time).alias("hour"))
        .agg(F.sum("watts").alias("watts"))
        .groupBy("site_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "watts"))).alias(
                "by_hour"
            ),
            F.sum("watts").alias("total"),
        )
        .selectExpr(
            "site_id",
            f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(by_hour[hour], 0) / total) AS profile",
        )
    )


def cluster_profiles(profiles_df: DataFrame, k: int = 4) -> DataFrame:
    """Cluster profiles with k-means, adding ``cluster_id`` and the ``distance`` to the cluster centroid.

    ``k`` is capped at the number of distinct profiles, and clusters are numbered by their minimum ``site_id``.
    A result is accepted only if no cluster is empty and every site is nearest to its own centroid. Otherwise
    k-means restarts with twice the iterations, and ``RuntimeError`` is raised after ``_MAX_STARTS`` attempts.
    """
    features_df = checkpoint(profiles_df).withColumn(
        "features", array_to_vector("profile")
    )
    distinct_profiles_df = checkpoint(
        features_df.groupBy("profile").agg(F.count("*").alias("n_sites"))
    ).withColumn("features", array_to_vector("profile"))
    k = min(k, distinct_profiles_df.count())
    for attempt in range(_MAX_STARTS):
        if k > 1:
            k_means = KMeans(
                k=k,
                weightCol="n_sites",
                initSteps=k,
                maxIter=_FIRST_PASSES << attempt,
                tol=1e-12,
            )
            predictions_df = (
                k_means.setSeed(attempt)
                .fit(distinct_profiles_df)
                .transform(features_df)
            )
        else:
            predictions_df = features_df.withColumn("prediction", F.lit(0))
        clustered_df = _with_centroid_distances(predictions_df)
        if clustered_df.where(
            f"size(distances) < {k} OR distance > array_min(distances) + {EPSILON}"
        ).isEmpty():
            return clustered_df.drop("distances")
    raise RuntimeError(
        f"k-means found no stable split into {k} clusters in {_MAX_STARTS} starts"
    )


def _with_centroid_distances(predictions_df: DataFrame) -> DataFrame:
    """Add each site's ``cluster_id``, ``distance`` to its own centroid, and ``distances`` to all centroids."""
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    clusters = predictions_df.groupBy("prediction").agg(
        F.min("site_id").alias("first_site"), mean_profile.alias("mean")
    )
    clusters = sorted(clusters.collect(), key=lambda cluster: cluster.first_site)
    labels = F.lit([cluster.prediction for cluster in clusters]).cast("array<int>")
    centroids = F.lit([cluster.mean for cluster in clusters]).cast(
        "array<array<double>>"
    )

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    cluster_id = (F.array_position(labels, F.col("prediction")) - 1).cast("int")
    distances_df = predictions_df.withColumns(
        {"cluster_id": cluster_id, "distances": F.transform(centroids, distance_to)}
    )
    return distances_df.selectExpr(
        "site_id",
        "profile",
        "cluster_id",
        "distances[cluster_id] AS distance",
        "distances",
    )
