"""Clustering of series into families by seasonal profile, independent of scale."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.concurrency import side_jobs
from monthline.operators.series import (
    compute_monthly_changes,
    select_monthly_values,
    seasonal_medians,
)
from monthline.operators.small import inline_if_small
from monthline.storage import checkpoint

MIN_CHANGES_PER_SEASON = 3
# Profiles with an L2 norm at or below this are effectively flat and are excluded.
MIN_PROFILE_NORM = 1e-6

_MIN_TASKS = 4
_PROFILES_PER_TASK = 20_000


def _l2_norm(vector: Column | str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Return each series' twelve median monthly changes, normalized to unit length."""
    season_counts = (F.expr(f"count_if(month_no % 12 = {n})") for n in range(12))
    return (
        compute_monthly_changes(select_monthly_values(facts))
        .groupBy("indicador")
        .agg(
            F.count("*").alias("n_changes"),
            F.least(*season_counts).alias("scarcest"),
            seasonal_medians("change").alias("medians"),
        )
        .filter(F.col("scarcest") >= MIN_CHANGES_PER_SEASON)
        .withColumn("length", _l2_norm("medians"))
        .filter(F.col("length") > MIN_PROFILE_NORM)
        .selectExpr(
            "indicador", "n_changes", "transform(medians, x -> x / length) AS profile"
        )
    )


def seasonal_families(
    facts: DataFrame, families: int = 6, attempts: int = 3
) -> DataFrame:
    """Cluster the profiles with k-means and return each one's distance from its centroid.

    K-means can converge to a poor local optimum, so the best of several seeded ``attempts`` is
    kept. Clusters are numbered from 0, ordered by their smallest series name.
    """
    members = _k_means(checkpoint(seasonal_profiles(facts)), families, attempts)
    centroids = members.groupBy("prediction").agg(
        F.min("indicador").alias("least_member"),
        F.array(*(F.expr(f"avg(profile[{n}])") for n in range(12))).alias("centre"),
    )
    inlined = inline_if_small(
        centroids.select("least_member", "prediction", "centre"), limit=families
    )
    sorted_centroids = F.sort_array(inlined.array)
    cluster = (
        F.array_position(sorted_centroids["prediction"], F.col("prediction")) - 1
    ).cast("int")
    offset = F.zip_with(
        "profile", F.get(sorted_centroids, cluster)["centre"], lambda x, mean: x - mean
    )
    return members.select(
        "indicador",
        "n_changes",
        cluster.alias("cluster"),
        _l2_norm(offset).alias("distance"),
    )


def _k_means(profiles: DataFrame, max_clusters: int, attempts: int) -> DataFrame:
    """Fit k-means and add each profile's cluster as ``prediction``."""
    n_profiles, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    k = min(n_distinct, max_clusters)
    if k < 2:
        return profiles.withColumn("prediction", F.lit(0))

    points = profiles.withColumn("features", array_to_vector("profile"))
    # Initialization samples by row position, so partitioning and order must depend only on the
    # data, not on the Spark cluster.
    n_tasks = _MIN_TASKS + n_profiles // _PROFILES_PER_TASK
    repartitioned = points.repartition(n_tasks, "indicador").sortWithinPartitions(
        "profile"
    )
    with side_jobs(profiles.sparkSession) as submit:
        # If a few profiles dominate, an init step may add only one centroid, and Spark needs k.
        estimators = [
            KMeans(k=k, seed=seed, initSteps=k + 2, tol=0.01)
            for seed in range(attempts)
        ]
        futures = [submit(estimator.fit, repartitioned) for estimator in estimators]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points)
