"""Cluster areas by their daily head count profile, e.g. into office, residential, park and nightlife areas."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areapulse.feeds import AREA_COLUMN, POPULATION
from areapulse.functions.clock import hour_of_day
from areapulse.plans.population import hourly_head_counts
from areapulse.session import cached, map_in_parallel
from areapulse.sources.inputs import read_bronze
from areapulse.sources.scratch import checkpoint

_SEEDS = (1, 2, 3)
_PROFILE_DIGITS = 9
_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 2


def daily_profiles(population: DataFrame) -> DataFrame:
    """Return mean head counts by hour of day, normalized to a mean of 1, for each area with data for all 24 hours."""
    hourly_means = (
        hourly_head_counts(population)
        .groupBy(AREA_COLUMN, hour_of_day(F.col("hour")).alias("hour_of_day"))
        .agg(F.avg("people").alias("mean"), F.count("*").alias("readings"))
    )
    area_means = hourly_means.groupBy(AREA_COLUMN).agg(
        F.sum("readings").alias("readings"),
        F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"].alias(
            "means"
        ),
        F.avg("mean").alias("level"),
    )
    profile = F.transform(
        "means", lambda mean: F.round(mean / F.col("level"), _PROFILE_DIGITS)
    )
    return area_means.filter(F.size("means") == 24).select(
        AREA_COLUMN, "readings", profile.alias("profile")
    )


def cluster_daily_profiles(population: DataFrame, clusters: int = 4) -> DataFrame:
    """Assign a ``cluster_no`` to each area that has a daily profile, using the best of several k-means runs."""
    profiles = checkpoint(daily_profiles(population))
    num_profiles = profiles.count()
    if num_profiles == 0:
        return profiles.select(AREA_COLUMN, "readings", F.lit(0).alias("cluster_no"))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))

    # K-means initialization samples each partition. Partitioning and sorting based only on the profiles
    # keeps results deterministic, regardless of the Spark cluster and the input file layout.
    num_partitions = _MIN_TASKS + num_profiles // _PROFILES_PER_TASK
    with cached(
        features_df.repartition(num_partitions, AREA_COLUMN)
        .sortWithinPartitions(AREA_COLUMN)
        .select("features")
    ) as training:
        models = map_in_parallel(
            population.sparkSession, partial(_fit_kmeans, training, clusters), _SEEDS
        ).values()
    best_model = min(
        models,
        key=lambda model: (
            -len(model.clusterCenters()),
            round(model.summary.trainingCost / num_profiles, 9),
        ),
    )
    return best_model.transform(features_df).select(
        AREA_COLUMN, "readings", "cluster_no"
    )


def _fit_kmeans(training: DataFrame, clusters: int, seed: int) -> KMeansModel:
    return KMeans(k=clusters, seed=seed, initSteps=4, predictionCol="cluster_no").fit(
        training
    )


def run_cluster_area_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the areas into four clusters by their daily head count profile."""
    return cluster_daily_profiles(read_bronze(spark, data_dir, POPULATION))
