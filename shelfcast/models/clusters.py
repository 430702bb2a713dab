"""Cluster series by weekday demand profile, for shared models and delivery scheduling."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    least,
    lit,
    sqrt,
    transform,
    when,
)

from shelfcast.functions.exact import ratio
from shelfcast.schemas import SERIES_KEY
from shelfcast.workspace import materialize, run_concurrently

WEEKDAYS = range(7)


class Clustering(NamedTuple):
    """``members`` has each series' profile, cluster and distance; ``centres`` has each cluster's size and centroid."""

    members: DataFrame
    centres: DataFrame


def weekday_profiles(daily_df: DataFrame, min_days: int = 4) -> DataFrame:
    """Return each series' mean units per weekday, Monday first, normalized by the average of those means.

    Only series with positive demand and at least ``min_days`` observations of every weekday are included.
    """
    weekday_units = [
        when(F.weekday("sale_date") == weekday, col("units")) for weekday in WEEKDAYS
    ]
    means = col("means")
    total = sum(means[day] for day in WEEKDAYS)
    abs_total = sum(F.abs(means[day]) for day in WEEKDAYS)
    return (
        daily_df.groupBy(*SERIES_KEY)
        .agg(
            least(*map(count, weekday_units)).alias("fewest_days"),
            array(
                *(ratio(F.sum(units), count(units)) for units in weekday_units)
            ).alias("means"),
        )
        # Use a relative tolerance: sales and returns that cancel out leave a rounding error, which is not demand.
        .filter((col("fewest_days") >= min_days) & (total > 1e-14 * abs_total))
        .select(
            *SERIES_KEY,
            transform(means, lambda mean: ratio(mean * len(WEEKDAYS), total)).alias(
                "profile"
            )
        )
    )


def series_clusters(
    daily_df: DataFrame, n_clusters: int = 4, n_init: int = 3, seed: int = 42
) -> Clustering:
    """Run k-means on the weekday profiles and keep the lowest-cost model of ``n_init`` initializations."""
    profiles_df = materialize(weekday_profiles(daily_df)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles_df.isEmpty():
        assigned_df = profiles_df.withColumn("cluster", lit(0))
    else:
        k_means = KMeans(k=n_clusters, predictionCol="cluster", maxIter=100, tol=1e-6)
        fit_tasks = (
            lambda run=run: k_means.fit(profiles_df, {k_means.seed: seed + run})
            for run in range(n_init)
        )
        models = run_concurrently(daily_df.sparkSession, *fit_tasks)
        assigned_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(profiles_df)
    centres_df = assigned_df.groupBy("cluster").agg(
        count("*").alias("series_count"),
        array(*(avg(col("profile")[day]) for day in WEEKDAYS)).alias("centre"),
    )
    distance = sqrt(
        sum((col("profile")[day] - col("centre")[day]) ** 2 for day in WEEKDAYS)
    )
    # The centroids are small enough to broadcast: one row per cluster.
    members_df = assigned_df.join(broadcast(centres_df), "cluster")
    return Clustering(
        members_df.select(
            *SERIES_KEY, "profile", "cluster", distance.alias("distance")
        ),
        centres_df,
    )
