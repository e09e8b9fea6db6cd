"""Cluster daily demand shapes, normalized to be independent of authority size."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expr,
    forall,
    lit,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from wattloom.functions.balance import is_clean
from wattloom.functions.clock import HOURS_PER_DAY, hours_in_day
from wattloom.session import run_concurrently
from wattloom.storage.scratch import materialize
from wattloom.storage.table import TableSpec, Table
from wattloom.vocabulary import DAY_KEY

MEAN_SHAPES_LAYOUT = TableSpec(
    "cluster_id int, n_days bigint, mean_shape array<double>", ["cluster_id"]
)
DAY_CLUSTERS_LAYOUT = TableSpec(
    "ba_code string, local_date date, cluster_id int, distance double", DAY_KEY
)

N_CLUSTERS = 4
# Hourly demand outside these multiples of the daily mean is an outlier.
VALID_SHAPE_RANGE = (0.5, 1.5)
# K-means can converge to a poor local optimum, so run it once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
MIN_TASKS = 8
DAYS_PER_TASK = 250_000


def day_shapes(demand_df: DataFrame) -> DataFrame:
    """Compute the `shape` of each complete, outlier-free 24-hour day: demand by local hour divided by the daily mean."""
    hourly_demand_sql = ", ".join(
        f"max(if(local_hour = {hour}, demand_mwh, NULL))"
        for hour in range(HOURS_PER_DAY)
    )
    low, high = VALID_SHAPE_RANGE
    return (
        demand_df.filter(is_clean())
        .groupBy(*DAY_KEY, "time_zone")
        .agg(
            count("*").alias("n_hours"),
            avg("demand_mwh").alias("mean"),
            expr(f"array({hourly_demand_sql}) AS hours"),
        )
        .filter(hours_in_day("local_date", "time_zone") == HOURS_PER_DAY)
        .filter(f"n_hours = {HOURS_PER_DAY} AND mean > 0")
        .select(
            *DAY_KEY,
            transform("hours", lambda demand_mwh: try_divide(demand_mwh, "mean")).alias(
                "shape"
            ),
        )
        .filter(forall("shape", lambda value: value.between(low, high)))
    )


def _fit_kmeans(shapes_df: DataFrame, n_days: int, k: int) -> KMeansModel:
    # Random initialization depends on partitioning and row order, so partition and sort by key for reproducibility.
    partitioned_df = shapes_df.repartition(
        MIN_TASKS + n_days // DAYS_PER_TASK, *DAY_KEY
    ).sortWithinPartitions(*DAY_KEY)
    estimators = (
        KMeans(
            k=k,
            initSteps=N_CLUSTERS,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        for seed in SEEDS
    )
    models = run_concurrently(
        shapes_df.sparkSession,
        *(partial(estimator.fit, partitioned_df) for estimator in estimators),
    )
    # Costs of identical clusterings differ only by floating-point error; round them so ties go to the first seed.
    return min(models, key=lambda model: round(model.summary.trainingCost / n_days, 9))


def cluster_days(shapes_df: DataFrame, centroids_table: Table) -> DataFrame:
    """Cluster day shapes, store the centroids, and return each day's cluster and `distance` to its centroid."""
    shapes_df = materialize(shapes_df).withColumn(
        "features", array_to_vector(col("shape"))
    )
    # K-means needs at least two clusters and a distinct shape for each.
    n_days, n_shapes = shapes_df.selectExpr(
        "count(*)", "count(DISTINCT xxhash64(shape))"
    ).first()
    if n_shapes > 1:
        clustered_df = _fit_kmeans(
            shapes_df, n_days, min(N_CLUSTERS, n_shapes)
        ).transform(shapes_df)
    else:
        clustered_df = shapes_df.withColumn("cluster_id", lit(0))
    means_sql = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS_PER_DAY))
    centroids_table.replace(
        clustered_df.groupBy("cluster_id").agg(
            count("*").alias("n_days"), expr(f"array({means_sql}) AS mean_shape")
        )
    )
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.join(centroids_table.read(), "cluster_id").select(
        *DAY_KEY, "cluster_id", distance.alias("distance")
    )
