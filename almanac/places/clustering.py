"""Choose forecast points close to the places they serve, using k-means (Lloyd's algorithm).

Spark ML's ``KMeans`` supports neither explicit initial centroids nor a tie-breaking rule, and both are needed for
deterministic results.

Each distinct point stores a lower bound, ``clearance``, on its distance to every centroid but its own (Hamerly, 2010).
Only points whose assigned centroid may be farther away than that bound are searched and shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates, squared_distance
from almanac.operators.dedupe import first_per_key
from almanac.operators.frames import RowMetrics
from almanac.operators.lookup import skew_safe_join
from almanac.operators.nearest import NearestJoin
from almanac.schemas import POSITION
from almanac.scratch import materialize

# Relative tolerance on the bounds, so that floating-point error never leaves a point in the wrong cluster.
DISTANCE_TOLERANCE = 1e-9


def cluster_places(places: DataFrame, max_iterations: int = 10) -> DataFrame:
    """Run k-means for up to ``max_iterations``, seeded with each province's first place that has valid coordinates.

    Returns ``centre_id`` (the seed's ``row_no``), the final coordinates, and the ``place_count`` from the
    last assignment. Ties go to the lowest ``centre_id``, and the centroid of an empty cluster does not move.
    Centroids stay in a DataFrame that is materialized on each iteration, so their number is not limited.
    """
    valid_places = places.where(has_valid_coordinates())
    points = materialize(
        valid_places.groupBy(*POSITION)
        .count()
        .selectExpr("*", "bigint(NULL) centre_id", "0D clearance")
    )
    seeds = first_per_key(
        valid_places.where("province IS NOT NULL"), ["province"], ["row_no"]
    )
    centroids = materialize(
        seeds.selectExpr("row_no AS centre_id", *POSITION, "0L AS place_count")
    )
    for _ in range(max_iterations):
        points = materialize(_assign_clusters(points, centroids))
        shift_metrics = RowMetrics(_update_centroids(centroids, points), "distance")
        centroids = materialize(shift_metrics.rows).drop("distance")
        if not shift_metrics.highest:
            break
        points = points.withColumn(
            "clearance",
            F.col("clearance") - shift_metrics.highest * (1 + DISTANCE_TOLERANCE),
        )
    return centroids


def _assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    with_centroid = skew_safe_join(
        points,
        centroids.selectExpr("centre_id", "latitude AS _lat", "longitude AS _lon"),
        ["centre_id"],
    )
    within_bound = (
        F.sqrt(squared_distance("latitude - _lat", "longitude - _lon"))
        < F.col("clearance")
    ).eqNullSafe(True)
    to_reassign = with_centroid.where(~within_bound).select(*POSITION, "count")
    neighbours = NearestJoin(centroids, ["centre_id"]).with_neighbours(
        to_reassign, 2, "centre_id", "distance2"
    )
    lower_bound = f"sqrt(least(get(neighbours, 1).distance2, 1e300)) * {1 - DISTANCE_TOLERANCE!r}D"
    return (
        with_centroid.where(within_bound)
        .select(*points.columns)
        .union(
            neighbours.selectExpr(
                *POSITION, "count", "neighbours[0].centre_id", lower_bound
            )
        )
    )


def _update_centroids(centroids: DataFrame, points: DataFrame) -> DataFrame:
    """Recompute each centroid as the mean of its places, and add the ``distance`` it moved."""
    weighted_sums = (
        F.sum(F.col(name) * F.col("count")).alias(f"{name}_sum") for name in POSITION
    )
    cluster_totals = points.groupBy("centre_id").agg(
        F.sum("count").alias("count"), *weighted_sums
    )
    means = {name: f"coalesce({name}_sum / count, {name})" for name in POSITION}
    return centroids.join(cluster_totals, "centre_id", "left").select(
        "centre_id",
        *(F.expr(mean).alias(name) for name, mean in means.items()),
        F.coalesce("count", F.lit(0)).alias("place_count"),
        F.sqrt(
            squared_distance(*(f"{mean} - {name}" for name, mean in means.items()))
        ).alias("distance"),
    )
