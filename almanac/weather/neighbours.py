"""Nearest-neighbour outlier screening of station readings and spatial interpolation of weather.

Stations report irregularly, so the nearest neighbours vary by time and measure. They are first looked up in each
point's shortlist of candidate stations. If too few candidates have reported, the lookup falls back to a search of the
readings for that time and measure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import has_valid_coordinates
from almanac.operators import shortlists
from almanac.operators.frames import union_by_name
from almanac.operators.lookup import skew_safe_join
from almanac.operators.nearest import NearestJoin
from almanac.operators.shortlists import (
    TASK_KEY,
    as_matrix,
    find_nearest_available,
    kth_nearest_distances,
)
from almanac.schemas import POSITION
from almanac.scratch import materialize
from almanac.tables import ESTIMATED_MEASURES
from almanac.weather.observations import OBSERVATION_KEY, STATION_KEY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIME_MEASURE_KEY = ("observation_time", "measure")
SITE_COLUMNS = (*STATION_KEY, *POSITION)
NUM_SOURCE_STATIONS = 5


@dataclass(frozen=True)
class Screening:
    """Outlier screening thresholds.

    A reading is suspect if it has at least ``quorum`` neighbours and deviates from their median by more than the
    limit for its measure.
    """

    neighbours: int = 5
    limits: Mapping[str, float] = field(
        default_factory=lambda: {"tc": 10.0, "rh": 40.0, "slp": 10.0}
    )
    quorum: int = 3


def add_station_positions(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Add station coordinates to each observation. They are null if the station is not in ``stations``."""
    return skew_safe_join(
        observations, stations.select(*STATION_KEY, *POSITION), STATION_KEY
    )


def unpivot_readings(observations: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Unpivot observations with coordinates into one ``measure`` and ``value`` row per non-null measure."""
    measure_map = F.create_map(
        *(item for name in measures for item in (F.lit(name), F.col(name)))
    )
    readings = observations.select(
        *OBSERVATION_KEY, *POSITION, F.explode(measure_map).alias("measure", "value")
    )
    return readings.where("value IS NOT NULL")


def screen_readings(readings: DataFrame, config: Screening = Screening()) -> DataFrame:
    """Flag outliers by comparing each reading with the nearest other stations for the same time and measure.

    Adds ``neighbours``, ``neighbour_median`` and ``suspect``. Distance ties are broken by ascending station name and
    province, and suspect readings still count as neighbours. A station without coordinates has no neighbours, and a
    measure without a limit is never suspect. ``readings`` is scanned several times.
    """
    is_eligible = (
        F.col("measure").isin(list(config.limits)) & has_valid_coordinates()
    ).eqNullSafe(True)
    medians = _compute_medians_from_candidates(
        readings.where(is_eligible), list(config.limits), config.neighbours
    )
    results = [
        medians.where("_reach IS NULL"),
        readings.where(~is_eligible).withColumn("neighbours", F.lit(0)),
    ]
    if not (
        unresolved := medians.where("_reach IS NOT NULL").drop(
            "neighbours", "neighbour_median"
        )
    ).isEmpty():
        results.append(
            _compute_medians_by_search(
                unresolved, readings.where(is_eligible), config.neighbours
            )
        )
    limits = F.create_map(
        *(
            F.lit(item)
            for name, limit in config.limits.items()
            for item in (name, float(limit))
        )
    )
    exceeds_limit = (
        F.abs(F.col("value") - F.col("neighbour_median")) > limits[F.col("measure")]
    )
    is_suspect = ((F.col("neighbours") >= config.quorum) & exceeds_limit).eqNullSafe(
        True
    )
    return (
        union_by_name(results).drop("_tile", "_reach").withColumn("suspect", is_suspect)
    )


def estimate_weather(
    locations: DataFrame,
    times: DataFrame,
    readings: DataFrame,
    sources: int = NUM_SOURCE_STATIONS,
) -> DataFrame:
    """Interpolate each measure per location and distinct ``observation_time`` by inverse distance weighting.

    The nearest ``sources`` readings are weighted by inverse squared distance. If any are at zero distance, only those
    are used, with equal weights. A measure is null if no station reported it at that time.
    """
    readings = readings.where(
        has_valid_coordinates() & F.col("measure").isin(list(ESTIMATED_MEASURES))
    )
    estimates = _estimate_from_candidates(
        locations.selectExpr("id AS coordinate_id", *POSITION), times, readings, sources
    )
    results = [estimates]
    unresolved = estimates.where("latitude IS NOT NULL")
    if not unresolved.isEmpty():
        radius_map = F.create_map(
            *(
                item
                for name in ESTIMATED_MEASURES
                for item in (F.lit(name), F.col(f"_reach_{name}"))
            )
        )
        measure_radius = F.explode(radius_map).alias("measure", "_reach")
        queries = unresolved.select(
            "coordinate_id", *POSITION, "observation_time", "_tile", measure_radius
        )
        results.append(
            _estimate_by_search(queries.where("_reach IS NOT NULL"), readings, sources)
        )
    grouped = union_by_name(results).groupBy(
        "coordinate_id", F.col("observation_time").alias("observation_datetime")
    )
    return grouped.agg(*(F.max(name).alias(name) for name in ESTIMATED_MEASURES))


def _compute_medians_from_candidates(
    readings: DataFrame, measures: Sequence[str], k: int
) -> DataFrame:
    """Add ``neighbours`` and ``neighbour_median`` to readings with valid coordinates, using candidate shortlists.

    Rows with a non-null ``_reach`` (search radius) are unresolved and need the fallback search.
    """
    num_buckets = shortlists.count_time_buckets(
        readings.select("observation_time").distinct().count()
    )
    bucket = shortlists.time_bucket("observation_time", num_buckets)
    site_buckets = materialize(readings.select(*SITE_COLUMNS, bucket).distinct())
    sites = shortlists.assign_tiles(site_buckets.select(*SITE_COLUMNS).distinct())
    candidates = materialize(
        shortlists.with_shortlists(sites, sites, STATION_KEY, k + 1).drop("_distances")
    )

    queries = skew_safe_join(site_buckets, candidates, SITE_COLUMNS, "inner").select(
        *TASK_KEY, "_site", "_sites"
    )
    # When many stations share the same coordinates, a station may be missing from its own shortlist.
    required_sites = candidates.withColumn(
        "_sites", F.array_append("_sites", F.col("_site"))
    )
    tile_readings = shortlists.replicate_to_tiles(
        readings, sites, required_sites
    ).select("*", bucket)
    schema = readings.selectExpr(
        "*", "0L AS _tile", "0 AS neighbours", "0D AS neighbour_median", "0D AS _reach"
    ).schema
    return shortlists.apply_per_tile(
        queries,
        tile_readings,
        lambda left, right: _screen_tile(left, right, measures, k),
        schema,
    )


def _screen_tile(
    stations: pa.Table, readings: pa.Table, measures: Sequence[str], k: int
) -> pa.Table:
    if not len(stations):
        return pa.table({})
    station_idx = (
        pc.index_in(readings["_site"], stations["_site"]).fill_null(-1).to_numpy()
    )
    query_idx = np.flatnonzero(station_idx >= 0)
    site_ids = readings["_site"].to_numpy()
    keys = _encode_time_measure_keys(
        readings, readings["observation_time"].unique(), measures
    )
    nearest = find_nearest_available(
        as_matrix(stations["_sites"]),
        station_idx[query_idx],
        keys[query_idx],
        site_ids,
        keys,
        k + 1,
    )
    radii = np.zeros(len(query_idx))
    unresolved = query_idx[~nearest.is_settled]
    radii[~nearest.is_settled] = kth_nearest_distances(
        readings.select(POSITION).take(unresolved),
        keys[unresolved],
        readings,
        keys,
        k + 1,
    )

    station_codes = (
        pc.index_in(readings[name], readings[name].unique(), skip_nulls=True).to_numpy()
        for name in STATION_KEY
    )
    is_neighbour = np.any(
        [
            abs(codes[nearest.rows] - codes[query_idx, None]) > 0
            for codes in station_codes
        ],
        axis=0,
    ) & (nearest.rows >= 0)
    is_neighbour &= is_neighbour.cumsum(axis=1) <= k
    sorted_values = np.sort(
        np.where(is_neighbour, readings["value"].to_numpy()[nearest.rows], np.nan)
    )
    counts = is_neighbour.sum(axis=1)
    median_low, median_high = np.take_along_axis(
        sorted_values, np.column_stack(((counts - 1) // 2, counts // 2)), 1
    ).T
    return (
        readings.drop_columns(["_share", "_site"])
        .take(query_idx)
        .append_column("neighbours", pa.array(counts, pa.int32()))
        .append_column(
            "neighbour_median",
            pa.array((median_low + median_high) / 2, pa.float64(), mask=counts == 0),
        )
        .append_column("_reach", pa.array(radii, mask=nearest.is_settled))
    )


def _compute_medians_by_search(
    queries: DataFrame, readings: DataFrame, k: int
) -> DataFrame:
    nearest = _build_nearest_join(queries, readings).with_neighbours(
        queries, k + 1, *STATION_KEY, "value"
    )
    is_other_station = " OR ".join(f"other.{name} != {name}" for name in STATION_KEY)
    neighbour_values = (
        f"slice(filter(neighbours, other -> {is_other_station}).value, 1, {k})"
    )
    return nearest.withColumn(
        "around", F.expr(f"coalesce(sort_array({neighbour_values}), array())")
    ).selectExpr(
        *queries.columns,
        "size(around) AS neighbours",
        "(get(around, int((size(around) - 1) / 2)) + get(around, int(size(around) / 2))) / 2 AS neighbour_median",
    )


def _estimate_from_candidates(
    points: DataFrame, times: DataFrame, readings: DataFrame, sources: int
) -> DataFrame:
    """Return one row of estimates per point and time, using candidate shortlists.

    Each unresolved measure has a search radius in ``_reach_<measure>``. Coordinates are set only on rows with at
    least one unresolved measure.
    """
    times = materialize(times.select("observation_time").distinct())
    num_buckets = shortlists.count_time_buckets(times.count())
    bucket = shortlists.time_bucket("observation_time", num_buckets)
    sites = shortlists.assign_tiles(readings.select(*SITE_COLUMNS).distinct())
    candidates = materialize(
        shortlists.with_shortlists(
            shortlists.assign_tiles(points), sites, STATION_KEY, sources
        )
    )

    bucket_times = times.groupBy(bucket).agg(
        F.collect_list(F.struct("observation_time")).observation_time.alias("_times")
    )
    queries = skew_safe_join(
        candidates.selectExpr("*", f"explode(sequence(0, {num_buckets - 1})) _share"),
        bucket_times,
        ["_share"],
        "inner",
    )
    tile_readings = shortlists.replicate_to_tiles(readings, sites, candidates)
    tile_readings = tile_readings.select(
        "_tile", bucket, "_site", *POSITION, *TIME_MEASURE_KEY, "value"
    )
    placeholders = (
        f"0D AS {prefix}{name}"
        for prefix in ("", "_reach_")
        for name in ESTIMATED_MEASURES
    )
    template = queries.selectExpr(
        "coordinate_id",
        "_tile",
        "_times[0] AS observation_time",
        *POSITION,
        *placeholders,
    )
    return shortlists.apply_per_tile(
        queries,
        tile_readings,
        lambda left, right: _estimate_tile(left, right, sources),
        template.schema,
    )


def _estimate_tile(points: pa.Table, readings: pa.Table, sources: int) -> pa.Table:
    if not len(points):
        return pa.table({})
    times = points["_times"][0].values
    num_measures = len(ESTIMATED_MEASURES)
    readings = readings.filter(pc.is_in(readings["observation_time"], times))
    point_idx, query_keys = divmod(
        np.arange(len(points) * len(times) * num_measures), len(times) * num_measures
    )
    site_ids = readings["_site"].to_numpy()
    reading_keys = _encode_time_measure_keys(readings, times, ESTIMATED_MEASURES)
    rows, ranks, is_resolved = find_nearest_available(
        as_matrix(points["_sites"]),
        point_idx,
        query_keys,
        site_ids,
        reading_keys,
        sources,
    )
    radii, unresolved = np.zeros(len(query_keys)), np.flatnonzero(~is_resolved)
    radii[unresolved] = kth_nearest_distances(
        points.select(POSITION).take(point_idx[unresolved]),
        query_keys[unresolved],
        readings,
        reading_keys,
        sources,
    )

    distances = as_matrix(points["_distances"])[point_idx[:, None], ranks]
    with np.errstate(all="ignore"):
        weights = np.where(
            rows < 0, 0, np.where(distances[:, :1] == 0, distances == 0, 1 / distances)
        )
        weighted_values = weights * np.append(readings["value"].to_numpy(), 0)[rows]
        weighted_sum, total_weight = (
            sum(matrix.T, np.zeros(len(rows))) for matrix in (weighted_values, weights)
        )
        estimates = (weighted_sum / total_weight).reshape(-1, num_measures)
        is_null = ((total_weight == 0) | ~is_resolved).reshape(-1, num_measures)
    point_idx, radii, is_resolved = (
        point_idx[::num_measures],
        radii.reshape(-1, num_measures).T,
        is_resolved.reshape(-1, num_measures).T,
    )
    return pa.table(
        {
            **{
                name: points[name].take(point_idx)
                for name in ("coordinate_id", "_tile")
            },
            "observation_time": times.take(query_keys[::num_measures] // num_measures),
            **{
                name: points[name].take(
                    pa.array(point_idx, mask=is_resolved.all(axis=0))
                )
                for name in POSITION
            },
            **{
                name: pa.array(estimates[:, i], mask=is_null[:, i])
                for i, name in enumerate(ESTIMATED_MEASURES)
            },
            **{
                f"_reach_{name}": pa.array(radii[i], mask=is_resolved[i])
                for i, name in enumerate(ESTIMATED_MEASURES)
            },
        }
    )


def _estimate_by_search(
    queries: DataFrame, readings: DataFrame, sources: int
) -> DataFrame:
    """Return one row per point, time and measure in ``queries``, with only that measure's column populated."""
    nearest = _build_nearest_join(queries, readings).with_neighbours(
        queries, sources, "value", "distance2"
    )
    weight = "if(neighbours[0].distance2 = 0, double(source.distance2 = 0), 1 / source.distance2)"
    sum_exprs = (
        f"aggregate(neighbours, 0D, (total, source) -> total + {weight} * {term})"
        for term in ("source.value", 1)
    )
    measure_cols = (
        F.when(F.col("measure") == name, F.col("estimate")).alias(name)
        for name in ESTIMATED_MEASURES
    )
    return nearest.withColumn("estimate", F.try_divide(*map(F.expr, sum_exprs))).select(
        "coordinate_id", *TIME_MEASURE_KEY, *measure_cols
    )


def _build_nearest_join(queries: DataFrame, readings: DataFrame) -> NearestJoin:
    """Build a nearest-neighbour join over the readings within the search radius of ``queries``, per time and measure."""
    return NearestJoin(
        shortlists.within_reach(readings, queries, TIME_MEASURE_KEY),
        STATION_KEY,
        within=TIME_MEASURE_KEY,
    )


def _encode_time_measure_keys(
    readings: pa.Table, times: pa.Array, measures: Sequence[str]
) -> np.ndarray:
    time_idx, measure_idx = (
        pc.index_in(readings[name], value_set)
        for name, value_set in zip(TIME_MEASURE_KEY, (times, pa.array(measures)))
    )
    return time_idx.to_numpy() * len(measures) + measure_idx.to_numpy()
