"""Exact nearest-neighbour search by great-circle distance. Points have id, latitude and longitude columns."""

import math
import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from rentspark.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km, z_order
from rentspark.operators.joins import lookup_join
from rentspark.operators.ranking import first_per_key, top_per_key
from rentspark.session import checkpoint

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of landmarks to broadcast (about 0.5 MB).
MAX_BROADCAST_LANDMARKS = 20_000

_COORDINATE_COLUMNS = ["latitude", "longitude"]
# A 1 mm tolerance for floating-point error between chord and great-circle distances.
_MARGIN_KM = 1e-6
# Ratio of cube sizes between consecutive grid levels.
_CUBE_GROWTH = 4.0
_BLOCK_POINTS = 256


def with_nearest_neighbours(
    points: DataFrame, keys: Sequence[str], k: int, within_km: float, carry: str
) -> DataFrame:
    """Add `neighbours`: up to `k` nearest other points with the same `keys`, at most `within_km` away.

    Neighbours are structs of distance_km, id and the `carry` column, ordered by distance and then id. Co-located
    points share one search, and only their k + 1 smallest ids are candidates. Each location uses a tightly bounded
    search radius, so the cost per point stays constant as density increases.
    """
    location_keys = [*keys, *_COORDINATE_COLUMNS]
    candidates = checkpoint(
        _with_search_radius(
            top_per_key(points, location_keys, ["id"], k + 1, rank="place"),
            keys,
            k,
            within_km,
        )
    )
    queries = candidates.filter(col("place") == 1).select(*location_keys, "reach_km")
    pairs = _join_within_radius(
        queries, candidates.select(*location_keys, "id", carry), keys
    )
    nearest = (
        top_per_key(
            pairs.filter(col("distance_km") <= within_km),
            location_keys,
            ["distance_km", "id"],
            k + 1,
            rank="place",
        )
        .groupBy(*location_keys)
        .agg(
            sort_array(collect_list(struct("distance_km", "id", carry))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda other: other["id"] != col("id")), 1, k
    )
    return lookup_join(points, nearest, location_keys).select(
        *points.columns, neighbours.alias("neighbours")
    )


def with_nearest_landmark(
    points: DataFrame,
    landmarks: DataFrame,
    broadcast_limit: int = MAX_BROADCAST_LANDMARKS,
) -> DataFrame:
    """Add landmark_id and distance_km for each point's nearest landmark at any distance. Ties go to the smaller id.

    Up to `broadcast_limit` landmarks are broadcast, which avoids shuffling the points. Larger sets use repeated joins
    with an increasing search radius. The result is empty if there are no landmarks.
    """
    landmarks = landmarks.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("id").alias("landmark_id")
    )
    collected = landmarks.limit(broadcast_limit + 1).toArrow()
    if collected.num_rows > broadcast_limit:
        return _nearest_by_joins(points, checkpoint(landmarks))
    return _nearest_by_broadcast(
        points if collected.num_rows else points.limit(0),
        collected.sort_by("landmark_id"),
    )


def _with_search_radius(
    points: DataFrame, keys: Sequence[str], k: int, within_km: float
) -> DataFrame:
    """Add reach_km, an upper bound on the distance to a point's `k` nearest neighbours, capped at `within_km`.

    Any `k` other points give a valid bound, and adjacent points on the Z-order curve give a tight one. Partition
    boundaries along the curve therefore do not affect correctness.
    """
    z_order_window = (
        Window.partitionBy("_stretch", *keys).orderBy("_curve").rowsBetween(-k, k)
    )
    distances = transform(
        "_around",
        lambda other: distance_km(
            *_COORDINATE_COLUMNS, other["latitude"], other["longitude"]
        ),
    )
    return (
        points.withColumn("_curve", z_order(*_COORDINATE_COLUMNS))
        .repartitionByRange(*keys, "_curve")
        .withColumn("_stretch", spark_partition_id())
        .withColumn(
            "_around", collect_list(struct(*_COORDINATE_COLUMNS)).over(z_order_window)
        )
        .select(
            *points.columns,
            least(get(sort_array(distances), k), lit(within_km)).alias("reach_km"),
        )
    )


def _join_within_radius(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each query point to the targets within its reach_km, adding distance_km.

    Targets are indexed in a multi-level grid of cubes. Each query probes the finest level at which its radius spans
    at most eight cubes. Fewer than twenty levels cover all radii from `_MARGIN_KM` to the Earth's diameter.
    """
    query_xyz = cartesian_km(*_COORDINATE_COLUMNS)
    target_xyz = cartesian_km("target_latitude", "target_longitude")
    radius = col("reach_km") + _MARGIN_KM
    cube_size = F.pow(_CUBE_GROWTH, "level")

    probes = queries.withColumns(
        {**query_xyz, "level": ceil(log(_CUBE_GROWTH, radius * 2)).cast("int")}
    )
    levels = probes.agg(collect_set("level")).first()[0]
    for axis in query_xyz:
        cubes = sequence(
            floor((col(axis) - radius) / cube_size),
            floor((col(axis) + radius) / cube_size),
        )
        probes = probes.withColumn(f"cube_{axis}", explode(cubes))
    indexed_targets = (
        targets.withColumnsRenamed(
            {name: f"target_{name}" for name in _COORDINATE_COLUMNS}
        )
        .withColumns({f"target_{axis}": value for axis, value in target_xyz.items()})
        .withColumn("level", explode(lit(levels).cast("array<int>")))
        .withColumns(
            {
                f"cube_{axis}": floor(col(f"target_{axis}") / cube_size)
                for axis in query_xyz
            }
        )
    )
    chord_squared = sum(
        F.pow(col(axis) - col(f"target_{axis}"), 2) for axis in query_xyz
    )
    # Force a sort-merge join: Spark's size estimates ignore the rows added by `explode`, so a broadcast is unsafe.
    return (
        probes.join(
            indexed_targets.hint("merge"),
            [*keys, "level", *(f"cube_{axis}" for axis in query_xyz)],
        )
        .filter(chord_squared <= radius * radius)
        .select(
            *dict.fromkeys([*queries.columns, *targets.columns]),
            distance_km(
                *_COORDINATE_COLUMNS, "target_latitude", "target_longitude"
            ).alias("distance_km"),
        )
    )


def _nearest_by_joins(points: DataFrame, landmarks: DataFrame) -> DataFrame:
    unmatched = checkpoint(points.select(*_COORDINATE_COLUMNS).distinct())
    matches = []
    for step in range(math.ceil(math.log(2 * EARTH_RADIUS_KM, _CUBE_GROWTH)) + 1):
        pairs = _join_within_radius(
            unmatched.withColumn("reach_km", lit(_CUBE_GROWTH**step)),
            landmarks,
            keys=[],
        )
        matches.append(
            checkpoint(
                first_per_key(
                    pairs, _COORDINATE_COLUMNS, ["distance_km", "landmark_id"]
                )
            )
        )
        unmatched = checkpoint(
            unmatched.join(matches[-1], _COORDINATE_COLUMNS, "left_anti")
        )
        if unmatched.isEmpty():
            break
    nearest = reduce(DataFrame.unionByName, matches)
    return lookup_join(points, nearest, _COORDINATE_COLUMNS).select(
        *points.columns, "landmark_id", "distance_km"
    )


def _nearest_by_broadcast(points: DataFrame, landmarks: pa.Table) -> DataFrame:
    coords = np.column_stack(
        [landmarks[name].to_numpy() for name in _COORDINATE_COLUMNS]
    )
    broadcast_landmarks = points.sparkSession.sparkContext.broadcast(
        (coords, landmarks["landmark_id"].to_numpy())
    )

    @arrow_udf("struct<landmark_id: bigint, distance_km: double>")
    def find_nearest(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
        targets, ids = broadcast_landmarks.value
        queries = np.column_stack([latitudes.to_numpy(), longitudes.to_numpy()])
        nearest = _nearest_landmark_indices(queries, targets)
        return pa.StructArray.from_arrays(
            [ids[nearest], _haversine_km(queries, targets[nearest])],
            ["landmark_id", "distance_km"],
        )

    return points.withColumn("nearest", find_nearest(*_COORDINATE_COLUMNS)).select(
        *points.columns, "nearest.*"
    )


def _nearest_landmark_indices(points: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Return each point's nearest landmark index. Prefilter by cosine similarity, then rank near-ties by distance."""
    point_vectors = _unit_vectors(points)
    landmark_vectors = _unit_vectors(landmarks)
    nearest = np.empty(len(points), np.int64)
    for start in range(0, len(points), _BLOCK_POINTS):
        block = slice(start, start + _BLOCK_POINTS)
        similarity = point_vectors[block] @ landmark_vectors.T
        point_idx, landmark_idx = np.nonzero(
            similarity >= similarity.max(axis=1, keepdims=True) - 1e-14
        )
        order = np.lexsort(
            (
                landmark_idx,
                _haversine_km(points[block][point_idx], landmarks[landmark_idx]),
                point_idx,
            )
        )
        _, first_idx = np.unique(point_idx[order], return_index=True)
        nearest[block] = landmark_idx[order][first_idx]
    return nearest


def _unit_vectors(coords: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _haversine_km(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    lat_term, lon_term = (np.sin(np.radians(targets - origins) / 2) ** 2).T
    haversine = (
        lat_term
        + np.cos(np.radians(origins[:, 0]))
        * np.cos(np.radians(targets[:, 0]))
        * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(haversine)))
