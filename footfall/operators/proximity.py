"""Spatial proximity search using an equi-join on grid cells to avoid comparing distant points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    getbit,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from footfall.functions.geo import (
    AXES,
    distance_m,
    has_valid_coordinates,
    to_cartesian_m,
)
from footfall.operators.joins import materialize_and_join, union_all
from footfall.operators.ordering import limit_per_group
from footfall.session import POINTS_PER_CELL, get_size_limit
from footfall.sources.scratch import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]

# Below a micrometre, floating-point error dominates cell assignment, so a finer grid would not separate points.
MIN_GRID_SIZE_M = 1e-6

_RADIUS_STEP = 4


def get_sensor_positions(sensors: DataFrame) -> DataFrame:
    """Return the id, latitude, longitude and Cartesian position of each sensor with valid coordinates."""
    latitude, longitude = map(col, COORDINATE_COLUMNS)
    valid_sensors = sensors.filter(has_valid_coordinates(latitude, longitude)).select(
        "sensor_id", *COORDINATE_COLUMNS
    )
    return valid_sensors.withColumns(to_cartesian_m(latitude, longitude))


def to_grid_cell(cell_size_m: float) -> Column:
    """Map a row's position to its cell in a cubic grid with side length ``cell_size_m``."""
    return struct(*[floor(col(axis) / cell_size_m).alias(axis) for axis in AXES])


def pair_distance() -> Column:
    """Return the distance in metres between the points in the struct columns ``a`` and ``b``."""
    return distance_m(
        *[
            col(f"{side}.{coordinate}")
            for side in "ab"
            for coordinate in COORDINATE_COLUMNS
        ]
    )


def find_candidate_pairs(
    left: DataFrame, right: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return a superset of the pairs within ``radius_m``, with ``left`` as struct ``a`` and ``right`` as ``b``.

    ``same`` lists additional join keys. Cells are twice as wide as the radius, so the search area around a point
    overlaps two cells along each axis.
    """
    cell_size_m = _cell_side(radius_m)
    corner = col("corner")
    probe_keys = [
        (floor(col(axis) / cell_size_m - 0.5) + getbit(corner, lit(bit))).alias(axis)
        for bit, axis in enumerate(AXES)
    ]
    probes = left.withColumn("corner", explode(sequence(lit(0), lit(7)))).select(
        struct(*left.columns).alias("a"), *same, *probe_keys
    )
    target_keys = [to_grid_cell(cell_size_m)[axis].alias(axis) for axis in AXES]
    targets = right.select(struct(*right.columns).alias("b"), *same, *target_keys)
    return probes.join(targets, [*same, *AXES]).select("a", "b")


def find_pairs_within_radius(
    left: DataFrame, right: DataFrame, radius_m: float, same: Sequence[str] = ()
) -> DataFrame:
    """Return the point pairs (``a``, ``b``) at most ``radius_m`` apart, with their ``distance_m``."""
    pairs = find_candidate_pairs(left, right, radius_m, same).withColumn(
        "distance_m", pair_distance()
    )
    return pairs.filter(col("distance_m") <= radius_m)


def nearest(sensors: DataFrame, num_neighbours: int, radius_m: float) -> DataFrame:
    """Find each geolocated sensor's nearest neighbours within the radius, ranked by ``position``.

    Ties are broken by the lower id. Sensors with identical coordinates, such as a (0, 0) placeholder, share one query
    point, and only the few with the lowest ids are kept as candidate neighbours. The search starts at a radius where
    no cell exceeds the point limit and expands only for points that still have too few neighbours. Those points are
    sparse, so the cost stays linear even in dense areas.
    """
    positions = get_sensor_positions(sensors)
    k = num_neighbours + 1
    candidates = materialize(
        limit_per_group(positions, COORDINATE_COLUMNS, ["sensor_id"], k)
    )
    points = candidates.filter(col("position") == 1)

    results = []
    search_radius_m = _choose_search_radius(points, radius_m)
    while search_radius_m < radius_m:
        resolved = materialize(
            _find_nearest_candidates(points, candidates, search_radius_m, k).filter(
                size("closest") == k
            )
        )
        results.append(resolved)
        points = materialize(points.join(resolved, COORDINATE_COLUMNS, "left_anti"))
        search_radius_m *= _RADIUS_STEP
    results.append(_find_nearest_candidates(points, candidates, radius_m, k))

    neighbours = F.filter(
        "closest", lambda candidate: candidate["neighbour_id"] != col("sensor_id")
    )
    return (
        materialize_and_join(positions, union_all(results), COORDINATE_COLUMNS)
        .select(
            "sensor_id",
            posexplode(F.slice(neighbours, 1, num_neighbours)).alias("index", "other"),
        )
        .select(
            "sensor_id",
            (col("index") + 1).alias("position"),
            "other.neighbour_id",
            "other.distance_m",
        )
    )


def _find_nearest_candidates(
    points: DataFrame, candidates: DataFrame, radius_m: float, k: int
) -> DataFrame:
    """Return a sorted array of each point's ``k`` nearest candidates within the radius, including co-located ones."""
    pairs = find_pairs_within_radius(points, candidates, radius_m).select(
        "a.latitude",
        "a.longitude",
        "distance_m",
        col("b.sensor_id").alias("neighbour_id"),
    )
    return (
        limit_per_group(pairs, COORDINATE_COLUMNS, ["distance_m", "neighbour_id"], k)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias(
                "closest"
            )
        )
    )


def _choose_search_radius(points: DataFrame, radius_m: float) -> float:
    max_points = get_size_limit(points.sparkSession, POINTS_PER_CELL)
    while radius_m > MIN_GRID_SIZE_M:
        if (
            points.groupBy(to_grid_cell(_cell_side(radius_m)))
            .count()
            .filter(col("count") > max_points)
            .isEmpty()
        ):
            break
        radius_m /= _RADIUS_STEP
    return radius_m


def _cell_side(radius_m: float) -> float:
    return 2 * (radius_m + MIN_GRID_SIZE_M)
