"""Check nearest neighbours, precincts and replacement chains against brute force, including spatial grid edge cases."""

import random

import pytest

from footfall.plans import spatial, spatial_sql
from footfall.session import POINTS_PER_CELL
from tests.building import sensor, write_landed
from tests.comparing import assert_matches_sql

DEGREES_PER_METRE = 1 / 111_195


def landed(tmp_path, points: list[tuple[float, float]]) -> str:
    sensor_ids = random.Random(1).sample(range(10 * len(points)), len(points))
    return write_landed(
        tmp_path,
        sensor_locations=[
            sensor(sensor_id, *point) for sensor_id, point in zip(sensor_ids, points)
        ],
    )


def make_random_points(
    latitude: float, longitude: float, extent_metres: float, count: int
) -> list[tuple[float, float]]:
    rng = random.Random(count)
    extent_degrees = extent_metres * DEGREES_PER_METRE
    return [
        (
            latitude + rng.uniform(0, extent_degrees),
            longitude + rng.uniform(0, extent_degrees),
        )
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    placeholders = [(0.0, 0.0)] * 150
    borderline_clusters = make_random_points(1, 1, 10, 120) + make_random_points(
        1 + 149 * DEGREES_PER_METRE, 1 + 149 * DEGREES_PER_METRE, 10, 121
    )
    separate_clusters = make_random_points(2, 2, 10, 122) + make_random_points(
        2 + 151.3 * DEGREES_PER_METRE, 2 + 151.3 * DEGREES_PER_METRE, 10, 123
    )
    pole_and_antimeridian_points = [
        (90.0, 0.0),
        (89.999, 90.0),
        (89.9991, -90.0),
        (5.0, 180.0),
        (5.0, -179.999),
        (5.001, 179.999),
    ]
    mixed_density_points = (
        make_random_points(0, 0, 3000, 200)
        + make_random_points(1, 1, 900, 20)
        + make_random_points(3, 3, 0.001, 40)
    )
    return landed(
        tmp_path_factory.mktemp("crowded"),
        placeholders
        + borderline_clusters
        + separate_clusters
        + pole_and_antimeridian_points
        + mixed_density_points,
    )


@pytest.mark.parametrize("points_per_cell", [1000, 6])
def test_nearest_sensors_match_sql_in_dense_areas(
    spark, crowded_dir, configure, points_per_cell
):
    configure({POINTS_PER_CELL: points_per_cell})
    assert_matches_sql(
        spatial.nearest_sensors(spark, crowded_dir),
        spatial_sql.NEAREST_SENSORS,
        crowded_dir,
    )


@pytest.mark.parametrize("points_per_cell", [1000, 6])
def test_precincts_match_sql_in_dense_areas(
    spark, crowded_dir, configure, points_per_cell
):
    configure({POINTS_PER_CELL: points_per_cell})
    assert_matches_sql(
        spatial.sensor_precincts(spark, crowded_dir),
        spatial_sql.SENSOR_PRECINCTS,
        crowded_dir,
    )


def test_long_line_of_sensors_splits_into_precincts_only_at_gap(spark, tmp_path):
    line_points = [
        (step * 199 * DEGREES_PER_METRE, 20.0) for step in range(5000) if step != 4000
    ]
    precincts_df = spatial.sensor_precincts(spark, landed(tmp_path, line_points))
    sizes = (
        precincts_df.groupBy("precinct_id", "precinct_sensors")
        .min("sensor_id")
        .collect()
    )
    assert sorted(
        (size, min_sensor_id == precinct_id)
        for precinct_id, size, min_sensor_id in sizes
    ) == [(999, True), (4000, True)]


def test_replacement_chains_handle_long_paths_high_fan_in_and_cycles(spark, tmp_path):
    chain = {sensor_id: sensor_id + 1 for sensor_id in range(100)}
    fan_in = dict.fromkeys(range(200, 400), 37)
    cycle_with_tail = {sensor_id: sensor_id + 1 for sensor_id in range(500, 520)} | {
        520: 510
    }
    replacements = chain | fan_in | cycle_with_tail | {100: 999}
    sensors = [
        sensor(sensor_id, note=f"Replaced by sensor {successor}.")
        for sensor_id, successor in replacements.items()
    ]
    data_dir = write_landed(tmp_path, sensor_locations=sensors)
    assert_matches_sql(
        spatial.replacement_chains(spark, data_dir),
        spatial_sql.REPLACEMENT_CHAINS,
        data_dir,
    )
