"""Cluster sensors into precincts: connected components of the graph linking sensors within walking distance.

Grid cells are small enough that all sensors in a cell are within walking distance of each other. Each cell can
therefore be treated as one graph node, regardless of its sensor count, and only edges between cells are needed.
"""

from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    min_by,
    sqrt,
    struct,
)

from footfall.functions.geo import AXES, EARTH_RADIUS_M
from footfall.operators.joins import union_all
from footfall.operators.proximity import (
    COORDINATE_COLUMNS,
    MIN_GRID_SIZE_M,
    find_candidate_pairs,
    to_grid_cell,
    get_sensor_positions,
    pair_distance,
)
from footfall.session import POINTS_PER_CELL, get_size_limit
from footfall.sources.scratch import materialize

_EDGE_COLUMNS = ["node", "other"]
_INITIAL_TILE_CELLS = 500
# Non-integer so that tile boundaries do not line up between consecutive passes.
_TILE_GROWTH_FACTOR = 7.3


def assign_precincts(sensors: DataFrame, walk_m: float) -> DataFrame:
    """Assign each geolocated sensor a ``precinct_id``: the lowest sensor id reachable in hops of at most ``walk_m``."""
    cell_size_m = walk_m / 2
    positions = get_sensor_positions(sensors)
    points = positions.groupBy(*COORDINATE_COLUMNS, *AXES).agg(
        F.min("sensor_id").alias("sensor_id")
    )
    cells = materialize(_compute_bounding_boxes(points, cell_size_m))
    labels = cells.select("cell", "node")
    for mapping in _build_label_mappings(
        _find_cell_edges(points, cells, cell_size_m, walk_m),
        _INITIAL_TILE_CELLS * cell_size_m,
    ):
        labels = labels.join(mapping, "node", "left").select(
            "cell", coalesce("label", "node").alias("node")
        )
    labelled = positions.withColumn("cell", to_grid_cell(cell_size_m)).join(
        labels, "cell"
    )
    return labelled.select("sensor_id", col("node").alias("precinct_id"))


def _compute_bounding_boxes(points: DataFrame, cell_size_m: float) -> DataFrame:
    """Return each cell's point count (``spots``), bounding box, and lowest sensor id (``node``) with its position."""
    return points.groupBy(to_grid_cell(cell_size_m).alias("cell")).agg(
        F.min("sensor_id").alias("node"),
        count("*").alias("spots"),
        *[
            min_by(name, "sensor_id").alias(name)
            for name in (*COORDINATE_COLUMNS, *AXES)
        ],
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
    )


def _find_cell_edges(
    points: DataFrame, cells: DataFrame, cell_size_m: float, walk_m: float
) -> DataFrame:
    """Return edges (``node``, ``other``) between cells with points within ``walk_m``, with the position of ``node``.

    Sparse cell pairs are compared point by point. Dense pairs are connected if their lowest-id sensors are in range
    and pruned if their bounding boxes are out of range. Otherwise the checks are repeated at half the cell size.
    """
    max_pairs = get_size_limit(points.sparkSession, POINTS_PER_CELL) ** 2
    pairs = find_candidate_pairs(cells, cells, walk_m + 2 * cell_size_m).filter(
        col("a.node") < col("b.node")
    )
    pairs = pairs.select(
        col("a.node"),
        col("b.node").alias("other"),
        *[f"a.{axis}" for axis in AXES],
        "a",
        "b",
    )
    edge_dfs = []
    while True:
        pairs = materialize(
            pairs.filter(_bounding_box_distance() <= walk_m + MIN_GRID_SIZE_M)
        )
        connected = pairs.filter(pair_distance() <= walk_m)
        unresolved = pairs.join(connected, _EDGE_COLUMNS, "left_anti")
        is_sparse = (col("a.spots") <= max_pairs / col("b.spots")) | lit(
            cell_size_m < MIN_GRID_SIZE_M
        )
        point_pairs = _expand_cell_pairs(
            unresolved.filter(is_sparse), points, to_grid_cell(cell_size_m)
        )
        edge_dfs += [connected, point_pairs.filter(pair_distance() <= walk_m)]
        if pairs.filter(~is_sparse).isEmpty():
            return union_all(
                df.select(*_EDGE_COLUMNS, *AXES) for df in edge_dfs
            ).distinct()
        pairs = _expand_cell_pairs(
            unresolved.filter(~is_sparse),
            materialize(_compute_bounding_boxes(points, cell_size_m / 2)),
            to_grid_cell(cell_size_m),
        )
        cell_size_m /= 2


def _bounding_box_distance() -> Column:
    """Return the minimum Euclidean distance between the bounding boxes ``a`` and ``b``."""

    def axis_gap(axis: str) -> Column:
        a_low, a_high, b_low, b_high = (
            col(f"{box}.{bound}_{axis}") for box in "ab" for bound in ("low", "high")
        )
        return greatest(a_low - b_high, b_low - a_high, lit(0.0))

    return sqrt(reduce(add, [axis_gap(axis) ** 2 for axis in AXES]))


def _expand_cell_pairs(
    pairs: DataFrame, members: DataFrame, cell_key: Column
) -> DataFrame:
    """Replace the cells ``a`` and ``b`` in each pair with their rows from ``members``, joining on ``cell_key``."""
    for side in "ab":
        keyed_members = members.select(
            cell_key.alias("home"), struct(*members.columns).alias(side)
        )
        pairs = (
            pairs.withColumn("home", col(f"{side}.cell"))
            .drop(side)
            .join(keyed_members, "home")
            .drop("home")
        )
    return pairs


def _build_label_mappings(edges: DataFrame, tile_size_m: float) -> list[DataFrame]:
    """Build ``node`` to ``label`` mappings that, applied in order, map each node to the lowest id in its component.

    Each pass runs union-find on the edges of each spatial tile within a single task. Only components that cross a tile
    boundary carry over to the next pass, which uses larger tiles. A task therefore holds at most the cells of an
    initial tile or, in later passes, the cells along the earlier boundaries inside its tile. This bound is independent
    of the number of sensors.
    """

    def label_components(tile_edges: pa.Table) -> pa.Table:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        first_row: dict[int, int] = {}
        for row_index, edge in enumerate(
            zip(tile_edges["node"].to_pylist(), tile_edges["other"].to_pylist())
        ):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
            for node in edge:
                first_row.setdefault(node, row_index)
        positions = tile_edges.select(AXES).take(list(first_row.values()))
        return pa.table(
            [list(first_row), list(map(find_root, first_row)), *positions.columns],
            ["node", "label", *AXES],
        )

    mappings = []
    while True:
        tile_keys = [
            floor((col(axis) + 2 * EARTH_RADIUS_M) / tile_size_m) for axis in AXES
        ]
        labelled = materialize(
            edges.groupBy(*tile_keys).applyInArrow(
                label_components, "node long, label long, x double, y double, z double"
            )
        )
        min_labels = labelled.groupBy("node").agg(F.min("label").alias("label"))
        mappings.append(min_labels)
        cross_tile_edges = (
            labelled.withColumnRenamed("label", "other")
            .join(min_labels, "node")
            .filter("label <> other")
        )
        edges = cross_tile_edges.select(col("label").alias("node"), "other", *AXES)
        if edges.isEmpty():
            return mappings
        tile_size_m *= _TILE_GROWTH_FACTOR
