"""Detect earthquake-prone regions from coordinates alone, independent of place names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import has_valid_coordinates, map_cell
from tremorlake.operators.graphs import connected_components
from tremorlake.storage.scratch import materialize

CELLS_PER_DEGREE = 2

_NUM_GRID_COLUMNS = 360 * CELLS_PER_DEGREE
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_active_zones(mart: DataFrame) -> DataFrame:
    """Assign each active grid cell to a zone: a connected component of adjacent active cells.

    A cell is active if its earthquake count is at least the mean over non-empty cells.
    After the first aggregation there is at most one row per grid cell.
    """
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    earthquakes = mart.filter("type = 'earthquake'").filter(
        has_valid_coordinates(longitude, latitude)
    )
    cell_keys = map_cell(longitude, latitude, 1 / CELLS_PER_DEGREE)
    cell_counts = materialize(
        earthquakes.groupBy(*cell_keys).agg(F.count("*").alias("n_events"))
    )
    min_events = cell_counts.agg(
        F.expr("(sum(n_events) + count(*) - 1) div nullif(count(*), 0)")
    ).first()[0]
    active_cells = cell_counts.filter(
        F.col("n_events") >= F.lit(min_events)
    ).withColumn("node", _cell_id_at_offset(0, 0))

    neighbours = F.array(
        *(_cell_id_at_offset(*offset) for offset in _NEIGHBOUR_OFFSETS)
    )
    candidate_edges = active_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    )
    zones = connected_components(
        candidate_edges.join(active_cells.selectExpr("node as b"), "b", "left_semi")
    )
    zone_window = Window.partitionBy(F.coalesce("component", "node"))
    return active_cells.join(zones, "node", "left").select(
        "cell_x",
        "cell_y",
        "n_events",
        F.min_by("cell_x", "node").over(zone_window).alias("zone_x"),
        F.min_by("cell_y", "node").over(zone_window).alias("zone_y"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum("n_events").over(zone_window).alias("zone_events"),
    )


def _cell_id_at_offset(dx: int, dy: int) -> Column:
    """Return the id of the cell `dx` cells east and `dy` cells north of the row's cell.

    Ids are ordered by (cell_x, cell_y) and wrap at the antimeridian.
    """
    grid_column = F.pmod(
        F.col("cell_x") + dx + _NUM_GRID_COLUMNS // 2, F.lit(_NUM_GRID_COLUMNS)
    )
    return (
        grid_column * _NUM_GRID_COLUMNS + F.col("cell_y") + dy + _NUM_GRID_COLUMNS // 2
    )
