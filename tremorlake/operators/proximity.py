"""Spatiotemporal neighbour search without a cross join.

Events are indexed on a space-time grid, and each probe joins only the cells in its search range.
Dense cells are subdivided recursively: fully covered subcells contribute one pre-aggregated row,
out-of-range subcells are pruned, and only partially covered subcells are expanded. The result is
exact, and the cost for an aftershock swarm scales roughly with the boundary rather than the volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import AXES, km_to_chord, squared_length, vector_columns
from tremorlake.operators.skew import get_target_parallelism, join_on
from tremorlake.storage.scratch import materialize

# Aggregate function per column, e.g. {"n": F.sum}. Each must also be able to merge its own partial results.
Aggregations = Mapping[str, Callable[[str], Column]]

DENSE_CELL_THRESHOLD = 1024
_SPLITS_PER_AXIS = 4
_MAX_DEPTH = 12
_DIMENSIONS = (*AXES, "time", "mag")


@dataclass(frozen=True)
class Grid:
    """A global grid of cubes with side `side_km` and time buckets of `span_ms`. Cell ids are hashes."""

    side_km: float
    span_ms: int

    def cell(self) -> Column:
        """Return the cell id for a row with x, y, z and time."""
        return F.xxhash64(*self._position())

    def part(self, depth: int) -> Column:
        """Return the id of the row's subcell within its `cell` at subdivision level `depth`."""
        scale = _SPLITS_PER_AXIS**depth
        return F.xxhash64(
            "cell",
            *self._position(scale),
            F.rint(F.col("mag") * scale / _SPLITS_PER_AXIS**2),
        )

    def cells_in_reach(
        self, df: DataFrame, radius_km: float, time_from: Column, time_to: Column
    ) -> DataFrame:
        """Explode each row into one row per `cell` that may contain points within the radius and time range."""
        side = km_to_chord(self.side_km)
        radius = km_to_chord(radius_km)
        extents = []
        for axis in vector_columns():
            # Points lie on the sphere, so the maximum offset is small along an axis close to the surface normal.
            max_offset = radius * F.sqrt(F.abs(1 - axis * axis)) + radius**2
            extents.append(((axis - max_offset) / side, (axis + max_offset) / side))
        extents.append((time_from / self.span_ms, time_to / self.span_ms))
        index_cols = [f"_step_{i}" for i in range(len(extents))]
        for index_col, (low, high) in zip(index_cols, extents, strict=True):
            df = df.withColumn(
                index_col, F.explode(F.sequence(F.floor(low), F.floor(high)))
            )
        return df.withColumn("cell", F.xxhash64(*index_cols)).drop(*index_cols)

    def _position(self, scale: int = 1) -> list[Column]:
        grid_coords = [
            axis / km_to_chord(self.side_km) for axis in vector_columns()
        ] + [F.col("time") / self.span_ms]
        return [F.floor(coord * scale) for coord in grid_coords]


def aggregate_neighbours(
    probes: DataFrame,
    events: DataFrame,
    aggregations: Aggregations,
    radius_km: float,
    grid: Grid,
    latest_per: str | None = None,
    crowded_cell_events: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Join each probe to partial aggregates that together cover every matching event exactly once.

    `events` must have x, y, z, `time`, `mag` and the columns named in `aggregations`. An event
    matches if it is within `radius_km` of the probe's x, y and z, its time is between `time_from`
    and `time_to` inclusive, and its mag is strictly between `mag_above` and `mag_below`. The result
    contains the remaining probe columns and the partial aggregates, for the caller to combine.

    If only each probe's latest events are needed, pass the probe key column as `latest_per`.
    Subcells that end before an already matched event are then pruned.
    """
    search_cols = [
        *(f"probe_{axis}" for axis in AXES),
        "time_from",
        "time_to",
        "mag_above",
        "mag_below",
    ]
    frontier = grid.cells_in_reach(
        probes, radius_km, F.col("time_from"), F.col("time_to")
    )
    frontier = frontier.withColumnsRenamed({axis: f"probe_{axis}" for axis in AXES})
    passthrough_cols = [
        name for name in frontier.columns if name not in (*search_cols, "cell")
    ]
    events = events.select(*_DIMENSIONS, *aggregations, grid.cell().alias("cell"))
    is_in_range = _covers_box(radius_km, "", "")
    # Each row in a dense cell joins with hundreds of others, so repartition both sides across all tasks.
    num_partitions = get_target_parallelism(events.sparkSession)
    partial_results = []

    for depth in range(1, _MAX_DEPTH + 1):
        dense_cells = (
            events.groupBy("cell")
            .count()
            .filter(F.col("count") > crowded_cell_events)
            .select("cell")
        )
        if depth > 1:
            dense_cells = dense_cells.join(frontier.select("cell").distinct(), "cell")
        dense_cells = materialize(dense_cells)
        if dense_cells.isEmpty():
            break
        sparse_events = join_on(events, dense_cells, ["cell"], "left_anti")
        partial_results.append(
            join_on(frontier, sparse_events, ["cell"]).filter(is_in_range)
        )

        dense_events = join_on(events, dense_cells, ["cell"], "left_semi")
        if depth == 1:
            # Pre-aggregate events that are identical in every dimension, since subdivision cannot separate them.
            dense_events = dense_events.groupBy("cell", *_DIMENSIONS).agg(
                *_build_agg_exprs(aggregations)
            )
        dense_events = materialize(
            dense_events.repartition(num_partitions).withColumn(
                "part", grid.part(depth)
            )
        )
        dense_cell_probes = join_on(
            frontier, dense_cells, ["cell"], "left_semi"
        ).repartition(num_partitions)
        matches = materialize(
            _join_subcells(
                dense_cell_probes, dense_events, aggregations, radius_km, latest_per
            )
        )
        partial_results.append(matches.filter("covered"))
        frontier = matches.filter("not covered").select(
            *passthrough_cols, *search_cols, F.col("part").alias("cell")
        )
        events = dense_events.drop("cell").withColumnRenamed("part", "cell")

    partial_results.append(join_on(frontier, events, ["cell"]).filter(is_in_range))
    return reduce(
        DataFrame.unionByName,
        (df.select(*passthrough_cols, *aggregations) for df in partial_results),
    )


def bounding_box(dimensions: Sequence[str]) -> list[Column]:
    """Return min and max aggregates for each dimension, aliased `low_<name>` and `high_<name>`."""
    bound_aggs = {"low": F.min, "high": F.max}
    return [
        agg_func(name).alias(f"{bound}_{name}")
        for bound, agg_func in bound_aggs.items()
        for name in dimensions
    ]


def is_near_box(point: Sequence[Column], radius_km: float) -> Column:
    """Check whether any part of the x, y, z `bounding_box` is within the radius of the point."""
    min_distances = [
        F.greatest(lower - centre, centre - upper, F.lit(0.0))
        for centre, lower, upper in zip(
            point, vector_columns("low_"), vector_columns("high_"), strict=True
        )
    ]
    return squared_length(min_distances) <= km_to_chord(radius_km) ** 2


def _join_subcells(
    probes: DataFrame,
    events: DataFrame,
    aggregations: Aggregations,
    radius_km: float,
    latest_per: str | None,
) -> DataFrame:
    """Join probes to the subcells they may intersect, flagging those that are fully `covered`."""
    subcells = events.groupBy("cell", "part").agg(
        *bounding_box(_DIMENSIONS), *_build_agg_exprs(aggregations)
    )
    matches = join_on(probes, subcells, ["cell"]).filter(_may_intersect_box(radius_km))
    matches = matches.withColumn("covered", _covers_box(radius_km, "low_", "high_"))
    if latest_per:
        latest_covered_time = F.max(F.when(F.col("covered"), F.col("high_time"))).over(
            Window.partitionBy(latest_per)
        )
        matches = (
            matches.withColumn("outdone", F.col("high_time") < latest_covered_time)
            .filter("outdone is not true")
            .drop("outdone")
        )
    return matches.drop(
        *(
            name
            for name in subcells.columns
            if name not in ("cell", "part", *aggregations)
        )
    )


def _build_agg_exprs(aggregations: Aggregations) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def _covers_box(radius_km: float, low_prefix: str, high_prefix: str) -> Column:
    """Check whether the probe's search range fully contains the box whose bounds have the given column prefixes."""
    max_distances = [
        F.greatest(centre - lower, upper - centre)
        for centre, lower, upper in zip(
            vector_columns("probe_"),
            vector_columns(low_prefix),
            vector_columns(high_prefix),
            strict=True,
        )
    ]
    return F.expr(
        f"{low_prefix}time >= time_from and {high_prefix}time <= time_to and {low_prefix}mag > mag_above and {high_prefix}mag < mag_below"
    ) & (squared_length(max_distances) <= km_to_chord(radius_km) ** 2)


def _may_intersect_box(radius_km: float) -> Column:
    """Check whether the probe's search range may intersect a subcell's bounding box."""
    return F.expr(
        "high_time >= time_from and low_time <= time_to and high_mag > mag_above and low_mag < mag_below"
    ) & is_near_box(vector_columns("probe_"), radius_km)
