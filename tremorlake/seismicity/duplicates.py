"""Detect earthquakes reported under multiple ids, which uniqueness checks on id cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import (
    AXES,
    squared_chord_to_km,
    km_to_chord,
    squared_chord,
    vector_columns,
)
from tremorlake.operators.graphs import connected_components
from tremorlake.operators.proximity import Grid, bounding_box, is_near_box
from tremorlake.operators.skew import join_on, salted_join
from tremorlake.seismicity.epicentres import extract_epicentres


def find_near_duplicates(
    catalog: DataFrame, max_gap_ms: int = 16_000, max_km: float = 100.0
) -> DataFrame:
    """Return pairs of events from different networks within `max_gap_ms` and `max_km` of each other."""
    pairs = generate_candidate_pairs(
        extract_epicentres(catalog, "net", "time"), max_gap_ms, max_km
    )
    gap_ms = F.abs(F.col("time") - F.col("other_time"))
    chord_sq = squared_chord(vector_columns(), vector_columns("other_"))
    return pairs.filter(
        (gap_ms <= max_gap_ms) & (chord_sq <= km_to_chord(max_km) ** 2)
    ).select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        gap_ms.alias("gap_ms"),
        squared_chord_to_km(chord_sq).alias("distance_km"),
    )


def generate_candidate_pairs(
    events: DataFrame, max_gap_ms: int, max_km: float
) -> DataFrame:
    """Pair each event with potentially nearby events (`other_` columns) from networks that sort after its own.

    Grid cells are split into a fixed number of subcells, each smaller than the search range. An event is
    first joined to the per-network bounding boxes of those subcells, then only to the events in boxes
    within range. Each pair is therefore generated once, and no candidates come from a swarm reported by a
    single network or from two swarms that merely share a cell. Salting spreads hot cells across all tasks.
    """
    grid = Grid(3 * max_km, 4 * max_gap_ms)
    subgrid = Grid(0.75 * max_km, max_gap_ms)
    join_keys = ["cell", "part", "other_net"]
    indexed = events.withColumns(
        {"cell": grid.cell(), "part": subgrid.cell()}
    ).withColumnRenamed("net", "other_net")
    boxes = indexed.groupBy(join_keys).agg(*bounding_box([*AXES, "time"]))
    other_events = indexed.withColumnsRenamed(
        {name: f"other_{name}" for name in events.columns}
    )

    earliest = F.col("time") - max_gap_ms
    latest = F.col("time") + max_gap_ms
    in_range = (
        (F.col("high_time") >= earliest)
        & (F.col("low_time") <= latest)
        & is_near_box(vector_columns(), max_km)
    )
    probes = salted_join(
        grid.cells_in_reach(events, max_km, earliest, latest), boxes, ["cell"]
    )
    probes = probes.filter((F.col("net") < F.col("other_net")) & in_range).select(
        *events.columns, *join_keys
    )
    return salted_join(probes, other_events, join_keys)


def find_alias_groups(catalog: DataFrame) -> DataFrame:
    """Group events transitively linked by the aliases in `properties.ids`, and flag one preferred event per group.

    `group_id` is the group's smallest id. The most recently updated event is preferred, then the smallest id.
    """
    alias_edges = catalog.select(
        F.col("id").alias("a"), F.explode(F.split("properties.ids", ",")).alias("b")
    )
    components = connected_components(
        alias_edges.filter("b != '' and b != a")
    ).withColumnRenamed("node", "id")
    events = join_on(
        catalog.select("id", "properties.updated"), components, ["id"], "left"
    )

    sort_key = F.struct(F.col("updated").isNull(), -F.col("updated"), "id")
    groups = (
        events.filter("component is not null")
        .groupBy("component")
        .agg(
            F.min("id").alias("smallest"),
            F.count("*").alias("size"),
            F.min_by("id", sort_key).alias("preferred"),
        )
    )
    # Unlinked events use their own id as the join key, which matches no group. Null would be a hot key.
    events = events.withColumn("component", F.coalesce("component", "id"))
    return join_on(events, groups, ["component"], "left").selectExpr(
        "id",
        "coalesce(smallest, id) as group_id",
        "coalesce(size, 1) as group_size",
        "id = coalesce(preferred, id) as is_preferred",
    )
