"""Identify aftershocks: smaller events that occur near a strong shock and shortly after it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.epoch import MS_PER_DAY
from tremorlake.functions.geo import AXES
from tremorlake.operators.graphs import find_roots
from tremorlake.operators.proximity import Grid, aggregate_neighbours
from tremorlake.operators.skew import join_on
from tremorlake.seismicity.epicentres import extract_epicentres
from tremorlake.storage.scratch import materialize


def count_aftershocks(
    catalog: DataFrame, min_mag: float = 6.0, days: int = 30, radius_km: float = 100.0
) -> DataFrame:
    """For each shock of at least `min_mag`, count the smaller events within `radius_km` over the next `days` days."""
    events = extract_epicentres(catalog, "mag", "time")
    shocks = events.filter(F.col("mag") >= min_mag)

    # Use two probes per shock: one for the first day and one for the remaining days.
    probes = shocks.withColumn(
        "is_first_day", F.explode(F.lit([True, False]))
    ).selectExpr(
        "id",
        "is_first_day",
        *AXES,
        f"time + if(is_first_day, 0, {MS_PER_DAY}) + 1 as time_from",
        f"time + if(is_first_day, 1L, {days}L) * {MS_PER_DAY} as time_to",
        "double('-inf') as mag_above",
        "mag as mag_below",
    )
    # Events below min_mag are smaller than every shock, so clamp them to one magnitude to avoid needless cell splits.
    clamped_mag = F.greatest("mag", F.lit(math.nextafter(min_mag, -math.inf)))
    candidates = events.withColumns(
        {"n": F.lit(1).cast("long"), "strongest": F.col("mag"), "mag": clamped_mag}
    )
    grid = Grid(side_km=2 * radius_km, span_ms=days * MS_PER_DAY)
    matches = aggregate_neighbours(
        probes, candidates, {"n": F.sum, "strongest": F.max}, radius_km, grid
    )
    counts = matches.groupBy("id").agg(
        F.sum("n").alias("n_aftershocks"),
        F.sum(F.when(F.col("is_first_day"), F.col("n"))).alias("n_first_day"),
        F.max("strongest").alias("max_aftershock_mag"),
    )
    return (
        shocks.select("id", "mag")
        .join(counts, "id", "left")
        .fillna(0, ["n_aftershocks", "n_first_day"])
    )


def find_parents(
    events: DataFrame, min_mag: float = 5.0, days: int = 7, radius_km: float = 50.0
) -> DataFrame:
    """Return the `parent_id` of each event that has a parent, given the output of `extract_epicentres`.

    The parent is the latest larger shock of at least `min_mag` within `radius_km` in the preceding
    `days` days. Ties are broken by the smallest id.
    """
    # Assign increasing ids in priority order so that the parent can be selected with a max aggregation.
    ranked = events.filter(F.col("mag") >= min_mag).orderBy("time", F.desc("id"))
    shocks = materialize(ranked.withColumn("parent", F.monotonically_increasing_id()))

    probes = events.selectExpr(
        "id",
        *AXES,
        f"time - {days * MS_PER_DAY}L as time_from",
        "time - 1 as time_to",
        "mag as mag_above",
        "double('inf') as mag_below",
    )
    grid = Grid(side_km=4 * radius_km, span_ms=2 * days * MS_PER_DAY)
    matches = aggregate_neighbours(
        probes, shocks, {"parent": F.max}, radius_km, grid, latest_per="id"
    )
    best_matches = matches.groupBy("id").agg(F.max("parent").alias("parent"))
    return join_on(
        best_matches, shocks.selectExpr("parent", "id as parent_id"), ["parent"]
    ).drop("parent")


def build_aftershock_families(catalog: DataFrame, **thresholds: float) -> DataFrame:
    """Return each event's `parent_id`, `root_id` (its main shock) and `generation` (its depth below the root).

    `thresholds` are forwarded to `find_parents`.
    """
    events = extract_epicentres(catalog, "mag", "time")
    children = materialize(find_parents(events, **thresholds))

    # Few events are parents, and only their ancestor chains need to be traversed.
    parents = children.selectExpr("parent_id as id").distinct()
    parent_roots = find_roots(
        children.join(parents, "id", "left_semi").toDF("node", "parent")
    )
    children_with_roots = join_on(
        children,
        parent_roots.withColumnRenamed("node", "parent_id"),
        ["parent_id"],
        "left",
    )
    return join_on(events.select("id"), children_with_roots, ["id"], "left").selectExpr(
        "id",
        "parent_id",
        "coalesce(root, parent_id, id) as root_id",
        "if(parent_id is null, 0L, coalesce(steps, 0) + 1) as generation",
    )


def decluster_catalog(catalog: DataFrame, **thresholds: float) -> DataFrame:
    """Remove aftershocks from the catalogue. Events without a location or magnitude have no parent and are kept."""
    return catalog.join(
        find_parents(extract_epicentres(catalog, "mag", "time"), **thresholds),
        "id",
        "left_anti",
    )
