"""Grid cell aggregates and sampled points for the dashboard map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import has_valid_coordinates, map_cell

# Cell sizes in degrees by zoom level; each is an integer multiple of the last (finest) size.
CELL_DEGREES = (4.0, 1.0, 0.25)

# Sampling strata as (name, minimum magnitude, weight). The weight is the number of events per sampled point.
STRATA = (("strong", 6.0, 1), ("moderate", 4.0, 10))
WEAK_STRATUM, WEAK_WEIGHT = "weak", 100


def map_cells(mart: DataFrame) -> DataFrame:
    """Return the event count, maximum magnitude and most frequent place per zoom level and grid cell.

    Events are aggregated once at the finest resolution, then rolled up to the coarser zoom levels.
    """
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    min_size = CELL_DEGREES[-1]
    agg_exprs = [F.sum("n_events").alias("n_events"), F.max("max_mag").alias("max_mag")]
    base_cells = (
        mart.filter(has_valid_coordinates(longitude, latitude))
        .groupBy(*map_cell(longitude, latitude, min_size), "place")
        .agg(F.count("*").alias("n_events"), F.max("mag").alias("max_mag"))
    )
    cells = base_cells.select(
        "*",
        F.posexplode(F.lit([size / min_size for size in CELL_DEGREES])).alias(
            "zoom", "scale"
        ),
    )
    cells = cells.withColumns(
        {name: F.floor(F.col(name) / F.col("scale")) for name in ("cell_x", "cell_y")}
    )
    place_stats = cells.groupBy(
        F.col("zoom").cast("long").alias("zoom"), "cell_x", "cell_y", "place"
    ).agg(*agg_exprs)

    sort_key = F.when(F.col("place") != "", F.struct(-F.col("n_events"), "place"))
    return place_stats.groupBy("zoom", "cell_x", "cell_y").agg(
        *agg_exprs, F.min_by("place", sort_key).alias("top_place")
    )


def sample_points(mart: DataFrame) -> DataFrame:
    """Return a stratified sample: all strong events, and the others at a rate of 1 / `weight`.

    Sampling uses a deterministic hash of the id and stratum, so a point stays in the sample when events are added.
    """
    stratum = F.lit(WEAK_STRATUM)
    weight = F.lit(WEAK_WEIGHT)
    for name, min_mag, stratum_weight in reversed(STRATA):
        stratum = F.when(F.col("mag") >= min_mag, name).otherwise(stratum)
        weight = F.when(F.col("mag") >= min_mag, stratum_weight).otherwise(weight)

    points = mart.select(
        "id",
        "time",
        "latitude",
        "longitude",
        "mag",
        stratum.alias("stratum"),
        weight.cast("long").alias("weight"),
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("id", "stratum"), 11) / float(2**53)
    return points.filter(hash_fraction * F.col("weight") < 1)
