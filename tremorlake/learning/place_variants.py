"""Resolve place name variants to a canonical region name.

The static normalization rules treat 'fiji', 'fiji islands', 'southern fiji' and 'suva, fiji' as
distinct, and truncate accented names. A name is merged into a more frequent one if it contains that
name's distinctive words, or is a truncated form of them, and their events overlap spatially.
Distant places with similar names and nearby places with unrelated names are not merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.geo import (
    AXES,
    squared_chord_to_km,
    km_to_chord,
    has_valid_coordinates,
    squared_chord,
    squared_length,
    unit_vector,
    vector_columns,
)
from tremorlake.functions.places import ALIASES
from tremorlake.layers.models import filter_known_places
from tremorlake.operators.graphs import find_roots
from tremorlake.operators.proximity import Grid
from tremorlake.operators.skew import get_max_row_per_key, join_on, salted_join
from tremorlake.storage.scratch import Scratch, materialize

# Stop words that describe a position in or near a region without identifying it. 'ern' is what
# remains of 'southern' after the direction rule is applied.
GENERIC_WORDS = """
    the of off near km ern upper lower central north south east west northern southern eastern western
    northeast northwest southeast southwest n s e w ne nw se sw nne ene ese sse ssw wsw wnw nnw
    island islands sea bay coast ridge region regional zone border
""".split()

# Accented letters and their ASCII equivalents, for accent-insensitive matching.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøšùúûüýÿž"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooosuuuuyyz"

# A bare compass prefix is part of the name, as in 'west virginia'; 'western' and 'west of' are not.
_COMPASS_PREFIX_PATTERN = (
    rf"\b(north|south|east|west) +(?!(?:{'|'.join(GENERIC_WORDS)})\b)(?=\p{{L}})"
)
# Events with the same place name in a grid cell of this size are aggregated to one point.
_CELL_SIZE_KM = 25.0
# The maximum rank grows by this factor on each pass, so long candidate lists need few passes.
_RANK_GROWTH = 16


def unite_variants(
    mart: DataFrame, max_km: float = 600.0, min_overlap: float = 2 / 3
) -> DataFrame:
    """Map each place to its canonical `region`, with both event counts and the distance between their centroids.

    Candidates are ranked by frequency per grid cell and spelling, and each name's n-grams are looked
    up in the cells within `max_km`. A name is merged into the most frequent candidate that overlaps at
    least `min_overlap` of its events. Lower ranks are checked only while they could beat the best match.
    """
    points = materialize(_aggregate_by_cell(mart))
    places = materialize(_places(points))
    grid = Grid(side_km=max_km, span_ms=1)
    located = places.filter("x is not null").withColumns(
        {"words": _extract_distinctive_words(F.col("place")), "time": F.lit(0)}
    )

    candidates = located.select(
        *places.columns,
        grid.cell().alias("cell"),
        _explode_candidate_spellings().alias("spelling"),
    )
    frequency_window = Window.partitionBy("cell", "spelling").orderBy(
        F.desc("n_events"), F.desc("place")
    )
    candidates = materialize(
        candidates.filter("spelling != ''").withColumn(
            "rank", F.row_number().over(frequency_window)
        )
    )
    probes = grid.cells_in_reach(
        _with_candidate_ngrams(located.drop("spread"), candidates),
        max_km,
        F.lit(0),
        F.lit(0),
    )
    parents = _find_parent_names(probes, candidates, points, max_km, min_overlap)

    regions = find_roots(parents).selectExpr("node as place", "root")
    members = places.join(regions, "place", "left").withColumn(
        "other_place", F.coalesce("root", "place")
    )
    region_counts = members.groupBy("other_place").agg(
        F.sum("n_events").alias("region_events")
    )
    return join_on(
        members,
        _with_other_prefix(places).join(region_counts, "other_place"),
        ["other_place"],
    ).select(
        "place",
        F.col("other_place").alias("region"),
        "n_events",
        "region_events",
        squared_chord_to_km(
            squared_chord(vector_columns(), vector_columns("other_"))
        ).alias("distance_km"),
    )


def _aggregate_by_cell(mart: DataFrame) -> DataFrame:
    """Return the event count `n` and mean position per place and cell. The feed uses (0, 0) for a missing location."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    has_location = has_valid_coordinates(longitude, latitude) & (
        (longitude != 0) | (latitude != 0)
    )
    position = {
        axis: F.when(has_location, value)
        for axis, value in unit_vector(longitude, latitude).items()
    }
    cells = (
        filter_known_places(mart)
        .withColumns(position)
        .groupBy(
            "place",
            *(F.floor(axis / km_to_chord(_CELL_SIZE_KM)) for axis in vector_columns()),
        )
    )
    return cells.agg(
        F.count("*").alias("n"), *(F.avg(axis).alias(axis) for axis in AXES)
    ).select("place", "n", *AXES)


def _places(points: DataFrame) -> DataFrame:
    """Return each place's event count, unit centroid vector and `spread` (RMS distance from the mean position)."""
    n_located = F.sum(F.when(F.col("x").isNotNull(), F.col("n")))
    means = ((F.sum(F.col(axis) * F.col("n")) / n_located).alias(axis) for axis in AXES)
    places = points.groupBy("place").agg(F.sum("n").alias("n_events"), *means)
    direction = {
        axis: F.try_divide(axis, F.sqrt(squared_length(vector_columns())))
        for axis in AXES
    }
    return places.withColumns(
        {"spread": F.sqrt(F.abs(1 - squared_length(vector_columns()))), **direction}
    )


def _find_parent_names(
    probes: DataFrame,
    candidates: DataFrame,
    points: DataFrame,
    max_km: float,
    min_overlap: float,
) -> DataFrame:
    """Return (`node`, `parent`) edges from each matched name to its most frequent nearby, overlapping candidate."""
    join_keys = ["cell", "spelling"]
    order_cols = ["other_n_events", "other_place"]
    candidates = _with_other_prefix(candidates)
    probe_priority = F.struct("n_events", "place")
    candidate_priority = F.struct(*order_cols)
    is_near = (
        squared_chord(vector_columns(), vector_columns("other_"))
        <= km_to_chord(max_km) ** 2
    )
    # Use a larger match radius for candidates with fewer or more dispersed events, to cover the gaps between them.
    radius = (2 * F.col("spread") + km_to_chord(max_km)) / F.sqrt(
        "other_n_events"
    ) + km_to_chord(_CELL_SIZE_KM)

    with Scratch(points.sparkSession) as scratch:
        best_matches, min_rank, max_rank = None, 1, 1
        while best_matches is None or not probes.isEmpty():
            joined = join_on(
                probes,
                candidates.filter(F.col("rank").between(min_rank, max_rank)),
                join_keys,
            )
            pairs = (
                joined.filter((candidate_priority > probe_priority) & is_near)
                .select("place", *order_cols, radius.alias("reach"))
                .distinct()
            )
            matches = _with_overlap(scratch.keep(pairs), points).filter(
                F.col("overlap") >= min_overlap
            )
            matches = matches.select("place", *order_cols)
            best_matches = scratch.keep(
                get_max_row_per_key(
                    matches if best_matches is None else best_matches.union(matches),
                    ["place"],
                    order_cols,
                )
            )

            pending = join_on(
                probes,
                candidates.filter(F.col("rank") == max_rank + 1).select(
                    *join_keys, *order_cols
                ),
                join_keys,
            )
            pending = join_on(
                pending,
                best_matches.select("place", candidate_priority.alias("found")),
                ["place"],
                "left",
            )
            can_improve = (candidate_priority > probe_priority) & (
                F.col("found").isNull() | (candidate_priority > F.col("found"))
            )
            probes = scratch.keep(pending.filter(can_improve).select(probes.columns))
            min_rank, max_rank = max_rank + 1, max_rank * _RANK_GROWTH
        return materialize(
            best_matches.selectExpr("place as node", "other_place as parent")
        )


def _with_overlap(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Add `overlap`, the fraction of `place` events within distance `reach` of any `other_place` event."""
    points = points.filter("x is not null")
    radius = F.col("reach")
    cell_cols = [f"cube_{axis}" for axis in AXES]
    candidate_points = salted_join(
        _with_other_prefix(points.drop("n")),
        pairs.select("other_place", "reach").distinct(),
        ["other_place"],
    )
    for name, axis in zip(cell_cols, vector_columns("other_"), strict=True):
        min_cell = F.floor((axis - radius) / (2 * radius))
        candidate_points = candidate_points.withColumn(
            name, F.explode(F.array(min_cell, min_cell + 1))
        )
    probe_cell = {
        name: F.floor(axis / (2 * radius))
        for name, axis in zip(cell_cols, vector_columns(), strict=True)
    }
    probe_points = salted_join(points, pairs, ["place"]).withColumns(probe_cell)

    joined = join_on(
        probe_points,
        candidate_points.drop("reach"),
        ["other_place", *cell_cols],
        "left",
    )
    is_near = F.bool_or(
        squared_chord(vector_columns(), vector_columns("other_")) <= radius * radius
    ).alias("is_near")
    flagged_points = joined.groupBy(*pairs.columns, "n", *AXES).agg(is_near)
    return flagged_points.groupBy(pairs.columns).agg(
        F.expr("sum(if(is_near, n, 0)) / sum(n)").alias("overlap")
    )


def _extract_distinctive_words(place: Column) -> Column:
    """Extract the words that identify a region, ignoring parenthesized text because it refers to other places."""
    name = F.regexp_replace(
        F.regexp_replace(place, r"\([^)]*\)?", " "), _COMPASS_PREFIX_PATTERN, "$1"
    )
    words = F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0)
    aliases = F.create_map(*(F.lit(text) for pair in ALIASES.items() for text in pair))
    distinctive_words = F.filter(words, lambda word: ~word.isin(GENERIC_WORDS))
    return F.transform(distinctive_words, lambda word: F.coalesce(aliases[word], word))


def _explode_candidate_spellings() -> Column:
    """Explode a name into its unaccented spelling and the truncated forms that an ASCII-only rule would produce."""
    name = F.array_join("words", " ")
    truncated_forms = (
        F.regexp_extract(name, pattern, 1)
        for pattern in (r"\A([a-z ]+)[^a-z ]", r"[^a-z ]([a-z ]+)\z")
    )
    return F.explode(
        F.array(F.translate(name, _ACCENTED_CHARS, _UNACCENTED_CHARS), *truncated_forms)
    )


def _with_candidate_ngrams(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per name and n-gram of its `words`, of any length, that could match a candidate `spelling`.

    An index maps each word to the word counts of the candidate spellings that start with it.
    """
    index = candidates.selectExpr(
        "substring_index(spelling, ' ', 1) as word",
        "size(split(spelling, ' ')) as n_words",
    )
    unaccented = names.withColumn(
        "words",
        F.transform(
            "words", lambda word: F.translate(word, _ACCENTED_CHARS, _UNACCENTED_CHARS)
        ),
    )
    ngram_starts = salted_join(
        unaccented.select("*", F.posexplode("words").alias("start", "word")),
        index.distinct(),
        ["word"],
    )
    spelling = F.array_join(F.slice("words", F.col("start") + 1, F.col("n_words")), " ")
    return ngram_starts.withColumn("spelling", spelling).drop(
        "words", "start", "word", "n_words"
    )


def _with_other_prefix(places: DataFrame) -> DataFrame:
    return places.withColumnsRenamed(
        {name: f"other_{name}" for name in ("place", "n_events", *AXES)}
    )
