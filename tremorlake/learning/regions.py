"""Cluster epicentres into broad seismic regions with spherical k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.geo import (
    AXES,
    squared_chord_to_km,
    km_to_chord,
    vector_to_latitude,
    vector_to_longitude,
    vector_columns,
)
from tremorlake.seismicity.epicentres import extract_epicentres
from tremorlake.storage.scratch import Scratch

Point = tuple[float, float, float]

_CELL_SIZE_KM = 100
_CONVERGENCE_TOLERANCE_KM = 25


def cluster_epicentres(
    catalog: DataFrame, n_regions: int = 20, seed: int = 7
) -> DataFrame:
    """Return each located event with its nearest centroid and the distance to it.

    K-means iterates over event counts per 100 km grid cell, so its input size is bounded. The
    centroids are then refined on the individual events, which usually takes one pass.
    """
    events = extract_epicentres(catalog)
    centroids = _refine_centroids(
        events, _fit_initial_centroids(events, n_regions, seed), n_regions
    )
    centroid = [
        F.get(F.lit([point[index] for point in centroids]), "cluster")
        for index in range(len(AXES))
    ]
    return _with_nearest_cluster(events, centroids).select(
        "id",
        F.col("cluster").cast("long"),
        vector_to_longitude(centroid).alias("centre_longitude"),
        vector_to_latitude(centroid).alias("centre_latitude"),
        squared_chord_to_km(F.col("apart")).alias("distance_km"),
    )


def _fit_initial_centroids(events: DataFrame, n_regions: int, seed: int) -> list[Point]:
    cells = events.groupBy(
        *(F.floor(axis / km_to_chord(_CELL_SIZE_KM)) for axis in vector_columns())
    )
    cells = cells.agg(
        F.count("*").alias("n"), F.array(*map(F.avg, AXES)).alias("mean")
    ).select("n", "mean")
    with Scratch(events.sparkSession) as scratch:
        cells = scratch.keep(cells.orderBy("mean"))
        if n_regions < 2 or cells.isEmpty():
            return [(1.0, 0.0, 0.0)]
        kmeans = KMeans(k=n_regions, distanceMeasure="cosine", weightCol="n", seed=seed)
        model = kmeans.fit(cells.withColumn("features", array_to_vector(F.col("mean"))))
    return [_to_unit_vector(centroid) for centroid in model.clusterCenters()]


def _refine_centroids(
    events: DataFrame, centroids: list[Point], n_regions: int
) -> list[Point]:
    """Run Lloyd's algorithm until all centroids converge and no cluster is empty.

    Empty clusters are reseeded with the event in another cluster that is farthest from its centroid.
    """
    while True:
        clusters = (
            _with_nearest_cluster(events, centroids)
            .groupBy("cluster")
            .agg(
                F.array(*map(F.sum, AXES)).alias("total"),
                F.expr(
                    "min(x) = max(x) and min(y) = max(y) and min(z) = max(z) as is_one_point"
                ),
            )
            .collect()
        )
        if not clusters:
            return centroids
        means = {
            row.cluster: _to_unit_vector(row.total) or centroids[row.cluster]
            for row in sorted(clusters)
        }
        clusters_to_split = [row.cluster for row in clusters if not row.is_one_point][
            : n_regions - len(means)
        ]
        has_converged = all(
            math.dist(mean, centroids[cluster_id])
            <= km_to_chord(_CONVERGENCE_TOLERANCE_KM)
            for cluster_id, mean in means.items()
        )
        if has_converged and not clusters_to_split:
            return [centroids[cluster_id] for cluster_id in means]

        reseed_candidates = _with_nearest_cluster(events, centroids).filter(
            F.col("cluster").isin(clusters_to_split)
        )
        outliers = reseed_candidates.groupBy("cluster").agg(
            F.max_by(F.array(*AXES), "apart")
        )
        centroids = [
            *means.values(),
            *(tuple(point) for _, point in sorted(outliers.collect())),
        ]


def _with_nearest_cluster(events: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the index of the nearest centroid (`cluster`) and the squared chord distance to it (`apart`)."""
    distance_exprs = (
        " + ".join(
            f"({axis} - {value!r}D) * ({axis} - {value!r}D)"
            for axis, value in zip(AXES, centroid, strict=True)
        )
        for centroid in centroids
    )
    return events.withColumn(
        "chords", F.expr(f"array({', '.join(distance_exprs)})")
    ).selectExpr(
        "id",
        *AXES,
        "array_min(chords) as apart",
        "int(array_position(chords, array_min(chords)) - 1) as cluster",
    )


def _to_unit_vector(vector: list[float]) -> Point | None:
    norm = math.hypot(*vector)
    return tuple(float(component / norm) for component in vector) if norm else None
