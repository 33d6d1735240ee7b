"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.operators.skew import join_on
from tremorlake.storage.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `edges` (a, b) with a representative node as its `component`.

    Each iteration relabels every node with its lowest-hash neighbour, including itself. This
    contracts both chains and hubs by a constant factor on average, and fully contracted components
    drop out (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("a", "b"))
        label_mappings = []
        while True:
            label_mappings.append(
                scratch.keep(_find_min_hash_neighbours(edges, seed=len(label_mappings)))
            )
            edges = scratch.keep(_contract_edges(edges, label_mappings[-1]))
            if not edges.count():
                break

        components = label_mappings.pop()
        for label_mapping in reversed(label_mappings):
            final_labels = components.select(
                F.col("node").alias("component"), F.col("component").alias("final")
            )
            components = join_on(
                label_mapping, final_labels, ["component"], "left"
            ).select("node", F.coalesce("final", "component").alias("component"))
        return materialize(components)


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each node's `root` and its distance in `steps`, given a forest of (`node`, `parent`) edges.

    A root is a parent with no row of its own. Pointer jumping doubles the distance covered per iteration.
    """
    with Scratch(edges.sparkSession) as scratch:
        ancestors = scratch.keep(
            edges.selectExpr("node", "parent as root", "1L as steps", "true as moved")
        )
        while not ancestors.filter("moved").isEmpty():
            next_ancestors = ancestors.selectExpr(
                "node as root", "root as next_root", "steps as next_steps"
            )
            ancestors = scratch.keep(
                join_on(ancestors, next_ancestors, ["root"], "left").selectExpr(
                    "node",
                    "coalesce(next_root, root) as root",
                    "steps + coalesce(next_steps, 0) as steps",
                    "next_root is not null as moved",
                )
            )
        return materialize(ancestors.drop("moved"))


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, label_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_on(
            edges, label_mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    remaining_edges = edges.filter("new_a != new_b")
    return remaining_edges.selectExpr(
        "least(new_a, new_b) as a", "greatest(new_a, new_b) as b"
    ).distinct()
