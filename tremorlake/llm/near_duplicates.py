"""Near-duplicate clustering using an inverted index join on MinHash signature coordinates.

1. Deduplicate texts with identical shingle sets into a single node.
2. Index each node under every (coordinate, value) of its signature, and compute posting list lengths.
3. Apply prefix filtering: two signatures that match on T of K coordinates must share a posting list
   among the K - T + 1 shortest of each. Keeping each node in only those lists prunes most nodes,
   along with the lists caused by boilerplate.
4. Pick the most typical node of each list (by total posting list length) as its pivot. Merge lists
   with the same pivot into a neighborhood, so a node is shuffled once per pivot, not once per list.
5. Split neighborhoods into blocks of bounded size and add the pivot to each. Count collisions within
   each block, and verify pairs that reach T against their full shingle sets.
6. Compare the blocks of each neighborhood pairwise, skipping pairs whose nodes are both connected to
   the pivot. A tight cluster of any size therefore takes linear work. Only fringe nodes, those not
   yet connected to the pivot, are compared with the whole neighborhood, block by block.
7. Emit spanning edges from each task instead of all matching pairs, then run connected components
   to produce the final clusters.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tremorlake.functions.names import column
from tremorlake.llm.collisions import Tile
from tremorlake.llm.columns import with_python_columns
from tremorlake.llm.minhash import SKETCH_FIELDS, SimilarityConfig, sketches
from tremorlake.operators.graphs import connected_components
from tremorlake.operators.skew import (
    filter_by_ids,
    get_target_parallelism,
    detect_hot_keys,
    join_on,
    salted_join,
)
from tremorlake.storage.scratch import Scratch, materialize

# Target number of nodes per block. Blocks hold fewer when nodes have more than 1,000 shingles.
BLOCK_NODES = 1000
_SHINGLES_PER_NODE = 1000

_TILE_KEYS = ["pivot", "probe_block", "target_block"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    `component_id` is the smallest ID in the document's connected component, and `kept` is true for
    the document with that ID. Full texts are compared and nothing is capped: see `SimilarityConfig`
    for the only source of error.

    A null or blank text has no shingles and matches nothing. A row with a null ID also matches
    nothing, has no component and is kept. Duplicate rows each get the same result. Rows with the
    same ID but different texts are clustered separately. Other columns are ignored, and empty input
    produces empty output.
    """
    docs = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"), column(text).alias("text")
    )
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    with Scratch(docs.sparkSession) as scratch:
        docs_with_sketches = with_python_columns(
            docs,
            [F.col("text")],
            SKETCH_FIELDS,
            lambda: partial(sketches, similarity=similarity),
        )
        sketches_df = scratch.keep(
            docs_with_sketches.drop("text").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()

        by_fingerprint = sketches_df.filter(is_eligible).groupBy("fingerprint")
        duplicate_groups = (
            by_fingerprint.agg(F.min("node").alias("original"), F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        eligible_df = sketches_df.filter(is_eligible).select(
            "doc_id", "n_shingles", "node", "fingerprint"
        )
        members = scratch.keep(
            salted_join(eligible_df, duplicate_groups, ["fingerprint"], "left").drop(
                "fingerprint"
            )
        )
        duplicate_nodes = members.filter("node != original").select("node")
        nodes = filter_by_ids(
            sketches_df.filter(is_eligible), F.col("node"), duplicate_nodes, keep=False
        )

        inverted_join = _InvertedJoin(docs, similarity, block_nodes, scratch)
        components = connected_components(inverted_join.links(nodes))
        members = members.withColumn("node", F.coalesce("original", "node"))
        assignments = salted_join(members, components, ["node"], "left")
        assignments = scratch.keep(
            assignments.select(
                "doc_id", "n_shingles", F.coalesce("component", "node").alias("class")
            )
        )

        canonical_ids = assignments.groupBy("class").agg(
            F.min("doc_id").alias("component_id")
        )
        clustered_df = salted_join(assignments, canonical_ids, ["class"]).drop("class")
        ineligible_df = sketches_df.filter(~is_eligible).select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize(
            clustered_df.unionByName(ineligible_df).withColumn("kept", is_canonical)
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one document per cluster from `cluster_near_duplicates`, preserving the input columns.

    Rows with a null ID are kept, and duplicate rows are reduced to one. An ID with several texts
    keeps all of them if any is the canonical document of its cluster.
    """
    clusters = cluster_near_duplicates(docs, similarity, doc_id, text).filter(
        "doc_id is not null"
    )
    id_stats = clusters.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = materialize(id_stats.filter("not kept or n_rows > 1"))
    unaffected_docs = filter_by_ids(
        docs, column(doc_id), affected_ids.select("doc_id"), keep=False
    )
    ids_to_deduplicate = affected_ids.filter("kept").select("doc_id")
    if ids_to_deduplicate.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(docs, column(doc_id), ids_to_deduplicate).dropDuplicates(
            [doc_id, text]
        )
    )


class _InvertedJoin:
    """Builds edges that span every cluster from the nodes' signatures (steps 2 to 6)."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        block_nodes: int,
        scratch: Scratch,
    ):
        self._docs = docs
        self._similarity = similarity
        self._block_nodes = block_nodes
        self._keep = scratch.keep
        self._least_matches = similarity.least_matches()

    def links(self, nodes: DataFrame) -> DataFrame:
        members = self._keep(self._neighbourhoods(nodes))
        multi_block_pivots = (
            members.groupBy("pivot")
            .agg(self._n_blocks(F.lit(True)).alias("n_blocks"))
            .filter("n_blocks > 1")
        )
        multi_block_pivots = self._keep(multi_block_pivots)

        n_blocks = F.coalesce("n_blocks", F.lit(1))
        blocks = F.when(
            F.col("is_pivot"), F.sequence(F.lit(0), n_blocks - 1)
        ).otherwise(F.array(_block(n_blocks)))
        block_assignments = join_on(
            members, multi_block_pivots, ["pivot"], "left"
        ).withColumn("block", F.explode(blocks))
        intra_block_edges = self._confirmed(
            _build_tiles(
                block_assignments.withColumn("other_block", F.col("block")),
                members.columns,
            )
        )
        if multi_block_pivots.isEmpty():
            return intra_block_edges
        multi_block_members = join_on(
            members.filter("not is_pivot"), multi_block_pivots, ["pivot"], "left_semi"
        )
        return intra_block_edges.union(
            self._confirmed(
                _build_tiles(
                    self._meetings(multi_block_members, intra_block_edges),
                    members.columns,
                )
            )
        )

    def _prefixes(self, nodes: DataFrame) -> DataFrame:
        """Return nodes that share enough coordinates to match, with the `entries` of their shortest posting lists."""
        postings = nodes.select("node", F.explode("signature").alias("entry"))
        # Any ordering of the posting lists is valid. Sort hot keys last, so no task has to gather a whole hot list.
        is_hot_key = detect_hot_keys(postings, ["entry"])
        is_hot_key = F.lit(False) if is_hot_key is None else is_hot_key
        entry_window = Window.partitionBy(
            F.when(is_hot_key, F.xxhash64("entry", "node")).otherwise(F.col("entry"))
        )
        length = F.when(is_hot_key, 2**40).otherwise(F.count("*").over(entry_window))
        shared_postings = postings.withColumn("length", length).filter("length > 1")

        lists_by_node = shared_postings.groupBy("node").agg(
            F.collect_list(F.struct("length", "entry")).alias("lists")
        )
        prefix_length = F.size("lists") - (self._least_matches - 1)
        return lists_by_node.filter(prefix_length > 0).select(
            "node",
            F.slice(F.sort_array("lists"), 1, prefix_length).entry.alias("entries"),
            F.aggregate(
                "lists.length",
                F.lit(0).cast("bigint"),
                lambda total, length: total + length,
            ).alias("typical"),
        )

    def _neighbourhoods(self, nodes: DataFrame) -> DataFrame:
        """Return one row per (`pivot`, `node`), with the coordinates of the pivot's `lists` that contain the node."""
        postings = self._keep(self._prefixes(nodes)).select(
            "node", "typical", F.explode("entries").alias("entry")
        )
        # Packing (typical, node) into one decimal lets Spark use hash aggregation instead of sort aggregation.
        rank = F.col("typical").cast("decimal(16,0)") * F.lit(2**63 - 1).cast(
            "decimal(19,0)"
        ) + F.col("node")
        pivots = postings.groupBy("entry").agg(
            F.max_by("node", rank).alias("pivot"), F.count("*").alias("length")
        )
        coordinate = (F.col("entry") % self._similarity.n_coordinates).cast("smallint")
        members = (
            salted_join(
                postings.drop("typical"), pivots.filter("length > 1"), ["entry"]
            )
            .groupBy("pivot", "node")
            .agg(F.collect_list(coordinate).alias("lists"))
        )
        enriched_members = members.join(
            nodes.select("node", "doc_id", "text_hash", "n_shingles", "marks"), "node"
        )
        return enriched_members.withColumn("is_pivot", F.col("node") == F.col("pivot"))

    def _meetings(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Reassign blocks (fringe first, then the pivot's cluster) and pair each with every `other_block` to compare."""
        pivot_edges = edges.selectExpr(
            "a as node", "b as pivot", "true as settled"
        ).distinct()
        flagged_members = self._keep(
            members.join(pivot_edges, ["node", "pivot"], "left").fillna(
                {"settled": False}
            )
        )
        is_connected = F.col("settled")
        block_counts = flagged_members.groupBy("pivot").agg(
            self._n_blocks(~is_connected).alias("n_fringe"),
            self._n_blocks(is_connected).alias("n_settled"),
        )
        n_fringe_blocks = F.col("n_fringe")
        n_connected_blocks = F.col("n_settled")
        block = F.when(
            is_connected, n_fringe_blocks + _block(n_connected_blocks)
        ).otherwise(_block(n_fringe_blocks))
        n_other_blocks = F.when(is_connected, n_fringe_blocks).otherwise(
            n_fringe_blocks + n_connected_blocks
        )
        block_assignments = salted_join(
            flagged_members, block_counts.filter(n_fringe_blocks > 0), ["pivot"]
        ).withColumn("block", block)
        return block_assignments.withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )

    def _confirmed(self, tiles: DataFrame) -> DataFrame:
        """Find candidates by counting signature collisions, fetch their texts, and return the verified edges."""
        similarity = self._similarity
        min_matches = self._least_matches

        def filter_candidates(table: pa.Table) -> pa.Table:
            return Tile(table, similarity, min_matches).rows_with_a_match()

        def build_edges(table: pa.Table) -> pa.Table:
            return Tile(table, similarity, min_matches).links()

        candidates = self._keep(
            _group_by_tile(tiles).applyInArrow(filter_candidates, tiles.schema)
        )
        texts = filter_by_ids(
            self._docs, F.col("doc_id"), candidates.select("doc_id")
        ).distinct()
        candidates_with_text = candidates.join(
            texts.hint("merge"), ["doc_id", "text_hash"]
        )
        return self._keep(
            _group_by_tile(candidates_with_text).applyInArrow(
                build_edges, "a bigint, b bigint"
            )
        )

    def _n_blocks(self, condition: Column) -> Column:
        total_shingles = F.sum(
            F.when(
                condition, F.greatest("n_shingles", F.lit(_SHINGLES_PER_NODE))
            ).otherwise(0)
        )
        return F.ceil(total_shingles / (_SHINGLES_PER_NODE * self._block_nodes))


def _group_by_tile(df: DataFrame) -> GroupedData:
    """Group by tile with an explicit partition count, since AQE sizes by bytes and tiles are compute-heavy."""
    return df.repartition(get_target_parallelism(df.sparkSession), *_TILE_KEYS).groupBy(
        _TILE_KEYS
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _build_tiles(block_assignments: DataFrame, columns: list[str]) -> DataFrame:
    """Mark the lower block of each pair as the probe and the higher as the target; a self-paired block is both."""
    block = F.col("block")
    other_block = F.col("other_block")
    return block_assignments.select(
        *columns,
        F.least(block, other_block).alias("probe_block"),
        F.greatest(block, other_block).alias("target_block"),
        (block <= other_block).alias("probe"),
        (block >= other_block).alias("target"),
    )
