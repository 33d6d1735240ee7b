"""Flatten reply trees into linear conversations by enumerating and ranking root-to-leaf paths."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.operators.shaping import union_by_name
from tremorlake.operators.skew import (
    BROADCAST_IDS,
    filter_by_ids,
    get_max_row_per_key,
    detect_hot_keys,
    join_on,
    salted_join,
)
from tremorlake.storage.scratch import Scratch, materialize


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear conversations (`conv_id`, integer `turn`, `role`, `text`) to single-branch reply trees.

    Every row, including duplicates, replies to the previous row. Rows are ordered by turn (nulls
    last), with ties broken by role and text. All scores are null.

    Consecutive turn numbers are reused as message ids, which avoids shuffling the text. A conversation
    with gaps, ties or nulls is renumbered in a single task, since formatting makes it a single row anyway.
    """
    n_rows = F.count("*")
    turn_range = F.try_subtract(F.max("turn"), F.min("turn"))
    is_consecutive = (F.count_distinct("turn") == n_rows) & turn_range.eqNullSafe(
        n_rows - 1
    )
    nonconsecutive_df = (
        turns.groupBy("conv_id")
        .agg(is_consecutive.alias("consecutive"))
        .filter("not consecutive")
    )

    row_num = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(
            F.asc_nulls_last("message_id"), "role", "text"
        )
    )
    messages = turns.select(
        "conv_id", F.col("turn").alias("message_id"), "role", "text"
    )
    messages = _repair_groups(
        messages,
        nonconsecutive_df.select("conv_id"),
        lambda df: df.withColumn("message_id", row_num),
    )
    return messages.withColumns(
        {
            "parent_id": F.try_subtract("message_id", F.lit(1)),
            "score": F.lit(None).cast("double"),
        }
    )


def select_best_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top `per_tree` root-to-leaf paths, or of all paths if `per_tree` is None.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`; other columns
    are ignored. The result has one row per turn: `conv_id`, `leaf_id`, `branch_rank` (1-based),
    `branch_score`, `position` (0-based), `role` and `text`. It is partitioned by an extra column,
    `parcel`, which is constant within a branch; including it in a grouping key avoids another shuffle.

    A branch's score is the mean of its message scores. Null and non-finite scores are ignored,
    and unscored branches rank last. Ties go to the longer branch, then to the lower leaf id.

    Paths are enumerated on ids alone using pointer-doubling self-joins, so a depth of d takes
    log d joins. Text is joined last, and a large tree is never collected in a single task.

    A message whose parent is null, missing or itself is a root. Messages without an id are dropped,
    as are those unreachable from a root because their ancestors form a cycle. Rows are deduplicated
    by id, keeping the greatest by score, text, role and parent. Rows with a null `conv_id` form their
    own tree. Null roles and texts are preserved, and empty input gives an empty result.
    """
    score = F.col("score").try_cast("decimal(28,12)").alias("score")
    node = F.col("message_id").alias("node")
    raw_nodes = messages.select(
        "conv_id", node, F.col("parent_id").alias("ancestor"), "role", "text", score
    )
    order_cols = ["score", "text", "role", "ancestor"]
    raw_nodes = raw_nodes.filter("node is not null")
    keys = ["conv_id", "node"]
    duplicate_keys = raw_nodes.groupBy(keys).count().filter("count > 1").select(keys)
    nodes = _repair_groups(
        raw_nodes, duplicate_keys, lambda df: get_max_row_per_key(df, keys, order_cols)
    )

    with Scratch(messages.sparkSession) as scratch:
        edges = scratch.keep(nodes.drop("role", "text"))
        paths = scratch.keep(_build_leaf_paths(edges.drop("score"), scratch))
        scored_df = salted_join(paths, edges.drop("ancestor"), keys)
        # Decimal sums do not depend on addition order, so tied branches stay tied.
        branches = scored_df.groupBy("conv_id", "leaf_id").agg(
            F.avg("score").cast("double").alias("branch_score"),
            F.count("*").alias("n_turns"),
        )
        window = Window.partitionBy("conv_id").orderBy(
            F.desc_nulls_last("branch_score"), F.desc("n_turns"), "leaf_id"
        )
        ranked_df = branches.withColumn("branch_rank", F.row_number().over(window))
        top_branches = (
            ranked_df
            if per_tree is None
            else ranked_df.filter(F.col("branch_rank") <= per_tree)
        )
        turns = materialize(join_on(paths, top_branches, ["conv_id", "leaf_id"]))

    turns = _join_messages(
        turns.withColumn("position", F.col("n_turns") - 1 - F.col("distance")), nodes
    )
    return turns.select(
        "conv_id",
        "leaf_id",
        "branch_rank",
        "branch_score",
        "position",
        "message.*",
        "parcel",
    )


def _repair_groups(
    df: DataFrame, invalid_keys: DataFrame, repair: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `repair` to the groups in `invalid_keys`. It shuffles its input and must be safe to run on valid groups.

    Valid groups skip that shuffle unless there are too many invalid keys to broadcast.
    """
    key = F.xxhash64(*invalid_keys.columns)
    ids = materialize(invalid_keys.select(key.alias("id")))
    n_invalid = ids.count()
    if not n_invalid:
        return df
    if n_invalid > BROADCAST_IDS:
        return materialize(repair(df))
    return filter_by_ids(df, key, ids, keep=False).unionByName(
        materialize(repair(filter_by_ids(df, key, ids)))
    )


def _join_messages(turns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach each node's role and text to its turns as `message`, and repartition by `parcel`.

    A normal-sized tree has one partition key, which co-locates its texts and turns in a single shuffle.
    A large tree is joined by message first, and each selected branch gets its own partition key.
    """
    texts = nodes.select("conv_id", "node", F.struct("role", "text").alias("message"))
    is_hot_key = detect_hot_keys(
        texts.select("conv_id").union(turns.select("conv_id")), ["conv_id"]
    )
    if is_hot_key is None:
        df = union_by_name(texts, turns)
        partition_key = F.xxhash64("conv_id")
    else:
        joined_df = salted_join(
            turns.filter(is_hot_key), texts.filter(is_hot_key), ["conv_id", "node"]
        )
        df = union_by_name(
            texts.filter(~is_hot_key), turns.filter(~is_hot_key), joined_df
        )
        partition_key = F.xxhash64("conv_id", F.when(is_hot_key, F.col("leaf_id")))
    message = F.first("message", ignorenulls=True).over(
        Window.partitionBy("parcel", "conv_id", "node")
    )
    enriched_df = (
        df.withColumn("parcel", partition_key)
        .repartition("parcel")
        .withColumn("message", message)
    )
    return enriched_df.filter("position is not null")


def _build_leaf_paths(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `leaf_id` with every `node` on its path to the root and that node's `distance` from the leaf."""
    node_ids = nodes.select("conv_id", F.col("node").alias("ancestor"))
    parents = scratch.keep(
        salted_join(
            nodes.filter("node != ancestor"),
            node_ids,
            ["conv_id", "ancestor"],
            "left_semi",
        )
    )
    internal_nodes = parents.select(
        "conv_id", F.col("ancestor").alias("node")
    ).distinct()
    ancestor_tables, unreachable = _build_ancestor_tables(parents, scratch)
    leaves = join_on(
        nodes,
        internal_nodes.union(unreachable.drop("ancestor")),
        ["conv_id", "node"],
        "left_anti",
    )

    # Every distance is a sum of distinct powers of two. Applying the largest first delays the row fan-out.
    paths = leaves.select(
        "conv_id",
        F.col("node").alias("leaf_id"),
        "node",
        F.lit(0).cast("bigint").alias("distance"),
    )
    for power in reversed(range(len(ancestor_tables))):
        current = F.struct("node", "distance")
        ancestor = F.struct(
            F.col("ancestor").alias("node"),
            (F.col("distance") + 2**power).alias("distance"),
        )
        joined_df = join_on(paths, ancestor_tables[power], ["conv_id", "node"], "left")
        paths = joined_df.select(
            "conv_id", "leaf_id", F.inline(F.array(current, ancestor))
        ).filter("node is not null")
    return paths


def _build_ancestor_tables(
    parents: DataFrame, scratch: Scratch
) -> tuple[list[DataFrame], DataFrame]:
    """Return binary lifting tables (table k maps `node` to its 2**k-th `ancestor`) and the nodes with no root."""
    tables, table, prev_count = [], parents, None
    # Each doubling drops the nodes nearest a root. If none are dropped, only nodes on or below a cycle remain.
    while (n_nodes := table.count()) not in (0, prev_count):
        tables.append(table)
        next_hop = table.select(
            "conv_id",
            F.col("node").alias("ancestor"),
            F.col("ancestor").alias("further"),
        )
        doubled = salted_join(table, next_hop, ["conv_id", "ancestor"])
        table = scratch.keep(
            doubled.select("conv_id", "node", F.col("further").alias("ancestor"))
        )
        prev_count = n_nodes
    return tables, table
