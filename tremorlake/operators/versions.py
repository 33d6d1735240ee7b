"""Merge incoming batches into the current event versions (SCD Type 2).

A batch first closes every valid version for which it has a row with the same id and different
content. It then inserts all its rows whose id has no valid version left. After a batch, an id's
valid contents are therefore exactly those in the batch, regardless of earlier history. A batch's
effect depends only on the previous batch for that id, so any number of batches can be applied in
one pass over ids and fingerprints. The wide rows are only joined to the resulting change plan.

Incoming (`delivered`) rows contain the event columns, the load time `loaded_at`, and a `batch_id`
that breaks ties between batches with the same load time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorlake.functions.content import fingerprint, unique_fingerprint
from tremorlake.functions.epoch import timestamp_literal
from tremorlake.operators.skew import (
    get_max_row_per_key,
    join_on,
    salted_join,
    split_by_keys,
    prefilter_anti_join,
)
from tremorlake.schema import EVENT_COLUMNS, TIMESTAMP_NTZ
from tremorlake.storage.scratch import materialize

BATCH_KEYS = ["loaded_at", "batch_id"]


def materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize the distinct ids so Spark knows their size and can plan a broadcast join for small batches."""
    return materialize(df.select("id").distinct())


def plan_changes(
    current: DataFrame, delivered: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Plan which versions to close and which inserts to skip, per id and batch.

    By default, stored versions are unchanged and incoming rows become valid versions; the plan lists
    only the exceptions. Stored versions are treated as an initial batch with a null `loaded_at`.
    Incoming rows marked `already_valid` are not inserted. Versions close at `next_load`, unless the
    next batch repeats their content (`spared`), in which case they close at `load_after_next`.
    Loading only new events yields an empty plan, so joining to it does not shuffle the wide rows.
    Pass `ids` to reuse an existing result of `materialize_ids(delivered)`.
    """
    # Recompute fingerprints: a stored hash_value may come from an older loader and is not comparable.
    current_fingerprints = current.select("id", fingerprint().alias("content"))
    stored = salted_join(
        current_fingerprints,
        materialize_ids(delivered) if ids is None else ids,
        ["id"],
        "left_semi",
    )
    fingerprints = delivered.select(
        "id", fingerprint().alias("content"), *BATCH_KEYS
    ).unionByName(_as_initial_batch(stored))

    batch_window = Window.partitionBy("id").orderBy(*BATCH_KEYS)
    only_content = F.col("only_content")
    already_valid = (
        only_content.isNotNull()
        & F.col("seen_batch_id").isNotNull()
        & F.col("seen_batch_id").eqNullSafe(F.lag("batch_id").over(batch_window))
        & F.col("seen_loaded_at").eqNullSafe(F.lag("loaded_at").over(batch_window))
    )
    batch_summaries = _summarise_batch_contents(fingerprints).withColumns(
        {
            "already_valid": already_valid,
            "had_one_content": F.lag(only_content).over(batch_window).isNotNull(),
        }
    )

    # A batch that only repeats the single valid content closes nothing, so skip it when looking for the closing batch.
    closing_batch = F.when(
        F.expr("not (already_valid and had_one_content)"),
        F.struct("loaded_at", only_content),
    )
    lead_template = "lead(closer, {}) ignore nulls over (partition by id order by loaded_at, batch_id)"
    with_next_batches = batch_summaries.withColumn("closer", closing_batch).withColumns(
        {
            "next": F.expr(lead_template.format(1)),
            "after_next": F.expr(lead_template.format(2)),
        }
    )
    return with_next_batches.filter("already_valid or next is not null").select(
        "id",
        *BATCH_KEYS,
        "already_valid",
        F.col("next.loaded_at").alias("next_load"),
        F.when(only_content.isNull(), F.col("next.only_content")).alias("spared"),
        F.col("after_next.loaded_at").alias("load_after_next"),
    )


def get_version_closures(changes: DataFrame) -> DataFrame:
    """Return the planned closures of stored versions, one row per id."""
    return changes.filter("loaded_at is null").select(
        "id", "next_load", "spared", "load_after_next"
    )


def build_soft_deletes(ids: DataFrame, closed_at: datetime) -> DataFrame:
    """Build closures that end all valid versions of `ids` without replacement, in `get_version_closures` format."""
    null_cols = {
        "spared": F.lit(None).cast("long"),
        "load_after_next": F.lit(None).cast(TIMESTAMP_NTZ),
    }
    return (
        ids.select("id")
        .distinct()
        .withColumns({"next_load": timestamp_literal(closed_at), **null_cols})
    )


def close_versions(
    current: DataFrame, planned_closings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the potentially affected `current` versions with closures applied, and the unshuffled remainder."""
    affected, unaffected = split_by_keys(current, planned_closings, ["id"])
    joined = salted_join(affected, planned_closings, ["id"], "left")
    updated = joined.withColumn("closed_at", _closing_time(fingerprint())).selectExpr(
        *EVENT_COLUMNS,
        "closed_at is null as is_valid",
        "valid_from",
        "coalesce(closed_at, valid_to) as valid_to",
        "hash_value",
    )
    return updated, unaffected


def build_new_versions(delivered: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the versions to insert, closing any that a later batch supersedes."""
    join_keys = ["id", *BATCH_KEYS]
    incoming_changes = changes.filter("loaded_at is not null")
    hashed = prefilter_anti_join(
        delivered, incoming_changes.filter("already_valid"), join_keys
    ).withColumn("hash_value", fingerprint())
    joined = salted_join(hashed, incoming_changes, join_keys, "left")
    inserts = joined.filter("already_valid is not true")
    return inserts.withColumn(
        "valid_to", _closing_time(F.col("hash_value"))
    ).selectExpr(
        *EVENT_COLUMNS,
        "valid_to is null as is_valid",
        "loaded_at as valid_from",
        "valid_to",
        "hash_value",
    )


def with_batch_id(delivered: DataFrame) -> DataFrame:
    """Add a default `batch_id` if the column is missing, so each load time forms one batch."""
    return (
        delivered
        if "batch_id" in delivered.columns
        else delivered.withColumn("batch_id", F.lit(0).cast("long"))
    )


def drop_stale_rows(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keep the latest row per id and batch, unless it is older than the version valid when the batch arrives.

    Rows are identified by `row_id`, and null update times sort oldest. Each accepted row becomes
    the id's valid version, so the high-water mark is a running maximum of the update time.
    """
    update_times = delivered.select("id", *BATCH_KEYS, "properties_updated", "row_id")
    latest = get_max_row_per_key(
        update_times, ["id", *BATCH_KEYS], ["properties_updated", "row_id"]
    )
    stored = current.groupBy("id").agg(
        F.max("properties_updated").alias("properties_updated")
    )
    stored = stored.join(delivered.select("id").distinct(), "id", "left_semi")

    preceding_window = (
        Window.partitionBy("id")
        .orderBy(*BATCH_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted = (
        latest.unionByName(_as_initial_batch(stored), allowMissingColumns=True)
        .withColumn("to_beat", F.max("properties_updated").over(preceding_window))
        .filter(
            "loaded_at is not null and (to_beat is null or properties_updated >= to_beat)"
        )
    )
    return join_on(delivered, accepted.select("row_id"), ["row_id"], "left_semi")


def _summarise_batch_contents(fingerprints: DataFrame) -> DataFrame:
    """Return, per id and batch, the fingerprint if unique (`only_content`) and the last prior batch containing it.

    Aggregation state is limited to one entry per batch for each key, regardless of an id's row count.
    """
    occurrences = (
        fingerprints.groupBy("id", "content")
        .agg(F.sort_array(F.collect_set(F.struct(*BATCH_KEYS))).alias("batches"))
        .select(
            "id",
            "content",
            "batches",
            F.posexplode("batches").alias("position", "batch"),
        )
        .select(
            "id",
            "content",
            "batch.*",
            F.get("batches", F.col("position") - 1).alias("seen"),
        )
    )
    return occurrences.groupBy("id", *BATCH_KEYS).agg(
        unique_fingerprint("content").alias("only_content"),
        *(F.max(f"seen.{name}").alias(f"seen_{name}") for name in BATCH_KEYS),
    )


def _as_initial_batch(stored: DataFrame) -> DataFrame:
    return stored.selectExpr(
        "*", "cast(null as timestamp_ntz) as loaded_at", "0L as batch_id"
    )


def _closing_time(content: Column) -> Column:
    return F.when(F.col("spared") == content, F.col("load_after_next")).otherwise(
        F.col("next_load")
    )
