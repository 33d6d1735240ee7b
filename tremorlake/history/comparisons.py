"""Read-only comparisons of incoming batches and the source service against the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlake.functions.content import content_key, fingerprint, unique_fingerprint
from tremorlake.operators import versions
from tremorlake.operators.skew import salted_join
from tremorlake.sources.catalog import flatten_records
from tremorlake.storage.scratch import materialize


def compute_fingerprints(incoming: DataFrame) -> DataFrame:
    """Return each incoming row's content fingerprint and the lowest `row_id` with the same content."""
    rows = incoming.select(
        "row_id",
        "id",
        fingerprint().alias("hash_value"),
        content_key().alias("content"),
    )
    first_row_ids = rows.groupBy("content").agg(F.min("row_id").alias("first_row_id"))
    return salted_join(rows, first_row_ids, ["content"]).drop("content")


def classify_incoming_rows(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Classify each incoming row against the history as 'new', 'reopened', 'changed' or 'unchanged'.

    `is_stale` is true if a valid version with the same id has a later update time.
    """
    hashed = history.withColumn("content", F.when(F.col("is_valid"), fingerprint()))
    stored = hashed.groupBy("id").agg(
        F.bool_or("is_valid").alias("has_valid"),
        unique_fingerprint("content").alias("only_content"),
        F.max(F.when(F.col("is_valid"), F.col("properties_updated"))).alias(
            "stored_updated"
        ),
    )
    stored = stored.join(incoming.select("id").distinct(), "id", "left_semi")

    rows = incoming.select(
        "row_id",
        "loaded_at",
        "id",
        "properties_updated",
        fingerprint().alias("content"),
    )
    outcome = (
        F.when(F.col("has_valid").isNull(), "new")
        .when(~F.col("has_valid"), "reopened")
        .when(F.col("content") == F.col("only_content"), "unchanged")
        .otherwise("changed")
    )
    is_stale = F.expr("(properties_updated < stored_updated) is true as is_stale")
    joined = salted_join(rows, stored, ["id"], "left")
    return joined.select(
        "row_id", "loaded_at", "id", outcome.alias("outcome"), is_stale
    )


def preview_changes(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Dry-run the incoming batches and return the versions that would be 'closed' or 'inserted'."""
    current = history.filter("is_valid")
    batch_rows = versions.with_batch_id(incoming)
    changes = materialize(versions.plan_changes(current, batch_rows))
    affected, _ = versions.close_versions(
        current, versions.get_version_closures(changes)
    )
    closed = affected.filter("not is_valid")
    inserted = versions.build_new_versions(batch_rows, changes)
    return closed.selectExpr("'closed' as change", "*").union(
        inserted.selectExpr("'inserted' as change", "*")
    )


def reconcile(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Compare valid versions with the source catalogue and return 'missing', 'outdated' or 'withdrawn' ids.

    Uses a union and one aggregation instead of a full outer join, which cannot split a skewed key.
    """

    def prepare_side(events: DataFrame, side: str) -> DataFrame:
        updated = F.col("properties_updated").alias(f"{side}_updated")
        return events.select(
            "id",
            fingerprint().alias("content"),
            F.lit(True).alias(f"is_{side}"),
            updated,
        )

    combined = prepare_side(flatten_records(catalog), "source").unionByName(
        prepare_side(history.filter("is_valid"), "stored"), allowMissingColumns=True
    )
    finding = (
        F.when(F.count("is_stored") == 0, "missing")
        .when(F.count("is_source") == 0, "withdrawn")
        .when(F.min("content") != F.max("content"), "outdated")
    )
    update_times = (
        F.max(name).alias(name) for name in ("source_updated", "stored_updated")
    )
    return (
        combined.groupBy("id")
        .agg(finding.alias("finding"), *update_times)
        .filter("finding is not null")
    )
