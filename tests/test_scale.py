"""Tests for the physical plan properties that jobs need to scale to very large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, count_shuffles, get_query_plan
from tremorlake.dashboard import queries as dashboard
from tremorlake.history import queries as history
from tremorlake.layers import queries as layers
from tremorlake.operators import skew, versions
from tremorlake.operators.shaping import create_empty_df
from tremorlake.operators.skew import filter_by_ids, join_on, salted_join
from tremorlake.plans import queries as plans
from tremorlake.schema import HISTORY_SCHEMA
from tremorlake.seismicity import queries as seismicity
from tremorlake.session import defaults
from tremorlake.sources import queries as sources
from tremorlake.storage.folders import cluster_by, write_partitioned

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_LIMIT = 8000

# Simulate large tables: these settings make a few hundred kilobytes too large for a single task or broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 64,
}


@pytest.fixture
def skewed(spark):
    numbers = spark.range(120_000, numPartitions=8)
    return numbers.selectExpr(
        "if(id % 3 = 0, -1, id % 1000) as key", "md5(hex(id)) as text"
    )


def test_join_with_own_aggregate_uses_aqe_skew_join(spark, skewed):
    with defaults(spark, LARGE_SCALE_CONF):
        joined = (
            join_on(skewed, skewed.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max(F.hash("text")))
        )
        assert len(joined.collect()) == 1001
    assert "skew=true" in get_query_plan(joined)


def test_salted_join_spreads_highly_compressible_duplicates_across_tasks(spark):
    df = spark.range(120_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) as key"
    )
    lookup = spark.range(-1, 120_000).selectExpr("id as key", "-id as value")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }

    def count_rows_per_partition(join_fn):
        joined = join_fn(df, lookup, ["key"]).where("value = -key")
        return [
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        ]

    with defaults(spark, settings):
        unsalted = count_rows_per_partition(join_on)
        salted = count_rows_per_partition(salted_join)
    assert sum(unsalted) == sum(salted) == 120_000 and max(
        salted
    ) < 30_000 < 40_000 < max(unsalted)


@pytest.mark.parametrize(
    ("broadcast_ids", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_within_threshold(spark, broadcast_ids, join):
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        unmatched = filter_by_ids(
            spark.range(5),
            F.col("id"),
            spark.range(3),
            keep=False,
            broadcast_ids=broadcast_ids,
        )
        assert join in get_query_plan(unmatched) and sorted(
            row.id for row in unmatched.collect()
        ) == [3, 4]


@pytest.mark.parametrize("words", [1, 2**19])
def test_split_by_keys_preserves_rows_and_matches_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "_BITMAP_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) as key", "id as word")
    lookup = spark.range(40).selectExpr("int(nullif(id % 20, 0)) as key")
    candidates, unmatched = skew.split_by_keys(df, lookup, ["key"])
    assert_same_rows(candidates.union(unmatched), df)
    assert (
        unmatched.where("key is null or key < 20").isEmpty()
        and unmatched.count() > 1000
    )


def test_writes_hot_partition_with_many_tasks_and_small_partition_with_one(
    spark, skewed, tmp_path
):
    with defaults(spark, LARGE_SCALE_CONF):
        write_partitioned(
            skewed.where("key < 3"), "key", f"{tmp_path}/table", "parquet"
        )
    hot_file_count, small_file_count = (
        len(list(tmp_path.glob(f"table/key={key}/part-*"))) for key in (-1, 1)
    )
    assert hot_file_count > 4 and small_file_count == 1


def test_cluster_by_leaves_dense_keys_in_place_and_shuffles_sparse_keys(
    spark, skewed, tmp_path
):
    df = skewed.where("key < 3").withColumn("key", F.expr("nullif(key, 2)"))
    write_partitioned(
        cluster_by("key", df), "key", f"{tmp_path}/table", "parquet", clustered=True
    )
    assert [len(list(tmp_path.glob(f"table/key={key}/part-*"))) for key in (-1, 1)] == [
        8,
        1,
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/table").select(df.columns), df)


def test_mart_scan_prunes_columns_and_pushes_down_filters_without_shuffle(larger_data):
    mart = larger_data.run(dashboard.dash_filter)
    filters, read_schema = (
        re.search(f"{field}: (.*)", get_query_plan(mart))[1]
        for field in ("PushedFilters", "ReadSchema")
    )
    assert all(
        name in filters
        for name in (
            "is_valid",
            "properties_time",
            "properties_mag,",
            "properties_magType",
        )
    )
    assert read_schema.count(":") == 11 and count_shuffles(mart) == 0


def test_stored_mart_scan_prunes_month_partitions(awkward_data):
    filters = re.search(
        "PartitionFilters: (.*)",
        get_query_plan(awkward_data.run(dashboard.dash_filter_stored_mart)),
    )[1]
    assert ">= 2023-07-01" in filters and "<= 2024-01-01" in filters


def test_insert_only_load_has_empty_change_plan(spark, larger_data):
    incoming = versions.with_batch_id(
        larger_data.table("staged_rows").withColumn(
            "id", F.col("row_id").cast("string")
        )
    )
    assert versions.plan_changes(
        create_empty_df(spark, HISTORY_SCHEMA), incoming
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        sources.parse_feed_lines,
        plans.plan_backfill_windows,
        plans.plan_requested_ranges,
        plans.landing_gaps,
        history.staged_version_changes,
        history.revised_columns,
        history.classify_staged_rows,
        layers.duplicate_id_checks,
        dashboard.current_mart,
        seismicity.near_duplicate_events,
        seismicity.aftershock_counts,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_uses_equi_joins_avoids_python_udfs_and_fits_jit_limit(
    spark, larger_data, query
):
    with defaults(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        result = larger_data.run(query)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas",
            get_query_plan(result),
        )
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(result, "codegen")
                    ),
                )
            )
            <= JIT_LIMIT
        )
