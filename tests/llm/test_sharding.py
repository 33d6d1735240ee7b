"""Tests for the shard lookup table, shard assignment and shard output."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    assert_passthrough_columns_preserved,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    group_rows,
    count_shuffles,
    collect_rows,
    drop_keys,
)
from tremorlake.llm import queries
from tremorlake.llm.sharding import assign_shards, build_lookup_table, write_shards


def test_allocates_slots_in_proportion_to_shard_weights():
    assert set(Counter(build_lookup_table(100)).values()) == {655, 656}
    assert Counter(build_lookup_table({7: 1, 3: 3}, 101)) == {7: 25, 3: 76}
    assert build_lookup_table([2, 0, 1], 101) == build_lookup_table(3, 101) and sorted(
        build_lookup_table(2, 2)
    ) == [0, 1]


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(50)
    after = build_lookup_table(set(range(50)) - {17})
    assert sum(
        old != new and old != 17 for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "table_size"),
    [(0, 101), (3, 100), (200, 101), ({1: 0}, 101), (3, 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, table_size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, table_size)


def test_assigns_rows_evenly_without_shuffle_and_preserves_order(spark, tmp_path):
    sharded_df = assign_shards(spark.range(40_000, 0, -1).toDF("doc_id"), 4)
    assert count_shuffles(sharded_df) == 0
    write_shards(sharded_df, f"{tmp_path}/shards")
    ids_per_file = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/part-*")
    ]
    assert len(ids_per_file) == 4 and sorted(sum(ids_per_file, [])) == list(
        range(1, 40_001)
    )
    assert all(
        abs(len(ids) - 10_000) < 400 and ids == sorted(ids, reverse=True)
        for ids in ids_per_file
    )


def test_all_documents_round_trip_through_shards(corpus):
    sharded_rows = collect_rows(corpus.run(queries.shard_documents))
    assert_same_rows(
        [drop_keys(row, "shard") for row in sharded_rows], corpus.sql("from documents")
    )
    assert {row["shard"] for row in sharded_rows} == set(range(queries.N_SHARDS))


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark, tmp_path):
    rows = [(1, "x" * 1_000_000), (1, ""), (1, ""), (None, None), (None, "a")]
    docs_df = add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string"), "Shard", "slot", "_arrival"
    )
    sharded_rows = collect_rows(
        write_shards(assign_shards(docs_df, 8), f"{tmp_path}/odd")
    )
    assert_passthrough_columns_preserved(sharded_rows)
    assert len(sharded_rows) == 5 and all(
        len(group_rows(group, "shard")) == 1
        for group in group_rows(sharded_rows, "doc_id").values()
    )
    assert not collect_rows(
        write_shards(assign_shards(docs_df.limit(0), 8), f"{tmp_path}/empty")
    )
