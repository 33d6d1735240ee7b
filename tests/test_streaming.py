"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_versions,
    at,
    parametrize_queries,
    event,
    group_rows,
    apply_batches_sequentially,
    ms,
    nested,
    stopping_at,
    collect_tuples,
    drop_keys,
)
from tremorlake.history.store import History
from tremorlake.sources import sql as sources_sql
from tremorlake.sources.dataset import SCHEMAS, stream_table
from tremorlake.sources.folder import MultipartFeedSource
from tremorlake.storage.table import Table
from tremorlake.streaming import queries, sql
from tremorlake.streaming.bursts import ActivityBursts
from tremorlake.streaming.deliveries import (
    DistinctRevisions,
    LateArrivals,
    StrongEventAlerts,
)
from tremorlake.streaming.feed_files import FeedLoader
from tremorlake.streaming.live_mart import DailyPlaceCounts, LiveMart


@parametrize_queries(
    (queries.stream_latest_mart, sql.STREAM_LATEST_MART),
    (queries.stream_daily_place_counts, sql.STREAM_DAILY_PLACE_COUNTS),
    (queries.stream_distinct_deliveries, sql.STREAM_DISTINCT_DELIVERIES),
    (queries.stream_late_arrivals, sql.STREAM_LATE_ARRIVALS),
    (queries.stream_strong_event_alerts, sql.STREAM_STRONG_EVENT_ALERTS),
    (queries.stream_activity_bursts, sql.STREAM_ACTIVITY_BURSTS),
)
def test_query_matches_sql(data, query, statement):
    data.check(query, statement)


def in_any_order(rows):
    random.Random(2).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def in_row_order(rows):
    rows.sort(key=lambda row: (row["loaded_at"], row["row_id"]))
    return [rows[:70], rows[70:190], rows[190:]]


def in_whole_batches(rows):
    batches = [batch for _, batch in sorted(group_rows(rows, "loaded_at").items())]
    return [sum(batches[start:end], []) for start, end in ((0, 1), (1, 4), (4, None))]


@pytest.mark.parametrize(
    ("job", "table", "cut", "statement"),
    [
        (LiveMart, "staged_rows", in_any_order, sql.STREAM_LATEST_MART),
        (DailyPlaceCounts, "staged_rows", in_any_order, sql.STREAM_DAILY_PLACE_COUNTS),
        (
            DistinctRevisions,
            "staged_rows",
            in_any_order,
            sql.STREAM_DISTINCT_DELIVERIES,
        ),
        (LateArrivals, "staged_rows", in_whole_batches, sql.STREAM_LATE_ARRIVALS),
        (
            StrongEventAlerts,
            "staged_rows",
            in_row_order,
            sql.STREAM_STRONG_EVENT_ALERTS,
        ),
        (ActivityBursts, "quake_catalog", in_any_order, sql.STREAM_ACTIVITY_BURSTS),
    ],
    ids=["mart", "counts", "revisions", "late", "alerts", "bursts"],
)
def test_stream_resumes_after_failure(
    spark, awkward_data, tmp_path, job, table, cut, statement
):
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()

    def create_job():
        return job(spark, f"{tmp_path}/job")

    assert create_job().drain(stream_table(spark, str(tmp_path), table)).isEmpty()
    for batch_index, rows in enumerate(cut(awkward_data.sql(f"from {table}"))):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]),
            source_dir / f"{batch_index}.parquet",
        )
        if batch_index == 1:
            stream = create_job()
            with stopping_at(stream.table, "swap", raises=StreamingQueryException):
                stream.drain(stream_table(spark, str(tmp_path), table))
        else:
            result = create_job().drain(stream_table(spark, str(tmp_path), table))
    assert_same_rows(result, awkward_data.sql(statement))


def test_micro_batch_replay_is_idempotent(spark, awkward_data, tmp_path):
    class FailAfterWrite(LateArrivals):
        def absorb(self, batch, progress):
            super().absorb(batch, progress)
            raise RuntimeError("stopped for the test")

    deliveries = stream_table(spark, awkward_data.folder, "staged_rows")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        FailAfterWrite(spark, str(tmp_path)).drain(deliveries)
    assert_same_rows(
        LateArrivals(spark, str(tmp_path)).drain(deliveries),
        awkward_data.sql(sql.STREAM_LATE_ARRIVALS),
    )


def test_loads_feed_files_exactly_once_and_quarantines_invalid_lines(
    spark, awkward_data, tmp_path
):
    files = awkward_data.sql(
        "from landed_files where not loaded order by landed_at, file_id"
    )
    lines_by_file = group_rows(awkward_data.sql("from feed_lines"), "file_id")
    history = History(spark, f"{tmp_path}/history", awkward_data.table("quake_history"))
    inbox = tmp_path / "inbox"
    loader = FeedLoader(
        history, MultipartFeedSource(spark, str(inbox)), f"{tmp_path}/loader"
    )

    def land_and_load(new_files):
        for file in new_files:
            landed_us = (file["landed_at"] - datetime(1970, 1, 1)) // timedelta(
                microseconds=1
            )
            folder = inbox / f"landed_us={landed_us}" / f"file_id={file['file_id']}"
            folder.mkdir(parents=True)
            (folder / "feed.ndjson").write_text(
                "".join(row["line"] + "\n" for row in lines_by_file[file["file_id"]])
            )
        return loader.drain(loader.source.arrivals())

    with stopping_at(loader.table, "swap", raises=StreamingQueryException):
        land_and_load(files[:2])
    land_and_load(files[2:])

    rows_by_file = group_rows(awkward_data.sql(sources_sql.PARSE_FEED_LINES), "file_id")
    batches = [(file["landed_at"], rows_by_file[file["file_id"]]) for file in files]
    assert_same_versions(
        land_and_load([]),
        apply_batches_sequentially(awkward_data.sql("from quake_history"), batches),
    )
    invalid_lines = [
        drop_keys(row, "line_id")
        for row in awkward_data.sql(sources_sql.QUARANTINE_FEED_LINES)
    ]
    assert_same_rows(loader.quarantined().drop("landed_at"), invalid_lines)


def test_multipart_files_load_fully_and_in_order_with_one_part_per_trigger(
    spark, tmp_path
):
    # Synthetic feed lines, arranged so that Spark discovers the later file first.
    parts = [
        (2, '{"id": "a", "properties": {"mag": 2}}'),
        (1, '{"id": "a"}\n<html>'),
        (1, '{"id": "b"}'),
    ]
    for part_index, (file_id, text) in enumerate(parts):
        part_path = (
            tmp_path
            / "inbox"
            / f"landed_us={file_id}"
            / f"file_id={file_id}"
            / f"part-{part_index}"
        )
        part_path.parent.mkdir(parents=True, exist_ok=True)
        part_path.write_text(text)
        os.utime(part_path, (ms("2024-01-01") / 1000 + part_index,) * 2)

    source = MultipartFeedSource(spark, f"{tmp_path}/inbox")
    loader = FeedLoader(
        History(spark, f"{tmp_path}/history"), source, f"{tmp_path}/loader"
    )
    history = loader.drain(source.arrivals(files_per_trigger=1))
    versions = collect_tuples(history, "id", "properties_mag", "is_valid")
    assert versions == [("a", None, False), ("a", 2, True), ("b", None, True)]
    assert collect_tuples(loader.quarantined(), "line") == [("<html>",)]


def track_opened_state_partitions(
    stream, table, first_batch, second_batch, tmp_path, monkeypatch
):
    """Process both batches and return all state partitions and those opened for `second_batch`."""
    source_dir = tmp_path / f"{table}.parquet"
    opened = set()
    original_open = Table._open
    source_dir.mkdir()

    def spy_open(state_table, snapshot):
        if state_table is stream.table:
            opened.update(state_table.partitions(snapshot))
        return original_open(state_table, snapshot)

    for batch_index, rows in enumerate((first_batch, second_batch)):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[table]),
            source_dir / f"{batch_index}.parquet",
        )
        stream.start(
            stream_table(stream.spark, str(tmp_path), table)
        ).awaitTermination()
        monkeypatch.setattr(Table, "_open", spy_open)
    return stream.table.partitions(stream.table.head()), opened


def test_alerts_keep_one_state_row_per_id_and_open_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    def make_row(row_id, event_id, mag):
        return {"row_id": row_id, "loaded_at": at("2024-01-01")} | event(
            event_id, updated=row_id, mag=mag
        )

    stream = StrongEventAlerts(spark, f"{tmp_path}/job")
    first = [make_row(n, f"id{n}", 1.0) for n in range(20)]
    second = [make_row(99, "id7", 6.0)]
    stored, opened = track_opened_state_partitions(
        stream, "staged_rows", first, second, tmp_path, monkeypatch
    )
    assert len(stored) > 10 and len(opened) == 1
    assert stream.table.read().count() == 20 and collect_tuples(
        stream.read(), "id", "action"
    ) == [("id7", "raised")]


def test_bursts_prune_state_partitions_older_than_batch(spark, tmp_path, monkeypatch):
    times = ["1995-05-05", "2023-12-31T23:00", "2024-01-01T01:00", "2024-01-01T07:00"]
    *first, second = (
        nested(event(time, time=ms(time), place="Fiji")) for time in times
    )
    stream = ActivityBursts(spark, f"{tmp_path}/job", min_events=3)
    stored, opened = track_opened_state_partitions(
        stream, "quake_catalog", first, [second], tmp_path, monkeypatch
    )
    assert stored == {"1995", "2024-01"} and opened == {"2024-01"}
    assert collect_tuples(stream.read(), "first_time", "n_events") == [
        (at(times[1]), 3)
    ]
