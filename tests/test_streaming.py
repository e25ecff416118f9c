"""Tests for streaming queries across restarts, with late, duplicate and out-of-order input."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelhouse.plans.gold import gold_totals
from reelhouse.plans.silver import build_silver
from reelhouse.schema import EVENT_SCHEMA, UPLOAD_SCHEMA
from reelhouse.sinks.table import Table
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.streaming import layers, markers, monitors, records
from reelhouse.streaming.runner import await_all, read_file_stream
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    get_data_file_mtimes,
    make_df,
    make_upload_event,
    make_raw_df,
    make_silver_df,
    stop,
    collect_tuples,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends rows to a source directory and reads it as a stream."""

    def append_to_source(df, inbox="inbox"):
        df.write.mode("append").parquet(str(tmp_path / inbox))
        return read_file_stream(spark, str(tmp_path / inbox), df.schema)

    return append_to_source


def stored(lake, table_name):
    return lake.spark.read.parquet(lake.path(table_name))


def get_unversioned_silver(lake) -> Table:
    """Return the silver directory as an unversioned table to simulate an external writer."""
    return lake.table("silver", lake.silver.schema, lake.silver.partition_by)


def test_streaming_pipeline_matches_batch_output(spark, lake, arrive):
    batches = [
        make_raw_df(spark, {"title": None}),
        make_raw_df(spark, {}, {}, {"type": None}),
        make_raw_df(spark, {"rating": "R", "release_year": "1999"}, {"type": "Short"}),
    ]
    layers.run_streaming_pipeline(
        layers.start_raw_ingest(arrive(batches[0]), lake, RUN_YEAR), lake
    )
    await_all(layers.start_raw_ingest(arrive(batches[1]), lake, RUN_YEAR))
    assert lake.gold.read().isEmpty()

    # Simulate uncommitted files left behind by a crashed run.
    lake.silver.stage(lake.silver.read(), ())
    layers.run_streaming_pipeline(
        layers.start_raw_ingest(arrive(batches[2]), lake, RUN_YEAR), lake
    )

    silver_df, quarantine_df = build_silver(
        batches[0].union(batches[1]).union(batches[2]), RUN_YEAR
    )
    assert collect_multiset(lake.silver.read(), *silver_df.columns) == collect_multiset(
        silver_df
    )
    assert collect_multiset(lake.quarantine.read()) == collect_multiset(quarantine_df)
    assert collect_multiset(lake.gold.read()) == collect_multiset(
        gold_totals(silver_df)
    )
    assert lake.gold.status() == "GOLD_SUCCESS"


def test_uncommitted_data_files_do_not_trigger_gold_refresh(spark, lake):
    silver_df, quarantine_df = build_silver(make_raw_df(spark, {}), RUN_YEAR)
    get_unversioned_silver(lake).replace(silver_df)
    lake.silver.stage(silver_df)
    lake.quarantine.replace(quarantine_df)
    await_all(markers.refresh_gold_on_marker(lake))
    await_all(layers.refresh_gold_on_commit(lake))
    assert lake.gold.status() is None


def test_gold_refreshes_once_per_success_marker(spark, lake):
    def refresh_and_read() -> list[tuple]:
        await_all(markers.refresh_gold_on_marker(lake))
        return collect_tuples(lake.gold.read_summary("rating_summary"))

    lake.store_silver(make_silver_df(spark, {}, {}))
    assert refresh_and_read() == [("PG-13", 2)]
    mtimes_before = get_data_file_mtimes(lake.gold.path)
    assert (
        refresh_and_read() == [("PG-13", 2)]
        and get_data_file_mtimes(lake.gold.path) == mtimes_before
    )
    get_unversioned_silver(lake).replace(make_silver_df(spark, {"rating": "R"}))
    assert refresh_and_read() == [("PG-13", 2)]
    get_unversioned_silver(lake).mark_complete()
    assert refresh_and_read() == [("R", 1)]


def test_markers_with_same_mtime_are_separate_commits(spark, lake):
    for version, rating in enumerate(("G", "R"), 1):
        get_unversioned_silver(lake).replace(make_silver_df(spark, {"rating": rating}))
        get_unversioned_silver(lake).mark_complete()
        os.utime(f"{lake.silver.path}/_SUCCESS", (1, 1))
        await_all(markers.refresh_gold_on_marker(lake))
        assert lake.gold.silver_version() == version
        assert collect_tuples(lake.gold.read_summary("rating_summary")) == [(rating, 1)]


def test_commit_emits_only_changed_groups(spark, lake, arrive):
    def commit(*rows: dict) -> None:
        await_all(
            layers.start_batch_append(
                arrive(make_silver_df(spark, *rows)), lake.silver, lake
            )
        )
        await_all(layers.refresh_gold_on_commit(lake))

    commit(
        {},
        {
            "rating": "R",
            "audience_group": "Adult",
            "country": "Peru",
            "year_part": 1999,
        },
    )
    commit({})
    changes_df = lake.gold.changes(lake.gold.change_to(2))
    assert collect_multiset(changes_df, "total_before", "total_after") == {(1, 2): 4}
    assert collect_multiset(lake.gold.read()) == collect_multiset(
        gold_totals(lake.silver.read())
    )


def test_micro_batch_retry_is_idempotent(spark, lake, arrive, monkeypatch):
    raw_stream = arrive(make_raw_df(spark, {}, {"title": None}))
    original_publish = VersionedTable.publish

    def fail_on_silver(table, staged, **metadata):
        (stop if table == lake.silver else original_publish)(table, staged, **metadata)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "publish", fail_on_silver)
        await_all(layers.start_raw_ingest(raw_stream, lake, RUN_YEAR))
    await_all(layers.start_raw_ingest(raw_stream, lake, RUN_YEAR))
    assert lake.silver.read().count() == lake.quarantine.read().count() == 1
    assert not lake.silver.notes()["batch"].startswith("None")


@pytest.mark.parametrize(
    "follow", [markers.refresh_gold_on_marker, layers.refresh_gold_on_commit]
)
def test_gold_stream_started_on_empty_lake_processes_first_commit(spark, lake, follow):
    queries = follow(lake, every="1 second")
    try:
        lake.store_silver(make_silver_df(spark, {}))
        deadline = time.monotonic() + 120
        while not lake.gold.silver_version() and time.monotonic() < deadline:
            time.sleep(0.2)
    finally:
        for query in queries:
            query.stop()
    assert collect_tuples(lake.gold.read_summary("rating_summary")) == [("PG-13", 1)]


def test_raw_files_are_ingested_incrementally(spark, lake, tmp_path, arrive):
    raw_dir = tmp_path / "raw"
    (raw_dir / "north").mkdir(parents=True)
    input_files = {
        "north/a.csv": (
            "title,show_id,type,release_year,duration\nA,s1,Movie,2001,90 min\nshort line\n"
        ),
        "b.jsonl": '{"show_id": "s2", "type": "Movie", "title": "B", "release_year": 1800}\n',
    }
    for name, content in input_files.items():
        (raw_dir / name).write_text(content)
        event_stream = arrive(spark.range(1))
        await_all(
            layers.start_folder_ingest(
                str(raw_dir), lake, RUN_YEAR, notices=event_stream
            )
        )
    assert collect_tuples(lake.silver.read(), "show_id", "title", "year_part") == [
        ("s1", "A", 2001)
    ]
    assert collect_tuples(lake.quarantine.read(), "show_id") == [("s2",)]
    assert collect_tuples(lake.malformed.read(), "malformed_text") == [("short line",)]
    assert collect_multiset(lake.raw_records.read(), "object_key") == {
        ("north/a.csv",): 3,
        ("b.jsonl",): 1,
    }


def test_redelivered_records_are_deduplicated_regardless_of_lateness(
    spark, lake, arrive
):
    await_all(
        records.drop_redelivered(arrive(make_raw_df(spark, {}, {"line_no": 1})), lake)
    )
    await_all(
        records.drop_redelivered(
            arrive(make_raw_df(spark, {}, {"arrived_at": at(days=-900)})), lake
        )
    )
    assert collect_multiset(stored(lake, records.UNIQUE_RECORDS), "line_no") == {
        (1,): 1,
        (2,): 1,
    }
    assert (
        "RocksDB"
        in Path(lake.path("_checkpoints/unique_records/offsets/1")).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_latest_version_is_retained_after_failed_batch(
    spark, lake, arrive, monkeypatch
):
    initial_df = make_raw_df(
        spark,
        {"title": "new", "updated_at": at(days=5)},
        {"show_id": "s2", "updated_at": None},
    )
    await_all(
        records.keep_current_titles(arrive(initial_df), lake, RUN_YEAR, compact_after=2)
    )

    def delete_files_and_fail(table, *_):
        for file in get_data_file_mtimes(table.path):
            file.unlink()
        raise OSError("stopped")

    update_stream = arrive(
        make_raw_df(
            spark,
            {"title": "late"},
            {"show_id": "s2", "title": "dated"},
            {"title": None, "updated_at": at(days=9)},
        )
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_publish", delete_files_and_fail)
        await_all(
            records.keep_current_titles(update_stream, lake, RUN_YEAR, compact_after=2)
        )
    await_all(
        records.keep_current_titles(update_stream, lake, RUN_YEAR, compact_after=2)
    )
    assert sorted(
        collect_tuples(records.read_current_titles(lake), "show_id", "title")
    ) == [("s1", "new"), ("s2", "dated")]
    assert Path(lake.path(records.CURRENT_TITLES), "_SUCCESS").exists()


def test_existing_title_files_are_not_rewritten_until_compaction(spark, lake, arrive):
    table_path = lake.path(records.CURRENT_TITLES)
    file_snapshots = []
    for day in range(3):
        batch_df = make_raw_df(
            spark, {"title": f"day {day}", "updated_at": at(days=day)}
        )
        await_all(
            records.keep_current_titles(
                arrive(batch_df), lake, RUN_YEAR, compact_after=3
            )
        )
        assert collect_tuples(records.read_current_titles(lake), "title") == [
            (f"day {day}",)
        ]
        file_snapshots.append(get_data_file_mtimes(table_path).items())
    assert file_snapshots[0] < file_snapshots[1]
    assert collect_tuples(stored(lake, records.CURRENT_TITLES), "title") == [("day 2",)]


def test_late_rows_are_aggregated_by_event_date(spark, lake, arrive):
    on_time_rows = [{"arrived_at": at(hours=24)}] * 15 + [
        {"updated_at": None, "arrived_at": at(days=40)}
    ]
    late_rows = [{"type": None, "arrived_at": at(hours=24, microseconds=1)}] * 5
    for rows in (on_time_rows, late_rows):
        await_all(
            monitors.monitor_quality(arrive(make_raw_df(spark, *rows)), lake, RUN_YEAR)
        )
    assert sorted(collect_tuples(stored(lake, monitors.DAILY_QUALITY))) == [
        ("north", date(2025, 10, 1), 20, 5, 5, True),
        ("north", date(2025, 11, 10), 1, 0, 0, False),
    ]


def test_trigger_events_are_counted_once(spark, lake, arrive):
    upload_event = make_upload_event(1, at(days=9), "raw/a.csv", 10)
    ignored_events = [
        make_upload_event(4, at(), "RAW/a.csv"),
        make_upload_event(5, at(), "silver/_SUCCESS.crc"),
        make_upload_event(6, at(), None),
        make_upload_event(7, at(), "raw/b", detail=None),
    ]
    for events in (
        [upload_event, *ignored_events],
        [
            upload_event,
            make_upload_event(2, at(minutes=59), "raw/b", None),
            make_upload_event(3, at(hours=1), "silver/_SUCCESS", 0),
        ],
    ):
        await_all(
            monitors.count_triggers(arrive(make_df(spark, events, EVENT_SCHEMA)), lake)
        )
    assert sorted(collect_tuples(stored(lake, monitors.HOURLY_TRIGGERS))) == [
        ("gold", at(hours=1), 1, 0),
        ("silver", at(), 1, 0),
        ("silver", at(days=9), 1, 10),
    ]


def test_late_upload_merges_adjacent_bursts(spark, lake, arrive):
    initial_uploads = [
        (1, "a", "p", at(minutes=1), "é"),
        (2, "b", "p", at(minutes=21), None),
        (3, "c", "p", at(minutes=31, microseconds=1), ""),
    ]
    for uploads in (initial_uploads, [(4, "d", "p", at(minutes=11), "xyz")]):
        await_all(
            monitors.group_upload_bursts(
                arrive(make_df(spark, uploads, UPLOAD_SCHEMA)), lake
            )
        )
    assert sorted(collect_tuples(monitors.read_upload_bursts(lake))) == [
        ("p", at(minutes=1), at(minutes=21), 2, 1, 5),
        ("p", at(minutes=31, microseconds=1), at(minutes=31, microseconds=1), 1, 0, 0),
    ]


def test_burst_spans_periods_without_rewriting_other_partitions(spark, lake, arrive):
    def process_uploads(*uploads: tuple) -> dict:
        upload_stream = arrive(make_df(spark, uploads, UPLOAD_SCHEMA))
        await_all(
            monitors.group_upload_bursts(upload_stream, lake, period_seconds=86_400)
        )
        return get_data_file_mtimes(lake.path(monitors.UPLOAD_BURSTS))

    mtimes_before = process_uploads((1, "a", "p", at(days=1, minutes=-1), "x"))
    assert (
        mtimes_before.items()
        < process_uploads((2, "b", "p", at(days=1, minutes=1), "y")).items()
    )
    assert collect_tuples(monitors.read_upload_bursts(lake)) == [
        ("p", at(days=1, minutes=-1), at(days=1, minutes=1), 2, 0, 2)
    ]


def test_notifications_match_uploads_regardless_of_arrival_order(spark, lake, arrive):
    midnight = at(days=1)
    before_midnight = at(days=1, minutes=-10)
    batches = [
        (
            [
                (1, "a", "p", before_midnight, "x"),
                (2, "b", "p", at(), "x"),
                (3, "b", "p", at(), None),
            ],
            [
                make_upload_event(1, at(days=30), "c"),
                make_upload_event(2, at(minutes=10, microseconds=1), "b"),
                make_upload_event(3, at(seconds=-1), "b"),
            ],
        ),
        (
            [(4, "c", "p", at(days=30), "")],
            [make_upload_event(4, midnight, "a"), make_upload_event(4, midnight, "a")],
        ),
    ]
    for uploads, events in batches:
        upload_stream = arrive(make_df(spark, uploads, UPLOAD_SCHEMA))
        event_stream = arrive(make_df(spark, events, EVENT_SCHEMA), "events")
        await_all(monitors.flag_missed_notices(upload_stream, event_stream, lake))
    assert sorted(
        collect_tuples(
            stored(lake, monitors.UPLOAD_NOTICES), "file_id", "notice_at", "missed"
        )
    ) == [
        (1, midnight, False),
        (2, None, True),
        (4, at(days=30), False),
    ]
