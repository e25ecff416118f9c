"""Tests for raw folder ingestion via storage notifications. Files and events are synthetic."""

from reelhouse import cli, storage
from reelhouse.plans.notices import get_changed_object_keys
from reelhouse.schema import EVENT_SCHEMA
from reelhouse.sources.folder import list_raw_files, read_folder
from reelhouse.streaming.layers import start_notification_ingest
from reelhouse.streaming.runner import await_all, read_file_stream
from tests.builders import (
    RUN_YEAR,
    at,
    make_df,
    make_upload_event,
    stop,
    collect_tuples,
)
from tests.test_file_changes import write_raw_files, titles


def test_lookup_returns_only_raw_files_inside_folder(spark, tmp_path):
    special_char_key = "k=v/12:30 [1].csv"
    keys = ["a.csv", special_char_key, "d.csv/e.csv", "f.txt", "../out.csv"]
    raw_dir = write_raw_files(tmp_path, dict.fromkeys(keys, "x"))
    lookup_keys = [
        "a.csv",
        "a.csv",
        special_char_key,
        "d.csv",
        "f.txt",
        "gone.csv",
        "",
        None,
    ]
    lookup_keys += ["../out.csv", "./a.csv", "/a.csv", "d.csv//e.csv", "d.csv/../a.csv"]
    actual_df = list_raw_files(
        spark, raw_dir, make_df(spark, zip(lookup_keys), "object_key string")
    )
    expected_df = list_raw_files(spark, raw_dir).filter("object_key != 'd.csv/e.csv'")
    assert (
        sorted(collect_tuples(actual_df)) == sorted(collect_tuples(expected_df))
        and expected_df.count() == 2
    )


def test_skips_files_deleted_or_modified_after_listing(spark, tmp_path):
    raw_dir = write_raw_files(
        tmp_path, {"12:30, +%20.csv": "n\n1\n", "b.csv": "n\n2\n", "c.csv": "n\n3\n"}
    )
    files_df = list_raw_files(spark, raw_dir)
    write_raw_files(tmp_path, {"b.csv": None, "c.csv": "n\nlonger\n"})
    for selected_files_df in (files_df, files_df.filter("object_key != 'b.csv'")):
        records_df = read_folder(spark, raw_dir, selected_files_df).filter(
            "line_no > 0"
        )
        assert collect_tuples(records_df, "object_key", "fields.n") == [
            ("12:30, +%20.csv", "1")
        ]
    assert read_folder(spark, raw_dir, files_df.limit(0)).isEmpty()


def test_skips_hidden_files_deleted_or_modified_after_listing(spark, tmp_path):
    raw_dir = write_raw_files(
        tmp_path, {"_a.csv": "n\n1\n", "_temporary/b.csv": "n\n2\n", ".c.csv": "n\n3\n"}
    )
    files_df = list_raw_files(spark, raw_dir)
    write_raw_files(tmp_path, {"_temporary/b.csv": None, ".c.csv": "n\nlonger\n"})
    records_df = read_folder(spark, raw_dir, files_df).filter("line_no > 0")
    assert collect_tuples(records_df, "object_key", "fields.n") == [("_a.csv", "1")]


def test_notifications_avoid_listing_and_periodic_scan_finds_missed_files(
    spark, lake, tmp_path, monkeypatch
):
    events_dir = str(tmp_path / "events")
    raw_dir = str(tmp_path / "raw")

    def write_events(*events: dict) -> None:
        make_df(spark, events, EVENT_SCHEMA).write.mode("append").parquet(events_dir)

    def ingest_and_get_show_ids() -> list[str]:
        keys_df = get_changed_object_keys(
            read_file_stream(spark, events_dir, EVENT_SCHEMA)
        )
        await_all(
            start_notification_ingest(keys_df, raw_dir, lake, RUN_YEAR, sweep_every=2)
        )
        return sorted(
            show_id for (show_id,) in collect_tuples(lake.silver.read(), "show_id")
        )

    write_raw_files(
        tmp_path,
        {"a.csv": titles("old"), "b.csv": titles("gone"), "c.csv": titles("kept")},
    )
    write_events(
        make_upload_event(1, at(), "silver/_SUCCESS"),
        make_upload_event(2, at(), "RAW/a.csv"),
        make_upload_event(3, at(), None),
    )
    assert ingest_and_get_show_ids() == []
    write_events(make_upload_event(4, at(), "raw/a.csv"))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = ["--lake", lake.folder, "--raw", raw_dir, "--events", events_dir]
    cli.main(["stream", *path_args, "--run-year", str(RUN_YEAR)])
    assert lake.silver.read().count() == 3

    write_raw_files(
        tmp_path,
        {"a.csv": titles("newer"), "b.csv": None, "d.csv": titles("unnoticed")},
    )
    delete_fields = {"detail_type": "Object Deleted"}
    # The delete event for a.csv arrives late: the file has already been recreated.
    write_events(
        make_upload_event(5, at(), "raw/a.csv", **delete_fields),
        make_upload_event(6, at(), "raw/b.csv", **delete_fields),
    )
    with monkeypatch.context() as patch:
        patch.setattr(storage, "walk_files", stop)
        assert ingest_and_get_show_ids() == ["kept", "newer"]
    write_events(make_upload_event(4, at(), "raw/a.csv"))
    assert ingest_and_get_show_ids() == ["kept", "newer", "unnoticed"]
    assert collect_tuples(lake.gold.read_summary("rating_summary")) == [("UNKNOWN", 3)]
