"""Tests for ingesting added, rewritten and deleted raw files. Adversarial files are synthetic."""

import json
import os
from collections import Counter
from pathlib import Path

import pytest
from reelhouse.jobs.file_accounts import reconcile_files
from reelhouse.jobs.ingest import ALL_TEXT, ingest_file_changes, update_raw_table
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import apply_file_changes, refresh_from_table, refresh_lake
from reelhouse.schema import UPLOAD_SCHEMA
from reelhouse.sinks.versioned import VersionedTable
from reelhouse.sources.arrivals import FileTableSource, FolderSource
from reelhouse.sources.registry import ColumnRules, get_provider_field, stored_name
from reelhouse.streaming import layers
from reelhouse.streaming.runner import await_all, read_file_stream
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    make_df,
    list_active_files,
    stop,
    collect_tuples,
)

HEADER = "show_id,type,title,release_year,duration"


def titles(show_id: str, year: int = 2020, **extra_columns: str) -> str:
    """Return CSV text with one valid, one invalid and one malformed record."""
    header = ",".join([HEADER, *extra_columns])
    values = "".join(f",{value}" for value in extra_columns.values())
    return f"{header}\n{show_id},Movie,A,{year},9 min{values}\n,Movie,B,{year},9 min{values}\nx\n"


def write_raw_files(base_dir: Path, bodies: dict[str, str | None]) -> str:
    for key, body in bodies.items():
        file = base_dir / "raw" / key
        file.parent.mkdir(parents=True, exist_ok=True)
        file.unlink() if body is None else file.write_text(body, encoding="utf-8")
    return str(base_dir / "raw")


def content(lake: Lake) -> list:
    """Return the dtypes and rows of the lake's tables, ignoring column order."""
    dfs = [
        table.read()
        for table in (lake.raw, lake.malformed, lake.silver, lake.quarantine)
    ]
    return [
        (sorted(df.dtypes), collect_multiset(df, *sorted(df.columns)))
        for df in (*dfs, lake.gold.read())
    ]


def test_stream_matches_full_refresh_after_schema_evolution(spark, lake, tmp_path):
    change_batches = [
        {
            "a.csv": titles("s1"),
            "b.csv": titles("s2", 1990, episodes="3"),
            "c.csv": titles("s3"),
        },
        {"a.csv": titles("s11", 2001, audio_language="fr"), "c.csv": None},
        {"d.jsonl": '{"show_id": "s4", "episodes": "many"}'},
    ]
    partition_files = []
    for changes in change_batches:
        await_all(
            layers.start_folder_ingest(
                write_raw_files(tmp_path, changes), lake, RUN_YEAR
            )
        )
        partition_files.append(
            [file for file in list_active_files(lake.silver) if "=1990" in file]
        )
    batch_lake = refresh_lake(
        spark, write_raw_files(tmp_path, {}), str(tmp_path / "batch"), RUN_YEAR
    )
    assert (
        content(lake) == content(batch_lake)
        and partition_files[0] == partition_files[1]
    )
    assert collect_multiset(
        spark.table(lake.silver.catalog_name), "show_id", "audio_language", "episodes"
    ) == {("s11", "fr", None): 1, ("s2", None, "3"): 1}


def test_ingest_handles_out_of_order_uploads(spark, lake, tmp_path):
    def make_upload(file_id: int, key: str, body: str | None) -> tuple:
        return file_id, key, "p", at(hours=file_id), body

    upload_batches = [
        [
            make_upload(5, "a.csv", titles("new")),
            make_upload(6, "b.csv", None),
            make_upload(1, "c.csv", "x\ny"),
        ],
        [
            make_upload(2, "a.csv", titles("old")),
            make_upload(3, "b.csv", titles("deleted")),
            make_upload(7, "c.csv", titles("s7", episodes=" 007")),
        ],
    ]
    for uploads in upload_batches:
        make_df(spark, uploads, UPLOAD_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "in")
        )
        stream_df = read_file_stream(spark, str(tmp_path / "in"), UPLOAD_SCHEMA)
        await_all(
            layers.start_upload_ingest(stream_df, lake, RUN_YEAR, columns=ALL_TEXT)
        )
    assert collect_multiset(lake.silver.read(), "file_id", "show_id", "episodes") == {
        (5, "new", None): 1,
        (7, "s7", " 007"): 1,
    }
    assert collect_multiset(lake.quarantine.read(), "file_id") == {(5,): 1, (7,): 1}
    assert collect_tuples(lake.gold.read_summary("rating_summary")) == [("UNKNOWN", 2)]


def test_ingest_parses_all_changed_files_and_skips_unchanged_files(
    spark, lake, tmp_path
):
    raw_dir = write_raw_files(tmp_path, {f"{n}.csv": f"n\n{n}\n" for n in range(3)})
    assert (
        ingest_file_changes(lake, FolderSource(spark, raw_dir, max_files=2)).arrival
        == 2
    )
    # Modify this file but preserve its size and mtime, so an unwanted re-read changes the result.
    original_stat = os.stat(f"{raw_dir}/0.csv")
    write_raw_files(tmp_path, {"0.csv": "n\n9\n", "1.csv": "n\nrewritten\n"})
    os.utime(
        f"{raw_dir}/0.csv", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert [
        ingest_file_changes(lake, FolderSource(spark, raw_dir)).arrival
        for _ in range(2)
    ] == [3, 3]
    records_df = lake.raw_records.read().filter("line_no > 0").selectExpr("fields.n")
    assert sorted(collect_tuples(records_df)) == [("0",), ("2",), ("rewritten",)]


@pytest.mark.parametrize("last_table", ["raw_files", "raw_records", "quarantine"])
def test_recovers_from_failure_between_table_commits_when_files_change(
    spark, lake, monkeypatch, last_table
):
    def sync_files(**bodies: str) -> None:
        rows = [(f"{key}.csv", body) for key, body in bodies.items()]
        files_df = make_df(spark, rows, "object_key string, body string")
        apply_file_changes(lake, FileTableSource(files_df), RUN_YEAR)

    original_publish = VersionedTable.publish

    def publish_then_fail(table, staged, **metadata):
        original_publish(table, staged, **metadata)
        if table.path.endswith(last_table):
            stop()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "publish", publish_then_fail)
        sync_files(a=titles("kept"), b=titles("old"), c=titles("gone"))
    sync_files(a=titles("kept"), b=titles("new"))
    assert collect_multiset(lake.silver.read(), "show_id") == {
        ("kept",): 1,
        ("new",): 1,
    }
    for table in (lake.quarantine, lake.malformed):
        assert collect_multiset(table.read(), "object_key") == {
            ("a.csv",): 1,
            ("b.csv",): 1,
        }


def test_incremental_run_after_full_refresh_leaves_no_duplicates_or_checkpoints(
    spark, lake, tmp_path
):
    source = FolderSource(spark, write_raw_files(tmp_path, {"a.csv": titles("s1")}))
    update_raw_table(lake, ingest_file_changes(lake, source))
    refresh_from_table(lake, lake.raw.catalog_name, RUN_YEAR)
    checkpoints_before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    apply_file_changes(lake, source, RUN_YEAR)
    assert lake.silver.read().count() == lake.quarantine.read().count() == 1
    assert set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == checkpoints_before


def test_refresh_preserves_keys_with_adversarial_file_names_and_headers(
    spark, lake, tmp_path
):
    column_names = [
        "line_no",
        "drop_id",
        "object_key",
        "source_line_no",
        "seasons",
        "_metadata",
        "place",
    ]
    column_names += [
        "${x}",
        "${y}",
        "a.b`c",
        "it's",
        "*",
        "",
        "tıtle",
        "n" * 300,
        "_lot",
    ]
    keys = [
        "_late.csv",
        ".dot.csv",
        "_in/x.csv",
        "k=v/12:30 [1]+%20{é}.csv",
        "_a ${b}:[c].csv",
    ]
    bodies = {key: titles(f"s{n}") for n, key in enumerate(keys)}
    bodies["hostile.csv"] = titles(
        "hostile", **{name: f"v{n}" for n, name in enumerate(column_names)}
    )
    raw_dir = write_raw_files(tmp_path, bodies | {"_empty.csv": ""})
    Path(raw_dir, "binary.csv").write_bytes(b"\xff,\xfe\xfd\n\x00,\x80\n")
    refresh_lake(spark, raw_dir, lake.folder, RUN_YEAR)

    silver_df = spark.table(lake.silver.catalog_name)
    assert collect_multiset(silver_df, "object_key", "line_no") == Counter(
        (key, 1) for key in bodies
    )
    assert len(
        {drop_id for (drop_id,) in collect_tuples(silver_df, "drop_id")} - {None}
    ) == len(bodies)
    adversarial_df = silver_df.filter("show_id = 'hostile'").select(
        *(get_provider_field(silver_df, name) for name in column_names)
    )
    assert list(adversarial_df.first()) == [f"v{n}" for n in range(len(column_names))]
    assert len(set(map(stored_name, column_names))) == len(column_names)


def test_junk_fields_do_not_displace_columns_and_all_fields_are_selectable(spark, lake):
    junk_json = json.dumps({"late": "first", **{f"a{n}": n for n in range(2100)}})
    bodies, rules = {}, ColumnRules(max_columns=3)

    def ingest_files(**new_bodies: str):
        bodies.update({f"{key}.jsonl": body for key, body in new_bodies.items()})
        files_df = make_df(spark, bodies.items(), "object_key string, body string")
        update_raw_table(
            lake, ingest_file_changes(lake, FileTableSource(files_df)), rules
        )
        return spark.table(lake.raw.catalog_name)

    raw_df = ingest_files(
        real='{"audio_language": "fr"}', junk=junk_json, copy=junk_json
    )
    assert raw_df.columns[:2] == ["audio_language", "object_key"]
    raw_df = ingest_files(**dict.fromkeys("xyz", '{"late": "second", "b": 1, "c": 2}'))
    assert raw_df.columns[:4] == ["audio_language", "b", "late", "object_key"]
    assert collect_multiset(
        raw_df.select(
            "audio_language",
            "late",
            get_provider_field(raw_df, "a7"),
            get_provider_field(raw_df, "c"),
        )
    ) == {
        ("fr", None, None, None): 1,
        (None, "first", "7", None): 2,
        (None, "second", None, "2"): 3,
    }


def test_rewritten_file_preserves_data_files_from_other_batches(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"), files_per_lot=1)
    tables = (lake.raw_records, lake.raw_file_columns, lake.raw, lake.malformed)

    def ingest_files(bodies: dict[str, str]) -> list[set[str]]:
        update_raw_table(
            lake,
            ingest_file_changes(
                lake, FolderSource(spark, write_raw_files(tmp_path, bodies))
            ),
        )
        return [list_active_files(table) for table in tables]

    initial_files = ingest_files({"a.csv": titles("kept")})
    files_after_add = ingest_files({"b.csv": titles("old")})
    files_after_rewrite = ingest_files({"b.csv": titles("newer")})
    assert (
        all(initial_files)
        and [old & new for old, new in zip(files_after_add, files_after_rewrite)]
        == initial_files
    )
    assert collect_multiset(spark.table(lake.raw.catalog_name), "show_id") == {
        ("kept",): 1,
        ("newer",): 1,
        (None,): 2,
    }


def test_file_reconciliation_detects_incomplete_run(spark, lake):
    def make_source(**bodies: str) -> FileTableSource:
        rows = [(f"{key}.csv", body) for key, body in bodies.items()]
        return FileTableSource(make_df(spark, rows, "object_key string, body string"))

    def collect_reconciliation() -> list[tuple]:
        return sorted(collect_tuples(reconcile_files(lake).drop("file_id")))

    assert collect_reconciliation() == []
    apply_file_changes(lake, make_source(a=titles("s1"), b=titles("s2")), RUN_YEAR)
    updated_source = make_source(a=titles("s1") + "s3,,No type,2020,9 min\n")
    update_raw_table(lake, ingest_file_changes(lake, updated_source))
    assert collect_reconciliation() == [
        ("a.csv", "present", 2, 2, 3, 1, 0, 0, 2, 3),
        ("b.csv", "deleted", 2, 2, 0, 0, 0, 0, 2, 0),
    ]
    apply_file_changes(lake, updated_source, RUN_YEAR)
    assert collect_reconciliation() == [
        ("a.csv", "present", 2, 2, 3, 1, 1, 1, 0, 1),
        ("b.csv", "deleted", 2, 2, 0, 0, 0, 0, 0, 0),
    ]
