"""Tests for file history, column history and the dry-run preview. All files are synthetic."""

import random
from dataclasses import replace

from reelhouse import cli
from reelhouse.jobs.preview import preview_file_changes
from reelhouse.jobs.refresh import apply_file_changes
from reelhouse.schema import UPLOAD_SCHEMA
from reelhouse.sources.arrivals import FileTableSource, FolderSource, UploadSource
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    get_data_file_mtimes,
    make_df,
    list_active_files,
    collect_tuples,
)
from tests.test_file_changes import write_raw_files, titles


def make_file_table_source(spark, bodies: dict[str, str]) -> FileTableSource:
    return FileTableSource(
        make_df(spark, bodies.items(), "object_key string, body string")
    )


def test_ledger_reconstructs_every_snapshot_across_compactions(spark, lake):
    ledger = replace(lake.ledger, compact_every=3)
    rng = random.Random(1)
    snapshots = [{}]
    for _ in range(5):
        snapshots.append(
            {f"{n}.csv": rng.choice("xy") for n in rng.sample(range(12), 7)}
        )
        changed_keys = {key for key, _ in snapshots[-1].items() ^ snapshots[-2].items()}
        assert ledger.note_changes(make_file_table_source(spark, snapshots[-1])) == len(
            changed_keys
        )
    assert (
        ledger.note_changes(make_file_table_source(spark, snapshots[-1])) == 0
        and ledger.arrival() == 5
    )
    for arrival, snapshot in enumerate(snapshots):
        active_files_df = ledger.files(as_of=arrival).filter("drop_id IS NOT NULL")
        expected_df = make_file_table_source(spark, snapshot).files.selectExpr(
            "xxhash64(object_key, body)"
        )
        assert collect_multiset(active_files_df, "drop_id") == collect_multiset(
            expected_df
        )


def test_ledger_appends_entries_per_batch_and_history_reports_change_types(spark, lake):
    bodies = ["x", "x", "y", None, "x"]
    file_snapshots = [set()]
    for file_id, body in enumerate(bodies):
        upload = file_id, "a.csv", "p", at(hours=file_id), body
        lake.ledger.note_changes(UploadSource(make_df(spark, [upload], UPLOAD_SCHEMA)))
        file_snapshots.append(list_active_files(lake.ledger.table))
        assert file_snapshots[-2] < file_snapshots[-1]
    assert sorted(
        collect_tuples(lake.ledger.history(), "arrival", "change", "until_arrival")
    ) == [
        (1, "added", 2),
        (2, "resent", 3),
        (3, "rewritten", 4),
        (4, "deleted", 5),
        (5, "added", None),
    ]
    assert collect_tuples(lake.ledger.files(since=2), "file_id", "replaced_in") == [
        (4, 4)
    ]


def test_preview_reports_pending_changes_without_modifying_lake(
    spark, lake, tmp_path, monkeypatch
):
    raw_dir = write_raw_files(
        tmp_path, {f"{name}.csv": titles(name) for name in ("kept", "old", "gone")}
    )
    source = FolderSource(spark, raw_dir)
    initial_preview_df = preview_file_changes(
        lake, replace(source, max_files=2), RUN_YEAR
    ).drop("object_key")
    assert collect_multiset(initial_preview_df) == {("added", 0, 1, 0, 1, 1, 5): 3}
    apply_file_changes(lake, source, RUN_YEAR)
    assert preview_file_changes(lake, source, RUN_YEAR).isEmpty()

    updated_csv = (
        titles("s1", episodes="3") + "s2,Movie,C,1999,9 min,\ns3,,No type,1999,9 min,\n"
    )
    write_raw_files(
        tmp_path, {"old.csv": updated_csv, "gone.csv": None, "empty.jsonl": ""}
    )
    mtimes_before = get_data_file_mtimes(lake.folder)
    output_path = str(tmp_path / "preview")
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    path_args = ["--lake", lake.folder, "--raw", raw_dir, "--output", output_path]
    cli.main(["preview", *path_args, "--run-year", str(RUN_YEAR), "--lossless"])
    assert get_data_file_mtimes(lake.folder) == mtimes_before
    assert sorted(collect_tuples(spark.read.parquet(output_path))) == [
        ("empty.jsonl", "added", 0, 0, 0, 0, 0, 0),
        ("gone.csv", "deleted", 1, 0, 1, 0, 0, 0),
        ("old.csv", "rewritten", 1, 2, 1, 2, 1, 1),
    ]
    for report, added_count in (("files", 3), ("columns", 5)):
        cli.main(
            [
                report,
                "--history",
                "--lake",
                lake.folder,
                "--output",
                f"{output_path}-{report}",
            ]
        )
        assert collect_multiset(
            spark.read.parquet(f"{output_path}-{report}"), "change"
        ) == {("added",): added_count}
