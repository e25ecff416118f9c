"""Tests for versioned commits: reads by path and catalog name, and the change feed."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.jobs.change_feed import read_changes
from reelhouse.jobs.lake import Lake
from reelhouse.jobs.merges import upsert_silver
from tests.builders import (
    RUN_YEAR,
    collect_multiset,
    get_data_file_mtimes,
    make_df,
    make_raw_df,
    make_silver_df,
    stop,
    collect_tuples,
)

COLUMNS = "id int, value string, part string"


def table_of(lake):
    return lake.versioned("rows", make_df(lake.spark, [], COLUMNS).schema, ("part",))


def test_commit_sequence_matches_reference_multiset(spark, lake):
    rng = random.Random(1)
    table = table_of(lake)
    snapshots = [Counter()]
    table_name = lake.register(table)
    for operation in ("append", "swap", "append", "replace", "swap", "append", "swap"):
        choices = range(4), ("a", "A ", "", None), ("x", "${y}/?", None)
        rows = [tuple(map(rng.choice, choices)) for _ in range(rng.randint(1, 6))]
        added_df, deleted_id = make_df(spark, rows, COLUMNS), rng.randrange(4)
        if operation == "swap":
            table.publish(
                table.stage_swap(make_df(spark, [(deleted_id,)], "id int"), added_df)
            )
        else:
            getattr(table, operation)(added_df)
        retained_rows = (
            row
            for row in snapshots[-1].elements()
            if operation == "append" or row[0] != deleted_id
        )
        snapshots.append(
            Counter(rows) + Counter(() if operation == "replace" else retained_rows)
        )
        assert collect_multiset(spark.table(table_name)) == snapshots[-1]

    changes = collect_tuples(read_changes(table, 1))
    for version, (before, after) in enumerate(zip(snapshots, snapshots[1:]), 1):
        assert collect_multiset(table.read(as_of=version)) == after
        net_changes = {
            row: after[row] - before[row]
            for row in before | after
            if after[row] != before[row]
        }
        assert {
            row[1:-1]: row[-1] for row in changes if row[0] == version
        } == net_changes
    assert collect_multiset(read_changes(table, 2, 3)) == Counter(
        row for row in changes if row[0] in (2, 3)
    )


def test_failed_write_leaves_last_commit_readable_from_catalog(spark, lake):
    lake.store_silver(make_silver_df(spark, {}))
    table_name = lake.register_silver()
    mtimes_before = get_data_file_mtimes(lake.silver.path)
    failing_df = lake.silver.read().withColumn(
        "title", F.raise_error("show_id").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        lake.silver.replace(failing_df)
    assert collect_tuples(spark.table(table_name), "title") == [("Night Train",)]
    assert (
        lake.silver.version() == 1
        and get_data_file_mtimes(lake.silver.path) == mtimes_before
    )


def test_upsert_writes_each_row_once_and_skips_unaffected_partitions(spark, lake):
    lake.store_silver(make_silver_df(spark, {}, {}, {"year_part": 1999}))
    mtimes_before = get_data_file_mtimes(lake.folder)
    raw_df = make_raw_df(spark, {}, {"show_id": "new", "release_year": "1999"})
    upsert_silver(lake, raw_df, RUN_YEAR)
    new_files = get_data_file_mtimes(lake.folder).keys() - mtimes_before.keys()
    assert sum(pq.ParquetFile(file).metadata.num_rows for file in new_files) == 3
    assert lake.silver.read().count() == 4


def test_reregistration_never_leaves_table_missing_or_empty(spark, lake, monkeypatch):
    lake.store_silver(make_silver_df(spark, {}, {"year_part": 1999}))
    table_name = lake.register_silver()
    original_sql = SparkSession.sql
    observed_counts = []

    def run_sql_and_record_count(session, statement, *args):
        result = original_sql(session, statement, *args)
        if not statement.startswith("SHOW"):
            observed_counts.append((statement, spark.table(table_name).count()))
        return result

    monkeypatch.setattr(SparkSession, "sql", run_sql_and_record_count)
    lake.store_silver(
        make_silver_df(spark, {}, {"year_part": None}).withColumn("new", F.lit(1))
    )
    assert all(count for _, count in observed_counts)
    for action in (
        "ADD IF NOT EXISTS PARTITION",
        "SET LOCATION",
        "DROP IF EXISTS PARTITION",
    ):
        assert any(action in statement for statement, _ in observed_counts)
    assert collect_multiset(spark.table(table_name), "year_part", "new") == {
        (2020, 1): 1,
        (None, 1): 1,
    }


def test_append_interrupted_between_partitions_is_invisible_until_recovered(
    spark, lake, monkeypatch
):
    table = table_of(lake)
    original_move_files = storage.move_files
    df = make_df(spark, [(1, "a", "x"), (2, "b", "y")], COLUMNS)
    table.append(df)

    def move_then_fail(*args):
        original_move_files(*args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(storage, "move_files", move_then_fail)
        table.append(df)
    assert (table.version(), table.read().count()) == (1, 2)
    table.append(df)
    assert (table.version(), table.read().count()) == (3, 6)


def test_stale_catalog_entry_from_previous_lake_is_replaced(spark, tmp_path):
    for title in ("earlier", "later"):
        lake = Lake(spark, str(tmp_path / title), "reused_database")
        lake.store_silver(make_silver_df(spark, {"title": title}))
        assert collect_tuples(spark.table(lake.register_silver()), "title") == [
            (title,)
        ]


def test_stale_staged_commit_is_rejected(spark, lake):
    table = table_of(lake)
    df = make_df(spark, [(1, "a", "x")], COLUMNS)
    staged = table.stage(df)
    table.append(df)
    with pytest.raises(RuntimeError, match="has changed"):
        table.publish(staged)


def test_unversioned_table_is_adopted_and_only_unreferenced_folders_are_superseded(
    spark, lake
):
    table = table_of(lake)
    df = make_df(spark, [(1, "a", "x"), (2, "b", None)], COLUMNS)
    df.write.partitionBy("part").parquet(table.path)
    for value in ("second", "third"):
        table.rewrite(make_df(spark, [(1, value, "x")], COLUMNS), [{"part": "x"}])
    expected = {(1, "third", "x"): 1, (2, "b", None): 1}
    assert (
        collect_multiset(table.read())
        == collect_multiset(spark.table(lake.register(table)))
        == expected
    )
    assert table.superseded_folders(2) == []
    assert list(map(Path, table.superseded_folders())) == [
        Path(table.path, table.commit(2).folder)
    ]
