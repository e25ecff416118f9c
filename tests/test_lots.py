"""Tests for tables partitioned into file groups (lots)."""

import random
from collections import Counter
from pathlib import Path

import pytest

from reelhouse.jobs.change_feed import read_changes
from reelhouse.jobs.lake import Lake
from tests.builders import collect_multiset, make_df, list_active_files, collect_tuples


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "my lake"), files_per_lot=2)


def files_per_lot(table) -> list[int]:
    counts = Counter(Path(file).parent.name for file in list_active_files(table))
    return [counts[name] for name in sorted(counts)]


def test_small_appends_share_a_lot_and_large_append_spans_multiple_lots(spark, lake):
    table = lake.in_lots("numbers")
    for start_id, num_partitions in ((0, 1), (10, 1), (20, 1), (30, 4)):
        table.append(spark.range(start_id, start_id + 10, numPartitions=num_partitions))
    assert files_per_lot(table) == [2, 2, 2, 1]
    assert collect_multiset(table.read()) == collect_multiset(spark.range(40))
    assert collect_multiset(table.read(as_of=3)) == collect_multiset(spark.range(30))


def test_swap_rewrites_only_affected_lot(spark, lake):
    table = lake.in_lots("numbers")
    table.replace(spark.range(80, numPartitions=8))
    files_before = list_active_files(table)
    table.publish(
        table.stage_swap(spark.range(25, 26), spark.range(100, 101, numPartitions=1))
    )
    assert {
        Path(file).parent.name for file in files_before - list_active_files(table)
    } == {"_lot=1"}
    assert collect_multiset(read_changes(table, 2), "id", "row_change") == {
        (25, -1): 1,
        (100, 1): 1,
    }


def test_random_swaps_match_reference_set_in_catalog_and_at_every_version(spark, lake):
    table = lake.in_lots("numbers")
    rng = random.Random(3)
    snapshots = [set()]
    table.replace(spark.range(0))
    table_name = lake.register(table)
    for step in range(1, 7):
        current_ids = sorted(snapshots[-1])
        deleted_ids = (
            current_ids
            if step == 5
            else rng.sample(current_ids, min(len(current_ids), 2))
        )
        added_ids = range(100 * step, 100 * step + (0 if step == 5 else 9))
        added_df = spark.range(
            added_ids.start, added_ids.stop, numPartitions=rng.randint(1, 3)
        )
        table.publish(
            table.stage_swap(make_df(spark, zip(deleted_ids), "id long"), added_df)
        )
        snapshots.append(snapshots[-1].difference(deleted_ids).union(added_ids))
        assert sorted(collect_tuples(spark.table(table_name), "id")) == sorted(
            zip(snapshots[-1])
        )
    for version, snapshot in enumerate(snapshots, 1):
        assert sorted(collect_tuples(table.read(version))) == sorted(zip(snapshot))


def test_append_missing_skips_existing_rows(spark, lake):
    table = lake.in_lots("numbers")
    for row_count in (5, 8):
        table.append_missing(spark.range(row_count), ["id"])
    assert collect_multiset(table.read()) == collect_multiset(spark.range(8))
