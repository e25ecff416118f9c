"""Tests that JVM calls and scan tasks stay low when reading many small raw files."""

import pytest

from reelhouse import storage
from reelhouse.sources import folder
from tests.measuring import jvm_calls

FILE_COUNT = 900


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "a b" / "empty.csv").mkdir(parents=True)
    for i in range(FILE_COUNT):
        (tmp_path / "a b" / f"é{i}.csv").write_text(f"show_id\ns{i}\n")
    return tmp_path


def stat_file(raw_dir, key: str) -> storage.StoredFile:
    file_stat = (raw_dir / key).stat()
    return storage.StoredFile(key, file_stat.st_size, file_stat.st_mtime_ns // 10**6)


def test_folder_listing_uses_few_jvm_calls(spark, raw, monkeypatch):
    with jvm_calls(spark, monkeypatch) as calls:
        listed_files = sorted(storage.walk_files(spark, str(raw), (".csv",)))
    assert listed_files == sorted(
        stat_file(raw, f"a b/é{i}.csv") for i in range(FILE_COUNT)
    )
    assert len(calls) < FILE_COUNT / 2


def test_small_files_share_scan_tasks(spark, raw, monkeypatch):
    partition_counts = []
    original_mark_lines = folder.mark_lines

    def mark_lines_spy(lines_df):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_mark_lines(lines_df)

    monkeypatch.setattr(folder, "mark_lines", mark_lines_spy)
    assert (
        folder.read_folder(spark, str(raw)).filter("line_no = 1").count() == FILE_COUNT
    )
    assert partition_counts[0] <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_file_lookup_uses_few_jvm_calls(spark, raw, monkeypatch):
    existing_keys = [f"a b/é{i}.csv" for i in range(FILE_COUNT)]
    keys = [
        "gone.csv",
        "a b/empty.csv",
        "no\0file.csv",
        *existing_keys,
        "a b/é0.csv/below.csv",
    ]
    with jvm_calls(spark, monkeypatch) as calls:
        found_files = list(storage.look_up_files(spark, str(raw), keys))
    assert found_files == [stat_file(raw, key) for key in existing_keys]
    assert len(calls) < FILE_COUNT / 2
