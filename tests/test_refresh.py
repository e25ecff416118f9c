"""Tests for the full refresh, its output file layout and recovery from partial failures."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import (
    refresh_from_table,
    refresh_gold_if_stale,
    refresh_lake,
    refresh_silver,
)
from reelhouse.sinks.layout import compute_file_statistics
from reelhouse.sinks.versioned import VersionedTable
from tests.builders import (
    RUN_YEAR,
    collect_multiset,
    get_data_file_mtimes,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)

HEADER = "show_id,type,title,release_year,duration"


def register_raw_view(df) -> str:
    df.createOrReplaceTempView("raw_rows")
    return "raw_rows"


def list_silver_partitions(lake: Lake) -> list[str]:
    return sorted(lake.silver.commit().partitions)


def test_refresh_reflects_added_overwritten_and_deleted_files(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    lake_dir = str(tmp_path / "lake")
    raw_dir.mkdir()
    (raw_dir / "a.csv").write_text(
        f"{HEADER},episodes\n007,Movie,A,2001,90 min,\ns2,Short,B,2001,9 min,3\n"
    )
    (raw_dir / "b.csv").write_text(f"{HEADER}\ns3,TV Show,C,2002,2 Seasons\n")
    lake = refresh_lake(spark, str(raw_dir), lake_dir, RUN_YEAR)

    assert list_silver_partitions(lake) == [
        "year_part=2001/type_part=MOVIE",
        "year_part=2002/type_part=TV SHOW",
    ]
    assert collect_tuples(
        lake.quarantine.read(), "show_id", "episodes", "validation_error"
    ) == [("s2", 3, "INVALID_TYPE")]
    assert collect_multiset(spark.table(lake.catalog_name("silver")), "show_id") == {
        ("007",): 1,
        ("s3",): 1,
    }
    assert lake.gold.status() == "GOLD_SUCCESS"
    assert (
        sorted(Path(lake_dir, "gold/titles_by_year_type").glob("year_part=*"))[0].name
        == "year_part=2001"
    )
    for marker in ("silver/_SUCCESS", "quarantine/_SUCCESS"):
        assert Path(lake_dir, marker).read_bytes() == b""
    codecs = {
        pq.ParquetFile(file).metadata.row_group(0).column(0).compression
        for file in get_data_file_mtimes(lake.silver.path)
    }
    assert codecs == {"SNAPPY"}

    (raw_dir / "a.csv").write_text(f"{HEADER}\ns1,Movie,A,2003,90 min\n")
    (raw_dir / "b.csv").unlink()
    (raw_dir / "c.jsonl").write_text(
        '{"show_id": "s4", "type": "movie", "title": "D", '
        '"release_year": 2003, "duration": "5 min"}'
    )
    refresh_lake(spark, str(raw_dir), lake_dir, RUN_YEAR)

    assert list_silver_partitions(lake) == ["year_part=2003/type_part=MOVIE"]
    assert collect_multiset(lake.silver.read(), "episodes") == {(None,): 2}
    assert lake.quarantine.read().isEmpty()
    assert collect_tuples(lake.gold.read_summary("titles_by_year_type")) == [
        (2003, "MOVIE", 2)
    ]
    assert collect_tuples(lake.gold.read_summary("country_summary")) == [("UNKNOWN", 2)]


def test_empty_raw_folder_produces_empty_lake(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    lake = refresh_lake(spark, str(tmp_path / "raw"), str(tmp_path / "lake"), RUN_YEAR)
    assert lake.silver.read().isEmpty() and lake.gold.read().isEmpty()
    assert lake.gold.status() == "GOLD_SUCCESS"


@pytest.mark.parametrize("failing_step", ["stage", "publish"])
def test_failed_refresh_leaves_gold_unchanged_until_rerun(
    spark, lake, monkeypatch, failing_step
):
    refresh_from_table(
        lake, register_raw_view(make_raw_df(spark, {}, {"title": None})), RUN_YEAR
    )
    gold_mtimes = get_data_file_mtimes(lake.gold.path)
    assert not refresh_gold_if_stale(lake)

    original_method = getattr(VersionedTable, failing_step)

    def fail_on_quarantine(table, *args):
        if table == lake.quarantine:
            raise OSError("stopped")
        return original_method(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, failing_step, fail_on_quarantine)
        refresh_from_table(
            lake,
            register_raw_view(
                make_raw_df(spark, {"release_year": "1999"}, {"type": "x"})
            ),
            RUN_YEAR,
        )
    assert (
        len(get_data_file_mtimes(lake.silver.path)) == 2 and lake.silver.version() == 1
    )
    assert collect_tuples(spark.table(lake.catalog_name("silver")), "year_part") == [
        (2020,)
    ]
    assert not refresh_gold_if_stale(lake)
    assert (
        get_data_file_mtimes(lake.gold.path) == gold_mtimes
        and lake.gold.status() == "GOLD_SUCCESS"
    )

    refresh_from_table(
        lake, register_raw_view(make_raw_df(spark, {}, {}, {"rating": "R"})), RUN_YEAR
    )
    assert list_silver_partitions(lake) == ["year_part=2020/type_part=MOVIE"]
    assert lake.quarantine.read().isEmpty()
    assert collect_multiset(lake.gold.read_summary("audience_group_summary")) == {
        ("Teen", 2): 1,
        ("Adult", 1): 1,
    }


def test_quarantine_files_are_balanced_when_all_rows_are_duplicates(spark, lake):
    duplicates_df = (
        make_raw_df(spark, {"title": None})
        .selectExpr("*", "explode(sequence(1, 1003)) AS n")
        .drop("n")
    )
    refresh_silver(
        lake, register_raw_view(duplicates_df), RUN_YEAR, quarantine_files=10
    )
    assert collect_tuples(compute_file_statistics(lake.quarantine.read())) == [
        (1003, 10, 100, 101)
    ]


def test_max_rows_per_file_splits_output_files(spark, lake):
    table = lake.silver.capped(4)
    table.replace(make_silver_df(spark, *[{}] * 10))
    assert collect_tuples(compute_file_statistics(table.read())) == [(10, 3, 2, 4)]
    assert lake.gold.table("country_summary").max_rows_per_file == 500_000


def test_registration_discovers_edge_case_and_new_partitions(spark, lake):
    assert spark.table(lake.register_silver()).isEmpty()
    partition_values = [
        (None, "TV SHOW"),
        (2020, None),
        (2020, ""),
        (-5, "007"),
        (2021, "a/b=c%"),
    ]
    lake.store_silver(
        make_silver_df(
            spark,
            *(
                {"year_part": year, "type_part": title_type}
                for year, title_type in partition_values
            ),
        )
    )
    expected = Counter(
        (year, title_type or None) for year, title_type in partition_values
    )
    assert (
        collect_multiset(spark.table(lake.register_silver()), "year_part", "type_part")
        == expected
    )

    lake.silver.append(make_silver_df(spark, {}))
    assert collect_multiset(
        spark.table(lake.register_silver()), "year_part", "type_part"
    ) == expected + Counter([(2020, "MOVIE")])


def test_partition_filter_prunes_other_partitions(spark, lake):
    lake.store_silver(make_silver_df(spark, {}, {"year_part": 1999}))
    catalog_df = spark.table(lake.register_silver())
    path_df = lake.silver.read()
    # Deliberately corrupted for the test: reading this file would raise.
    for file in get_data_file_mtimes(
        f"{lake.silver.path}/{lake.silver.commit().folder}/year_part=1999"
    ):
        file.write_bytes(b"not parquet")
    partition_filter = lake.silver.in_partitions(
        [{"year_part": 2020, "type_part": "MOVIE"}]
    )
    assert (
        collect_tuples(catalog_df.filter("year_part > 2000"), "show_id")
        == collect_tuples(path_df.filter(partition_filter), "show_id")
        == [("s1",)]
    )


def test_registration_refuses_to_drop_managed_table(spark, lake):
    make_silver_df(spark, {}).write.saveAsTable(lake.catalog_name("silver"))
    with pytest.raises(ValueError, match="not an external table"):
        lake.register_silver()
