"""Tests that catalog views expose a consistent snapshot of a single commit."""

import pytest
from pyspark.sql import functions as F

from reelhouse import cli
from reelhouse.sources import catalog
from tests.builders import get_final_plan, make_silver_df, stop, collect_tuples


def titles(spark, **years: int):
    return make_silver_df(
        spark,
        *({"show_id": show_id, "year_part": year} for show_id, year in years.items())
    )


def make_movie_partitions(*years: int) -> list[dict]:
    return [{"year_part": year, "type_part": "MOVIE"} for year in years]


def ids(spark, view: str) -> str:
    return "".join(
        sorted(show_id for (show_id,) in collect_tuples(spark.table(view), "show_id"))
    )


def test_view_switches_to_new_commit_atomically(spark, lake, monkeypatch):
    lake.silver.replace(titles(spark, a=2001, b=2002, c=2003))
    view = lake.serve(lake.silver)
    original_execute = catalog._execute
    observed_ids = set()

    def execute_and_read(*args) -> None:
        original_execute(*args)
        spark.catalog.refreshTable(view)
        observed_ids.add(ids(spark, view))

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "_execute", execute_and_read)
        # Relocate partition 2001, drop 2002, append to 2003 and add 2004.
        lake.silver.rewrite(
            titles(spark, x=2001, y=2003, z=2004), make_movie_partitions(2001, 2002)
        )
    assert observed_ids == {"abc"} and ids(spark, view) == "cxyz"
    lake.silver.append(titles(spark, d=2003).withColumn("${odd} name", F.lit("new")))
    assert ids(spark, view) == "cdxyz" and "${odd} name" in spark.table(view).columns


def test_interrupted_view_switch_keeps_previous_snapshot_until_recovery(
    spark, lake, monkeypatch
):
    lake.silver.replace(titles(spark, a=2001, b=2002))
    view = lake.serve(lake.silver)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(catalog, "set_view", stop)
        lake.silver.rewrite(titles(spark, x=2001, y=2002), make_movie_partitions(2001))
    assert ids(spark, view) == "ab"
    lake.silver.finish_interrupted_change()
    assert ids(spark, view) == "bxy"


def test_time_travel_view_is_pinned_and_supports_partition_pruning(
    spark, lake, monkeypatch, capsys
):
    lake.silver.replace(titles(spark, a=2001, b=2002))
    lake.silver.append(titles(spark, c=2001))
    lake.silver.append(titles(spark, d=2001))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["view", "--lake", lake.folder, "--as-of", "2"])
    view = capsys.readouterr().out.strip()
    lake.silver.replace(titles(spark, e=2001))
    assert ids(spark, view) == "abc"
    assert "PartitionFilters: [isnotnull(year_part" in get_final_plan(
        spark.table(view).filter("year_part = 2002")
    )
    with pytest.raises(ValueError, match="no commit 9"):
        lake.serve(lake.silver, 9)


def test_view_supports_unpartitioned_table(spark, lake):
    lake.quarantine.replace(titles(spark, a=1))
    view = lake.serve(lake.quarantine)
    for write, show_id, expected in (
        (lake.quarantine.append, "b", "ab"),
        (lake.quarantine.append, "c", "abc"),
        (lake.quarantine.replace, "d", "d"),
    ):
        write(titles(spark, **{show_id: 1}))
        assert ids(spark, view) == expected
