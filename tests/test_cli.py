import pytest

from reelhouse import cli
from reelhouse.schema import CORRECTION_SCHEMA
from tests.builders import (
    at,
    collect_multiset,
    make_df,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_lake_built_from_csv_can_be_repaired_and_corrected(spark, run, lake, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "a.csv").write_text(
        "show_id,type,title,release_year,rating,duration\n"
        "s1,Movie,A,2001,G,90 min\n"
        "s2,Movie,B,2001,74 min,\n"
        "s3,Movie,,2001,R,90 min\n"
    )
    requests = [
        (1, "s3", "set", "title", "C", at()),
        (2, "s1", "delete", None, None, at()),
    ]
    make_df(spark, requests, CORRECTION_SCHEMA).write.parquet(
        str(tmp_path / "corrections")
    )

    run("refresh", "--lake", lake.folder, "--raw", tmp_path / "raw")
    run("repair", "--lake", lake.folder)
    run("correct", "--lake", lake.folder, "--corrections", tmp_path / "corrections")
    run("compact", "--lake", lake.folder)

    assert sorted(collect_tuples(lake.silver.read(), "show_id", "title")) == [
        ("s2", "B"),
        ("s3", "C"),
    ]
    assert collect_multiset(lake.gold.read_summary("audience_group_summary")) == {
        ("Unknown", 1): 1,
        ("Adult", 1): 1,
    }


def test_reports_columns_and_changes_after_streaming_ingestion(
    spark, run, lake, tmp_path, capsys
):
    (tmp_path / "raw").mkdir()
    for title in ("Draft", "Final cut"):
        csv_text = f"show_id,type,title,release_year,duration,dub\ns1,Movie,{title},2001,9 min,fr\n"
        (tmp_path / "raw" / "a.csv").write_text(csv_text)
        run("stream", "--lake", lake.folder, "--raw", tmp_path / "raw")
    run("mend", "--lake", lake.folder)
    run("changes", 2, "--lake", lake.folder, "--output", tmp_path / "out")
    changes = spark.read.parquet(str(tmp_path / "out"))
    assert collect_multiset(changes, "title", "row_change") == {
        ("Draft", -1): 1,
        ("Final cut", 1): 1,
    }
    run("columns", "--lake", lake.folder)
    run("files", "--lake", lake.folder)
    run("superseded", "--lake", lake.folder, "--keep", 1)
    stdout = capsys.readouterr().out
    assert (
        "dub" in stdout and "a.csv" in stdout and lake.silver.commit(1).folder in stdout
    )


def test_refresh_reads_parquet_export_in_place(spark, run, lake, tmp_path):
    make_raw_df(spark, {}, {"type": None}).write.parquet(str(tmp_path / "raw"))
    run(
        "refresh",
        "--lake",
        lake.folder,
        "--raw",
        tmp_path / "raw",
        "--uniform",
        "parquet",
        "--lossless",
    )
    assert lake.silver.read().count() == lake.quarantine.read().count() == 1


def test_watch_updates_table_from_incoming_rows(spark, run, lake, tmp_path):
    make_raw_df(spark, {}, {"title": "Newer"}).write.parquet(str(tmp_path / "inbox"))
    run("watch", "current_titles", "--lake", lake.folder, "--raw", tmp_path / "inbox")
    assert collect_tuples(spark.read.parquet(lake.path("current_titles")), "title") == [
        ("Newer",)
    ]
    with pytest.raises(SystemExit, match="needs --uploads and --events"):
        run("watch", "upload_notices", "--lake", lake.folder)


def test_new_titles_are_scored_with_saved_model(spark, run, lake):
    for genre in ("Learned", "Later"):
        lake.store_silver(make_silver_df(spark, {"listed_in": genre}))
        run("suggest", "genre", "--lake", lake.folder)
    suggestions = spark.read.parquet(lake.path("genre_suggestions"))
    assert collect_tuples(suggestions, "genres", "predicted") == [("Later", "Learned")]


def test_lists_and_runs_queries(spark, run, data_root, tmp_path, capsys):
    run("list")
    assert "titles_by_year_type" in capsys.readouterr().out
    run(
        "query",
        "rating_summary",
        "--data",
        f"{data_root}/sf0.001",
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "rating",
        "total_titles",
    ]
