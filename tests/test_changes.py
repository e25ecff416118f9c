"""Tests that jobs modifying an existing lake minimize rewrites, are idempotent and lose no data."""

import shutil
from pathlib import Path

import pytest

from reelhouse.jobs.maintenance import backfill_years, compact_silver
from reelhouse.jobs.merges import apply_corrections, upsert_lake, upsert_silver
from reelhouse.jobs.quarantine import (
    build_quality_gate_report,
    publish_accepted_drops,
    release_corrected,
    release_repaired,
)
from reelhouse.jobs.refresh import publish_with_markers, refresh_gold_if_stale
from reelhouse.plans.gold import gold_totals
from reelhouse.plans.silver import build_silver
from reelhouse.sinks.gold import GoldSink
from reelhouse.sinks.layout import compute_file_statistics
from reelhouse.sinks.versioned import VersionedTable
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    corrections,
    get_data_file_mtimes,
    make_df,
    list_active_files,
    make_raw_df,
    make_silver_df,
    stop,
    collect_tuples,
)


def test_backfill_overwrites_only_requested_years(spark, lake):
    years = [2014, 2015, 2016, None]
    lake.store_silver(
        make_silver_df(
            spark,
            *({"year_part": y} for y in years),
            {"year_part": 2015, "type_part": None},
        )
    )
    out_of_range_files = {
        f
        for f in list_active_files(lake.silver)
        if "=2015" not in f and "=2016" not in f
    }
    raw = make_raw_df(
        spark,
        *({"show_id": f"new{y}", "release_year": str(y)} for y in (2014, 2015, 2017)),
    )
    for _ in range(2):
        backfill_years(lake, raw, 2015, 2019, RUN_YEAR)
        assert collect_multiset(lake.silver.read(), "show_id") == {
            ("s1",): 1,
            ("s4",): 1,
            ("new2015",): 1,
            ("new2017",): 1,
        }
    assert len(out_of_range_files) == 2 and out_of_range_files <= list_active_files(
        lake.silver
    )
    assert not any("=2016" in name for name in lake.silver.commit().partitions)


def test_partitions_with_nulls_or_special_characters_can_be_emptied(spark, lake):
    partitions = [
        ("a/b=c%", 1),
        ("a/b=c%", None),
        (None, 1),
        ("it's [x]", 2),
        ("kept", 1),
    ]
    df = make_df(
        spark,
        [("row", *partition) for partition in partitions],
        "v string, a string, b int",
    )
    table = lake.versioned("odd", df.schema, ("a", "b"))
    table.replace(df)
    table.rewrite(
        df.limit(0), table.partitions_of(df.filter("a IS DISTINCT FROM 'kept'"))
    )
    assert collect_tuples(table.read()) == [("row", "kept", 1)]


def test_compaction_merges_files_up_to_row_limit(spark, lake):
    lake.store_silver(make_silver_df(spark, {"year_part": 1999}))
    already_compact_files = list_active_files(lake.silver)
    for _ in range(7):
        lake.silver.append(
            make_silver_df(spark, *[{"show_id": "copy"}] * 30, {"year_part": None})
        )
    before = collect_multiset(lake.silver.read())
    compact_silver(lake, max_rows_per_file=100)

    assert collect_multiset(lake.silver.read()) == before
    assert already_compact_files <= list_active_files(lake.silver)
    stats_by_year = {
        year: stats
        for year, *stats in collect_tuples(
            compute_file_statistics(lake.silver.read(), ["year_part"])
        )
    }
    row_count, file_count, _, max_file_rows = stats_by_year[2020]
    assert (row_count, file_count) == (210, 3) and max_file_rows <= 100
    assert stats_by_year[None][:2] == [7, 1]


def test_upsert_moves_ids_between_partitions_and_is_idempotent(spark, lake):
    lake.store_silver(
        make_silver_df(
            spark,
            {"year_part": 1990},
            {"show_id": "s1", "year_part": None},
            {"year_part": 1980},
            {},
        )
    )
    (untouched_file,) = (
        file for file in list_active_files(lake.silver) if "=1980" in file
    )
    raw = make_raw_df(
        spark,
        {"title": "newest", "updated_at": at(days=1)},
        {"title": "undated", "updated_at": None},
        {"title": None, "updated_at": at(days=2)},
        {"show_id": " s9 "},
    )
    merge = upsert_silver(lake, raw, RUN_YEAR)
    assert sorted(
        collect_tuples(
            merge.label(lake.silver.read()), "show_id", "title", "year_part", "action"
        )
    ) == [
        ("s1", "newest", 2020, "updated"),
        ("s3", "Night Train", 1980, "kept"),
        ("s4", "Night Train", 2020, "kept"),
        ("s9", "Night Train", 2020, "inserted"),
    ]
    after_first_run = collect_multiset(lake.silver.read())
    upsert_silver(lake, raw, RUN_YEAR)
    assert collect_multiset(lake.silver.read()) == after_first_run
    assert collect_tuples(lake.quarantine.read(), "line_no", "validation_error") == [
        (3, "MISSING_TITLE")
    ]
    assert [file for file in list_active_files(lake.silver) if "=1980" in file] == [
        untouched_file
    ]


@pytest.mark.parametrize("job", ["upsert", "compaction"])
def test_interrupted_job_completes_on_retry(spark, lake, monkeypatch, job):
    lake.store_silver(make_silver_df(spark, {}))
    lake.silver.append(make_silver_df(spark, {"show_id": "s2"}))
    run_job = {
        "upsert": lambda: upsert_silver(lake, make_raw_df(spark, {}), RUN_YEAR),
        "compaction": lambda: compact_silver(lake),
    }[job]
    assert refresh_gold_if_stale(lake)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "_switch_to", stop)
        run_job()
    assert not refresh_gold_if_stale(lake)
    run_job()
    assert collect_multiset(lake.silver.read(), "show_id") == {("s1",): 1, ("s2",): 1}
    assert lake.silver.version() >= 3


def test_append_ignores_orphan_files_from_aborted_write(spark, lake):
    lake.store_silver(make_silver_df(spark, {}))
    aborted = lake.silver.stage(make_silver_df(spark, {"show_id": "killed"}), ())
    orphan_dir = Path(
        lake.silver.path, aborted.folder, "_temporary/0/task_1/year_part=1/type_part=X"
    )
    orphan_dir.mkdir(parents=True)
    shutil.copy(
        next(iter(get_data_file_mtimes(lake.silver.path))),
        orphan_dir / "part-killed.parquet",
    )
    lake.silver.append(make_silver_df(spark, {"show_id": "s2"}))
    assert collect_multiset(lake.silver.read(), "show_id") == {("s1",): 1, ("s2",): 1}


def test_compaction_rejects_silver_without_completion_marker(spark, lake):
    lake.silver.stage(make_silver_df(spark, {}))
    with pytest.raises(RuntimeError, match="not marked complete"):
        compact_silver(lake)


def test_corrections_update_and_delete_rows(spark, lake):
    lake.store_silver(
        make_silver_df(
            spark,
            {},
            {"show_id": "s1", "cast": None},
            {"year_part": 1990},
            {"country": " x "},
        )
    )
    requests = corrections(
        spark,
        ("s1", "set", "rating", "R"),
        ("s1", "set", "rating", " g "),
        ("s1", "set", "country", None),
        ("s3", "delete", None, None),
        ("s3", "set", "cast", "too late"),
        ("s4", "set", "title", "not correctable here"),
        (None, "delete", None, None),
    )
    for _ in range(2):
        corrected = apply_corrections(lake, requests)
        assert collect_multiset(
            lake.silver.read(), "show_id", "rating", "audience_group", "country", "cast"
        ) == {
            ("s1", "G", "Kids", "UNKNOWN", "B. Chen"): 1,
            ("s1", "G", "Kids", "UNKNOWN", None): 1,
            ("s4", "PG-13", "Teen", " x ", "B. Chen"): 1,
        }
    assert dict(collect_tuples(corrected))["s1"] == 2


def test_gold_applies_each_changeset_exactly_once(spark, lake, monkeypatch):
    lake.store_silver(make_silver_df(spark, {"country": "Peru", "year_part": 1990}, {}))
    assert refresh_gold_if_stale(lake)
    merge = upsert_silver(
        lake, make_raw_df(spark, {}, {"show_id": "s9", "rating": "R"}), RUN_YEAR
    )

    def fail_after_one_summary(gold, totals, _):
        gold.table("rating_summary").replace(
            totals.select("rating", "total_titles").limit(0)
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(GoldSink, "_write", fail_after_one_summary)
        lake.gold.update("merge 1", merge.removed, merge.added)
    for _ in range(2):
        update_log = lake.gold.update("merge 1", merge.removed, merge.added)
        assert collect_multiset(lake.gold.read()) == collect_multiset(
            gold_totals(lake.silver.read())
        )
    assert collect_tuples(
        update_log.filter("country = 'Peru'"), "total_before", "total_after"
    ) == [(1, 0)]


def test_gold_updates_incrementally_if_current_and_recomputes_if_stale(spark, lake):
    lake.store_silver(make_silver_df(spark, {}))
    for rating, is_incremental in (("R", False), ("G", True)):
        upsert_lake(
            lake, make_raw_df(spark, {"rating": rating}, {"show_id": rating}), RUN_YEAR
        )
        assert collect_multiset(lake.gold.read()) == collect_multiset(
            gold_totals(lake.silver.read())
        )
        assert Path(lake.gold.path, "_updates").exists() == is_incremental
    assert not refresh_gold_if_stale(lake)


def test_quality_gate_allows_at_most_20_percent_invalid_rows(spark, lake):
    invalid_row = {"type": None}
    at_limit = [{"line_no": 1}, {"line_no": 1}, {}, {}, {}, invalid_row]
    over_limit = [row | {"drop_id": 2} for row in ({}, {}, {}, invalid_row)]
    publish_accepted_drops(lake, make_raw_df(spark, *at_limit, *over_limit), RUN_YEAR)
    assert sorted(collect_tuples(build_quality_gate_report(lake))) == [
        (1, 5, 1, True, 4, 1),
        (2, 4, 1, False, 0, 4),
    ]


def test_quality_gate_can_quarantine_all_rows(spark, lake):
    publish_accepted_drops(lake, make_raw_df(spark, {}, {"title": None}), RUN_YEAR)
    release_corrected(
        lake, corrections(spark, ("s1", "set", "title", "Found")), RUN_YEAR
    )
    assert collect_tuples(build_quality_gate_report(lake)) == [(1, 2, 1, False, 0, 2)]


def test_rows_with_misplaced_duration_are_released_once_even_after_failure(
    spark, lake, monkeypatch
):
    misplaced = {"rating": "74 min", "duration": None, "line_no": 1}
    still_invalid = {"rating": "2 seasons", "duration": " ", "line_no": 2}
    publish_with_markers(
        lake,
        *build_silver(
            make_raw_df(spark, misplaced, misplaced, still_invalid, {"title": ""}),
            RUN_YEAR,
        ),
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "replace", stop)
        release_repaired(lake, RUN_YEAR)
    assert collect_multiset(
        release_repaired(lake, RUN_YEAR), "line_no", "is_valid"
    ) == {(1, True): 2, (2, False): 1}
    assert collect_multiset(
        lake.silver.read(), "duration", "duration_minutes", "audience_group"
    ) == {("74 MIN", 74, "Unknown"): 2}
    assert sorted(collect_tuples(lake.quarantine.read(), "line_no", "seasons")) == [
        (2, 2),
        (4, None),
    ]

    mtimes_before = get_data_file_mtimes(lake.folder)
    assert release_repaired(lake, RUN_YEAR).isEmpty()
    assert get_data_file_mtimes(lake.folder) == mtimes_before


def test_corrected_rows_are_released_or_stay_quarantined_with_updated_errors(
    spark, lake
):
    raw = make_raw_df(
        spark,
        {"release_year": "20I9"},
        {"show_id": "s2", "title": None},
        {"show_id": None},
        {"show_id": "s4"},
    )
    publish_with_markers(lake, *build_silver(raw, RUN_YEAR))
    requests = corrections(
        spark,
        ("s1", "set", "release_year", "2019"),
        ("s2", "set", "title", "Found"),
        ("s2", "set", "type", None),
        (None, "set", "title", "matches nothing"),
    )
    assert sorted(
        collect_tuples(
            release_corrected(lake, requests, RUN_YEAR), "line_no", "fields_set"
        )
    ) == [(1, 1), (2, 2), (3, 0)]
    assert sorted(collect_tuples(lake.silver.read(), "show_id", "year_part")) == [
        ("s1", 2019),
        ("s4", 2020),
    ]
    assert sorted(
        collect_tuples(lake.quarantine.read(), "line_no", "validation_error")
    ) == [(2, "INVALID_TYPE"), (3, "MISSING_SHOW_ID")]

    mtimes_before = get_data_file_mtimes(lake.folder)
    release_corrected(lake, requests, RUN_YEAR)
    assert get_data_file_mtimes(lake.folder) == mtimes_before
