"""Tests for merge rollback, schema evolution, and refreshes that hit malformed files or fail."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelhouse.jobs.merges import (
    apply_corrections,
    upsert_lake,
    upsert_silver,
    upsert_uploads,
)
from reelhouse.jobs.refresh import (
    publish_with_markers,
    refresh_gold_if_stale,
    refresh_lake_if_changed,
)
from reelhouse.jobs.rollback import retract_deliveries, retract_from_lake
from reelhouse.operators.parallelism import tiled_join
from reelhouse.plans.gold import gold_totals, verify_totals
from reelhouse.plans.quality import outcomes_by_run_date, rejection_backlog
from reelhouse.plans.silver import build_silver
from reelhouse.schema import CORRECTION_SCHEMA, UPLOAD_SCHEMA
from reelhouse.sinks.table import Table
from tests.builders import (
    RUN_YEAR,
    at,
    collect_multiset,
    corrections,
    make_df,
    make_raw_df,
    make_silver_df,
    collect_tuples,
)

HEADER = "show_id,type,title,release_year,duration"


def drops(spark, *drop_ids):
    return make_df(spark, [(drop_id,) for drop_id in drop_ids], "drop_id long")


def test_successive_retractions_restore_original_rows(spark, lake):
    original_row = {"show_id": "s1", "title": "old", "type_part": ""}
    lake.store_silver(
        make_silver_df(spark, original_row, original_row), keep_empty_types=True
    )
    earlier_df = make_raw_df(
        spark, {"title": "one", "updated_at": at(days=9)}, {"show_id": "s2"}
    )
    later_df = make_raw_df(
        spark, {"title": "two", "drop_id": 2, "release_year": "1999"}
    )
    for delivery_df in (earlier_df, later_df):
        upsert_silver(lake, delivery_df, RUN_YEAR, keep_history=True)

    def retract(drop_id: int):
        outcomes = collect_tuples(
            retract_deliveries(lake, drops(spark, drop_id)).outcomes()
        )
        return outcomes, collect_multiset(
            lake.as_delivered(lake.silver.read()), "show_id", "title", "type_part"
        )

    first_delivery_rows = {("s1", "one", "MOVIE"): 1, ("s2", "Night Train", "MOVIE"): 1}
    assert retract(2) == ([("s1", "other_delivery")], first_delivery_rows)
    assert retract(1) == ([("s1", "restored")], {("s1", "old", ""): 2})
    assert retract(1) == ([], {("s1", "old", ""): 2})


def test_corrections_and_retractions_compose_and_persist_across_runs(spark, lake):
    lake.store_silver(
        make_silver_df(spark, {"title": "old", "country": "Peru"}, {"title": "old"})
    )
    raw_df = make_raw_df(
        spark, {"title": "bad"}, {"show_id": "s2"}, {"show_id": "s3", "drop_id": 2}
    )
    upsert_lake(lake, raw_df, RUN_YEAR, keep_history=True)
    edits = (
        ("s1", "set", "rating", "r"),
        ("s2", "delete", None, None),
        ("s3", "set", "rating", "G"),
    )
    apply_corrections(lake, corrections(spark, *edits, first=5))
    apply_corrections(
        lake, corrections(spark, ("s3", "set", "rating", "issued earlier"))
    )
    refresh_gold_if_stale(lake)

    expected = {("s1", "old", "Adult"): 1, ("s3", "Night Train", "Kids"): 1}
    for step in (
        lambda: retract_from_lake(lake, drops(spark, 1)),
        lambda: retract_from_lake(lake, drops(spark, 1)),
        lambda: upsert_lake(lake, raw_df, RUN_YEAR),
    ):
        step()
        assert (
            collect_multiset(lake.silver.read(), "show_id", "title", "audience_group")
            == expected
        )
        assert collect_multiset(lake.gold.read()) == collect_multiset(
            gold_totals(lake.silver.read())
        )
    changes_df = lake.gold.changes(lake.gold.change_to(5))
    assert collect_multiset(changes_df, "country", "total_after") == {
        ("France", 1): 1,
        ("Peru", 1): 1,
    }

    publish_with_markers(lake, *build_silver(raw_df, RUN_YEAR))
    assert collect_tuples(lake.silver.read(), "show_id", "rating") == [("s3", "G")]


def test_retraction_raises_without_merge_history(spark, lake):
    lake.store_silver(make_silver_df(spark, {}))
    upsert_silver(lake, make_raw_df(spark, {}), RUN_YEAR)
    with pytest.raises(RuntimeError, match="history"):
        retract_deliveries(lake, drops(spark, 1))


def test_schema_evolution_preserves_new_columns_across_writes(spark, lake):
    lake.store_silver(
        make_silver_df(spark, {"year_part": 1990}, {"type_part": ""}), True
    )
    csv_contents = [
        f"{HEADER},dub\ns3,Movie,A,2020,9 min,fr\n,Movie,B,2020,9 min,de\n",
        f"{HEADER},score\ns4,Movie,C,2020,9 min,7\n,Movie,D,2020,9 min,8\n",
    ]
    for index in (0, 1, 1):
        uploads_df = make_df(
            spark,
            [(index, "a.csv", "p", at(days=index), csv_contents[index])],
            UPLOAD_SCHEMA,
        )
        upsert_uploads(lake, uploads_df, RUN_YEAR)
    correction_rows = [
        (i, show_id, "set", "director", "X", at())
        for i, show_id in enumerate(("s2", "s3"))
    ]
    apply_corrections(lake, make_df(spark, correction_rows, CORRECTION_SCHEMA))
    registered_df = lake.as_delivered(spark.table(lake.register_silver()))
    assert sorted(
        collect_tuples(registered_df, "show_id", "type_part", "dub", "score")
    ) == [
        ("s1", "MOVIE", None, None),
        ("s2", "", None, None),
        ("s3", "MOVIE", "fr", None),
        ("s4", "MOVIE", None, "7"),
    ]
    quarantined_rows = collect_multiset(lake.quarantine.read(), "title", "dub", "score")
    assert quarantined_rows == {("B", "de", None): 1, ("D", None, "8"): 1}


def test_file_with_too_many_fields_is_ingested_without_data_loss(spark, lake, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "good.csv").write_text(f"{HEADER}\ns1,Movie,A,2020,9 min\n")
    fields = {f"key {n}": str(n) for n in range(2100)}
    (raw_dir / "odd.jsonl").write_text(json.dumps(fields))
    assert refresh_lake_if_changed(lake, str(raw_dir), RUN_YEAR)
    assert collect_tuples(lake.gold.read_summary("rating_summary")) == [("UNKNOWN", 1)]
    raw_df = spark.table(lake.raw.catalog_name)
    wide_row = raw_df.filter("object_key = 'odd.jsonl'").first().asDict()
    column_values = {
        name: str(value) for name, value in wide_row.items() if name in fields
    }
    assert column_values | wide_row["_surplus_fields"] == fields
    assert collect_tuples(
        raw_df.filter("_surplus_fields IS NOT NULL"), "object_key"
    ) == [("odd.jsonl",)]

    assert not refresh_lake_if_changed(lake, str(raw_dir), RUN_YEAR)
    (raw_dir / "odd.jsonl").write_text("")
    assert refresh_lake_if_changed(lake, str(raw_dir), RUN_YEAR)
    assert lake.raw.read().filter("_surplus_fields IS NOT NULL").isEmpty()
    assert lake.quarantine.read().isEmpty()


def test_partial_gold_refresh_is_incomplete_until_retried(spark, lake, monkeypatch):
    lake.store_silver(make_silver_df(spark, {}))
    refresh_gold_if_stale(lake)
    lake.store_silver(make_silver_df(spark, {}, {}))
    original_replace = Table.replace

    def fail_on_country_summary(table, df):
        if table.path.endswith("country_summary"):
            raise OSError("stopped")
        original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace", fail_on_country_summary)
        refresh_gold_if_stale(lake)
    assert lake.gold.status() == "GOLD_INCOMPLETE"
    assert refresh_gold_if_stale(lake) and lake.gold.status() == "GOLD_SUCCESS"
    assert collect_multiset(lake.gold.read(), "total_titles") == {(2,): 4}


def test_verify_totals_reports_each_mismatch_type(spark):
    gold_df = gold_totals(make_silver_df(spark, {}, {"rating": "G"}))
    silver_df = make_silver_df(spark, {}, {"rating": "R"})
    assert verify_totals(gold_totals(silver_df), silver_df).count() == 0
    duplicated_df = gold_df.union(gold_df.filter("rating = 'PG-13'"))
    assert sorted(
        collect_tuples(
            verify_totals(duplicated_df, silver_df), "rating", "difference", "status"
        )
    ) == [("G", 1, "orphaned"), ("PG-13", 1, "miscounted"), ("R", -1, "missing")]


def test_max_release_year_depends_on_run_date(spark):
    raw_df = make_raw_df(
        spark, {"release_year": "2026"}, {"type": None}, {"release_year": "9999"}
    )
    run_dates = [date(2024, 12, 31), date(2025, 1, 1)]
    assert collect_tuples(outcomes_by_run_date(raw_df, run_dates)) == [
        (run_dates[0], 2024, 2025, 0, 2, 1, 2),
        (run_dates[1], 2025, 2026, 1, 1, 1, 1),
    ]
    assert collect_tuples(
        outcomes_by_run_date(raw_df.limit(0)), "silver_rows", "lost_rows"
    ) == [(0, 0)]


def test_rejection_is_resolved_only_by_strictly_later_valid_row(spark):
    raw_df = make_raw_df(
        spark,
        {"title": None},
        {"drop_id": 2},
        {"drop_id": 4, "arrived_at": at(seconds=7.5)},
        {"drop_id": 3, "arrived_at": at(seconds=7.5)},
        {"show_id": "s9", "title": None},
        {"show_id": None, "arrived_at": at(seconds=9)},
    )
    backlog_df = rejection_backlog(
        raw_df, make_silver_df(spark, {"show_id": "s9"}), RUN_YEAR
    )
    assert sorted(
        collect_tuples(
            backlog_df, "line_no", "status", "settled_drop_id", "wait_seconds"
        )
    ) == [(1, "settled", 3, 7), (5, "outdated", None, 9), (6, "absent", None, 0)]


def test_tiled_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(420).selectExpr("if(id < 400, 0, id) AS key", "id")
    pairs_df = tiled_join(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), ["key"], tile_rows=10
    )
    partition_sizes = [
        count
        for _, count in collect_tuples(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == pairs_df.distinct().count() == 400 * 400 + 20
    assert max(partition_sizes) < sum(partition_sizes) / 2
