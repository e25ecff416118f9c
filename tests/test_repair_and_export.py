"""Tests for repairing Silver and exporting rejected records. The invalid rows are synthetic."""

import csv
from pathlib import Path

import pytest

from reelhouse.jobs.exports import EXPORTED_COLUMNS, export_rejects, read_rejects
from reelhouse.jobs.maintenance import repair_silver
from reelhouse.jobs.quarantine import release_corrected
from reelhouse.plans.gold import gold_totals
from reelhouse.plans.silver import rejected_raw_rows
from reelhouse.sinks.versioned import VersionedTable
from tests.builders import (
    RUN_YEAR,
    SILVER_ROW,
    collect_multiset,
    corrections,
    get_data_file_mtimes,
    make_raw_df,
    make_silver_df,
    stop,
    collect_tuples,
)


def test_repair_recovers_from_failure_without_data_loss_or_duplicates(
    spark, lake, monkeypatch
):
    dirty_row = {"rating": " r ", "country": None, "year_part": 1990, "type_part": ""}
    lake.store_silver(
        make_silver_df(spark, {}, dirty_row, {"title": " ", "year_part": None})
    )
    original_publish = VersionedTable.publish

    def fail_on_silver(table, staged, **kwargs):
        (stop if table == lake.silver else original_publish)(table, staged, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "publish", fail_on_silver)
        repair_silver(lake, RUN_YEAR)
    assert lake.silver.read().count() == 3

    repair_silver(lake, RUN_YEAR)
    assert collect_multiset(
        lake.silver.read(), "rating", "audience_group", "country", "_was_repaired"
    ) == {("PG-13", "Teen", "France", None): 1, ("R", "Adult", "UNKNOWN", True): 1}
    assert list(lake.silver.commit().partitions) == ["year_part=2020/type_part=MOVIE"]
    assert collect_tuples(lake.quarantine.read(), "validation_error") == [
        ("MISSING_TITLE",)
    ]
    assert collect_multiset(lake.gold.read()) == collect_multiset(
        gold_totals(lake.silver.read())
    )

    mtimes_before = get_data_file_mtimes(lake.folder)
    repair_silver(lake, RUN_YEAR)
    assert get_data_file_mtimes(lake.folder) == mtimes_before

    release_corrected(
        lake, corrections(spark, ("s3", "set", "title", "Found")), RUN_YEAR
    )
    released_df = lake.silver.read().filter("show_id = 's3'")
    assert collect_tuples(released_df, "title", "date_added") == [
        ("Found", SILVER_ROW["date_added"])
    ]


def test_exported_rejects_round_trip_unchanged(spark, lake):
    texts = [
        ' a, "b" ',
        "\\",
        '\\"',
        '"',
        '""',
        "x\ry",
        "x\r\n\ny\r",
        "\t",
        "\ufeff#😀",
        "\x00",
    ]
    texts.append("long\n" * 20_000)
    providers = ["north", "a/b=c+% é", "_x", ""]
    invalid_rows = [
        {
            "type": None,
            "show_id": text,
            "description": text,
            "provider": providers[n % 4],
        }
        for n, text in enumerate(texts)
    ]
    raw_df = make_raw_df(
        spark, *invalid_rows, invalid_rows[0] | {"line_no": 1}, {"provider": "flawless"}
    )
    export_rejects(lake, raw_df, RUN_YEAR, max_rows_per_file=2)

    rejects_df = read_rejects(lake)
    assert sorted(
        collect_tuples(rejects_df, "line_no", "provider", "show_id", "description")
    ) == [(n + 1, providers[n % 4], text, text) for n, text in enumerate(texts)]
    assert collect_multiset(
        rejected_raw_rows(rejects_df.drop("validation_error"), RUN_YEAR)
    ) == collect_multiset(rejects_df)
    files = list(Path(lake.path("rejects"), "provider=north").glob("*.csv"))
    headers = [next(csv.reader(file.read_text().splitlines())) for file in files]
    assert headers == [list(EXPORTED_COLUMNS)] * 2

    export_rejects(lake, make_raw_df(spark, {}), RUN_YEAR)
    assert read_rejects(lake).isEmpty()
