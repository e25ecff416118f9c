"""Tests that merges and the change feed avoid unnecessary storage and shuffles."""

import threading

from reelhouse.jobs import merges
from reelhouse.jobs.rollback import retract_deliveries
from reelhouse.operators.parallelism import run_concurrently
from tests.builders import (
    RUN_YEAR,
    collect_multiset,
    make_df,
    make_raw_df,
    make_silver_df,
)


def test_history_stores_each_delivery_and_original_row_once(spark, lake, monkeypatch):
    materialized_columns = []
    materialize = merges.materialize
    monkeypatch.setattr(
        merges,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    lake.store_silver(make_silver_df(spark, {"title": "old"}, {"title": "other"}))
    first = make_raw_df(spark, {"title": "one"})
    second = make_raw_df(
        spark, {"title": "two", "drop_id": 2}, {"show_id": "s2", "drop_id": 2}
    )
    for delivery in (first, second):
        merges.upsert_silver(lake, delivery, RUN_YEAR, keep_history=True)

    originals = lake.silver_history.read().filter("NOT was_delivered")
    assert collect_multiset(originals, "merge", "title") == {
        (2, "old"): 1,
        (3, "other"): 1,
    }
    assert "description" not in materialized_columns
    retract_deliveries(lake, make_df(spark, [(1,), (2,)], "drop_id long"))
    assert collect_multiset(lake.silver.read(), "show_id", "title") == {
        ("s1", "old"): 1,
        ("s2", "other"): 1,
    }


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_step(name: str) -> str:
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "a",
        "b",
    ]
