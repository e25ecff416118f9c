"""Labelling retraction outcomes shuffles only the rows restored to an earlier version."""

from reelhouse.jobs.merges import upsert_silver
from reelhouse.jobs.rollback import retract_deliveries
from tests.builders import (
    RUN_YEAR,
    collect_multiset,
    make_df,
    make_raw_df,
    make_silver_df,
)
from tests.measuring import counts, get_executed_plan_nodes


def test_labelling_does_not_shuffle_untouched_rows(spark, lake):
    lake.store_silver(make_silver_df(spark, *[{}] * 100))
    upsert_silver(
        lake, make_raw_df(spark, {"title": "bad"}), RUN_YEAR, keep_history=True
    )
    retraction = retract_deliveries(lake, make_df(spark, [(1,)], "drop_id long"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        labelled_df = retraction.label(lake)
        shuffle_record_counts = counts(
            get_executed_plan_nodes(labelled_df), "shuffleRecordsWritten"
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(shuffle_record_counts) <= 2
    assert collect_multiset(labelled_df, "outcome") == {
        ("restored",): 1,
        ("untouched",): 99,
    }
