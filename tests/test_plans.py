"""Check the physical plan properties that the jobs need in order to scale."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from reelhouse import storage
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.plans.gold import gold_totals
from reelhouse.plans.silver import silver_rows
from reelhouse.plans.versions import current_versions
from reelhouse.queries.layers import titles_by_year_type
from reelhouse.schema import TITLE_COLUMNS
from reelhouse.sinks.layout import cluster_by_keys
from reelhouse.sources.arrivals import FileTableSource
from reelhouse.sources.datasets import load_table
from reelhouse.sources.records import read_records, records_to_table
from tests.builders import RUN_YEAR, get_final_plan

# The JVM interprets longer methods instead of compiling them, which is several times slower.
JIT_METHOD_LIMIT = 8000


@pytest.fixture
def folder(data_root):
    return f"{data_root}/sf0.001"


@contextmanager
def small_partitions(spark):
    """Temporarily lower Spark's partition and join thresholds to suit the test data."""
    overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_skewed_df(spark, num_rows):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("text")
    )


def test_silver_plan_has_no_shuffle_or_python_udfs(spark, folder):
    plan = get_final_plan(
        silver_rows(load_table(spark, folder, "raw_titles"), RUN_YEAR)
    )
    assert "BroadcastHashJoin" in plan
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


def test_silver_codegen_stays_under_jit_method_limit(spark, folder):
    silver_df = silver_rows(load_table(spark, folder, "raw_titles"), RUN_YEAR)
    silver_df.collect()
    code = spark._jvm.PythonSQLUtils.explainString(
        silver_df._jdf.queryExecution(), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < JIT_METHOD_LIMIT
    )


def test_titles_by_year_type_prunes_columns_and_cleans_type_once(spark, folder):
    plan = get_final_plan(titles_by_year_type(spark, folder))
    columns = re.search(r"FileScan parquet \[(.*?)]", plan)[1]
    assert re.sub(r"#\d+", "", columns) == "show_id,type,title,release_year,duration"
    assert plan.count("regexp_replace(type") == 1


def test_raw_files_are_scanned_and_parsed_once(spark, folder):
    records_df = read_records(load_table(spark, folder, "landing_files"), ["file_id"])
    plan = get_final_plan(records_to_table(records_df, ["file_id"], TITLE_COLUMNS))
    assert plan.count("FileScan") == plan.count("from_json(") == 1


def test_reading_changed_files_uses_one_broadcast_join_and_one_shuffle(spark, folder):
    files_df = load_table(spark, folder, "landing_files")
    plan = get_final_plan(FileTableSource(files_df).read(files_df.select("object_key")))
    assert plan.count("ShuffleQueryStage") == plan.count("BroadcastHashJoin") == 1


def test_gold_uses_one_column_pruned_scan_and_one_shuffle(spark, folder):
    plan = get_final_plan(gold_totals(load_table(spark, folder, "silver_titles")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert len(re.search(r"FileScan parquet \[(.*?)]", plan)[1].split(",")) == 5


def test_old_versions_are_dropped_before_the_shuffle(spark, folder):
    plan = get_final_plan(current_versions(load_table(spark, folder, "raw_titles")))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_join_key_aggregates_uses_skew_join_for_hot_key(spark):
    with small_partitions(spark):
        df = make_skewed_df(spark, 30_000)
        assert "skew=true" in get_final_plan(
            join_key_aggregates(df, df.groupBy("key").count(), "key")
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark):
    with small_partitions(spark):
        clustered_df = cluster_by_keys(
            make_skewed_df(spark, 3_000_000).select("key"), "key"
        )
        assert (
            clustered_df.filter("key = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )


def test_work_folder_is_under_checkpoint_dir(spark):
    assert storage.WorkFolder(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
