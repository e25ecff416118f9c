"""Storage event notifications that report new objects in the lake bucket and trigger its jobs.

An event has an `event_id`, an `event_time`, an `event_source`, a `detail_type` and a `detail` with
the bucket name and the object key and size. Events may be duplicated or arrive out of order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import MICROS_PER_SECOND, micros_between, utc_hour
from reelhouse.operators.materialize import materialize
from reelhouse.operators.timeline import forward_asof_join

LAKE_BUCKET = "title-lake"
RAW_PREFIX = "raw/"
SILVER_MARKER_KEY = "silver/_SUCCESS"
GOLD_STATUS_PREFIX = "gold/_SUCCESS"


def extract_creation_events(events: DataFrame, bucket: str = LAKE_BUCKET) -> DataFrame:
    """Return the bucket's creation events as `event_id`, `noticed_at`, `object_key` and `size`."""
    return events.filter(
        (F.col("event_source") == "object_store")
        & (F.col("detail_type") == "Object Created")
        & (F.col("detail.bucket.name") == bucket)
    ).select(
        "event_id",
        F.col("event_time").alias("noticed_at"),
        F.col("detail.object.key").alias("object_key"),
        F.col("detail.object.size").alias("size"),
    )


def get_changed_object_keys(
    events: DataFrame, bucket: str = LAKE_BUCKET, prefix: str = RAW_PREFIX
) -> DataFrame:
    """Return the keys of objects created or deleted under `prefix`, with the prefix removed."""
    key = F.col("detail.object.key")
    return events.filter(
        (F.col("event_source") == "object_store")
        & F.col("detail_type").isin("Object Created", "Object Deleted")
        & (F.col("detail.bucket.name") == bucket)
        & key.startswith(prefix)
    ).select(F.substr(key, F.lit(len(prefix) + 1)).alias("object_key"))


def hourly_triggers(creation_events: DataFrame) -> DataFrame:
    """Count deduplicated trigger events and sum their object sizes per stage and UTC hour.

    A new raw file triggers Silver, and the Silver success marker triggers Gold.
    """
    key = F.col("object_key")
    stage = F.when(key.startswith(RAW_PREFIX), "silver").when(
        key == SILVER_MARKER_KEY, "gold"
    )
    return (
        creation_events.withColumn("stage", stage)
        .filter(F.isnotnull("stage"))
        .dropDuplicates(["event_id"])
        .groupBy("stage", utc_hour("noticed_at").alias("hour_start"))
        .agg(
            F.count("*").alias("triggers"),
            F.sum(F.coalesce("size", F.lit(0))).alias("total_bytes"),
        )
    )


def publication_latency(creation_events: DataFrame) -> DataFrame:
    """Return each raw upload's next Silver completion, subsequent Gold completion and latency."""
    key = F.col("object_key")
    is_upload = key.startswith(RAW_PREFIX)
    is_silver_marker = key == SILVER_MARKER_KEY
    is_gold_marker = key.startswith(GOLD_STATUS_PREFIX)
    events = materialize(
        creation_events.filter(is_upload | is_silver_marker | is_gold_marker)
        .drop("size")
        .distinct()
    )
    silver_runs = events.filter(is_silver_marker).selectExpr("noticed_at AS silver_at")
    gold_runs = events.filter(is_gold_marker).selectExpr("noticed_at AS gold_at")
    runs = materialize(
        forward_asof_join(silver_runs, "silver_at", gold_runs, "gold_at")
    )
    latency = F.floor(micros_between("noticed_at", "gold_at") / MICROS_PER_SECOND)
    return forward_asof_join(
        events.filter(is_upload), "noticed_at", runs, "silver_at"
    ).select(
        "event_id",
        "object_key",
        "noticed_at",
        "silver_at",
        "gold_at",
        latency.alias("latency_seconds"),
    )


def match_uploads_to_events(
    uploads: DataFrame, creation_events: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Match each upload to the first event for its key within the timeout, or flag it `missed`."""
    event_times = creation_events.select(
        "object_key", F.col("noticed_at").alias("notice_at")
    )
    matched = forward_asof_join(
        uploads, "uploaded_at", event_times, "notice_at", ["object_key"], inclusive=True
    )
    is_on_time = (
        micros_between("uploaded_at", "notice_at")
        <= timeout_seconds * MICROS_PER_SECOND
    )
    return matched.withColumn(
        "notice_at", F.when(is_on_time, F.col("notice_at"))
    ).withColumn("missed", F.isnull("notice_at"))
