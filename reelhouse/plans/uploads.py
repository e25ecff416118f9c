"""Reports on the upload history of the raw folder; see `sources.landing` for its schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import digest
from reelhouse.functions.times import HOUR, MICROS_PER_SECOND, micros_between, time_slot
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.operators.timeline import with_previous
from reelhouse.sources.landing import UPLOAD_ORDER, get_latest_upload_ids
from reelhouse.sources.records import (
    parse_csv_header,
    is_csv,
    malformed_records,
    read_records,
)


def audit_uploads(history: DataFrame) -> DataFrame:
    """Report each upload's state, size, good and malformed counts, and any file it duplicates."""
    size = F.octet_length("body").cast("long")
    uploads = materialize(
        history.select(
            "object_key",
            *UPLOAD_ORDER,
            size.alias("size_bytes"),
            F.when(size > 0, digest("body")).alias("content"),
        )
    )
    latest_ids = get_latest_upload_ids(uploads).withColumn("is_newest", F.lit(True))
    originals = (
        uploads.filter(F.isnotnull("content"))
        .groupBy("content")
        .agg(F.min("file_id").alias("original"))
    )
    record_counts = (
        read_records(history, ["file_id"])
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            F.count("malformed_text").alias("malformed_records"),
        )
    )
    state = (
        F.when(F.isnull("size_bytes"), "deletion")
        .when(F.col("is_newest"), "current")
        .otherwise("superseded")
    )
    return (
        join_key_aggregates(uploads, originals, "content", "left")
        .join(latest_ids, "file_id", "left")
        .join(record_counts, "file_id", "left")
        .fillna(0, ["records", "malformed_records"])
        .select(
            "file_id",
            "object_key",
            state.alias("state"),
            "size_bytes",
            (F.col("records") - F.col("malformed_records")).alias("good_records"),
            "malformed_records",
            F.nullif("original", "file_id").alias("copy_of"),
        )
    )


def malformed_by_provider(history: DataFrame) -> DataFrame:
    """Count malformed records and their files per provider and error, and locate the first one."""
    first_occurrence = F.min(F.struct("file_id", "line_no"))
    return (
        malformed_records(read_records(history, ["provider", "file_id"]))
        .groupBy("provider", "fault")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_id").alias("files"),
            first_occurrence["file_id"].alias("first_file_id"),
            first_occurrence["line_no"].alias("first_line_no"),
        )
    )


def column_changes(history: DataFrame) -> DataFrame:
    """Detect schema drift: columns added or removed since the provider's previous CSV upload."""
    headers = history.filter(is_csv()).select(
        "provider", *UPLOAD_ORDER, parse_csv_header("body").alias("names")
    )
    header_pairs = with_previous(
        materialize(headers).filter(F.isnotnull("names")),
        ["provider"],
        UPLOAD_ORDER,
        time_slot("uploaded_at", HOUR),
        F.struct("file_id", "names"),
        "previous",
    )
    differences = F.create_map(
        F.lit("added"),
        F.array_except("names", "previous.names"),
        F.lit("deprecated"),
        F.array_except("previous.names", "names"),
    )
    return header_pairs.select(
        "*", F.explode(differences).alias("change", "changed")
    ).select(
        "file_id",
        F.explode("changed").alias("column_name"),
        "change",
        "provider",
        "uploaded_at",
        F.col("previous.file_id").alias("previous_file_id"),
    )


def upload_slots(history: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each provider's uploads and deletions into tumbling windows of `gap_seconds`.

    No gap within a window is long enough to end a session, so `sessionize_uploads` needs only these
    aggregates. A stream can maintain them incrementally, even when events arrive out of order.
    """
    return history.groupBy(
        "provider", time_slot("uploaded_at", gap_seconds).alias("slot")
    ).agg(
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
        F.count("body").alias("uploads"),
        F.count_if(F.isnull("body")).alias("deletions"),
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("total_bytes"),
    )


def sessionize_uploads(
    slots: DataFrame, gap_seconds: int, *extra_keys: str
) -> DataFrame:
    """Return one row per provider upload session. A gap over `gap_seconds` starts a new session.

    The input may also be partial sessions. `extra_keys` are grouping columns besides `provider`.
    """
    window = Window.partitionBy("provider", *extra_keys).orderBy("first_at")
    idle_micros = micros_between(F.lag("last_at").over(window), "first_at")
    return (
        slots.withColumn("starts_burst", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("burst", F.count_if("starts_burst").over(window))
        .groupBy("provider", *extra_keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(
                F.sum(name).alias(name)
                for name in ("uploads", "deletions", "total_bytes")
            ),
        )
        .drop("burst")
    )
