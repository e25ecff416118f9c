"""Streaming monitors for deliveries and notifications. Each maintains one small table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.functions.times import DAY, MINUTE, WEEK, time_slot
from reelhouse.jobs.lake import Lake
from reelhouse.operators.materialize import materialized
from reelhouse.operators.ranking import latest_per_key
from reelhouse.plans.notices import (
    LAKE_BUCKET,
    extract_creation_events,
    hourly_triggers,
    match_uploads_to_events,
)
from reelhouse.plans.quality import daily_quality
from reelhouse.plans.uploads import sessionize_uploads, upload_slots
from reelhouse.sinks.table import Table
from reelhouse.streaming.runner import (
    limit_state_partitions,
    publish_streaming_aggregate,
    start_foreach_batch,
    use_rocksdb_state_store,
)

DAILY_QUALITY = "daily_quality"
HOURLY_TRIGGERS = "hourly_triggers"
UPLOAD_BURSTS = "upload_bursts"
UPLOAD_NOTICES = "upload_notices"


def monitor_quality(
    raw: DataFrame, lake: Lake, run_year: int, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain `daily_quality`. The state holds three counters per provider and day."""
    with limit_state_partitions(lake.spark):
        return [
            publish_streaming_aggregate(
                daily_quality(raw, run_year), lake, DAILY_QUALITY, every
            )
        ]


def count_triggers(
    events: DataFrame, lake: Lake, every: str | None = None, bucket: str = LAKE_BUCKET
) -> list[StreamingQuery]:
    """Maintain `hourly_triggers`. The state holds the IDs of notifications that trigger a run."""
    triggers_df = hourly_triggers(extract_creation_events(events, bucket))
    with use_rocksdb_state_store(lake.spark):
        return [publish_streaming_aggregate(triggers_df, lake, HOURLY_TRIGGERS, every)]


def group_upload_bursts(
    history: DataFrame,
    lake: Lake,
    every: str | None = None,
    gap_seconds: int = 10 * MINUTE,
    period_seconds: int = WEEK,
) -> list[StreamingQuery]:
    """Sessionize uploads into `upload_bursts`; see `read_upload_bursts`.

    The state holds one row per provider and non-empty time slot, pre-aggregated before the shuffle.
    A session window would instead send all of a provider's uploads to one task. Each batch appends
    its updated slots to a ledger, and only the affected periods are sessionized again.
    """
    period = F.floor(F.col("slot") * gap_seconds / period_seconds)
    slots_df = upload_slots(history, gap_seconds).withColumn("period", period)
    ledger = lake.table("upload_slots", slots_df.schema, ("period",))

    def merge_batch(batch: DataFrame) -> None:
        with materialized(batch) as updated_df:
            ledger.append(updated_df)
            partition_filter = ledger.in_partitions(ledger.partitions_of(updated_df))
        # A slot's counts only increase, so the row with the highest counts is the latest.
        ledger_df = ledger.read(ledger.schema).filter(partition_filter)
        latest_df = latest_per_key(
            ledger_df, ["provider", "slot"], ["uploads", "deletions"]
        )
        _get_burst_parts_table(lake).replace_partitions(
            sessionize_uploads(latest_df, gap_seconds, "period")
        )
        _get_burst_parts_table(lake).mark_complete()

    with use_rocksdb_state_store(lake.spark):
        return [
            start_foreach_batch(
                slots_df, merge_batch, lake, UPLOAD_BURSTS, every, "update"
            )
        ]


def read_upload_bursts(lake: Lake, gap_seconds: int = 10 * MINUTE) -> DataFrame:
    """Read `upload_bursts`, merging bursts that were split across period partitions."""
    return sessionize_uploads(_get_burst_parts_table(lake).read(), gap_seconds)


def _get_burst_parts_table(lake: Lake) -> Table:
    schema = StructType.fromDDL(
        "provider string, first_at timestamp, last_at timestamp, uploads bigint, deletions bigint, "
        "total_bytes bigint, period bigint"
    )
    return lake.table(UPLOAD_BURSTS, schema, ("period",))


def flag_missed_notices(
    history: DataFrame,
    events: DataFrame,
    lake: Lake,
    every: str | None = None,
    limit_seconds: int = 10 * MINUTE,
    bucket: str = LAKE_BUCKET,
    period_seconds: int = DAY,
) -> list[StreamingQuery]:
    """Maintain `upload_notices`: match each upload to its notification, or flag it as missed.

    A stream-stream outer join would require a watermark and drop late rows. Instead, both streams
    are appended to a ledger partitioned by period, and each batch rematches the affected periods.
    A notification is also written to the previous period if it could match an upload there.
    Do not change `period_seconds` once set. Use shorter periods for higher upload volumes.
    """
    to_period = partial(time_slot, seconds=period_seconds)
    uploads_df = history.filter(F.isnotnull("body")).select(
        "file_id", "object_key", "uploaded_at", to_period("uploaded_at").alias("period")
    )
    earliest_upload = F.timestamp_add("SECOND", F.lit(-limit_seconds), "noticed_at")
    periods = F.sequence(to_period(earliest_upload), to_period("noticed_at"))
    notifications_df = extract_creation_events(events, bucket).filter(
        F.isnotnull("object_key")
    )
    notifications_df = notifications_df.select(
        "object_key", "noticed_at", F.explode(periods).alias("period")
    )
    combined_df = uploads_df.unionByName(notifications_df, allowMissingColumns=True)
    ledger = lake.table("notice_ledger", combined_df.schema, ("period",))

    def match_batch(batch: DataFrame) -> None:
        with materialized(batch) as incoming_df:
            ledger.append(incoming_df)
            partition_filter = ledger.in_partitions(ledger.partitions_of(incoming_df))
        # Deduplicate the uploads, because a retried batch appends its rows again.
        with materialized(
            ledger.read(ledger.schema).filter(partition_filter).distinct()
        ) as ledger_df:
            matched_df = match_uploads_to_events(
                ledger_df.filter(F.isnotnull("file_id")).drop("noticed_at"),
                ledger_df.filter(F.isnull("file_id")),
                limit_seconds,
            )
            output_table = lake.table(UPLOAD_NOTICES, matched_df.schema, ("period",))
            output_table.replace_partitions(matched_df)
        output_table.mark_complete()

    return [start_foreach_batch(combined_df, match_batch, lake, UPLOAD_NOTICES, every)]
