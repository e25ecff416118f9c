"""Sync Gold with a Silver table that external writers fully overwrite and then mark as complete.

Spark's file source ignores `_SUCCESS` and any file overwritten in place. Each completed Silver
snapshot that is detected is therefore recorded in the commit log as the next version.
"""

from pyspark.sql.streaming import StreamingQuery

from reelhouse.jobs.lake import Lake
from reelhouse.jobs.refresh import refresh_gold_if_stale
from reelhouse.streaming.layers import refresh_gold_on_commit
from reelhouse.streaming.runner import read_heartbeat_stream, start_foreach_batch


def refresh_gold_on_marker(
    lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Rebuild Gold once per new Silver success marker, ignoring data files and other markers.

    A marker that is replaced or deleted before it is processed is skipped, because its snapshot no
    longer exists. Gold records the last commit it processed, so a restart never repeats a refresh.
    """
    if every:
        heartbeat_df = read_heartbeat_stream(lake.spark)
        return [
            start_foreach_batch(
                heartbeat_df,
                lambda _: refresh_gold_if_stale(lake),
                lake,
                "markers",
                every,
            )
        ]
    lake.silver.commit()
    return refresh_gold_on_commit(lake)
