"""Per-key time series operators: previous value, forward as-of join and validity periods.

A plain window would sort all rows of a key in one task. These operators bucket time into slots,
process each slot separately, and combine the slots through a summary with one row per key and
slot. A skewed key is therefore spread across as many tasks as it has slots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.times import HOUR, time_slot
from reelhouse.operators.joins import join_key_aggregates


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slot: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` among the key's preceding rows.

    `order_by` must be unique within a key, and `slot` must be non-decreasing in that order.
    """
    slotted_df = df.withColumns({"_slot": slot, "_value": value})
    preceding_frame = (Window.unboundedPreceding, -1)
    slot_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    key_window = (
        Window.partitionBy(*keys).orderBy("_slot").rowsBetween(*preceding_frame)
    )

    last_value = F.max_by("_value", F.when(F.isnotnull("_value"), F.struct(*order_by)))
    previous_slot_values = (
        slotted_df.groupBy(*keys, "_slot")
        .agg(last_value.alias("_value"))
        .select(
            *keys, "_slot", F.last("_value", True).over(key_window).alias("_carried")
        )
    )
    lagged_df = slotted_df.withColumn(
        output_col, F.last("_value", True).over(slot_window)
    )
    return (
        join_key_aggregates(lagged_df, previous_slot_values, [*keys, "_slot"])
        .withColumn(output_col, F.coalesce(output_col, "_carried"))
        .drop("_slot", "_value", "_carried")
    )


def forward_asof_join(
    df: DataFrame,
    time_col: str,
    events: DataFrame,
    event_time_col: str,
    keys: Sequence[str] = (),
    inclusive: bool = False,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Join each row to the first event after its `time_col` (a forward as-of join).

    The event must have the same `keys`; with `inclusive`, an equal timestamp also matches. The
    event columns are null if there is no match. Rows are never joined to all later events, and
    rows with the same keys and timestamp share a single lookup.
    """
    payload_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (event_time_col, *keys)),
    ]
    timeline = (
        events.select(
            *keys,
            F.col(event_time_col).alias(time_col),
            F.struct(*payload_cols).alias("_event")
        )
        .unionByName(df.select(*keys, time_col), allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.min("_event").alias("_event"))
        .filter(F.isnotnull(time_col))
    )
    next_events = with_previous(
        timeline,
        keys,
        [-F.unix_micros(time_col)],
        -time_slot(time_col, slot_seconds),
        F.col("_event"),
        "_next",
    )
    matched_event = F.coalesce("_event", "_next") if inclusive else F.col("_next")
    matches = next_events.select(
        *keys, time_col, *(matched_event[name].alias(name) for name in payload_cols)
    )
    return join_key_aggregates(df, matches, [*keys, time_col], "left")


def build_validity_periods(
    readings: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    slot_seconds: int = HOUR,
) -> DataFrame:
    """Collapse consecutive readings with the same value into SCD Type 2 validity periods.

    `readings` must have at most one row per key and timestamp. Each period has `key_col`, a
    1-based `version`, `value_col`, `valid_from`, and `valid_to` (the next period's start, or null).
    """
    slot_window = Window.partitionBy(key_col, "_slot").orderBy(time_col)
    is_run_start = (F.row_number().over(slot_window) == 1) | ~F.lag(value_col).over(
        slot_window
    ).eqNullSafe(F.col(value_col))
    runs = (
        readings.select(
            key_col,
            time_col,
            value_col,
            time_slot(time_col, slot_seconds).alias("_slot"),
        )
        .withColumn("_changes", is_run_start)
        .filter("_changes")
        .withColumns(
            {
                "_run": F.row_number().over(slot_window),
                "_next": F.lead(time_col).over(slot_window),
            }
        )
    )
    slot_summaries = runs.groupBy(key_col, "_slot").agg(
        F.max("_run").alias("_runs"),
        F.min_by(value_col, time_col).alias("_opening"),
        F.max_by(value_col, time_col).alias("_closing"),
        F.min(time_col).alias("_first_start"),
        F.min("_next").alias("_second_start"),
    )

    # A slot's first run does not start a new period if the previous slot ended on the same value.
    key_window = Window.partitionBy(key_col).orderBy("_slot")
    later_slots_window = (
        Window.partitionBy(key_col)
        .orderBy(F.desc("_slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (F.row_number().over(key_window) > 1) & F.lag("_closing").over(
        key_window
    ).eqNullSafe(F.col("_opening"))
    continuation_flag = F.col("_continued")
    first_change = F.when(continuation_flag == 1, F.col("_second_start")).otherwise(
        F.col("_first_start")
    )
    slot_boundaries = slot_summaries.withColumn(
        "_continued", is_continuation.cast("int")
    ).select(
        key_col,
        "_slot",
        continuation_flag,
        (
            F.sum(F.col("_runs") - continuation_flag).over(key_window) - F.col("_runs")
        ).alias("_offset"),
        F.min(first_change).over(later_slots_window).alias("_later_change"),
    )
    return (
        join_key_aggregates(runs, slot_boundaries, [key_col, "_slot"])
        .filter(F.col("_run") > continuation_flag)
        .select(
            key_col,
            (F.col("_offset") + F.col("_run")).cast("int").alias("version"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_next", "_later_change").alias("valid_to"),
        )
    )
