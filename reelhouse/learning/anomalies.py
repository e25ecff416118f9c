"""Score each delivery by how much it deviates from its provider's history.

Each signal is the fraction of a delivery's records that match a condition. Most conditions are not
validation failures. A likelihood-ratio test compares each fraction with the provider's earlier
days, so a small delivery or a short history needs a larger deviation to be flagged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.times import DAY, MICROS_PER_SECOND, micros_between, utc_day
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize
from reelhouse.plans.audience import KNOWN_RATINGS
from reelhouse.plans.silver import validate_titles
from reelhouse.schema import DEFAULTED_COLUMNS, RECORD_KEY, TV_SHOW, UNKNOWN

# Weight, in records, of the all-provider prior that smooths a new provider's short history.
PRIOR_RECORD_COUNT = 50

# In standard deviations. About one in a thousand normal deliveries is a false positive.
ANOMALY_THRESHOLD = 4.0


def _signal_conditions(run_year: int) -> dict[str, Column]:
    return {
        "invalid": ~F.col("is_valid"),
        **{f"no_{name}": F.col(name) == UNKNOWN for name in DEFAULTED_COLUMNS},
        "no_date_added": F.isnull("date_added"),
        "no_edit_time": F.isnull("updated_at"),
        "unmapped_rating": ~F.col("rating").isin(*KNOWN_RATINGS),
        "tv_show": F.col("type") == TV_SHOW,
        "old_release": F.col("release_year") < run_year - 20,
        "short_movie": F.col("duration_minutes") < 60,
        "short_description": F.length("description") < 60,
        "late": micros_between("updated_at", "arrived_at") > DAY * MICROS_PER_SECOND,
    }


def score_drops(raw_df: DataFrame, run_year: int) -> DataFrame:
    """Return each delivery's anomaly `score` and top `signal`, with observed and expected shares.

    Scoring takes two passes. The second excludes the first pass's anomalies from the history;
    otherwise one large bad delivery would make the provider's next good ones look anomalous.
    """
    signals = materialize(_aggregate_delivery_signals(raw_df, run_year))
    anomalies = (
        _score_signals(signals, signals)
        .filter("is_anomalous")
        .select("drop_id", "is_anomalous")
    )
    baseline = signals.join(anomalies, "drop_id", "left").withColumns(
        {
            name: F.when(F.isnull("is_anomalous"), F.col(name))
            for name in ("hits", "records")
        }
    )
    return _score_signals(signals, materialize(baseline))


def _score_signals(signals: DataFrame, baseline: DataFrame) -> DataFrame:
    with_history = join_key_aggregates(
        signals, _aggregate_signal_history(baseline), ["provider", "day", "signal"]
    )
    hits, records = F.col("hits"), F.col("records")
    past_hits = F.col("past_hits")
    past_records = F.col("past_records")
    pooled_rate = (hits + past_hits) / (records + past_records)
    deviance = _deviance(hits, records, pooled_rate) + _deviance(
        past_hits, past_records, pooled_rate
    )
    signal_score = F.struct(
        F.sqrt(F.greatest(deviance, F.lit(0.0))).alias("score"),
        "signal",
        (hits / records).alias("observed_share"),
        F.try_divide(past_hits, past_records).alias("expected_share"),
    )
    return (
        with_history.groupBy("drop_id", "provider", "arrived_at", "records")
        .agg(F.max(signal_score).alias("strongest"))
        .select("*", "strongest.*")
        .drop("strongest")
        .withColumn("is_anomalous", F.col("score") >= ANOMALY_THRESHOLD)
    )


def _aggregate_delivery_signals(raw_df: DataFrame, run_year: int) -> DataFrame:
    """Count distinct `records` and matching `hits` for each delivery and `signal`."""
    conditions = _signal_conditions(run_year)
    id_columns = ("drop_id", "provider", "arrived_at", "records")
    delivery_counts = (
        validate_titles(raw_df, run_year)
        .select(
            *RECORD_KEY,
            "provider",
            "arrived_at",
            *(cond.alias(name) for name, cond in conditions.items()),
        )
        .distinct()
        .groupBy("drop_id")
        .agg(
            F.min("provider").alias("provider"),
            F.min("arrived_at").alias("arrived_at"),
            F.count("*").alias("records"),
            *(F.count_if(name).alias(name) for name in conditions),
        )
    )
    return delivery_counts.unpivot(
        id_columns, list(conditions), "signal", "hits"
    ).withColumn("day", utc_day("arrived_at"))


def _aggregate_signal_history(signals: DataFrame) -> DataFrame:
    """Return smoothed `past_hits` and `past_records` before each day, by provider and signal."""

    def sum_previous_days(prefix: str, *keys: str) -> DataFrame:
        previous_days = (
            Window.partitionBy(*keys)
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return signals.groupBy(*keys, "day").agg(
            *(
                F.coalesce(F.sum(F.sum(name)).over(previous_days), F.lit(0)).alias(
                    f"{prefix}_{name}"
                )
                for name in ("hits", "records")
            )
        )

    provider_history = sum_previous_days("own", "provider", "signal")
    global_history = sum_previous_days("all", "signal")
    prior_weight = PRIOR_RECORD_COUNT / F.greatest(
        "all_records", F.lit(PRIOR_RECORD_COUNT)
    )
    return provider_history.join(global_history, ["signal", "day"]).select(
        "provider",
        "day",
        "signal",
        *(
            (F.col(f"own_{name}") + prior_weight * F.col(f"all_{name}")).alias(
                f"past_{name}"
            )
            for name in ("hits", "records")
        ),
    )


def _deviance(hits: Column, records: Column, expected_rate: Column) -> Column:
    """Return the binomial deviance (twice the log-likelihood ratio) against `expected_rate`."""

    def log_ratio_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    return 2 * (
        log_ratio_term(hits, records * expected_rate)
        + log_ratio_term(records - hits, records * (1 - expected_rate))
    )
