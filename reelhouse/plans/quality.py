"""Data quality reports for raw deliveries and the stored catalog."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    as_of_year,
    micros_between,
    today,
    utc_day,
)
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialize_with_metric
from reelhouse.operators.ranking import sample_per_group
from reelhouse.operators.rules import (
    REASON_SEPARATOR,
    failure_reasons,
    passes_all,
    filter_valid_rows,
)
from reelhouse.operators.timeline import forward_asof_join
from reelhouse.plans.audience import KNOWN_RATINGS, audience_of
from reelhouse.plans.gold import TEXT_DIMENSIONS
from reelhouse.plans.silver import (
    to_silver_schema,
    convert_checked_columns,
    convert_other_columns,
    validate_titles,
    rule_movie_minutes,
    rule_tv_seasons,
    rule_year_range,
    title_rules,
    valid_titles,
)
from reelhouse.schema import DEFAULTED_COLUMNS, RECORD_KEY


def reconcile_deliveries(raw: DataFrame, run_year: int) -> DataFrame:
    """Count the raw rows in each delivery that are routed to Silver, Quarantine or neither."""
    record_counts = (
        validate_titles(raw, run_year)
        .groupBy(*RECORD_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if("is_valid").alias("valid"),
            F.count("validation_error").alias("rejected"),
        )
    )
    raw_rows = F.sum("copies")
    silver_rows = F.sum("valid")
    quarantine_rows = F.sum("rejected")
    return record_counts.groupBy("drop_id").agg(
        raw_rows.alias("raw_rows"),
        silver_rows.alias("silver_rows"),
        quarantine_rows.alias("quarantine_rows"),
        (raw_rows - silver_rows - quarantine_rows).alias("lost_rows"),
        (raw_rows - F.count("*")).alias("redelivered_rows"),
    )


def find_failing_delivery_ids(
    raw: DataFrame, run_year: int, max_invalid_percent: int
) -> DataFrame:
    """Return the `drop_id`s where over `max_invalid_percent` of distinct records are invalid."""
    records = validate_titles(raw, run_year).select(*RECORD_KEY, "is_valid").distinct()
    over_limit = 100 * F.count_if(~F.col("is_valid")) > max_invalid_percent * F.count(
        "*"
    )
    return (
        records.groupBy("drop_id")
        .agg(over_limit.alias("fails"))
        .filter("fails")
        .drop("fails")
    )


def outcomes_by_run_date(
    raw: DataFrame, run_dates: Sequence[date | None] = (None,)
) -> DataFrame:
    """Count the validation outcomes that each run date would produce. None means today.

    The input is read and converted once, regardless of the number of dates.
    """
    converted = convert_checked_columns(raw)

    def count_outcomes(run_date: date) -> Column:
        run_year = as_of_year(run_date)
        rules = title_rules(run_year)
        valid = F.count_if(passes_all(rules))
        rejected = F.count(failure_reasons(rules, False))
        return F.struct(
            F.lit(run_date).alias("run_date"),
            F.lit(run_year).alias("run_year"),
            F.lit(run_year + 1).alias("max_release_year"),
            valid.alias("silver_rows"),
            rejected.alias("quarantine_rows"),
            (F.count("*") - valid - rejected).alias("lost_rows"),
            F.count_if(F.col("release_year") > run_year + 1).alias("too_new_rows"),
        )

    days = sorted({run_date or today() for run_date in run_dates})
    return converted.agg(F.array(*map(count_outcomes, days)).alias("days")).select(
        F.inline("days")
    )


def rejection_backlog(raw: DataFrame, silver: DataFrame, run_year: int) -> DataFrame:
    """Match each rejected record to the next valid row for its id and compute the wait time.

    For unmatched records, the wait is measured up to the latest arrival. Their status is
    "outdated" if the id appears in Silver or in any valid raw row, and "absent" otherwise.
    """
    columns = (
        *RECORD_KEY,
        "show_id",
        "provider",
        "arrived_at",
        "validation_error",
        "is_valid",
    )
    validated, last_arrival = materialize_with_metric(
        validate_titles(raw, run_year).select(*columns),
        F.max(F.unix_micros("arrived_at")),
    )
    valid = validated.filter("is_valid").selectExpr(
        "show_id", "arrived_at AS settled_at", "drop_id AS settled_drop_id"
    )
    rejected = (
        validated.filter(F.isnotnull("validation_error")).drop("is_valid").distinct()
    )
    known_ids = (
        valid.select("show_id").union(silver.select("show_id")).dropna().distinct()
    )
    backlog = join_key_aggregates(
        forward_asof_join(rejected, "arrived_at", valid, "settled_at", ["show_id"]),
        known_ids.withColumn("known", F.lit(True)),
        "show_id",
        "left",
    )
    status = F.when(F.isnotnull("settled_at"), "settled").when(
        F.col("known"), "outdated"
    )
    wait_end = F.coalesce(
        "settled_at", F.timestamp_micros(F.lit(last_arrival).cast("long"))
    )
    return backlog.select(
        *columns[:-1],
        status.otherwise("absent").alias("status"),
        "settled_at",
        "settled_drop_id",
        F.floor(micros_between("arrived_at", wait_end) / MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
    )


def rule_failures(raw: DataFrame, run_year: int) -> DataFrame:
    """Count, per provider and rule, the rows that fail the rule and those that fail only it."""
    codes = F.lit([rule.code for rule in title_rules(run_year)])
    outcomes = (
        validate_titles(raw, run_year).groupBy("provider", "validation_error").count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    code = F.col("code")
    failed_rows = count_where(
        F.array_contains(F.split("validation_error", REASON_SEPARATOR), code)
    )
    return (
        outcomes.withColumn("code", F.explode(codes))
        .groupBy("provider", "code")
        .agg(
            failed_rows.alias("failed_rows"),
            count_where(F.col("validation_error") == code).alias("sole_cause_rows"),
            (failed_rows / F.sum("count")).alias("failure_rate"),
        )
    )


def daily_quality(
    raw: DataFrame,
    run_year: int,
    late_after_seconds: int = DAY,
    alert_min_rows: int = 20,
    max_invalid_percent: int = 20,
) -> DataFrame:
    """Return total, invalid and late row counts and an alert flag per provider and UTC edit date.

    Rows with a null `updated_at` fall back to their arrival date.
    """
    edited_at = F.coalesce("updated_at", "arrived_at")
    is_late = (
        micros_between(edited_at, "arrived_at") > late_after_seconds * MICROS_PER_SECOND
    )
    total = F.col("total_rows")
    invalid = F.col("invalid_rows")
    return (
        validate_titles(raw, run_year)
        .groupBy("provider", utc_day(edited_at).alias("edit_day"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
            F.count_if(is_late).alias("late_rows"),
        )
        .withColumn(
            "alert",
            (total >= alert_min_rows) & (invalid * 100 > total * max_invalid_percent),
        )
    )


def flag_rejected_deliveries(
    validated: DataFrame, max_invalid_percent: int
) -> DataFrame:
    """Return the deliveries that exceed the invalid row threshold, with `rejected` set to true."""
    over_limit = (
        F.count_if(~F.col("is_valid")) * 100 > F.count("*") * max_invalid_percent
    )
    return (
        validated.groupBy("drop_id")
        .agg(over_limit.alias("rejected"))
        .filter("rejected")
    )


def review_sample(
    quarantine: DataFrame, sample_size: int = 20, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample stratified by `validation_error`, with each group's size."""
    records = materialize(quarantine.select("validation_error", *RECORD_KEY).distinct())
    group_sizes = records.groupBy("validation_error").agg(
        F.count("*").alias("group_rows")
    )
    sampled = sample_per_group(
        records, ["validation_error"], RECORD_KEY, sample_size, seed
    )
    return sampled.join(group_sizes, "validation_error").select(
        "validation_error", F.col("place").alias("sample_no"), "group_rows", *RECORD_KEY
    )


def find_newly_valid_rows(
    raw: DataFrame, old_run_year: int, new_run_year: int
) -> DataFrame:
    """Return Silver rows valid in `new_run_year` that failed the year rule in `old_run_year`."""
    valid_now = filter_valid_rows(
        convert_checked_columns(raw), title_rules(new_run_year)
    )
    return to_silver_schema(
        convert_other_columns(valid_now.filter(rule_year_range(old_run_year).fails()))
    )


def find_unmapped_ratings(raw: DataFrame, run_year: int) -> DataFrame:
    """Return ratings in valid rows that are missing from the audience lookup, with usage counts."""
    unmapped = valid_titles(raw, run_year).filter(~F.col("rating").isin(*KNOWN_RATINGS))
    return unmapped.groupBy("rating").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("show_id").alias("titles"),
        F.count_distinct("provider").alias("providers"),
        F.min("arrived_at").alias("first_arrived_at"),
    )


def find_conflicting_ids(raw: DataFrame, run_year: int) -> DataFrame:
    """Return the ids whose valid rows differ in type, release year or lowercased title."""
    natural_key = F.struct("type", "release_year", F.lower("title"))
    listings = valid_titles(raw, run_year).select(
        "show_id", natural_key.alias("work"), "provider", "title"
    )
    id_stats = listings.groupBy("show_id").agg(
        F.count_distinct("work").alias("works"),
        F.count("*").alias("row_count"),
        F.count_distinct("provider").alias("providers"),
        F.min("title").alias("first_title"),
        F.max("title").alias("last_title"),
    )
    return id_stats.filter(F.col("works") > 1)


def _silver_violation_checks(run_year: int) -> dict[str, Column]:
    """Return Silver's violation predicates by check name. A null result is not a violation."""
    return {
        "null_partition": F.isnull("year_part") | F.isnull("type_part"),
        "partition_mismatch": F.expr("year_part != release_year OR type_part != type"),
        "bad_release_year": rule_year_range(run_year).fails(),
        "missing_length": rule_movie_minutes().fails() | rule_tv_seasons().fails(),
        "missing_default": reduce(or_, map(F.isnull, DEFAULTED_COLUMNS)),
        "padded_dimension": reduce(
            or_, (F.trim(name) != F.col(name) for name in TEXT_DIMENSIONS)
        ),
        "wrong_audience": ~F.trim("audience_group").eqNullSafe(
            audience_of(F.trim("rating"))
        ),
    }


def audit_silver(silver: DataFrame, run_year: int) -> DataFrame:
    """Count the rows violating each Silver invariant, with the lowest failing id as an example."""
    checks = _silver_violation_checks(run_year)
    row_count = F.count("*")
    violations_per_id = silver.groupBy("show_id").agg(
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in checks.items()
        ),
        F.when(row_count > 1, row_count).otherwise(0).alias("repeated_show_id"),
    )
    findings = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum(name), F.lit(0)).alias("failed_rows"),
            F.min(F.when(F.col(name) > 0, F.col("show_id"))).alias("example_show_id"),
        )
        for name in (*checks, "repeated_show_id")
    ]
    return violations_per_id.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )
