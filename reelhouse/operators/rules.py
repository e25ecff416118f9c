"""Declarative row validation. One rule list yields valid rows, rejected rows and failure reasons.

A check can be true, false or null. With `null_fails`, the default, null counts as a failure and
every row is either valid or quarantined. Without it, a row with a null check but no false check is
neither, as with a pair of plain SQL filters.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.columns import evaluate_once

REASON_SEPARATOR = ";"


@dataclass(frozen=True)
class Rule:
    """A validation predicate and the error code reported for rows that fail it."""

    code: str
    holds: Column

    def fails(self, null_fails: bool = True) -> Column:
        """Return a non-null boolean column that is true where the rule fails."""
        return (
            ~self.holds.eqNullSafe(True) if null_fails else self.holds.eqNullSafe(False)
        )

    def only_when(self, condition: Column) -> "Rule":
        """Return a copy of this rule that always passes where `condition` is false or null."""
        return Rule(self.code, ~condition.eqNullSafe(True) | self.holds)


def rule_required(code: str, column: str) -> Rule:
    return Rule(code, F.isnotnull(column))


def rule_allowed_values(code: str, column: str, values: Iterable[object]) -> Rule:
    """Require `column` to be one of `values`. The check evaluates to null for a null value."""
    return Rule(code, F.col(column).isin(list(values)))


def rule_in_range(code: str, column: str, min_value: int, max_value: int) -> Rule:
    """Require `column` to be non-null and between `min_value` and `max_value`, inclusive."""
    return Rule(code, F.col(column).between(min_value, max_value).eqNullSafe(True))


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true where every check is true."""
    return reduce(and_, (rule.holds for rule in rules), F.lit(True)).eqNullSafe(True)


def failure_reasons(rules: Sequence[Rule], null_fails: bool = True) -> Column:
    """Concatenate the error codes of failed rules in rule order, or return null if none fail."""
    codes = [F.when(rule.fails(null_fails), rule.code) for rule in rules]
    return F.nullif(F.concat_ws(REASON_SEPARATOR, *codes), F.lit(""))


def with_validation_result(
    df: DataFrame, rules: Sequence[Rule], null_fails: bool = True
) -> DataFrame:
    """Add `is_valid` and `validation_error` to every row."""
    validation_result = F.struct(
        passes_all(rules).alias("is_valid"),
        failure_reasons(rules, null_fails).alias("validation_error"),
    )
    validated_df = evaluate_once(
        df.drop("is_valid", "validation_error"), "_verdict", validation_result
    )
    return validated_df.select("*", "_verdict.*").drop("_verdict")


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return (
        evaluate_once(df, "_valid", passes_all(rules)).filter("_valid").drop("_valid")
    )


def quarantine_rows(
    df: DataFrame, rules: Sequence[Rule], null_fails: bool = True
) -> DataFrame:
    """Return the rows that fail any rule, with their failure reasons in `validation_error`."""
    validated_df = evaluate_once(
        df, "validation_error", failure_reasons(rules, null_fails)
    )
    return validated_df.filter(F.isnotnull("validation_error"))
