"""Row-level validation. Errors are computed per row, so no shuffle is required."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    compute_once,
    alias_columns,
    quoted,
    require_no_column_conflicts,
    stack,
)
from rowsieve.rules import STATUSES, RuleSet


@dataclass(frozen=True)
class ValidationSplit:
    """Three disjoint DataFrames that together contain every input row."""

    valid: DataFrame
    invalid: DataFrame
    unknown: DataFrame


@dataclass(frozen=True)
class StatusCounts:
    """Row counts by validation status."""

    n_valid: int
    n_invalid: int
    n_unknown: int

    @property
    def n_input(self) -> int:
        """The total number of rows validated."""
        return self.n_valid + self.n_invalid + self.n_unknown

    def __str__(self) -> str:
        return (
            f"{self.n_input} in all, {self.n_valid} valid, {self.n_invalid} invalid, "
            f"{self.n_unknown} unknown"
        )


def split(
    df: DataFrame, rules: RuleSet, error_column: str = "error"
) -> ValidationSplit:
    """Split rows by validation status.

    Invalid rows get the error messages of their failed rules. Unknown rows get ``unknown_rules``,
    the numbers of the rules that evaluated to null. The filters use the rule predicates directly,
    so Spark can push them down to the scan.
    """
    require_no_column_conflicts(df.columns, [error_column, "unknown_rules"])
    is_valid = rules.all_true()
    return ValidationSplit(
        valid=df.filter(is_valid),
        invalid=df.filter(~is_valid).withColumn(error_column, rules.error_text()),
        unknown=df.filter(is_valid.isNull()).withColumn(
            "unknown_rules", rules.unknown_numbers()
        ),
    )


def collate(df: DataFrame, rules: RuleSet, error_column: str = "error") -> DataFrame:
    """Drop rows with unknown status and add an error column, which is empty for valid rows."""
    require_no_column_conflicts(df.columns, [error_column])
    return df.filter(rules.all_true().isNotNull()).withColumn(
        error_column, rules.error_text()
    )


def annotate(df: DataFrame, rules: RuleSet, *columns: str) -> DataFrame:
    """Add validation result columns to every row. Supports streaming DataFrames.

    ``columns`` selects from ``status``, ``error`` (a string), ``errors`` (an array), ``n_errors``,
    ``failed_rules`` and ``unknown_rules``; the default is ``status`` and ``error``.
    """
    return _with_verdict(rules.record(df), rules, columns)


def list_non_valid_rows(df: DataFrame, rules: RuleSet, *columns: str) -> DataFrame:
    """Like ``annotate``, but return only invalid and unknown rows. Each rule runs once per row."""
    flagged_df = rules.record(df).withColumn(
        "_suspect", compute_once(rules.recorded().not_valid())
    )
    non_valid_df = flagged_df.filter("_suspect").drop("_suspect")
    return _with_verdict(non_valid_df, rules, columns)


def list_violations(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Explode each row into one row per rule that evaluates to false.

    Adds ``rule_no``, the rule's ``column_name``, that column's ``bad_value``, and the value it
    was ``compared_with``.
    """

    def cast_to_string(column: str | None) -> Column:
        return (F.col(quoted(column)) if column else F.lit(None)).cast("string")

    rule_results = stack(
        {
            "rule_no": F.lit(rule_no),
            "column_name": F.lit(rule.column).cast("string"),
            "bad_value": cast_to_string(rule.column),
            "compared_with": cast_to_string(rule.compared_with),
            "_outcome": rule.outcome(),
        }
        for rule_no, rule in rules.numbered()
    )
    exploded_df = df.filter(rules.any_false()).select("*", rule_results)
    return exploded_df.filter(~F.col("_outcome")).drop("_outcome")


def revalidate(
    df: DataFrame, rules: RuleSet, updates: Mapping[str, Column]
) -> DataFrame:
    """Apply column updates and return the changed rows with their status before and after."""
    is_changed = ~F.struct(*updates).eqNullSafe(F.struct(*alias_columns(updates)))
    updated_df = df.filter(is_changed).withColumns(
        {"status_before": rules.status(), **updates}
    )
    return updated_df.withColumn("status_after", rules.status())


def status_counts(status: Column, weight: Column | int = 1) -> list[Column]:
    """Build the aggregate expressions ``n_valid``, ``n_invalid`` and ``n_unknown``."""
    return [
        F.zeroifnull(F.sum(F.when(status == name, weight))).alias(f"n_{name}")
        for name in STATUSES
    ]


def observe_counts(df: DataFrame, status: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows by status during a write, without an extra pass.

    After the first action on the returned DataFrame, read it as ``StatusCounts(**observation.get)``.
    """
    observation = Observation()
    return df.observe(observation, *status_counts(status)), observation


def _with_verdict(df: DataFrame, rules: RuleSet, columns: Sequence[str]) -> DataFrame:
    """Replace the per-rule outcome columns with the requested validation result columns."""
    recorded_rules = rules.recorded()
    builders = {
        "status": recorded_rules.status,
        "error": recorded_rules.error_text,
        "errors": recorded_rules.errors,
        "n_errors": recorded_rules.error_count,
        "failed_rules": recorded_rules.failed_numbers,
        "unknown_rules": recorded_rules.unknown_numbers,
    }
    requested = columns or ("status", "error")
    if not set(requested) <= set(builders):
        raise ValueError(
            f"verdict columns must be among {list(builders)}, got {list(requested)}"
        )
    require_no_column_conflicts(df.columns, requested)
    result_columns = {name: builders[name]() for name in requested}
    return df.withColumns(result_columns).drop(*rules.outcome_names())
