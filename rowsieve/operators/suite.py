"""Check suites: compute each rule's pass ratio and compare it with a threshold.

A row passes a constraint only if its rule is true; unknown (null) does not pass. Hundreds of
rules are evaluated in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions.columns import typed_literal, count_per_condition, keys_not_null
from rowsieve.rules import ERROR, WARNING, RuleSet
from rowsieve.sources.scratch import checkpoint

SUCCESS = "Success"
FAILURE = "Failure"

# Summary messages for the overall verification result.
PASSED_VERDICT = "The data passed the test, everything is fine!"
FAILED_VERDICT = "We found errors in the data:"


@dataclass(frozen=True)
class Check:
    """A named group of rules that passes or fails as a unit."""

    name: str
    rules: RuleSet


@dataclass(frozen=True)
class VerificationResult:
    """The result of ``verify``. ``scored`` has one row per constraint, from ``score_checks``."""

    scored: DataFrame

    def results(self) -> DataFrame:
        """Return each constraint with its compliance, its status and the status of its check."""
        return self.scored.select(
            "check_name",
            "check_level",
            "check_status",
            "constraint_name",
            "compliance",
            "constraint_status",
            "constraint_message",
        )

    def metrics(self) -> DataFrame:
        """Return the metrics without statuses, for storing in a metrics history."""
        return self.scored.select(
            "check_name", "constraint_name", "n_rows", "n_passed", "compliance"
        )

    def status(self) -> str:
        """Return the most severe check status: ``Error``, ``Warning`` or ``Success``."""
        statuses = {
            row.check_status for row in self.scored.select("check_status").collect()
        }
        return next(
            (status for status in (ERROR, WARNING) if status in statuses), SUCCESS
        )

    def failures(self) -> list[str]:
        """Return one line per failed constraint, with its name and message."""
        failed_rows = self.scored.filter(
            F.col("constraint_status") == FAILURE
        ).collect()
        failed_rows.sort(key=lambda row: row.rule_no)
        return [
            f"{row.constraint_name}: {row.constraint_message}" for row in failed_rows
        ]

    def report(self) -> str:
        """Return the summary message, followed by any failed constraints."""
        failures = self.failures()
        return "\n".join([FAILED_VERDICT, *failures]) if failures else PASSED_VERDICT


def verify(df: DataFrame, *checks: Check) -> VerificationResult:
    """Run the checks eagerly and checkpoint the result, so reading it does not rescan the input."""
    return VerificationResult(checkpoint(score_checks(df, checks)))


def score_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute metrics and evaluate all constraints; ``rule_no`` is sequential across checks."""
    constraints = [(check.name, rule) for check in checks for rule in check.rules]
    configs = typed_literal(
        [
            {
                "check_name": check_name,
                "check_level": rule.level,
                "min_ratio": rule.min_ratio,
            }
            for check_name, rule in constraints
        ],
        "array<struct<check_name:string, check_level:string, min_ratio:double>>",
    )
    chunk_dfs, offset = [], 0
    for rules in RuleSet(rule for _, rule in constraints).chunks():
        chunk_dfs.append(
            compute_metrics(df, rules).withColumn("rule_no", F.col("rule_no") + offset)
        )
        offset += len(rules)
    metrics_df = reduce(DataFrame.union, chunk_dfs)
    rule_config = F.element_at(configs, F.col("rule_no"))
    return evaluate_constraints(metrics_df.select("*", F.inline(F.array(rule_config))))


def compute_metrics(
    df: DataFrame, rules: RuleSet, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics per group and rule (see ``explode_rule_metrics``). Supports streaming."""
    return explode_rule_metrics(count_passes(df, rules, group_by), rules)


def count_passes(
    df: DataFrame, rules: RuleSet, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group into ``n_rows`` and ``passes``, an array of per-rule pass counts."""
    pass_counts = count_per_condition(rule.sql() for rule in rules)
    return df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), pass_counts.alias("passes")
    )


def explode_rule_metrics(counts_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Explode ``passes`` into ``rule_no``, ``constraint_name``, ``n_passed`` and ``compliance``."""
    rule_names = typed_literal([rule.name for rule in rules], "array<string>")
    index = F.col("_index")
    return (
        counts_df.select("*", F.posexplode("passes").alias("_index", "n_passed"))
        .withColumns(
            {
                "rule_no": index + 1,
                "constraint_name": rule_names[index],
                "compliance": compliance(),
            }
        )
        .drop("passes", "_index")
    )


def measure_uniqueness(
    df: DataFrame, keys: Sequence[str], constraint_name: str
) -> DataFrame:
    """Compute a uniqueness metric. A row passes if its key is unique and contains no nulls."""
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_copies"))
    return key_counts_df.agg(
        F.lit(constraint_name).alias("constraint_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("n_rows"),
        F.count_if(keys_not_null(keys) & (F.col("_copies") == 1)).alias("n_passed"),
    ).withColumn("compliance", compliance())


def compliance() -> Column:
    """Return the ratio of ``n_passed`` to ``n_rows``, or null if there are no rows."""
    return F.try_divide("n_passed", "n_rows")


def evaluate_constraints(metrics_df: DataFrame) -> DataFrame:
    """Add ``constraint_status``, ``constraint_message`` and ``check_status`` to the metrics.

    Expects one row per constraint with ``check_name``, ``check_level``, ``min_ratio``,
    ``n_rows``, ``n_passed`` and ``compliance``. A check is a ``Warning`` if only warning-level
    constraints fail. Compliance is undefined for an empty dataset, so every constraint fails.
    """
    is_failed = ~F.coalesce(F.col("compliance") >= F.col("min_ratio"), F.lit(False))
    message = F.format_string(
        "%d of %d rows pass, which misses the required share of %s",
        "n_passed",
        "n_rows",
        "min_ratio",
    )
    check_window = Window.partitionBy("check_name")
    check_status = (
        F.when(
            F.bool_or(is_failed & (F.col("check_level") != WARNING)).over(check_window),
            ERROR,
        )
        .when(F.bool_or(is_failed).over(check_window), WARNING)
        .otherwise(SUCCESS)
    )
    return metrics_df.withColumns(
        {
            "constraint_status": F.when(is_failed, FAILURE).otherwise(SUCCESS),
            "constraint_message": F.when(is_failed, message),
            "check_status": check_status,
        }
    )


def group_verdicts(df: DataFrame, rules: RuleSet, group_by: Sequence[str]) -> DataFrame:
    """Return each group's ``check_status``, ``unmet_rules`` numbers and ``verdict`` message."""
    threshold_checks = [
        (F.count_if(rule.outcome()) / F.count("*") >= rule.min_ratio).alias(name)
        for rule, name in zip(rules, rules.outcome_names())
    ]
    recorded_rules = rules.recorded()
    no_errors = RuleSet(
        rule for rule in recorded_rules if rule.level != WARNING
    ).all_true()
    status = (
        F.when(recorded_rules.all_true(), SUCCESS)
        .when(no_errors, WARNING)
        .otherwise(ERROR)
    )
    summary = F.when(recorded_rules.all_true(), PASSED_VERDICT).otherwise(
        FAILED_VERDICT
    )
    return (
        df.groupBy(*group_by)
        .agg(*threshold_checks)
        .select(
            *group_by,
            status.alias("check_status"),
            recorded_rules.failed_numbers().alias("unmet_rules"),
            summary.alias("verdict"),
        )
    )
