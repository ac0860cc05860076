"""Load and validate user-defined SQL rules from a catalog table."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from rowsieve.functions.columns import sql_array
from rowsieve.rules import Rule, RuleSet

log = logging.getLogger(__name__)

# The SQLSTATE class for data errors, such as a failed cast or division by zero, and the codes in
# that class that instead indicate an invalid argument, such as a bad pattern or escape.
_DATA_ERROR_CLASS = "22"
_ARGUMENT_ERROR_SQLSTATES = ("22019", "22023", "22025")


@dataclass(frozen=True)
class StoredRule:
    """A catalog rule. ``problem`` holds its validation error, or None if the rule is valid."""

    rule_id: int
    rule_set: str
    rule: Rule
    problem: str | None

    @property
    def usable(self) -> bool:
        """Whether the rule is a valid row-level predicate."""
        return self.problem is None


def load_rules(
    catalog: DataFrame, schema: StructType, *rule_sets: str
) -> list[StoredRule]:
    """Load the given rule sets (default: all) in ``rule_id`` order, validating against a schema.

    Invalid rules are logged and returned with their error instead of failing the job.
    """
    selected_df = (
        catalog.filter(F.col("rule_set").isin(*rule_sets)) if rule_sets else catalog
    )
    entries = sorted(selected_df.collect(), key=lambda entry: entry.rule_id)
    rules = [
        Rule(
            condition=entry.rule_sql,
            message=entry.error_message,
            name=entry.rule_name,
            level=entry.check_level,
            min_ratio=1.0 if entry.min_ratio is None else entry.min_ratio,
        )
        for entry in entries
    ]
    spark, stored_rules = catalog.sparkSession, []
    for entry, rule, error in zip(
        entries, rules, _find_rule_errors(rules, _build_probe_row(spark, schema))
    ):
        if error:
            log.warning(
                "Skipping rule %s of set %s: %s", entry.rule_id, entry.rule_set, error
            )
        stored_rules.append(StoredRule(entry.rule_id, entry.rule_set, rule, error))
    return stored_rules


def usable_rules(stored_rules: Iterable[StoredRule], rule_set: str) -> RuleSet:
    """Return the valid rules in the given rule set."""
    return RuleSet(
        entry.rule
        for entry in stored_rules
        if entry.usable and entry.rule_set == rule_set
    )


def find_rule_error(rule: Rule, df: DataFrame) -> str | None:
    """Return None if the rule is a deterministic row-level predicate on ``df``, else its error.

    The rule is analyzed and then run on one synthetic row, since a malformed pattern is only
    detected when it is compiled. No data is read.
    """
    return _find_rule_errors([rule], _build_probe_row(df.sparkSession, df.schema))[0]


def _is_data_error(error: Exception) -> bool:
    """Return whether the error was caused by the data rather than the expression."""
    sql_state = isinstance(error, PySparkException) and error.getSqlState() or ""
    return (
        sql_state.startswith(_DATA_ERROR_CLASS)
        and sql_state not in _ARGUMENT_ERROR_SQLSTATES
    )


def _build_probe_row(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build one synthetic row that cannot be constant-folded, using 1 where the type allows."""
    one = F.nullif(F.col("id").cast("string"), F.lit(""))
    values = [
        (one if isinstance(field.dataType, AtomicType) else F.lit(None)).try_cast(
            field.dataType
        )
        for field in schema
    ]
    return spark.range(1, 2, numPartitions=1).select(*values).toDF(*schema.names)


def _find_rule_errors(rules: Sequence[Rule], probe_df: DataFrame) -> list[str | None]:
    errors = {rule: _find_analysis_error(rule, probe_df) for rule in rules}
    for chunk in RuleSet(rule for rule, error in errors.items() if not error).chunks():
        errors |= _find_runtime_errors(list(chunk), probe_df)
    return [errors[rule] for rule in rules]


def _find_analysis_error(rule: Rule, probe_df: DataFrame) -> str | None:
    try:
        # A filter rejects SQL that does not parse alone, non-boolean types, aggregates and windows.
        filtered_df = probe_df.filter(rule.condition)
        # A lambda rejects subqueries, and an aggregate rejects nondeterministic expressions.
        filtered_df.selectExpr(f"count(exists(array(), _ -> {rule.sql()}))")
    except (PySparkException, Py4JJavaError) as error:
        return _first_line(error)
    return None


def _find_runtime_errors(rules: Sequence[Rule], probe_df: DataFrame) -> dict[Rule, str]:
    """Run the rules together, bisecting on failure to isolate the failing rules."""
    error = _try_execute_rules(rules, probe_df)
    if error and len(rules) > 1:
        mid = len(rules) // 2
        return _find_runtime_errors(rules[:mid], probe_df) | _find_runtime_errors(
            rules[mid:], probe_df
        )
    if error and _is_data_error(error):
        # The probe row may be the cause, so only reject the rule if it also fails on empty input.
        error = _try_execute_rules(rules, probe_df.filter(F.spark_partition_id() < 0))
    return {rules[0]: _first_line(error)} if error else {}


def _try_execute_rules(rules: Sequence[Rule], df: DataFrame) -> Exception | None:
    try:
        df.select(sql_array(map(Rule.sql, rules), "boolean")).collect()
    except (PySparkException, Py4JJavaError) as error:
        return error
    return None


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().splitlines()[0]
