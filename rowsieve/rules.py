"""Validation rules and the rule sets that determine a row's status.

A rule is a SQL predicate that a valid row satisfies. Under SQL's three-valued logic, it can be
true, false or unknown (null). A row is *invalid* if any rule is false, *valid* if all are true,
and *unknown* otherwise. Only rules that evaluate to false are reported as errors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import sql_string_literal
from rowsieve.functions.dates import rewrite_date_condition

VALID = "valid"
INVALID = "invalid"
UNKNOWN = "unknown"
STATUSES = (VALID, INVALID, UNKNOWN)

ERROR = "Error"
WARNING = "Warning"

# Whole-stage codegen emits one Java method per stage, which the JVM won't JIT-compile if it is too
# large. Above this many rules, strings are built with array functions, which bypass that method.
_MAX_FUSED_RULES = 12

# Longer lists of independent rules are aggregated over several scans to limit query plan size.
RULES_PER_SCAN = 500


@dataclass(frozen=True)
class Rule:
    """A row-level SQL predicate and its reporting metadata.

    Attributes:
        condition: SQL expression that is true for a valid row.
        message: Error message for rows that fail the rule. Defaults to the negated condition.
        name: Name shown in check results. Defaults to the condition.
        level: Severity, ``Error`` or ``Warning``, when compliance falls below ``min_ratio``.
        min_ratio: Minimum fraction of rows that must pass in a check.
        column: The column whose value is reported when the rule fails.
        compared_with: A second column that the rule compares ``column`` with.
    """

    condition: str
    message: str | None = None
    name: str | None = None
    level: str = ERROR
    min_ratio: float = 1.0
    column: str | None = None
    compared_with: str | None = None

    def __post_init__(self) -> None:
        if self.message is None:
            object.__setattr__(self, "message", f"!({self.condition})")
        if self.name is None:
            object.__setattr__(self, "name", self.condition)

    def sql(self) -> str:
        """Return the parenthesized condition, safe to embed even if it ends in a SQL comment."""
        return f"({self.condition}\n)"

    def outcome(self) -> Column:
        """Return the condition as a nullable boolean column."""
        return F.expr(self.sql())


class RuleSet:
    """An ordered list of rules. Rules are numbered from 1, and errors keep that order."""

    def __init__(self, rules: Iterable[Rule] = ()) -> None:
        self._rules = tuple(rules)

    @classmethod
    def from_sql(
        cls, conditions: Iterable[str], messages: Sequence[str] | None = None
    ) -> RuleSet:
        """Build rules from SQL conditions and, optionally, one message for each."""
        rules = cls(Rule(condition) for condition in conditions)
        return rules if messages is None else rules.with_messages(messages)

    @classmethod
    def from_config(cls, entries: list[str | Mapping[str, Any]]) -> RuleSet:
        """Build rules from a parsed JSON or YAML list of SQL strings or ``Rule`` field mappings."""
        if not isinstance(entries, list):
            raise ValueError(f"rules must be given as a list, not as {entries!r}")
        try:
            return cls(
                Rule(spec) if isinstance(spec, str) else Rule(**spec)
                for spec in entries
            )
        except TypeError as error:
            raise ValueError(f"malformed rule: {error}") from error

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)

    def __add__(self, other: RuleSet) -> RuleSet:
        return RuleSet([*self, *other])

    def __repr__(self) -> str:
        return f"RuleSet({list(self._rules)!r})"

    def numbered(self) -> list[tuple[int, Rule]]:
        """Return ``(number, rule)`` pairs, numbered from 1."""
        return list(enumerate(self._rules, start=1))

    def chunks(self) -> list[RuleSet]:
        """Split the rules, in order, into one or more sets of at most ``RULES_PER_SCAN``."""
        starts = range(0, max(len(self), 1), RULES_PER_SCAN)
        return [
            RuleSet(self._rules[start : start + RULES_PER_SCAN]) for start in starts
        ]

    def with_messages(self, messages: Sequence[str]) -> RuleSet:
        """Return a copy with the error messages replaced, matched by position."""
        if len(messages) != len(self):
            raise ValueError(f"got {len(messages)} messages for {len(self)} rules")
        return RuleSet(
            replace(rule, message=message) for rule, message in zip(self, messages)
        )

    def as_of(
        self, day: date, string_columns: Iterable[str] = (), strict_dates: bool = False
    ) -> RuleSet:
        """Return a copy with the conditions rewritten to evaluate as of ``day``.

        See ``rewrite_date_condition`` for how dates in ``string_columns`` are parsed. Rule names
        and messages are unchanged.
        """
        columns = list(string_columns)
        return RuleSet(
            replace(
                rule,
                condition=rewrite_date_condition(
                    rule.condition, day, columns, strict_dates
                ),
            )
            for rule in self
        )

    def for_table(
        self, rows: DataFrame, day: date | None = None, strict_dates: bool = False
    ) -> RuleSet:
        """Apply ``as_of`` with all string columns of ``rows``.

        ``day`` defaults to the session's current date. It is resolved once, so a job that runs
        past midnight still validates all rows against the same date.
        """
        string_columns = [
            name for name, data_type in rows.dtypes if data_type == "string"
        ]
        as_of_date = day or rows.sparkSession.sql("SELECT current_date()").first()[0]
        return self.as_of(as_of_date, string_columns, strict_dates)

    def strict(self) -> RuleSet:
        """Return a copy whose rules evaluate to false instead of null."""
        return RuleSet(
            replace(rule, condition=f"{rule.sql()} IS TRUE") for rule in self
        )

    def outcome_names(self) -> list[str]:
        """Return the name of each rule's outcome column."""
        return [f"_rule_{rule_no}" for rule_no, _ in self.numbered()]

    def record(self, rows: DataFrame) -> DataFrame:
        """Add one outcome column per rule, named by ``outcome_names``."""
        exprs = [
            f"{rule.sql()} AS {name}" for rule, name in zip(self, self.outcome_names())
        ]
        return rows.selectExpr("*", *exprs)

    def recorded(self) -> RuleSet:
        """Return a copy whose rules read the precomputed outcome columns added by ``record``."""
        return RuleSet(
            replace(rule, condition=name)
            for rule, name in zip(self, self.outcome_names())
        )

    def sql(self) -> str:
        """Return one SQL expression that combines all rules with ``AND``."""
        return f"({' AND '.join(['true', *map(Rule.sql, self)])})"

    def all_true(self) -> Column:
        """Return a column that is true for valid rows, false for invalid and null for unknown."""
        return F.expr(self.sql())

    def any_false(self) -> Column:
        """Return a filter predicate that matches exactly the invalid rows."""
        return F.expr(f"NOT {self.sql()}")

    def not_valid(self) -> Column:
        """Return a non-nullable predicate that is true for invalid and unknown rows."""
        return F.expr(f"{self.sql()} IS NOT TRUE")

    def status(self) -> Column:
        """Return the row status: ``valid``, ``invalid`` or ``unknown``."""
        # An array lookup evaluates the rules once, whereas CASE would evaluate them twice.
        status_expr = f"get(array('{INVALID}', '{VALID}'), int({self.sql()}))"
        return F.expr(f"coalesce({status_expr}, '{UNKNOWN}')")

    def errors(self) -> Column:
        """Return the messages of the failed rules as an array."""
        return F.expr(_compact_array_sql(self._messages_if_false()))

    def error_text(self) -> Column:
        """Return the comma-separated messages of the failed rules, or an empty string."""
        return _join_non_null(self._messages_if_false())

    def error_count(self) -> Column:
        """Return the number of failed rules."""
        return F.size(self.errors())

    def failed_numbers(self) -> Column:
        """Return the numbers of the failed rules, e.g. ``1,4``, or an empty string."""
        return _join_non_null(
            [
                f"if(NOT {rule.sql()}, '{rule_no}', NULL)"
                for rule_no, rule in self.numbered()
            ]
        )

    def unknown_numbers(self) -> Column:
        """Return the numbers of rules that evaluate to null, e.g. ``2,4``, or an empty string."""
        return _join_non_null(
            [
                f"if({rule.sql()} IS NULL, '{rule_no}', NULL)"
                for rule_no, rule in self.numbered()
            ]
        )

    def _messages_if_false(self) -> list[str]:
        return [
            f"if(NOT {rule.sql()}, {sql_string_literal(rule.message)}, NULL)"
            for rule in self
        ]


def _compact_array_sql(exprs: Sequence[str]) -> str:
    return f"array_compact(CAST(array({', '.join(exprs)}) AS array<string>))"


def _join_non_null(exprs: Sequence[str]) -> Column:
    if 0 < len(exprs) <= _MAX_FUSED_RULES:
        return F.expr(f"concat_ws(',', {', '.join(exprs)})")
    return F.expr(f"array_join({_compact_array_sql(exprs)}, ',')")
