"""Templates for common validation rules that apply to any column.

Each rule records its column for violation logs, has a readable message, and evaluates to unknown
on unparsable values instead of failing the job. Use ``dataclasses.replace`` to override the message
or level.
"""

from __future__ import annotations

from collections.abc import Iterable

from rowsieve.functions.columns import quoted, sql_string_literal
from rowsieve.functions.dates import real_date_sql
from rowsieve.rules import Rule


def not_null(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(f"{quoted(column)} IS NOT NULL", f"{column} is missing", column=column)


def not_past(column: str) -> Rule:
    """Require a date or ``yyyy-MM-dd`` string to be today or later. See ``RuleSet.as_of``."""
    condition = f"{real_date_sql(_cast_to_string(column))} >= current_date"
    return Rule(
        condition, f"{column} is in the past", f"{column} is not past", column=column
    )


def length_between(column: str, min_length: int, max_length: int) -> Rule:
    """Require a length in the inclusive range. Numbers count as strings, with any minus sign."""
    return Rule(
        f"length({_cast_to_string(column)}) BETWEEN {min_length} AND {max_length}",
        f"{column} does not have {min_length} to {max_length} characters",
        column=column,
    )


def equal_columns(
    column: str, other: str, exceptions: Iterable[tuple[str, str]] = ()
) -> Rule:
    """Require two columns to be equal as strings, or to match a pair in ``exceptions``."""
    left = _cast_to_string(column)
    right = _cast_to_string(other)
    allowed = [
        f"({left} = {sql_string_literal(a)} AND {right} = {sql_string_literal(b)})"
        for a, b in exceptions
    ]
    return Rule(
        " OR ".join([f"{left} = {right}", *allowed]),
        f"{column} differs from {other}",
        column=column,
        compared_with=other,
    )


def _cast_to_string(column: str) -> str:
    return f"string({quoted(column)})"
