"""Strict and lenient parsing of date strings.

*Strict* parsing accepts valid Gregorian dates formatted as ``yyyy-MM-dd`` in ASCII digits, for
years 0001 to 9999. *Lenient* parsing accepts anything Spark's ``to_date`` parses to a date in that
range, such as ``2030-1`` or ``2030-01-01 10:00:00``. Other strings parse to null, so an invalid
date makes a rule evaluate to unknown instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Alternate formats treated as unambiguous (dd/MM/yyyy, dd.MM.yyyy, yyyyMMdd), each paired with
# the regex replacement that converts it to ISO format.
_ALTERNATE_DATE_FORMATS = (
    (r"^([0-9]{2})([/.])([0-9]{2})\2([0-9]{4})\z", "$4-$3-$1"),
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
)

_IDENTIFIER = r"(?:\w+|`[^`]+`)"
_CURRENT_DATE = r"(?<![\w.])current_date\b(?:\s*\(\s*\))?"
_COMPARISON = r"\s*(?:[<>=!]+|\b(?:not\s+)?between\b)\s*"
_DATE_EXPR_PATTERN = re.compile(
    rf"""
      \bto_date\s*\(\s*(?P<parsed>{_IDENTIFIER})\s*\)
    | {_CURRENT_DATE}(?P<operator>{_COMPARISON})(?P<right>{_IDENTIFIER})(?!\w|\s*[.(])
    | (?P<today>{_CURRENT_DATE})
    | (?<![\w.])(?P<left>{_IDENTIFIER})(?={_COMPARISON}{_CURRENT_DATE})
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
    """,
    re.IGNORECASE | re.VERBOSE,
)


def parse_strict_date(text: Column) -> Column:
    """Parse ``text`` as a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text))


def real_date_sql(text: str) -> str:
    """Return the SQL equivalent of ``parse_strict_date`` for a SQL expression."""
    return f"(CASE WHEN {text} RLIKE r'{ISO_DATE}' THEN try_to_date({text}) END)"


def loose_date_sql(text: str) -> str:
    """Return SQL that leniently parses an expression as a date, yielding null if it is invalid."""
    date_expr = f"try_to_date({text})"
    return f"(CASE WHEN year({date_expr}) BETWEEN 1 AND 9999 THEN {date_expr} END)"


def normalize_date_format(text: Column) -> Column:
    """Convert valid day-first or undelimited dates to ``yyyy-MM-dd``; leave other strings as is."""
    normalized = text
    for pattern, replacement in _ALTERNATE_DATE_FORMATS:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    needs_rewrite = ~text.contains("-") & parse_strict_date(normalized).isNotNull()
    return F.when(needs_rewrite, normalized).otherwise(text)


def rewrite_date_condition(
    condition: str, as_of: date, string_columns: Iterable[str], strict: bool = False
) -> str:
    """Rewrite a SQL condition to be reproducible and to tolerate malformed date strings.

    ``current_date`` is replaced with ``as_of``. A string column is parsed as a date wherever it is
    passed to ``to_date`` without a format or appears on either side of a comparison with
    ``current_date``. Parsing is lenient unless ``strict`` is set. String literals are unchanged.
    """
    string_column_names = {name.lower() for name in string_columns}
    date_literal = f"DATE '{as_of.isoformat()}'"
    to_date_sql = real_date_sql if strict else loose_date_sql

    def is_string_column(name: str | None) -> bool:
        return bool(name) and name.strip("`").lower() in string_column_names

    def rewrite(match: re.Match[str]) -> str:
        if right := match["right"]:
            right_sql = (
                to_date_sql(right)
                if is_string_column(right)
                else _DATE_EXPR_PATTERN.sub(rewrite, right)
            )
            return date_literal + match["operator"] + right_sql
        column = match["parsed"] or match["left"]
        if is_string_column(column):
            return to_date_sql(column)
        return date_literal if match["today"] else match[0]

    return _DATE_EXPR_PATTERN.sub(rewrite, condition)
