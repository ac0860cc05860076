"""Expressions that parse raw CSV lines for field count checks.

Fields are comma-delimited and may be double-quoted. Within quotes, commas are literal and a
backslash escapes a quote. An unterminated quoted field extends to the end of the line. Whitespace
is preserved, and empty fields become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:\\"|[^"])*+'
_FIELD = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"))
    fields = F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def has_open_quote(line: Column) -> Column:
    """Return whether the line has an unterminated quoted field."""
    return line.contains('"') & line.rlike(rf'^(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark (BOM) from the line."""
    return F.regexp_replace(line, r"^\x{FEFF}", "")


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_TEXT})"?', "$1")
    unescaped = F.replace(unquoted, F.lit('\\"'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
