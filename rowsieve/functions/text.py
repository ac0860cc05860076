"""ASCII-only string expressions, so results do not depend on locale or Unicode version."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only spaces."""
    return F.trim(text) == ""


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.when(~is_blank(text), F.trim(text))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def to_format_pattern(text: Column) -> Column:
    """Return a value's format pattern: digits map to ``9``, uppercase to ``A``, lowercase to ``a``."""
    char_classes = {"9": digits, "A": ascii_uppercase, "a": ascii_lowercase}
    symbols = "".join(symbol * len(chars) for symbol, chars in char_classes.items())
    return F.translate(text, "".join(char_classes.values()), symbols)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null for other input."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
