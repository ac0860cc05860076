"""Infer the narrowest data type that fits every value in a string column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsieve.functions.dates import parse_strict_date
from rowsieve.functions.text import parse_integer

# Candidate types for inference, narrowest first. Each type maps to one bit in a bitmask.
_TYPES = ("int", "bigint", "double", "date", "timestamp_ntz", "timestamp", "boolean")

_DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_TIME_OF_DAY = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?"
)
_TIME_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})"


def compatible_types_mask(text: Column, basic: bool = False) -> Column:
    """Return a bitmask of types compatible with a non-null string; intersect masks with ``bit_and``.

    ``basic`` skips detection of timestamps and non-finite doubles.
    """
    int_value = parse_integer(text)
    int_mask = F.shiftright(int_value, 31).isin(0, -1).cast("int") * _types_to_mask(
        "int"
    )
    non_int_mask = (
        F.when(text.rlike(_DECIMAL_NUMBER), _types_to_mask("double"))
        .when(
            parse_strict_date(text).isNotNull(), _types_to_mask("date", "timestamp_ntz")
        )
        .when(text.rlike(r"(?i)^(true|false)\z"), _types_to_mask("boolean"))
    )
    if not basic:
        non_int_mask = non_int_mask.when(
            text.isin("NaN", "Infinity", "-Infinity"), _types_to_mask("double")
        )
        for type_name, tz_pattern in (("timestamp_ntz", ""), ("timestamp", _TIME_ZONE)):
            is_timestamp = (
                text.rlike(rf"{_TIME_OF_DAY}{tz_pattern}\z")
                & text.try_cast(type_name).isNotNull()
            )
            non_int_mask = non_int_mask.when(is_timestamp, _types_to_mask(type_name))
    return F.coalesce(
        int_mask + _types_to_mask("bigint", "double"), non_int_mask, F.lit(0)
    )


def narrowest_type(types: Column) -> Column:
    """Return the name of the narrowest type in a bitmask, or ``string`` if the mask is 0 or null."""
    candidates = [
        F.when(types.bitwiseAND(_types_to_mask(name)) != 0, name) for name in _TYPES
    ]
    return F.coalesce(*candidates, F.lit("string"))


def _types_to_mask(*type_names: str) -> int:
    return sum(1 << _TYPES.index(name) for name in type_names)
