"""Repair schema drift in JSON records where the fix is unambiguous.

* ``name``: a missing field matches exactly one other key, case-insensitively or by alias.
* ``number``: an integer field holds an integer string in canonical form.
* ``text``: a string field holds an integer, whose literal text is preserved.
* ``wrap``: an array-of-objects field holds a single object.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rowsieve.functions.columns import quoted_column_names, compute_once, let
from rowsieve.functions.json_values import (
    parse_with_sentinel,
    tag_scalars,
    unwrap_parsed_value,
    to_variant_schema,
)
from rowsieve.functions.text import ascii_lower, is_blank
from rowsieve.operators.json_lines import UNPARSABLE

CONFORMING = "fit"
REPAIRED = "repaired"
NONCONFORMING = "unfit"

# Bit flags for a value and its descendants: one per repair type, and one for an unrepaired mismatch.
_REPAIR_FLAGS = {"name": 1, "number": 2, "text": 4, "wrap": 8}
_MISTYPED_FLAG = 16

_OBJECT_TYPE = "map<string,variant>"


def repair_lines(
    lines_df: DataFrame, schema: StructType, aliases: Mapping[str, str]
) -> DataFrame:
    """Add ``outcome``, ``repairs`` and the repaired ``record`` to each non-blank ``line_text``.

    The outcome is ``unparsable`` if the line is not a JSON object, ``unfit`` if a mistyped value
    remains, and otherwise ``repaired`` or ``fit``. Only the last two have a record and a
    comma-separated list of repair types. ``aliases`` maps alternative field names to schema field
    names, at any depth.
    """
    to_variant_schema(schema)  # Rejects types that JSON cannot represent.
    text = F.col("line_text")
    findings = F.col("_repaired.findings")
    is_object = unwrap_parsed_value(
        parse_with_sentinel(text), text, "struct<>"
    ).isNotNull()
    repaired = F.when(
        is_object, _repair_value(F.try_parse_json(tag_scalars(text)), schema, aliases)
    )

    is_valid = findings < _MISTYPED_FLAG
    outcome = (
        F.when(findings == 0, CONFORMING)
        .when(is_valid, REPAIRED)
        .when(~is_valid, NONCONFORMING)
    )
    applied_repairs = [
        F.when(findings.bitwiseAND(flag) != 0, repair)
        for repair, flag in _REPAIR_FLAGS.items()
    ]
    return (
        lines_df.filter(~is_blank(text))
        .withColumn("_repaired", compute_once(repaired))
        .select(
            *quoted_column_names(lines_df),
            outcome.otherwise(UNPARSABLE).alias("outcome"),
            F.when(is_valid, F.concat_ws(",", *applied_repairs)).alias("repairs"),
            F.when(is_valid, F.col("_repaired.value")).alias("record"),
        )
    )


def _repair_value(
    variant: Column, data_type: DataType, aliases: Mapping[str, str]
) -> Column:
    """Convert a variant with tagged scalars to a struct of typed ``value`` and ``findings`` flags."""
    if isinstance(data_type, StructType):
        result = let(
            _try_cast_variant(variant, _OBJECT_TYPE),
            lambda members: _repair_object(members, data_type, aliases),
        )
    elif isinstance(data_type, ArrayType):
        result = _repair_array(variant, data_type.elementType, aliases)
    else:
        result = let(
            _try_cast_variant(variant, "string"),
            lambda tagged: _repair_scalar(tagged, data_type),
        )
    fallback_flags = F.when(variant.isNull() | F.is_variant_null(variant), 0).otherwise(
        _MISTYPED_FLAG
    )
    return F.coalesce(result, _repair_result(F.lit(None), fallback_flags))


def _repair_scalar(tagged: Column, data_type: DataType) -> Column:
    is_string = tagged.startswith("|")
    string_value = F.substr(tagged, F.lit(2))
    number_literal = F.regexp_extract(tagged, r"^([-+.0-9eE]+)\|", 1)
    if isinstance(data_type, StringType):
        coerced_result = _repair_result(number_literal, _REPAIR_FLAGS["text"])
        return F.when(is_string, _repair_result(string_value)).when(
            number_literal.rlike(r"^-?\d+$"), coerced_result
        )
    if isinstance(data_type, BooleanType):
        return F.when(tagged.isin("true", "false"), _repair_result(tagged == "true"))

    number = number_literal.try_cast(data_type)
    parsed_integer = string_value.try_cast("bigint")
    number_result = F.when(number.isNotNull(), _repair_result(number))
    if not isinstance(data_type, LongType):
        return number_result
    is_canonical = is_string & (parsed_integer.cast("string") == string_value)
    return number_result.when(
        is_canonical, _repair_result(parsed_integer, _REPAIR_FLAGS["number"])
    )


def _repair_object(
    members: Column, schema: StructType, aliases: Mapping[str, str]
) -> Column:
    def repair_field(field: StructField) -> Column:
        field_aliases = [alias for alias, name in aliases.items() if name == field.name]

        def is_candidate_key(key: Column) -> Column:
            matches_ignoring_case = ascii_lower(key) == ascii_lower(F.lit(field.name))
            return ~key.isin(schema.names) & (
                matches_ignoring_case | key.isin(field_aliases)
            )

        def repair_from_key(key: Column) -> Column:
            value_result = _repair_value(members[key], field.dataType, aliases)
            rename_flag = F.when(key != field.name, _REPAIR_FLAGS["name"]).otherwise(0)
            return let(
                value_result,
                lambda result: _repair_result(
                    result["value"], result["findings"].bitwiseOR(rename_flag)
                ),
            )

        candidate_keys = F.filter(F.map_keys(members), is_candidate_key)
        unique_candidate = let(
            candidate_keys, lambda keys: F.when(F.size(keys) == 1, keys[0])
        )
        exact_match = F.when(F.map_contains_key(members, field.name), field.name)
        return let(F.coalesce(exact_match, unique_candidate), repair_from_key)

    def combine_results(field_results: Column) -> Column:
        values = [field_results[name]["value"].alias(name) for name in schema.names]
        findings = reduce(
            _merge_flags, [field_results[name]["findings"] for name in schema.names]
        )
        return _repair_result(F.struct(*values), findings)

    field_results = F.struct(
        *[repair_field(field).alias(field.name) for field in schema]
    )
    return F.when(members.isNotNull(), let(field_results, combine_results))


def _repair_array(
    variant: Column, element_type: DataType, aliases: Mapping[str, str]
) -> Column:
    is_single_object = _try_cast_variant(variant, "struct<>").isNotNull()
    elements = F.when(is_single_object, F.array(variant)).otherwise(
        _try_cast_variant(variant, "array<variant>")
    )

    def combine_results(results: Column) -> Column:
        wrap_flag = F.when(is_single_object, _REPAIR_FLAGS["wrap"]).otherwise(0)
        findings = F.aggregate(results["findings"], wrap_flag, _merge_flags)
        return F.when(results.isNotNull(), _repair_result(results["value"], findings))

    return let(
        F.transform(
            elements, lambda element: _repair_value(element, element_type, aliases)
        ),
        combine_results,
    )


def _merge_flags(findings: Column, more: Column) -> Column:
    return findings.bitwiseOR(more)


def _try_cast_variant(variant: Column, data_type: str) -> Column:
    return F.try_variant_get(variant, "$", data_type)


def _repair_result(value: Column, findings: Column | int = 0) -> Column:
    return F.struct(value.alias("value"), F.lit(findings).alias("findings"))
