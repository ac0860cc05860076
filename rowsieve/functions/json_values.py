"""Strict JSON parsing with type validation.

``from_json`` cannot report which value had the wrong type or distinguish a null from a missing
field, and it accepts trailing content after the object. These expressions instead parse each line
once into a ``VARIANT`` and validate it against a Spark schema. Field names are case-sensitive.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from rowsieve.functions.columns import typed_literal, let, quoted

# JSON value kinds, keyed by the first four letters of the type from ``schema_of_variant``.
_KINDS = {
    "VOID": "null",
    "BOOL": "boolean",
    "BIGI": "integer",
    "DECI": "fraction",
    "DOUB": "fraction",
    "STRI": "string",
    "OBJE": "object",
    "ARRA": "array",
}

# JSON kinds accepted for each expected SQL type.
_ACCEPTED_KINDS = {
    "boolean": ["boolean"],
    "bigint": ["integer"],
    "double": ["integer", "fraction"],
    "string": ["string"],
}

_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = f'"{_PLAIN_TEXT}(?:{_ESCAPE}{_PLAIN_TEXT})*+"'

_NAME = rf"{_STRING}\s*+:"
_TOKEN = rf'(?:{_NAME}|{_STRING}|[\[\]{{}},]|[^\s"\[\]{{}},]++)\s*+'

_Predicate = Callable[[Column], Column]


def parse_with_sentinel(text: Column) -> Column:
    """Parse JSON as the variant array ``[text, sentinel]``, returning null if it is malformed.

    The parser stops after the first value and ignores the rest. Finding the sentinel, a hash of
    the input, as the second element confirms that the value had no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )


def unwrap_parsed_value(parsed: Column, text: Column, target_type: str) -> Column:
    """Extract the ``parse_with_sentinel`` value; null unless ``text`` is one ``target_type`` value."""
    sentinel_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(sentinel_matches, F.try_variant_get(parsed, "$[0]", target_type))


def get_json_kind(value: Column) -> Column:
    """Return a variant's kind: null, boolean, integer (64-bit), fraction, string, object or array."""
    return typed_literal(_KINDS, "map<string,string>")[_type_tag(value)]


def has_unexpected_field(parsed: Column, schema: StructType) -> Column:
    """Return whether any object that maps to a struct has a field not defined in the schema."""
    checks = [
        predicate(F.try_variant_get(parsed, "$[0]", sql_type))
        for sql_type, predicate in _field_name_checks(schema)
    ]
    return reduce(operator.or_, checks).eqNullSafe(True)


def mask_scalars(text: Column) -> Column:
    """Replace every string value and every run of significant digits in JSON text with 1.

    Field names, nesting, value kinds and well-formedness are preserved. Lines that differ only in
    their values produce the same masked text, so they can be grouped before parsing.
    """
    prefix_pattern = rf'[^"1-9]*+(?:{_STRING}\s*+:[^"1-9]*+)*+'
    # The second group captures a quote only if the value is a string.
    value_pattern = rf'(?=(")){_STRING}|[1-9][0-9]*+'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})(?:{value_pattern})", r"$1$2\1$2"
    )


def tag_scalars(text: Column) -> Column:
    """Encode numbers in well-formed JSON as ``<literal>|`` strings, and strings as ``|<text>``.

    This preserves the original formatting of numeric literals through parsing.
    """
    prefix_pattern = rf'[^"0-9-]*+(?:{_NAME}[^"0-9-]*+)*+'
    value_pattern = rf'"({_STRING[1:-1]})"|([-+.0-9eE]++)'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})(?:{value_pattern})", '$1"$3|$2"'
    )


def locate_values(text: Column) -> Column:
    """Tokenize well-formed JSON into a struct of ``tokens`` and an ``outline`` of token spans.

    The outline is the document with each value replaced by ``[start index, value, end index]``,
    where both token indexes are inclusive.
    """

    def to_outline_fragment(token: Column, index: Column) -> Column:
        first_char = F.left(token, F.lit(1))
        position = index.cast("string")
        return (
            F.when(
                first_char.isin("{", "["),
                F.concat(F.lit("["), position, F.lit(","), token),
            )
            .when(
                first_char.isin("}", "]"),
                F.concat(token, F.lit(","), position, F.lit("]")),
            )
            .when(_rtrim_whitespace(token).endswith(":") | (first_char == ","), token)
            .otherwise(
                F.concat(F.lit("["), position, F.lit(",0,"), position, F.lit("]"))
            )
        )

    def with_outline(tokens: Column) -> Column:
        outline = F.try_parse_json(
            F.array_join(F.transform(tokens, to_outline_fragment), "")
        )
        return F.struct(tokens.alias("tokens"), outline.alias("outline"))

    return let(F.regexp_extract_all(text, F.lit(_TOKEN), 0), with_outline)


def to_variant_schema(data_type: DataType) -> str:
    """Return the type's DDL with leaf types replaced by variant, preserving structs and arrays."""
    if isinstance(data_type, StructType):
        fields = [
            f"{quoted(field.name)}:{to_variant_schema(field.dataType)}"
            for field in data_type
        ]
        return f"struct<{','.join(fields)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{to_variant_schema(data_type.elementType)}>"
    if data_type.simpleString() not in _ACCEPTED_KINDS:
        raise ValueError(f"JSON has no values of type {data_type.simpleString()}")
    return "variant"


@dataclass(frozen=True)
class JsonNode:
    """A node in a JSON document, paired with its expected type.

    Attributes:
        data_type: The expected type.
        content: The node's value, read with the ``to_variant_schema`` of that type.
        located: The document's ``locate_values`` result, if ``needs_locating`` is true.
        sealed: The document's ``parse_with_sentinel`` result.
        steps: The JSON path segments from the document root to this node.
    """

    data_type: DataType
    content: Column
    located: Column
    sealed: Column
    steps: tuple[Column, ...] = ()

    @property
    def is_struct(self) -> bool:
        """Whether an object is expected."""
        return isinstance(self.data_type, StructType)

    @property
    def is_array(self) -> bool:
        """Whether an array is expected."""
        return isinstance(self.data_type, ArrayType)

    def fields(self) -> dict[str, JsonNode]:
        """Return the child nodes of the expected struct, keyed by field name."""

        def build_field_node(field: StructField) -> JsonNode:
            segment = f'["{field.name}"]' if "'" in field.name else f"['{field.name}']"
            return self._inner(field.dataType, self.content[field.name], F.lit(segment))

        return {field.name: build_field_node(field) for field in self.data_type}

    def map_elements(self, func: Callable[[JsonNode], Column]) -> Column:
        """Apply a function to each element's node, returning null if the value is not an array."""

        def build_element_node(content: Column, index: Column) -> JsonNode:
            return self._inner(
                self.data_type.elementType, content, F.format_string("[%d]", index)
            )

        return F.transform(
            self.content, lambda item, index: func(build_element_node(item, index))
        )

    def is_json_null(self) -> Column:
        """Return true for a JSON null, false for any other value, and null for a missing value."""
        variant = (
            self._lookup("variant") if self.is_struct or self.is_array else self.content
        )
        return F.when(variant.isNotNull(), F.is_variant_null(variant))

    def is_typed(self) -> Column:
        """Return whether the value has the expected type. Struct fields are not checked."""
        if self.is_struct:
            return self.content.isNotNull()
        if self.is_array:
            return self.content.isNotNull() & ~self._any_element(JsonNode.is_mistyped)
        return _is_of_kind(self.content, _ACCEPTED_KINDS[self.data_type.simpleString()])

    def is_mistyped(self) -> Column:
        """Return whether the value is present, non-null and not of the expected type."""
        return ~self.is_typed() & self.is_json_null().eqNullSafe(False)

    def holds_mistyped(self) -> Column:
        """Return whether this node or any descendant in the schema has a type mismatch."""
        if self.is_array:
            child_mismatches = [self._any_element(JsonNode.holds_mistyped)]
        elif self.is_struct:
            child_mismatches = [
                node.holds_mistyped() for node in self.fields().values()
            ]
        else:
            child_mismatches = []
        return reduce(operator.or_, child_mismatches, self.is_mistyped())

    def needs_locating(self) -> Column:
        """Return whether ``read`` needs the raw JSON text for this node or any descendant.

        Parsing does not preserve field order, whitespace, decimal formatting or the sign of
        zero.
        """
        if self.is_array:
            return self._any_element(JsonNode.needs_locating)
        if self.is_struct:
            return reduce(
                operator.or_, [node.needs_locating() for node in self.fields().values()]
            )
        if not isinstance(self.data_type, StringType):
            return F.lit(False)
        is_lossless = _is_of_kind(self.content, ["integer"]) & (
            self.content.cast("string") != "0"
        )
        return (
            _is_of_kind(self.content, ["integer", "fraction", "object", "array"])
            & ~is_lossless
        )

    def read(self) -> Column:
        """Return the typed value. A type mismatch yields null, or raw JSON if a string is expected."""
        if self.is_struct:
            value = F.struct(
                *[node.read().alias(name) for name, node in self.fields().items()]
            )
        elif self.is_array:
            value = self.map_elements(JsonNode.read)
        else:
            value = self.content.cast(self.data_type.simpleString())
        if not isinstance(self.data_type, StringType):
            return F.when(self.is_typed(), value)
        use_raw_text = self.located.isNotNull() & self.needs_locating()
        return F.when(use_raw_text, self._as_written()).otherwise(value)

    def _as_written(self) -> Column:
        path = F.concat_ws("[1]", F.lit("$"), *self.steps)
        start, end = (
            F.try_variant_get(
                self.located["outline"], F.concat(path, F.lit(suffix)), "int"
            )
            for suffix in ("[0]", "[2]")
        )
        tokens = F.slice(self.located["tokens"], start + 1, end - start + 1)
        return _rtrim_whitespace(F.array_join(tokens, ""))

    def _inner(self, data_type: DataType, content: Column, segment: Column) -> JsonNode:
        return JsonNode(
            data_type, content, self.located, self.sealed, (*self.steps, segment)
        )

    def _lookup(self, target_type: str) -> Column:
        return F.try_variant_get(
            self.sealed, F.concat(F.lit("$[0]"), *self.steps), target_type
        )

    def _any_element(self, predicate: Callable[[JsonNode], Column]) -> Column:
        return F.array_contains(self.map_elements(predicate), True).eqNullSafe(True)


def _rtrim_whitespace(text: Column) -> Column:
    return F.rtrim(text, F.lit(" \t\r\n"))


def _type_tag(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 4)


def _is_of_kind(value: Column, kinds: list[str]) -> Column:
    tags = [tag for tag, kind in _KINDS.items() if kind in kinds]
    return _type_tag(value).isin(tags).eqNullSafe(True)


def _field_name_checks(data_type: DataType) -> Iterator[tuple[str, _Predicate]]:
    """For each struct, yield a SQL type that reads only its keys and a predicate for extra keys."""

    def apply_to_elements(predicate: _Predicate) -> _Predicate:
        return lambda elements: F.exists(elements, predicate)

    def apply_to_field(name: str, predicate: _Predicate) -> _Predicate:
        return lambda struct: predicate(struct[name])

    def has_unexpected_keys(field_map: Column) -> Column:
        expected = typed_literal(data_type.names, "array<string>")
        return F.array_size(F.array_except(F.map_keys(field_map), expected)) > 0

    if isinstance(data_type, ArrayType):
        for sql_type, predicate in _field_name_checks(data_type.elementType):
            yield f"array<{sql_type}>", apply_to_elements(predicate)
    elif isinstance(data_type, StructType):
        # The empty struct is the cheapest type to read the values as.
        yield "map<string,struct<>>", has_unexpected_keys
        for field in data_type:
            for sql_type, predicate in _field_name_checks(field.dataType):
                yield f"struct<{quoted(field.name)}:{sql_type}>", apply_to_field(
                    field.name, predicate
                )
