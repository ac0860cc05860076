"""Parse the raw lines of JSON Lines files against an expected schema.

A line that is exactly one JSON object is a *record*. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.functions.columns import compute_once, typed_literal
from rowsieve.functions.json_values import (
    JsonNode,
    has_unexpected_field,
    locate_values,
    parse_with_sentinel,
    unwrap_parsed_value,
    to_variant_schema,
)
from rowsieve.functions.text import is_blank
from rowsieve.operators.schemas import flatten_schema

LOADED = "loaded"
MISTYPED = "mistyped"
UNPARSABLE = "unparsable"

# The possible states of an expected field in a JSON object.
FIELD_STATES = ("absent", "null", "mistyped", "typed")


def parse_lines(
    lines_df: DataFrame, schema: StructType, *output_cols: str
) -> DataFrame:
    """Parse ``line_text`` once and add the requested columns. Supports streaming DataFrames.

    * ``record``: the line as a struct matching the schema; null if the line is not a record.
    * ``outcome``: ``unparsable``, ``mistyped`` if any expected field has the wrong type, or
      ``loaded``.
    * ``conforms``: whether the line is a record with no mistyped values or unexpected fields.
    """
    parsed_df, root_node = _with_document(lines_df, schema)
    if "record" in output_cols:
        located_values = F.when(
            root_node.needs_locating(), locate_values(F.col("line_text"))
        )
        parsed_df = parsed_df.withColumn("_located", compute_once(located_values))
    column_builders = {
        "record": root_node.read,
        "outcome": lambda: (
            F.when(~root_node.is_typed(), UNPARSABLE)
            .when(root_node.holds_mistyped(), MISTYPED)
            .otherwise(LOADED)
        ),
        "conforms": lambda: (
            root_node.is_typed()
            & ~root_node.holds_mistyped()
            & ~has_unexpected_field(root_node.sealed, schema)
        ),
    }
    output_exprs = [
        compute_once(column_builders[name]()).alias(name) for name in output_cols
    ]
    return parsed_df.select(*lines_df.columns, *output_exprs)


def read_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the lines into a DataFrame with the given schema, dropping non-record lines."""
    parsed_df = parse_lines(lines_df.select("line_text"), schema, "record")
    return parsed_df.filter(F.col("record").isNotNull()).select("record.*")


def count_field_states(
    lines_df: DataFrame, schema: StructType, group_cols: Sequence[str]
) -> DataFrame:
    """Count how often each expected field is absent, null, mistyped or typed, as ``n_<state>``.

    Returns one row per ``field_path`` for each group that has a record. A nested field is counted
    over the objects found at its parent's path; any other values at that path are ignored.
    """
    parsed_df, root_node = _with_document(lines_df, schema)
    paths = [field.path for field in flatten_schema(schema)]
    # Most records in a group share the same field states, so aggregate before exploding.
    pattern_counts_df = (
        parsed_df.filter(root_node.is_typed())
        .groupBy(*group_cols, _state_codes(root_node, paths, "").alias("codes"))
        .count()
    )

    def count_state(state_index: int) -> Column:
        other_codes = F.array_remove(
            "codes", F.col("path_no") * len(FIELD_STATES) + state_index
        )
        return F.sum((F.size("codes") - F.size(other_codes)) * F.col("count"))

    exploded_paths = F.posexplode(typed_literal(paths, "array<string>")).alias(
        "path_no", "field_path"
    )
    return (
        pattern_counts_df.select("*", exploded_paths)
        .groupBy(*group_cols, "field_path")
        .agg(
            *[
                count_state(state_index).alias(f"n_{name}")
                for state_index, name in enumerate(FIELD_STATES)
            ]
        )
    )


def _with_document(
    lines_df: DataFrame, schema: StructType
) -> tuple[DataFrame, JsonNode]:
    """Return the non-blank lines with their parsed JSON, and the document's root ``JsonNode``."""
    text = F.col("line_text")
    sentinel_json = F.col("_sealed")
    parsed_df = (
        lines_df.filter(~is_blank(text))
        .withColumn("_sealed", compute_once(parse_with_sentinel(text)))
        .withColumn(
            "_content",
            compute_once(
                unwrap_parsed_value(sentinel_json, text, to_variant_schema(schema))
            ),
        )
    )
    return parsed_df, JsonNode(
        schema, F.col("_content"), F.col("_located"), sentinel_json
    )


def _state_codes(node: JsonNode, paths: list[str], prefix: str) -> Column:
    """Encode the path and state of each expected field as an integer, for all objects in a node."""
    if node.is_array:
        codes = F.flatten(
            node.map_elements(lambda element: _state_codes(element, paths, prefix))
        )
        return F.coalesce(codes, F.array())
    if not node.is_struct:
        return F.array()

    field_codes, nested_codes = [], []
    for name, field in node.fields().items():
        base_code = paths.index(prefix + name) * len(FIELD_STATES)
        code_by_state = {
            state: base_code + offset for offset, state in enumerate(FIELD_STATES)
        }
        is_null = field.is_json_null()
        field_codes.append(
            F.when(field.is_typed(), code_by_state["typed"])
            .when(is_null, code_by_state["null"])
            .when(~is_null, code_by_state["mistyped"])
            .otherwise(code_by_state["absent"])
        )
        if any(path.startswith(f"{prefix}{name}.") for path in paths):
            nested_codes.append(_state_codes(field, paths, f"{prefix}{name}."))
    return F.when(
        node.is_typed(), F.concat(F.array(*field_codes), *nested_codes)
    ).otherwise(F.array())
