"""Infer the schemas of many JSON files at once, using every line of each file.

Lines are first deduplicated by shape (the JSON text with its scalars masked), so later stages
scale with the number of distinct shapes rather than the number of lines.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import compute_once, typed_literal
from rowsieve.functions.json_values import (
    get_json_kind,
    parse_with_sentinel,
    mask_scalars,
    unwrap_parsed_value,
)
from rowsieve.functions.text import is_blank
from rowsieve.operators.joins import SizedDataFrame, join_lookup, estimate_total_bytes
from rowsieve.sources.scratch import checkpoint, checkpoint_observed

# A path within a document is an array of steps: ".<name>" selects an object field, and this
# marker selects the elements of an array.
_ELEMENT = "[]"
_LEVELS_PER_PASS = 4

# The kinds that a non-null value can have. Numbers come first, so nothing else ranks between them.
_RANKED_KINDS = ["integer", "fraction", "boolean", "string", "object", "array"]

# The Spark type inferred for each kind of JSON value. Mixed kinds can only be stored as strings.
_TYPE_OF_KIND = {
    "integer": "bigint",
    "fraction": "double",
    "boolean": "boolean",
    "object": "struct",
    "string": "string",
    "mixed": "string",
    "null": "string",
}


def infer_fields(
    lines_df: DataFrame, corrupt_record_col: str | None = None
) -> DataFrame:
    """Infer the field table of JSON Lines files, with sibling fields in code-point order.

    Nulls are ignored. A mix of integers and fractions widens to ``double``. Fields with any other
    mix of kinds, or with no values, fall back to ``string`` and have no nested fields listed. Two
    extra columns flag whether a field ``has_values`` and whether it is ``in_nested_array``, that
    is, inside an array of arrays.

    Lines that are not JSON objects are ignored or, if ``corrupt_record_col`` is given, add a string
    field with that name, as in Spark's own JSON reader.
    """
    text, shape = F.col("line_text"), F.col("shape")
    shape_id = F.unhex(F.md5(shape)).alias("shape_id")
    file_shapes_df = checkpoint(
        lines_df.filter(~is_blank(text))
        .select("file_id", mask_scalars(text).alias("shape"))
        .distinct()
    )
    is_object = unwrap_parsed_value(
        parse_with_sentinel(shape), shape, "struct<>"
    ).isNotNull()
    fallback_json = json.dumps({corrupt_record_col: ""} if corrupt_record_col else {})
    document = F.parse_json(F.when(is_object, shape).otherwise(fallback_json))
    documents_df = (
        file_shapes_df.select(shape)
        .distinct()
        .select(shape_id, document.alias("unopened"))
    )

    values_df = join_lookup(
        file_shapes_df.select("file_id", shape_id),
        _flatten_documents(documents_df),
        ["shape_id"],
    )
    paths_df = _drop_mixed_descendants(_merge_kinds(values_df))

    # An array field is represented by the path of its innermost element.
    steps = F.col("steps")
    field_names = F.transform(
        F.array_remove(steps, _ELEMENT), lambda step: F.substr(step, F.lit(2))
    )
    step_prefixes = F.array_join(
        F.transform(steps, lambda step: F.left(step, F.lit(1))), ""
    )
    array_depth = F.length(F.substring_index(step_prefixes, ".", -1))
    element_type = typed_literal(_TYPE_OF_KIND, "map<string,string>")[F.col("kind")]
    return paths_df.filter((F.col("kind") != "array") & (F.size(steps) > 0)).select(
        "file_id",
        steps.alias("sort_key"),
        F.element_at(field_names, -1).alias("field_name"),
        F.array_join(field_names, ".").alias("field_path"),
        F.concat(
            F.repeat(F.lit("array<"), array_depth),
            element_type,
            F.repeat(F.lit(">"), array_depth),
        ).alias("field_type"),
        F.size(field_names).alias("depth"),
        (F.col("kind") != "null").alias("has_values"),
        step_prefixes.contains("[[.").alias("in_nested_array"),
    )


def count_value_kinds(
    df: DataFrame, json_col: str, by: str, expected: Mapping[str, str]
) -> DataFrame:
    """Count the top-level fields of a JSON string column by ``field_name`` and ``value_kind``.

    ``expected`` maps field names to their expected kinds; a missing expected field counts as
    ``absent``. Text that is not a JSON object counts as ``unparsable``, with a null field name.
    """

    def build_entry(name: Column, kind: Column) -> Column:
        return F.struct(name.alias("field_name"), kind.alias("value_kind"))

    shape, members = F.col("shape"), F.col("members")
    expected_kinds = typed_literal(dict(expected), "map<string,string>")
    present_entries = F.transform(
        F.map_entries(members),
        lambda member: build_entry(member["key"], get_json_kind(member["value"])),
    )
    absent_entries = F.transform(
        F.array_except(F.map_keys(expected_kinds), F.map_keys(members)),
        lambda name: build_entry(name, F.lit("absent")),
    )
    unparsable_entries = F.array(build_entry(F.lit(None), F.lit("unparsable")))
    parsed = unwrap_parsed_value(
        parse_with_sentinel(shape), shape, "map<string,variant>"
    )
    return (
        df.groupBy(by, mask_scalars(F.col(json_col)).alias("shape"))
        .count()
        .withColumn("members", compute_once(parsed))
        .select(
            by,
            "count",
            F.inline(
                F.coalesce(
                    F.concat(present_entries, absent_entries), unparsable_entries
                )
            ),
        )
        .groupBy(by, "field_name", "value_kind")
        .agg(F.sum("count").alias("n_rows"))
        .withColumn(
            "expected",
            expected_kinds[F.col("field_name")].eqNullSafe(F.col("value_kind")),
        )
    )


def _flatten_documents(documents_df: DataFrame) -> SizedDataFrame:
    """Flatten the documents in ``unopened`` to the ``steps`` and ``kind`` of values at any depth."""
    values_df = documents_df.withColumns(
        {"steps": F.array().cast("array<string>"), "kind": F.lit("object")}
    )
    needs_expansion = F.col("unopened").isNotNull()
    next_level = _expand_next_level()
    flattened_dfs, n_rows, n_bytes = [], 0, 0
    while True:
        for _ in range(_LEVELS_PER_PASS):
            values_df = values_df.select("shape_id", next_level)
        values_df, metrics = checkpoint_observed(
            values_df,
            n_unopened=F.count_if(needs_expansion),
            n_rows=F.count("*"),
            n_bytes=estimate_total_bytes(values_df),
        )
        flattened_dfs.append(values_df.drop("unopened"))
        n_rows = n_rows + metrics["n_rows"]
        n_bytes = n_bytes + metrics["n_bytes"]
        if not metrics["n_unopened"]:
            return SizedDataFrame(
                reduce(DataFrame.union, flattened_dfs).distinct(), n_rows, n_bytes
            )
        values_df = values_df.filter(needs_expansion)


def _expand_next_level() -> Column:
    """Return a generator expression that emits a value and, if ``unopened`` is set, its children."""
    steps = F.col("steps")
    unexpanded = F.col("unopened")

    def build_child(step: Column, value: Column) -> Column:
        kind = get_json_kind(value)
        return F.struct(
            F.array_append(steps, step).alias("steps"),
            kind.alias("kind"),
            F.when(kind.isin("object", "array"), value).alias("unopened"),
        )

    members = F.transform(
        F.map_entries(F.try_variant_get(unexpanded, "$", "map<string,variant>")),
        lambda member: build_child(
            F.concat(F.lit("."), member["key"]), member["value"]
        ),
    )
    # Append a null so that even an empty array gets an element, and therefore an element type.
    elements = F.transform(
        F.array_append(
            F.try_variant_get(unexpanded, "$", "array<variant>"),
            F.parse_json(F.lit("null")),
        ),
        lambda value: build_child(F.lit(_ELEMENT), value),
    )
    parent = F.struct(steps, "kind", F.lit(None).cast("variant").alias("unopened"))
    return F.inline(F.concat(F.array(parent), F.coalesce(members, elements, F.array())))


def _merge_kinds(values_df: DataFrame) -> DataFrame:
    """Return one row per file and path, with the ``kind`` that covers all values at that path."""
    kinds = typed_literal(_RANKED_KINDS, "array<string>")
    rank = F.when(
        F.col("kind") != "null", F.array_position(kinds, F.col("kind")).cast("int") - 1
    )
    min_rank, max_rank = F.min(rank), F.max(rank)
    merged_kind = (
        F.when(max_rank.isNull(), "null")
        .when(
            (min_rank == max_rank) | (max_rank == _RANKED_KINDS.index("fraction")),
            kinds[max_rank],
        )
        .otherwise("mixed")
    )
    return values_df.groupBy("file_id", "steps").agg(merged_kind.alias("kind"))


def _drop_mixed_descendants(paths_df: DataFrame) -> DataFrame:
    """Drop the paths nested under a path with mixed kinds."""
    is_mixed = F.col("kind") == "mixed"
    paths_df, metrics = checkpoint_observed(paths_df, n_mixed=F.count_if(is_mixed))
    if not metrics["n_mixed"]:
        return paths_df
    mixed_df = paths_df.filter(is_mixed).select(
        "file_id", F.col("steps").alias("outer")
    )
    ancestor_paths = F.transform("steps", lambda _, length: F.slice("steps", 1, length))
    with_ancestors_df = paths_df.withColumn("outer", F.explode(ancestor_paths))
    descendants_df = join_lookup(
        with_ancestors_df, mixed_df, ["file_id", "outer"], "semi"
    )
    return paths_df.join(descendants_df, ["file_id", "steps"], "anti")
