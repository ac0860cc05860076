"""Schemas represented as tables of fields, so millions of files can be validated in one job.

A *field table* has one row per file and field, at any depth, with the columns ``file_id``,
``field_name``, ``field_path``, ``field_type``, ``depth`` (1 at top level) and a ``sort_key`` that
orders a file's fields depth-first. Fields that contain nested fields have the type ``struct`` or
``array<struct>``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowsieve.functions.columns import typed_literal, alias_columns, stack
from rowsieve.operators.joins import SizedDataFrame, checkpoint_with_size, join_lookup
from rowsieve.operators.links import find_roots
from rowsieve.operators.ordering import with_trailing_window, number_rows
from rowsieve.sources.tables import literal_table

# Schema validation messages by finding. The placeholders take the expected and actual field names.
GATE_MESSAGES = {
    "size": "Column size is not match...!",
    "name": "Name not matching %s %s",
    "type": "Data Type not matching %s %s",
    "match": "Schema valid",
}

_FIELD_SCHEMA = (
    "name string, path string, type string, depth int, order int, nullable boolean"
)
_FIELD_TYPE = f"struct<{_FIELD_SCHEMA}>"


@dataclass(frozen=True)
class Field:
    """A field of a Spark schema. ``order`` is its 1-based position among its siblings."""

    name: str
    path: str
    type: str
    depth: int
    order: int
    nullable: bool


def flatten_schema(schema: StructType) -> list[Field]:
    """Flatten a Spark schema in pre-order, recursing into structs and arrays of structs."""

    def walk(struct: StructType, prefix: str, depth: int) -> Iterator[Field]:
        for order, field in enumerate(struct, start=1):
            nested_type, type_name = field.dataType, "struct"
            if isinstance(nested_type, ArrayType):
                nested_type = nested_type.elementType
                type_name = "array<struct>"
            if not isinstance(nested_type, StructType):
                nested_type = StructType()
                type_name = field.dataType.simpleString()
            path = prefix + field.name
            yield Field(field.name, path, type_name, depth, order, field.nullable)
            yield from walk(nested_type, f"{path}.", depth + 1)

    return list(walk(schema, "", 1))


def table_fields(spark: SparkSession, schemas: Mapping[str, StructType]) -> DataFrame:
    """Build a field table from a mapping of ``file_id`` to Spark schema."""
    rows = [
        {"file_id": name, "field_id": field_id, **asdict(field)}
        for name, schema in schemas.items()
        for field_id, field in enumerate(flatten_schema(schema))
    ]
    fields_df = literal_table(
        spark, rows, f"file_id string, field_id bigint, {_FIELD_SCHEMA}"
    )
    rename_map = {name: f"field_{name}" for name in ("name", "path", "type", "order")}
    renamed_df = fields_df.withColumnsRenamed({**rename_map, "nullable": "is_nullable"})
    return renamed_df.withColumn("sort_key", F.col("field_id"))


def gate_table(df: DataFrame, expected_schema: StructType) -> Row:
    """Run ``validate_schemas`` on a single DataFrame's schema without reading its rows."""
    return (
        validate_schemas(*_as_single_file_tables(df), expected_schema)
        .drop("file_id")
        .first()
    )


def diff_table(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Run ``diff_schemas`` on a single DataFrame's schema without reading its rows."""
    return diff_schemas(*_as_single_file_tables(df), expected_schema).drop("file_id")


def declared_fields(declarations_df: DataFrame) -> DataFrame:
    """Build a field table from schema declaration rows linked by ``parent_field_id``.

    Siblings are ordered by ``field_order``, then ``field_id``. Fields that are unreachable from
    the top level of their own file are dropped.
    """

    def build_node_key(id_col: str) -> Column:
        return F.struct("file_id", F.col(id_col).alias("field_id"))

    nodes_df = declarations_df.withColumns(
        {
            "node": build_node_key("field_id"),
            "parent": F.when(
                F.col("parent_field_id").isNotNull(), build_node_key("parent_field_id")
            ),
            "sort_key": F.array(F.struct("field_order", "field_id", "field_name")),
        }
    )
    return find_roots(nodes_df, trail="sort_key").select(
        *declarations_df.columns,
        "sort_key",
        (F.col("links") + 1).alias("depth"),
        F.array_join("sort_key.field_name", ".").alias("field_path"),
    )


def number_fields(fields_df: DataFrame) -> DataFrame:
    """Replace ``sort_key`` with ``field_no``, the 1-based depth-first position within each file."""
    numbered_df = number_rows(fields_df, ["sort_key"], ["file_id"], "field_no")
    return numbered_df.withColumn("field_no", F.col("field_no").cast("int")).drop(
        "sort_key"
    )


def validate_schemas(
    files_df: DataFrame, fields_df: DataFrame, expected_schema: StructType
) -> DataFrame:
    """Compare each file's depth-first list of unqualified names and types with the expected list.

    Returns one row per ``file_id`` in ``files_df`` with ``n_fields``, ``message`` and ``finding``:
    ``size`` if the field counts differ, otherwise ``name`` or ``type`` for a mismatch at position
    ``first_difference``, otherwise ``match``. Flattened lists do not capture nesting, so
    ``strict_match`` indicates whether the depths also match. Nullability is ignored.
    """
    expected_fields = [asdict(field) for field in flatten_schema(expected_schema)]
    position = F.col("place")
    expected = F.try_element_at(
        typed_literal(expected_fields, f"array<{_FIELD_TYPE}>"), position
    )
    finding = F.when(F.col("field_name") != expected["name"], "name").when(
        F.col("field_type") != expected["type"], "type"
    )
    mismatch = F.struct(
        position,
        finding.alias("finding"),
        expected["name"].alias("wanted"),
        "field_name",
    )

    # Longer schemas fail the size check, so only the leading fields need a row number. Spark
    # applies this limit before the shuffle.
    window = Window.partitionBy("file_id").orderBy("sort_key")
    comparison_df = (
        fields_df.withColumn("place", F.row_number().over(window))
        .filter(position <= len(expected_fields))
        .groupBy("file_id")
        .agg(
            F.min(F.when(finding.isNotNull(), mismatch)).alias("first"),
            F.bool_or(F.col("depth") != expected["depth"]).alias("renested"),
        )
    )
    field_counts_df = (
        files_df.select("file_id", F.lit(0).alias("n"))
        .union(fields_df.select("file_id", F.lit(1)))
        .groupBy("file_id")
        .agg(F.sum("n").cast("int").alias("n_fields"))
    )

    size_matches = F.col("n_fields") == len(expected_fields)
    result = F.coalesce(
        F.when(~size_matches, "size"), F.col("first.finding"), F.lit("match")
    )
    template = typed_literal(GATE_MESSAGES, "map<string,string>")[result]
    return field_counts_df.join(comparison_df, "file_id", "left").select(
        "file_id",
        "n_fields",
        result.alias("finding"),
        F.when(size_matches, F.col("first.place")).alias("first_difference"),
        ((result == "match") & ~F.col("renested").eqNullSafe(True)).alias(
            "strict_match"
        ),
        F.printf(template, "first.wanted", "first.field_name").alias("message"),
    )


def diff_schemas(
    files_df: DataFrame, fields_df: DataFrame, expected_schema: StructType
) -> DataFrame:
    """Return every ``difference`` from the expected schema, per file and ``field_path``.

    A path is ``missing`` or ``extra``, or differs in ``type``, sibling ``order`` or declared
    ``nullability``. ``fields_df`` must also have ``field_id``, ``field_order`` and ``is_nullable``.
    Duplicate paths within a file are resolved by keeping the lowest ``field_id``.
    """
    fields_by_path = {
        field.path: asdict(field) for field in flatten_schema(expected_schema)
    }
    expected_by_path = typed_literal(fields_by_path, f"map<string,{_FIELD_TYPE}>")
    path = F.col("field_path")
    expected = expected_by_path[path]
    checks = {
        "extra": expected.isNull(),
        "type": F.col("actual.field_type") != expected["type"],
        "order": F.col("actual.field_order") != expected["order"],
        "nullability": F.col("actual.is_nullable") != expected["nullable"],
    }
    actual = F.struct("field_id", "field_type", "field_order", "is_nullable")
    mismatches_df = (
        fields_df.groupBy("file_id", "field_path")
        .agg(F.min(actual).alias("actual"))
        .withColumn(
            "difference",
            F.explode(F.array(*[F.when(cond, name) for name, cond in checks.items()])),
        )
        .filter(F.col("difference").isNotNull())
    )
    missing_df = (
        files_df.select("file_id")
        .unionByName(
            fields_df.select("file_id", path).filter(expected.isNotNull()), True
        )
        .groupBy("file_id")
        .agg(
            F.array_except(F.map_keys(expected_by_path), F.collect_set(path)).alias(
                "paths"
            )
        )
        .withColumns({"field_path": F.explode("paths"), "difference": F.lit("missing")})
    )
    return mismatches_df.unionByName(missing_df, allowMissingColumns=True).select(
        "file_id",
        "field_path",
        "difference",
        expected["type"].alias("expected_type"),
        F.col("actual.field_type").alias("actual_type"),
    )


def schema_drift(
    files_df: DataFrame,
    fields_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the (path, type) pairs each file ``added`` or ``removed`` since the previous file.

    ``files_df`` has one row per ``file_id``. Files are ordered by ``order_cols`` within each group
    defined by ``group_cols``.
    """
    file_pairs_df = with_trailing_window(
        files_df,
        group_cols,
        order_cols,
        1,
        lambda w: {"earlier": F.max("file_id").over(w)},
    ).filter(F.col("earlier").isNotNull())
    unpivoted_df = file_pairs_df.select(
        F.struct(
            *group_cols, "file_id", F.col("earlier").alias("previous_file_id")
        ).alias("step"),
        stack(
            {"file_id": F.col(id_col), "drift": F.lit(drift)}
            for id_col, drift in (("file_id", "added"), ("earlier", "removed"))
        ),
    )
    field_types_df = fields_df.select("file_id", "field_path", "field_type")
    return (
        join_lookup(
            field_types_df, checkpoint_with_size(unpivoted_df), ["file_id"], "inner"
        )
        .groupBy("step", "field_path", "field_type")
        .agg(F.min("drift").alias("drift"), F.max("drift").alias("other_side"))
        .filter("drift = other_side")
        .select("step.*", "field_path", "field_type", "drift")
    )


def find_declaration_mismatches(
    files: SizedDataFrame, declared_df: DataFrame, inferred_df: DataFrame
) -> DataFrame:
    """Return the field paths where the inferred and declared schemas of ``files`` differ.

    ``inferred_df`` is the output of ``infer_fields``. The ``finding`` is ``undeclared``,
    ``not_found`` or ``type``. An all-null field matches any declared type. If a path has multiple
    types on either side, the lexicographically smallest is used.
    """
    combined_df = declared_df.selectExpr(
        "file_id", "field_path", "field_type AS declared_type"
    ).unionByName(
        inferred_df.selectExpr(
            "file_id", "field_path", "field_type AS found_type", "has_values"
        ),
        allowMissingColumns=True,
    )
    declared_type = F.min("declared_type")
    inferred_type = F.min("found_type")
    finding = (
        F.when(declared_type.isNull(), "undeclared")
        .when(inferred_type.isNull(), "not_found")
        .when(F.bool_or("has_values") & (declared_type != inferred_type), "type")
    )
    result_cols = {
        "finding": finding,
        "declared_type": declared_type,
        "found_type": inferred_type,
    }
    return (
        join_lookup(combined_df, files, ["file_id"], "semi")
        .groupBy("file_id", "field_path")
        .agg(*alias_columns(result_cols))
        .filter(F.col("finding").isNotNull())
    )


def _as_single_file_tables(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    spark = df.sparkSession
    files_df = literal_table(spark, [{"file_id": "table"}], "file_id string")
    return files_df, table_fields(spark, {"table": df.schema})
