"""Checks on the inferred and declared schemas of incoming employee files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.feeds import EMPLOYEE_SCHEMA
from rowsieve.jobs.nested_records import check_json_file_schemas
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.operators.json_schemas import infer_fields
from rowsieve.operators.schemas import (
    find_declaration_mismatches,
    declared_fields,
    diff_schemas,
    validate_schemas,
    number_fields,
    schema_drift,
)
from rowsieve.sources.tables import read_line_table, read_table


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the full nested schema of each JSON file and flatten it into an audit table."""
    fields = infer_fields(read_line_table(spark, data_dir, "employee_json_lines"))
    numbered = number_fields(
        fields.select("file_id", "sort_key", "field_path", "field_type")
    )
    return numbered.select("file_id", "field_no", "field_path", "field_type")


def json_schema_gate(
    spark: SparkSession, data_dir: str, expected: StructType = EMPLOYEE_SCHEMA
) -> DataFrame:
    """Validate each JSON file's inferred schema and report the first mismatch, if any."""
    results = check_json_file_schemas(
        read_line_table(spark, data_dir, "employee_json_lines"), expected
    )
    return results.select(
        "file_id", (F.col("finding") == "match").alias("passed"), "message"
    )


def schema_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each declared schema into an ordered list of field paths and types."""
    metadata_columns = ["field_id", "depth", "field_path", "field_type", "is_nullable"]
    fields = declared_fields(read_table(spark, data_dir, "schema_fields"))
    numbered = number_fields(fields.select("file_id", "sort_key", *metadata_columns))
    return numbered.select("file_id", "field_no", *metadata_columns)


def declared_schema_gate(
    spark: SparkSession, data_dir: str, expected: StructType = EMPLOYEE_SCHEMA
) -> DataFrame:
    """Validate each declared schema against ``expected``, in both flattened and nested form."""
    declarations = read_table(spark, data_dir, "schema_fields")
    return validate_schemas(declarations, declared_fields(declarations), expected).drop(
        "message"
    )


def schema_diff_by_path(
    spark: SparkSession, data_dir: str, expected: StructType = EMPLOYEE_SCHEMA
) -> DataFrame:
    """List the missing, extra, retyped, reordered or non-nullable fields per declared schema."""
    declarations = read_table(spark, data_dir, "schema_fields")
    return diff_schemas(declarations, declared_fields(declarations), expected)


def schema_drift_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift in the declared schema between consecutive deliveries per sender and feed."""
    declarations = read_table(spark, data_dir, "schema_fields")
    deliveries = (
        read_table(spark, data_dir, "feed_files")
        .filter(F.col("sender").isNotNull())
        .select("file_id", "sender", "feed", "arrived_at")
        .join(declarations.select("file_id").distinct(), "file_id")
    )
    fields = declared_fields(declarations)
    return schema_drift(
        deliveries, fields, ["sender", "feed"], ["arrived_at", "file_id"]
    )


def declared_vs_found_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each JSON file's inferred schema and its declared schema.

    Validating only the declared schemas would not catch these files.
    """
    declarations = read_table(spark, data_dir, "schema_fields")
    lines = read_line_table(spark, data_dir, "employee_json_lines")
    files = (
        declarations.select("file_id")
        .distinct()
        .intersect(lines.select("file_id").distinct())
    )
    files = checkpoint_with_size(files)
    inferred_fields = infer_fields(join_lookup(lines, files, ["file_id"], "semi"))
    return find_declaration_mismatches(
        files, declared_fields(declarations), inferred_fields
    )
