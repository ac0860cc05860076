"""Tests for validating and diffing a table's schema against an expected schema."""

import pytest
from pyspark.sql.types import StructType

from rowsieve import diff_table, gate_table
from rowsieve.operators.schemas import (
    diff_schemas,
    flatten_schema,
    validate_schemas,
    table_fields,
)
from tests.support import collect_sorted_rows

EXPECTED_SCHEMA = "s struct<a:int, b:int>, c string"

# Each case: (actual schema, expected finding, expected strict_match, expected differences).
CASES = {
    "same": (EXPECTED_SCHEMA, "match", True, set()),
    "recased": (
        "s struct<a:int, b:int>, C string",
        "name",
        False,
        {"c missing", "C extra"},
    ),
    "retyped": ("s struct<a:int, b:bigint>, c string", "type", False, {"s.b type"}),
    "listed": ("s array<struct<a:int, b:int>>, c string", "type", False, {"s type"}),
    "shorter": ("s struct<a:int, b:int>", "size", False, {"c missing"}),
    "longer": (f"{EXPECTED_SCHEMA}, d map<int,int>", "size", False, {"d extra"}),
    "swapped": (
        "s struct<b:int, a:int>, c string",
        "name",
        False,
        {"s.a order", "s.b order"},
    ),
    "required": (f"{EXPECTED_SCHEMA} NOT NULL", "match", True, {"c nullability"}),
    "renested": (
        "s struct<a:int>, b int, c string",
        "match",
        False,
        {"s.b missing", "b extra", "c order"},
    ),
}


@pytest.fixture
def fields(spark):
    return table_fields(
        spark, {name: StructType.fromDDL(case[0]) for name, case in CASES.items()}
    )


@pytest.mark.usefixtures("spark")
def test_flatten_schema_is_depth_first():
    schema = StructType.fromDDL(
        "l array<struct<s:struct<x:decimal(9,2)>>>, t array<int>"
    )
    assert [
        (field.path, field.type, field.depth) for field in flatten_schema(schema)
    ] == [
        ("l", "array<struct>", 1),
        ("l.s", "struct", 2),
        ("l.s.x", "decimal(9,2)", 3),
        ("t", "array<int>", 1),
    ]


def test_schema_validation_findings(fields):
    findings_df = validate_schemas(fields, fields, StructType.fromDDL(EXPECTED_SCHEMA))
    assert collect_sorted_rows(
        findings_df, "file_id", "finding", "strict_match"
    ) == sorted((name, *case[1:3]) for name, case in CASES.items())


def test_diff_lists_every_difference(fields):
    differences = {name: set() for name in CASES}
    for row in diff_schemas(
        fields, fields, StructType.fromDDL(EXPECTED_SCHEMA)
    ).collect():
        differences[row.file_id].add(f"{row.field_path} {row.difference}")
    assert differences == {name: case[3] for name, case in CASES.items()}


def test_validates_and_diffs_single_dataframe_schema(spark):
    df = spark.range(1)
    expected_schema = StructType.fromDDL("id string NOT NULL")
    assert gate_table(df, expected_schema).message == "Data Type not matching id id"
    assert collect_sorted_rows(diff_table(df, expected_schema)) == [
        ("id", "type", "string", "bigint")
    ]
    assert gate_table(df.drop("id"), expected_schema).finding == "size"
