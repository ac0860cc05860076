"""Checks on raw CSV and JSON files, before and during ingestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.feeds import (
    CONTRACT_FIELDS,
    CONTRACT_RULES,
    CONTRACT_SCHEMA,
    EMPLOYEE_ALIASES,
    EMPLOYEE_COLUMNS,
    EMPLOYEE_NESTING,
    EMPLOYEE_SCHEMA,
    build_contract_rules,
)
from rowsieve.functions.csv_fields import split_fields
from rowsieve.functions.text import ascii_lower
from rowsieve.jobs.csv_files import audit_csv_structure, export_split
from rowsieve.jobs.json_drift import load_with_schema_evolution, load_repaired
from rowsieve.jobs.nested_records import ingest_with_schema_check, load_json_lines
from rowsieve.operators.csv_lines import (
    MALFORMED_REASONS,
    infer_column_types,
    read_rows_by_header,
    values_changed_by_inference,
)
from rowsieve.operators.json_lines import FIELD_STATES, LOADED, count_field_states
from rowsieve.operators.split import annotate
from rowsieve.plans.common import REPORTING_DAY, read_senders
from rowsieve.rules import INVALID, VALID
from rowsieve.sources.files import read_csv_export
from rowsieve.sources.scratch import scratch_folder
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_line_table, read_table


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per CSV file, to show where dirty values force a fallback to string."""
    return infer_column_types(read_table(spark, data_dir, "contract_csv_lines"))


def csv_structure_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each CSV file's header and count its malformed lines."""
    lines = read_table(spark, data_dir, "contract_csv_lines")
    file_stats = audit_csv_structure(
        lines, output or scratch_folder(spark, "csv-audit")
    )
    header_ok = split_fields(ascii_lower(F.col("header_text"))) == F.lit(
        list(CONTRACT_FIELDS)
    )
    return file_stats.select(
        "file_id",
        header_ok.eqNullSafe(True).alias("header_ok"),
        "blank_lines",
        *MALFORMED_REASONS,
        "sound_lines",
    )


def csv_validation_by_header(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Validate every CSV data line, resolving columns by name from its file's header.

    If columns were resolved by position, a file with swapped columns would fail on nearly every
    line.
    """
    df = read_rows_by_header(
        read_table(spark, data_dir, "contract_csv_lines"), CONTRACT_FIELDS
    )
    return annotate(df, build_contract_rules(as_of), "status", "failed_rules")


def inference_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose ``empno`` rule outcome changes when type inference drops leading zeros."""
    lines = read_table(spark, data_dir, "contract_csv_lines")
    passes_empno_rule = next(
        rule for rule in CONTRACT_RULES if rule.column == "empno"
    ).outcome()
    return (
        values_changed_by_inference(lines, column_no=CONTRACT_FIELDS.index("empno") + 1)
        .withColumn("empno", F.col("text"))
        .withColumns({"passes_as_text": passes_empno_rule, "empno": F.col("number")})
        .withColumn("passes_as_number", passes_empno_rule)
        .filter("passes_as_text != passes_as_number")
        .drop("empno")
        .withColumnsRenamed({"text": "empno_text", "number": "empno_number"})
    )


def csv_export_roundtrip(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Export valid and invalid contracts to separate CSV directories and read them back."""
    output_dir = output or scratch_folder(spark, "csv-export")
    rules = build_contract_rules(as_of)
    export_split(
        read_table(spark, data_dir, "contract_rows").select(*CONTRACT_FIELDS),
        rules.with_messages([str(rule_no) for rule_no, _ in rules.numbered()]),
        f"{output_dir}/{VALID}",
        f"{output_dir}/{INVALID}",
        error_column="failed_rules",
    )

    def read_export(status: str, schema: StructType) -> DataFrame:
        df = read_csv_export(spark, f"{output_dir}/{status}", schema)
        return df.select(F.lit(status).alias("folder"), "*")

    invalid_df = read_export(
        INVALID, StructType([*CONTRACT_SCHEMA]).add("failed_rules", "string")
    )
    return read_export(VALID, CONTRACT_SCHEMA).unionByName(
        invalid_df, allowMissingColumns=True
    )


def json_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load employee JSON into a typed table and return the load outcome of each line."""
    lines = read_line_table(spark, data_dir, "employee_json_lines")
    tables = load_json_lines(
        lines, EMPLOYEE_SCHEMA, output or scratch_folder(spark, "json-load")
    )
    loaded = tables["records"].select(
        *LINEAGE_COLUMNS,
        F.lit(LOADED).alias("outcome"),
        F.col("EmpID").alias("empid"),
        F.col("EmpName").alias("empname"),
        F.array_size("key").alias("n_children"),
    )
    return loaded.unionByName(
        tables["quarantine"].drop("line_text"), allowMissingColumns=True
    )


def json_drift_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load employee JSON with safe repairs and return each line's outcome and repaired fields."""
    lines = read_line_table(spark, data_dir, "employee_json_lines")
    output_dir = output or scratch_folder(spark, "json-repair")
    tables = load_repaired(lines, EMPLOYEE_SCHEMA, EMPLOYEE_ALIASES, output_dir)
    children = F.col("key_list").cast(
        "array<struct<code:string, id:string, ntwk:bigint>>"
    )
    loaded = tables["records"].toDF(
        *LINEAGE_COLUMNS, "outcome", "repairs", *EMPLOYEE_COLUMNS
    )
    rejected = tables["quarantine"].drop("line_text")
    return loaded.withColumn("key_list", children).unionByName(
        rejected, allowMissingColumns=True
    )


def json_evolving_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load employee JSON with schema evolution and list the fields of the resulting table."""
    lines = read_line_table(spark, data_dir, "employee_json_lines")
    output_dir = output or scratch_folder(spark, "json-evolving")
    return load_with_schema_evolution(lines, EMPLOYEE_SCHEMA, output_dir)["fields"]


def json_field_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, mistyped and well-typed JSON values per sender and expected field."""
    lines = read_line_table(spark, data_dir, "employee_json_lines")
    return (
        count_field_states(lines, EMPLOYEE_SCHEMA, ["file_id"])
        .join(read_senders(spark, data_dir), "file_id", "left")
        .groupBy("sender", "field_path")
        .agg(*[F.sum(f"n_{state}").alias(f"n_{state}") for state in FIELD_STATES])
    )


def gated_nested_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the employee JSON files that pass schema validation and count records by status."""
    lines = read_line_table(spark, data_dir, "employee_json_lines")
    output_dir = output or scratch_folder(spark, "gated-ingest")
    return ingest_with_schema_check(
        lines, EMPLOYEE_SCHEMA, EMPLOYEE_NESTING, output_dir
    )
