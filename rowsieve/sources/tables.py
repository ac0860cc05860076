"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions.columns import typed_literal
from rowsieve.sources.filesystem import Location

# The columns that identify a row's source. Rows that share these values are duplicates caused by
# a loader retry.
LINEAGE_COLUMNS = ("file_id", "line_no")

_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_PER_CORE = 16 * 1024 * 1024

_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"

SCHEMAS = {
    "contract_csv_lines": _LINES_SCHEMA,
    "employee_json_lines": _LINES_SCHEMA,
    "contract_rows": """
        file_id bigint, line_no bigint, sent_at timestamp_ntz,
        empname string, contractexpdate string, empno string, id string, code string""",
    "employee_records": """
        file_id bigint, line_no bigint, sent_at timestamp_ntz,
        code bigint, contractexpdate string, empid bigint, empname string, empno bigint,
        key_list array<struct<code:string, id:string, ntwk:bigint>>""",
    "feed_files": """
        file_id bigint, feed string, sender string, business_date date,
        arrived_at timestamp_ntz, declared_rows bigint, replaces_file_id bigint""",
    "schema_fields": """
        field_id bigint, file_id bigint, parent_field_id bigint, field_order int,
        field_name string, field_type string, is_nullable boolean""",
    "row_reviews": """
        review_id bigint, file_id bigint, line_no bigint, reviewed_at timestamp_ntz,
        decision string, field_name string, new_value string""",
    "unit_codes": "id string, alt_code string, opened_on date, closed_on date",
    "rule_catalog": """
        rule_id bigint, rule_set string, rule_name string, rule_sql string,
        error_message string, check_level string, min_ratio double""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text lines, repartitioning small inputs because parsing is expensive."""
    return repartition_if_small(
        read_table(spark, data_dir, name), f"{data_dir}/{name}.parquet"
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition for parallelism if the input files are too small to be split across all cores.

    Larger inputs are returned unchanged to avoid an expensive shuffle.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = Location(spark, path).size()
    if not _MIN_BYTES_PER_TASK < n_bytes < n_cores * _BYTES_PER_CORE:
        return df
    return df.repartition(min(n_cores, n_bytes // _MIN_BYTES_PER_TASK + 1))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    if Location(spark, path).is_file():
        # The file source accepts folders and glob patterns, but not the path of a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[dict[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from JSON values inlined in the plan; ``schema`` is a DDL string."""
    return spark.sql("SELECT 1").select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
