"""CSV jobs for row validation, data quality checks and structural audits."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsieve.functions.columns import compute_once
from rowsieve.operators.csv_lines import (
    MALFORMED_REASONS,
    describe_files,
    malformed_lines,
)
from rowsieve.operators.split import StatusCounts, observe_counts, split
from rowsieve.operators.suite import Check, VerificationResult, verify
from rowsieve.rules import INVALID, RuleSet
from rowsieve.sources.files import read_csv, write_csv
from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import make_staging_folder, run_concurrently, write_output
from rowsieve.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def validate_csv_files(
    spark: SparkSession,
    input_path: str,
    valid_path: str,
    invalid_path: str,
    conditions: Sequence[str],
    messages: Sequence[str] | None = None,
    as_of: date | None = None,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    unknown_path: str | None = None,
    strict_dates: bool = False,
    multiline: bool = False,
) -> StatusCounts:
    """Read CSV files with headers and write valid and invalid rows to separate CSV directories.

    Args:
        input_path: A file, directory or glob, passed to ``read_csv`` along with ``schema``,
            ``infer_types`` and ``multiline``.
        valid_path: New directory for rows that pass all rules.
        invalid_path: New directory for rows that fail any rule, with an ``error`` column.
        conditions: The rules as SQL expressions.
        messages: One error message per rule. Defaults to the negated rule condition.
        as_of: The date substituted for ``current_date``. Defaults to today.
        unknown_path: New directory for rows with unknown status. If omitted, they are only counted.
        strict_dates: Parse only ``yyyy-MM-dd`` strings as dates in rules, instead of everything
            Spark's ``to_date`` accepts, such as timestamps.
    """
    _require_absent(spark, valid_path, invalid_path, unknown_path)
    df = read_csv(spark, input_path, schema, infer_types, multiline)
    log.info("Columns: %s", ", ".join(map(" ".join, df.dtypes)))
    rules = RuleSet.from_sql(conditions, messages).for_table(df, as_of, strict_dates)
    return export_split(df, rules, valid_path, invalid_path, unknown_path)


def export_split(
    df: DataFrame,
    rules: RuleSet,
    valid_path: str,
    invalid_path: str,
    unknown_path: str | None = None,
    error_column: str = "error",
) -> StatusCounts:
    """Split rows by status and write them as CSV with headers, collecting counts during the write.

    Raises ``FileExistsError`` before writing if any output directory exists. Outputs are staged and
    moved into place only after all writes succeed, so a failed write does not block a retry.
    """
    spark = df.sparkSession
    _require_absent(spark, valid_path, invalid_path, unknown_path)
    splits = split(df, rules, error_column)
    # Filter on a precomputed status so Spark does not prune the observation when no rule can be false.
    status = F.col("_status")
    status_df = df.withColumn("_status", compute_once(rules.status()))
    observed_df, observation = observe_counts(status_df, status)
    invalid_df = observed_df.filter(status == INVALID).withColumn(
        error_column, rules.error_text()
    )
    outputs = [(splits.valid, valid_path), (invalid_df.drop("_status"), invalid_path)]
    if unknown_path:
        outputs.append((splits.unknown, unknown_path))

    staging_paths = {
        path: make_staging_folder(Location(spark, path)) for _, path in outputs
    }
    run_concurrently(
        spark,
        [
            partial(write_csv, output_df, staging_paths[path])
            for output_df, path in outputs
        ],
    )
    for path, staging_path in staging_paths.items():
        Location(spark, staging_path).rename_to(Location(spark, path))
    counts = StatusCounts(**observation.get)
    log.info("Rows: %s", counts)
    return counts


def check_csv_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    check: Check,
    as_of: date | None = None,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    strict_dates: bool = False,
    multiline: bool = False,
) -> VerificationResult:
    """Run a check on CSV files with headers and write the ``results`` and ``metrics`` tables."""
    Location(spark, output_path).require_absent()
    df = read_csv(spark, input_path, schema, infer_types, multiline)
    result = verify(
        df, Check(check.name, check.rules.for_table(df, as_of, strict_dates))
    )
    write_output(
        output_path, {"results": result.results(), "metrics": result.metrics()}
    )
    log.info("%s", result.report())
    return result


def audit_csv_structure(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Write malformed raw lines to the ``malformed`` table and summarize line counts per file.

    Returns one row per file with ``header_text``, ``blank_lines``, a count for each failure reason,
    and the number of well-formed data lines in ``sound_lines``.
    """
    file_stats_df = checkpoint(describe_files(lines_df))
    malformed_df = write_output(
        output_path, {"malformed": malformed_lines(lines_df, file_stats_df)}
    )["malformed"]
    reason_counts_df = malformed_df.groupBy("file_id").agg(
        *[
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in MALFORMED_REASONS
        ]
    )
    n_data_lines = F.expr("n_lines - blank_lines - int(header_no IS NOT NULL)")
    n_well_formed = n_data_lines - sum(map(F.col, MALFORMED_REASONS))
    return (
        file_stats_df.join(reason_counts_df, "file_id", "left")
        .fillna(0, list(MALFORMED_REASONS))
        .select(
            "file_id",
            "header_text",
            "blank_lines",
            *MALFORMED_REASONS,
            n_well_formed.alias("sound_lines"),
        )
    )


def _require_absent(spark: SparkSession, *paths: str | None) -> None:
    for path in filter(None, paths):
        Location(spark, path).require_absent()
