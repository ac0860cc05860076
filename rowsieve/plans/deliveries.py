"""File-level and sender-level data quality reports.

Rows are aggregated per file before joining the file registry, so large files cannot skew the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import build_contract_rules
from rowsieve.operators.file_stats import detect_compliance_drops, count_lines_by_file
from rowsieve.operators.joins import join_lookup
from rowsieve.operators.keys import get_latest_records
from rowsieve.operators.links import find_roots
from rowsieve.operators.suite import count_passes, group_verdicts, compute_metrics
from rowsieve.plans.common import REPORTING_DAY
from rowsieve.sources.outputs import write_output
from rowsieve.sources.scratch import checkpoint, scratch_folder
from rowsieve.sources.tables import read_table

_STATUS_COUNTS = ["n_valid", "n_invalid", "n_unknown"]


def file_success_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Compute compliance per file and constraint, and write it to a metrics table."""
    contracts_df = read_table(spark, data_dir, "contract_rows")
    metrics_df = compute_metrics(
        contracts_df, build_contract_rules(as_of), ["file_id"]
    ).select("file_id", "constraint_name", "n_rows", "n_passed", "compliance")
    return write_output(
        output or scratch_folder(spark, "metrics"), {"metrics": metrics_df}
    )["metrics"]


def file_check_verdicts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each file's pass/fail result and the rules that at least one row does not pass."""
    contracts_df = read_table(spark, data_dir, "contract_rows")
    return group_verdicts(contracts_df, build_contract_rules(as_of), ["file_id"])


def sender_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Roll up status counts by sender and business month, with subtotals and a grand total."""
    registry_df = read_table(spark, data_dir, "feed_files").select(
        "file_id", "sender", F.trunc("business_date", "month").alias("business_month")
    )
    grain = (
        F.when(F.grouping("sender") == 1, "all")
        .when(F.grouping("business_month") == 1, "sender")
        .otherwise("month")
    )
    # Add a row of zeros so the rollup produces a grand total even for empty input.
    zeros_df = spark.sql("SELECT 0L AS n_valid, 0L AS n_invalid, 0L AS n_unknown")
    return (
        _counts_by_file(spark, data_dir, as_of)
        .join(registry_df, "file_id", "left")
        .unionByName(zeros_df, allowMissingColumns=True)
        .rollup("sender", "business_month")
        .agg(
            grain.alias("grain"),
            *[F.sum(column).alias(column) for column in _STATUS_COUNTS],
        )
        .select("grain", "sender", "business_month", *_STATUS_COUNTS, _valid_ratio())
        .filter("valid_share IS NOT NULL OR grain = 'all'")
    )


def file_count_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Reconcile each contract file's declared row count with its loaded and per-status counts."""
    count_columns = ["loaded_rows", *_STATUS_COUNTS]
    n_validated = sum(map(F.col, _STATUS_COUNTS))
    n_declared = F.col("declared_rows")
    finding = (
        F.when(F.col("feed").isNull(), "unregistered")
        .when(n_declared.isNull(), "undeclared")
        .when(n_validated < n_declared, "short")
        .when(n_validated > n_declared, "over")
        .otherwise("match")
    )
    return (
        _counts_by_file(spark, data_dir, as_of)
        .join(read_table(spark, data_dir, "feed_files"), "file_id", "full")
        .filter(F.col("loaded_rows").isNotNull() | (F.col("feed") == "contracts"))
        .fillna(0, count_columns)
        .select("file_id", "declared_rows", *count_columns, finding.alias("finding"))
    )


def resend_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's original delivery, its resend depth, and whether it is the latest version.

    A file that references itself or an unregistered file is the root of a chain. A file whose
    references lead to a cycle has no original delivery and is not current.
    """
    files_df = read_table(spark, data_dir, "feed_files")
    lookup_df = files_df.selectExpr(
        "file_id AS replaces_file_id", "file_id AS replaced"
    )
    nodes_df = join_lookup(files_df, lookup_df, ["replaces_file_id"]).selectExpr(
        "file_id AS node", "nullif(replaced, file_id) AS parent", "arrived_at"
    )
    chains_df = find_roots(nodes_df).withColumnRenamed("node", "file_id")
    latest_df = get_latest_records(chains_df, ["root"], ["arrived_at", "file_id"])
    return (
        files_df.select("file_id")
        .join(chains_df, "file_id", "left")
        .join(latest_df.selectExpr("file_id", "true AS is_current"), "file_id", "left")
        .selectExpr(
            "file_id", "root AS original_file_id", "links AS resends", "is_current"
        )
        .fillna({"is_current": False})
    )


def resend_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare each resent file's valid-row ratio with that of the file it replaces.

    A resend supersedes the previous file, so regressions need attention. Retries are counted once.
    """
    ratios_df = checkpoint(
        _counts_by_file(spark, data_dir, as_of).select("file_id", _valid_ratio())
    )
    resends_df = read_table(spark, data_dir, "feed_files").filter(
        "replaces_file_id != file_id"
    )
    replaced_df = ratios_df.toDF("replaces_file_id", "replaced_share")
    ratio_delta = F.col("valid_share") - F.col("replaced_share")
    outcome = (
        F.when(ratio_delta > 0, "better")
        .when(ratio_delta < 0, "worse")
        .otherwise("same")
    )
    return (
        join_lookup(
            resends_df.join(ratios_df, "file_id"),
            replaced_df,
            ["replaces_file_id"],
            "inner",
        )
        .select(
            "file_id", "replaces_file_id", "sender", "valid_share", "replaced_share"
        )
        .withColumn("outcome", outcome)
    )


def compliance_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Find files whose compliance with a rule is far below their sender's recent baseline."""
    rules = build_contract_rules(as_of)
    registry_df = read_table(spark, data_dir, "feed_files").select(
        "file_id", "sender", "arrived_at"
    )
    counts_df = count_passes(
        read_table(spark, data_dir, "contract_rows"), rules, ["file_id"]
    )
    files_df = counts_df.join(
        registry_df.filter(F.col("sender").isNotNull()), "file_id"
    )
    return detect_compliance_drops(
        files_df, len(rules), ["sender"], ["arrived_at", "file_id"]
    ).select("file_id", "rule_no", "sender", "compliance", "baseline", "lower_limit")


def _counts_by_file(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return count_lines_by_file(
        read_table(spark, data_dir, "contract_rows"), build_contract_rules(as_of)
    )


def _valid_ratio() -> Column:
    return F.try_divide("n_valid", sum(map(F.col, _STATUS_COUNTS))).alias("valid_share")
