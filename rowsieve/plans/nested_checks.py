"""Validation reports for loaded employee records and their nested child arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import CODE_MATCHES_UNIT_RULE, EMPLOYEE_COLUMNS
from rowsieve.jobs.nested_records import quarantine_invalid_children, split_records
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.operators.keys import mode_per_key, with_key_count
from rowsieve.operators.nested import (
    explode_children,
    validate_children,
    judge_records,
    roll_up_errors,
    undecided_parents,
)
from rowsieve.operators.ordering import sort_rows
from rowsieve.operators.split import collate
from rowsieve.plans.common import RECORD_NESTING
from rowsieve.sources.scratch import scratch_folder
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_table


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate employee headers and sort by id. Every row with a duplicate id gets an error."""
    headers_df = read_table(spark, data_dir, "employee_records").drop(
        "sent_at", "key_list"
    )
    counted_df = with_key_count(headers_df, ["empid"])
    validated_df = collate(counted_df, RECORD_NESTING.header_rules, "header_error")
    return (
        sort_rows(validated_df, "empid", *LINEAGE_COLUMNS)
        .drop(*LINEAGE_COLUMNS)
        .withColumnRenamed("count", "id_count")
    )


def child_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child's validation result with its parent's lineage columns and key."""
    validated_df = validate_children(
        _read_children(spark, data_dir, "empid"), RECORD_NESTING
    )
    child_columns = ["child_no", "empid", "code", "id", "ntwk"]
    return validated_df.selectExpr(
        *LINEAGE_COLUMNS, *child_columns, "count AS key_count", "status", "failed_rules"
    )


def child_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distinct child errors for each employee id into one deterministic string."""
    children_df = _read_children(spark, data_dir, "empid").filter(
        F.col("empid").isNotNull()
    )
    nesting = RECORD_NESTING.with_messages(["network", "code", "repeat"])
    return roll_up_errors(children_df, nesting).drop("n_valid")


def employee_record_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write distinct valid and invalid records with header and child errors, omitting unknowns."""
    records_df = read_table(spark, data_dir, "employee_records").select(
        *EMPLOYEE_COLUMNS
    )
    output_dir = output or scratch_folder(spark, "record-split")
    return split_records(records_df, RECORD_NESTING, output_dir).records


def parent_verdict_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all records, including those with no children, a null id or unknown rule results."""
    validated_df = judge_records(
        read_table(spark, data_dir, "employee_records"), RECORD_NESTING, LINEAGE_COLUMNS
    )
    return validated_df.select(
        *LINEAGE_COLUMNS, "empid", "header_ok", "failed_rules", "status"
    )


def nested_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a nested valid/invalid split drops, with the reason for each."""
    records_df = read_table(spark, data_dir, "employee_records")
    unclassified_df = checkpoint_with_size(
        undecided_parents(records_df, RECORD_NESTING)
    )
    lineage_df = records_df.select(*LINEAGE_COLUMNS, "empid")
    null_key_df = lineage_df.filter(F.col("empid").isNull()).withColumn(
        "reason", F.lit("null_empid")
    )
    return null_key_df.unionByName(
        join_lookup(lineage_df, unclassified_df, ["empid"], "inner")
    ).distinct()


def prune_invalid_children(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Move invalid children to a quarantine table and return each record once without them."""
    records_df = read_table(spark, data_dir, "employee_records")
    tables = quarantine_invalid_children(
        records_df, RECORD_NESTING, output or scratch_folder(spark, "salvage")
    )
    return tables["records"].select(*LINEAGE_COLUMNS, "empid", "key_list", "n_removed")


def unit_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children whose unit is not in ``unit_codes``, was not open, or disallows their code."""
    units_df = read_table(spark, data_dir, "unit_codes").withColumn(
        "is_listed", F.lit(True)
    )
    code = F.col("code")
    sent_date = F.to_date("sent_at")
    is_code_allowed = (code == F.col("id")) | (code == F.col("alt_code"))
    failure_reason = (
        F.when(F.col("id").isNull(), "no_id")
        .when(F.col("is_listed").isNull(), "unknown_unit")
        .when(
            (sent_date < F.col("opened_on")) | (sent_date > F.col("closed_on")),
            "not_open",
        )
        .when(~is_code_allowed.eqNullSafe(True), "code_not_allowed")
    )
    return (
        join_lookup(
            _read_children(spark, data_dir, "empid", "sent_at"), units_df, ["id"]
        )
        .select(
            *LINEAGE_COLUMNS,
            "child_no",
            "empid",
            "id",
            "code",
            failure_reason.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def unit_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For children with an id/code mismatch, suggest their network number's most frequent unit."""
    children_df = _read_children(spark, data_dir).filter(F.col("ntwk").isNotNull())
    is_consistent = CODE_MATCHES_UNIT_RULE.outcome().eqNullSafe(True)
    unit_modes_df = mode_per_key(
        children_df.filter(is_consistent).drop("code").distinct(), "ntwk", "id"
    )
    mismatched_df = children_df.filter(~is_consistent)
    suggestions_df = join_lookup(
        mismatched_df, checkpoint_with_size(unit_modes_df), ["ntwk"], "inner"
    )
    return suggestions_df.selectExpr(
        *LINEAGE_COLUMNS,
        "child_no",
        "id",
        "code",
        "ntwk",
        "usual AS suggested_id",
        "support",
        "support / n_rows AS confidence",
    ).distinct()


def _read_children(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    records_df = read_table(spark, data_dir, "employee_records")
    return explode_children(
        records_df, RECORD_NESTING.children, [*LINEAGE_COLUMNS, *keep]
    )
