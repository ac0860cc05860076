"""Validate contract rows against the user-defined rules in the ``rule_catalog`` table.

Rules are loaded when a report runs. Rules that cannot be evaluated are logged and skipped.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import build_contract_rules
from rowsieve.functions.columns import typed_literal
from rowsieve.operators.rule_stats import DryRunResult, find_overlaps, dry_run_rules
from rowsieve.operators.split import list_non_valid_rows
from rowsieve.operators.suite import Check, score_checks
from rowsieve.plans.common import REPORTING_DAY, read_senders
from rowsieve.rules import RuleSet
from rowsieve.sources.catalog import StoredRule, load_rules, usable_rules
from rowsieve.sources.tables import LINEAGE_COLUMNS, literal_table, read_table


def catalog_rule_validation(
    spark: SparkSession, data_dir: str, rule_set: str = "hygiene"
) -> DataFrame:
    """Return the rows that are invalid or unknown under a stored rule set, with their errors."""
    contracts_df, stored_rules = _load_rows_and_rules(spark, data_dir, rule_set)
    rules = usable_rules(stored_rules, rule_set)
    result_columns = ["status", "n_errors", "error"]
    return list_non_valid_rows(contracts_df, rules, *result_columns).select(
        *LINEAGE_COLUMNS, *result_columns
    )


def catalog_check_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored rule sets as checks in one scan, using their levels and thresholds."""
    contracts_df, stored_rules = _load_rows_and_rules(spark, data_dir)
    usable_entries = [entry for entry in stored_rules if entry.usable]
    checks = [Check(entry.rule_set, RuleSet([entry.rule])) for entry in usable_entries]
    rule_ids = typed_literal(
        [entry.rule_id for entry in usable_entries], "array<bigint>"
    )
    return score_checks(contracts_df, checks).select(
        F.element_at(rule_ids, F.col("rule_no")).alias("rule_id"),
        F.col("check_name").alias("rule_set"),
        "n_passed",
        "compliance",
        "constraint_status",
        "check_status",
    )


def catalog_rule_dry_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    rule_set: str = "draft",
) -> DataFrame:
    """Report how many currently valid rows each draft rule would reject, or why it cannot run."""
    contracts_df, stored_rules = _load_rows_and_rules(spark, data_dir, rule_set)
    usable_entries = [entry for entry in stored_rules if entry.usable]
    results_by_id = {
        entry.rule_id: DryRunResult(problem=entry.problem) for entry in stored_rules
    }
    run_results = dry_run_rules(
        contracts_df,
        [entry.rule for entry in usable_entries],
        build_contract_rules(as_of),
    )
    results_by_id.update(zip([entry.rule_id for entry in usable_entries], run_results))
    return literal_table(
        spark,
        [
            {"rule_id": rule_id, "usable": result.problem is None, **asdict(result)}
            for rule_id, result in results_by_id.items()
        ],
        """rule_id bigint, usable boolean, n_false bigint, n_unknown bigint, newly_rejected bigint,
        problem string""",
    )


def catalog_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stored rule that rejects rows, list the other rules that also reject all of them.

    A rule covered by another is redundant on this data and is a candidate for removal.
    """
    contracts_df, stored_rules = _load_rows_and_rules(spark, data_dir)
    usable_entries = [entry for entry in stored_rules if entry.usable]
    rule_ids = typed_literal(
        [entry.rule_id for entry in usable_entries], "array<bigint>"
    )
    return find_overlaps(
        contracts_df, RuleSet(entry.rule for entry in usable_entries)
    ).select(
        F.element_at(rule_ids, F.col("rule_no")).alias("rule_id"),
        "n_false",
        "n_alone",
        F.transform(
            "covered_by", lambda rule_no: F.element_at(rule_ids, rule_no)
        ).alias("covered_by"),
    )


def rule_set_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_set: str = "intake_v1",
    new_set: str = "intake_v2",
) -> DataFrame:
    """Count rows per sender and status transition when ``new_set`` replaces ``old_set``."""
    contracts_df, stored_rules = _load_rows_and_rules(spark, data_dir, old_set, new_set)
    old_status = usable_rules(stored_rules, old_set).status().alias("old_status")
    new_status = usable_rules(stored_rules, new_set).status().alias("new_status")
    return (
        contracts_df.groupBy("file_id", old_status, new_status)
        .count()
        .join(read_senders(spark, data_dir), "file_id", "left")
        .groupBy("sender", "old_status", "new_status")
        .agg(F.sum("count").alias("n_rows"))
    )


def _load_rows_and_rules(
    spark: SparkSession, data_dir: str, *rule_sets: str
) -> tuple[DataFrame, list[StoredRule]]:
    df = read_table(spark, data_dir, "contract_rows")
    return df, load_rules(
        read_table(spark, data_dir, "rule_catalog"), df.schema, *rule_sets
    )
