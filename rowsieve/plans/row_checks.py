"""Row-level validation reports for the flat contract data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import (
    CONTRACT_FIELDS,
    RECENCY_COLUMNS,
    contract_cleaning_exprs,
    build_contract_rules,
)
from rowsieve.functions.dates import loose_date_sql, parse_strict_date
from rowsieve.operators.joins import join_lookup
from rowsieve.operators.keys import top_n_per_key
from rowsieve.operators.ordering import number_rows, sort_rows
from rowsieve.operators.rule_stats import count_outcomes, forecast_expiry
from rowsieve.operators.split import (
    annotate,
    collate,
    list_non_valid_rows,
    list_violations,
    revalidate,
    split,
)
from rowsieve.plans.common import REPORTING_DAY, read_senders
from rowsieve.rules import RuleSet
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_table

# A contract must not have expired as of either its send date or the current date.
EXPIRY_CONDITIONS = (
    "to_date(contractexpdate) >= to_date(sent_at)",
    "current_date <= contractexpdate",
)


def collated_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    error_column: str = "row_error",
) -> DataFrame:
    """Return valid and invalid rows sorted by employee number, with short error messages."""
    rules = build_contract_rules(as_of).with_messages(
        ["name", "date", "number", "unit"]
    )
    return sort_rows(
        collate(_read_contracts(spark, data_dir), rules, error_column),
        "empno",
        *LINEAGE_COLUMNS,
    )


def undecided_rows(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the rows with unknown status, along with the rules that evaluated to null."""
    return split(_read_contracts(spark, data_dir), build_contract_rules(as_of)).unknown


def strict_rejections(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return the rows rejected when unknown outcomes count as failures, with their errors."""
    return list_non_valid_rows(
        _read_contracts(spark, data_dir), build_contract_rules(as_of).strict(), "errors"
    )


def rule_violations(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return one entry per row and failed rule with the offending value, deduplicating retries."""
    violations = list_violations(
        _read_contracts(spark, data_dir), build_contract_rules(as_of)
    )
    return violations.drop(*CONTRACT_FIELDS).distinct()


def rule_outcome_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count passed, failed and unknown rows per rule, and rows that only that rule blocks."""
    return count_outcomes(_read_contracts(spark, data_dir), build_contract_rules(as_of))


def error_combination_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Summarize invalid rows by their combination of failed rules.

    Also registers the invalid rows as the temporary view ``invalid_contracts``.
    """
    rules = build_contract_rules(as_of)
    invalid_df = _read_contracts(spark, data_dir).filter(rules.any_false())
    annotate(
        invalid_df, rules, "status", "failed_rules", "error"
    ).createOrReplaceTempView("invalid_contracts")
    return spark.sql("""
        SELECT failed_rules,
               count(*) AS n_rows,
               count(DISTINCT file_id) AS n_files,
               count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
        FROM invalid_contracts
        GROUP BY status, failed_rules
        """)


def invalid_rows_numbered_by_date(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Assign deterministic row numbers to invalid rows per expiry date, ordered by name."""
    return _number_invalid_rows_by_name(
        spark, data_dir, as_of, group=["contractexpdate"]
    )


def invalid_rows_numbered_globally(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Assign consecutive, deterministic row numbers across all invalid rows, ordered by name."""
    return _number_invalid_rows_by_name(spark, data_dir, as_of, group=[])


def violation_examples(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, n_examples: int = 5
) -> DataFrame:
    """Return the violation count and the latest ``n_examples`` violations per sender and rule."""
    rules = build_contract_rules(as_of)
    invalid_df = read_table(spark, data_dir, "contract_rows").filter(rules.any_false())
    with_sender = join_lookup(
        invalid_df, read_senders(spark, data_dir), ["file_id"]
    ).distinct()
    # A struct key makes the join null-safe, so rows with a null sender still match.
    join_key = F.struct("sender", "rule_no")
    violations = list_violations(with_sender, rules).withColumn("case", join_key)
    violation_counts = violations.groupBy("case").agg(
        F.count("*").alias("n_violations")
    )
    return (
        top_n_per_key(violations, ["case"], RECENCY_COLUMNS, n_examples, "example_no")
        .join(violation_counts, "case")
        .select(
            "sender",
            "rule_no",
            "example_no",
            "n_violations",
            *LINEAGE_COLUMNS,
            *CONTRACT_FIELDS,
        )
    )


def expiry_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, n_months: int = 12
) -> DataFrame:
    """Forecast status counts for the first day of each month, starting with the ``as_of`` month."""
    first_month = as_of.year * 12 + as_of.month - 1
    dates = [
        date(m // 12, m % 12 + 1, 1) for m in range(first_month, first_month + n_months)
    ]
    non_expiry_rules = RuleSet(
        rule for rule in build_contract_rules(as_of) if rule.column != "contractexpdate"
    )
    expiry_date = parse_strict_date(F.col("contractexpdate"))
    return forecast_expiry(
        _read_contracts(spark, data_dir), expiry_date, non_expiry_rules, dates
    )


def expiry_when_sent(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    conditions: Sequence[str] = EXPIRY_CONDITIONS,
) -> DataFrame:
    """Check each contract's expiry against its send date and ``as_of``, parsing dates leniently."""
    df = read_table(spark, data_dir, "contract_rows")
    result_columns = ["status", "failed_rules"]
    return annotate(
        df, RuleSet.from_sql(conditions).for_table(df, as_of), *result_columns
    ).selectExpr(
        *LINEAGE_COLUMNS,
        f"{loose_date_sql('contractexpdate')} AS expiry_date",
        "to_date(sent_at) AS sent_day",
        *result_columns,
    )


def normalize_and_revalidate(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Clean the contracts and return the changed rows with their status before and after."""
    contracts = _read_contracts(spark, data_dir)
    return revalidate(
        contracts, build_contract_rules(as_of), contract_cleaning_exprs()
    ).distinct()


def _read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_rows").select(
        *LINEAGE_COLUMNS, *CONTRACT_FIELDS
    )


def _number_invalid_rows_by_name(
    spark: SparkSession, data_dir: str, as_of: date, group: list[str]
) -> DataFrame:
    order_by = ["empname", *LINEAGE_COLUMNS]
    invalid_df = _read_contracts(spark, data_dir).filter(
        build_contract_rules(as_of).any_false()
    )
    numbered = number_rows(invalid_df.select(*group, *order_by), order_by, group, "rnk")
    return numbered.select(*group, "rnk", *order_by)
