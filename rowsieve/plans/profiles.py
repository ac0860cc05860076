"""Data profiling reports on the contract data, used to choose rules and thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import CONTRACT_FIELDS, build_contract_rules
from rowsieve.functions.dates import parse_strict_date
from rowsieve.operators.discovery import DiscoveryResult, discover_rules
from rowsieve.operators.drift import monthly_drift
from rowsieve.operators.joins import join_lookup
from rowsieve.operators.nested import explode_children
from rowsieve.operators.profile import (
    as_rule_catalog,
    histogram_quantiles,
    profile_columns,
    profile_formats,
    suggest_constraints,
)
from rowsieve.operators.rule_stats import frequent_failures, sample_by_key
from rowsieve.operators.suite import compute_metrics
from rowsieve.plans.common import LAST_MONTH, REPORTING_DAY, read_senders
from rowsieve.sources.outputs import run_concurrently, write_output
from rowsieve.sources.scratch import checkpoint, scratch_folder
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, distinctness, lengths and mode of each contract field."""
    return profile_columns(
        read_table(spark, data_dir, "contract_rows"), CONTRACT_FIELDS
    )


def value_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of the date, number and code columns."""
    contracts = read_table(spark, data_dir, "contract_rows")
    return profile_formats(contracts, ["contractexpdate", "empno", "id", "code"])


def sampled_compliance_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    fraction: float = 0.1,
) -> DataFrame:
    """Estimate rule compliance from a deterministic sample, as a quick check before a full run."""
    contracts = read_table(spark, data_dir, "contract_rows").drop("sent_at")
    sample = sample_by_key(contracts, LINEAGE_COLUMNS, fraction).distinct()
    return compute_metrics(sample, build_contract_rules(as_of)).selectExpr(
        "rule_no", "n_rows AS sample_rows", "compliance AS estimate"
    )


def approx_expiry_quantiles(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute quantiles of the days until contract expiry for each sender.

    Dates have bounded cardinality, so a histogram replaces a quantile sketch and the results are
    exact. Values are collected into one array per file and partition before the sender join,
    which reduces the number of rows to join.
    """
    days_left = F.datediff(parse_strict_date(F.col("contractexpdate")), F.lit(as_of))
    days_by_partition = (
        read_table(spark, data_dir, "contract_rows")
        .select(
            "file_id",
            F.spark_partition_id().alias("task"),
            days_left.alias("days_left"),
        )
        .groupBy("file_id", "task")
        .agg(F.collect_list("days_left").alias("days"))
    )
    histogram = (
        join_lookup(days_by_partition, read_senders(spark, data_dir), ["file_id"])
        .select("sender", F.explode("days").alias("days_left"))
        .groupBy("sender", "days_left")
        .count()
    )
    return histogram_quantiles(histogram, "sender", "days_left", percents).selectExpr(
        "sender", "pct", "total AS n_dates", "days_left"
    )


def frequent_bad_values(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    min_share: float = 0.01,
) -> DataFrame:
    """Find the values, such as placeholders, that cause a large share of each rule's failures.

    The name rule is excluded because only null can fail it.
    """
    contracts = read_table(spark, data_dir, "contract_rows")
    frequent_values = frequent_failures(
        contracts, build_contract_rules(as_of), min_share
    )
    return frequent_values.filter("rule_no > 1").withColumnRenamed(
        "n_rows", "approx_rows"
    )


def suggested_constraints(
    spark: SparkSession,
    data_dir: str,
    test_from: date = LAST_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Suggest completeness and length constraints, using a time-based train/test split.

    The suggestions are also written as SQL rules to a ``rules`` table with the rule catalog
    schema.
    """
    contracts = read_table(spark, data_dir, "contract_rows")
    is_training = F.col("sent_at") < F.lit(test_from)
    suggestions = checkpoint(
        suggest_constraints(contracts, CONTRACT_FIELDS, is_training)
    )
    output_dir = output or scratch_folder(spark, "suggested-rules")
    write_output(
        output_dir,
        {"rules": as_rule_catalog(suggestions, CONTRACT_FIELDS, "suggested")},
    )
    return suggestions


def cross_column_rule_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Discover two-column SQL rules that hold for nearly all contract, employee or child rows.

    Writes the ``proposals`` and ``lookups`` tables, which a ``DiscoveryResult`` uses to validate
    rows.
    """
    contracts = read_table(spark, data_dir, "contract_rows").drop("sent_at")
    records = read_table(spark, data_dir, "employee_records").drop("sent_at")
    # Deduplicate, or loader retries would suggest functional dependencies between all columns.
    tables = {
        "contract_rows": contracts.distinct(),
        "employee_records": records.drop("key_list").distinct(),
        "employee_records.key_list": explode_children(
            records, "key_list", LINEAGE_COLUMNS
        ).distinct(),
    }

    def discover(df: DataFrame) -> DiscoveryResult:
        return discover_rules(df, df.drop(*LINEAGE_COLUMNS, "child_no").columns)

    def union_with_table_name(dfs: list[DataFrame]) -> DataFrame:
        names = [F.lit(name).alias("table_name") for name in tables]
        return reduce(
            DataFrame.union, [df.select(name, "*") for name, df in zip(names, dfs)]
        )

    results = run_concurrently(spark, [partial(discover, df) for df in tables.values()])
    outputs = {
        "proposals": union_with_table_name([result.proposals for result in results]),
        "lookups": union_with_table_name([result.lookups for result in results]),
    }
    return write_output(output or scratch_folder(spark, "discovered-rules"), outputs)[
        "proposals"
    ]


def value_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each sender's units, codes and expiry dates."""
    contracts = (
        read_table(spark, data_dir, "contract_rows")
        .filter(F.col("sent_at").isNotNull())
        .select(
            *(*LINEAGE_COLUMNS, "id", "code"),
            F.trunc("sent_at", "month").alias("sent_month"),
            parse_strict_date(F.col("contractexpdate")).alias("ends"),
        )
        .distinct()
    )
    return monthly_drift(
        join_lookup(contracts, read_senders(spark, data_dir), ["file_id"]),
        by="sender",
        month="sent_month",
        categories={"id": F.col("id"), "code": F.col("code")},
        dates={"contractexpdate": F.col("ends")},
    )
