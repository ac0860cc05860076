"""Streaming reports on the feeds. Each processes all available data and returns the result.

Given the ``output`` directory of an earlier run, a stream resumes with the unprocessed files.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rowsieve.feeds import (
    CONTRACT_FIELDS,
    EMPLOYEE_NESTING,
    EMPLOYEE_SCHEMA,
    build_contract_rules,
)
from rowsieve.plans.common import REPORTING_DAY
from rowsieve.sources.scratch import scratch_folder
from rowsieve.sources.tables import LINEAGE_COLUMNS, stream_table
from rowsieve.streaming.monitors import (
    monitor_bursts,
    monitor_compliance,
    monitor_duplicates,
)
from rowsieve.streaming.routing import route_json_lines, route_rows


def stream_contract_split(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Route each contract row exactly once to the valid, invalid or unknown output."""
    contracts = stream_table(spark, data_dir, "contract_rows")
    job = route_rows(
        contracts,
        build_contract_rules(as_of),
        output or scratch_folder(spark, "routing"),
    )
    return job.catch_up().select(
        *LINEAGE_COLUMNS, *CONTRACT_FIELDS, "status", "failed_rules"
    )


def stream_daily_compliance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Compute each rule's compliance per send date, with an alert on low-compliance days."""
    contracts = stream_table(spark, data_dir, "contract_rows")
    output_dir = output or scratch_folder(spark, "daily-compliance")
    metrics = monitor_compliance(
        contracts, build_contract_rules(as_of), output_dir
    ).catch_up()
    return metrics.select(
        "sent_day", "rule_no", "n_rows", "n_passed", "compliance", "alert"
    )


def stream_duplicate_employees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find employee IDs that appear in more than one record."""
    records = stream_table(spark, data_dir, "employee_records")
    output_dir = output or scratch_folder(spark, "duplicates")
    return monitor_duplicates(records, "empid", output_dir).catch_up()


def stream_nested_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each employee JSON line based only on its own child records."""
    lines = stream_table(spark, data_dir, "employee_json_lines")
    output_dir = output or scratch_folder(spark, "json-routing")
    routed = route_json_lines(
        lines, EMPLOYEE_SCHEMA, EMPLOYEE_NESTING, output_dir
    ).catch_up()
    return routed.selectExpr(
        *LINEAGE_COLUMNS, "EmpID AS empid", "status", "failed_rules"
    )


def stream_failure_bursts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Group each unit's invalid rows into bursts, so that an incident raises only one alert."""
    contracts = stream_table(spark, data_dir, "contract_rows")
    output_dir = output or scratch_folder(spark, "bursts")
    return monitor_bursts(
        contracts, build_contract_rules(as_of), "id", output_dir
    ).catch_up()
