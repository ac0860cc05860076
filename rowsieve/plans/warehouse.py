"""Quality checks on typed warehouse tables: ``customer``, ``orders``, ``lineitem``, ``events``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.jobs.related_tables import RelatedTable, split_related
from rowsieve.jobs.table_split import write_by_status
from rowsieve.operators.joins import join_lookup
from rowsieve.operators.json_schemas import count_value_kinds
from rowsieve.operators.nested import Nesting, roll_up_verdicts
from rowsieve.operators.suite import (
    evaluate_constraints,
    compute_metrics,
    measure_uniqueness,
)
from rowsieve.rules import ERROR, VALID, Rule, RuleSet
from rowsieve.sources.scratch import scratch_folder
from rowsieve.sources.tables import read_table

LINEITEM_RULES = RuleSet.from_sql(
    [
        "l_returnflag IS NOT NULL",
        "l_shipdate >= TIMESTAMP_NTZ '1998-01-01 00:00:00'",
        "l_quantity <= 45 AND l_discount <= 0.08",
    ]
)

ORDER_LINES = Nesting(
    parent_key="l_orderkey",
    child_key="l_linenumber",
    row_rules=RuleSet.from_sql(
        [
            "l_quantity <= 45",
            "l_linestatus = 'O' OR (l_returnflag = 'R' AND l_linestatus = 'F')",
        ]
    ),
)

# Warehouse suite constraints. Those on orders and line items can reference the joined parent row.
CUSTOMER_CONSTRAINTS = RuleSet([Rule("c_name IS NOT NULL", name="customer_named")])
ORDER_CONSTRAINTS = RuleSet([Rule("c_custkey IS NOT NULL", name="order_has_customer")])
LINE_CONSTRAINTS = RuleSet(
    [
        Rule("o_orderkey IS NOT NULL", name="line_has_order"),
        Rule("l_shipdate >= o_orderdate", name="shipped_after_order"),
    ]
)


def lineitem_rule_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all line items partitioned by status, and return those that are not valid."""
    lines = read_table(spark, data_dir, "lineitem")
    written, _ = write_by_status(
        lines, LINEITEM_RULES, output or scratch_folder(spark, "lineitem")
    )
    return written.filter(F.col("status") != VALID).select(
        "l_orderkey", "l_linenumber", "l_partkey", "status", "failed_rules"
    )


def order_lines_rollup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line item validation results per order. Orders without line items are valid."""
    order_results = roll_up_verdicts(
        read_table(spark, data_dir, "lineitem"), ORDER_LINES
    )
    return (
        read_table(spark, data_dir, "orders")
        .join(order_results, F.col("o_orderkey") == F.col("l_orderkey"), "left")
        .selectExpr(
            "o_orderkey", "n_children AS n_lines", "n_invalid", "failed_rules", "status"
        )
        .fillna({"n_lines": 0, "n_invalid": 0, "failed_rules": "", "status": VALID})
    )


def cascading_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate customers, orders and line items together and list quarantined rows with causes."""
    # Table name -> (rule, key[, parent table, foreign key]).
    table_specs = {
        "customer": ("c_acctbal >= 0", "c_custkey"),
        "orders": ("o_totalprice <= 450000", "o_orderkey", "customer", "o_custkey"),
        "lineitem": ("l_quantity <= 45", "l_orderkey", "orders", "l_orderkey"),
    }
    tables = {
        name: RelatedTable(
            read_table(spark, data_dir, name), RuleSet.from_sql([rule]), *key_spec
        )
        for name, (rule, *key_spec) in table_specs.items()
    }
    result = split_related(tables, output or scratch_folder(spark, "related-tables"))

    def get_quarantined_rows(name: str) -> DataFrame:
        return result.quarantined(name).selectExpr(
            f"'{name}' AS table_name",
            f"bigint({tables[name].key}) AS row_key",
            f"int({'l_linenumber' if name == 'lineitem' else 'NULL'}) AS line_number",
            *("reason", "cause_table", "bigint(cause_key) AS cause_key"),
        )

    return reduce(DataFrame.union, map(get_quarantined_rows, tables))


def event_props_schema_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in ``props`` per event type, expecting an integer ``k``."""
    events = read_table(spark, data_dir, "events")
    return count_value_kinds(
        events, "props", by="event_type", expected={"k": "integer"}
    )


def warehouse_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one check over three tables: completeness, foreign keys, uniqueness and date order."""
    customers = read_table(spark, data_dir, "customer")
    orders = read_table(spark, data_dir, "orders")
    lines = read_table(spark, data_dir, "lineitem")
    customer_keys = customers.selectExpr("c_custkey AS o_custkey", "c_custkey")
    order_dates = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_orderkey", "o_orderdate"
    )
    metric_dfs = [
        compute_metrics(customers, CUSTOMER_CONSTRAINTS),
        compute_metrics(
            join_lookup(orders, customer_keys, ["o_custkey"]), ORDER_CONSTRAINTS
        ),
        compute_metrics(
            join_lookup(lines, order_dates, ["l_orderkey"]), LINE_CONSTRAINTS
        ),
        measure_uniqueness(lines, ORDER_LINES.keys, "line_key_unique"),
    ]

    metric_columns = ["constraint_name", "n_rows", "n_passed", "compliance"]
    metrics = reduce(
        DataFrame.union, [df.select(*metric_columns) for df in metric_dfs]
    ).withColumns(
        {
            "check_name": F.lit("warehouse"),
            "check_level": F.lit(ERROR),
            "min_ratio": F.lit(1.0),
        }
    )
    return evaluate_constraints(metrics).select(
        *metric_columns, "constraint_status", "check_status"
    )
