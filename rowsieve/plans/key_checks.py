"""Reports on key uniqueness, conflicting duplicates and entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import EMPLOYEE_COLUMNS, RECENCY_COLUMNS
from rowsieve.functions.columns import keys_not_null
from rowsieve.functions.text import ascii_lower
from rowsieve.operators.keys import (
    compare_by_key,
    find_key_conflicts,
    get_latest_records,
    with_key_count,
)
from rowsieve.operators.links import clusters_by_shared_value
from rowsieve.operators.near_matches import find_near_matches
from rowsieve.plans.common import read_senders
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_table

# HyperLogLog sketches with 2 ** 15 registers have a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def contract_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract row's key counts and uniqueness for ``empno`` and ``(empno, id)``."""
    keys_df = read_table(spark, data_dir, "contract_rows").select(
        *LINEAGE_COLUMNS, "empno", "id"
    )
    counted_df = with_key_count(keys_df, ["empno"], "empno_count")
    return with_key_count(
        counted_df, ["empno", "id"], "pair_count", among=keys_df
    ).withColumns(
        {
            "empno_unique": F.col("empno_count") == 1,
            "pair_unique": F.col("pair_count") == 1,
        }
    )


def approx_key_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of ``empno`` and ``(empno, id)`` per sender.

    Only small per-file HyperLogLog sketches are shuffled, never the keys themselves.
    """
    keys = {"distinct_empno": ["empno"], "distinct_pairs": ["empno", "id"]}

    def build_sketch(columns: list[str]) -> Column:
        # Hash the keys first because sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(keys_not_null(columns), F.xxhash64(*columns)), _SKETCH_BITS
        )

    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in keys
    ]
    return (
        read_table(spark, data_dir, "contract_rows")
        .groupBy("file_id")
        .agg(
            F.count("empno").alias("n"),
            *[build_sketch(key).alias(name) for name, key in keys.items()],
        )
        .join(read_senders(spark, data_dir), "file_id", "left")
        .groupBy("sender")
        .agg(F.sum("n").alias("n_keyed"), *estimates)
    )


def distinct_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate employee records, comparing the child array too, and count their occurrences."""
    records_df = read_table(spark, data_dir, "employee_records")
    return records_df.groupBy(*EMPLOYEE_COLUMNS).agg(F.count("*").alias("copies"))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting fields and the record to keep for each duplicate employee id."""
    records_df = read_table(spark, data_dir, "employee_records")
    value_columns = [column for column in EMPLOYEE_COLUMNS if column != "empid"]
    return find_key_conflicts(
        records_df, "empid", value_columns, LINEAGE_COLUMNS, RECENCY_COLUMNS
    ).select(
        "empid",
        "n_records",
        "conflicts",
        *[F.col("keep")[c].alias(f"keep_{c}") for c in LINEAGE_COLUMNS],
    )


def flat_nested_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees missing from one feed, or whose name or contract end differs between feeds."""

    def read_latest_by_empno(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table).filter(F.col("empno").isNotNull())
        normalized_df = df.withColumn("empno", F.col("empno").cast("string"))
        return get_latest_records(normalized_df, ["empno"], RECENCY_COLUMNS).selectExpr(
            "empno", "empname AS name", "contractexpdate AS date"
        )

    flat_df = read_latest_by_empno("contract_rows")
    nested_df = read_latest_by_empno("employee_records")
    finding = (
        F.when(~F.col("in_right"), "only_flat")
        .when(~F.col("in_left"), "only_nested")
        .otherwise("differs")
    )
    return compare_by_key(flat_df, nested_df, "empno").select(
        "empno", finding.alias("finding"), "name_differs", "date_differs"
    )


def employee_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each employee id to a cluster of ids connected by shared employee numbers."""
    records_df = read_table(spark, data_dir, "employee_records")
    return clusters_by_shared_value(records_df, "empid", "empno").selectExpr(
        "empid", "cluster_id", "n_members AS n_ids", "n_values AS n_numbers"
    )


def near_duplicate_employees(
    spark: SparkSession, data_dir: str, min_name_length: int = 8
) -> DataFrame:
    """Find id pairs with the same contract end and names within edit distance 1, ignoring case.

    Names shorter than ``min_name_length`` are excluded, as one edit can match a different person.
    """
    candidates_df = (
        read_table(spark, data_dir, "employee_records")
        .filter(F.length("empname") >= min_name_length)
        .withColumn("empname", ascii_lower(F.col("empname")))
    )
    pairs_df = find_near_matches(
        candidates_df, key="empid", block="contractexpdate", text="empname"
    )
    return pairs_df.toDF("empid_a", "empid_b", "distance")
