"""Post-validation processing of contract rows: publishing, upserts, review and expiry.

Given the ``output`` directory of a previous run, a report resumes from the tables stored there.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.feeds import CONTRACT_FIELDS, RECENCY_COLUMNS, build_contract_rules
from rowsieve.functions.dates import parse_strict_date
from rowsieve.jobs import expiry
from rowsieve.jobs.metric_history import update_history
from rowsieve.jobs.publishing import publish_files, read_published_rows
from rowsieve.jobs.quarantine import read_quarantine_cases, process_quarantine
from rowsieve.jobs.review_queue import score_quarantine
from rowsieve.jobs.upsert import UpsertTable, upsert_files
from rowsieve.operators.ordering import with_next_event
from rowsieve.plans.common import LAST_MONTH, REPORTING_DAY
from rowsieve.rules import INVALID, VALID
from rowsieve.sources.scratch import scratch_folder
from rowsieve.sources.store import StepStore
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_table


def file_publish_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Publish files that pass validation; return each file's decision and published row count."""
    store = StepStore(spark, output or scratch_folder(spark, "publishing"))
    contracts_df = read_table(spark, data_dir, "contract_rows")
    publish_files(
        store,
        contracts_df,
        read_table(spark, data_dir, "feed_files"),
        build_contract_rules(as_of),
    )
    counts_df = (
        read_published_rows(store)
        .groupBy("file_id")
        .agg(F.count("*").alias("published_rows"))
    )
    decisions_df = store.latest("decisions").drop("step")
    return decisions_df.join(counts_df, "file_id", "left").fillna({"published_rows": 0})


def valid_contract_upsert(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Upsert each month's valid rows into the current contracts table and return that table."""
    store = StepStore(spark, output or scratch_folder(spark, "current-contracts"))
    current_df = upsert_files(
        UpsertTable(store, keys=["empno"], recency=RECENCY_COLUMNS),
        read_table(spark, data_dir, "contract_rows"),
        read_table(spark, data_dir, "feed_files"),
        build_contract_rules(as_of),
    )
    return current_df.select(
        "empno", "empname", "contractexpdate", "id", "code", *RECENCY_COLUMNS
    )


def quarantine_fix_revalidation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    output: str | None = None,
) -> DataFrame:
    """Apply corrections and return each quarantined row as released, waived, rejected or held."""
    store = StepStore(spark, output or scratch_folder(spark, "quarantine"))
    contracts_df = read_table(spark, data_dir, "contract_rows")
    reviews_df = read_table(spark, data_dir, "row_reviews")
    process_quarantine(
        store, contracts_df, reviews_df, build_contract_rules(as_of), CONTRACT_FIELDS
    )
    return read_quarantine_cases(store).select(
        *LINEAGE_COLUMNS, *CONTRACT_FIELDS, "outcome"
    )


def quarantine_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compute the time from each invalid row to the next valid row with the same ``empno``."""
    validated_df = (
        read_table(spark, data_dir, "contract_rows")
        .select(
            *LINEAGE_COLUMNS,
            "empno",
            "sent_at",
            build_contract_rules(as_of).all_true().alias("is_valid"),
        )
        .dropna()
    )
    invalid_df = with_next_event(
        validated_df, ["empno"], "sent_at", "is_valid", "resolved_at"
    )
    return (
        invalid_df.drop("is_valid")
        .distinct()
        .withColumn(
            "wait_seconds", (F.col("resolved_at") - F.col("sent_at")).cast("bigint")
        )
    )


def review_reject_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    learn_until: date = LAST_MONTH,
) -> DataFrame:
    """Predict each quarantined row's rejection probability with a model trained on past reviews."""
    reviews_df = read_table(spark, data_dir, "row_reviews")
    return score_quarantine(
        read_table(spark, data_dir, "contract_rows"),
        reviews_df.filter(F.col("reviewed_at") < F.lit(learn_until)),
        read_table(spark, data_dir, "feed_files"),
        as_of,
    )


def incremental_compliance(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    first_run_until: date = LAST_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Build the daily compliance history from earlier files, then add the rest incrementally."""
    store = StepStore(spark, output or scratch_folder(spark, "compliance-history"))
    contracts_df = read_table(spark, data_dir, "contract_rows")
    registry_df = read_table(spark, data_dir, "feed_files")
    rules = build_contract_rules(as_of)
    update_history(
        store,
        contracts_df,
        registry_df.filter(F.col("arrived_at") < F.lit(first_run_until)),
        rules,
    )
    return update_history(store, contracts_df, registry_df, rules)


def expired_contract_sweep(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORTING_DAY,
    sweep_days: Sequence[date] = (date(2025, 8, 1), date(2025, 9, 1)),
    output: str | None = None,
) -> DataFrame:
    """Expire contracts on each sweep day and return the union of the valid and invalid tables."""
    store = StepStore(spark, output or scratch_folder(spark, "expiry"))
    contracts_df = read_table(spark, data_dir, "contract_rows")
    expiry_date = parse_strict_date(F.col("contractexpdate"))
    expiry.load_rows(
        store, contracts_df, build_contract_rules(as_of), expiry_date, as_of
    )
    for day in sweep_days:
        expiry.expire_rows(store, day)

    valid_df = expiry.read_valid_rows(store).withColumn("status", F.lit(VALID))
    invalid_df = expiry.read_invalid_rows(store).withColumn("status", F.lit(INVALID))
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).select(
        *LINEAGE_COLUMNS, "contractexpdate", "status", "invalid_since"
    )
