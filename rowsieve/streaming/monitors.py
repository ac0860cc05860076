"""Streaming data quality monitors that maintain a result table. Late data is never dropped."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.keys import get_latest_records
from rowsieve.operators.suite import compute_metrics
from rowsieve.rules import RuleSet
from rowsieve.sources.store import StepStore
from rowsieve.sources.tables import LINEAGE_COLUMNS
from rowsieve.streaming.runner import (
    StreamJob,
    deduplicate_stream,
    create_empty_df,
    write_to_store,
)


def monitor_compliance(
    df: DataFrame, rules: RuleSet, folder: str, min_percent: int = 90
) -> StreamJob:
    """Track each rule's compliance per ``sent_day``, setting ``alert`` below ``min_percent``.

    The state is one row of counters per day, so every micro-batch can rewrite the full table.
    """
    dated_df = df.filter(F.col("sent_at").isNotNull()).withColumn(
        "sent_day", F.to_date("sent_at")
    )
    metrics = compute_metrics(dated_df, rules, ["sent_day"]).withColumn(
        "alert", F.col("n_passed") * 100 < F.col("n_rows") * min_percent
    )
    store = StepStore(df.sparkSession, folder)

    def read_result() -> DataFrame:
        return store.latest("metrics") if store.steps else create_empty_df(metrics)

    writer = write_to_store(
        metrics, store, lambda label, batch: store.commit(label, {"metrics": batch})
    )
    return StreamJob(store.spark, folder, writer.outputMode("complete"), read_result)


def monitor_duplicates(df: DataFrame, key: str, folder: str) -> StreamJob:
    """Track keys that appear in more than one record, ignoring duplicates from loader retries.

    Each micro-batch appends its updated keys to the ``duplicates`` table, so a key is reported in
    the batch that contains its second record. The result has each key's latest ``n_records``,
    ``n_files``, ``first_sent_at`` and ``last_sent_at``.
    """
    # Emit each record twice: as is to count records, and with a null line number to count files.
    # Deduplication needs one small state row per occurrence; per-key sets could grow unbounded.
    line_no = F.col("line_no")
    occurrences = (
        df.filter(F.col(key).isNotNull())
        .withColumn("line_no", F.explode(F.array(line_no, F.lit(None))))
        .select(key, *LINEAGE_COLUMNS, "sent_at")
    )
    duplicates = (
        deduplicate_stream(occurrences, [key, *LINEAGE_COLUMNS])
        .groupBy(key)
        .agg(
            F.count(line_no).alias("n_records"),
            F.count_if(line_no.isNull()).alias("n_files"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .filter(F.col("n_records") > 1)
    )
    return _write_aggregate_updates(
        duplicates, "duplicates", [key], "n_records", folder
    )


def monitor_bursts(
    df: DataFrame,
    rules: RuleSet,
    key: str,
    folder: str,
    max_gap: timedelta = timedelta(minutes=30),
    min_rows: int = 5,
) -> StreamJob:
    """Detect bursts of at least ``min_rows`` invalid rows per key, with gaps up to ``max_gap``.

    The state is one row per key and tumbling window of length ``max_gap``, whose rows always share
    a burst. Each micro-batch appends its updated windows to the ``slots`` table, regardless of age.
    The result merges nearby windows, whose count is bounded by the time range even for hot keys.
    """
    time_window = F.window(
        "sent_at", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    window_counts = (
        df.filter(rules.any_false())
        .select(key, "sent_at")
        .dropna()
        .groupBy(key, time_window["start"].alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("n_rows"),
        )
    )
    job = _write_aggregate_updates(
        window_counts, "slots", [key, "slot"], "n_rows", folder
    )

    def read_bursts() -> DataFrame:
        return _merge_intervals(job.result(), key, max_gap).filter(
            F.col("n_rows") >= min_rows
        )

    return replace(job, result=read_bursts)


def _write_aggregate_updates(
    agg_df: DataFrame, table: str, keys: list[str], count_col: str, folder: str
) -> StreamJob:
    """Store each micro-batch's updated groups. The highest ``count_col`` marks the latest row."""
    store = StepStore(agg_df.sparkSession, folder)

    def keep_latest(updates: DataFrame) -> DataFrame:
        return get_latest_records(updates, keys, [count_col])

    def read_result() -> DataFrame:
        return keep_latest(
            store.accumulated(table) if store.steps else create_empty_df(agg_df)
        )

    writer = write_to_store(
        agg_df,
        store,
        lambda label, batch: store.append(label, table, batch, keep_latest),
    )
    return StreamJob(
        store.spark, folder, writer.outputMode("update"), read_result, large_state=True
    )


def _merge_intervals(intervals: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(key).orderBy("first_sent_at")
    prev_max_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "starts_anew", F.col("first_sent_at") > prev_max_end + F.lit(max_gap)
        )
        .withColumn("burst_no", F.count_if("starts_anew").over(window))
        .groupBy(key, "burst_no")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("burst_no")
    )
