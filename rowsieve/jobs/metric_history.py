"""Incrementally update a daily history of compliance metrics as files arrive.

Each run commits the ``files`` it scored together with the new ``history``, so every file is scored
and counted exactly once across reruns and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.operators.joins import (
    SizedDataFrame,
    checkpoint_with_size,
    join_lookup,
    estimate_total_bytes,
)
from rowsieve.operators.suite import count_passes, explode_rule_metrics
from rowsieve.rules import RuleSet
from rowsieve.sources.scratch import checkpoint_observed
from rowsieve.sources.store import StepStore


def update_history(
    store: StepStore, df: DataFrame, file_registry: DataFrame, rules: RuleSet
) -> DataFrame:
    """Score the unprocessed files in ``file_registry`` and return the stored history.

    The history has one row per ``arrival_day`` and ``rule_no`` with that day's ``n_rows`` and
    ``n_passed``, and the cumulative ``running_compliance`` through that day. A file whose rows have
    not been loaded yet stays pending for a later run.
    """
    file_scores = checkpoint_with_size(score_new_files(store, df, file_registry, rules))
    if "history" in store and not file_scores.n_rows:
        return store.latest("history")

    daily_metrics = explode_rule_metrics(file_scores.rows, rules).select(
        "arrival_day", "rule_no", "n_rows", "n_passed"
    )
    if "history" in store:
        daily_metrics = daily_metrics.union(
            store.latest("history").select(*daily_metrics.columns)
        )

    cumulative_window = Window.partitionBy("rule_no").orderBy("arrival_day")
    running_compliance = F.sum("n_passed").over(cumulative_window) / F.sum(
        "n_rows"
    ).over(cumulative_window)
    history = (
        daily_metrics.groupBy("arrival_day", "rule_no")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_passed").alias("n_passed"))
        .withColumn("running_compliance", running_compliance)
    )
    store.commit("score", {"files": file_scores.rows, "history": history})
    return store.latest("history")


def score_new_files(
    store: StepStore, df: DataFrame, file_registry: DataFrame, rules: RuleSet
) -> DataFrame:
    """Run ``count_passes`` for each file not yet in the store. Only the counts are shuffled."""
    files = file_registry.select(
        "file_id", F.to_date("arrived_at").alias("arrival_day")
    )
    if "files" in store:
        files = files.join(store.accumulated("files"), "file_id", "anti")
    files, stats = checkpoint_observed(
        files,
        n_rows=F.count("*"),
        n_bytes=estimate_total_bytes(files),
        first_id=F.min("file_id"),
        last_id=F.max("file_id"),
    )
    # Predicate pushdown on the ID range skips row groups that contain only older files.
    candidates_df = df.filter(
        F.col("file_id").between(stats["first_id"], stats["last_id"])
    )
    new_files = SizedDataFrame(files, stats["n_rows"], stats["n_bytes"])
    if new_files.is_small:
        candidates_df = join_lookup(candidates_df, new_files, ["file_id"], "semi")
    return count_passes(candidates_df, rules, ["file_id"]).join(files, "file_id")
