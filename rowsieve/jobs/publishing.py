"""Publish a file's valid rows only if the file meets the quality threshold and is not superseded.

Each run commits its ``decisions`` and, in the same step, the ``rows`` of the files whose decision
is new or has changed. A decision references the step that contains the file's rows, so a file is
published or withdrawn atomically, and unchanged files are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.file_stats import count_lines_by_file
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.operators.split import annotate
from rowsieve.rules import VALID, RuleSet
from rowsieve.sources.store import StepStore

PUBLISHED = "published"
HELD = "held"
SUPERSEDED = "superseded"

_QUARANTINED = "quarantined"


def get_publish_decisions(
    df: DataFrame, file_registry: DataFrame, rules: RuleSet, min_valid_percent: int
) -> DataFrame:
    """Return ``n_rows``, ``n_valid`` and ``decision`` per file, ignoring duplicates from retries."""
    counts = count_lines_by_file(df, rules).selectExpr(
        "file_id", "n_valid + n_invalid + n_unknown AS n_rows", "n_valid"
    )
    superseded_files = (
        file_registry.filter(F.col("replaces_file_id") != F.col("file_id"))
        .selectExpr("replaces_file_id AS file_id", "true AS is_replaced")
        .distinct()
    )
    decision = (
        F.when(F.col("is_replaced"), SUPERSEDED)
        .when(F.col("n_valid") * 100 >= F.col("n_rows") * min_valid_percent, PUBLISHED)
        .otherwise(HELD)
    )
    return counts.join(superseded_files, "file_id", "left").select(
        *counts.columns, decision.alias("decision")
    )


def publish_files(
    store: StepStore,
    df: DataFrame,
    file_registry: DataFrame,
    rules: RuleSet,
    min_valid_percent: int = 80,
) -> None:
    """Compute the publish decision for every file in ``df`` and commit any changes atomically."""
    decisions = get_publish_decisions(df, file_registry, rules, min_valid_percent)
    is_rerun = "decisions" in store
    if is_rerun:
        decisions = decisions.subtract(store.latest("decisions").drop("step"))
    changes = checkpoint_with_size(
        decisions.withColumn("step", F.lit(len(store.steps)))
    )
    if is_rerun and not changes.n_rows:
        return

    active_decisions = changes.rows
    if is_rerun:
        active_decisions = active_decisions.union(
            store.latest("decisions").join(active_decisions, "file_id", "anti")
        )

    affected_df = join_lookup(df, changes, ["file_id"], "inner").filter(
        F.col("decision") != SUPERSEDED
    )
    deduplicated_df = affected_df.select(*df.columns, "decision", "step").distinct()
    should_publish = (F.col("decision") == PUBLISHED) & (F.col("status") == VALID)
    routed_df = annotate(deduplicated_df, rules).withColumn(
        "destination", F.when(should_publish, PUBLISHED).otherwise(_QUARANTINED)
    )
    store.commit(
        "publish",
        {"decisions": active_decisions, "rows": routed_df},
        {"rows": "destination"},
    )


def read_published_rows(store: StepStore) -> DataFrame:
    """Read the valid rows of the currently published files."""
    return _read_active_rows(store, PUBLISHED).drop("decision", "status", "error")


def read_quarantined_rows(store: StepStore) -> DataFrame:
    """Read all rows of held files and non-valid rows of published files, with validation results."""
    return _read_active_rows(store, _QUARANTINED)


def _read_active_rows(store: StepStore, destination: str) -> DataFrame:
    destination_df = store.accumulated("rows").filter(
        F.col("destination") == destination
    )
    active_decisions = store.latest("decisions").select("file_id", "step")
    return join_lookup(
        destination_df, active_decisions, ["file_id", "step"], "semi"
    ).drop("step", "destination")
