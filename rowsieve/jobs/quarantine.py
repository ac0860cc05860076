"""Quarantine rows that are not valid, and resolve them by applying review decisions.

The store keeps a snapshot of ``quarantine`` and appends to ``accepted`` and ``rejected``. A row
moves between tables in a single commit, so reruns are idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.rules import RuleSet
from rowsieve.sources.scratch import checkpoint
from rowsieve.sources.store import StepStore
from rowsieve.sources.tables import LINEAGE_COLUMNS

# The outcomes routed to each table.
_OUTCOMES_BY_TABLE = {
    "quarantine": ("held",),
    "accepted": ("released", "waived"),
    "rejected": ("rejected",),
}


def apply_reviews(
    df: DataFrame, reviews: DataFrame, rules: RuleSet, fields: Sequence[str]
) -> DataFrame:
    """Apply the latest fix to each of ``fields`` and add an ``outcome`` column.

    A row is ``rejected`` or ``waived`` if that is its latest review decision. Otherwise it is
    ``released`` if it now passes all rules, and ``held`` if not.
    """
    review_order = F.struct("reviewed_at", "review_id")

    def get_latest_fix(field: str) -> Column:
        is_fix = (F.col("decision") == "fix") & (F.col("field_name") == field)
        # Wrap the value in a struct to distinguish a fix that sets null from no fix.
        return F.max_by(F.struct("new_value"), F.when(is_fix, review_order)).alias(
            field
        )

    def apply_fix(field: str) -> Column:
        fix = F.col("_fixes")[field]
        return F.when(fix.isNotNull(), fix["new_value"]).otherwise(F.col(field))

    latest_reviews = reviews.groupBy(*LINEAGE_COLUMNS).agg(
        F.max_by("decision", review_order).alias("_decision"),
        F.struct(*map(get_latest_fix, fields)).alias("_fixes"),
    )
    outcome = (
        F.when(F.col("_decision") == "reject", "rejected")
        .when(F.col("_decision") == "waive", "waived")
        .when(rules.all_true(), "released")
        .otherwise("held")
    )
    return (
        df.join(latest_reviews, list(LINEAGE_COLUMNS), "left")
        .withColumns({field: apply_fix(field) for field in fields})
        .select(*df.columns, outcome.alias("outcome"))
    )


def process_quarantine(
    store: StepStore,
    df: DataFrame,
    reviews: DataFrame,
    rules: RuleSet,
    fields: Sequence[str],
) -> None:
    """Quarantine new rows that are not valid, then apply reviews to all quarantined rows."""
    quarantine_df = df.filter(rules.not_valid()).distinct()
    if "quarantine" in store:
        new_df = quarantine_df.join(
            read_quarantine_cases(store), list(LINEAGE_COLUMNS), "anti"
        )
        quarantine_df = store.latest("quarantine").drop("outcome").unionByName(new_df)
    reviewed_df = checkpoint(apply_reviews(quarantine_df, reviews, rules, fields))
    store.commit(
        "review",
        {
            name: reviewed_df.filter(F.col("outcome").isin(*outcomes))
            for name, outcomes in _OUTCOMES_BY_TABLE.items()
        },
    )


def read_quarantine_cases(store: StepStore) -> DataFrame:
    """Read the current state of every row that was ever quarantined, without duplicates."""
    resolved_dfs = [store.accumulated("accepted"), store.accumulated("rejected")]
    return reduce(DataFrame.unionByName, resolved_dfs, store.latest("quarantine"))
