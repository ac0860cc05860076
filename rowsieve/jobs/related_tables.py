"""Split related tables together, preserving referential integrity among the accepted rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    quoted_column_names,
    quoted,
    require_no_column_conflicts,
)
from rowsieve.operators.joins import SizedDataFrame, checkpoint_with_size, join_lookup
from rowsieve.rules import VALID, RuleSet
from rowsieve.sources.filesystem import Location
from rowsieve.sources.outputs import Output, write_output

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Quarantine reasons other than a row's own validation status.
ORPHAN = "orphan"
PARENT = "parent"

_VERDICT_COLUMNS = ("reason", "cause_table", "cause_key")


@dataclass(frozen=True)
class RelatedTable:
    """A table with its validation rules and an optional foreign key to a parent table.

    Attributes:
        rows: The table's data.
        rules: The row-level validation rules.
        key: The key column. It must be unique if another table references this one.
        parent: The name of the parent table, if any.
        reference: The foreign key column that references the parent table's key.
    """

    rows: DataFrame
    rules: RuleSet
    key: str
    parent: str | None = None
    reference: str | None = None


@dataclass(frozen=True)
class RelatedSplitResult:
    """The output of ``split_related``, with input, accepted and quarantined counts per table."""

    output: Output
    counts: Mapping[str, Mapping[str, int]]

    def accepted(self, table_name: str) -> DataFrame:
        """Return a table's accepted rows with their original columns."""
        return (
            self.output[table_name]
            .filter(F.col("side") == ACCEPTED)
            .drop("side", *_VERDICT_COLUMNS)
        )

    def quarantined(self, table_name: str) -> DataFrame:
        """Return a table's quarantined rows with ``reason``, ``cause_table`` and ``cause_key``."""
        return self.output[table_name].filter(F.col("side") == QUARANTINED).drop("side")


def split_related(
    tables: Mapping[str, RelatedTable], output_path: str
) -> RelatedSplitResult:
    """Write each table once, partitioned by ``side``, and commit all tables atomically.

    A row is quarantined for the first reason that applies: ``invalid`` or ``unknown`` by its rules,
    ``orphan`` if its foreign key has no match, or ``parent`` if its parent row is quarantined. The
    root cause is the row itself or, for ``parent``, the nearest ancestor with a different reason.
    ``cause_key`` holds that row's key as a string.
    """
    dependencies = {
        name: [table.parent] if table.parent else [] for name, table in tables.items()
    }
    parent_names = {table.parent for table in tables.values() if table.parent}
    if missing := parent_names - tables.keys():
        raise ValueError(f"the tables {sorted(missing)} are referred to but not given")

    parent_lookups = {}
    validated_tables = {}
    observations = {name: Observation() for name in tables}
    for name in TopologicalSorter(dependencies).static_order():
        table = tables[name]
        Location(table.rows.sparkSession, output_path).require_absent()
        validated_df = _validate_table(name, table, parent_lookups.get(table.parent))
        if name in parent_names:
            lookup_df = validated_df.select(
                quoted(table.key), F.struct(*_VERDICT_COLUMNS)
            )
            parent_lookups[name] = checkpoint_with_size(
                lookup_df.toDF("_reference", "_parent")
            )
        is_accepted = F.col("reason").isNull()
        validated_tables[name] = validated_df.observe(
            observations[name],
            F.count("*").alias("n_input"),
            F.count_if(is_accepted).alias("n_accepted"),
            F.count("reason").alias("n_quarantined"),
        ).withColumn("side", F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED))

    output = write_output(output_path, validated_tables, dict.fromkeys(tables, "side"))
    counts = {name: observation.get for name, observation in observations.items()}
    log.info("Rows: %s", counts)
    return RelatedSplitResult(output, counts)


def _validate_table(
    name: str, table: RelatedTable, parent_lookup: SizedDataFrame | None
) -> DataFrame:
    require_no_column_conflicts(table.rows.columns, [*_VERDICT_COLUMNS, "side"])
    df = table.rows
    reason = F.nullif(table.rules.status(), F.lit(VALID))
    cause_exprs = {
        "cause_table": F.lit(name),
        "cause_key": F.col(quoted(table.key)).cast("string"),
    }
    if parent_lookup:
        keyed_df = df.withColumn("_reference", F.col(quoted(table.reference)))
        df = join_lookup(keyed_df, parent_lookup, ["_reference"])
        parent = F.col("_parent")
        referential_reason = F.when(parent.isNull(), ORPHAN).when(
            parent["reason"].isNotNull(), PARENT
        )
        reason = F.coalesce(reason, referential_reason)
        cause_exprs = {
            col_name: F.when(F.col("reason") == PARENT, parent[col_name]).otherwise(
                expr
            )
            for col_name, expr in cause_exprs.items()
        }
    cause_columns = [
        F.when(F.col("reason").isNotNull(), expr).alias(col_name)
        for col_name, expr in cause_exprs.items()
    ]
    return df.withColumn("reason", reason).select(
        *quoted_column_names(table.rows), "reason", *cause_columns
    )
