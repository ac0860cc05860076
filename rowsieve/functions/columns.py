"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the DataFrame's column names as quoted identifiers."""
    return [quoted(name) for name in df.columns]


def require_no_column_conflicts(
    existing_cols: Iterable[str], new_cols: Iterable[str]
) -> None:
    """Raise ``ValueError`` if a new column name collides with an existing one, ignoring case."""
    conflicts = {name.lower() for name in existing_cols} & {
        name.lower() for name in new_cols
    }
    if conflicts:
        raise ValueError(
            f"the input already has the columns {sorted(conflicts)}; rename them first"
        )


def sql_string_literal(value: str) -> str:
    """Return a SQL string literal, escaping ``${name}`` to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given SQL type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sql_array(exprs: Iterable[str], element_type: str) -> Column:
    """Build an array from SQL expressions. One SQL string is much faster to build than many Columns."""
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<{element_type}>)")


def count_per_condition(conditions: Iterable[str]) -> Column:
    """Return an aggregate expression that counts the rows matching each SQL condition."""
    return sql_array(
        [f"count(if({condition}, 1, NULL))" for condition in conditions], "bigint"
    )


def stack(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into the given rows."""
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def compute_once(column: Column) -> Column:
    """Wrap an expensive column so it is evaluated once per row, in the projection that selects it.

    Catalyst inlines an ordinary column's expression into every downstream filter that references
    it, but never inlines one that depends on the nondeterministic partition id.
    """
    return F.when(F.spark_partition_id() >= 0, column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def keys_not_null(keys: Iterable[str]) -> Column:
    """Return whether all key columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def three_valued_and(condition: Column) -> Column:
    """Aggregate with three-valued AND: false if any is false, else null if any is null, else true."""
    min_rank = F.min(F.coalesce(condition.cast("int") * 2, F.lit(1)))
    return F.when(min_rank != 1, min_rank == 2)


def weighted_count_if(condition: Column) -> Column:
    """Compute ``count_if`` over pre-aggregated rows, weighted by their ``count`` column."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
