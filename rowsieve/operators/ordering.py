"""Sorting and window calculations for groups that may be too large for a single task.

A SQL window processes each group in one task, or the whole table if it is unpartitioned. These
operators instead use range partitions of roughly equal size, so a large group spans many of them.
State from preceding partitions is carried over through a summary with one row per group and range.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowsieve.functions.columns import quoted_column_names
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import checkpoint, scratch_table

ROWS_PER_BLOCK = 100_000

_RANGE_KEYS = ["_group", "_range"]


def sort_rows(rows: DataFrame, *order: str) -> DataFrame:
    """Sort like ``orderBy``, but spread rows with equal sort keys across tasks to avoid skew."""
    return rows.orderBy(*order, F.spark_partition_id())


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Assign consecutive 1-based row numbers within each group, ascending with nulls first.

    Null keys form their own group. Rows that tie on ``order`` get consecutive numbers.
    """
    return _number_across_ranges(_sort_into_ranges(rows, group, order), name)


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``block_start`` with ``line_no`` in the unmodified output of ``read_lines``.

    The blocks a file is read in are already sorted ranges, so the lines need no sorting.
    """
    ranged_df = lines.withColumnRenamed("block_start", "_range").withColumns(
        {"_group": F.col("file_id"), "_place": F.monotonically_increasing_id()}
    )
    return _number_across_ranges(scratch_table(ranged_df), "line_no")


def with_trailing_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    n_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns from ``build_columns``, over up to ``n_rows`` preceding rows in each group.

    Groups are split into overlapping blocks, each including the last rows of the previous block.
    """
    block_size = max(ROWS_PER_BLOCK, n_rows)
    row_block = F.expr(f"(_row_no - 1) DIV {block_size}")
    last_block = F.expr(f"(_row_no - 1 + {n_rows}) DIV {block_size}")
    window = (
        Window.partitionBy(*group, "_block").orderBy("_row_no").rowsBetween(-n_rows, -1)
    )
    return (
        number_rows(rows, order, group, "_row_no")
        .withColumn("_block", F.explode(F.sequence(row_block, last_block)))
        .withColumns(dict(build_columns(window)))
        .filter(F.col("_block") == row_block)
        .drop("_row_no", "_block")
    )


def with_next_event(
    rows: DataFrame, group: Sequence[str], time_col: str, is_event_col: str, name: str
) -> DataFrame:
    """Return the non-event rows, each with the time of the first strictly later event in its group.

    ``time_col`` and the boolean column ``is_event_col`` must not contain nulls.
    """
    # Sort by time descending, with events last on ties, so preceding events are strictly later.
    order = [F.col(time_col).desc(), F.col(is_event_col)]
    event_time = F.when(F.col(is_event_col), F.col(time_col))
    ranged_df = _sort_into_ranges(rows, group, order)

    summary_df = ranged_df.groupBy(*_RANGE_KEYS).agg(
        F.min(event_time).alias("earliest")
    )
    carryover_df = summary_df.select(
        *_RANGE_KEYS,
        F.min("earliest").over(_preceding_ranges_window()).alias("_carried"),
    )
    # At most one row per range is broadcast: only its first group can start in an earlier range.
    carryover_df = F.broadcast(carryover_df.filter(F.col("_carried").isNotNull()))

    running_window = (
        Window.partitionBy(*_RANGE_KEYS)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.withColumn("_nearby", F.min(event_time).over(running_window))
        .filter(~F.col(is_event_col))
        .join(carryover_df, _RANGE_KEYS, "left")
        .select(*quoted_column_names(rows), F.least("_nearby", "_carried").alias(name))
    )


def _sort_into_ranges(
    rows: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort; add ``_group``, ``_range`` and ``_place`` (consecutive per range).

    Range boundaries are sampled, so the result is checkpointed to keep them the same for all
    consumers. The input partition ID breaks ties, so a skewed key can span several ranges.
    """
    sorted_df = (
        rows.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*group, *order, "_source")
        .sortWithinPartitions(*group, *order)
    )
    return checkpoint(
        sorted_df.select(
            *quoted_column_names(rows),
            (F.struct(*group) if group else F.lit(0)).alias("_group"),
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_place"),
        )
    )


def _number_across_ranges(ranged_df: DataFrame, name: str) -> DataFrame:
    summary_df = ranged_df.groupBy(*_RANGE_KEYS).agg(
        F.count("*").alias("size"), F.min("_place").alias("start")
    )
    n_preceding = F.coalesce(F.sum("size").over(_preceding_ranges_window()), F.lit(0))
    offsets_df = summary_df.select(
        *_RANGE_KEYS, (n_preceding - F.col("start") + 1).alias("_shift")
    )
    return (
        join_lookup(ranged_df, checkpoint_with_size(offsets_df), _RANGE_KEYS, "inner")
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop(*_RANGE_KEYS, "_place", "_shift")
    )


def _preceding_ranges_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
