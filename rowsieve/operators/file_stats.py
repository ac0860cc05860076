"""File-level statistics: status counts and comparisons against earlier files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rowsieve.functions.columns import alias_columns
from rowsieve.operators.ordering import with_trailing_window
from rowsieve.operators.split import status_counts
from rowsieve.rules import RuleSet


def count_lines_by_file(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Return ``loaded_rows`` (including retries) and deduplicated status counts per ``file_id``.

    Each ``line_no`` maps to one bit of a 64-bit bitmap, so a retried line sets the same bit again.
    Bitmaps are shuffled instead of individual lines.
    """
    line_bit = F.expr("shiftleft(1L, int(line_no & 63))")
    return (
        df.groupBy(
            "file_id", F.shiftright("line_no", 6), rules.all_true().alias("verdict")
        )
        .agg(
            F.count("*").alias("n_loaded"),
            F.bit_count(F.bit_or(line_bit)).alias("n_lines"),
        )
        .groupBy("file_id")
        .agg(
            F.sum("n_loaded").alias("loaded_rows"),
            *status_counts(
                RuleSet.from_sql(["verdict"]).status(), weight=F.col("n_lines")
            ),
        )
    )


def detect_compliance_drops(
    counts: DataFrame,
    n_rules: int,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    window_size: int = 20,
    min_history: int = 5,
    n_stddevs: float = 3.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the batches and rules whose compliance falls below a rolling lower control limit.

    ``counts`` has one row per batch with ``n_rows`` and ``passes``; see ``count_passes``.
    ``baseline`` is the mean compliance of up to ``window_size`` preceding batches in the partition,
    and ``lower_limit`` is ``n_stddevs`` sample standard deviations below it.
    """

    def build_rule_stats(window: WindowSpec) -> dict[str, Column]:
        rule_stats = []
        for index in range(n_rules):
            compliance = F.col("passes")[index] / F.col("n_rows")
            baseline = F.avg(compliance).over(window)
            fields = {
                "rule_no": F.lit(index + 1),
                "compliance": compliance,
                "baseline": baseline,
                "lower_limit": baseline
                - n_stddevs * F.stddev_samp(compliance).over(window),
            }
            rule_stats.append(F.struct(*alias_columns(fields)))
        return {"_n_earlier": F.count("*").over(window), "_rules": F.array(*rule_stats)}

    return (
        with_trailing_window(
            counts, partition_by, order_by, window_size, build_rule_stats
        )
        .filter(F.col("_n_earlier") >= min_history)
        .select(*counts.drop("n_rows", "passes").columns, F.inline("_rules"))
        .filter(F.col("lower_limit") - F.col("compliance") > tolerance)
    )
