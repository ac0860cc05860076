"""Column profiling for exploring a dataset before writing validation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions.columns import alias_columns, quoted, weighted_count_if, stack
from rowsieve.functions.text import is_blank, to_format_pattern
from rowsieve.rules import WARNING
from rowsieve.sources.scratch import checkpoint


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with null, blank and exact distinct counts, lengths and mode."""
    counts_df = _unpivot_columns(df, columns).groupBy("column_name", "value").count()
    value, count = F.col("value"), F.col("count")
    # Order by descending frequency, breaking ties by the smallest value.
    sort_key = F.when(value.isNotNull(), F.struct(-count, value))
    return (
        _pad_with_zero_counts(counts_df, columns)
        .groupBy("column_name")
        .agg(
            weighted_count_if(value.isNull()).alias("n_null"),
            weighted_count_if(is_blank(value)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.count_if(value.isNotNull() & (count == 1)).alias("n_once"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.min(sort_key)["value"].alias("top_value"),
            F.max(F.when(value.isNotNull(), count)).alias("top_count"),
        )
    )


def profile_formats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the format patterns in each column, with ``n_rows``, ``share`` and ``example``."""
    patterns_df = checkpoint(
        _unpivot_columns(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", to_format_pattern(F.col("value")).alias("shape"))
        .agg(F.count("*").alias("n_rows"), F.min("value").alias("example"))
    )
    totals_df = patterns_df.groupBy("column_name").agg(F.sum("n_rows").alias("total"))
    return patterns_df.join(F.broadcast(totals_df), "column_name").selectExpr(
        "column_name", "shape", "n_rows", "n_rows / total AS share", "example"
    )


def histogram_quantiles(
    histogram_df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact quantiles from a histogram with one ``count`` per group and non-null value.

    Returns the group, ``pct``, the group's ``total`` and the value at that percentile, using the
    nearest-rank method. Each group's distinct values are processed in a single task, so this is
    intended for values from a bounded range, such as dates or lengths.
    """
    return (
        _with_running_count(histogram_df, group_col, value_col, F.col("count"))
        .groupBy(group_col, "total")
        .agg(*[_quantile(value_col, pct).alias(f"p{pct}") for pct in percentiles])
        .select(
            group_col,
            "total",
            stack({"pct": F.lit(p), value_col: F.col(f"p{p}")} for p in percentiles),
        )
    )


def suggest_constraints(
    df: DataFrame,
    columns: Sequence[str],
    is_training: Column,
    required_percent: int = 99,
    length_percentiles: tuple[int, int] = (2, 98),
) -> DataFrame:
    """Infer completeness and length bounds on training rows and test them on the rest, in one scan.

    A column is ``required`` if it is non-null in at least ``required_percent`` of training rows.
    ``min_length`` and ``max_length`` are percentiles of training lengths. ``test_compliance`` is
    the fraction of test rows that pass. Use ``as_rule_catalog`` to convert the result to rules.
    """
    flagged_df = df.withColumn("_training", is_training.eqNullSafe(True))
    histogram_df = (
        _unpivot_columns(flagged_df, columns, "_training")
        .groupBy("column_name", "_training", F.length("value").alias("length"))
        .count()
    )
    training = F.col("_training")
    length = F.col("length")
    window = Window.partitionBy("column_name")
    non_null_count = F.when(training & length.isNotNull(), F.col("count")).otherwise(0)
    n_training = weighted_count_if(training).over(window)
    constraints = {
        "required": F.col("total") * 100 >= n_training * required_percent,
        "min_length": _quantile("length", length_percentiles[0]).over(window),
        "max_length": _quantile("length", length_percentiles[1]).over(window),
    }
    is_valid = F.when(length.isNull(), ~F.col("required")).otherwise(
        length.between(F.col("min_length"), F.col("max_length"))
    )
    compliance = F.try_divide(
        weighted_count_if(~training & is_valid), weighted_count_if(~training)
    )
    padded_df = _pad_with_zero_counts(histogram_df, columns)
    return (
        _with_running_count(padded_df, "column_name", "length", non_null_count)
        .select("*", *alias_columns(constraints))
        .groupBy("column_name", *constraints)
        .agg(compliance.alias("test_compliance"))
    )


def as_rule_catalog(
    suggestions_df: DataFrame, columns: Sequence[str], rule_set: str
) -> DataFrame:
    """Convert the output of ``suggest_constraints`` to rule catalog rows, one rule per column."""
    col_name = F.col("column_name")
    null_check = F.when(F.col("required"), "IS NOT NULL AND").otherwise("IS NULL OR")
    length_check = F.when(
        F.col("min_length").isNotNull(),
        F.format_string(
            "length(`%s`) BETWEEN %d AND %d", col_name, "min_length", "max_length"
        ),
    ).otherwise("false")
    catalog_cols = {
        "rule_id": F.array_position(F.lit(list(columns)), col_name),
        "rule_set": F.lit(rule_set),
        "rule_name": F.format_string("%s_as_usual", col_name),
        "rule_sql": F.format_string("`%s` %s %s", col_name, null_check, length_check),
        "error_message": F.format_string(
            "%s is missing or of unusual length", col_name
        ),
        "check_level": F.lit(WARNING),
        "min_ratio": F.lit(None).cast("double"),
    }
    return suggestions_df.select(*alias_columns(catalog_cols))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``column_name`` and a string ``value``."""
    entries = (
        {"column_name": F.lit(c), "value": F.col(quoted(c)).cast("string")}
        for c in columns
    )
    return df.select(*keep_cols, stack(entries))


def _pad_with_zero_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count row for each column so that an empty table still produces a profile."""
    single_row_df = counts_df.sparkSession.sql("SELECT 0L AS count")
    zero_counts_df = single_row_df.withColumn(
        "column_name", F.explode(F.lit(list(columns)))
    )
    return counts_df.unionByName(zero_counts_df, allowMissingColumns=True)


def _with_running_count(
    df: DataFrame, group_col: str, value_col: str, count: Column
) -> DataFrame:
    window = Window.partitionBy(group_col)
    return df.withColumns(
        {
            "running": F.sum(count).over(window.orderBy(value_col)),
            "total": F.sum(count).over(window),
        }
    )


def _quantile(value_col: str, percentile: int) -> Column:
    reaches_rank = (F.col("running") > 0) & (
        F.col("running") * 100 >= F.col("total") * percentile
    )
    return F.min(F.when(reaches_rank, F.col(value_col)))
