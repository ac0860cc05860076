"""Key-based operations: uniqueness checks, conflict detection and latest-record selection.

Every operation aggregates before the shuffle, so a skewed key, such as a placeholder on a third of
the rows, costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.functions.columns import (
    quoted_column_names,
    keys_not_null,
    quoted,
    require_no_column_conflicts,
)
from rowsieve.operators.joins import checkpoint_with_size, join_lookup, join_aggregate


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return the duplicate keys and their row counts, ignoring keys that contain a null."""
    key_counts_df = (
        df.filter(keys_not_null(keys))
        .groupBy(*map(quoted, keys))
        .agg(F.count("*").alias(count_col))
    )
    return key_counts_df.filter(F.col(count_col) > 1)


def with_key_count(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str = "count",
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the number of rows that share each row's key, or null if any key column is null.

    A rule such as ``count = 1`` then checks uniqueness. If ``df`` is expensive to compute, pass a
    cheaper version of the same rows as ``among`` to count the keys from that instead.
    """
    require_no_column_conflicts(df.columns, [count_col])
    duplicate_keys_df = find_duplicate_keys(
        df if among is None else among, keys, count_col
    )
    key_count = F.when(keys_not_null(keys), F.coalesce(count_col, F.lit(1)))
    return join_aggregate(df, duplicate_keys_df, keys, count_col).select(
        *quoted_column_names(df), key_count.alias(count_col)
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key by ``recency_cols``, treating null as oldest."""
    return top_n_per_key(df, keys, recency_cols, 1, "_place").drop("_place")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    n_rows: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n_rows`` rows per key (descending, nulls last), numbered in ``rank_col``.

    For limits below 1,000, Spark also applies the limit before the shuffle, so each input
    partition contributes at most ``n_rows`` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(c) for c in order_cols]
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n_rows
    )


def find_key_conflicts(
    df: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    identity_cols: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Find the conflicting columns and the latest record for each key with multiple records.

    Rows with equal ``identity_cols`` count as one record. Returns the key, ``n_records``,
    ``conflicts`` (comma-separated column names) and ``keep``, a struct of the latest record's
    ``recency_cols``. Null counts as a distinct value.
    """
    duplicate_keys_df = find_duplicate_keys(
        df.select(key, *identity_cols).distinct(), [key], "n_records"
    )
    duplicates_df = join_lookup(
        df, checkpoint_with_size(duplicate_keys_df), [key], "inner"
    )

    def get_name_if_conflicting(col_name: str) -> Column:
        # Wrap the value in a struct so that min and max do not skip nulls.
        value = F.struct(col_name)
        return F.when(F.min(value) != F.max(value), col_name)

    return duplicates_df.groupBy(key, "n_records").agg(
        F.concat_ws(",", *map(get_name_if_conflicting, compare_cols)).alias(
            "conflicts"
        ),
        F.max(F.struct(*recency_cols)).alias("keep"),
    )


def compare_by_key(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Find the keys that are missing from one DataFrame or whose rows differ between the two.

    Both inputs must have the same columns and unique keys. Returns the key, ``in_left``,
    ``in_right`` and, for each non-key column, ``<column>_differs``, which is null if either side
    is missing. Comparisons are null-safe.
    """
    compare_cols = [col_name for col_name in left_df.columns if col_name != key]
    left_row = F.col("_left")
    right_row = F.col("_right")
    joined_df = left_df.select(key, F.struct(*compare_cols).alias("_left")).join(
        right_df.select(key, F.struct(*compare_cols).alias("_right")), key, "full"
    )
    in_both = left_row.isNotNull() & right_row.isNotNull()
    return joined_df.filter(~left_row.eqNullSafe(right_row)).select(
        key,
        left_row.isNotNull().alias("in_left"),
        right_row.isNotNull().alias("in_right"),
        *[
            F.when(in_both, ~left_row[c].eqNullSafe(right_row[c])).alias(f"{c}_differs")
            for c in compare_cols
        ],
    )


def mode_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the most frequent value for each key, breaking ties by the smallest value.

    Returns the key, ``usual`` (the mode), ``support`` (its frequency) and the key's ``n_rows``.
    """
    value_counts_df = df.groupBy(key, value_col).agg(F.count("*").alias("n_rows"))
    return value_counts_df.groupBy(key).agg(
        F.min_by(value_col, F.struct(-F.col("n_rows"), value_col)).alias("usual"),
        F.max("n_rows").alias("support"),
        F.sum("n_rows").alias("n_rows"),
    )
