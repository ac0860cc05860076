"""Skew-resistant joins for data where a single key accounts for a large share of the rows.

A side is broadcast only after its size has been measured. Otherwise the rows of each hot key are
salted across several buckets, and the matching rows on the other side are replicated to each one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rowsieve.functions.columns import keys_not_null, quoted
from rowsieve.sources.scratch import checkpoint_observed

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_SLICE = 100_000
MAX_SALT_BUCKETS = 8_192

# A key outside the MAX_HOT_KEYS most frequent ones has less than 1 / MAX_HOT_KEYS of the rows,
# and is joined without salting.
MAX_HOT_KEYS = 10_000

_WORD_BYTES = 8


@dataclass(frozen=True)
class SizedDataFrame:
    """A DataFrame with its row count and size in bytes, or upper bounds on them."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES


def checkpoint_with_size(rows: DataFrame) -> SizedDataFrame:
    """Checkpoint a DataFrame and measure its size in the same pass."""
    checkpointed_df, metrics = checkpoint_observed(
        rows, n_rows=F.count("*"), n_bytes=estimate_total_bytes(rows)
    )
    return SizedDataFrame(checkpointed_df, **metrics)


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows`` in bytes."""
    row_bytes = F.lit(_WORD_BYTES * (len(rows.columns) + 2))
    for field in rows.schema:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        row_bytes += F.coalesce(F.octet_length(value), F.lit(0))
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join rows to a lookup table of any size; ``how`` is left, inner, semi or anti.

    The lookup is measured if its size is unknown, and broadcast if it is small enough. Otherwise
    a pass over the join keys finds the hot keys to salt.
    """
    if isinstance(lookup, DataFrame):
        lookup = SizedDataFrame(
            lookup, *lookup.agg(F.count("*"), estimate_total_bytes(lookup)).first()
        )
    if lookup.is_small:
        return rows.join(F.broadcast(lookup.rows), list(keys), how)
    key_counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_n_rows"))
    return join_salted(
        rows,
        lookup.rows,
        keys,
        find_hot_keys(key_counts_df, keys, F.col("_n_rows")),
        how,
    )


def join_aggregate(
    rows: DataFrame,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    n_rows: str,
    how: str = "left",
) -> DataFrame:
    """Join rows back to their per-key aggregate, whose ``n_rows`` column holds the row count.

    This replaces a window partitioned by the keys, which would send all rows of a key to one task.
    The aggregate may omit rare keys, but must include the frequent ones.
    """
    return join_salted(
        rows, aggregate_df, keys, find_hot_keys(aggregate_df, keys, F.col(n_rows)), how
    )


def find_hot_keys(
    key_counts_df: DataFrame, keys: Sequence[str], n_rows: Column
) -> DataFrame:
    """Return the most skewed keys, with the number of salt buckets each needs as ``_slices``."""
    key_cols = [quoted(key) for key in keys]
    n_buckets = F.least(F.ceil(n_rows / ROWS_PER_SLICE), F.lit(MAX_SALT_BUCKETS))
    return (
        key_counts_df.filter(n_rows > ROWS_PER_SLICE)
        .orderBy(n_rows.desc(), *key_cols)
        .limit(MAX_HOT_KEYS)
        .select(*key_cols, n_buckets.alias("_slices"))
    )


def join_salted(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    how: str = "inner",
    spread_by: Column | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``rows`` across several tasks.

    ``hot`` is the output of ``find_hot_keys``; the result equals that of an unsalted join whichever
    keys it lists. By default the salt is derived from a row's input partition ID, which also
    separates identical rows and, unlike a random salt, is stable across task retries.
    """
    salt_source = F.spark_partition_id() if spread_by is None else spread_by
    n_buckets = F.coalesce(F.col("_slices"), F.lit(1))
    hot = F.broadcast(hot)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot, list(keys), "left").withColumn("_slice", salt).drop("_slices")
        )

    # Null join keys never match, so they can be spread across all salt buckets.
    salted_df = with_salt(
        rows,
        F.pmod(
            salt_source,
            F.when(keys_not_null(keys), n_buckets).otherwise(MAX_SALT_BUCKETS),
        ),
    )
    replicated_df = with_salt(right_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")
