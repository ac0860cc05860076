"""Fuzzy matching of records within edit distance 1, without comparing all pairs.

If two strings differ by one substitution, deleting that position from both makes them equal; if by
one insertion, deleting it from the longer gives the shorter. Each string is therefore hashed once
per single-character deletion, and candidates are joined on these signatures. No match is missed,
and the cost scales with the input size and the number of true matches, regardless of block size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import (
    checkpoint_with_size,
    find_hot_keys,
    join_lookup,
    join_salted,
)
from rowsieve.sources.scratch import checkpoint

_MIN_SEGMENT_SIZE = 32

# Character positions are 1-based, so 0 is free to mean that no character was deleted.
_NO_DELETION = 0


def find_near_matches(df: DataFrame, key: str, block: str, text: str) -> DataFrame:
    """Find key pairs whose rows share a blocking key (``block``) and have texts within one edit.

    Returns ``key_a`` (the smaller key), ``key_b`` and the minimum edit ``distance`` between their
    rows. Rows with a null in any of the three input columns are ignored.
    """
    records_df = checkpoint(
        df.select(
            F.col(key).alias("key"),
            F.col(block).alias("block"),
            F.col(text).alias("text"),
        )
        .dropna()
        .distinct()
        .withColumn("text_id", F.xxhash64("block", "text"))
    )
    texts_df = checkpoint(
        records_df.groupBy("text_id", "block", "text").agg(F.count("*").alias("n"))
    )
    exact_matches_df = texts_df.filter("n > 1").select(
        "text_id", "text_id", F.lit(_NO_DELETION)
    )
    text_pairs = checkpoint_with_size(
        _find_single_edit_pairs(texts_df).union(exact_matches_df)
    )

    left_df = join_lookup(records_df, text_pairs, ["text_id"], "inner")
    right_df = records_df.toDF("other_key", "other_block", "other_text", "other_id")
    # A text shared by n keys yields about n * n pairs, so measure skew by the pair count.
    pair_counts_df = texts_df.select(
        F.col("text_id").alias("other_id"), (F.col("n") ** 2).alias("n_pairs")
    )
    hot_keys_df = find_hot_keys(pair_counts_df, ["other_id"], F.col("n_pairs"))
    candidates_df = join_salted(
        left_df, right_df, ["other_id"], hot_keys_df, spread_by=F.xxhash64("key")
    )

    # Hashes can collide, so verify each candidate pair and edit position against the actual text.
    left_text = F.col("text")
    right_text = F.col("other_text")
    position = F.col("deleted")
    is_single_edit = _delete_char_at(left_text, position).isin(
        right_text, _delete_char_at(right_text, position)
    )
    return (
        candidates_df.filter("key != other_key AND block = other_block")
        .select(
            F.least("key", "other_key").alias("key_a"),
            F.greatest("key", "other_key").alias("key_b"),
            F.when(left_text == right_text, 0)
            .when(is_single_edit, 1)
            .alias("distance"),
        )
        .filter("distance IS NOT NULL")
        .groupBy("key_a", "key_b")
        .agg(F.min("distance").alias("distance"))
    )


def _find_single_edit_pairs(texts_df: DataFrame) -> DataFrame:
    """Find ``(text_id, other_id)`` pairs that match after a deletion at position ``deleted``."""
    # Force a sort-merge join: Spark underestimates the size after explode and might broadcast it.
    signatures_df = _deletion_signatures(texts_df).hint("merge")
    is_substitution = "ours.deleted = theirs.deleted AND ours.text_id < theirs.text_id"
    is_insertion = f"ours.deleted != {_NO_DELETION} AND theirs.deleted = {_NO_DELETION}"
    return (
        signatures_df.alias("ours")
        .join(signatures_df.alias("theirs"), "signature")
        .filter(f"({is_substitution}) OR ({is_insertion})")
        .groupBy("ours.text_id", "theirs.text_id")
        .agg(F.min("ours.deleted"))
        .toDF("text_id", "other_id", "deleted")
    )


def _deletion_signatures(texts_df: DataFrame) -> DataFrame:
    """Generate the deletion signatures of each text, with the ``deleted`` position of each.

    Deletions are made within segments sized by the square root of the text length, and the text
    around each segment is hashed once. This avoids copying a long text once per character.

    Each text also gets one signature per segment with nothing deleted, as if it were already
    ``missing`` a character there. This matches the signature of a text one character longer.
    """
    text, start, segment_size, n_missing = map(
        F.col, ["text", "start", "size", "missing"]
    )
    full_length = F.length(text) + n_missing
    suffix = F.substr(text, start + segment_size - n_missing + 1)
    segments_df = (
        texts_df.withColumn("missing", F.explode(F.lit([0, 1])))
        .filter(full_length > 0)
        .withColumn(
            "size",
            F.greatest(F.sqrt(full_length).cast("int"), F.lit(_MIN_SEGMENT_SIZE)),
        )
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), full_length - 1, segment_size))
        )
        .withColumn("around", F.xxhash64("block", F.left(text, start), suffix))
        .withColumn("piece", F.substr(text, start + 1, segment_size - n_missing))
    )

    position = F.col("place")
    positions = F.when(n_missing == 0, F.sequence(F.lit(1), F.length("piece")))
    remainder = F.coalesce(_delete_char_at(F.col("piece"), position), "piece")
    return segments_df.withColumn("place", F.explode_outer(positions)).select(
        "text_id",
        F.xxhash64("around", remainder).alias("signature"),
        F.coalesce(start + position, F.lit(_NO_DELETION)).alias("deleted"),
    )


def _delete_char_at(text: Column, position: Column) -> Column:
    return F.overlay(text, F.lit(""), position, 1)
