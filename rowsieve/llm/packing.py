"""Pack document pieces into training sequences to reduce padding.

The packing plan is built from a length histogram (see ``packing_plan``). It maps the n-th piece of
each size to a sequence, so applying it only requires numbering the pieces. Numbering runs in
parallel even when lengths are heavily skewed, and does not involve the token IDs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm.packing_plan import PackingStrategy, plan_sequences
from rowsieve.llm.tokens import ID_BYTES
from rowsieve.operators.ordering import number_rows
from rowsieve.sources.scratch import scratch_table
from rowsieve.sources.tables import literal_table

_RANGE_SCHEMA = (
    "size int, first_no long, last_no long, first_sequence long, per_sequence int"
)


def pack_pieces(
    pieces_df: DataFrame, max_seq_len: int, n_buckets: int = 256, max_depth: int = 3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    Pieces in the same size bucket are ordered by ``doc_id`` (nulls first), then ``start``.
    Duplicate rows are all packed, and empty input produces no sequences. Existing ``sequence_id``
    and ``offset`` columns are overwritten; all other columns are preserved.

    Args:
        pieces_df: Rows with ``doc_id``, ``start`` and a ``length`` from 1 to ``max_seq_len``.
        max_seq_len: Maximum number of tokens per sequence.
        n_buckets: Number of size buckets that lengths are rounded up to for planning. This bounds
            the plan size, at an average cost of half a bucket width of padding per piece.
        max_depth: Maximum number of pieces per strategy in the least-squares fit.
    """
    n_buckets = min(n_buckets, max_seq_len)
    size_bucket = F.expr(
        f"int((bigint(length) * {n_buckets} + {max_seq_len - 1}) DIV {max_seq_len})"
    )
    bucketed_df = scratch_table(
        pieces_df.drop("sequence_id", "offset")
        .select(
            size_bucket.alias("size"),
            "doc_id",
            "start",
            "length",
            F.struct("*").alias("piece"),
        )
        .withColumn("piece_id", F.monotonically_increasing_id())
    )
    valid_size = F.when(F.col("size").between(1, n_buckets), F.col("size"))
    counts = Counter(dict(bucketed_df.groupBy(valid_size).count().collect()))
    if counts[None]:
        raise ValueError(f"{counts[None]} pieces do not have 1 to {max_seq_len} tokens")
    plan = plan_sequences([counts[size] for size in range(n_buckets + 1)], max_depth)
    ranges_df = literal_table(
        pieces_df.sparkSession, _plan_to_ranges(plan), _RANGE_SCHEMA
    )

    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("size"), "piece_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments_df = (
        number_rows(
            bucketed_df.drop("piece"),
            ["doc_id", "start", "length"],
            ["size"],
            "piece_no",
        )
        .join(F.broadcast(ranges_df), "size")
        .filter("piece_no BETWEEN first_no AND last_no")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (piece_no - first_no) DIV per_sequence"),
        )
        .withColumn("offset", F.coalesce(F.sum("length").over(offset_window), F.lit(0)))
        .select("piece_id", "sequence_id", "offset")
    )
    return bucketed_df.join(assignments_df, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def build_sequences(
    packed_df: DataFrame, max_seq_len: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into sequences padded to ``max_seq_len``.

    Returns ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` of the pieces in order,
    which can be used to build an attention mask.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    tokens = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded = F.rpad(
        tokens,
        F.lit(max_seq_len * ID_BYTES),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _plan_to_ranges(plan: Mapping[PackingStrategy, int]) -> Iterator[dict[str, int]]:
    """Yield the piece number range and first sequence ID for each strategy and size."""
    n_sequences, n_assigned = 0, Counter()
    for strategy, n_repeats in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(strategy).items():
            yield {
                "size": size,
                "first_no": n_assigned[size] + 1,
                "last_no": n_assigned[size] + per_sequence * n_repeats,
                "first_sequence": n_sequences,
                "per_sequence": per_sequence,
            }
            n_assigned[size] += per_sequence * n_repeats
        n_sequences += n_repeats
