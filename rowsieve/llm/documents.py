"""Helpers for selecting document text and joining operator decisions back to documents.

Operators work on narrow tables of ids and hashes. Document text is shuffled only when the measured
size of a decision table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.functions.columns import quoted_column_names
from rowsieve.operators.joins import SizedDataFrame, checkpoint_with_size


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null id, which decisions cannot reference."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def join_decisions(
    df: DataFrame,
    decisions: DataFrame | SizedDataFrame,
    how: str,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Join ``df`` to ``decisions``, broadcasting a small decision table to avoid a shuffle."""
    if isinstance(decisions, DataFrame):
        decisions = checkpoint_with_size(decisions)
    if decisions.is_small:
        return df.join(F.broadcast(decisions.rows), list(keys), how)
    if how == "inner":
        # The ids alone may be small enough to broadcast, pruning other documents before the shuffle.
        ids = checkpoint_with_size(decisions.rows.select("doc_id").distinct())
        if ids.is_small:
            df = df.join(F.broadcast(ids.rows), "doc_id", "semi")
    return df.join(decisions.rows.hint("merge"), list(keys), how)


def exclude_documents(docs: DataFrame, ids: DataFrame | SizedDataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``ids``, preserving the columns and their order."""
    return join_decisions(docs, ids, "anti").select(*quoted_column_names(docs))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest the full row in a ``doc`` struct to avoid name collisions."""
    return docs.select("doc_id", F.struct("*").alias("doc"))


def unwrap_documents(df: DataFrame) -> DataFrame:
    """Undo ``wrap_documents``, using the top-level ``text`` and recomputing any ``n_chars``."""
    doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in df.schema["doc"].dataType.names:
        doc = doc.withField("n_chars", F.length("text").cast("long"))
    return df.select(doc.alias("doc")).select("doc.*")
