"""Remove exact and near-duplicate lines across a corpus.

Text is split on line feeds, and lines are ordered by ``doc_id`` and then line number. A line is
removed if it matches any earlier line, even one that was itself removed, so the first of a group
of identical lines is kept. Blank lines (ASCII whitespace only) are kept to preserve formatting.

Candidates come from a similarity join on the segment hashes of all lines (see ``segments``). Only
the few lines that share a segment with a different line are reread as text and verified by edit
distance (see ``edit_join``).

Edge cases: null and empty texts are unchanged, and texts and lines are never truncated. Rows with
a null ``doc_id`` are excluded from matching and keep their text. Rows with the same ID are treated
as copies of one document and have the same lines removed. Other columns are ignored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rowsieve.functions.columns import compute_once
from rowsieve.llm import segments
from rowsieve.llm.documents import (
    wrap_documents,
    select_texts_with_id,
    join_decisions,
    unwrap_documents,
)
from rowsieve.llm.edit_join import find_similar_line_pairs
from rowsieve.llm.tasks import map_chunks
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import scratch_table

_POSITION_COLUMNS = ["doc_id", "line_no"]


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates.

    Attributes:
        max_edits: Maximum number of character insertions, deletions and substitutions.
        min_fuzzy_chars: Minimum line length for fuzzy matching. Shorter lines must match exactly,
            because a few edits can change their meaning.
    """

    max_edits: int = 2
    min_fuzzy_chars: int = 20

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_edits < self.min_fuzzy_chars:
            raise ValueError(
                "min_fuzzy_chars must exceed twice max_edits, which is at least 0"
            )


def find_similar_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Find all near-duplicate pairs of distinct lines, identifying each by its first occurrence.

    Returns ``first_doc_id`` and ``first_line_no`` of the earlier line, ``doc_id`` and ``line_no``
    of the later one, and their edit ``distance``. Line numbers are zero-based.
    """
    texts = select_texts_with_id(docs)
    return _links(texts, _compute_signatures(texts, matching), matching, all_links=True)


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row."""
    return _with_deduplicated_lines(docs, matching).drop("doc")


def remove_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank, preserving all columns."""
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    return unwrap_documents(
        _with_deduplicated_lines(docs, matching).filter(should_keep)
    )


def _with_deduplicated_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    texts = select_texts_with_id(docs)
    signatures_df = _compute_signatures(texts, matching)
    # Finding lines to keep takes one aggregation; finding lines to drop would need a skewed join.
    retained_lines_df = (
        signatures_df.groupBy("digest")
        .agg(_first_occurrence())
        .select("first.*")
        .join(
            _links(texts, signatures_df, matching, all_links=False),
            _POSITION_COLUMNS,
            "anti",
        )
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("originals"))
    )

    lines = F.col("lines")
    blank_line_nos = F.filter(
        F.sequence(F.lit(0), F.array_size(lines) - 1),
        lambda line_no: ~lines[line_no].rlike(r"\S"),
    )
    retained_line_nos = F.sort_array(
        F.array_union(blank_line_nos, F.coalesce("originals", F.array()))
    )
    retained_lines = F.transform(
        retained_line_nos, lambda line_no: F.get(lines, line_no)
    )
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
    )
    return (
        join_decisions(wrap_documents(docs), retained_lines_df, "left")
        .withColumn("lines", compute_once(F.split("doc.text", "\n")))
        .withColumn(
            "kept",
            compute_once(F.when(F.isnull("doc_id"), lines).otherwise(retained_lines)),
        )
        .select(
            "doc_id",
            compute_once(F.array_join("kept", "\n")).alias("text"),
            n_lines.cast("long").alias("n_lines"),
            (n_lines - n_retained).cast("long").alias("n_removed"),
            "doc",
        )
    )


def _compute_signatures(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Compute the position, 128-bit ``digest`` and probe ``keys`` of each non-blank line."""
    schema = "doc_id long, line_no int, digest binary, keys array<long>"
    return scratch_table(
        map_chunks(texts, partial(_compute_chunk_signatures, matching), schema)
    )


def _compute_chunk_signatures(
    matching: LineMatchConfig, ids: pa.Array, texts: pa.Array
) -> tuple[list, ...]:
    doc_ids, line_nos, digests, keys = columns = [], [], [], []
    for doc_id, text in zip(ids.to_pylist(), texts.to_pylist()):
        for line_no, line in enumerate(text.split("\n")):
            if not line.strip(string.whitespace):
                continue
            use_fuzzy_match = len(line) >= matching.min_fuzzy_chars
            probes = (
                segments.even_probes(len(line), matching.max_edits)
                if use_fuzzy_match
                else []
            )
            doc_ids.append(doc_id)
            line_nos.append(line_no)
            digests.append(xxh3_128_digest(line.encode()))
            keys.append(segments.probe_keys(line, probes))
    return columns


def _links(
    texts: DataFrame,
    signatures_df: DataFrame,
    matching: LineMatchConfig,
    all_links: bool,
) -> DataFrame:
    probes_df = signatures_df.select(
        *_POSITION_COLUMNS, "digest", F.posexplode("keys").alias("probe_no", "key")
    )
    line_hash = F.xxhash64("digest")
    is_candidate_key = (F.min("probe_no") <= matching.max_edits) & (
        F.min(line_hash) != F.max(line_hash)
    )
    candidate_keys_df = (
        probes_df.groupBy("key")
        .agg(is_candidate_key.alias("met"))
        .filter("met")
        .select("key")
    )
    candidates_df = (
        join_lookup(probes_df, checkpoint_with_size(candidate_keys_df), ["key"], "semi")
        .groupBy("digest")
        .agg(_first_occurrence(), F.collect_set("key").alias("keys"))
        .select("first.*", "keys")
    )
    lines_df = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    candidate_lines_df = join_decisions(
        lines_df, candidates_df, "inner", _POSITION_COLUMNS
    ).dropDuplicates(_POSITION_COLUMNS)
    return find_similar_line_pairs(candidate_lines_df, matching.max_edits, all_links)


def _first_occurrence() -> Column:
    return F.min(F.struct(*_POSITION_COLUMNS)).alias("first")
