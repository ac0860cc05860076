"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. That output is materialized as Parquet in the
shared ``spark.checkpoint.dir`` directory and read back, so earlier stages are never recomputed.

Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output. Texts are processed without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsieve.llm.decontamination import drop_contaminated
from rowsieve.llm.line_dedup import remove_repeated_lines
from rowsieve.llm.quality import drop_low_quality
from rowsieve.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, packing_manifest
from rowsieve.llm.simhash import drop_near_duplicates
from rowsieve.sources.scratch import scratch_table
from rowsieve.sources.tables import read_table, repartition_if_small


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are null, empty, too short, too repetitive or atypical of their language.

    Each row is evaluated independently, including duplicates and rows with a null id or language.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become blank as a result.

    A line is retained in all rows with the lowest id that contains it. Rows with null or empty text
    or a null id pass through. ``n_chars`` is recomputed.
    """
    return remove_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Texts with no words form a single cluster. Rows with a null id pass through.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that overlap with the ``benchmark`` table in ``sf_dir``.

    Rows with null or empty text or a null id pass through.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text counts as a single EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = repartition_if_small(
        read_table(spark, sf_dir, "documents"), f"{sf_dir}/documents.parquet"
    )
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
