"""Queries that run each operator with its production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.llm.decontamination import contamination_report
from rowsieve.llm.html_extraction import extract_main_text, train_extractor
from rowsieve.llm.licenses import scan_licenses
from rowsieve.llm.line_dedup import dedup_lines
from rowsieve.llm.packing import pack_pieces
from rowsieve.llm.page_layouts import generate_training_pages
from rowsieve.llm.quality import evaluate_quality
from rowsieve.llm.sharding import SlotMapStore, document_bytes
from rowsieve.llm.simhash import near_duplicate_groups
from rowsieve.llm.substring_dedup import dedup_passages
from rowsieve.llm.tokens import tokenize_into_windows, tokenizer_file
from rowsieve.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    create_rule_table,
)
from rowsieve.operators.ordering import number_rows
from rowsieve.sources.scratch import checkpoint, scratch_folder
from rowsieve.sources.tables import read_table, repartition_if_small

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

N_SHARDS = 40

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4_096


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return dedup_lines(_read_texts(spark, data_dir, "documents"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    docs = _read_texts(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic pages."""
    model = train_extractor(generate_training_pages(spark))
    return extract_main_text(_read_texts(spark, data_dir, "pages"), model)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against its language's profile."""
    return evaluate_quality(_read_texts(spark, data_dir, "documents"))


def sharding(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Build a manifest of 40 shards balanced by bytes, with each document's size and checksum.

    ``slot`` is a document's zero-based position in its shard. Slot map versions are stored in
    ``map_dir``, which defaults to a new scratch directory.
    """
    records = checkpoint(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            document_bytes().alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        )
    )
    map_store = SlotMapStore(spark, map_dir or scratch_folder(spark, "slot-maps"))
    assignments = map_store.rebalance(records, N_SHARDS, size=F.col("size")).assign(
        records
    )
    return number_rows(
        assignments, ["virtual_slot", "doc_id", "text_crc32"], ["shard"]
    ).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("row_no") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(map_store.current.version).alias("map_version"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    # Repartitioning reshuffles the text on every pass, and gains nothing if every core has a file.
    if len(docs.inputFiles()) < spark.sparkContext.defaultParallelism:
        docs = repartition_if_small(docs, f"{data_dir}/documents.parquet")
    return dedup_passages(docs)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to a model trained on rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(_read_texts(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document overlaps."""
    docs = _read_texts(spark, data_dir, "documents")
    return contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``packing_manifest`` for all documents."""
    return packing_manifest(_read_texts(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's checksum and position in the packed 4,096-token sequences."""
    tokenizer = tokenizer_file(TOKENIZER, tokenizer_dir)
    chunks = tokenize_into_windows(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_pieces(chunk_metadata, SEQUENCE_TOKENS)


def _read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, table_name), f"{data_dir}/{table_name}.parquet"
    )


QUERIES = (
    line_dedup,
    simhash_near_dedup,
    html_extraction,
    quality_rules,
    sharding,
    substring_dedup,
    url_filter,
    license_scan,
    benchmark_decontamination,
    sequence_packing,
)
