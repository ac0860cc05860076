"""Test the queries and pipeline end to end on data directories. Injected cases are synthetic."""

import re
import runpy
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html import unescape
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from rowsieve.llm import queries
from rowsieve.llm.__main__ import main
from rowsieve.sources.scratch import scratch_table
from rowsieve.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document_rows,
    create_documents_df,
    generate_text,
)
from tests.llm.test_packing import reference_token_ids
from tests.llm.test_simhash import fingerprint_by_hand
from tests.support import append_rows, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"

ALL_QUERIES = [*queries.QUERIES, corpus_pipeline.run]


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def test_empty_tables_give_empty_results(spark, tmp_path):
    append_rows(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    append_rows(tmp_path, "benchmark", [], BENCHMARK_SCHEMA)
    append_rows(tmp_path, "pages", [], "page_id bigint, url string, html string")
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda query: collect_sorted_rows(query(spark, str(tmp_path))), ALL_QUERIES
        )
    assert list(results) == [[]] * len(ALL_QUERIES)


def test_fingerprints_and_chunk_checksums_match_reference(spark, tmp_path):
    texts = [None, "é b", generate_text(0, 4_000)]
    append_rows(
        tmp_path, "documents", make_document_rows(enumerate(texts)), DOCUMENTS_SCHEMA
    )
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, str(tmp_path))) == [
        (doc_id, f"{fingerprint_by_hand(text):016x}", doc_id)
        for doc_id, text in enumerate(texts)
    ]

    expected = []
    for doc_id, ids in enumerate(reference_token_ids(queries.TOKENIZER, texts)):
        for start in range(0, len(ids), 4_096):
            chunk = np.array(ids[start : start + 4_096], "<u4")
            expected.append((doc_id, start, len(chunk), zlib.crc32(chunk), len(ids)))
    manifest_df = queries.sequence_packing(spark, str(tmp_path))
    assert collect_sorted_rows(manifest_df.drop("sequence_id", "offset")) == expected
    assert {dtype for _, dtype in manifest_df.dtypes} == {"bigint"}


def test_sample_shards_are_balanced_with_contiguous_slots(spark, data_dir):
    texts = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    manifest_df = queries.sharding(spark, data_dir)
    n_rows, n_bytes = Counter(), Counter()
    for shard, slot, doc_id, *size_and_checksum in collect_sorted_rows(
        manifest_df, "shard", "slot", "doc_id", "size", "text_crc32"
    ):
        text = texts.pop(doc_id).encode()
        assert (slot, *size_and_checksum) == (
            n_rows[shard],
            len(text) + 16,
            zlib.crc32(text),
        )
        n_rows[shard] += 1
        n_bytes[shard] += len(text) + 16
    assert not texts and sorted(n_bytes) == list(range(40))
    assert max(n_bytes.values()) < 1.01 * min(n_bytes.values())


def test_quality_filter_agrees_with_sample_labels(spark, data_dir):
    quality_df = queries.quality_rules(spark, data_dir).filter("NOT base_failed")
    labeled_df = quality_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(labeled_df, "quality", "kept"))
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_extracts_sample_articles_exactly(spark, data_dir):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        texts = [
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        ]
        return "\n".join(filter(None, texts))

    pages = collect_sorted_rows(read_table(spark, data_dir, "pages"), "page_id", "html")
    extracted = collect_sorted_rows(
        queries.html_extraction(spark, data_dir), "page_id", "text"
    )
    assert extracted == [
        (page_id, extract_article_text(html)) for page_id, html in pages
    ]


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    footer = "All of this was brought to you by nobody."
    benchmark_item = generate_text(99, 20)
    append_rows(tmp_path, "benchmark", [(0, benchmark_item)], BENCHMARK_SCHEMA)
    rows = [
        (1, f"{generate_text(1, 300)}\n{footer}"),
        (2, f"{generate_text(2, 300)}\n{footer}.."),
        (3, generate_text(3, 300).replace(" ", "### ")),
        (4, generate_text(1, 300)),
        (5, generate_text(2, 300).replace("\n", " ")),
        (6, f"{generate_text(6, 300)} {benchmark_item}"),
        *[(7, generate_text(7, 30_000), None)] * 2,
        (8, None),
        (9, ""),
        (None, generate_text(10, 300)),
    ]
    docs_df = input_df = create_documents_df(spark, rows)
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        texts = dict(collect_sorted_rows(docs_df, "doc_id", "text"))
        docs_df = scratch_table(stage(spark, docs_df, str(tmp_path)))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]

    assert set(doc_ids_by_stage.pop("packing")) == {None, 1, 2, 7}
    assert doc_ids_by_stage == {
        "quality_rules": [None, 1, 2, 4, 5, 6, 7, 7],
        "line_dedup": [None, 1, 2, 5, 6, 7, 7],
        "simhash_near_dedup": [None, 1, 2, 6, 7],
        "benchmark_decontamination": [None, 1, 2, 7],
    }
    assert texts[2] == generate_text(2, 300)
    n_tokens = sum(map(len, reference_token_ids(queries.TOKENIZER, texts.values())))
    assert (
        sum(length for (length,) in collect_sorted_rows(docs_df, "length")) == n_tokens
    )


def test_readme_examples_run(spark, sample_data, tmp_path):
    readme = Path(queries.__file__).with_name("README.md").read_text(encoding="utf-8")
    script = tmp_path / "examples.py"
    script.write_text("".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)))
    init_globals = {
        "spark": spark,
        "data_dir": sample_data / "sf0.001",
        "output_dir": tmp_path,
    }
    namespace = runpy.run_path(str(script), init_globals)
    assert all(namespace[name].count() for name in ("articles", "to_move", "sequences"))


def test_cli_writes_output_and_refuses_to_overwrite(spark, sample_data, tmp_path):
    argv = ["license_scan", str(sample_data / "sf0.001"), f"{tmp_path}/out"]
    main(argv, spark)
    assert spark.read.parquet(f"{tmp_path}/out").filter("terms != 'none'").count() > 0
    with pytest.raises(FileExistsError):
        main(argv, spark)
