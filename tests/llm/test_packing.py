"""Test that sequence packing round-trips token IDs and its plan meets optimality conditions."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowsieve.llm.packing import build_sequences, pack_pieces
from rowsieve.llm.packing_plan import (
    fit_repeat_counts,
    enumerate_strategies,
    plan_sequences,
)
from rowsieve.llm.queries import TOKENIZER
from rowsieve.llm.tokens import tokenize_into_windows, tokenizer_file
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import create_df, sort_rows, collect_sorted_rows

CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint"

# Synthetic tokenizer edge cases: unusual whitespace, combining accents, and a special token.
EDGE_CASE_TEXT = (
    " It's  ΟΔΟΣ İ\x0b\x1c\x85\xa0e\u0301 \u0301x 's 12.5%\0😀<|endoftext|>!\r\n"
)


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for text in texts
    ]


def unpack_token_ids(token_bytes):
    return tuple(np.frombuffer(token_bytes, "<u4").tolist())


def random_histogram(seed, scale, n_sizes=64):
    rng = np.random.default_rng(seed)
    weights = np.exp(-np.arange(n_sizes) / rng.uniform(8, 80)) * rng.random(n_sizes)
    return [0, *(scale * weights).astype(int).tolist()]


def test_enumerates_all_strategies_that_fill_a_sequence():
    expected = [(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)]
    assert list(enumerate_strategies(6, 3)) == expected


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_minimize_squared_error(seed):
    strategies = list(enumerate_strategies(64, 3))
    histogram = random_histogram(seed, 1_000)
    repeat_counts = fit_repeat_counts(strategies, histogram)
    packing_matrix = np.array(
        [np.bincount(strategy, minlength=65) for strategy in strategies]
    )
    negative_gradient = packing_matrix @ (histogram - repeat_counts @ packing_matrix)
    assert repeat_counts.min() >= 0 and np.count_nonzero(repeat_counts) <= 64
    assert (
        negative_gradient.max() < 1e-4
        and np.abs(negative_gradient[repeat_counts > 0]).max() < 1e-4
    )


@pytest.mark.parametrize("scale", [0, 3, 1_000, 10**11])
@pytest.mark.parametrize("seed", range(4))
def test_plan_assigns_every_chunk_exactly_once(seed, scale):
    histogram = random_histogram(seed, scale)
    assigned_counts = [0] * len(histogram)
    for strategy, repeat_count in plan_sequences(histogram).items():
        assert sum(strategy) <= 64
        for size in strategy:
            assigned_counts[size] += repeat_count
    assert assigned_counts == histogram


def test_least_squares_finds_optimal_plan_missed_by_greedy_packing():
    histogram = [0, 0, 0, 2_000, 1_000, 0, 0, 0, 0, 0, 0]
    assert plan_sequences(histogram) == Counter({(4, 3, 3): 1_000})


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_for_edge_case_rows(spark, as_if_huge, name, by_word):
    texts = [generate_text(i, i * 3) for i in range(60)]
    texts += [
        None,
        " \n",
        EDGE_CASE_TEXT,
        "a " * 127,
        "a " * 128,
        generate_text(0, 20_000),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[6])]
    chunks_df = tokenize_into_windows(
        create_documents_df(spark, rows), tokenizer_file(name), 2, 128, by_word
    )
    sequences = collect_sorted_rows(
        build_sequences(pack_pieces(chunks_df, 128), 128, pad_id=7)
    )

    unpacked_chunks = []
    for _, ids, doc_ids, lengths in sequences:
        *chunks, padding = np.split(unpack_token_ids(ids), np.cumsum(lengths))
        assert padding.tolist() == [7] * (128 - sum(lengths))
        unpacked_chunks += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(doc_ids, chunks)
        ]
    assert sort_rows(unpacked_chunks) == sort_rows(
        (doc_id, ids[start : start + 128])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(name, [text for _, text in rows])
        )
        for start in range(0, len(ids), 128)
    )
    assert [row[0] for row in sequences] == list(range(len(sequences)))


def test_offsets_are_contiguous_and_padding_is_small(spark):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.5, 1, 3_000)
        .clip(1, 4_096)
        .astype(int)
        .tolist()
    )
    lengths += [700] * 1_500
    chunks_df = create_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        CHUNKS_SCHEMA,
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'a' AS size", "'b' AS offset"), 4_096
    )

    sequence_lengths = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 4_096
    assert (
        sequence_lengths.total() == sum(lengths) > 0.985 * 4_096 * len(sequence_lengths)
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        pack_pieces(create_df(spark, [(1, 0, length)], CHUNKS_SCHEMA), 8)
