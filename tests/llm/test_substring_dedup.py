"""Tests for repeated-passage detection against brute-force window matching on synthetic text."""

from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from rowsieve.llm import (
    chaining,
    seed_holders,
    shared_seeds,
    substring_dedup,
    word_codes,
)
from rowsieve.llm.chaining import Anchor, align_chain, chain_anchors, merge_matches
from rowsieve.llm.substring_dedup import (
    PassageMatchConfig,
    dedup_passages,
    find_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import create_documents_df, edit_distance, generate_words
from tests.support import collect_sorted_rows


def make_unique_words(prefix, n_words):
    return [f"{prefix}{i}" for i in range(n_words)]


def create_documents_from_words(spark, word_lists):
    return create_documents_df(spark, enumerate(map(" ".join, word_lists)))


def step_score(before, anchor):
    gaps = [anchor[axis] - before[axis] - before.reach - 1 for axis in (0, 1)]
    return anchor.reach + 5 - 0.1 * sum(gaps) if min(gaps) >= 0 else float("-inf")


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_quadratic_recurrence(seed):
    rng = Random(seed)
    anchors = sorted({Anchor(*rng.choices(range(300), k=2), i % 9) for i in range(60)})
    best_scores = {}
    for anchor in anchors:
        extended_scores = [
            score + step_score(prev, anchor) for prev, score in best_scores.items()
        ]
        best_scores[anchor] = max([anchor.reach + 5, *extended_scores])

    best_chain, *other_chains = chain_anchors(anchors, seed_words=5, gap_cost=0.1)
    score = best_chain[0].reach + 5 + sum(map(step_score, best_chain, best_chain[1:]))
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(other_chains, best_chain)) == anchors


def test_merges_nearby_matches_on_same_diagonal():
    matches = [(0, 10), (8, 18), (9, 3), (40, 50)]
    assert merge_matches(matches, 16) == [
        Anchor(0, 10, 8),
        Anchor(9, 3),
        Anchor(40, 50),
    ]


def test_alignment_counts_edits_and_stops_at_unrelated_text():
    source = make_unique_words("s", 200)
    edited = [*source[:30], "new", *source[30:60], *source[62:100]]
    edited += make_unique_words("x", 30) + source[100:]
    assert list(
        align_chain(edited, source, [(5, 5), (40, 39), (150, 121)], 0.8, 8)
    ) == [
        (0, 99, 0, 100, 3),
        (129, 229, 100, 200, 0),
    ]


def test_finds_all_exact_duplicates_without_false_positives(spark, as_if_huge):
    rng, pool = Random(0), generate_words(0, 500)
    texts = []
    for doc_id in range(40):
        start, n_words = rng.randrange(400), rng.choice([20, 45, 49, 50, 51, 70, 100])
        prefix = make_unique_words(f"a{doc_id}-", doc_id % 7)
        suffix = make_unique_words(f"b{doc_id}-", doc_id % 3)
        texts.append(prefix + pool[start : start + n_words] + suffix)
    passages = collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    )

    for doc_id, start, stop, source_id, source_start, source_stop, n_edits in passages:
        duplicate = texts[doc_id][start:stop]
        source = texts[source_id][source_start:source_stop]
        assert source_id < doc_id and len(duplicate) >= 50
        assert (
            edit_distance(duplicate, source)
            <= n_edits
            <= 0.2 * max(len(duplicate), len(source))
        )

    first_doc_by_window, core_positions = {}, set()
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - 49):
            if first_doc_by_window.setdefault(tuple(text[i : i + 50]), doc_id) < doc_id:
                core_positions.update(
                    (doc_id, position) for position in range(i + 16, i + 30)
                )
    covered = {
        (doc_id, i) for doc_id, start, stop, *_ in passages for i in range(start, stop)
    }
    assert len(core_positions) > 200
    assert core_positions <= covered


def test_finds_passage_when_all_seeds_occur_in_earlier_documents(spark):
    passage = make_unique_words("p", 60)
    fragments = [passage[start : start + 35] for start in (0, 10, 25)]
    texts = [*fragments, passage, make_unique_words("x", 9) + passage]
    assert collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    ) == [(4, 9, 69, 3, 0, 60, 0)]


@pytest.mark.parametrize("regions_per_slice", [3, 10_000])
def test_finds_edited_passage_despite_earlier_partial_matches(
    spark, monkeypatch, regions_per_slice
):
    monkeypatch.setattr(seed_holders, "REGIONS_PER_SLICE", regions_per_slice)
    texts, expected = [], []
    for case in range(20):
        passage = make_unique_words(f"p{case}-", 60)
        texts += [
            passage[i : i + 35] + make_unique_words(f"q{case}-{i}-", 30)
            for i in (0, 10, 25)
        ]
        texts += [
            passage,
            make_unique_words(f"x{case}-", 9) + [*passage[:30], "other", *passage[31:]],
        ]
        expected.append((len(texts) - 1, 9, 69, len(texts) - 2, 0, 60, 1))
    assert (
        collect_sorted_rows(find_passages(create_documents_from_words(spark, texts)))
        == expected
    )


def test_finds_edited_and_periodic_passages(spark):
    passage = make_unique_words("p", 120)
    periodic = ["la", "li"] * 40
    edited = [f"other{i}" if i % 15 == 7 else word for i, word in enumerate(passage)]
    edited[60:60] = ["two", "more"]
    heavily_edited = [
        f"other{i}" if i % 3 == 0 else word for i, word in enumerate(passage)
    ]
    texts = [
        passage,
        make_unique_words("x", 10) + edited,
        heavily_edited,
        periodic,
        make_unique_words("y", 5) + periodic,
    ]
    assert collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    ) == [
        (1, 10, 132, 0, 0, 120, 10),
        (4, 5, 85, 3, 0, 80, 0),
    ]


def test_recall_is_high_at_ten_percent_edit_rate(spark):
    rng, texts = Random(0), []
    for seed in range(400):
        passage = generate_words(seed, 100)
        edited = generate_words(seed, 100)
        for i in sorted(rng.sample(range(100), 10), reverse=True):
            edited[i : i + 1] = rng.choice([["other"], [], [edited[i], "more"]])
        texts += [
            passage + generate_words(1_000 + seed, 80),
            generate_words(2_000 + seed, 80) + edited,
        ]
    pairs = set(
        collect_sorted_rows(
            find_passages(create_documents_from_words(spark, texts)),
            "source_id",
            "doc_id",
        )
    )
    assert pairs <= {(source_id, source_id + 1) for source_id in range(0, 800, 2)}
    assert len(pairs) >= 0.95 * 400


@pytest.mark.parametrize("n_words, n_edits", [(50, 9), (60, 6), (60, 9), (100, 18)])
def test_finds_passages_near_length_and_similarity_thresholds(spark, n_words, n_edits):
    rng, texts = Random(0), []
    for case in range(100):
        passage = make_unique_words(f"p{case}-", n_words)
        edit_positions = rng.sample(range(1, n_words - 1), n_edits)
        edited = [
            "other" if i in edit_positions else word for i, word in enumerate(passage)
        ]
        texts += [
            passage + make_unique_words(f"a{case}-", 20),
            make_unique_words(f"b{case}-", 20) + edited,
        ]
    passages = collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    )
    assert {(row[3], row[0]) for row in passages} == {
        (i, i + 1) for i in range(0, 200, 2)
    }
    for (
        doc_id,
        start,
        stop,
        source_id,
        source_start,
        source_stop,
        n_reported_edits,
    ) in passages:
        duplicate = texts[doc_id][start:stop]
        source = texts[source_id][source_start:source_stop]
        assert len(duplicate) >= 50
        assert (
            edit_distance(duplicate, source)
            <= n_reported_edits
            <= 0.2 * max(len(duplicate), len(source))
        )


def test_finds_passage_from_single_matching_seed(spark, as_if_huge):
    passage = make_unique_words("p", 50)
    edit_positions = [3, 8, 13, 18, 24, 29, 34, 39, 44, 47]
    edited = [
        "other" if i in edit_positions else word for i, word in enumerate(passage)
    ]
    over_edit_limit = [
        "else" if i in [*edit_positions, 1] else word for i, word in enumerate(passage)
    ]
    passages_df = find_passages(
        create_documents_from_words(spark, [passage, over_edit_limit, edited])
    )
    assert collect_sorted_rows(passages_df) == [(2, 0, 50, 0, 0, 50, 10)]


def test_covers_all_exact_duplicates_in_single_word_runs(spark, monkeypatch):
    monkeypatch.setattr(seed_holders, "REGIONS_PER_SLICE", 500)
    rng, texts = Random(0), []
    for _ in range(60):
        prefix, suffix = (
            make_unique_words(f"{side}{rng.randrange(4)}-", 12) for side in "ab"
        )
        texts.append(prefix + ["la"] * rng.randint(5, 90) + suffix)
    first_doc_by_window = {}
    duplicate_positions = set()
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - 49):
            if first_doc_by_window.setdefault(tuple(text[i : i + 50]), doc_id) < doc_id:
                duplicate_positions.update(
                    (doc_id, position) for position in range(i, i + 50)
                )
    passages = collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    )
    covered = {
        (doc_id, i) for doc_id, start, stop, *_ in passages for i in range(start, stop)
    }
    assert len(duplicate_positions) > 1_000
    assert duplicate_positions <= covered


def test_boilerplate_is_shuffled_once_per_document_not_per_seed(spark):
    boilerplate = make_unique_words("line", 30)
    texts = [
        make_unique_words(f"a{doc_id}-", 60) + boilerplate[doc_id % 25 :]
        for doc_id in range(50)
    ]
    with patch.object(
        seed_holders, "map_partitions", wraps=seed_holders.map_partitions
    ) as map_spy:
        assert (
            collect_sorted_rows(
                find_passages(create_documents_from_words(spark, texts))
            )
            == []
        )
    assert map_spy.call_args.args[0].count() == len(texts)


def test_full_arrow_batch_of_seeds_stays_under_16_mb(spark):
    texts = [
        make_unique_words("a", 30_000),
        make_unique_words("b", 10) + make_unique_words("a", 30_000)[5_000:],
    ]
    with patch.object(
        shared_seeds, "map_partitions", wraps=shared_seeds.map_partitions
    ) as map_spy:
        passages = collect_sorted_rows(
            find_passages(create_documents_from_words(spark, texts))
        )
    assert passages == [(1, 10, 25_010, 0, 5_000, 30_000, 0)]
    max_payload_bytes = max(
        len(row[-1])
        for call in map_spy.call_args_list
        for row in call.args[0].collect()
    )
    assert (
        max_payload_bytes
        * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
        < 16e6
    )


def test_payloads_of_any_length_round_trip():
    dtype = np.dtype([("small", "<i4"), ("fixed", "<u8"), ("signed", "<i8")])
    for n_records in range(1, 1_100):
        for signs in ([1], [1, -1]):
            records = np.zeros(n_records, dtype)
            records["small"], records["fixed"] = np.arange(n_records) % 200, 2**63 + 5
            records["signed"] = np.resize(signs, n_records)
            chunks = [
                chunk
                for _, chunk in shared_seeds._pieces(records, np.zeros(n_records, int))
            ]
            unpacked = shared_seeds._unpack_payloads(
                dtype, shared_seeds._pack_payloads(chunks * 2)
            )
            assert unpacked.tobytes() == records.tobytes() * 2


def test_codebook_encodes_common_words_in_two_bytes_and_round_trips(spark):
    docs_df = create_documents_from_words(spark, [make_unique_words("w", 20)])
    codebook = word_codes.WordCodebook.fit(docs_df, n_bytes=100)
    common = codebook.common[codebook.common > 0]
    all_words = np.r_[
        common, common ^ np.uint32(1 << 20), np.uint32([0, 1 << 16, 2**32 - 1])
    ]
    short_codes, rare_words = codebook.encode(all_words, np.array([[0, 20], [10, 43]]))
    assert (len(common), len(short_codes[0]), rare_words[0]) == (20, 40, b"")
    decoded = codebook.decode(b"".join(short_codes), b"".join(rare_words))
    assert decoded.tolist() == [*all_words[:20], *all_words[10:]]


def test_periodic_text_is_fetched_once_not_per_repetition(spark):
    texts = [
        make_unique_words(f"a{doc_id}-", 30) + ["la", "li"] * 300 for doc_id in range(4)
    ]
    with patch.object(
        substring_dedup, "_excerpts", wraps=substring_dedup._excerpts
    ) as excerpts_spy:
        removed_counts = collect_sorted_rows(
            dedup_passages(create_documents_from_words(spark, texts)),
            "doc_id",
            "n_removed_words",
        )
    assert removed_counts == [(0, 0), (1, 600), (2, 600), (3, 600)]
    assert max(call.args[1].count() for call in excerpts_spy.call_args_list) == 2 * 3


def test_repeated_seeds_do_not_cause_false_negatives(spark):
    texts = [
        [f"{prefix}{case}" for prefix in prefixes for _ in range(9)]
        for case in range(40)
        for prefixes in ("abcdxe", "abcdye")
    ]
    assert chaining.align_through(texts[1], texts[0], (0, 0), 0.8, 8, 50) == (
        0,
        54,
        0,
        54,
        9,
    )
    passages = collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    )
    assert passages == [(i + 1, 0, 54, i, 0, 54, 9) for i in range(0, 80, 2)]


def test_passages_do_not_depend_on_buckets_or_slices(spark, monkeypatch):
    rng = Random(0)
    pool = generate_words(0, 300)
    texts = []
    for doc_id in range(60):
        start = rng.randrange(220)
        excerpt = pool[start : start + rng.randrange(30, 80)]
        texts.append(
            [f"other{doc_id}" if rng.random() < 0.08 else word for word in excerpt]
        )
    expected = collect_sorted_rows(
        find_passages(create_documents_from_words(spark, texts))
    )
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 100)
    monkeypatch.setattr(seed_holders, "REGIONS_PER_SLICE", 7)
    assert len(expected) > 10
    assert (
        collect_sorted_rows(
            find_passages(create_documents_from_words(spark, texts).repartition(5))
        )
        == expected
    )


@pytest.mark.parametrize(
    "limits", [(0.8, 8, 50), (0.9, 2, 30), (0.7, 4, 60), (1.0, 8, 30)]
)
def test_batch_alignment_matches_individual_alignment(limits):
    rng = Random(0)
    all_words = []
    spans = []
    expected = []
    for _ in range(600):
        vocab_size = rng.choice([2, 5, 30, 300])
        shared_words = rng.choices(range(vocab_size), k=rng.randint(5, 55))
        texts = []
        offsets = []
        for _ in range(2):
            prefix, suffix = (
                rng.choices(range(vocab_size), k=rng.randrange(40)) for _ in "ab"
            )
            texts.append(prefix + shared_words + suffix)
            offsets.append(len(prefix))
            spans.append(np.add([0, offsets[-1], len(texts[-1])], len(all_words)))
            all_words += texts[-1]
        expected.append(chaining.align_through(*texts, offsets, *limits) is not None)
    spans = np.array(spans).T
    actual = chaining.has_alignment_batch(
        np.array(all_words), spans[:, ::2], spans[:, 1::2], *limits
    )
    assert 50 < sum(expected) < 550
    assert actual.tolist() == expected


def test_dedup_handles_edge_case_rows(spark):
    passage = " ".join(make_unique_words("p", 55))
    long_text = " ".join(generate_words(1, 60_000))
    rows = [
        (1, f"{passage}\n{passage}"),
        *[(2, f"\n Before\t{passage}\nafter  it ")] * 2,
        (3, None),
        (4, ""),
        (None, passage),
        (5, long_text),
        (6, f"{long_text} the-end"),
    ]
    deduped_df = dedup_passages(create_documents_df(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "n_removed_words") == [
        (None, passage, 0),
        (1, f"{passage}\n{passage}", 0),
        *[(2, "\n Before\tafter  it ", 55)] * 2,
        (3, None, 0),
        (4, "", 0),
        (5, long_text, 0),
        (6, "the-end", 60_000),
    ]


def test_passage_removal_preserves_schema(spark):
    docs_df = create_documents_from_words(
        spark, [make_unique_words("p", 50), [*make_unique_words("p", 50), "é"]]
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        deduped_df.filter("doc_id = 1"), "text", "n_chars", "start"
    ) == [("é", 1, "start")]


def test_config_rejects_min_words_below_two_windows():
    with pytest.raises(ValueError, match="two windows"):
        PassageMatchConfig(min_words=20)
