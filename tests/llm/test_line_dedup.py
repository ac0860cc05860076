"""Test line deduplication against a brute-force pairwise comparison, using synthetic typos."""

from itertools import combinations
from random import Random

import pytest

from rowsieve.llm import edit_join, segments
from rowsieve.llm.edit_distance import bounded_edit_distance
from rowsieve.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    remove_repeated_lines,
    find_similar_lines,
)
from tests.llm.corpus import (
    create_documents_df,
    edit_distance,
    generate_text,
    apply_random_edits,
)
from tests.support import collect_sorted_rows

BOILERPLATE_LINE = "Subscribe to our weekly letter today"


def reference_similar_pairs(docs, config):
    first_occurrences = {}
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate(text.split("\n")):
            if len(line) >= config.min_fuzzy_chars:
                first_occurrences.setdefault(line, (doc_id, line_no))
    distances = {
        (*first_occurrences[a], *first_occurrences[b]): bounded_edit_distance(
            a, b, config.max_edits
        )
        for a, b in combinations(first_occurrences, 2)
    }
    return sorted((*pair, distance) for pair, distance in distances.items() if distance)


def generate_misspelled_docs(seed, base_lines, n_docs, max_edits=3):
    rng = Random(seed)

    def generate_line():
        return apply_random_edits(
            rng, rng.choice(base_lines), rng.randint(0, max_edits)
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(4)))
        for doc_id in range(n_docs)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 6])
def test_bit_parallel_edit_distance_matches_dynamic_programming(max_edits):
    rng = Random(max_edits)
    for _ in range(1_500):
        a = "".join(rng.choices("abé😀"[: rng.randint(1, 4)], k=rng.randint(0, 14)))
        b = apply_random_edits(rng, a, rng.randint(0, max_edits + 2))
        distance = edit_distance(a, b)
        assert bounded_edit_distance(a, b, max_edits) == (
            distance if distance <= max_edits else None
        )


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_similar_lines_always_share_a_segment_key(max_edits):
    rng = Random(max_edits)
    for _ in range(1_500):
        line = "".join(rng.choices("abcdefgh", k=rng.randint(14, 30)))
        shorter, longer = sorted(
            [line, apply_random_edits(rng, line, max_edits)], key=len
        )
        index_keys, lookup_keys = (
            segments.probe_keys(text, segments.even_probes(len(text), max_edits))
            for text in (shorter, longer)
        )
        assert set(index_keys[: max_edits + 1]) & set(lookup_keys)


@pytest.mark.parametrize("max_edits", [1, 3])
def test_similar_pairs_match_brute_force(spark, max_edits):
    docs = generate_misspelled_docs(
        max_edits,
        [BOILERPLATE_LINE, "ab" * 11, generate_text(1, 20)],
        40,
        max_edits + 1,
    )
    config = LineMatchConfig(max_edits)
    pairs = collect_sorted_rows(
        find_similar_lines(create_documents_df(spark, docs), config)
    )
    assert len(pairs) > 50
    assert pairs == reference_similar_pairs(docs, config)


def test_finds_all_similar_pairs_in_skewed_buckets(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(edit_join, "LINES_PER_BUCKET", 40)
    rng = Random(0)
    order_numbers = [
        "".join(rng.choices("0123", k=rng.randint(8, 9))) for _ in range(200)
    ]
    docs = generate_misspelled_docs(0, [BOILERPLATE_LINE], 80)
    docs += [
        (100 + i, f"Your order number is {number}, thanks")
        for i, number in enumerate(order_numbers)
    ]
    assert collect_sorted_rows(
        find_similar_lines(create_documents_df(spark, docs))
    ) == reference_similar_pairs(docs, LineMatchConfig())


def test_removes_exactly_the_lines_with_an_earlier_match(spark):
    docs = generate_misspelled_docs(5, [BOILERPLATE_LINE, generate_text(1, 20)], 60)
    expected, seen_lines = [], []
    for doc_id, text in docs:
        retained_lines = []
        for line in text.split("\n"):
            if all(
                bounded_edit_distance(line, other, 2) is None for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(line)
        expected.append((doc_id, "\n".join(retained_lines), 4, 4 - len(retained_lines)))
    assert (
        collect_sorted_rows(dedup_lines(create_documents_df(spark, docs))) == expected
    )


def test_deduplicates_numbered_lines_without_materializing_all_pairs(spark):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id", f"printf('{BOILERPLATE_LINE}: %04d', id) AS text"
    )
    assert collect_sorted_rows(
        dedup_lines(docs_df).filter("n_removed = 0"), "doc_id"
    ) == [(0,)]


def test_templated_lines_are_segmented_where_they_differ():
    rng = Random(0)
    templated_lines = [
        f"{'x' * 500}{rng.randrange(10**9):09}{'y' * 40}" for _ in range(64)
    ]
    assert segments.choose_balanced_cuts(templated_lines, 2) == [0, 503, 506, 549]
    assert (
        segments.choose_balanced_cuts(
            [f"{'x' * i}y{'x' * (63 - i)}" for i in range(64)], 2
        )
        is None
    )


def test_handles_edge_case_rows(spark):
    long_line = generate_text(1, 40_000).replace("\n", " ")
    docs = [
        (1, f"{BOILERPLATE_LINE}\n\nshort\n{BOILERPLATE_LINE}\ntwelve chars"),
        (2, f"short\n{BOILERPLATE_LINE}!!\ntwelve chars\ntwelve charz"),
        *[(3, f"{BOILERPLATE_LINE}\nThe third document, sent twice")] * 2,
        (4, None),
        (5, ""),
        (None, BOILERPLATE_LINE),
        (6, long_line),
        (7, f"X{long_line}X\nend"),
    ]
    assert collect_sorted_rows(dedup_lines(create_documents_df(spark, docs))) == [
        (None, BOILERPLATE_LINE, 1, 0),
        (1, f"{BOILERPLATE_LINE}\n\nshort\ntwelve chars", 5, 1),
        (2, "twelve charz", 4, 3),
        *[(3, "The third document, sent twice", 2, 1)] * 2,
        (4, None, 0, 0),
        (5, "", 1, 0),
        (6, long_line, 1, 0),
        (7, "end", 2, 1),
    ]


def test_removes_exact_duplicates_of_any_length_and_preserves_blank_lines(spark):
    text = f"Yes.\n\n \t\r\n}}\n{BOILERPLATE_LINE}"
    docs_df = create_documents_df(spark, [(1, text), (2, text), (3, "Yes!\né\né\n}")])
    assert collect_sorted_rows(dedup_lines(docs_df)) == [
        (1, text, 5, 0),
        (2, "\n \t\r", 5, 3),
        (3, "Yes!\né", 4, 2),
    ]
    assert collect_sorted_rows(remove_repeated_lines(docs_df), "doc_id") == [(1,), (3,)]


def test_line_removal_preserves_columns_and_drops_emptied_documents(spark, as_if_huge):
    docs_df = create_documents_df(
        spark,
        [
            (1, BOILERPLATE_LINE),
            (2, f"{BOILERPLATE_LINE}\n "),
            (3, f"{BOILERPLATE_LINE}.\nown"),
            (4, None),
        ],
    )
    deduplicated_df = remove_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_chars", "lines"
    ) == [
        (1, BOILERPLATE_LINE, len(BOILERPLATE_LINE), "lines"),
        (3, "own", 3, "lines"),
        (4, None, None, "lines"),
    ]


def test_config_rejects_min_fuzzy_chars_too_small_for_max_edits():
    with pytest.raises(ValueError, match="min_fuzzy_chars"):
        LineMatchConfig(max_edits=10)
