"""Test quality metrics against pure-Python versions, and filtering on synthetic low-quality text."""

import math
import re
from collections import Counter
from random import Random

import pytest

from rowsieve.llm.quality import (
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    FUNCTION_WORDS,
    create_documents_df,
    generate_text,
    generate_words,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def reference_js_distance(distribution, reference):
    def entropy(values):
        return -sum(value * math.log2(value) for value in values if value)

    mixture = [(p + q) / 2 for p, q in zip(distribution, reference)]
    return math.sqrt(
        entropy(mixture) - (entropy(distribution) + entropy(reference)) / 2
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for lang in ("en", "de")
        for seed in range(30)
    ]
    low_quality_rows = [
        (seed, generate_text(seed, 200).upper().replace(" ", "!!! "))
        for seed in range(5)
    ]
    low_quality_rows += [(0, "buy it now " * 200)] * 20 + [
        (0, " ".join(map(str, range(100_000))))
    ]
    return fit_references(
        create_documents_df(
            spark, [*rows, *low_quality_rows, (1, generate_text(1, 50), "xx")]
        )
    )


def test_base_metrics_match_reference_on_random_and_edge_case_texts(spark, as_if_huge):
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " ",
        "\t",
        "\r\n",
        "\x0b",
        "😀#",
        "\xa0",
        "\x85",
        "É<",
    ]
    texts = ["".join(rng.choices(fragments[: 3 + i % 11], k=i)) for i in range(150)]
    text_at_repetition_limit = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    texts += [
        None,
        text_at_repetition_limit,
        text_at_repetition_limit.replace(" 39", ""),
        generate_text(0, 30_000) * 2,
    ]
    rows = [*enumerate(texts), (100, texts[100]), (None, texts[50], None)]
    assert collect_sorted_rows(
        evaluate_quality(create_documents_df(spark, rows)),
        "doc_id",
        *BASE_METRIC_COLUMNS,
    ) == sort_rows(
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text, *_ in rows
    )


def test_references_include_function_words_and_ignore_low_quality_text(references):
    languages = {row.lang: row for row in references.languages.rows.collect()}
    assert languages.keys() == {"en", "de"}
    for lang, row in languages.items():
        assert set(row.common_words[:10]) == set(FUNCTION_WORDS[lang])
        assert sum(row.word_shares) == pytest.approx(1)
        assert row.char_shares[-2:] == [0, 0]


def test_drops_low_quality_text_and_keeps_prose(spark, references):
    text = generate_text(100, 300)
    cases = [
        (text, "en", True),
        (generate_text(100, 300, "de"), "de", True),
        (generate_text(100, 12), "en", True),
        (
            text + " Write to mara@example.com or call 555-0100 (after 9:30)!",
            "en",
            True,
        ),
        (text, None, True),
        (text, "xx", True),
        (text, "de", False),
        (text.upper(), "en", False),
        (text.upper(), None, False),
        (text.replace(" ", "$$$ "), "en", False),
        (" | ".join(generate_words(100, 300)), "en", False),
        (
            " ".join(word for word in generate_words(100, 600) if len(word) > 4),
            "en",
            False,
        ),
        (generate_text(100, 9), "en", False),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in enumerate(cases)]
    )
    filtered_df = drop_low_quality(docs_df, references)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id, c in enumerate(cases) if c[2]
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(filtered_df))


def test_js_distances_match_reference_and_are_null_for_short_text(spark, references):
    english_reference = references.languages.rows.where("lang = 'en'").first()
    text = "The the of 7, é-$ " * 10
    char_class_counts = [50, 80, 10, 10, 10, 10, 10]
    word_counts = [text.split().count(word) for word in english_reference.common_words]
    word_counts.append(50 - sum(word_counts))
    quality_df = evaluate_quality(
        create_documents_df(spark, [(1, text), (2, "! " * 20)]), references
    )
    long_text_row, short_text_row = collect_sorted_rows(
        quality_df, "doc_id", "char_distance", "word_distance"
    )
    assert long_text_row[1:] == pytest.approx(
        (
            reference_js_distance(
                [count / 180 for count in char_class_counts],
                english_reference.char_shares,
            ),
            reference_js_distance(
                [count / 50 for count in word_counts], english_reference.word_shares
            ),
        )
    )
    assert short_text_row == (2, None, None)


def test_js_distance_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    rows = [([0.25, 0.75], [0.25, 0.75]), ([1.0, 0.0], [0.0, 1.0])]
    pairs_df = create_df(spark, rows, "p array<double>, q array<double>")
    assert collect_sorted_rows(
        pairs_df.select(jensen_shannon_distance(pairs_df.p, pairs_df.q))
    ) == [(0.0,), (1.0,)]
