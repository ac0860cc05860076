"""Test spaced-seed overlap detection against a brute-force search, using synthetic contamination."""

from itertools import combinations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowsieve.llm import bloom
from rowsieve.llm.decontamination import (
    OverlapConfig,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from rowsieve.llm.words import Words
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import create_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEM_WORDS = (
    "Which größe has the café that lies at the far end of the old harbour road".split()
)


def replace_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def reference_overlaps(texts, items):
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        mismatches = [
            (
                sum(
                    a != b for a, b in zip(text[start : start + 13], item[item_start:])
                ),
                start,
            )
            for start, item_start in product(
                range(len(text) - 12), range(len(item) - 12)
            )
        ]
        if starts := [start for n_mismatches, start in mismatches if n_mismatches <= 2]:
            yield doc_id, item_id, min(starts), max(starts) + 13, min(mismatches)[0]


def test_word_hashes_match_only_for_equal_words():
    rng = Random(0)
    vocabulary = [
        "x" * n + suffix
        for n in (0, 7, 8, 15, 31, 32, 90)
        for suffix in ("a", "b", "é", "a\0")
    ]
    texts = [
        " \t".join(rng.choices(vocabulary, k=n_words))
        for n_words in (0, 200, 0, 1, 200)
    ]
    tokenized = Words.as_written(pa.array(texts))
    words = [word for text in texts for word in text.split()]
    assert tokenized.words_per_row.tolist() == [0, 200, 0, 1, 200]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


@pytest.mark.parametrize("max_bits", [bloom.MAX_BITS, 64])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr(bloom, "MAX_BITS", max_bits)
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    members_df = create_df(spark, zip(hashes[:500].tolist()), "seed bigint")
    hits = bloom.BloomFilter.of(members_df, "seed", 500).may_hold(hashes)
    assert hits[:500].all()
    assert hits.all() if max_bits == 64 else hits[500:].sum() < 5


def test_overlap_tolerates_any_two_substitutions_but_not_three(spark):
    item = BENCHMARK_ITEM_WORDS[:13]
    texts = [
        replace_words(item, positions)
        for positions in [*combinations(range(13), 2), (0, 1, 2)]
    ]
    benchmark_df = create_df(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA)
    overlaps_df = find_overlaps(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert collect_sorted_rows(overlaps_df) == [
        (doc_id, 7, 0, 13, 2) for doc_id in range(78)
    ]


def test_overlaps_match_brute_force(spark, as_if_huge):
    rng = Random(0)
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(40)]
    items = [rng.choices("abc", k=rng.randint(13, 40)) for _ in range(15)]
    texts.append(["a", "b"] * 500)
    items.append(["b", "a"] * 10)
    docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    overlaps = collect_sorted_rows(
        find_overlaps(
            docs_df, create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
        )
    )
    assert len(overlaps) > 10
    assert overlaps == list(reference_overlaps(texts, items))


def test_handles_edge_case_rows(spark):
    item = " ".join(BENCHMARK_ITEM_WORDS)
    short_item = "one two three four five six seven eight"
    items = [
        *[(1, item)] * 2,
        (None, short_item),
        (3, None),
        (4, ""),
        (5, "too short to be evidence"),
    ]
    rows = [
        *[(1, "“" + item.upper().replace(" ", "!!\n") + "”")] * 2,
        (2, f"{generate_text(0, 60_000)} {short_item}."),
        (3, short_item.replace("two", "too") + ", too short to be evidence"),
        (4, None),
        (5, ""),
        (None, item),
    ]
    docs_df = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    assert collect_sorted_rows(contamination_report(docs_df, benchmark_df)) == [
        (None, False, 0, ()),
        *[(1, True, 1, ((1, 0, 16, 0),))] * 2,
        (2, True, 1, ((None, 60_000, 60_008, 0),)),
        *[(doc_id, False, 0, ()) for doc_id in (3, 4, 5)],
    ]
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (5,),
    ]


def test_config_rejects_masks_that_miss_overlaps():
    with pytest.raises(ValueError, match="miss some overlaps"):
        OverlapConfig(masks=("11111111",))
