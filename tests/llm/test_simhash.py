"""Test SimHash fingerprints, similar pairs and duplicate groups against pure-Python versions."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from rowsieve.llm import components
from rowsieve.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_fingerprints,
)
from tests.llm.corpus import create_documents_df, generate_text, generate_words
from tests.support import create_df, sort_rows, collect_sorted_rows


def signed(bits):
    return bits - (bits >> 63 << 64)


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in bit_columns),
        2,
    )


def reference_component_labels(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(2, 2), (1, 2), (3, 4), (4, 16)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, max_distance, segment_bits
):
    rng = Random(max_distance)
    fingerprints = sorted(
        {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            for center in (0, 2**64 - 1, rng.getrandbits(64))
            for _ in range(150)
        }
    )
    fingerprints_df = create_df(
        spark, enumerate(map(signed, fingerprints)), "doc_id bigint, fingerprint bigint"
    )
    pairs = combinations(enumerate(fingerprints), 2)
    distances = [
        (a, b, (a_bits ^ b_bits).bit_count()) for (a, a_bits), (b, b_bits) in pairs
    ]
    expected = [pair for pair in distances if pair[2] <= max_distance]
    assert len(expected) > 50
    assert (
        collect_sorted_rows(
            find_similar_fingerprints(fingerprints_df, max_distance, segment_bits)
        )
        == expected
    )


def test_groups_match_brute_force_with_edge_case_rows(spark, as_if_huge):
    base_words = generate_words(0, 600)
    texts = [
        " ".join(generate_words(i, i // 2) + base_words[i // 2 :]) for i in range(40)
    ]
    texts += [
        None,
        "",
        " \t\x0b\n",
        "One",
        "oNE ",
        "a b",
        "A\r\nB",
        "É b",
        "é b",
        "a\xa0b c d",
    ]
    texts += ["w x y z", generate_text(1, 70_000)]
    docs = [*enumerate(texts), (3, texts[3]), (None, texts[0])]

    fingerprints = dict(enumerate(map(fingerprint_by_hand, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    labels = reference_component_labels(fingerprints, edges)
    assert any(
        (fingerprints[node] ^ fingerprints[label]).bit_count() > 2
        for node, label in labels.items()
    )
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, docs))
    ) == sort_rows(
        (doc_id, signed(fingerprints[doc_id or 0]), labels.get(doc_id))
        for doc_id, _ in docs
    )


def test_connected_components_span_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    rng = Random(0)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    labels_df = components.label_components(
        create_df(spark, edges, "a bigint, b bigint")
    )
    expected = reference_component_labels(range(200), edges)
    assert collect_sorted_rows(labels_df) == [
        (node, label) for node, label in expected.items() if node != label
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    first_text = generate_text(1, 50)
    second_text = generate_text(2, 50)
    rows = [
        (5, first_text),
        (2, first_text.replace("\n", " ")),
        (7, second_text),
        (7, second_text),
        (None, first_text),
    ]
    docs_df = create_documents_df(spark, [*rows, (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "a") == [
        (None, "a"),
        (2, "a"),
        (7, "a"),
        (8, "a"),
    ]
