"""Test root resolution, connected components and fuzzy matching against pure Python references."""

from itertools import combinations
from random import Random

import pytest

from rowsieve.operators.links import clusters_by_shared_value, find_roots
from rowsieve.operators.near_matches import find_near_matches
from tests.support import create_df, collect_sorted_rows


def test_find_roots_resolves_long_chains_and_excludes_cycles_and_orphans(spark):
    chain_edges = [(node, node - 1 if node else None) for node in range(300)]
    rootless_edges = [
        (400, 401),
        (401, 402),
        (402, 400),
        (403, 400),
        (500, 500),
        (600, 999),
    ]
    roots_df = find_roots(
        create_df(spark, chain_edges + rootless_edges, "node bigint, parent bigint")
    )
    assert collect_sorted_rows(roots_df, "node", "root", "links") == [
        (node, 0, node) for node in range(300)
    ]


def test_find_roots_returns_empty_when_no_root_exists(spark):
    assert (
        collect_sorted_rows(
            find_roots(create_df(spark, [(1, 2), (2, 1)], "node bigint, parent bigint"))
        )
        == []
    )


def test_clusters_match_reference_connected_components(spark):
    rng = Random(1)
    path = rng.sample(range(200), 200)
    pairs = [(member, i + offset) for i, member in enumerate(path) for offset in (0, 1)]
    pairs += [(rng.randrange(200, 500), rng.randrange(1000, 1300)) for _ in range(300)]
    pairs += [(member, 7777) for member in range(480, 700)] + [
        (900, None),
        (None, 7777),
    ]

    clusters = []
    for member, value in pairs[:-1]:
        members, values = {member}, {value} - {None}
        for overlapping in [
            cluster
            for cluster in clusters
            if member in cluster[0] or value in cluster[1]
        ]:
            clusters.remove(overlapping)
            members, values = members | overlapping[0], values | overlapping[1]
        clusters.append((members, values))

    result_df = clusters_by_shared_value(
        create_df(spark, pairs, "m bigint, v bigint"), "m", "v"
    )
    assert collect_sorted_rows(
        result_df, "m", "cluster_id", "n_members", "n_values"
    ) == sorted(
        (member, min(members), len(members), len(values))
        for members, values in clusters
        for member in members
    )


def is_one_edit(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("length", [1, 2, 31, 32, 64])
def test_find_near_matches_agrees_with_brute_force(spark, length):
    rng = Random(length)
    base = "".join(rng.choices("ab\U0001f600", k=length))
    texts = [base, base, base[2:], base + "xx"]
    for i in range(length + 1):
        prefix, suffix = base[:i], base[i + 1 :]
        texts += [prefix + suffix, prefix + "x" + suffix, prefix + "a" + base[i:]]
    rows = [(key, "block", text) for key, text in enumerate(texts)]
    rows += [
        (0, "block", base),
        (900, "other", base),
        (901, None, base),
        (902, "block", None),
    ]

    df = create_df(spark, rows, "key bigint, block string, text string")
    assert collect_sorted_rows(find_near_matches(df, "key", "block", "text")) == [
        (key_a, key_b, int(a != b))
        for (key_a, a), (key_b, b) in combinations(enumerate(texts), 2)
        if a == b or is_one_edit(a, b)
    ]


def test_long_strings_are_matched_without_truncation(spark):
    # The length is a perfect square, so removing one character changes the chunk size.
    base = "".join(Random(0).choices("abcdé", k=400 * 400))
    with_deletion = base[:70_000] + base[70_001:]
    with_substitution = base[:-1] + "x"
    texts = [
        base,
        with_deletion,
        with_substitution,
        "yy" + base,
        "a" * 50_000,
        "a" * 50_001,
    ]
    rows = [(key, "block", text) for key, text in enumerate(texts)]
    df = create_df(spark, rows, "key bigint, block string, text string")
    assert collect_sorted_rows(find_near_matches(df, "key", "block", "text")) == [
        (0, 1, 1),
        (0, 2, 1),
        (4, 5, 1),
    ]
