"""Tests for URL rule matching and the language model on held-out URLs. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from rowsieve.llm.queries import URL_RULES
from rowsieve.llm.url_filter import UrlRule, filter_urls, create_rule_table
from rowsieve.llm.url_model import with_boundary_markers, train_url_model
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.support import (
    create_df,
    sort_rows,
    paths_for_large_data,
    collect_sorted_rows,
)

LABELLED_URLS_SCHEMA = "url string, rejected boolean"
TOPICS = {
    False: "library science history garden museum physics atlas".split(),
    True: "casino jackpot bonus xxx pills lotto win777".split(),
}


def generate_labelled_urls(seed, n_urls, wrong_labels=0.0):
    rng = Random(seed)
    for i in range(n_urls):
        is_spam = i % 4 == 0
        host, folder, name = rng.choices(TOPICS[is_spam], k=3)
        url = f"https://{host}.example.net/{folder}/{name}-{rng.randrange(10**5)}"
        yield url, is_spam != (rng.random() < wrong_labels)


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_df(
            spark,
            generate_labelled_urls(0, 4_000, wrong_labels=0.1),
            LABELLED_URLS_SCHEMA,
        )
    )


def test_longest_matching_rule_takes_precedence(spark, as_if_huge):
    long_path = "/" + "x" * 200_000
    cases = [
        ("http://a.org/x?y#z", "a.org", "/x", "org/", "allow"),
        (
            "https://WWW.Example.ORG/es/1",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("://com/de/?u=http://a.org/", "com", "/de/", "com/de/", "block"),
        *[("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow")] * 2,
        (f"http://a.org{long_path}", "a.org", long_path, "org/", "allow"),
        ("http://both.net/", "both.net", "/", "both.net/", "block"),
        ("http://a.org?/", "a.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("http://a.com/de", "a.com", "/de", None, None),
        *[(url, "", "", None, None) for url in ("a.org/", "", None)],
    ]
    extra_rules = [
        UrlRule("allow", "both.net"),
        UrlRule("block", "Both.net"),
        UrlRule("block", None),
    ]
    pages_df = create_df(spark, [case[:1] for case in cases], "url string")
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in [*CONFLICTING_COLUMN_NAMES, "host", "verdict"]}
    )
    classified_df = filter_urls(
        pages_df, create_rule_table(spark, [*URL_RULES, *extra_rules])
    )

    rows = collect_sorted_rows(classified_df, "url", "host", "path", "rule", "verdict")
    assert [(*row[:4], row[3] and row[4]) for row in rows] == sort_rows(cases)
    assert {row[4] for row in rows} == {"allow", "block"}


def test_classifies_held_out_urls_accurately(spark, model):
    urls_df = create_df(spark, generate_labelled_urls(1, 1_000), LABELLED_URLS_SCHEMA)
    classified_df = filter_urls(urls_df, create_rule_table(spark, []), model)
    assert classified_df.filter("rejected = (verdict = 'block')").count() >= 970


def test_probabilities_are_calibrated_on_held_out_urls(spark, model):
    urls_df = create_df(
        spark, generate_labelled_urls(2, 4_000, wrong_labels=0.1), LABELLED_URLS_SCHEMA
    )
    by_verdict = filter_urls(urls_df, create_rule_table(spark, []), model).groupBy(
        "verdict"
    )
    rates = collect_sorted_rows(
        by_verdict.agg(
            F.avg("reject_probability"), F.avg(F.col("rejected").cast("int"))
        )
    )
    assert len(rates) == 2
    for _, predicted, observed in rates:
        assert predicted == pytest.approx(observed, abs=0.05)


@pytest.mark.parametrize("context", ["", "\x02", "\x02htt", "casi", "-123", "zzzz"])
def test_next_character_probabilities_sum_to_one(model, context):
    alphabet = [*map(chr, range(32, 127)), "\x03"]
    assert sum(
        model.rejected.probability(context + char) for char in alphabet
    ) == pytest.approx(1)


def test_retains_long_ngrams_for_rare_host_in_large_class(spark):
    url_expr = "concat(if(id < 40, 'http://qzjxk.net/', 'http://a.net/'), repeat('page/', 100), id)"
    labelled_df = spark.range(10_000).selectExpr(
        f"{url_expr} AS url", "id % 2 = 0 AS rejected"
    )
    assert train_url_model(labelled_df).rejected.probability("qzjxk") > 0.9


def test_scores_match_when_model_is_too_large_to_broadcast(spark, model):
    edge_cases = [
        (None, None),
        ("", None),
        ("é" * 300, None),
        *[("http://a.net/", None)] * 2,
    ]
    urls_df = create_df(
        spark, [*generate_labelled_urls(3, 50), *edge_cases], LABELLED_URLS_SCHEMA
    )
    expected = collect_sorted_rows(
        model.with_score(urls_df, with_boundary_markers(urls_df.url))
    )
    with paths_for_large_data(spark):
        large_model = train_url_model(
            create_df(
                spark,
                generate_labelled_urls(0, 4_000, wrong_labels=0.1),
                LABELLED_URLS_SCHEMA,
            )
        )
        actual = collect_sorted_rows(
            large_model.with_score(urls_df, with_boundary_markers(urls_df.url))
        )
    assert not {"accepted", "rejected"} & vars(large_model).keys()
    assert actual == [pytest.approx(row, abs=1e-12) for row in expected]


def test_scores_are_length_normalized(spark, model):
    urls_df = create_df(spark, [("/casino" * 50,), ("/casino" * 500,)], "url string")
    (low,), (high,) = collect_sorted_rows(
        model.with_score(urls_df, with_boundary_markers(urls_df.url)), "score"
    )
    assert 0 < low == pytest.approx(high, rel=0.1)


def test_model_trained_on_rule_labels_classifies_unmatched_hosts(spark):
    def make_row_with_host(url, host):
        return (f"https://{host}/{url.split('/', 3)[3]}",)

    training_rows = [
        make_row_with_host(url, "a.biz" if is_spam else "a.edu")
        for url, is_spam in generate_labelled_urls(0, 400)
    ]
    unseen_rows = [("https://b.net/casino/bonus-1",), ("https://b.net/museum/atlas-1",)]
    rules_df = create_rule_table(
        spark, [UrlRule("block", "biz"), UrlRule("allow", "edu")]
    )
    unmatched_df = filter_urls(
        create_df(spark, training_rows + unseen_rows, "url string"), rules_df
    ).filter("rule IS NULL")
    assert [
        verdict for _, verdict in collect_sorted_rows(unmatched_df, "url", "verdict")
    ] == ["block", "allow"]


def test_model_blocks_nothing_without_examples_of_both_classes(spark):
    pages_df = create_df(
        spark, [("http://a.com/de/",), ("http://a.net/de/",)], "url string"
    )
    classified_df = filter_urls(pages_df, create_rule_table(spark, URL_RULES))
    assert collect_sorted_rows(classified_df, "verdict", "reject_probability") == [
        ("allow", 0.5),
        ("block", 0.5),
    ]
