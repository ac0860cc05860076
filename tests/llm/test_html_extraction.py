"""Test main text extraction on held-out and hand-written pages. All pages are synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from rowsieve.llm.crf import ChainLikelihood, ChainModel
from rowsieve.llm.html_blocks import extract_text_blocks
from rowsieve.llm.html_extraction import extract_main_text, train_extractor
from rowsieve.llm.page_layouts import generate_training_pages
from tests.llm.corpus import generate_text
from tests.support import create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

ONE, TWO, OTHER = (generate_text(seed, 30) for seed in range(3))
NAV_LINKS_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">Top news</a><li><a href="/c">Sport</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        <header><h1>Title</h1><p class="byline">By Mara</p></header><p>{ONE}<aside>{OTHER}</aside>
        <div class="ad">{OTHER}</div><p>Yes.<p>{TWO}<footer>Filed under news</footer></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>
        <footer>&copy; 2025 The Daily</footer>""",
    "named": f"""<body class="has-sidebar"><div id="cookieBanner"><p>We use cookies here.</p>
        <button>OK</button></div><div class="top-menu">{NAV_LINKS_HTML}</div><div id="wrap">
        <div class="post-body"><h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></div>
        <div class="sidebar"><p>{OTHER}</p></div><div class="comment"><p>{OTHER} {OTHER}</p></div>
        <form><p>Sign up for our letter.</p><input></form></div><div id="footer">Imprint</div>""",
    "opaque": f"""<div class="c1">{NAV_LINKS_HTML}</div><div class="c2"><div class="c3"><h1>Title</h1>
        <div>{ONE}</div><div>Yes.</div><div>{TWO}</div></div><div class="c4"><h3>More</h3>{NAV_LINKS_HTML}
        </div></div><div class="c5">&copy; 2025 The Daily. All rights reserved.</div>""",
    "table": f"""<table><tr><td>{NAV_LINKS_HTML}<td><h1>Title</h1>{ONE}<br><br>Yes.<br><br>{TWO}
        <tr><td colspan=2>&copy; 1999 The Daily</table>""",
    "flat": f"""<body><nav>{NAV_LINKS_HTML}</nav><h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>
        <footer><p>{OTHER}</p></footer></body>""",
    "wrapped in a form": f"""<form id="page"><div class="menu">{NAV_LINKS_HTML}</div><div id="content">
        <h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></div><div class="footer">Imprint</div>""",
    "unnamed comments": f"""<main><article><h1>Title</h1><p>{ONE}<p>Yes.</p><ins class="ad">{OTHER}
        </ins><p>{TWO}</p>{NAV_LINKS_HTML}</article><section><h2>Comments</h2><div><p>{OTHER}</p></div>""",
    "roles": f"""<div role="banner"><h1>The Daily</h1></div><div role="main"><h2>Title</h2><p>{ONE}
        <p>Yes.<p>{TWO}<form><p>{OTHER}</form></div><div role="contentinfo">{OTHER}</div>""",
    "wrapper named after its sidebar": f"""<nav>{NAV_LINKS_HTML}</nav><div class="content-sidebar-wrap">
        <main><h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p></main><aside>{OTHER}</aside>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_training_pages(spark))


def extract(spark, model, pages):
    rows = [(page_id, None, html) for page_id, html in enumerate(pages)]
    extracted_df = extract_main_text(create_df(spark, rows, PAGES_SCHEMA), model)
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


def path_score(model, chain, labels):
    emission_score = sum(
        model.weights[name]
        for features, label in zip(chain, labels)
        if label
        for name in features
    )
    return emission_score + sum(model.transitions[a][b] for a, b in pairwise(labels))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_likelihood_and_gradient_match_brute_force(seed):
    chains = [["a", "ab", "c", "", "bc", "b"], [], ["c"]]
    labels = [[True, True, False, False, True, False], [], [True]]
    likelihood = ChainLikelihood(chains, labels)
    parameters = np.random.default_rng(seed).normal(size=7)
    weights = dict(zip("abc", parameters.tolist()))
    model = ChainModel(weights, parameters[3:].reshape(2, 2).tolist())

    expected = 0.0
    for chain, true_labels in zip(chains, labels):
        paths = product([False, True], repeat=len(chain))
        scores = {path: path_score(model, chain, path) for path in paths}
        assert scores[tuple(model.decode(chain))] == pytest.approx(max(scores.values()))
        expected += scores[tuple(true_labels)] - np.logaddexp.reduce(
            list(scores.values())
        )

    value, gradient = likelihood.value_and_gradient(parameters)
    perturbed_values = [
        likelihood.value_and_gradient(parameters + 1e-6 * step)[0] for step in np.eye(7)
    ]
    assert value == pytest.approx(expected)
    assert gradient == pytest.approx(
        (np.array(perturbed_values) - value) / 1e-6, abs=1e-4
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c&nbsp;&lt;&#233;&amp;amp;<p>d", ["a bc <é&amp;", "d"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><title>no</title><!-- no -->a',
            ["a"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<p>a <span hidden>no</span>b<div style="display: none"><p>no</div>c',
            ["a b", "c"],
        ),
        (
            "<p>a<span hidden><span>no</span>no</span><select><option>no</select> b",
            ["a b"],
        ),
        ("</div></p><ul><li>a<li>b</ul><![if x]>c", ["a", "b", "c"]),
        ("a&#" + "9" * 5_000 + ";&#xD800;", ["a\ufffd\ufffd"]),
        ("".join(f"<t{depth}>" for depth in range(20_000)) + "a", ["a"]),
        ("1 < 2 &amp" + '<a href="' * 50_000, ["1 < 2 &"]),
        ("a<!-- torn <p>off", ["a"]),
    ],
    ids=range(10),
)
def test_extracts_text_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in extract_text_blocks(html)] == texts


def test_extracts_main_text_from_hand_written_layouts(spark, model):
    texts = dict(zip(LAYOUTS, extract(spark, model, LAYOUTS.values())))
    assert texts == dict.fromkeys(LAYOUTS, f"Title\n{ONE}\nYes.\n{TWO}")


def test_line_f1_score_on_held_out_pages(spark, model):
    pages, expected_texts = zip(*generate_training_pages(spark, 300, seed=1).collect())
    pairs = list(zip(extract(spark, model, pages), expected_texts))
    n_correct = sum(
        len(set(actual.split("\n")) & set(expected.split("\n")))
        for actual, expected in pairs
    )
    n_lines = sum(len(set(text.split("\n"))) for pair in pairs for text in pair)
    assert 2 * n_correct / n_lines >= 0.98


def test_model_learns_from_labels_rather_than_fixed_rules(spark):
    def build_page(seed):
        return f"<article>{generate_text(seed, 20)}</article><aside>{generate_text(-seed - 100, 20)}</aside>"

    rows = [
        (build_page(seed), generate_text(-seed - 100, 20)) for seed in range(30)
    ] + [(None, "a"), ("a", None)]
    inverted_model = train_extractor(
        create_df(spark, rows, "html string, main_text string"), max_pages=20
    )
    assert extract(spark, inverted_model, [build_page(50)]) == [generate_text(-150, 20)]


def test_handles_edge_case_rows(spark, model):
    lines = generate_text(0, 60_000).split("\n")
    long_page = "<article>" + "".join(f"<p>{line}" for line in lines)
    rows = [
        (1, "u", None),
        (2, None, ""),
        *[(None, "u", "<p>😀 é.")] * 2,
        (3, "u", long_page),
    ]
    pages_df = create_df(
        spark, [*rows, (4, "u", f"<nav>{NAV_LINKS_HTML}</nav>")], PAGES_SCHEMA
    )
    conflicting_columns_df = pages_df.selectExpr("*", "1 AS text", "2 AS n_chars")
    assert collect_sorted_rows(extract_main_text(conflicting_columns_df, model)) == [
        *[(None, "u", "😀 é.", 4)] * 2,
        (1, "u", "", 0),
        (2, None, "", 0),
        (3, "u", "\n".join(lines), len("\n".join(lines))),
        (4, "u", "", 0),
    ]


def test_model_without_training_data_extracts_no_text(spark):
    untrained_model = train_extractor(
        create_df(spark, [], "html string, main_text string")
    )
    assert extract(spark, untrained_model, [LAYOUTS["flat"]]) == [""]
