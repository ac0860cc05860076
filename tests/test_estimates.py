"""Test estimates, learned rules and the review model against exact counts and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations
from random import Random
from unittest.mock import patch

import pytest

from rowsieve import split
from rowsieve.feeds import CONTRACT_FIELDS
from rowsieve.operators import discovery as discovery_module
from rowsieve.operators.discovery import discover_rules
from rowsieve.operators.scoring import fit_categorical_model
from rowsieve.operators.suite import compute_metrics
from rowsieve.plans.key_checks import approx_key_distinctness
from rowsieve.plans.lifecycle import review_reject_model
from rowsieve.plans.profiles import (
    cross_column_rule_discovery,
    sampled_compliance_estimate,
    suggested_constraints,
)
from rowsieve.sources.catalog import load_rules, usable_rules
from rowsieve.sources.outputs import Output
from rowsieve.sources.tables import LINEAGE_COLUMNS, read_table
from tests.samples import RULES
from tests.support import (
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_data):
    return str(odd_data if request.param == "odd" else sample_data / "sf0.01")


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT sender, count(empno), count(DISTINCT empno),
                  count(DISTINCT (empno, id)) FILTER (empno IS NOT NULL AND id IS NOT NULL)
           FROM contract_rows LEFT JOIN feed_files USING (file_id) GROUP BY sender""",
    )
    estimates = collect_sorted_rows(approx_key_distinctness(spark, data_dir))
    for estimated, expected in zip(
        estimates, sort_rows(exact_counts.to_pylist()), strict=True
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_ten_percent_sample_is_deterministic_and_representative(spark, data_dir):
    exact_metrics_df = compute_metrics(
        read_table(spark, data_dir, "contract_rows").distinct(), RULES
    )
    estimates = collect_sorted_rows(sampled_compliance_estimate(spark, data_dir))
    assert estimates == collect_sorted_rows(
        sampled_compliance_estimate(spark, data_dir)
    )
    for (_, n_sampled, estimate), (_, n_rows, compliance) in zip(
        estimates,
        collect_sorted_rows(exact_metrics_df, "rule_no", "n_rows", "compliance"),
        strict=True,
    ):
        assert abs(n_sampled - n_rows / 10) <= 1.5 * math.sqrt(n_rows)
        assert abs(estimate - compliance) <= 2.5 / math.sqrt(n_sampled)


def test_suggested_rules_reproduce_reported_compliance(spark, data_dir, tmp_path):
    suggestions_df = suggested_constraints(spark, data_dir, output=f"{tmp_path}/out")
    reported_compliance = dict(
        collect_sorted_rows(suggestions_df, "column_name", "test_compliance")
    )

    contracts_df = read_table(spark, data_dir, "contract_rows")
    stored_rules = load_rules(
        Output.open(spark, f"{tmp_path}/out")["rules"], contracts_df.schema
    )
    holdout_df = contracts_df.filter("sent_at IS NULL OR sent_at >= '2025-06-01'")
    scores = collect_sorted_rows(
        compute_metrics(holdout_df, usable_rules(stored_rules, "suggested")),
        "rule_no",
        "compliance",
    )
    assert [score for _, score in scores] == [
        reported_compliance[name] for name in CONTRACT_FIELDS
    ]


def test_all_flagged_rows_are_scored_independently_of_partitioning(
    spark, data_dir, set_conf
):
    scores = collect_sorted_rows(review_reject_model(spark, data_dir))
    flagged_df = (
        read_table(spark, data_dir, "contract_rows")
        .filter(RULES.not_valid())
        .distinct()
    )
    assert [row[:2] for row in scores] == collect_sorted_rows(
        flagged_df, *LINEAGE_COLUMNS
    )
    assert all(0 <= score <= 1 for *_, score in scores)

    set_conf("spark.sql.shuffle.partitions", 7)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert collect_sorted_rows(review_reject_model(spark, data_dir)) == scores


def test_reject_model_meets_auc_threshold_on_holdout(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    holdout_df = read_table(spark, data_dir, "row_reviews").filter(
        "reviewed_at >= '2025-06-01'"
    )
    scored_reviews = holdout_df.join(
        review_reject_model(spark, data_dir), list(LINEAGE_COLUMNS)
    ).collect()
    rejected_scores = [
        row.reject_score for row in scored_reviews if row.decision == "reject"
    ]
    other_scores = [
        row.reject_score for row in scored_reviews if row.decision != "reject"
    ]
    u_statistic = sum(
        (a > b) + (a == b) / 2 for a in rejected_scores for b in other_scores
    )
    assert min(len(rejected_scores), len(other_scores)) >= 100
    assert u_statistic / len(rejected_scores) / len(other_scores) >= 0.78


def test_scores_default_to_half_without_training_data(spark, odd_data):
    scores_df = review_reject_model(spark, str(odd_data), learn_until=date(2000, 1, 1))
    assert set(collect_sorted_rows(scores_df, "reject_score")) == {(0.5,)}


@pytest.mark.parametrize(("n_rare", "expected"), [(2000, [0.8, 0.2]), (0, [1, 0])])
def test_predicted_probabilities_match_training_rates(spark, n_rare, expected):
    counts = [
        ("a", True, 8000),
        ("a", False, n_rare),
        ("b", True, n_rare),
        ("b", False, 8000),
    ]
    train_df = create_df(spark, counts, "trait string, yes boolean, n bigint")
    model = fit_categorical_model(train_df, ["trait"], "yes", "n")
    probabilities_df = create_df(
        spark, zip(["a", "b", "unseen"]), "trait string"
    ).select(model.chance())
    assert [row[0] for row in probabilities_df.collect()] == pytest.approx(
        [*expected, 0.5], abs=0.07
    )


def test_discovers_only_expected_rules_in_synthetic_data(spark):
    rng, rows = Random(0), []
    for _ in range(3000):
        unit = rng.choice(["A", "B", "C", "it's"])
        code = "X" if unit == "it's" and rng.random() < 0.5 else unit
        zip_code = 0 if rng.random() < 0.3 else rng.randrange(1, 100)
        town = zip_code // 2 if zip_code else rng.randrange(50)
        note = rng.choice([None, rng.random()])
        rows.append((unit, code, zip_code, town, note, note and rng.random(), 1.0))
    schema = "unit string, code string, zip int, town int, note double, rank double, same double"
    train_df = create_df(spark, rows, schema)

    discovery = discover_rules(train_df, train_df.columns)
    assert collect_sorted_rows(
        discovery.proposals, "kind", "column_a", "column_b", "n_exceptions"
    ) == [
        ("dependency", "code", "unit", 0),
        ("dependency", "zip", "town", 1),
        ("equality", "unit", "code", 1),
        ("presence", "note", "rank", 0),
        ("presence", "rank", "note", 0),
    ]
    assert set(collect_sorted_rows(discovery.proposals, "confidence")) == {(1.0,)}

    wrong_town_row = ("A", "A", 10, 49, None, None, 1.0)
    test_df = create_df(spark, [*rows, wrong_town_row], schema)
    result = split(discovery.with_lookups(test_df), discovery.rules())
    assert (
        result.valid.count(),
        collect_sorted_rows(result.invalid, *train_df.columns),
    ) == (3000, [wrong_town_row])


def test_discovers_all_recurring_exceptions_including_multiple_per_value(
    spark, as_if_huge
):
    exceptions = [(f"U{i}", f"X{i}") for i in range(40)] + [("U0", "Y")]
    rows = [(f"U{i}", f"U{i}") for i in range(40)] * 20 + exceptions * 10
    discovery = discover_rules(
        create_df(spark, rows, "id string, code string"), ["id", "code"]
    )
    equality_df = discovery.proposals.filter("kind = 'equality'")
    assert collect_sorted_rows(equality_df, "n_exceptions", "confidence") == [(41, 1.0)]

    test_df = create_df(
        spark, [*exceptions, ("U1", "Y"), ("new", "Z")], "id string, code string"
    )
    invalid_df = split(discovery.with_lookups(test_df), discovery.rules()).invalid
    assert collect_sorted_rows(invalid_df, "id", "code") == [("U1", "Y"), ("new", "Z")]


def test_pruned_dependency_search_matches_brute_force(spark):
    rng, rows = Random(1), []
    for _ in range(2000):
        key = rng.randrange(300)
        noisy_keys = [
            key if rng.random() > p else rng.randrange(9999) for p in (0.06, 0.12)
        ]
        skewed_keys = [key if rng.random() > p else -1 for p in (0.45, 0.55)]
        rows.append((key, key % 7, *noisy_keys, *skewed_keys))

    expected = []
    for a, b in permutations(range(6), 2):
        groups = defaultdict(Counter)
        for row in rows:
            groups[row[a]][row[b]] += 1
        group_stats = [
            (counts.total(), max(counts.values())) for counts in groups.values()
        ]
        eligible_groups = [
            (n_rows, n_mode) for n_rows, n_mode in group_stats if n_rows < 10 * n_mode
        ]
        n_rows, n_mode = (
            sum(stats[i] - 1 for stats in eligible_groups) for i in (0, 1)
        )
        if n_rows + len(eligible_groups) > 1000 and n_mode >= 0.9 * n_rows:
            expected.append((f"c{a}", f"c{b}", n_rows, n_mode))

    df = create_df(spark, rows, ", ".join(f"c{i} int" for i in range(6)))
    dependencies_df = discover_rules(df, df.columns).proposals.filter(
        "kind = 'dependency'"
    )
    assert 5 < len(expected) < 20
    assert (
        collect_sorted_rows(
            dependencies_df, "column_a", "column_b", "n_rows", "n_following"
        )
        == expected
    )


def test_discovery_join_input_is_linear_in_columns_and_value_counts_avoid_sort(spark):
    rows = [tuple(f"{column}{i % 50}" for column in "abcde") for i in range(200)]
    df = create_df(spark, rows, ", ".join(f"{column} string" for column in "abcde"))
    with (
        patch.object(
            discovery_module, "join_lookup", wraps=discovery_module.join_lookup
        ) as join_spy,
        patch.object(
            discovery_module, "checkpoint", wraps=discovery_module.checkpoint
        ) as checkpoint_spy,
    ):
        proposals_df = discover_rules(df, df.columns).proposals
    assert proposals_df.filter("kind = 'dependency'").count() == 20
    assert max(call.args[0].count() for call in join_spy.call_args_list) <= 5 * len(
        rows
    )
    assert "Sort" not in get_physical_plan(checkpoint_spy.call_args_list[0].args[0])


@pytest.mark.parametrize("max_gathered", [8, 10_000])
def test_lookup_uses_mode_and_breaks_ties_by_smallest_value(
    spark, monkeypatch, max_gathered
):
    monkeypatch.setattr(discovery_module, "MAX_GATHERED_ROWS", max_gathered)
    values_by_key = {
        "tie": "zzyyx",
        "late": "xyzz",
        "pair": "yx",
        "hot": "zzzzyyyyxw",
        "once": ["x", None],
    }
    rows = [(f"k{i}", f"v{i}") for i in range(50)] * 8 + [(None, "x")] * 2
    rows += [(key, value) for key, values in values_by_key.items() for value in values]
    discovery = discover_rules(create_df(spark, rows, "a string, b string"), ["a", "b"])
    expected_modes = {"tie": "y", "late": "z", "pair": "x", "hot": "y"} | dict(
        rows[:50]
    )
    entries = collect_sorted_rows(
        discovery.lookups.filter("lookup = 'b_usual_for_a'"), "value", "allowed"
    )
    assert entries == sorted((key, (value,)) for key, value in expected_modes.items())
    rule_df = discovery.proposals.filter("lookup = 'b_usual_for_a'")
    assert collect_sorted_rows(rule_df, "n_rows", "n_following") == [(367, 355)]


def test_discovery_finds_known_exception_in_sample_feeds(spark, sample_data):
    proposals_df = cross_column_rule_discovery(spark, str(sample_data / "sf0.01"))
    assert collect_sorted_rows(
        proposals_df.filter("kind = 'equality'"), "table_name", "rule_sql"
    ) == [
        ("contract_rows", "`id` = `code`"),
        (
            "employee_records.key_list",
            "`code` = `id` OR (`code` = 'EXP' AND `id` = 'TOR')",
        ),
    ]
