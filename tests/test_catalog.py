"""Tests for rules stored in the catalog table, including invalid rules."""

import pytest

from rowsieve import Rule, rules
from rowsieve.plans import catalog_checks
from rowsieve.sources import catalog
from tests.samples import make_contract_row
from tests.support import append_rows, create_df, collect_sorted_rows

MALFORMED_CONDITIONS = [
    "empno RLIKE '['",
    r"empno LIKE 'a\\b'",
    "to_date(contractexpdate, 'YYYY-MM-dd') > DATE '2020-01-01'",
]


def make_catalog_row(rule_id, rule_set, condition):
    return (rule_id, rule_set, f"rule {rule_id}", condition, None, "Error", None)


def create_data_dir(data_dir, *catalog_entries):
    contracts = [
        make_contract_row(1, 1),
        make_contract_row(1, 2, empname=None),
        make_contract_row(1, 3, empno=None),
    ]
    append_rows(data_dir, "contract_rows", contracts)
    append_rows(data_dir, "feed_files", [])
    append_rows(
        data_dir,
        "rule_catalog",
        [make_catalog_row(*entry) for entry in catalog_entries],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "condition",
    [
        "",
        "length(empno) > AND (",
        "true) OR (true",
        "pay_band > 1",
        "length(empno)",
        "count(*) > 1",
        "row_number() OVER (ORDER BY line_no) = 1",
        "explode(array(true))",
        "line_no IN (SELECT 1)",
        "rand() < 0.5",
        "true AS named",
        *MALFORMED_CONDITIONS,
        "regexp_extract(empno, '(', 0) = ''",
        "empno IS NULL AND id RLIKE '['",
        "1 / (line_no - 1) > 0 AND id RLIKE '['",
    ],
)
def test_invalid_conditions_return_error(spark, condition):
    assert catalog.find_rule_error(
        Rule(condition), create_df(spark, [], "contract_rows")
    )


@pytest.mark.parametrize(
    "condition",
    [
        "EMPNO = '1' OR Id IS NULL",
        "true -- for now",
        "int(empno) > 0",
        "to_date(id) > sent_at",
    ],
)
def test_valid_conditions_return_no_error(spark, condition):
    assert (
        catalog.find_rule_error(Rule(condition), create_df(spark, [], "contract_rows"))
        is None
    )


def test_dry_run_reports_counts_for_valid_drafts_and_errors_for_invalid(
    spark, tmp_path, caplog
):
    data_dir = create_data_dir(
        tmp_path,
        (3, "draft", "empno > '2'"),
        (2, "draft", "pay_band > 1"),
        (1, "Draft", "false"),
    )
    invalid_result, valid_result = collect_sorted_rows(
        catalog_checks.catalog_rule_dry_run(spark, data_dir)
    )
    assert valid_result == (3, True, 2, 1, 1, None)
    assert invalid_result[:5] == (2, False, None, None, None)
    assert "pay_band" in invalid_result[5]
    assert "Skipping rule 2 of set draft" in caplog.text


def test_dry_run_isolates_drafts_with_runtime_errors(spark, tmp_path):
    conditions = ["line_no > 1", "int(empname) > 0", "true", "1 / (line_no - 2) > 0"]
    data_dir = create_data_dir(
        tmp_path, *[(i, "draft", condition) for i, condition in enumerate(conditions)]
    )
    results = collect_sorted_rows(catalog_checks.catalog_rule_dry_run(spark, data_dir))
    assert [row[1:3] for row in results] == [
        (True, 1),
        (False, None),
        (True, 0),
        (False, None),
    ]
    assert "Mara Olsen" in results[1][-1]


def test_errors_are_ordered_by_rule_id_and_default_to_negated_condition(
    spark, tmp_path
):
    data_dir = create_data_dir(
        tmp_path, (9, "hygiene", "line_no < 3"), (4, "hygiene", "line_no = 1")
    )
    assert collect_sorted_rows(
        catalog_checks.catalog_rule_validation(spark, data_dir)
    ) == [
        (1, 2, "invalid", 1, "!(line_no = 1)"),
        (1, 3, "invalid", 2, "!(line_no = 1),!(line_no < 3)"),
    ]


def test_catalog_without_valid_rules_rejects_no_rows(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, (1, "intake_v2", "("))
    assert (
        collect_sorted_rows(catalog_checks.catalog_rule_validation(spark, data_dir))
        == []
    )
    assert (
        collect_sorted_rows(catalog_checks.catalog_check_suites(spark, data_dir)) == []
    )
    assert (
        collect_sorted_rows(catalog_checks.catalog_rule_dry_run(spark, data_dir)) == []
    )
    assert (
        collect_sorted_rows(catalog_checks.catalog_rule_overlap(spark, data_dir)) == []
    )
    impact_df = catalog_checks.rule_set_change_impact(spark, data_dir)
    assert collect_sorted_rows(impact_df) == [(None, "valid", "valid", 3)]


def test_skips_malformed_patterns_and_evaluates_remaining_rules(spark, tmp_path):
    conditions = [*MALFORMED_CONDITIONS, "line_no < 3"]
    data_dir = create_data_dir(
        tmp_path, *[(i, "draft", condition) for i, condition in enumerate(conditions)]
    )
    results = collect_sorted_rows(
        catalog_checks.catalog_rule_dry_run(spark, data_dir), "usable", "n_false"
    )
    assert results == [(False, None)] * 3 + [(True, 1)]
    suites_df = catalog_checks.catalog_check_suites(spark, data_dir)
    assert collect_sorted_rows(suites_df, "rule_id", "n_passed") == [(3, 2)]
    assert collect_sorted_rows(
        catalog_checks.catalog_rule_overlap(spark, data_dir)
    ) == [(3, 1, 1, ())]
    invalid_df = catalog_checks.catalog_rule_validation(spark, data_dir, "draft")
    assert collect_sorted_rows(invalid_df, "error") == [("!(line_no < 3)",)]
    impact_df = catalog_checks.rule_set_change_impact(spark, data_dir, new_set="draft")
    assert collect_sorted_rows(impact_df, "new_status", "n_rows") == [
        ("invalid", 1),
        ("valid", 2),
    ]


def test_large_catalog_is_evaluated_in_multiple_scans(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rules, "RULES_PER_SCAN", 30)
    data_dir = create_data_dir(
        tmp_path, *[(i, "draft", f"line_no > {i % 3}") for i in range(70)]
    )
    suites_df = catalog_checks.catalog_check_suites(spark, data_dir)
    assert collect_sorted_rows(suites_df, "rule_id", "n_passed") == [
        (i, 3 - i % 3) for i in range(70)
    ]
    dry_run_df = catalog_checks.catalog_rule_dry_run(spark, data_dir)
    assert collect_sorted_rows(dry_run_df, "rule_id", "n_false") == [
        (i, i % 3) for i in range(70)
    ]
    overlaps = collect_sorted_rows(catalog_checks.catalog_rule_overlap(spark, data_dir))
    assert overlaps[-1] == (68, 2, 0, tuple(range(2, 68, 3)))
