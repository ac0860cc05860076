"""Tests for check suites: compliance ratios, thresholds, severity levels and verdicts."""

import pytest

from rowsieve import Check, Rule, RuleSet, verify
from rowsieve.operators.suite import (
    FAILED_VERDICT,
    PASSED_VERDICT,
    group_verdicts,
    score_checks,
)
from rowsieve.sources.tables import read_table
from tests.samples import RULES
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return create_df(
        spark, [("x", 1), ("x", 2), ("y", 3), ("y", None)], "batch string, n int"
    )


@pytest.mark.parametrize(
    ("rules", "status"),
    [
        ([], "Success"),
        ([Rule("n > 0", min_ratio=0.75)], "Success"),
        ([Rule("n > 0")], "Error"),
        ([Rule("n > 0", level="Warning"), Rule("true")], "Warning"),
        ([Rule("n > 0", level="Warning"), Rule("n > 2", min_ratio=0.26)], "Error"),
    ],
)
def test_status_reflects_thresholds_and_severity_levels(rows, rules, status):
    assert verify(rows, Check("numbers", RuleSet(rules))).status() == status


def test_checks_are_evaluated_independently_and_reported_together(rows):
    verification = verify(
        rows,
        Check("names", RuleSet([Rule("batch IS NOT NULL", name="named")])),
        Check("numbers", RuleSet([Rule("n > 1", name="large")])),
    )
    assert collect_sorted_rows(
        verification.results(), "check_name", "check_status"
    ) == [
        ("names", "Success"),
        ("numbers", "Error"),
    ]
    assert collect_sorted_rows(verification.metrics()) == [
        ("names", "named", 4, 4, 1.0),
        ("numbers", "large", 4, 2, 0.5),
    ]
    assert verification.report().splitlines() == [
        FAILED_VERDICT,
        "large: 2 of 4 rows pass, which misses the required share of 1.0",
    ]


def test_passing_check_reports_success(rows):
    assert (
        verify(rows, Check("any", RuleSet.from_sql(["true"]))).report()
        == PASSED_VERDICT
    )


def test_empty_input_fails_with_null_compliance(rows):
    verification = verify(
        rows.filter("false"), Check("any", RuleSet.from_sql(["true"]))
    )
    assert collect_sorted_rows(
        verification.results(), "compliance", "constraint_status"
    ) == [(None, "Failure")]


def test_verdicts_are_computed_per_group(rows):
    rules = RuleSet([Rule("n > 1", level="Warning"), Rule("n IS NOT NULL")])
    assert collect_sorted_rows(
        group_verdicts(rows, rules, ["batch"]).drop("verdict")
    ) == [
        ("x", "Warning", "1"),
        ("y", "Error", "1,2"),
    ]


def test_all_checks_share_one_scan(spark, odd_data):
    contracts_df = read_table(spark, odd_data, "contract_rows")
    scores_df = score_checks(
        contracts_df, [Check("one", RULES), Check("two", RULES.strict())]
    )
    assert get_physical_plan(scores_df).count("ReadSchema") == 1
