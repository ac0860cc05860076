"""Tests for row-level validation across every combination of rule outcomes."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from rowsieve import RuleSet, annotate, collate, split
from rowsieve.feeds import contract_cleaning_exprs
from rowsieve.jobs.table_split import write_by_status
from rowsieve.operators.split import StatusCounts, list_non_valid_rows, revalidate
from rowsieve.sources.tables import read_table
from tests.samples import RULES as CONTRACT_RULES
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

COMBINATIONS = list(product([True, False, None], repeat=3))
RULES = RuleSet.from_sql(["a", "b", "c"], ["A", "B", "C"])


def status(outcomes):
    return (
        "invalid" if False in outcomes else "unknown" if None in outcomes else "valid"
    )


def get_labels_for_outcome(outcomes, target_outcome, labels):
    return tuple(
        label for label, outcome in zip(labels, outcomes) if outcome is target_outcome
    )


def error(outcomes):
    return ",".join(get_labels_for_outcome(outcomes, False, "ABC"))


@pytest.fixture
def rows(spark):
    return create_df(spark, COMBINATIONS, "a boolean, b boolean, c boolean")


def test_split_does_not_drop_or_duplicate_rows(rows):
    splits = split(rows, RULES)
    assert collect_sorted_rows(splits.valid) == [(True, True, True)]
    assert collect_sorted_rows(splits.invalid) == sort_rows(
        (*row, error(row)) for row in COMBINATIONS if status(row) == "invalid"
    )
    assert collect_sorted_rows(splits.unknown) == sort_rows(
        (*row, ",".join(get_labels_for_outcome(row, None, "123")))
        for row in COMBINATIONS
        if status(row) == "unknown"
    )


def test_collate_excludes_unknown_rows_and_uses_given_error_column(rows):
    assert collect_sorted_rows(
        collate(rows, RULES, "why"), "a", "b", "c", "why"
    ) == sort_rows(
        (*row, error(row)) for row in COMBINATIONS if status(row) != "unknown"
    )


def test_annotate_lists_only_failed_rules_in_order(rows):
    assert collect_sorted_rows(
        annotate(rows, RULES, "status", "errors", "n_errors")
    ) == sort_rows(
        (*row, status(row), get_labels_for_outcome(row, False, "ABC"), row.count(False))
        for row in COMBINATIONS
    )


def test_list_non_valid_rows_returns_invalid_and_unknown_rows(rows):
    assert collect_sorted_rows(list_non_valid_rows(rows, RULES)) == sort_rows(
        (*row, status(row), error(row))
        for row in COMBINATIONS
        if status(row) != "valid"
    )


def test_empty_rule_set_marks_all_rows_valid(rows):
    annotated_df = annotate(rows, RuleSet(), "status", "error", "errors")
    assert set(collect_sorted_rows(annotated_df, "status", "error", "errors")) == {
        ("valid", "", ())
    }


@pytest.mark.parametrize("n_rules", [40, 1200])
def test_handles_large_rule_sets(spark, n_rules):
    rules = RuleSet.from_sql(f"id <> {i} AND id <> -1" for i in range(n_rules))
    non_valid_df = list_non_valid_rows(
        spark.range(-2, 2), rules, "n_errors", "failed_rules"
    )
    all_rule_numbers = ",".join(str(i + 1) for i in range(n_rules))
    assert collect_sorted_rows(non_valid_df) == [
        (-1, n_rules, all_rule_numbers),
        (0, 1, "1"),
        (1, 1, "2"),
    ]


def test_annotate_rejects_column_name_collision(rows):
    with pytest.raises(ValueError, match="already has"):
        annotate(rows.withColumn("Status", F.lit(1)), RULES)


def test_annotate_rejects_unsupported_output_columns(rows):
    with pytest.raises(ValueError, match="must be among"):
        annotate(rows, RULES, "verdict")


def test_write_by_status_counts_rows_in_same_pass(rows, tmp_path):
    written_df, counts = write_by_status(rows, RULES, f"{tmp_path}/out")
    assert counts == StatusCounts(n_valid=1, n_invalid=19, n_unknown=7)
    assert collect_sorted_rows(written_df, "a", "b", "c", "status") == sort_rows(
        (*row, status(row)) for row in COMBINATIONS
    )
    assert len(list((tmp_path / "out" / "rows").glob("status=*"))) == 3


def test_cleaning_is_idempotent(spark, odd_data):
    cleaned_df = read_table(spark, odd_data, "contract_rows").withColumns(
        contract_cleaning_exprs()
    )
    assert revalidate(cleaned_df, CONTRACT_RULES, contract_cleaning_exprs()).isEmpty()


def test_split_avoids_shuffle_and_allows_pushdown(spark, odd_data):
    splits = split(read_table(spark, odd_data, "contract_rows"), CONTRACT_RULES)
    plan = get_physical_plan(splits.valid.select("empname"))
    assert "IsNotNull(empname)" in plan
    assert "sent_at" not in plan
    assert "Exchange" not in plan + get_physical_plan(splits.invalid)
