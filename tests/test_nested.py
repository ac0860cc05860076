"""Tests for validating parent records based on their nested child records."""

import json
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowsieve import Nesting, RuleSet, judge_records
from rowsieve.feeds import EMPLOYEE_NESTING, EMPLOYEE_SCHEMA
from rowsieve.jobs.nested_records import (
    quarantine_invalid_children,
    split_records,
    validate_json_files,
)
from rowsieve.operators.nested import (
    validate_per_record,
    prune_children,
    undecided_parents,
)
from rowsieve.operators.split import StatusCounts
from rowsieve.plans.common import RECORD_NESTING
from rowsieve.sources.tables import LINEAGE_COLUMNS
from tests.samples import NESTED_RECORDS, VALID_CHILD, make_employee_row
from tests.support import create_df, get_physical_plan, collect_sorted_rows

DUPLICATE_FAILURE_LABEL = "!( count = 1 )"


@pytest.fixture
def records(spark):
    rows = [
        make_employee_row(line_no, *record)
        for line_no, record in enumerate(NESTED_RECORDS, 1)
    ]
    return create_df(spark, rows, "employee_records")


def test_assigns_validation_status_to_every_record(records):
    validated_df = judge_records(records, RECORD_NESTING, LINEAGE_COLUMNS)
    assert collect_sorted_rows(
        validated_df, "line_no", "header_ok", "failed_rules", "status"
    ) == [
        (1, True, "", "valid"),
        (2, True, "1,2", "invalid"),
        (3, True, "", "valid"),
        (4, True, "3", "invalid"),
        (5, True, "", "valid"),
        (6, False, "3", "invalid"),
        (7, False, "3", "invalid"),
        (8, True, "", "unknown"),
        (9, None, "", "unknown"),
    ]


@pytest.mark.parametrize(
    "schema", [EMPLOYEE_SCHEMA, None], ids=["declared", "inferred"]
)
def test_json_files_are_split_into_valid_and_invalid_records(spark, tmp_path, schema):
    with open(tmp_path / "in.json", "w") as file:
        for emp_id, children in NESTED_RECORDS:
            child_records = [
                dict(zip(["Code", "Id", "Ntwk"], child)) for child in children
            ]
            print(json.dumps({"EmpID": emp_id, "key": child_records}), file=file)
        print("not a record", file=file)

    paths = f"{tmp_path}/in.json", f"{tmp_path}/out"
    result = validate_json_files(spark, *paths, EMPLOYEE_NESTING, schema)
    assert collect_sorted_rows(result.valid, "EmpID", "key", "error") == [
        (1, (VALID_CHILD,), " "),
        (3, (("EXP", "TOR", 123456),), " "),
    ]
    assert collect_sorted_rows(result.invalid, "EmpID", "error") == [
        (2, " !( length(Ntwk) = 6 ),!((CODE = ID OR (ID = 'TOR' AND CODE = 'EXP')))"),
        (4, f" {DUPLICATE_FAILURE_LABEL}"),
        (6, f"{DUPLICATE_FAILURE_LABEL} {DUPLICATE_FAILURE_LABEL}"),
    ]
    assert (result.children, result.headers) == (
        StatusCounts(3, 5, 1),
        StatusCounts(6, 2, 1),
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    result = split_records(
        create_df(spark, [], "employee_records"), RECORD_NESTING, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(result.records) == []
    assert result.children == result.headers == StatusCounts(0, 0, 0)


def test_reports_parents_dropped_by_valid_invalid_split(records):
    assert collect_sorted_rows(undecided_parents(records, RECORD_NESTING)) == [
        (5, "no_children"),
        (7, "undecided_children"),
    ]


def test_per_record_validation_ignores_other_records_and_avoids_shuffle(records):
    validated_df = validate_per_record(records, RECORD_NESTING)
    assert collect_sorted_rows(
        validated_df.filter("status != 'valid'"), "line_no", "status", "failed_rules"
    ) == [
        (2, "invalid", "1,2"),
        (4, "invalid", "3"),
        (8, "unknown", ""),
    ]
    assert "Exchange" not in get_physical_plan(validated_df)


def test_invalid_children_are_quarantined_with_lineage(records, tmp_path):
    output = quarantine_invalid_children(
        records.union(records), RECORD_NESTING, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(output["quarantine"]) == [
        (1, 2, 2, 2, ("XYZ", "ABD", 12345), "1,2"),
        (1, 4, 4, 1, VALID_CHILD, "3"),
        (1, 4, 4, 2, VALID_CHILD, "3"),
    ]
    second_pass_df = prune_children(output["records"], RECORD_NESTING)
    assert collect_sorted_rows(second_pass_df, "removed") == [((),)] * len(
        NESTED_RECORDS
    )


@given(st.lists(st.lists(st.sampled_from([None, *"ABCDEF"]), max_size=8), min_size=20))
def test_pruning_removes_only_children_with_duplicate_keys(spark, key_lists):
    key_lists = [*key_lists, [str(i % 2900) for i in range(3000)]]
    rows = [
        make_employee_row(i, i, [(key, key, 123456) for key in keys])
        for i, keys in enumerate(key_lists)
    ]
    pruned_df = prune_children(
        create_df(spark, rows, "employee_records"), RECORD_NESTING
    )
    for (_, remaining_keys), keys in zip(
        collect_sorted_rows(pruned_df, "line_no", "key_list.id"), key_lists, strict=True
    ):
        counts = Counter(keys)
        assert list(remaining_keys) == [
            key for key in keys if key is None or counts[key] == 1
        ]


def test_nesting_from_config_supports_custom_schema(spark):
    nesting = Nesting.from_config(
        {
            "parent_key": "order_no",
            "children": "items",
            "child_key": "sku",
            "row_rules": [{"condition": "amount > 0", "message": "amount"}],
            "count_rule": {"condition": "count <= 2", "message": "thrice"},
            "header_rules": [{"condition": "order_no < 4", "message": "number"}],
        }
    )
    orders_df = create_df(
        spark,
        [(1, [("a", 1)] * 2), (2, [("a", 1)] * 3), (4, [("a", 0)])],
        "order_no int, items array<struct<sku:string, amount:int>>",
    )
    assert collect_sorted_rows(
        judge_records(orders_df, nesting, ["order_no"]), "order_no", "error"
    ) == [
        (1, ""),
        (2, "thrice"),
        (4, "number amount"),
    ]


def test_child_field_can_share_parent_key_name(spark, tmp_path):
    nesting = Nesting("id", "id", RuleSet.from_sql(["id > 0"]), children="items")
    orders_df = create_df(
        spark,
        [
            (-1, "a", [(1,), (2,)]),
            (2, "b", [(1,), (1,)]),
            (None, "c", [(0,)]),
            (4, "d", []),
        ],
        "id int, `ref. no` string, items array<struct<id:int>>",
    )
    assert collect_sorted_rows(
        judge_records(orders_df, nesting, ["id"]), "`ref. no`", "failed_rules"
    ) == [
        ("a", ""),
        ("b", "2"),
        ("c", "1"),
        ("d", ""),
    ]
    output_df = split_records(orders_df, nesting, f"{tmp_path}/out").records
    assert collect_sorted_rows(output_df, "id", "status") == [
        (-1, "valid"),
        (2, "invalid"),
    ]
    assert collect_sorted_rows(undecided_parents(orders_df, nesting)) == [
        (4, "no_children")
    ]


@pytest.mark.parametrize("name", ["status", "count"])
def test_reserved_column_name_collision_raises(records, name):
    with pytest.raises(ValueError, match=name):
        judge_records(
            records.withColumnRenamed("empno", name), RECORD_NESTING, LINEAGE_COLUMNS
        )
