"""Test reports against hand-calculated results on small, synthetic datasets."""

from datetime import date, datetime, timedelta

import pytest

from rowsieve.plans.index import REPORTS
from tests.samples import (
    CSV_HEADER,
    VALID_CHILD,
    make_contract_row,
    make_feed_file_row,
    make_employee_row,
)
from tests.support import append_rows, sort_rows, collect_sorted_rows

APRIL, MAY, JUNE = (datetime(2025, month, 15) for month in (4, 5, 6))
NAN = float("nan")

# File 1, by line: valid; null name (duplicated); expired with a short empno; unparsable date.
# File 2 (unregistered), by line: null name and unit; valid until the end of July.
CONTRACTS = [
    make_contract_row(1, 1, MAY),
    *[make_contract_row(1, 2, MAY, empname=None)] * 2,
    make_contract_row(
        1, 3, None, empname="  ", contractexpdate="2025-06-30", empno="12é"
    ),
    make_contract_row(1, 4, JUNE, contractexpdate="soon"),
    make_contract_row(2, 1, MAY, empname=None, unit=None),
    make_contract_row(2, 2, MAY, contractexpdate="2025-07-31"),
]

WAREHOUSE_SCHEMAS = {
    "customer": "c_custkey bigint, c_name string, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    "lineitem": """l_orderkey bigint, l_linenumber int, l_quantity double, l_linestatus string,
        l_returnflag string, l_shipdate timestamp_ntz""",
    "events": "event_type string, props string",
}
ORDERS_AND_LINES = {
    "customer": [(1, "Mara", 0.0), (2, None, -1.0), (3, "Ivo", None)],
    "orders": [
        (1, 1, MAY, 450_000.0),
        (2, 2, MAY, 1.0),
        (3, None, MAY, 1.0),
        (4, 9, MAY, NAN),
    ],
    "lineitem": [
        (1, 1, 45.0, "O", None, MAY),
        (1, None, 1.0, "F", "R", None),
        *[(2, 1, 1.0, "O", "A", JUNE)] * 2,
        (2, 2, NAN, "o", "R", APRIL),
        (9, 1, 1.0, "O", "A", JUNE),
    ],
}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(report_name, **tables):
        for table, rows in tables.items():
            append_rows(tmp_path, table, rows, WAREHOUSE_SCHEMAS.get(table))
        return collect_sorted_rows(REPORTS[report_name](spark, str(tmp_path)))

    return run_report


@pytest.fixture
def on_contracts(report):
    return lambda report_name: report(
        report_name, contract_rows=CONTRACTS, feed_files=[make_feed_file_row(1, MAY)]
    )


def make_line_rows(*files):
    return [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def record(line_no, empid, children, sent_at=None, empname="Mara Olsen", empno=123456):
    return (1, line_no, sent_at, 100, "2030-01-01", empid, empname, empno, children)


def test_rule_outcome_counts(on_contracts):
    assert on_contracts("rule_outcome_counts") == [
        (1, 4, 3, 0, 2, 4),
        (2, 5, 1, 1, 1, 2),
        (3, 6, 1, 0, 0, 2),
        (4, 6, 0, 1, 0, 2),
    ]


def test_error_combination_summary(on_contracts):
    assert on_contracts("error_combination_summary") == [
        ("1", 3, 2, 0.75),
        ("2,3", 1, 1, 0.25),
    ]


def test_violation_examples_returns_latest_five(report):
    timestamps = [None, JUNE, MAY, MAY, APRIL, None]
    null_name_rows = [
        make_contract_row(1, line_no, sent_at, empname=None)
        for line_no, sent_at in enumerate(timestamps, 1)
    ]
    rows = [
        *null_name_rows,
        null_name_rows[1],
        make_contract_row(2, 1, empname=None, empno="1"),
    ]
    examples = report(
        "violation_examples",
        contract_rows=rows,
        feed_files=[make_feed_file_row(1, MAY)],
    )
    assert [example[:6] for example in examples] == [
        (None, 1, 1, 1, 2, 1),
        (None, 3, 1, 1, 2, 1),
        *[
            ("north", 1, rank, 6, 1, line_no)
            for rank, line_no in enumerate([2, 4, 3, 5, 6], 1)
        ],
    ]


def test_expiry_forecast(on_contracts):
    july, august, *later_months = on_contracts("expiry_forecast")
    assert (july, august) == (
        (date(2025, 7, 1), 2, 4, 1, 0),
        (date(2025, 8, 1), 1, 5, 1, 1),
    )
    assert [month[1:] for month in later_months] == [(1, 5, 1, 0)] * 10
    assert later_months[-1][0] == date(2026, 6, 1)


def test_expiry_when_sent(report):
    expiry_dates = [
        "2030-1",
        " 2025-07-01T23:00-08:00\n",
        "2025-5-15 x",
        "2025",
        "20300101",
        "2025-02-29",
    ]
    rows = [
        make_contract_row(1, line_no, MAY, contractexpdate=expiry)
        for line_no, expiry in enumerate(expiry_dates)
    ]
    result = report("expiry_when_sent", contract_rows=[*rows, make_contract_row(2, 0)])
    assert [row[2:] for row in result] == [
        (date(2030, 1, 1), MAY.date(), "valid", ""),
        (date(2025, 7, 1), MAY.date(), "valid", ""),
        (MAY.date(), MAY.date(), "invalid", "2"),
        (date(2025, 1, 1), MAY.date(), "invalid", "1,2"),
        *[(None, MAY.date(), "unknown", "")] * 2,
        (date(2030, 1, 1), None, "unknown", ""),
    ]


def test_inference_verdict_changes(report):
    numeric_lines = [
        "",
        CSV_HEADER,
        ",,000123",
        ',,"+12345678"',
        ",,-12345",
        ",,",
        ",,0123456",
    ]
    lines_with_whitespace = [CSV_HEADER, ",,000123", ",, 1"]
    assert report(
        "inference_verdict_changes",
        contract_csv_lines=make_line_rows(numeric_lines, lines_with_whitespace),
    ) == [
        (1, 3, "000123", 123, True, False),
        (1, 4, "+12345678", 12345678, False, True),
    ]


def test_json_field_conformance(report):
    json_lines = ['{"EmpID": 1, "key": [{"Id": 7}, {"Id": null}, 5]}']
    json_lines += ['{"empid": 1, "key": null}'] * 2
    counts = report(
        "json_field_conformance",
        employee_json_lines=make_line_rows([*json_lines, "torn {"]),
        feed_files=[],
    )
    missing_fields = ["Code", "ContractExpDate", "EmpName", "EmpNo"]
    assert counts == sort_rows(
        [
            *[(None, name, 3, 0, 0, 0) for name in missing_fields],
            (None, "EmpID", 2, 0, 0, 1),
            (None, "key", 0, 2, 1, 0),
            (None, "key.Code", 2, 0, 0, 0),
            (None, "key.Id", 0, 1, 1, 0),
            (None, "key.Ntwk", 2, 0, 0, 0),
        ]
    )


def test_schema_flatten(report):
    fields = [
        (5, 1, None, 2, "a.b", "string", None),
        (4, 1, None, 1, "a", "struct", True),
        (3, 1, 4, 1, "c", "bigint", False),
        (2, 1, 4, 1, "b", "bigint", True),
        (6, 1, 99, 1, "lost", "string", True),
        (7, 1, 7, 1, "loop", "struct", True),
        (8, 2, 4, 1, "foreign", "string", True),
    ]
    assert report("schema_flatten", schema_fields=fields) == [
        (1, 1, 4, 1, "a", "struct", True),
        (1, 2, 2, 2, "a.b", "bigint", True),
        (1, 3, 3, 2, "a.c", "bigint", False),
        (1, 4, 5, 1, "a.b", "string", None),
    ]


def test_schema_drift_by_sender(report):
    declared_types = {1: "bigint", 3: "bigint", 4: "string", 9: "date"}
    fields = [
        (file_id, file_id, None, file_id, "a", data_type, file_id == 1)
        for file_id, data_type in declared_types.items()
    ]
    files = [
        make_feed_file_row(1, MAY),
        make_feed_file_row(2, MAY),
        make_feed_file_row(3, MAY),
        make_feed_file_row(4, APRIL),
    ]
    assert report("schema_drift_by_sender", schema_fields=fields, feed_files=files) == [
        ("north", "contracts", 1, 4, "a", "bigint", "added"),
        ("north", "contracts", 1, 4, "a", "string", "removed"),
    ]


def test_declared_vs_found_schema(report):
    field_names = ["same", "retyped", "missing", "empty"]
    fields = [
        (i, 1, None, i, name, "bigint", True) for i, name in enumerate(field_names)
    ]
    line_rows = make_line_rows(
        ['{"same": 1, "retyped": "1", "empty": null, "extra": true}'], ['{"a": 1}']
    )
    assert report(
        "declared_vs_found_schema", schema_fields=fields, employee_json_lines=line_rows
    ) == [
        (1, "extra", "undeclared", None, "boolean"),
        (1, "missing", "not_found", "bigint", None),
        (1, "retyped", "type", "bigint", "string"),
    ]


def test_event_props_schema_by_type(report):
    events = [*[("view", '{"k": 1}')] * 2, ("view", '{"k": 1.0}'), (None, '{"K": []}')]
    events += [(None, None), (None, "[1]")]
    assert report("event_props_schema_by_type", events=events) == [
        (None, None, "unparsable", 2, False),
        (None, "K", "array", 1, False),
        (None, "k", "absent", 1, False),
        ("view", "k", "fraction", 1, False),
        ("view", "k", "integer", 2, True),
    ]


def test_distinct_employee_records(report):
    all_null_child = (None, None, None)
    child_arrays = [
        None,
        None,
        [],
        [None],
        [all_null_child],
        [all_null_child, VALID_CHILD],
        [VALID_CHILD, all_null_child],
    ]
    rows = [
        record(line_no, None, children) for line_no, children in enumerate(child_arrays)
    ]
    assert [
        row[-2:] for row in report("distinct_employee_records", employee_records=rows)
    ] == [
        (None, 2),
        ((), 1),
        ((None,), 1),
        ((all_null_child,), 1),
        ((all_null_child, VALID_CHILD), 1),
        ((VALID_CHILD, all_null_child), 1),
    ]


def test_duplicate_key_conflicts(report):
    rows = [
        *[record(1, 1, [])] * 2,
        *(record(2, 2, [], MAY), record(3, 2, None, None, empname=None)),
        *(record(4, 3, [], MAY), record(5, 3, [], MAY)),
        *(record(6, None, []), record(7, None, [])),
    ]
    assert report("duplicate_key_conflicts", employee_records=rows) == [
        (2, 2, "empname,key_list", 1, 2),
        (3, 2, "", 1, 5),
    ]


def test_flat_nested_reconciliation(report):
    flat_rows = [
        make_contract_row(1, 1, MAY, empno="1"),
        make_contract_row(1, 2, None, empno="1", empname="Older Name"),
        make_contract_row(1, 3, empno="02"),
        make_contract_row(1, 4, empno="3", empname=None),
        make_contract_row(1, 5, empno=None),
    ]
    nested_rows = [record(i, i, [], empno=i) for i in (1, 2, 3)]
    assert report(
        "flat_nested_reconciliation",
        contract_rows=flat_rows,
        employee_records=nested_rows,
    ) == [
        ("02", "only_flat", None, None),
        ("2", "only_nested", None, None),
        ("3", "differs", True, False),
    ]


def test_child_validation(report):
    rows = [
        make_employee_row(1, 1, [("EXP", "TOR", -12345), None, ("abc", "ABC", 1)]),
        *[make_employee_row(2, 2, [VALID_CHILD])] * 2,
        make_employee_row(3, None, [VALID_CHILD]),
        make_employee_row(4, 4, []),
    ]
    assert report("child_validation", employee_records=rows) == [
        (1, 1, 1, 1, "EXP", "TOR", -12345, 1, "valid", ""),
        (1, 1, 2, 1, None, None, None, None, "unknown", ""),
        (1, 1, 3, 1, "abc", "ABC", 1, 1, "invalid", "1,2"),
        *[(1, 2, 1, 2, *VALID_CHILD, 2, "invalid", "3")] * 2,
        (1, 3, 1, None, *VALID_CHILD, None, "unknown", ""),
    ]


def test_unit_reference_check(report):
    units = [("ABC", "ALT", MAY.date(), MAY.date())]
    children = [("ALT", "ABC", 1), None, ("abc", "abc", 1), (None, "ABC", 1)]
    rows = [*[record(1, 7, children, MAY)] * 2, record(2, 7, [VALID_CHILD], JUNE)]
    rows.append(record(3, 7, [VALID_CHILD], None))
    assert report("unit_reference_check", employee_records=rows, unit_codes=units) == [
        (1, 1, 2, 7, None, None, "no_id"),
        (1, 1, 3, 7, "abc", "abc", "unknown_unit"),
        (1, 1, 4, 7, "ABC", None, "code_not_allowed"),
        (1, 2, 1, 7, "ABC", "ABC", "not_open"),
    ]


def test_unit_repair_suggestions(report):
    suspect_children = [("X", None, 1), ("X", "Y", 2), ("X", "Y", None)]
    rows = [
        *[make_employee_row(1, 1, [("EXP", "TOR", 1)])] * 2,
        make_employee_row(2, 2, [("B", "B", 1), *suspect_children]),
    ]
    assert report("unit_repair_suggestions", employee_records=rows) == [
        (1, 2, 2, None, "X", 1, "B", 1, 0.5)
    ]


def test_sender_scorecard(on_contracts):
    assert on_contracts("sender_scorecard") == [
        ("all", None, None, 2, 3, 1, 2 / 6),
        ("month", None, None, 1, 1, 0, 0.5),
        ("month", "north", date(2025, 5, 1), 1, 2, 1, 0.25),
        ("sender", None, None, 1, 1, 0, 0.5),
        ("sender", "north", None, 1, 2, 1, 0.25),
    ]


def test_file_count_reconciliation(report):
    declared_counts = [(1, "contracts", 4), (3, "contracts", 1), (4, "contracts", None)]
    declared_counts += [(5, "employees", 0), (6, "employees", 1)]
    files = [
        (file_id, feed, None, None, MAY, row_count, None)
        for file_id, feed, row_count in declared_counts
    ]
    rows = [*CONTRACTS, make_contract_row(5, 1)]
    assert report(
        "file_count_reconciliation", contract_rows=rows, feed_files=files
    ) == [
        (1, 4, 5, 1, 2, 1, "match"),
        (2, None, 2, 1, 1, 0, "unregistered"),
        (3, 1, 0, 0, 0, 0, "short"),
        (4, None, 0, 0, 0, 0, "undeclared"),
        (5, 0, 1, 1, 0, 0, "over"),
    ]


def test_resend_outcomes(report):
    files = [
        make_feed_file_row(1, MAY, replaces=1),
        make_feed_file_row(2, JUNE, replaces=1),
        make_feed_file_row(3, JUNE, 2),
    ]
    rows = [*CONTRACTS, make_contract_row(3, 1, empname=None)]
    assert report("resend_outcomes", contract_rows=rows, feed_files=files) == [
        (2, 1, "north", 0.5, 0.25, "better"),
        (3, 2, "north", 0.0, 0.5, "worse"),
    ]


def test_compliance_anomalies_requires_five_prior_files(report):
    files = [make_feed_file_row(file_id, MAY) for file_id in range(1, 7)]
    rows = [make_contract_row(file_id, 1) for file_id in range(1, 7)]
    rows += [make_contract_row(5, 2, empno="1"), make_contract_row(6, 2, empname=None)]
    assert report("compliance_anomalies", contract_rows=rows, feed_files=files) == [
        (6, 1, "north", 0.5, 1.0, 1.0)
    ]


def test_catalog_rule_overlap(report):
    conditions = {
        10: "empname IS NOT NULL",
        20: "id IS NOT NULL",
        30: "line_no != 3",
        40: "true",
    }
    rules = [
        (rule_id, "any", "rule", condition, None, "Error", None)
        for rule_id, condition in conditions.items()
    ]
    assert report(
        "catalog_rule_overlap", contract_rows=CONTRACTS, rule_catalog=rules
    ) == [
        (10, 3, 2, ()),
        (20, 1, 0, (10,)),
        (30, 1, 1, ()),
    ]


def test_column_profile(on_contracts):
    assert on_contracts("column_profile") == [
        ("code", 0, 0, 1, 0, 3, 3, "ABC", 7),
        ("contractexpdate", 0, 0, 4, 3, 4, 10, "2030-01-01", 4),
        ("empname", 3, 1, 2, 1, 2, 10, "Mara Olsen", 3),
        ("empno", 0, 0, 2, 1, 3, 6, "123456", 6),
        ("id", 1, 0, 1, 0, 3, 3, "ABC", 6),
    ]


def test_value_shape_profile(on_contracts):
    assert on_contracts("value_shape_profile") == [
        ("code", "AAA", 7, 1.0, "ABC"),
        ("contractexpdate", "9999-99-99", 6, 6 / 7, "2025-06-30"),
        ("contractexpdate", "aaaa", 1, 1 / 7, "soon"),
        ("empno", "999999", 6, 6 / 7, "123456"),
        ("empno", "99é", 1, 1 / 7, "12é"),
        ("id", "AAA", 6, 1.0, "ABC"),
    ]


def test_approx_expiry_quantiles(report):
    expiry_dates = [str(date(2025, 7, 1) + timedelta(days)) for days in range(-9, 91)]
    rows = [
        make_contract_row(1 + line_no % 2, line_no, contractexpdate=expiry)
        for line_no, expiry in enumerate([*expiry_dates, "soon"])
    ]
    rows += [make_contract_row(3, 1, contractexpdate="2025-07-03")] * 2
    files = [make_feed_file_row(1, MAY), make_feed_file_row(2, MAY)]
    assert report("approx_expiry_quantiles", contract_rows=rows, feed_files=files) == [
        *[(None, pct, 2, 2) for pct in (1, 25, 50, 75, 99)],
        *[("north", pct, 100, pct - 10) for pct in (1, 25, 50, 75, 99)],
    ]


def test_frequent_bad_values(report):
    invalid_empnos = [None] * 150 + ["n/a"] * 147 + ["1", "2", "3"]
    rows = [
        make_contract_row(1, line_no, empno=empno)
        for line_no, empno in enumerate(invalid_empnos)
    ]
    assert report(
        "frequent_bad_values",
        contract_rows=[*rows, make_contract_row(2, 1, unit="abc")],
    ) == [
        (3, None, 150, 300),
        (3, "n/a", 147, 300),
        (4, "abc", 1, 1),
    ]


def test_value_distribution_drift(report):
    def make_row(line_no, sent_at, year, unit):
        return make_contract_row(
            1, line_no, sent_at, contractexpdate=f"{year}-01-01", unit=unit
        )

    rows = [
        make_row(1, MAY, 2030, "A"),
        *[make_row(2, MAY, 2032, None)] * 2,
        make_row(3, None, 2030, "A"),
    ]
    rows += [
        make_row(line_no, JUNE, year, "A")
        for line_no, year in enumerate([2031, 2031, 2031, "xx"], 4)
    ]
    rows += [make_row(9, datetime(2025, 8, 1), 2030, "A")]
    assert report("value_distribution_drift", contract_rows=rows, feed_files=[]) == [
        (None, date(2025, 6, 1), "code", 4, 2, 0.0),
        (None, date(2025, 6, 1), "contractexpdate", 3, 2, 0.5),
        (None, date(2025, 6, 1), "id", 4, 2, 0.5),
    ]


def test_order_lines_rollup_validation(report):
    assert report("order_lines_rollup_validation", **ORDERS_AND_LINES) == [
        (1, 2, 0, "", "unknown"),
        (2, 3, 3, "1,2,3", "invalid"),
        (3, 0, 0, "", "valid"),
        (4, 0, 0, "", "valid"),
    ]


def test_warehouse_check_suite(report):
    assert report("warehouse_check_suite", **ORDERS_AND_LINES) == [
        ("customer_named", 3, 2, 2 / 3, "Failure", "Error"),
        ("line_has_order", 6, 5, 5 / 6, "Failure", "Error"),
        ("line_key_unique", 6, 3, 0.5, "Failure", "Error"),
        ("order_has_customer", 4, 2, 0.5, "Failure", "Error"),
        ("shipped_after_order", 6, 3, 0.5, "Failure", "Error"),
    ]


def test_cascading_quarantine(report):
    assert report("cascading_quarantine", **ORDERS_AND_LINES) == [
        ("customer", 2, None, "invalid", "customer", 2),
        ("customer", 3, None, "unknown", "customer", 3),
        *[("lineitem", 2, 1, "parent", "customer", 2)] * 2,
        ("lineitem", 2, 2, "invalid", "lineitem", 2),
        ("lineitem", 9, 1, "orphan", "lineitem", 9),
        ("orders", 2, None, "parent", "customer", 2),
        ("orders", 3, None, "orphan", "orders", 3),
        ("orders", 4, None, "invalid", "orders", 4),
    ]
