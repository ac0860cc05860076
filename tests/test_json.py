"""Tests for typed parsing and schema inference of JSON lines. The malformed lines are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowsieve.feeds import EMPLOYEE_NESTING, EMPLOYEE_SCHEMA
from rowsieve.jobs.json_drift import (
    case_sensitive_session,
    load_with_schema_evolution,
    load_repaired,
)
from rowsieve.jobs.nested_records import (
    check_json_file_schemas,
    ingest_with_schema_check,
    load_json_lines,
)
from rowsieve.operators.json_lines import parse_lines
from rowsieve.operators.json_repair import repair_lines
from rowsieve.operators.json_schemas import infer_fields
from rowsieve.plans.raw_files import json_drift_repair, json_evolving_load
from rowsieve.sources.outputs import Output
from rowsieve.sources.tables import read_table
from tests.support import create_df, collect_sorted_rows

FULL_RECORD = {
    "key": [{"Ntwk": 123456, "Id": "ABC", "Code": "ABC"}],
    "EmpNo": 123456,
    "EmpName": "Mara Olsen",
    "EmpID": 1,
    "ContractExpDate": "2030-01-01",
    "Code": 100,
}


def create_json_lines_df(spark, *files):
    """Create a DataFrame from one list of lines per file, serializing non-strings as JSON."""
    rows = [
        (file_id, line_no, line if isinstance(line, str) else json.dumps(line))
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, rows, "employee_json_lines")


def test_parse_lines_returns_outcome_conformance_and_record(spark):
    cases = {
        '{"n": -9223372036854775808}': ("loaded", True, (-(2**63), None, None)),
        '{"n": 9223372036854775808}': ("mistyped", False, (None, None, None)),
        '{"n": 1.0, "s": "\\u00e9"}': ("mistyped", False, (None, "é", None)),
        '{"n": "1", "s": {"b":1,"a":2}}': (
            "mistyped",
            False,
            (None, '{"b":1,"a":2}', None),
        ),
        '{"N": 1, "s": null}': ("loaded", False, (None, None, None)),
        '{"l": [null, {"x": 1}]}': ("loaded", True, (None, None, (None, (1.0,)))),
        '{"l": [{"x": true}]}': ("mistyped", False, (None, None, ((None,),))),
        '{"l": [{"y": 1}]}': ("loaded", False, (None, None, ((None,),))),
        '{"l": [{}, 1]}': ("mistyped", False, (None, None, None)),
        '{"n": 1} {"n": 2}': ("unparsable", False, None),
        '{"n": 1}]': ("unparsable", False, None),
        '[{"n": 1}]': ("unparsable", False, None),
    }
    schema = StructType.fromDDL("n bigint, s string, l array<struct<x:double>>")
    columns = ["outcome", "conforms", "record"]
    parsed_df = parse_lines(
        create_json_lines_df(spark, [*cases, " "]), schema, *columns
    )
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(parsed_df, "line_text", *columns)
    } == cases


def test_string_fields_preserve_raw_json_of_non_string_values(spark):
    values = ["1.50", "1e3", "-0", "20250701.0", "1e999", "9" * 30, "true", "[ ]"]
    values += ['{"b": 1.10, "a": ["]:\\"", {}]}']
    lines = [
        f'{{"x": [{{"s": 2}}], "\\u0073" : {v} , "l": [null, {{"t":{v}}}]}}'
        for v in values
    ]
    schema = StructType.fromDDL("s string, l array<struct<t:string>>")
    records = collect_sorted_rows(
        parse_lines(create_json_lines_df(spark, lines), schema, "record"),
        "line_no",
        "record",
    )
    assert [record for _, record in records] == [(v, (None, (v,))) for v in values]


def test_applies_only_safe_repairs(spark):
    cases = {
        '{"n": -0, "s": "|\\u00e9", "other": 1e3}': ("fit", "", (0, "|é", None)),
        '{"n": null, "N": 1, "l": [null, {}]}': (
            "fit",
            "",
            (None, None, (None, (None,))),
        ),
        '{"S": "a", "label": "b"}': ("fit", "", (None, None, None)),
        '{"Label": "a", "flag": false}': ("fit", "", (None, None, None)),
        '{"label": -0, "N": null}': ("repaired", "name,text", (None, "-0", None)),
        f'{{"s": {"9" * 50}}}': ("repaired", "text", (None, "9" * 50, None)),
        '{"L": {"X": "-7"}}': ("repaired", "name,number,wrap", (None, None, ((-7,),))),
        '{"n": 1} more': ("unparsable", None, None),
    }
    unrepairable = [
        '"n": "07"',
        '"n": "-0"',
        '"n": " 7"',
        '"n": 7.0',
        '"n": 9223372036854775808',
    ]
    unrepairable += [
        '"s": 1.0',
        '"s": true',
        '"s": ["1|"]',
        '"l": [[]]',
        '"l": "a"',
        '"l": {"x": "a"}',
    ]
    cases |= {f"{{{member}}}": ("unfit", None, None) for member in unrepairable}
    schema = StructType.fromDDL("n bigint, s string, l array<struct<x:bigint>>")
    repaired_df = repair_lines(
        create_json_lines_df(spark, [*cases, " "]), schema, {"label": "s"}
    )
    result = collect_sorted_rows(
        repaired_df, "line_text", "outcome", "repairs", "record"
    )
    assert {row[0]: row[1:] for row in result} == cases


def test_repair_is_idempotent(spark, sample_data, tmp_path):
    result_df = json_drift_repair(
        spark, str(sample_data / "sf0.01"), f"{tmp_path}/first"
    )
    assert set(collect_sorted_rows(result_df, "outcome")) >= {
        ("fit",),
        ("repaired",),
        ("unparsable",),
    }

    records_df = Output.open(spark, f"{tmp_path}/first")["records"].drop(
        "outcome", "repairs"
    )
    to_json_expr = f"to_json(struct({', '.join(EMPLOYEE_SCHEMA.names)})) AS line_text"
    lines_df = records_df.selectExpr("file_id", "line_no", to_json_expr)
    reloaded_df = load_repaired(lines_df, EMPLOYEE_SCHEMA, {}, f"{tmp_path}/second")[
        "records"
    ]
    assert collect_sorted_rows(
        reloaded_df.filter("outcome = 'fit'").drop("outcome", "repairs")
    ) == collect_sorted_rows(records_df)


def test_schema_evolution_preserves_all_fields(spark, tmp_path):
    first_file = [
        {"EmpID": 1, "EmpId": "", "a.b": [[{"x": 1}, None], None]},
        {"EmpID": "1"},
        "{",
    ]
    second_file = [{"EmpId": 1.5, "a.b": [[{"x": 0.5}, {"x": 2}]], "void": None}, ""]
    output = load_with_schema_evolution(
        create_json_lines_df(spark, first_file, second_file),
        EMPLOYEE_SCHEMA,
        f"{tmp_path}/out",
    )
    assert collect_sorted_rows(output["fields"]) == [
        (1, "EmpID", "bigint", 1, 1),
        (2, "EmpId", "string", 2, 2),
        (3, "a.b", "array<array<struct>>", 2, 2),
        (4, "a.b.x", "double", 3, 2),
        (5, "void", "string", 0, 0),
    ]
    assert collect_sorted_rows(output["quarantine"]) == [
        (1, 2, '{"EmpID": "1"}', "mistyped"),
        (1, 3, "{", "unparsable"),
    ]
    assert collect_sorted_rows(
        Output.open(case_sensitive_session(spark), output.folder)["records"]
    ) == [
        (1, 1, (1, "", (((1.0,), None), None), None)),
        (2, 1, (None, "1.5", (((0.5,), (2.0,)),), None)),
    ]


@pytest.mark.parametrize("tables", ["odd_data", "empty_data"])
def test_schema_drift_jobs_load_or_quarantine_every_non_blank_line(
    spark, request, tmp_path, tables
):
    data_dir = str(request.getfixturevalue(tables))
    lines_df = read_table(spark, data_dir, "employee_json_lines").filter(
        "trim(line_text) != ''"
    )
    for loader in (json_evolving_load, json_drift_repair):
        loader(spark, data_dir, output_dir := f"{tmp_path}/{loader.__name__}")
        output = Output.open(case_sensitive_session(spark), output_dir)
        assert (
            output["records"].count() + output["quarantine"].count() == lines_df.count()
        )


def test_load_preserves_nested_types_and_quarantines_raw_text(spark, tmp_path):
    lines_df = create_json_lines_df(spark, [FULL_RECORD, "", '{"EmpID": "1"}', "{"])
    output = load_json_lines(lines_df, EMPLOYEE_SCHEMA, f"{tmp_path}/out")
    assert output["records"].drop("file_id", "line_no").schema == EMPLOYEE_SCHEMA
    assert collect_sorted_rows(output["records"], "line_no", "key") == [
        (1, (("ABC", "ABC", 123456),))
    ]
    assert collect_sorted_rows(output["quarantine"]) == [
        (1, 3, '{"EmpID": "1"}', "mistyped"),
        (1, 4, "{", "unparsable"),
    ]


def test_ingest_quarantines_entire_file_on_schema_mismatch(spark, tmp_path):
    passing_file = [FULL_RECORD, {"EmpID": 2, "key": [{"Ntwk": 1}]}, {}]
    failing_file = [FULL_RECORD, "", {"Grade": 1}]
    lines_df = create_json_lines_df(spark, passing_file, failing_file, [" "])
    output_dir = f"{tmp_path}/out"
    file_summary_df = ingest_with_schema_check(
        lines_df, EMPLOYEE_SCHEMA, EMPLOYEE_NESTING, output_dir
    )
    assert collect_sorted_rows(file_summary_df) == [
        (1, True, 1, 1, 1),
        (2, False, 0, 0, 0),
        (3, True, 0, 0, 0),
    ]

    output = Output.open(spark, output_dir)
    assert collect_sorted_rows(output["held"]) == collect_sorted_rows(
        lines_df.filter("file_id = 2")
    )
    assert collect_sorted_rows(output["accepted"], "file_id", "EmpID") == [(1, 1)]
    assert collect_sorted_rows(output["rejected"], "EmpID", "status", "error") == [
        (None, "unknown", ""),
        (2, "invalid", "!( length(Ntwk) = 6 )"),
    ]


def test_schema_check_reports_first_mismatch(spark):
    renamed_record = {
        name.replace("EmpName", "EmpNAME"): value for name, value in FULL_RECORD.items()
    }
    lines_df = create_json_lines_df(
        spark,
        [{name: value} for name, value in FULL_RECORD.items()],
        [FULL_RECORD, {"EmpNo": 1.5}],
        [renamed_record],
        [FULL_RECORD, "torn {"],
        [""],
    )
    assert collect_sorted_rows(
        check_json_file_schemas(lines_df, EMPLOYEE_SCHEMA), "file_id", "message"
    ) == [
        (1, "Schema valid"),
        (2, "Data Type not matching EmpNo EmpNo"),
        (3, "Name not matching EmpName EmpNAME"),
        (4, "Column size is not match...!"),
        (5, "Column size is not match...!"),
    ]


def reference_inferred_schema(values):
    """Return the common type of the values and a (path, type) pair for each nested field."""
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    if value_types == {list}:
        element_type, fields = reference_inferred_schema(
            [element for value in values for element in value]
        )
        return f"array<{element_type}>", fields
    if value_types == {dict}:
        fields = []
        for name in sorted(set().union(*values)):
            field_type, nested_fields = reference_inferred_schema(
                [value.get(name) for value in values]
            )
            fields += [
                (name, field_type),
                *[
                    (f"{name}.{path}", nested_type)
                    for path, nested_type in nested_fields
                ],
            ]
        return "struct", fields
    scalar_types = [({int}, "bigint"), ({int, float}, "double"), ({bool}, "boolean")]
    return (
        next(
            (
                name
                for python_types, name in scalar_types
                if value_types and value_types <= python_types
            ),
            "string",
        ),
        [],
    )


NAMES = st.sampled_from(["a", "B", "1", 'a":', "é"])
SCALARS = st.sampled_from([None, True, 0, -17, 2.5, 1e30, "", '"7": 8,', "\\"])
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=2) | st.dictionaries(NAMES, children),
    max_leaves=6,
)
FILES = st.lists(st.dictionaries(NAMES, VALUES, min_size=1), min_size=1, max_size=3)


@given(st.lists(FILES, min_size=25))
def test_schema_inference_matches_reference_implementation(spark, files):
    fields_df = infer_fields(create_json_lines_df(spark, *files)).orderBy(
        "file_id", "sort_key"
    )
    assert fields_df.select("file_id", "field_path", "field_type").collect() == [
        (file_id, *field)
        for file_id, records in enumerate(files, 1)
        for field in reference_inferred_schema(records)[1]
    ]
