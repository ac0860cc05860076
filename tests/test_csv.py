"""Tests for the CSV jobs. The malformed lines are synthetic test data."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowsieve import Check
from rowsieve.feeds import CONTRACT_FIELDS, CONTRACT_RULES, CONTRACT_SCHEMA
from rowsieve.functions.csv_fields import has_open_quote, split_fields
from rowsieve.jobs.csv_files import (
    audit_csv_structure,
    check_csv_files,
    validate_csv_files,
)
from rowsieve.operators.csv_lines import (
    infer_column_types,
    read_rows,
    read_rows_by_header,
)
from rowsieve.operators.ordering import number_lines
from rowsieve.operators.split import StatusCounts
from rowsieve.sources.files import read_csv, read_csv_export, read_lines, write_csv
from rowsieve.sources.outputs import Output
from rowsieve.sources.tables import read_table
from tests.samples import CSV_HEADER, make_contracts_csv
from tests.support import create_df, sort_rows, collect_sorted_rows

CONDITIONS = [rule.condition for rule in CONTRACT_RULES]
FIRST_DAY = date(2022, 7, 12)


@pytest.fixture
def run_split(spark, tmp_path):
    def run(csv_text, as_of=FIRST_DAY, **options):
        (tmp_path / "in.csv").write_bytes(csv_text.encode())
        paths = [str(tmp_path / name) for name in ("in.csv", "valid", "invalid")]
        return validate_csv_files(spark, *paths, CONDITIONS, as_of=as_of, **options)

    return run


def create_csv_lines_df(spark, *lines):
    return create_df(
        spark,
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
        "contract_csv_lines",
    )


@pytest.mark.parametrize(
    ("long_numbers", "as_of", "infer_types", "n_valid"),
    [
        ((), FIRST_DAY, False, 17),
        ((), date(2022, 7, 22), True, 7),
        ((1, 5), FIRST_DAY, True, 15),
        ((1, 5), date(2022, 7, 22), False, 7),
        ((), None, False, 0),
    ],
)
def test_split_counts(run_split, long_numbers, as_of, infer_types, n_valid):
    counts = run_split(make_contracts_csv(long_numbers), as_of, infer_types=infer_types)
    assert counts == StatusCounts(n_valid, 20 - n_valid, 0)


def test_valid_and_invalid_outputs_include_headers(spark, tmp_path, run_split):
    run_split(make_contracts_csv((1, 20)), messages=["name", "date", "number", "unit"])
    valid_df, invalid_df = (
        read_csv(spark, f"{tmp_path}/{status}") for status in ("valid", "invalid")
    )
    assert (valid_df.columns, valid_df.count()) == (CSV_HEADER.split(","), 16)
    assert collect_sorted_rows(invalid_df, "EmpName", "error") == [
        (None, "name,number"),
        ("Person 1", "number"),
        ("Person 18", "unit"),
        ("Person 19", "unit"),
    ]


def test_default_error_messages_use_original_rule_sql(spark, tmp_path, run_split):
    run_split(f"{CSV_HEADER}\n,2020-01-01,123456,ABC,ABC\n")
    assert collect_sorted_rows(read_csv(spark, f"{tmp_path}/invalid"), "error") == [
        ("!(EmpName IS NOT NULL),!(to_date(ContractExpDate) >= CURRENT_DATE)",)
    ]


def test_unknown_rows_are_counted_and_optionally_written(spark, tmp_path, run_split):
    csv_text = make_contracts_csv().replace("07-17,9876543", "07-17,")
    assert run_split(csv_text, unknown_path=f"{tmp_path}/unknown") == StatusCounts(
        16, 3, 1
    )
    unknown_df = read_csv(spark, f"{tmp_path}/unknown")
    assert collect_sorted_rows(unknown_df, "EmpName", "unknown_rules") == [
        ("Person 6", "3")
    ]


def test_header_only_file_has_no_rows(run_split):
    assert run_split(f"{CSV_HEADER}\n") == StatusCounts(0, 0, 0)


def test_rows_are_counted_with_always_true_rule(spark, tmp_path):
    (tmp_path / "in.csv").write_text(make_contracts_csv())
    paths = [str(tmp_path / name) for name in ("in.csv", "valid", "invalid")]
    assert validate_csv_files(spark, *paths, ["true"]) == StatusCounts(20, 0, 0)


@pytest.mark.parametrize(("infer_types", "n_valid"), [(False, 1), (True, 0)])
def test_leading_zeros_are_dropped_only_with_type_inference(
    run_split, infer_types, n_valid
):
    csv_text = f"{CSV_HEADER}\nMara,2030-01-01,000123,ABC,ABC\n"
    assert run_split(csv_text, infer_types=infer_types).n_valid == n_valid


def test_nothing_is_written_if_any_output_exists(tmp_path, run_split):
    (tmp_path / "invalid").mkdir()
    with pytest.raises(FileExistsError):
        run_split(make_contracts_csv())
    assert not (tmp_path / "valid").exists()


def test_failed_split_can_be_retried_with_same_output_paths(spark, tmp_path):
    (tmp_path / "in.csv").write_text(make_contracts_csv())
    paths = [str(tmp_path / name) for name in ("in.csv", "valid", "invalid")]
    with pytest.raises(PySparkException):
        validate_csv_files(spark, *paths, ["int(EmpName) > 0"])
    assert validate_csv_files(spark, *paths, ["true"]).n_valid == 20


@pytest.mark.parametrize(("strict_dates", "n_valid"), [(False, 1), (True, 0)])
def test_timestamps_parse_as_dates_unless_strict(run_split, strict_dates, n_valid):
    csv_text = f"{CSV_HEADER}\nMara,2030-01-01 10:00:00,123456,ABC,ABC\nIvo,soon,123456,ABC,ABC\n"
    assert run_split(csv_text, strict_dates=strict_dates) == StatusCounts(
        n_valid, 0, 2 - n_valid
    )


@pytest.mark.parametrize("start", ["\ufeff", "\n  \r\n", "\n\ufeff"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_edge_case_lines(spark, tmp_path, start, line_end):
    lines = ['"a",b', '"An\rn",1', r'"12\\45",2', "", '3,"', "\t", '"a",b', "4,5,6"]
    (tmp_path / "in.csv").write_bytes((start + line_end.join(lines)).encode())
    df = read_csv(spark, f"{tmp_path}/in.csv")
    assert df.columns == ["a", "b"]
    assert collect_sorted_rows(df) == sort_rows(
        [
            ("An\rn", "1"),
            (r"12\\45", "2"),
            ("3", None),
            ("\t", None),
            ("a", "b"),
            ("4", "5"),
        ]
    )


def test_multi_partition_read_skips_header_once(spark, tmp_path, set_conf, as_if_huge):
    set_conf("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "in.csv").write_text(
        "\n" * 700 + "\n".join(["n", *map(str, range(1_000))])
    )
    df = read_csv(spark, f"{tmp_path}/in.csv", infer_types=True)
    assert collect_sorted_rows(df) == [(number,) for number in range(1_000)]


def test_type_inference_uses_all_rows_in_multiline_mode(spark, tmp_path):
    schema = "a int, b bigint, c double, d date, e timestamp_ntz, f boolean, g string"
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    rows = [
        (1, 1, 1e-7, FIRST_DAY, timestamp, True, "1"),
        (None, 2**40, 3.0, *[None] * 3, "a\nb"),
    ]
    source_df = create_df(spark, rows, schema)
    write_csv(source_df, f"{tmp_path}/out")
    inferred_df = read_csv(spark, f"{tmp_path}/out", infer_types=True, multiline=True)
    assert (inferred_df.dtypes, collect_sorted_rows(inferred_df)) == (
        source_df.dtypes,
        sort_rows(rows),
    )


def test_check_writes_results_and_metrics(spark, tmp_path):
    (tmp_path / "in.csv").write_text(make_contracts_csv())
    check = Check("contracts", CONTRACT_RULES)
    check_result = check_csv_files(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", check, FIRST_DAY
    )
    assert (check_result.status(), len(check_result.failures())) == ("Error", 2)

    output = Output.open(spark, f"{tmp_path}/out")
    compliance = dict(
        collect_sorted_rows(output["metrics"], "constraint_name", "compliance")
    )
    assert [compliance[rule.name] for rule in CONTRACT_RULES] == [0.95, 1.0, 1.0, 0.9]
    assert collect_sorted_rows(output["results"]) == collect_sorted_rows(
        check_result.results()
    )


EDGE_CASE_TEXT = st.none() | st.text(' ,"\\\n\r\t#0aé\U0001f600', max_size=4)


@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=150,
        unique=True,
    )
)
def test_csv_export_round_trip(spark, tmp_path_factory, rows):
    schema = "a string, b string, c string"
    output_dir = f"{tmp_path_factory.mktemp('csv')}/out"
    write_csv(create_df(spark, rows, schema), output_dir)
    assert collect_sorted_rows(read_csv_export(spark, output_dir, schema)) == sort_rows(
        [value or None for value in row] for row in rows
    )


def test_splits_fields_and_detects_unclosed_quotes(spark):
    cases = {
        "a, b ,,": (("a", " b ", None, None), False),
        '"a,b","",c': (("a,b", None, "c"), False),
        r'"say \"hi\"",a\b': (('say "hi"', "a\\b"), False),
        'a,"b,c': (("a", "b,c"), True),
        r'"a\"': (('a"',), True),
        'a,"': (("a", None), True),
    }
    line_col = F.col("line_text")
    result_df = create_csv_lines_df(spark, *cases).select(
        line_col, split_fields(line_col), has_open_quote(line_col)
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(result_df)} == cases


def test_raw_line_parsing_matches_file_reader(spark, sample_data, tmp_path):
    lines_df = read_table(spark, sample_data / "sf0.01", "contract_csv_lines")
    for file_id, _, line in collect_sorted_rows(lines_df):
        with open(tmp_path / f"{file_id}.csv", "a", encoding="utf-8") as file:
            print(line, file=file)
    csv_df = read_csv(spark, str(tmp_path), CONTRACT_SCHEMA)
    assert collect_sorted_rows(csv_df) == collect_sorted_rows(
        read_rows(lines_df, CONTRACT_FIELDS)
    )


def test_columns_are_resolved_by_header_name(spark):
    lines_df = create_csv_lines_df(spark, "", "\ufeffB,Note,a", "1,2,3", "4")
    assert collect_sorted_rows(read_rows_by_header(lines_df, ["A", "b", "c"])) == [
        (1, 3, "3", "1", None),
        (1, 4, None, "4", None),
    ]


def test_single_value_can_widen_inferred_column_type(spark):
    lines_df = create_csv_lines_df(
        spark,
        "int,bigint,double,date,boolean,string,string",
        "-2147483648,1,1,2024-02-29,TRUE,2024-02-29",
        "+007,2147483648,9223372036854775808,,false,2025-02-29",
    )
    column_types = collect_sorted_rows(
        infer_column_types(lines_df), "column_name", "inferred_type"
    )
    assert len(column_types) == 7
    assert all(name == inferred_type for name, inferred_type in column_types)


def test_audit_quarantines_malformed_lines_from_files(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'\r\na,b\r\n1,2\r\na,b\r\n"1,2\r\n1\r\n1,2,\r\n')
    lines_df = number_lines(read_lines(spark, f"{tmp_path}/in.csv"))
    file_summary_df = audit_csv_structure(lines_df, f"{tmp_path}/out")
    assert collect_sorted_rows(file_summary_df.drop("file_id")) == [
        ("a,b", 1, 1, 1, 1, 1, 1)
    ]
    assert collect_sorted_rows(
        Output.open(spark, f"{tmp_path}/out")["malformed"].drop("file_id")
    ) == [
        (4, "a,b", "repeated_headers"),
        (5, '"1,2', "open_quotes"),
        (6, "1", "too_few"),
        (7, "1,2,", "too_many"),
    ]
