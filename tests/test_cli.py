"""End-to-end CLI tests covering arguments, output tables and exit codes."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from rowsieve.cli import EXIT_BAD_REQUEST, EXIT_CHECK_FAILED, EXIT_OK, main
from rowsieve.plans.index import REPORTS
from tests.samples import make_contract_row, make_contracts_csv
from tests.support import append_rows, collect_sorted_rows

ORDER_SCHEMA = "struct<items:array<struct<sku:bigint>>,no:bigint>"
NESTING = {
    "parent_key": "no",
    "children": "items",
    "child_key": "sku",
    "row_rules": ["sku > 0"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    (tmp_path / "in.csv").write_text(make_contracts_csv())
    (tmp_path / "in.json").write_text('{"no": 1, "items": [{"sku": 5}, {"sku": -5}]}\n')
    (tmp_path / "nesting.json").write_text(json.dumps(NESTING))
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
    )


def test_split_csv_reports_counts_and_never_overwrites(run, capsys):
    assert run("split-csv @in.csv @valid @invalid --as-of 2022-07-12") == EXIT_OK
    assert "20 in all, 17 valid, 3 invalid, 0 unknown" in capsys.readouterr().out
    assert run("split-csv @in.csv @valid @other") == EXIT_BAD_REQUEST
    assert "already exists" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("level", "code"), [("Error", EXIT_CHECK_FAILED), ("Warning", EXIT_OK)]
)
def test_check_csv_fails_only_on_errors(run, tmp_path, capsys, level, code):
    rules = [{"condition": "EmpName IS NOT NULL", "name": "named", "level": level}]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    assert run("check-csv @in.csv @out --rules @rules.json") == code
    assert "named: 19 of 20 rows pass" in capsys.readouterr().out


@pytest.mark.parametrize(
    "content",
    ['["salary > 0"]', '[{"sql": "true"}]', '{"condition": "true"}', "not json"],
)
def test_invalid_rule_file_exits_with_bad_request(run, tmp_path, content):
    (tmp_path / "rules.json").write_text(content)
    assert (
        run("split-csv @in.csv @valid @invalid --rules @rules.json") == EXIT_BAD_REQUEST
    )
    assert not (tmp_path / "valid").exists()


def test_audit_csv(run, spark, tmp_path):
    assert run("audit-csv @in.csv @out --save @files") == EXIT_OK
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/files"), "sound_lines"
    ) == [(20,)]


def test_split_table(run, tmp_path, capsys):
    append_rows(
        tmp_path,
        "contract_rows",
        [make_contract_row(1, 1), make_contract_row(1, 2, contractexpdate="soon")],
    )
    assert run("split-table @contract_rows.parquet @out --as-of 2025-07-01") == EXIT_OK
    assert "1 valid, 0 invalid, 1 unknown" in capsys.readouterr().out


def test_split_json(run, capsys):
    assert (
        run("split-json @in.json @out --nesting @nesting.json --infer-types") == EXIT_OK
    )
    assert "Children: 2 in all, 1 valid, 1 invalid" in capsys.readouterr().out


def test_gate_json(run):
    assert run(f"gate-json @in.json --schema {ORDER_SCHEMA}") == EXIT_OK
    assert run("gate-json @in.json") == EXIT_CHECK_FAILED


def test_ingest_json(run, spark, tmp_path):
    command = (
        f"ingest-json @in.json @out --nesting @nesting.json --schema {ORDER_SCHEMA}"
    )
    assert run(command) == EXIT_OK
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert collect_sorted_rows(rejected_df, "line_no", "error") == [(1, "!(sku > 0)")]


def test_repair_json_accepts_aliases(run, spark, tmp_path):
    (tmp_path / "aliases.json").write_text('{"no": "number"}')
    command = "repair-json @in.json @out --aliases @aliases.json --schema struct<number:string>"
    assert run(command) == EXIT_OK
    records_df = spark.read.parquet(f"{tmp_path}/out/records")
    assert collect_sorted_rows(records_df, "repairs", "number") == [("name,text", "1")]


def test_evolve_json_lists_fields(run, capsys):
    assert run("evolve-json @in.json @out") == EXIT_OK
    assert "items.sku" in capsys.readouterr().out


def test_report_accepts_only_supported_options(run, spark, tmp_path):
    append_rows(tmp_path, "contract_rows", [make_contract_row(1, 1)])
    assert run("report rule_violations @ --as-of 2031-01-01 --save @log") == EXIT_OK
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/log"), "bad_value") == [
        ("2030-01-01",)
    ]
    assert run("report column_profile @ --as-of 2031-01-01") == EXIT_BAD_REQUEST


def test_module_entry_point_lists_all_reports():
    command = [sys.executable, "-m", "rowsieve", "list"]
    repo_root = Path(__file__).parents[1]
    stdout = subprocess.run(
        command, cwd=repo_root, capture_output=True, text=True, check=True
    ).stdout
    assert [line.split()[0] for line in stdout.splitlines()] == list(REPORTS)
