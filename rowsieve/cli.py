"""Validate CSV files, nested JSON files and stored tables on Spark.

The exit code is 0 on success, 2 for a request that cannot be carried out, and 3 if a check or a
gate fails, so that a scheduler can stop the steps that follow.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowsieve import feeds
from rowsieve.jobs.csv_files import (
    audit_csv_structure,
    check_csv_files,
    validate_csv_files,
)
from rowsieve.jobs.json_drift import load_with_schema_evolution, load_repaired
from rowsieve.jobs.nested_records import (
    check_json_file_schemas,
    ingest_with_schema_check,
    validate_json_files,
)
from rowsieve.jobs.table_split import write_by_status
from rowsieve.operators.nested import Nesting
from rowsieve.operators.ordering import number_lines
from rowsieve.operators.suite import Check
from rowsieve.plans.index import REPORTS
from rowsieve.rules import ERROR, RuleSet
from rowsieve.session import cluster_session, local_session
from rowsieve.sources.files import read_lines
from rowsieve.sources.scratch import checkpoint

EXIT_OK = 0
EXIT_BAD_REQUEST = 2
EXIT_CHECK_FAILED = 3

_MAX_ROWS_SHOWN = 50

# The options that several commands share.
_OPTIONS = {
    "input": {"help": "file, folder or pattern to read"},
    "output": {"help": "new folder for the tables that the job writes"},
    "--rules": {
        "metavar": "FILE",
        "help": "JSON list of rules (default: the contract rules)",
    },
    "--nesting": {
        "metavar": "FILE",
        "help": "JSON object of keys and rules (default: employees)",
    },
    "--as-of": {
        "metavar": "DAY",
        "type": date.fromisoformat,
        "help": "day that counts as today",
    },
    "--schema": {
        "metavar": "DDL",
        "help": "expected columns, as in 'name string, no bigint'",
    },
    "--infer-types": {
        "action": "store_true",
        "help": "infer types, at the cost of a pass",
    },
    "--multiline": {"action": "store_true", "help": "let quoted CSV values span lines"},
    "--strict-dates": {
        "action": "store_true",
        "help": "read only yyyy-MM-dd text as a date",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the whole result as Parquet, and show nothing",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    if args.verbose:
        logging.getLogger("rowsieve").setLevel(logging.INFO)
    if args.command == "list":
        return list_reports()
    spark = spark or (local_session(args.cores) if args.cores else cluster_session())
    try:
        return args.run(spark, args)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"rowsieve: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return EXIT_BAD_REQUEST


def split_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Split CSV files into a folder of valid rows and one of invalid rows with their errors."""
    rules = _rules(args)
    counts = validate_csv_files(
        spark,
        args.input,
        args.valid,
        args.invalid,
        conditions=[rule.condition for rule in rules],
        messages=[rule.message for rule in rules],
        as_of=args.as_of,
        schema=args.schema,
        infer_types=args.infer_types,
        unknown_path=args.unknown,
        strict_dates=args.strict_dates,
        multiline=args.multiline,
    )
    print(f"Rows: {counts}")
    return EXIT_OK


def check_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Score rules on CSV files, write results and metrics, and fail if the check does."""
    check = Check(args.name, _rules(args))
    options = (
        args.as_of,
        args.schema,
        args.infer_types,
        args.strict_dates,
        args.multiline,
    )
    outcome = check_csv_files(spark, args.input, args.output, check, *options)
    print(outcome.report())
    return EXIT_CHECK_FAILED if outcome.status() == ERROR else EXIT_OK


def audit_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Set the malformed lines of CSV files aside, and account for every line by file."""
    _save_or_show(
        audit_csv_structure(number_lines(read_lines(spark, args.input)), args.output),
        args,
    )
    return EXIT_OK


def split_table(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write all rows of a stored table to one table that is partitioned by verdict."""
    rows = spark.read.load(args.input, format=args.format)
    rules = _rules(args).for_table(rows, args.as_of, args.strict_dates)
    _, counts = write_by_status(rows, rules, args.output)
    print(f"Rows: {counts}")
    return EXIT_OK


def split_json(spark: SparkSession, args: argparse.Namespace) -> int:
    """Split nested JSON records into valid and invalid ones by their headers and children."""
    schema = None if args.infer_types else _json_schema(args)
    result = validate_json_files(
        spark, args.input, args.output, _load_nesting_config(args), schema
    )
    print(f"Children: {result.children}\nHeaders: {result.headers}")
    return EXIT_OK


def gate_json(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare each JSON file's inferred schema with the expected one, and fail if any differs."""
    gated = checkpoint(
        check_json_file_schemas(read_lines(spark, args.input), _json_schema(args))
    )
    _save_or_show(gated, args)
    return (
        EXIT_OK if gated.filter("finding != 'match'").isEmpty() else EXIT_CHECK_FAILED
    )


def ingest_json(spark: SparkSession, args: argparse.Namespace) -> int:
    """Hold back JSON files that miss the schema, and accept or reject each record of the rest."""
    lines = number_lines(read_lines(spark, args.input))
    _save_or_show(
        ingest_with_schema_check(
            lines, _json_schema(args), _load_nesting_config(args), args.output
        ),
        args,
    )
    return EXIT_OK


def repair_json(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load JSON records after safe repairs, quarantine the rest, and count them by outcome."""
    lines = number_lines(read_lines(spark, args.input))
    aliases = _read_config(args.aliases) if args.aliases else feeds.EMPLOYEE_ALIASES
    tables = load_repaired(lines, _json_schema(args), aliases, args.output)
    outcomes = (
        tables["records"]
        .select("outcome")
        .union(tables["quarantine"].select("outcome"))
    )
    _save_or_show(outcomes.groupBy("outcome").count(), args)
    return EXIT_OK


def evolve_json(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load JSON records with all their fields, expected or not, and list those fields."""
    lines = number_lines(read_lines(spark, args.input))
    _save_or_show(
        load_with_schema_evolution(lines, _json_schema(args), args.output)[
            "fields"
        ].sort("field_no"),
        args,
    )
    return EXIT_OK


def report(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a ready-made report on a folder of Parquet tables."""
    build = REPORTS[args.name]
    options = {
        name: value for name in ("as_of", "output") if (value := getattr(args, name))
    }
    unfit = options.keys() - inspect.signature(build).parameters.keys()
    if unfit:
        raise ValueError(f"{args.name} takes no {' and no '.join(sorted(unfit))}")
    _save_or_show(build(spark, args.data_dir, **options), args)
    return EXIT_OK


def list_reports() -> int:
    """List the ready-made reports."""
    for name, build in REPORTS.items():
        print(f"{name:32}{inspect.getdoc(build).splitlines()[0]}")
    return EXIT_OK


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowsieve", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with that many cores"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log column types and row counts"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable[..., int], *options: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    rule_options = ("--rules", "--as-of", "--strict-dates")
    csv_options = (*rule_options, "--schema", "--infer-types", "--multiline")
    command = add(split_csv, "input", *csv_options)
    command.add_argument("valid", help="new folder for the valid rows")
    command.add_argument("invalid", help="new folder for the invalid rows")
    command.add_argument(
        "--unknown", metavar="FOLDER", help="new folder for undecided rows"
    )

    command = add(check_csv, "input", "output", *csv_options)
    command.add_argument(
        "--name", default=feeds.CONTRACT_CHECK_NAME, help="name of the check"
    )

    command = add(split_table, "input", "output", *rule_options)
    command.add_argument(
        "--format", default="parquet", help="Spark data source (default: parquet)"
    )

    add(audit_csv, "input", "output", "--save")
    add(split_json, "input", "output", "--nesting", "--schema", "--infer-types")
    add(gate_json, "input", "--schema", "--save")
    add(ingest_json, "input", "output", "--nesting", "--schema", "--save")
    add(evolve_json, "input", "output", "--schema", "--save")

    command = add(repair_json, "input", "output", "--schema", "--save")
    command.add_argument(
        "--aliases", metavar="FILE", help="JSON object from other names to fields"
    )

    command = add(report, "--as-of", "--save")
    command.add_argument(
        "name", choices=REPORTS, metavar="name", help="see the command 'list'"
    )
    command.add_argument("data_dir", help="folder that holds <table>.parquet")
    command.add_argument(
        "--output", metavar="FOLDER", help="where the report keeps its tables"
    )

    commands.add_parser("list", help=list_reports.__doc__)
    return parser


def _rules(args: argparse.Namespace) -> RuleSet:
    return (
        RuleSet.from_config(_read_config(args.rules))
        if args.rules
        else feeds.CONTRACT_RULES
    )


def _load_nesting_config(args: argparse.Namespace) -> Nesting:
    if not args.nesting:
        return feeds.EMPLOYEE_NESTING
    return Nesting.from_config(_read_config(args.nesting))


def _json_schema(args: argparse.Namespace) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else feeds.EMPLOYEE_SCHEMA


def _read_config(path: str) -> list | dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(_MAX_ROWS_SHOWN, truncate=False)
