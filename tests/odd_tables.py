"""Deterministic generators for small test tables with edge-case values.

All people, senders and malformed lines in this module are synthetic.
"""

from __future__ import annotations

import json
import shutil
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import append_rows

N_FILES = 40
START = datetime(2025, 5, 29)

VALID_NAMES = [
    "Mara Olsen",
    "mara olsen",
    "Mara Olsem",
    "Mara Olsenn",
    "Ivo Brandt",
    "Ivo Brand",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "  ",
    " Mara Olsen ",
    "NULL",
    "Olsen, Mara",
    'Ivo "Ace" Brandt',
    "two\nlines here",
    "back\\slash, and\\",
    "#1 employee",
    "Émile Zoller",
    "émile Zoller",
    "\U0001f600ara Olsen",
    "Ｍara Olsen",
    "long note " * 20,
    "long note " * 9 + "long nose " + "long note " * 10,
]
VALID_DATES = [
    "2025-07-01",
    "2025-07-31",
    "2025-08-01",
    "2025-08-31",
    "2028-02-29",
    "9999-12-31",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-06-30",
    "0001-01-01",
    "0000-01-01",
    "1582-10-10",
    "2026-02-29",
    "2025-8-1",
    " 2025-08-01",
    "2025-08-01\n",
    "2025-08-01T00:00",
    "01/08/2025",
    "01.08.2025",
    "01/08.2025",
    "31.02.2026",
    "20250801",
    "٢٠٢٥-08-01",
    "soon",
]
VALID_NUMBERS = ["7700077"] * 4 + [str(number) for number in range(123456, 123464)]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "12345",
    "123456789",
    "0012345",
    "+12345",
    " 123456",
    "\U0001f600" * 6,
]
VALID_UNITS = ["ABC", "ABC", "TOR", "XYZ", "OLD", "NEW"]
EDGE_CASE_UNITS = [None, "", "abc", "ABCD", " ABC", "EXP", "ÄÖÜ", "ßab", "QQQ"]

CSV_HEADERS = [
    "EmpName,ContractExpDate,EmpNo,ID,Code",
    "\ufeffEmpName,ContractExpDate,EmpNo,ID,Code",
    '"empname","contractexpdate","empno","id","code"',
    "EmpName,EmpNo,ContractExpDate,ID,Code",
    "EmpName, ContractExpDate,EmpNo,,Code,Note",
]
EDGE_CASE_CSV_LINES = [
    "",
    "  ",
    "\t",
    ",,,,",
    '"","",""',
    '"Olsen, Ma',
    'Mara,2025-08-01,"',
    r'"Ivo \"Ace\", jr",2025-08-01,0012345,ABC,ABC',
    "Olsen, Mara,2025-08-01,123456,ABC,ABC",
    "Mara,2025-08-01,123456,ABC,ABC,",
    "Mara,2025-02-30,-00000001,ABC,ABD,TRUE",
    "Mara,2025-08-01,2147483648,ABC",
    "Mara,2025-08-01,9223372036854775808,ABC,ABC",
    "Mara,2025-08-01,1.5e3,ABC,ABC",
]
EDGE_CASE_JSON_LINES = [
    "",
    " ",
    "{}",
    "null",
    "[]",
    '[{"EmpID": 1}]',
    "plain text",
    '{"EmpID": 1',
    '{"EmpID": 1} and more',
    '{"EmpID": 1},{"EmpID": 2}',
    '{"EmpID": 01}',
    "{'EmpID': 1}",
    ' {"EmpID" : 3 , "key" : [ ] } ',
    '{"EmpID": "4", "EmpNo": 1.0, "Code": 1e3, "key": [{"Id": "ABC"}]}',
    '{"EmpID": 5, "EmpName": true, "ContractExpDate": 20250801, "key": [{"Id": 7, "Ntwk": 1}]}',
    '{"EmpID": 5, "EmpName": {"z":1,"a":[2]}, "key": [{"Id": "A", "Ntwk": "123456"}]}',
    '{"empid": 6, "EmpName": "\\u00c9\\n\\"1\\": 2", "key": [null, {}]}',
    '{"EmpID": 7, "key": {"Id": "ABC"}}',
    '{"EmpID": 8, "key": [{"Id": "ABC", "Ntwk": 1}, 5]}',
    '{"EmpID": 9, "key": [{"Id": "ABC", "Code": "ABC", "Ntwk": 123456, "extra": null}]}',
    '{"a.b": 1, "a": {"b": 2.5, "": null}, "a|b": [], "grid": [[{"x": 1}], []]}',
    '{"a": {"b": 1, "c": {"d": [{"e": {"f": {"g": {"h": {"i": [false]}}}}}]}}}',
]
EDGE_CASE_PROPS = [
    None,
    '{"k": 1}',
    '{"k": 1.0}',
    '{"k": null}',
    '{"K": [1], "k": "1"}',
    '{"k": -0}',
]

EVENT_TIMES = [
    datetime(2024, 1, 25, 23, 59, 59, 999_999),
    datetime(2024, 1, 26),
    datetime(2023, 3, 26, 2, 30, 0, 1),
]

EXPECTED_FIELDS = [
    ("Code", "bigint"),
    ("ContractExpDate", "string"),
    ("EmpID", "bigint"),
    ("EmpName", "string"),
    ("EmpNo", "bigint"),
    ("key", "array<struct>"),
    ("Code", "string"),
    ("Id", "string"),
    ("Ntwk", "bigint"),
]

WAREHOUSE_SCHEMAS = {
    "customer": "c_custkey bigint, c_name string, c_acctbal double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
    "lineitem": """l_orderkey bigint, l_partkey bigint, l_linenumber int, l_quantity double,
        l_discount double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
    "events": """event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
}


def write_edge_case_tables(data_dir: Path, catalog: Path, seed: int = 0) -> None:
    """Write each table as three Parquet files in random row order and copy the rule catalog."""
    for table in EdgeCaseRowGenerator.TABLES:
        for partition in generate_edge_case_partitions(table, seed):
            append_rows(data_dir, table, partition, WAREHOUSE_SCHEMAS.get(table))
    shutil.copyfile(catalog, data_dir / "rule_catalog.parquet")


def write_empty_tables(data_dir: Path, catalog: Path) -> None:
    """Write each table with no rows and copy the rule catalog."""
    for table in EdgeCaseRowGenerator.TABLES:
        append_rows(data_dir, table, [], WAREHOUSE_SCHEMAS.get(table))
    shutil.copyfile(catalog, data_dir / "rule_catalog.parquet")


def generate_edge_case_partitions(table: str, seed: int = 0) -> list[list[tuple]]:
    """Generate a table's rows and split them randomly into three partitions."""
    generator = EdgeCaseRowGenerator(f"{table} {seed}")
    rows = list(getattr(generator, table)())
    generator.shuffle(rows)
    return [rows[start::3] for start in range(3)]


class EdgeCaseRowGenerator(Random):
    """Seeded row generator with one method per table, named after that table."""

    TABLES = (
        "contract_rows",
        "contract_csv_lines",
        "employee_records",
        "employee_json_lines",
        "feed_files",
        "schema_fields",
        "row_reviews",
        "unit_codes",
        *WAREHOUSE_SCHEMAS,
    )

    def contract_rows(self) -> Iterator[tuple]:
        for row_key in self._origins():
            unit = self._mostly(VALID_UNITS, EDGE_CASE_UNITS)
            fields = (
                self._mostly(VALID_NAMES, EDGE_CASE_NAMES, 0.3),
                self._mostly(
                    VALID_DATES, EDGE_CASE_DATES, 0.9 if row_key[0] % 13 == 0 else 0.1
                ),
                self._mostly(VALID_NUMBERS, EDGE_CASE_NUMBERS),
                unit,
                self._mostly([unit], EDGE_CASE_UNITS, 0.05),
            )
            yield from self._with_retries((*row_key, self._sent_at(), *fields))

    def contract_csv_lines(self) -> Iterator[tuple]:
        for file_id in range(1, N_FILES):
            header = self.choice(CSV_HEADERS)
            valid_lines = [
                f"Mara Olsen,2025-08-01,{number},ABC,ABC"
                for number in ("123456", "012345")
            ]
            edge_case_lines = [*EDGE_CASE_CSV_LINES, header.lstrip("\ufeff")]
            data_lines = [
                self._mostly(valid_lines, edge_case_lines, 0.4)
                for _ in range(file_id % 8)
            ]
            lines = [""] * (file_id % 3) + [header] + data_lines
            yield from (
                (file_id, 2 * line_no, line) for line_no, line in enumerate(lines)
            )
        yield N_FILES, 1, " "

    def employee_records(self) -> Iterator[tuple]:
        for row_key in self._origins():
            yield from self._with_retries(
                (*row_key, self._sent_at(), *self._employee())
            )

    def employee_json_lines(self) -> Iterator[tuple]:
        names = [name for name, _ in EXPECTED_FIELDS]
        for file_id, line_no in self._origins():
            record = dict(zip(names, self._employee()))
            record["key"] = record["key"] and [
                c and dict(zip(names[6:], c)) for c in record["key"]
            ]
            edge_case_rate = 0.3 * (file_id % 2)
            yield file_id, line_no, self._mostly(
                [json.dumps(record)], EDGE_CASE_JSON_LINES, edge_case_rate
            )
        yield from (
            (100 + file_id, 1, line)
            for file_id, line in enumerate(EDGE_CASE_JSON_LINES)
        )

    def feed_files(self) -> Iterator[tuple]:
        # Cover a cycle with an incoming link, a self-reference, a missing predecessor and a fork.
        predecessors = {2: 3, 3: 2, 4: 3, 5: 5, 6: 999, 20: 12} | {
            i: i - 1 for i in range(9, 19)
        }
        for file_id in [*range(1, N_FILES - 2), N_FILES + 5]:
            yield (
                file_id,
                self._mostly(["contracts"], ["employees"]),
                self._mostly(["north"], ["south", "North", None], 0.25),
                self.choice([date(2025, 5, 31), date(2025, 6, 1), None]),
                START + timedelta(days=self.randrange(6)),
                self.choice([None, 0, 6, 8, 10]),
                predecessors.get(file_id),
            )

    def schema_fields(self) -> Iterator[tuple]:
        for file_id in range(1, N_FILES):
            base_id = 100 * file_id
            edge_case_rate = 0.04 * (file_id % 3)
            nested_fields = [("deep", "struct")] * (12 if file_id % 10 == 0 else 0)
            for i, (name, field_type) in enumerate(EXPECTED_FIELDS + nested_fields):
                parent_id = None if i < 6 else base_id + (5 if i < 9 else i - 1)
                yield (
                    base_id + i,
                    file_id,
                    self._mostly(
                        [parent_id],
                        [None, base_id + i, base_id + 7, base_id - 95],
                        edge_case_rate,
                    ),
                    self._mostly([i % 6 + 1], [1, 9], edge_case_rate),
                    self._mostly(
                        [name], [name.lower(), "key.Id", "Code", ""], edge_case_rate
                    ),
                    self._mostly(
                        [field_type], ["struct", "decimal(10,2)"], edge_case_rate
                    ),
                    self._mostly([True], [False, None]),
                )
        yield 1, N_FILES, 2, 1, "orphan", "string", True

    def row_reviews(self) -> Iterator[tuple]:
        values_by_field = {
            "empname": EDGE_CASE_NAMES,
            "contractexpdate": VALID_DATES,
            "empno": VALID_NUMBERS,
        }
        row_keys = [*self._origins(), (999, 1)]
        for review_id in self.sample(range(900), 900):
            field = self.choice([*values_by_field, "id", "code", "ID", None])
            yield (
                review_id,
                *self.choice(row_keys),
                START + timedelta(days=self.randrange(5)),
                self.choice(["fix", "fix", "fix", "waive", "reject", "Reject"]),
                field,
                self._mostly(values_by_field.get(field, VALID_UNITS), [None]),
            )

    def unit_codes(self) -> Iterator[tuple]:
        past_date = date(2020, 1, 1)
        second_day = START.date() + timedelta(days=1)
        yield from [("ABC", None, past_date, None), ("TOR", "EXP", past_date, None)]
        yield from [
            ("OLD", "abc", past_date, second_day),
            ("NEW", None, second_day, None),
        ]

    def customer(self) -> Iterator[tuple]:
        return (
            (key, self.choice([*VALID_NAMES, None]), self._amount())
            for key in range(10)
        )

    def orders(self) -> Iterator[tuple]:
        for key in range(60):
            yield key, self._mostly(range(12), [None]), self._sent_at(), self._amount()

    def lineitem(self) -> Iterator[tuple]:
        for part_key in range(150):
            line_item = (
                self._mostly(range(70), [1], 0.33),
                self._mostly([part_key], [None]),
                self._mostly(range(1, 8), [None]),
                self._mostly([1.0, 45.0], [45.5, float("nan"), None]),
                self._mostly([0.0, 0.08], [0.09, float("nan"), None]),
                self._mostly(["R"], ["A", "r", None]),
                self._mostly(["O", "F"], ["o", None]),
                self._mostly(
                    [self._sent_at()],
                    [datetime(1998, 1, 1), datetime(1997, 12, 31, 23)],
                ),
            )
            yield from self._with_retries(line_item)

    def events(self) -> Iterator[tuple]:
        for event_id, props in enumerate([*EDGE_CASE_PROPS, *EDGE_CASE_JSON_LINES] * 2):
            event = (
                event_id,
                self._mostly(EVENT_TIMES, [None]),
                self._mostly([1, 2**40], [None]),
                self._mostly(["view", "View", None], EDGE_CASE_NAMES, 0.3),
                self._amount(),
                props,
            )
            yield from self._with_retries(event)

    def _amount(self) -> float | None:
        return self._mostly(
            [0.0, 1e-7, 200.0], [-0.5, 450_000.5, float("nan"), None], 0.4
        )

    def _mostly(
        self, valid_values: Sequence, edge_cases: Sequence, edge_case_rate: float = 0.1
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else valid_values
        )

    def _origins(self) -> Iterator[tuple[int, int]]:
        """Yield ``(file_id, line_no)`` keys, skewed so the first file has a third of all rows."""
        for file_id in range(1, N_FILES):
            n_rows = 150 if file_id == 1 else 6 + file_id % 5
            yield from ((file_id, line_no) for line_no in range(-1, n_rows - 1))

    def _with_retries(self, row: tuple) -> list[tuple]:
        return [row] * self._mostly([1], [2, 3])

    def _sent_at(self) -> datetime | None:
        offset = timedelta(
            days=self.randrange(5),
            minutes=30 * self.randrange(6),
            microseconds=self.randrange(2),
        )
        return self._mostly([START + offset], [None], 0.05)

    def _employee(self) -> tuple:
        children = [
            self._mostly([self._child()], [None], 0.05)
            for _ in range(self.randrange(4))
        ]
        return (
            self._mostly([100], [200, None]),
            self._mostly(VALID_DATES, EDGE_CASE_DATES),
            self._mostly(range(1, 400), [0, 0, 0, 0, 0, -1, None], 0.4),
            self._mostly(VALID_NAMES, EDGE_CASE_NAMES, 0.5),
            self._mostly(range(123456, 123900), [7700077, 12345, None]),
            self._mostly([children], [None]),
        )

    def _child(self) -> tuple:
        unit = self._mostly(VALID_UNITS, EDGE_CASE_UNITS)
        network = self._mostly([123456, 654321, -12345], [12345, -123456, 0, None], 0.2)
        return self._mostly([unit], ["EXP", *EDGE_CASE_UNITS], 0.2), unit, network
