"""Small sample inputs with known validation results. All people are fictional."""

from __future__ import annotations

from datetime import date, datetime

from rowsieve.feeds import build_contract_rules

TODAY = date(2025, 7, 1)
RULES = build_contract_rules(TODAY)

CSV_HEADER = "EmpName,ContractExpDate,EmpNo,ID,Code"

VALID_CHILD = ("ABC", "ABC", 123456)

# Cases in order: all rules pass; one invalid child; the allowed exception; a duplicate unit; no
# children; a duplicate ID (two records); a rule that evaluates to null; a null ID.
NESTED_RECORDS = [
    (1, [VALID_CHILD]),
    (2, [VALID_CHILD, ("XYZ", "ABD", 12345)]),
    (3, [("EXP", "TOR", 123456)]),
    (4, [VALID_CHILD, VALID_CHILD]),
    (5, []),
    (6, [VALID_CHILD]),
    (6, [VALID_CHILD]),
    (7, [(None, "ABC", 123456)]),
    (None, [VALID_CHILD]),
]


def make_contract_row(
    file_id: int,
    line_no: int,
    sent_at: datetime | None = None,
    empname: str | None = "Mara Olsen",
    contractexpdate: str | None = "2030-01-01",
    empno: str | None = "123456",
    unit: str | None = "ABC",
) -> tuple:
    """Build a ``contract_rows`` row with valid defaults."""
    return (file_id, line_no, sent_at, empname, contractexpdate, empno, unit, "ABC")


def make_employee_row(line_no: int, empid: int | None, children: list | None) -> tuple:
    """Build an ``employee_records`` row."""
    return (
        1,
        line_no,
        None,
        100,
        "2030-01-01",
        empid,
        f"Person {line_no}",
        123456,
        children,
    )


def make_feed_file_row(
    file_id: int, arrived_at: datetime, replaces: int | None = None
) -> tuple:
    """Build a ``feed_files`` row."""
    return (
        file_id,
        "contracts",
        "north",
        arrived_at.date(),
        arrived_at,
        None,
        replaces,
    )


def make_contracts_csv(long_empno_rows: tuple[int, ...] = ()) -> str:
    """Build CSV text for 20 contracts expiring daily from 2022-07-12; the last three are invalid."""
    lines = [CSV_HEADER]
    for row_no in range(1, 21):
        name = "" if row_no == 20 else f"Person {row_no}"
        empno = "987654321" if row_no in long_empno_rows else "9876543"
        unit, code = {18: ("ABC", "ABCE"), 19: ("ABCD", "ABC")}.get(
            row_no, ("ABC", "ABC")
        )
        lines.append(f"{name},2022-07-{11 + row_no},{empno},{unit},{code}")
    return "\n".join(lines) + "\n"
