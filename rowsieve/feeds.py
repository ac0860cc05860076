"""Schemas, validation rules and error messages for the employee contract feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from rowsieve.functions.dates import normalize_date_format
from rowsieve.functions.text import ascii_upper, trim_to_null
from rowsieve.operators.nested import Nesting
from rowsieve.rules import Rule, RuleSet

CONTRACT_FIELDS = ("empname", "contractexpdate", "empno", "id", "code")
CONTRACT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CONTRACT_FIELDS]
)

# Sort key for finding an employee's latest record; higher values are more recent.
RECENCY_COLUMNS = ("sent_at", "file_id", "line_no")

# Rules for flat contract records. Conditions, messages and names all appear in outputs read by
# downstream consumers, so their wording and whitespace must not change.
CONTRACT_CHECK_NAME = "Data Validation Check"
CONTRACT_RULES = RuleSet(
    [
        Rule(
            "EmpName IS NOT NULL",
            message="EmpName IS NULL",
            name="EmpName is Null",
            column="empname",
        ),
        Rule(
            "to_date(ContractExpDate) >= CURRENT_DATE",
            message="ContractExpDate Date invalid",
            name="Invalid ContractExpDate",
            column="contractexpdate",
        ),
        Rule(
            "length(EmpNo) BETWEEN 6 AND 8",
            message="EmpNo Length must be in between 6 and 8",
            name="EmpNo length must between 6 and 8",
            column="empno",
        ),
        Rule(
            "length(ID) = 3 AND ID = Code ",
            message="Id length not 3 or id and code mismatched ",
            name="ID length should be 3. ID and Code always same",
            column="id",
            compared_with="code",
        ),
    ]
)

# Source JSON schema of a nested employee record; each child assigns a code to a unit.
_CHILD_SCHEMA = StructType(
    [
        StructField("Code", StringType()),
        StructField("Id", StringType()),
        StructField("Ntwk", LongType()),
    ]
)
EMPLOYEE_SCHEMA = StructType(
    [
        StructField("Code", LongType()),
        StructField("ContractExpDate", StringType()),
        StructField("EmpID", LongType()),
        StructField("EmpName", StringType()),
        StructField("EmpNo", LongType()),
        StructField("key", ArrayType(_CHILD_SCHEMA)),
    ]
)

# Known upstream field aliases, mapped to their canonical names.
EMPLOYEE_ALIASES = {"EmpLabel": "EmpName"}

# Column names for the same fields in the loaded table.
EMPLOYEE_COLUMNS = ("code", "contractexpdate", "empid", "empname", "empno", "key_list")

# Rules for nested employee records. Error messages quote these conditions, including whitespace.
NETWORK_LENGTH_RULE = Rule(" length(Ntwk) = 6 ")
CODE_MATCHES_UNIT_RULE = Rule("(CODE = ID OR (ID = 'TOR' AND CODE = 'EXP'))")
UNIQUENESS_RULE = Rule(" count = 1 ")

EMPLOYEE_NESTING = Nesting(
    parent_key="empid",
    children="key",
    child_key="id",
    row_rules=RuleSet([NETWORK_LENGTH_RULE, CODE_MATCHES_UNIT_RULE]),
    count_rule=UNIQUENESS_RULE,
    header_rules=RuleSet([UNIQUENESS_RULE]),
)


def build_contract_rules(as_of: date) -> RuleSet:
    """Return the contract rules as of the given date, assuming all five fields are strings."""
    return CONTRACT_RULES.as_of(as_of, CONTRACT_FIELDS, strict_dates=True)


def contract_cleaning_exprs() -> dict[str, Column]:
    """Return expressions that trim the contract fields and normalize case and date format."""
    trimmed = {name: trim_to_null(F.col(name)) for name in CONTRACT_FIELDS}
    return trimmed | {
        "contractexpdate": normalize_date_format(trimmed["contractexpdate"]),
        "id": ascii_upper(trimmed["id"]),
        "code": ascii_upper(trimmed["code"]),
    }
