"""Rule-based validation of flat and nested tables on Apache Spark."""

from rowsieve.operators.keys import with_key_count
from rowsieve.operators.nested import Nesting, judge_records
from rowsieve.operators.schemas import diff_table, gate_table
from rowsieve.operators.split import annotate, collate, split
from rowsieve.operators.suite import Check, verify
from rowsieve.rules import Rule, RuleSet

__all__ = [
    "Check",
    "Nesting",
    "Rule",
    "RuleSet",
    "annotate",
    "collate",
    "diff_table",
    "gate_table",
    "judge_records",
    "split",
    "verify",
    "with_key_count",
]
