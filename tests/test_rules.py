"""Tests for rules, rule templates and strict date parsing."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rowsieve import Rule, RuleSet, annotate, templates
from rowsieve.functions.dates import (
    rewrite_date_condition,
    parse_strict_date,
    normalize_date_format,
)
from tests.odd_tables import VALID_DATES, EDGE_CASE_DATES
from tests.samples import TODAY
from tests.support import create_df


def evaluate_rule(spark, rule, rows, schema):
    (pinned_rule,) = RuleSet([rule]).as_of(TODAY)
    return [
        row[0]
        for row in create_df(spark, rows, schema)
        .select(pinned_rule.outcome())
        .collect()
    ]


def test_default_message_is_negated_condition():
    assert Rule("a > 1 ").message == "!(a > 1 )"


def test_message_count_must_match_rule_count():
    with pytest.raises(ValueError, match="1 messages for 2 rules"):
        RuleSet.from_sql(["a", "b"], ["only one"])


def test_from_config_accepts_strings_and_dicts():
    first, second = RuleSet.from_config(["a", {"condition": "b", "level": "Warning"}])
    assert (first, second) == (Rule("a"), Rule("b", level="Warning"))


def test_rule_conditions_are_evaluated_independently(spark):
    df = create_df(spark, [(True, False, False)], "a boolean, b boolean, c boolean")
    rules = RuleSet.from_sql(["a OR b -- either will do", "c"])
    assert annotate(df, rules).select("status", "error").first() == ("invalid", "!(c)")


def test_rejects_non_boolean_rule(spark):
    with pytest.raises(AnalysisException):
        annotate(spark.range(1), RuleSet.from_sql(["id + 1"]), "status")


def test_messages_preserve_special_characters(spark):
    messages = [
        "it's \\n \\",
        "${env:HOME} $${x}",
        'two\nlines "%s" \\%',
        "é\U0001f600",
        "",
    ]
    rules = RuleSet.from_sql(["false"] * len(messages), messages)
    assert annotate(spark.range(1), rules, "errors").first().errors == messages


def test_strict_rules_treat_null_outcome_as_failure(spark):
    (rule,) = RuleSet.from_sql(["a > 1"]).strict()
    assert evaluate_rule(spark, rule, [(2,), (0,), (None,)], "a int") == [
        True,
        False,
        False,
    ]
    assert rule.message == "!(a > 1)"


def test_as_of_preserves_names_messages_and_literals():
    condition = (
        "ends >= CURRENT_DATE() AND note <> 'current_date' AND t.current_date > 0"
    )
    (rule,) = RuleSet.from_sql([condition]).as_of(TODAY)
    assert rule.condition == condition.replace("CURRENT_DATE()", "DATE '2025-07-01'")
    assert (rule.name, rule.message) == (condition, f"!({condition})")


def test_to_date_with_explicit_format_is_not_rewritten():
    condition = "to_date(ends, 'dd/MM/yyyy') IS NOT NULL"
    assert rewrite_date_condition(condition, TODAY, ["ends"]) == condition


@pytest.mark.parametrize(
    ("strict", "of_timestamp"), [(False, "valid"), (True, "unknown")]
)
@pytest.mark.parametrize(
    "condition",
    [
        "to_date(Ends) >= current_date",
        "`ENDS` >= current_date()",
        "CURRENT_DATE <= ends",
        "current_date() <= to_date(ends)",
        "ends BETWEEN current_date AND DATE '9999-12-31'",
    ],
)
def test_malformed_date_is_unknown_and_does_not_raise(
    spark, condition, strict, of_timestamp
):
    df = create_df(
        spark,
        zip(["9999-12-31", "2000-01-01", "soon", "9999-1-1 10:00"]),
        "ends string",
    )
    annotated_df = annotate(
        df, RuleSet.from_sql([condition]).for_table(df, strict_dates=strict)
    )
    assert [row.status for row in annotated_df.collect()] == [
        "valid",
        "invalid",
        "unknown",
        of_timestamp,
    ]


@given(
    st.lists(
        st.from_regex(r"[ +]?[0-9]{4}-[01]?[0-9]-[0-3]?[0-9][ T]?", fullmatch=True)
    )
)
def test_parse_strict_date_accepts_only_valid_iso_dates(spark, date_strings):
    def parse_expected_date(text):
        try:
            return re.fullmatch(
                r"\d{4}-\d\d-\d\d", text, re.ASCII
            ) and date.fromisoformat(text)
        except ValueError:
            return None

    date_strings = [*date_strings, *VALID_DATES, *filter(None, EDGE_CASE_DATES)]
    parsed_df = create_df(spark, zip(date_strings), "text string").select(
        parse_strict_date(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == list(
        map(parse_expected_date, date_strings)
    )


def test_alternate_date_formats_are_normalized_only_if_valid(spark):
    convertible = ["01/08/2025", "01.08.2025", "20250801"]
    unchanged = ["2025-08-01", "31.02.2025", "01/08.2025", "1/8/2025", "00000101", None]
    result_df = create_df(spark, zip(convertible + unchanged), "text string").select(
        normalize_date_format(F.col("text"))
    )
    assert [row[0] for row in result_df.collect()] == ["2025-08-01"] * 3 + unchanged


@pytest.mark.parametrize(
    ("rule", "data_type", "values"),
    [
        (
            templates.not_past("a b"),
            "string",
            ["2025-07-01", "2025-06-30", "2025-13-01"],
        ),
        (templates.not_past("a b"), "date", [TODAY, date(2025, 6, 30), None]),
        (templates.length_between("a b", 2, 3), "string", ["äöü", "a", None]),
        (templates.length_between("a b", 2, 3), "bigint", [-1, -100, None]),
    ],
)
def test_single_column_templates(spark, rule, data_type, values):
    assert evaluate_rule(spark, rule, zip(values), f"`a b` {data_type}") == [
        True,
        False,
        None,
    ]


def test_not_null_template(spark):
    assert evaluate_rule(
        spark, templates.not_null("a"), [("",), (None,)], "a string"
    ) == [True, False]


def test_equal_columns_template_allows_listed_exceptions(spark):
    rule = templates.equal_columns("a", "b", exceptions=[("it's\\", "x")])
    rows = [("x", "x"), ("it's\\", "x"), ("x", "it's\\"), ("x", None)]
    assert evaluate_rule(spark, rule, rows, "a string, b string") == [
        True,
        True,
        False,
        None,
    ]
