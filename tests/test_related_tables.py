"""Tests for splitting related tables in dependency order, with parent tables first."""

from dataclasses import replace

import pytest

from rowsieve import RuleSet
from rowsieve.jobs.related_tables import RelatedTable, split_related
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def tables(spark):
    teams_df = create_df(spark, [("a", 1), ("b", -1)], "team string, budget int")
    people_df = create_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, None)], "no int, `works.in` string"
    )
    return {
        "people": RelatedTable(
            people_df, RuleSet(), "no", parent="teams", reference="works.in"
        ),
        "teams": RelatedTable(teams_df, RuleSet.from_sql(["budget > 0"]), "team"),
    }


def test_accepted_rows_are_counted_and_pass_revalidation(
    spark, tables, tmp_path, as_if_huge
):
    first_run = split_related(tables, f"{tmp_path}/first")
    assert first_run.counts["people"] == {
        "n_input": 4,
        "n_accepted": 1,
        "n_quarantined": 3,
    }
    assert collect_sorted_rows(first_run.accepted("people")) == [(1, "a")]
    assert collect_sorted_rows(first_run.quarantined("people"))[0] == (
        2,
        "b",
        "parent",
        "teams",
        "b",
    )

    accepted_tables = {
        name: replace(table, rows=first_run.accepted(name))
        for name, table in tables.items()
    }
    second_run = split_related(accepted_tables, f"{tmp_path}/second")
    assert [counts["n_quarantined"] for counts in second_run.counts.values()] == [0, 0]


def test_missing_parent_table_raises(tables, tmp_path):
    with pytest.raises(ValueError, match="teams"):
        split_related({"people": tables["people"]}, f"{tmp_path}/out")
