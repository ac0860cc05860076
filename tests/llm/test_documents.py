"""Test that broadcast and shuffle joins of decisions to documents return the same rows."""

import pytest

from rowsieve.llm.documents import join_decisions, select_texts
from rowsieve.operators import joins
from tests.llm.corpus import create_documents_df
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("max_bytes", "broadcasts", "shuffles"),
    [(10_000, True, False), (100, True, True), (0, False, True)],
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, monkeypatch, max_bytes, broadcasts, shuffles
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    texts_df = select_texts(
        create_documents_df(spark, [(1, None), (2, "b"), (None, "c")])
    )
    decisions_df = create_df(spark, [(1, "x" * 500)], "doc_id bigint, note string")
    joined_df = join_decisions(texts_df, decisions_df, "inner")
    plan = get_physical_plan(joined_df)
    assert ("BroadcastHashJoin" in plan, "SortMergeJoin" in plan) == (
        broadcasts,
        shuffles,
    )
    assert collect_sorted_rows(joined_df) == [(1, "", "x" * 500)]
