"""Tests for data skew: results stay correct and hot keys are spread across partitions."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowsieve import with_key_count
from rowsieve.jobs.metric_history import score_new_files
from rowsieve.operators import joins
from rowsieve.operators.keys import top_n_per_key
from rowsieve.operators.ordering import (
    with_trailing_window,
    number_lines,
    number_rows,
    sort_rows,
    with_next_event,
)
from rowsieve.plans.nested_checks import header_validation
from rowsieve.plans.profiles import approx_expiry_quantiles
from rowsieve.plans.row_checks import collated_validation
from rowsieve.sources.files import read_lines
from rowsieve.sources.store import StepStore
from rowsieve.sources.tables import read_table
from tests.samples import RULES
from tests.support import (
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    iter_operators_after_scans,
)

N_ROWS = 900


@pytest.fixture
def rows(spark, as_if_huge, set_conf):
    """Return a skewed DataFrame in which 60% of rows have key 0 and 20% have a null key."""
    set_conf("spark.sql.shuffle.partitions", 12)
    key = F.when(F.col("id") % 5 < 3, 0).when(F.col("id") % 5 == 3, F.col("id") % 97)
    return spark.range(0, N_ROWS, 1, 18).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, [(0, "a"), (0, "b"), (3, "c"), (None, "d")], "key bigint, label string"
    )


def compute_max_partition_fraction(df):
    partition_counts = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_plain_join_produces_skewed_partition(rows, lookup):
    assert compute_max_partition_fraction(rows.join(lookup, "key", "left")) > 0.6


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_is_correct_and_balanced(rows, lookup, how):
    joined_df = joins.join_lookup(rows, lookup, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )
    assert compute_max_partition_fraction(joined_df) < 0.35


def test_hot_keys_over_limit_are_still_joined(rows, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    keys_df = rows.select("key").distinct()
    joined_df = joins.join_lookup(rows, keys_df, ["key"], "inner")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(keys_df, "key")
    )


def test_lookup_is_broadcast_only_within_size_limit(rows, lookup, monkeypatch):
    sized_lookup = joins.checkpoint_with_size(lookup)
    for limit, is_salted in [
        (sized_lookup.n_bytes, False),
        (sized_lookup.n_bytes - 1, True),
    ]:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
        assert (
            "_slice"
            in get_physical_plan(joins.join_lookup(rows, sized_lookup, ["key"]))
        ) == is_salted


def test_key_counts_match_window_count(rows):
    counted_df = with_key_count(rows, ["key"])
    window_count = F.when(
        F.col("key").isNotNull(), F.count("*").over(Window.partitionBy("key"))
    )
    assert collect_sorted_rows(counted_df) == collect_sorted_rows(
        rows.withColumn("count", window_count)
    )
    assert compute_max_partition_fraction(counted_df) < 0.35


def test_key_counts_support_special_characters_in_column_names(rows):
    counted_df = with_key_count(rows.toDF("row no.", "emp. `no`"), ["emp. `no`"])
    assert collect_sorted_rows(counted_df) == collect_sorted_rows(
        with_key_count(rows, ["key"])
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_number_rows_matches_window_row_number(rows, group):
    rows = rows.withColumn("tied", F.nullif(F.col("id") % 2, F.lit(0))).drop("id")
    numbered_df = number_rows(rows, ["tied", "key"], group)
    window_row_number = F.row_number().over(
        Window.partitionBy(*group).orderBy("tied", "key")
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        rows.withColumn("row_no", window_row_number)
    )
    assert compute_max_partition_fraction(numbered_df) < 0.35


def test_trailing_window_crosses_block_boundaries(rows):
    trailing_window = Window.partitionBy("key").orderBy("id").rowsBetween(-3, -1)
    result_df = with_trailing_window(
        rows, ["key"], ["id"], 3, lambda window: {"sum": F.sum("id").over(window)}
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        rows.withColumn("sum", F.sum("id").over(trailing_window))
    )


def test_next_event_is_strictly_later_and_crosses_range_partitions(rows):
    timeline_df = rows.selectExpr(
        "key", "id DIV 10 AS time", "id % 310 < 4 AS is_event"
    )
    all_rows = timeline_df.collect()

    def find_next_event_time(key, time):
        later_times = [
            t for k, t, is_event in all_rows if is_event and k == key and t > time
        ]
        return min(later_times, default=None)

    result_rows = collect_sorted_rows(
        with_next_event(timeline_df, ["key"], "time", "is_event", "next")
    )
    assert [row[:3] for row in result_rows] == collect_sorted_rows(
        timeline_df.filter("NOT is_event")
    )
    assert [row[3] for row in result_rows] == [
        find_next_event_time(key, time) for key, time, *_ in result_rows
    ]


def test_sort_spreads_equal_keys_across_partitions(rows):
    sorted_df = sort_rows(rows.select("key"), "key")
    assert sorted_df.collect() == collect_sorted_rows(rows, "key")
    assert compute_max_partition_fraction(sorted_df) < 0.35


def test_top_n_applies_partial_limit_before_shuffle(rows):
    assert "Partial" in get_physical_plan(
        top_n_per_key(rows, ["key"], ["id"], 5, "place")
    )


@pytest.mark.parametrize(
    ("report", "key"), [(collated_validation, "empno"), (header_validation, "empid")]
)
def test_collated_reports_are_sorted_by_key(spark, odd_data, as_if_huge, report, key):
    keys = [row[key] for row in report(spark, str(odd_data)).collect()]
    assert keys == sorted(keys, key=lambda value: (value is not None, value))


def test_lines_are_numbered_across_file_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    set_conf("spark.sql.files.openCostInBytes", 0)
    for n_lines in (3, 20, 500):
        (tmp_path / f"{n_lines}.txt").write_text(
            "\n".join(map(str, range(1, n_lines + 1)))
        )
    numbered_rows = number_lines(read_lines(spark, str(tmp_path))).collect()
    assert len(numbered_rows) == 523
    assert all(row.line_no == int(row.line_text) for row in numbered_rows)


def test_rows_are_aggregated_before_joining_feed_files(
    spark, odd_data, tmp_path, as_if_huge
):
    tables = [
        read_table(spark, odd_data, name) for name in ("contract_rows", "feed_files")
    ]
    scores_df = score_new_files(StepStore(spark, str(tmp_path)), *tables, RULES)
    for result_df in (scores_df, approx_expiry_quantiles(spark, str(odd_data))):
        operator_chains = list(iter_operators_after_scans(result_df, "contractexpdate"))
        assert operator_chains
        assert all(
            "Aggregate" in chain[chain.index("Exchange") - 1]
            for chain in operator_chains
        )
