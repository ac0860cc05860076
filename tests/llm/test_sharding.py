"""Test slot maps for load balance, versioning, and minimal data movement on rebalance."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsieve.llm.sharding import SlotMap, SlotMapStore, write_shards
from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_rows


def compute_shard_loads(slot_map, sizes):
    return np.bincount(slot_map.shards, sizes, slot_map.n_shards)


def compute_moved_fraction(old_map, new_map, sizes):
    return sizes[np.not_equal(old_map.shards, new_map.shards)].sum() / sizes.sum()


@pytest.fixture
def sizes():
    return np.random.default_rng(0).lognormal(8, 1, 4_096).astype(int)


@pytest.mark.parametrize(
    ("n_shards", "least_share"), [(41, 1 / 41), (80, 0.5), (30, 0.25)]
)
def test_resharding_moves_near_minimal_data(sizes, n_shards, least_share):
    old_map = SlotMap.unplaced(len(sizes)).rebalanced(sizes, 40)
    new_map = old_map.rebalanced(sizes, n_shards)
    assert (old_map.version, new_map.version) == (1, 2)
    for slot_map in (old_map, new_map):
        assert (
            np.ptp(compute_shard_loads(slot_map, sizes))
            <= 0.01 * sizes.sum() / slot_map.n_shards
        )
    assert compute_moved_fraction(old_map, new_map, sizes) <= 1.15 * least_share


def test_rebalance_corrects_skew_and_is_noop_when_balanced(sizes):
    old_map = SlotMap.unplaced(len(sizes)).rebalanced(sizes, 40)
    assert old_map.rebalanced(sizes, 40) is old_map

    skewed_sizes = np.where(np.equal(old_map.shards, 7), 2 * sizes, sizes)
    new_map = old_map.rebalanced(skewed_sizes, 40)
    assert (
        np.ptp(compute_shard_loads(new_map, skewed_sizes))
        <= 0.01 * skewed_sizes.sum() / 40
    )
    assert compute_moved_fraction(old_map, new_map, skewed_sizes) < 0.04


def test_empty_slots_are_distributed_evenly():
    slot_map = SlotMap.unplaced(64).rebalanced([0] * 64, 4)
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 16)
    with pytest.raises(ValueError, match="1 to 64 shards"):
        SlotMap.unplaced(64).rebalanced([0] * 64, 65)


def test_versions_are_persisted_and_identify_moved_rows(spark, tmp_path):
    rng = Random(0)
    docs_df = create_documents_df(
        spark, [(doc_id, "é" * rng.randrange(200)) for doc_id in range(500)]
    )
    old_map = SlotMapStore(spark, str(tmp_path), n_slots=256).rebalance(docs_df, 4)

    reopened_store = SlotMapStore(spark, str(tmp_path))
    assert reopened_store.rebalance(docs_df, 4) == old_map
    new_map = reopened_store.rebalance(docs_df, 5)
    assert [reopened_store.load(1), reopened_store.load(2)] == [old_map, new_map]
    with pytest.raises(KeyError):
        reopened_store.load(3)

    before, after = (
        collect_sorted_rows(slot_map.assign(docs_df), "doc_id", "shard")
        for slot_map in (old_map, new_map)
    )
    moved_rows = collect_sorted_rows(
        new_map.moved_since(old_map, docs_df), "doc_id", "shard"
    )
    assert moved_rows == sorted(set(after) - set(before))
    assert 0 < len(moved_rows) < 150


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [(None, "a"), (1, None), (2, ""), (3, "b"), (3, "b"), (4, "long " * 400_000)]
    docs_df = create_documents_df(spark, rows)
    slot_map = SlotMapStore(spark, f"{tmp_path}/maps").rebalance(docs_df, 3)
    conflicting_columns_df = docs_df.withColumn("shard", F.lit("stale"))
    written_df = write_shards(conflicting_columns_df, slot_map, f"{tmp_path}/shards")[
        "records"
    ]

    assert collect_sorted_rows(
        written_df.drop("virtual_slot", "shard")
    ) == collect_sorted_rows(docs_df)
    shard_by_doc_id = dict(collect_sorted_rows(written_df, "doc_id", "shard"))
    assert set(shard_by_doc_id.values()) == {0, 1, 2}
    assert list(shard_by_doc_id.values()).count(shard_by_doc_id[4]) == 1
