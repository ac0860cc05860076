"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each record's key hashes to one of thousands of slots, and that assignment never changes. Only the
small slot-to-shard map does: rebalancing moves a few slots from overloaded to underloaded shards,
leaving all other records in place.

Edge cases: a null key is hashed like any other key, and a null size counts as 0. Rows with the same
key go to the same shard, so a shard is at least as large as its largest slot. Ties go to the lowest
slot and shard number. For an empty table, slots are distributed evenly. Existing ``virtual_slot``
and ``shard`` columns are overwritten, and all other columns pass through.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions.columns import typed_literal
from rowsieve.sources.outputs import Output, write_output
from rowsieve.sources.store import StepStore

N_SLOTS = 8_192
RECORD_OVERHEAD_BYTES = 16

_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot map. ``shards[slot]`` is the shard assigned to a virtual slot."""

    version: int
    n_shards: int
    shards: tuple[int, ...]

    @classmethod
    def unplaced(cls, n_slots: int = N_SLOTS) -> SlotMap:
        """Return the initial map (version 0), with all slots unassigned."""
        return cls(0, 0, (_UNASSIGNED,) * n_slots)

    def rebalanced(
        self, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Return the next version for these slot sizes and shard count, or this map if unchanged.

        Slots move until the largest and smallest shards differ by at most ``tolerance`` times
        the mean size, or until no single move would reduce the difference.
        """
        if not 0 < n_shards <= len(self.shards):
            raise ValueError(f"there must be 1 to {len(self.shards)} shards")
        sizes = np.array(slot_bytes, np.int64)
        shards = np.array(self.shards)
        shards[shards >= n_shards] = _UNASSIGNED
        if n_shards != self.n_shards:
            # Reassigning empty slots moves no data, and new shards need slots for future records.
            shards[sizes == 0] = _UNASSIGNED
        _assign_slots(
            shards,
            sizes,
            n_shards,
            np.flatnonzero((shards == _UNASSIGNED) & (sizes > 0)),
        )
        _rebalance_shards(shards, sizes, n_shards, tolerance)
        _assign_slots(
            shards, np.ones_like(sizes), n_shards, np.flatnonzero(shards == _UNASSIGNED)
        )

        updated = SlotMap(self.version + 1, n_shards, tuple(shards.tolist()))
        return (
            self
            if (updated.n_shards, updated.shards) == (self.n_shards, self.shards)
            else updated
        )

    def assign(self, df: DataFrame, key: str = "doc_id") -> DataFrame:
        """Add the ``virtual_slot`` and ``shard`` columns without a shuffle."""
        slot = virtual_slot(key, len(self.shards))
        return df.withColumns({"virtual_slot": slot, "shard": self._as_array()[slot]})

    def moved_since(
        self, previous: SlotMap, df: DataFrame, key: str = "doc_id"
    ) -> DataFrame:
        """Apply ``assign`` and keep only the rows whose shard has changed since ``previous``."""
        previous_shard = previous._as_array()[F.col("virtual_slot")]
        return self.assign(df, key).filter(F.col("shard") != previous_shard)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame mapping each ``virtual_slot`` to its ``shard``."""
        slots = F.posexplode(self._as_array()).alias("virtual_slot", "shard")
        return spark.sql("SELECT 1").select(slots)

    def _as_array(self) -> Column:
        return typed_literal(list(self.shards), "array<int>")


class SlotMapStore:
    """Stores every version of a slot map in a folder. Each version is committed atomically."""

    def __init__(
        self, spark: SparkSession, folder: str, n_slots: int = N_SLOTS
    ) -> None:
        """Open the store. ``n_slots`` applies only to a new store and is fixed afterwards."""
        self._store = StepStore(spark, folder)
        self.current = SlotMap.unplaced(n_slots)
        if self._store.steps:
            self.current = self.load(len(self._store.steps))

    def load(self, version: int) -> SlotMap:
        """Load a stored version. Version numbers start at 1."""
        if not 1 <= version <= len(self._store.steps):
            raise KeyError(f"{self._store.folder} holds no version {version}")
        step = self._store.steps[version - 1]
        shards = tuple(shard for _, shard in sorted(step["slots"].collect()))
        return SlotMap(version, step.notes["n_shards"], shards)

    def rebalance(
        self,
        df: DataFrame,
        n_shards: int,
        key: str = "doc_id",
        size: Column | None = None,
    ) -> SlotMap:
        """Compute slot sizes from ``df`` and commit a new version if any slots need to move."""
        sizes = bytes_per_slot(df, len(self.current.shards), key, size)
        updated = self.current.rebalanced(sizes, n_shards)
        if updated is not self.current:
            tables = {"slots": updated.to_table(df.sparkSession)}
            self._store.commit(
                f"version {updated.version}", tables, notes={"n_shards": n_shards}
            )
            self.current = updated
        return updated


def virtual_slot(key: str, n_slots: int) -> Column:
    """Return a record's slot. Keys are hashed as strings, so numeric type widening moves no rows."""
    return F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(n_slots)).cast("int")


def document_bytes() -> Column:
    """Return a document's size: the UTF-8 bytes of ``text`` (0 if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def bytes_per_slot(
    df: DataFrame, n_slots: int, key: str = "doc_id", size: Column | None = None
) -> list[int]:
    """Return the total ``size`` per slot. ``size`` defaults to ``document_bytes``."""
    total_size = F.sum(document_bytes() if size is None else size)
    totals = dict(df.groupBy(virtual_slot(key, n_slots)).agg(total_size).collect())
    return [totals.get(slot) or 0 for slot in range(n_slots)]


def write_shards(
    df: DataFrame, slot_map: SlotMap, folder: str, key: str = "doc_id"
) -> Output:
    """Write the ``records`` table partitioned by shard. Large shards are split across tasks."""
    records = slot_map.assign(df, key).hint("rebalance", "shard")
    metadata = {"slot_map_version": slot_map.version}
    return write_output(
        folder, {"records": records}, {"records": "shard"}, notes=metadata
    )


def _compute_shard_loads(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int
) -> np.ndarray:
    is_assigned = shards != _UNASSIGNED
    return np.bincount(shards[is_assigned], sizes[is_assigned], n_shards)


def _assign_slots(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int, slots: np.ndarray
) -> None:
    """Greedily assign each slot, largest first, to the least-loaded shard."""
    load_heap = sorted(
        zip(_compute_shard_loads(shards, sizes, n_shards).tolist(), range(n_shards))
    )
    for slot in slots[np.argsort(-sizes[slots], kind="stable")]:
        load, shard = load_heap[0]
        shards[slot] = shard
        heapq.heapreplace(load_heap, (load + int(sizes[slot]), shard))


def _rebalance_shards(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> None:
    """Repeatedly move the slot that most reduces the imbalance to the least-loaded shard."""
    loads = _compute_shard_loads(shards, sizes, n_shards).astype(float)
    mean = loads.mean()
    while np.ptp(loads) > tolerance * mean:
        least_loaded = loads.argmin()
        gains = sizes * (loads[shards] - loads[least_loaded] - sizes)
        if gains.max() <= 0:
            return
        # A move that pushes either shard far past the mean would need a corrective move later.
        headroom = (
            np.minimum(loads[shards] - mean, mean - loads[least_loaded])
            + tolerance * mean / 2
        )
        preferred_gains = np.where(sizes <= headroom, gains, 0)
        slot = (preferred_gains if preferred_gains.max() > 0 else gains).argmax()
        loads[shards[slot]] -= sizes[slot]
        loads[least_loaded] += sizes[slot]
        shards[slot] = least_loaded
