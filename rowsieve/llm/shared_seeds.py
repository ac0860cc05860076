"""Find the seeds shared between documents and the first occurrence of each.

A corpus has as many seeds as words, and most occur only once. One row per seed would take several
times the space of the text, so seeds are packed into binary payloads (parcels). These are shuffled
by seed bucket, and the shared seeds are then shuffled by document bucket. The number of buckets
scales with the corpus.

Spark sends Python batches of up to 10,000 rows, and both sides buffer a batch off-heap, where it
cannot spill. Each payload is therefore split into small pieces, one per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.llm.tasks import CHUNK_BYTES, map_chunks, map_partitions
from rowsieve.llm.words import combine_hashes

PIECE_BYTES = 1_024

_OCCURRENCE_FIELDS = [("doc_id", "<i8"), ("position", "<i4"), ("is_open", "?")]
_SEED_DTYPE = np.dtype([("seed", "<u8"), *_OCCURRENCE_FIELDS, ("others", "<u8")])
_SHARED_SEED_DTYPE = np.dtype(
    [
        *_OCCURRENCE_FIELDS,
        ("first_id", "<i8"),
        ("first_position", "<i4"),
        ("places", "<u8"),
    ]
)

_COUNT_BYTES = 4
_BUCKET_BITS = np.uint64(32)
_HASH_STEP = np.uint64(0xD6E8FEB86659FD93)


def map_shared_seeds(
    rows: DataFrame,
    seeds_of: Callable[..., tuple],
    function: Callable[[np.ndarray], Iterable[tuple]],
    schema: str,
    n_buckets: int,
    may_collide: bool = False,
) -> DataFrame:
    """Apply ``function`` to all occurrences of the seeds that are open after their first document.

    ``seeds_of`` maps the columns of a chunk of rows to ``seed``, ``doc_id``, ``position`` and
    ``is_open``. ``function`` receives the records for a batch of complete documents, sorted by
    document and position, with each seed's ``first_id`` and ``first_position``. It yields rows
    matching ``schema``.

    If ``may_collide`` is set, only half of each hash is shuffled, at the cost of a few collisions.
    """
    partition_chunk = partial(_partition_seeds, seeds_of, n_buckets, may_collide)
    seeds = map_chunks(
        rows,
        partition_chunk,
        "bucket int, is_extra boolean, piece binary",
        2 * CHUNK_BYTES,
    )
    by_seed = _shuffle_by_bucket(seeds, "is_extra")
    shared = map_partitions(
        by_seed, partial(_partition_shared_seeds, n_buckets), "bucket int, piece binary"
    )
    return map_partitions(
        _shuffle_by_bucket(shared), partial(_process_shared_seeds, function), schema
    )


def always_follows_previous(shared: np.ndarray) -> np.ndarray:
    """Return a mask of seeds that follow the previous seed by one word wherever either occurs."""
    follows = ~is_run_start(
        shared["doc_id"], shared["position"] - np.arange(len(shared))
    )
    follows[1:] &= shared["places"][1:] == shared["places"][:-1] * _HASH_STEP
    return follows


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from the previous element in any key."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of equal keys as ``(key, slice)`` pairs."""
    starts = np.flatnonzero(is_run_start(keys)).tolist()
    return zip(keys[starts].tolist(), map(slice, starts, [*starts[1:], len(keys)]))


def _shuffle_by_bucket(pieces: DataFrame, *order: str) -> DataFrame:
    """Repartition and sort by bucket, preserving the order of each payload's pieces."""
    return (
        pieces.withColumn("piece_no", F.monotonically_increasing_id())
        .repartition("bucket")
        .sortWithinPartitions("bucket", *order, "piece_no")
        .drop("piece_no")
    )


def _partition_seeds(
    seeds_of: Callable[..., tuple],
    n_buckets: int,
    may_collide: bool,
    *columns: pa.Array,
) -> tuple:
    """Extract the seeds of a chunk and serialize them by hash bucket.

    Only a seed's first occurrence and last open occurrence in a chunk determine if it is shared.
    The extras are sent separately, so no task has to hold all occurrences of a hot seed in memory.
    """
    hashes, *occurrence_columns = seeds_of(*columns)
    seeds = _build_records(_SEED_DTYPE, hashes, *occurrence_columns, 0)
    duplicates = _duplicate_seed_indices(seeds)
    open_duplicates = duplicates[seeds["is_open"][duplicates]][::-1]
    run_starts = np.flatnonzero(is_run_start(hashes[duplicates]))
    is_extra = np.zeros(len(seeds), bool)
    is_extra[duplicates] = True
    is_extra[duplicates[run_starts]] = is_extra[
        open_duplicates[is_run_start(hashes[open_duplicates])]
    ] = False
    extra_position_hashes = (
        _position_hashes(seeds.take(duplicates)) * is_extra[duplicates]
    )
    seeds["others"][duplicates[run_starts]] = np.add.reduceat(
        extra_position_hashes, run_starts
    )

    if may_collide:
        seeds["seed"] >>= _BUCKET_BITS
    keys = hashes.astype(np.uint32) % n_buckets * 2 + is_extra
    # Few seeds have an ``others`` checksum. Packing them separately lets the rest omit those bytes.
    masks = seeds["others"] == 0, seeds["others"] != 0
    rows = [row for mask in masks for row in _pieces(seeds.compress(mask), keys[mask])]
    keys = np.array([key for key, _ in rows], np.int32)
    return keys // 2, keys % 2 == 1, [piece for _, piece in rows]


def _partition_shared_seeds(n_buckets: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    for (_, is_extra), group in groupby(rows, itemgetter(0, 1)):
        payloads = _pack_payloads(map(itemgetter(2), group))
        if is_extra:
            batches = map(
                partial(_unpack_payloads, _SEED_DTYPE), _batch_payloads(payloads)
            )
        else:
            seeds = _unpack_payloads(_SEED_DTYPE, payloads)
            batches = [seeds.take(_duplicate_seed_indices(seeds))]
            first_seen, checksums = _first_shared_occurrences(*batches)
        for seeds in batches if len(first_seen) else ():
            indices = (
                first_seen["seed"]
                .searchsorted(seeds["seed"])
                .clip(max=len(first_seen) - 1)
            )
            is_shared = first_seen["seed"][indices] == seeds["seed"]
            seeds, indices = seeds[is_shared], indices[is_shared]
            lookup_columns = (
                first_seen["doc_id"][indices],
                first_seen["position"][indices],
                checksums[indices],
            )
            shared = _build_records(
                _SHARED_SEED_DTYPE,
                *(seeds[name] for name, _ in _OCCURRENCE_FIELDS),
                *lookup_columns,
            )
            yield from _pieces(
                shared, combine_hashes([shared["doc_id"]]) % np.uint64(n_buckets)
            )


def _process_shared_seeds(
    function: Callable[[np.ndarray], Iterable[tuple]], rows: Iterable[tuple]
) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter(0)):
        shared = _unpack_payloads(
            _SHARED_SEED_DTYPE, _pack_payloads(map(itemgetter(1), group))
        )
        shared = shared.take(np.lexsort((shared["position"], shared["doc_id"])))
        yield from function(shared)


def _first_shared_occurrences(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each shared seed's first occurrence and position checksum. Input must be sorted."""
    is_first = is_run_start(seeds["seed"])
    run_starts = np.flatnonzero(is_first)
    is_later = seeds["doc_id"] > seeds["doc_id"][run_starts][is_first.cumsum() - 1]
    is_shared = np.logical_or.reduceat(seeds["is_open"] & is_later, run_starts)
    checksums = np.add.reduceat(_position_hashes(seeds) + seeds["others"], run_starts)
    return seeds.take(run_starts[is_shared]), checksums[is_shared]


def _position_hashes(seeds: np.ndarray) -> np.ndarray:
    """Hash document and position so that advancing one word multiplies by ``_HASH_STEP``."""
    doc_hashes = combine_hashes(
        [np.full(len(seeds), _HASH_STEP), seeds["doc_id"]]
    ) | np.uint64(1)
    return doc_hashes * _HASH_STEP ** seeds["position"].astype(np.uint64)


def _duplicate_seed_indices(seeds: np.ndarray) -> np.ndarray:
    """Return the indices of seeds occurring more than once, sorted by seed, document and position."""
    hashes = seeds["seed"]
    index_bits = np.uint64(len(seeds).bit_length())
    # Sorting values with the index packed into their low bits is much faster than argsort.
    keys = np.sort(hashes << index_bits | np.arange(len(seeds), dtype=np.uint64))
    keys = keys[_has_adjacent_duplicate(keys >> index_bits)]
    order = (keys ^ keys >> index_bits << index_bits).astype(np.int64)
    order = order[
        np.lexsort((seeds["position"][order], seeds["doc_id"][order], hashes[order]))
    ]
    return order[_has_adjacent_duplicate(hashes[order])]


def _has_adjacent_duplicate(keys: np.ndarray) -> np.ndarray:
    equals_previous = ~is_run_start(keys)
    return equals_previous | np.roll(equals_previous, -1)


def _build_records(kind: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns, strict=True):
        records[name] = column
    return records


def _pieces(records: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Serialize one payload per key, split into pieces of ``PIECE_BYTES`` and a shorter last one.

    The header holds the record count, a template record and a mask of the bytes that differ from
    it. Only those bytes are stored, grouped by offset across records so Spark can compress them.
    """
    if not len(records):
        return
    template, dtype = records[:1], records.dtype
    diff_bits = tuple(
        np.bitwise_or.reduce(records[name] ^ template[name]) for name in dtype.names
    )
    diff_mask = np.array([diff_bits], dtype).view(np.uint8) != 0
    layout = template.tobytes() + diff_mask.tobytes()
    order = keys.astype(np.min_scalar_type(keys.max())).argsort(kind="stable")
    byte_planes = _as_bytes(records).T[diff_mask].take(order, axis=1)
    for key, run in iter_runs(keys[order]):
        count = (run.stop - run.start).to_bytes(_COUNT_BYTES, "little")
        payload = count + layout + byte_planes[:, run].tobytes()
        for start in range(0, len(payload) + 1, PIECE_BYTES):
            yield key, payload[start : start + PIECE_BYTES]


def _pack_payloads(pieces: Iterable[bytes]) -> Iterator[bytes]:
    buffer = []
    for piece in pieces:
        buffer.append(piece)
        if len(piece) < PIECE_BYTES:
            yield b"".join(buffer)
            buffer = []


def _unpack_payloads(kind: np.dtype, parcels: Iterable[bytes]) -> np.ndarray:
    parcels = list(parcels)
    bounds = np.cumsum([0, *map(_count_records, parcels)]).tolist()
    records = np.empty(bounds[-1], kind)
    record_bytes = _as_bytes(records)
    for payload, start, stop in zip(parcels, bounds, bounds[1:]):
        content = np.frombuffer(payload, np.uint8, offset=_COUNT_BYTES)
        template, diff_mask = content[: 2 * kind.itemsize].reshape(2, -1)
        byte_planes = content[2 * kind.itemsize :].reshape(-1, stop - start)
        record_bytes[start:stop] = template
        record_bytes[start:stop].T[diff_mask.view(bool)] = byte_planes
    return records


def _count_records(parcel: bytes) -> int:
    return int.from_bytes(parcel[:_COUNT_BYTES], "little")


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(-1, records.itemsize)


def _batch_payloads(parcels: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, n_bytes = [], 0
    for payload in parcels:
        if n_bytes >= 8 * CHUNK_BYTES:
            yield batch
            batch, n_bytes = [], 0
        batch.append(payload)
        n_bytes += _count_records(payload) * _SEED_DTYPE.itemsize
    yield batch
