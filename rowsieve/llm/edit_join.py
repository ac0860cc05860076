"""Edit-distance self-join of lines that share a segment key, using buckets of bounded size.

Millions of lines generated from one template can share a segment. Such oversized buckets are split
recursively: the shared segment is removed and the remainder is segmented where the lines differ
most. A bucket that segments cannot split is spread across tasks as block pairs. Neither step loses
a matching pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsieve.llm import segments
from rowsieve.llm.edit_distance import bounded_edit_distance
from rowsieve.llm.tasks import map_partitions, map_rows
from rowsieve.operators.joins import checkpoint_with_size, join_lookup
from rowsieve.sources.scratch import scratch_table

LINES_PER_BUCKET = 2_000

# Lines sampled per oversized bucket to choose its cut points. The cuts don't affect correctness.
_LINES_PER_SAMPLE = 64
_N_CHARACTER_BINS = 64

_MEMBER_COLUMNS = ("key", "doc_id", "line_no", "line", "is_indexed")
_ENTRY_SCHEMA = (
    "key long, doc_id long, line_no int, line string, is_indexed boolean, rest string"
)
_LINK_SCHEMA = (
    "first_doc_id long, first_line_no int, doc_id long, line_no int, distance int"
)


def find_similar_line_pairs(
    lines: DataFrame, max_edits: int, all_links: bool = True
) -> DataFrame:
    """Return pairs of lines within ``max_edits`` of each other, with the earlier line first.

    ``lines`` holds distinct lines as ``doc_id``, ``line_no``, ``line`` and the segment ``keys``
    they share with another line. If ``all_links`` is false, each bucket links a line to at most one
    earlier line. Every line with an earlier match still gets a link, at much lower cost when
    thousands of lines are near-duplicates.
    """
    lines = lines.select("doc_id", "line_no", "line", "keys")
    entries = map_rows(lines, partial(_build_initial_entries, max_edits), _ENTRY_SCHEMA)
    buckets = (
        _split_oversized_buckets(entries, max_edits)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    verify = partial(_verify_buckets, max_edits, None if all_links else 1)
    return map_partitions(buckets, verify, _LINK_SCHEMA).distinct()


def _split_oversized_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    final_buckets = []
    while True:
        entries = scratch_table(entries)
        hot_keys = checkpoint_with_size(
            entries.groupBy("key").count().filter(F.col("count") > LINES_PER_BUCKET)
        )
        final_buckets.append(
            join_lookup(entries.select(*_MEMBER_COLUMNS), hot_keys, ["key"], "anti")
        )
        if not hot_keys.n_rows:
            return reduce(DataFrame.unionByName, final_buckets)

        # Buckets with only probe entries get no split plan, so the inner join drops them.
        indexed_entries = join_lookup(
            entries.filter("is_indexed"), hot_keys, ["key"], "inner"
        )
        split_plans = checkpoint_with_size(_plan_cuts(indexed_entries, max_edits))
        planned_entries = join_lookup(entries, split_plans, ["key"], "inner")
        final_buckets.append(_build_block_pairs(planned_entries.filter("cuts IS NULL")))
        entries_to_split = planned_entries.filter("cuts IS NOT NULL").select(
            *_MEMBER_COLUMNS, "rest", "cuts"
        )
        entries = map_rows(entries_to_split, _refine_entries, _ENTRY_SCHEMA).distinct()


def _plan_cuts(indexed_entries: DataFrame, max_edits: int) -> DataFrame:
    sample_window = Window.partitionBy("key").orderBy(F.xxhash64("doc_id", "line_no"))
    samples = (
        indexed_entries.select(
            "key", "count", "rest", F.row_number().over(sample_window).alias("draw")
        )
        .filter(F.col("draw") <= _LINES_PER_SAMPLE)
        .groupBy("key", "count")
        .agg(F.collect_list("rest"))
    )

    def plan_bucket(key: int, count: int, sample: Sequence[str]) -> Iterator[tuple]:
        yield key, count, segments.choose_balanced_cuts(sample, max_edits)

    return map_rows(samples, plan_bucket, "key long, count long, cuts array<int>")


def _build_block_pairs(entries: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and create one bucket per pair of blocks."""
    n_blocks = F.ceil(2 * F.col("count") / LINES_PER_BUCKET)
    block_id = F.pmod(F.xxhash64("doc_id", "line_no"), n_blocks)
    pair_key = F.xxhash64(
        "key", F.least(block_id, "block"), F.greatest(block_id, "block")
    )
    replicated = entries.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return replicated.withColumn("key", pair_key).select(*_MEMBER_COLUMNS)


def _build_initial_entries(
    max_edits: int, doc_id: int, line_no: int, line: str, keys: np.ndarray
) -> Iterator[tuple]:
    shared_keys = set(keys.tolist())
    probes = segments.even_probes(len(line), max_edits)
    for key, (start, stop, _, is_own) in zip(segments.probe_keys(line, probes), probes):
        if key in shared_keys:
            yield key, doc_id, line_no, line, is_own, line[:start] + line[stop:]


def _refine_entries(
    parent: int,
    doc_id: int,
    line_no: int,
    line: str,
    is_indexed: bool,
    rest: str,
    cuts: np.ndarray,
) -> Iterator[tuple]:
    probes = segments.generate_probes(len(rest), cuts.tolist())
    for key, (start, stop, _, is_own) in zip(
        segments.probe_keys(rest, probes, parent), probes
    ):
        yield key, doc_id, line_no, line, is_indexed and is_own, rest[:start] + rest[
            stop:
        ]


def _verify_buckets(
    max_edits: int, links_per_line: int | None, members: Iterable[tuple]
) -> Iterator[tuple]:
    for _, bucket in groupby(members, itemgetter(0)):
        lines, indexed_ids = {}, set()
        for _, doc_id, line_no, line, is_indexed in bucket:
            lines[doc_id, line_no] = line
            if is_indexed:
                indexed_ids.add((doc_id, line_no))
        if not indexed_ids or len(lines) == 1:
            continue
        for line_id, candidate_ids in _generate_candidates(
            lines, indexed_ids, max_edits
        ):
            links = (
                (
                    *other_id,
                    *line_id,
                    bounded_edit_distance(lines[other_id], lines[line_id], max_edits),
                )
                for other_id in candidate_ids
            )
            yield from islice(
                (link for link in links if link[-1] is not None), links_per_line
            )


def _generate_candidates(
    lines: dict[tuple, str], indexed_ids: set[tuple], max_edits: int
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield line ids with their earlier candidates in the bucket, most likely match first."""
    line_ids = sorted(lines)
    is_indexed = np.array([line_id in indexed_ids for line_id in line_ids])
    histograms = np.array(
        [_char_histogram(lines[line_id]) for line_id in line_ids], np.int32
    )
    histograms = histograms[:, np.ptp(histograms, axis=0) > 0]
    for row in range(1, len(line_ids)):
        # An edit changes at most two character counts, which prunes most pairs cheaply.
        l1_distances = np.abs(histograms[:row] - histograms[row]).sum(axis=1)
        candidates = np.flatnonzero(
            (l1_distances <= 2 * max_edits) & (is_indexed[:row] | is_indexed[row])
        )
        yield line_ids[row], map(
            line_ids.__getitem__,
            candidates[l1_distances[candidates].argsort(kind="stable")],
        )


def _char_histogram(line: str) -> np.ndarray:
    return np.bincount(
        segments.code_points(line) % _N_CHARACTER_BINS, minlength=_N_CHARACTER_BINS
    )
