"""Connected components of the duplicate graph, which consists mostly of small, dense clusters."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from rowsieve.llm.tasks import map_partitions
from rowsieve.operators.joins import checkpoint_with_size
from rowsieve.operators.links import connected_components

LINKS_PER_TASK = 500_000


def label_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with the smallest id in its ``component``.

    The smallest node itself gets no row. Edges are counted and split into bounded-size partitions,
    each contracted to star graphs by union-find. Components spanning partitions are merged by joins.
    """
    sized_edges = checkpoint_with_size(links.select("a", "b"))
    n_partitions = max(1, math.ceil(sized_edges.n_rows / LINKS_PER_TASK))
    star_edges = map_partitions(
        sized_edges.rows.repartition(n_partitions),
        _to_star_edges,
        "node long, component long",
    )
    return (
        star_edges
        if n_partitions == 1
        else connected_components(star_edges.toDF("b", "a"))
    )


def _to_star_edges(links: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for link in links:
        min_root, max_root = sorted(map(find_root, link))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
