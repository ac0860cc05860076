"""Graph algorithms over linked rows, for resolving trees, resend chains and clusters."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsieve.operators.joins import (
    SizedDataFrame,
    checkpoint_with_size,
    join_lookup,
    join_aggregate,
    estimate_total_bytes,
)
from rowsieve.sources.scratch import checkpoint, checkpoint_observed


def find_roots(nodes_df: DataFrame, trail: str | None = None) -> DataFrame:
    """Follow ``parent`` from every ``node`` up to a root, which is a node whose parent is null.

    Returns the nodes that reach a root, with their other columns, the ``root`` and the number of
    ``links`` followed. Nodes that lead to a missing parent or a cycle are dropped. If ``trail``
    names an array column, it is replaced by the concatenated arrays from the root down to the node.

    Uses pointer jumping, which doubles the distance covered in each iteration: a chain of a million
    links takes twenty iterations.
    """
    is_root = F.col("parent").isNull()
    is_resolved = F.col("_arrived")
    pointers_df = nodes_df.withColumns(
        {
            "root": F.coalesce("parent", "node"),
            "links": (~is_root).cast("int"),
            "_arrived": is_root,
        }
    ).drop("parent")
    metric_exprs = {
        "n_arrived": F.count_if(is_resolved),
        "n_open": F.count_if(~is_resolved),
        "n_bytes": estimate_total_bytes(pointers_df),
    }

    resolved_dfs, n_resolved, n_bytes = [], 0, 0
    while True:
        pointers_df, metrics = checkpoint_observed(pointers_df, **metric_exprs)
        resolved_dfs.append(pointers_df.filter(is_resolved))
        # As long as any unresolved node can reach a root, each iteration resolves at least one.
        if not metrics["n_open"] or not metrics["n_arrived"]:
            return reduce(DataFrame.unionByName, resolved_dfs).drop("_arrived")
        n_resolved = n_resolved + metrics["n_arrived"]
        n_bytes = n_bytes + metrics["n_bytes"]
        unresolved = SizedDataFrame(
            pointers_df.filter(~is_resolved), metrics["n_open"], metrics["n_bytes"]
        )
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs[:-1], pointers_df)
        n_nodes = n_resolved + unresolved.n_rows
        pointers_df = _jump_pointers(
            unresolved, SizedDataFrame(all_nodes_df, n_nodes, n_bytes), trail
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node in the edge list ``(a, b)`` with the smallest node in its component.

    Returns ``node`` and ``component``, omitting the smallest node of each component.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees
    to their roots. A component's node count at least halves every two iterations, regardless of
    its diameter.
    """
    remaining_edges = checkpoint_with_size(_normalize_edges(edges_df))
    labels_df = edges_df.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    root_mappings = []
    while remaining_edges.n_rows:
        parents_df = (
            remaining_edges.rows.select(F.explode(F.array("a", "b")).alias("node"), "a")
            .groupBy("node")
            .agg(F.nullif(F.min("a"), "node").alias("parent"))
        )
        merged_nodes_df = (
            find_roots(parents_df)
            .filter("links > 0")
            .selectExpr("node AS moved", "root")
        )
        # Every merged node is the larger endpoint of an edge, so the edge list bounds their size.
        root_mappings.append(
            SizedDataFrame(
                merged_nodes_df, remaining_edges.n_rows, remaining_edges.n_bytes
            )
        )
        contracted_df = _relabel(
            _relabel(remaining_edges.rows, "a", root_mappings[-1]),
            "b",
            root_mappings[-1],
        )
        remaining_edges = checkpoint_with_size(_normalize_edges(contracted_df))

    for root_mapping in root_mappings:
        new_labels_df = root_mapping.rows.toDF("node", "component")
        labels_df = _relabel(labels_df, "component", root_mapping).unionByName(
            new_labels_df
        )
    return labels_df


def clusters_by_shared_value(
    df: DataFrame, member_col: str, value_col: str
) -> DataFrame:
    """Cluster the members that share a non-null value, directly or transitively.

    Returns one row per non-null member, with ``cluster_id`` (the cluster's smallest member) and the
    cluster's ``n_members`` and ``n_values``. Members that share a value are linked only to the
    smallest of them, the anchor, so the edge count is linear rather than quadratic.
    """
    pairs_df = checkpoint(
        df.select(member_col, value_col)
        .filter(F.col(member_col).isNotNull())
        .distinct()
    )
    anchors_df = (
        pairs_df.filter(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.min(member_col).alias("anchor"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    linked_df = join_aggregate(pairs_df, anchors_df, [value_col], "n_holders", "inner")
    edges_df = checkpoint(
        linked_df.select(
            F.col("anchor").alias("a"), F.col(member_col).alias("b")
        ).filter("a != b")
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", member_col)

    # Count each value once, at its anchor: every other member's edge adds -1 to cancel its pair.
    value_counts_df = (
        pairs_df.select(
            member_col, F.col(value_col).isNotNull().cast("int").alias("n_values")
        )
        .union(edges_df.select("b", F.lit(-1)))
        .groupBy(member_col)
        .agg(F.sum("n_values").alias("n_values"))
    )
    members_df = checkpoint(
        value_counts_df.join(components_df, member_col, "left").select(
            member_col,
            F.coalesce("component", member_col).alias("cluster_id"),
            "n_values",
        )
    )
    cluster_sizes_df = members_df.groupBy("cluster_id").agg(
        F.count("*").alias("n_members"), F.sum("n_values").alias("n_values")
    )
    return join_aggregate(
        members_df.drop("n_values"), cluster_sizes_df, ["cluster_id"], "n_members"
    )


def _jump_pointers(
    unresolved: SizedDataFrame, all_nodes: SizedDataFrame, trail: str | None
) -> DataFrame:
    """Advance each unresolved node's pointer to the target of its current ancestor's pointer."""
    inherited_cols = ["root", "links", "_arrived", *([trail] if trail else [])]
    ancestors_df = all_nodes.rows.select("node", F.struct(*inherited_cols)).toDF(
        "root", "_up"
    )
    if unresolved.is_small:
        joined_df = (
            F.broadcast(unresolved.rows).join(ancestors_df, "root").hint("rebalance")
        )
    else:
        joined_df = join_lookup(
            unresolved.rows, replace(all_nodes, rows=ancestors_df), ["root"], "inner"
        )

    ancestor = F.col("_up")
    updates = {
        "root": ancestor["root"],
        "links": ancestor["links"] + F.col("links"),
        "_arrived": ancestor["_arrived"],
    }
    if trail:
        updates[trail] = F.concat(ancestor[trail], F.col(trail))
    return joined_df.withColumns(updates).drop("_up")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    """Put the smaller node of each edge first, then drop self-loops and duplicates."""
    ordered_df = edges_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter("a != b").distinct()


def _relabel(df: DataFrame, node_col: str, root_mapping: SizedDataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with the roots they were merged into."""
    joined_df = join_lookup(
        df.withColumn("moved", F.col(node_col)), root_mapping, ["moved"]
    )
    return joined_df.withColumn(node_col, F.coalesce("root", node_col)).select(
        *df.columns
    )
