"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.llm.tasks import map_batches, iter_rows
from tablemimic.operators.skew import join_salted
from tablemimic.sources.scratch import materialize

# Number of edges that each task holds in memory.
TASK_LINKS = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the edge list ``links`` (two long columns) with the smallest node id in its component.

    Returns ``node`` and ``component`` for every node except the smallest in each component. Each round runs
    union-find on evenly sized partitions of the edges, then attaches each node to the smallest root found for it in
    any partition. Only edges between the resulting trees go on to the next round, and the number of their endpoints
    at least halves every two rounds.
    """
    links = materialize(links.toDF("one", "other").where("one != other"), "links")
    n_partitions = math.ceil(links.count() / TASK_LINKS)
    partitioned_links = links.repartition(max(1, n_partitions))
    local_labels = materialize(
        map_batches(partitioned_links, _union_find, "node long, component long"),
        "stars",
    )
    if n_partitions <= 1:
        return local_labels
    root_labels = _compress_paths(
        local_labels.groupBy("node").agg(F.min("component").alias("component"))
    )
    partially_relabelled = materialize(
        relabel(local_labels, "node", root_labels), "links"
    )
    return merge_labels(
        root_labels,
        connected_components(
            relabel(partially_relabelled, "component", root_labels).distinct()
        ),
    )


def relabel(
    rows: DataFrame, column: str, labels: DataFrame, hot: bool = True
) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. ``hot`` enables a salted join for skewed keys."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = (
        join_salted(rows, lookup, [column], "left")
        if hot
        else rows.join(lookup.hint("merge"), column, "left")
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*rows.columns)


def merge_labels(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Remap the components in ``labels`` using ``new_labels``, and return the union of both."""
    if new_labels.isEmpty():
        return labels
    return materialize(
        relabel(labels, "component", new_labels).unionByName(new_labels), "labels"
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest at its root by pointer jumping, halving path lengths in each iteration."""
    while True:
        parents = materialize(parents, "parents")
        non_root_parents = (
            parents.select(F.col("component").alias("node"))
            .distinct()
            .join(parents, "node", "left_semi")
        )
        if non_root_parents.isEmpty():
            return parents
        parents = relabel(parents, "component", parents)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for src, dst in iter_rows(batches):
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        if min_root != max_root:
            parents[max_root] = min_root
    return ((node, find_root(node)) for node in parents)
