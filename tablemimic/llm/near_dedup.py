"""Near-duplicate detection: MinHash LSH candidates are prefiltered by odd sketch and verified on full shingle sets.

Documents with identical shingle sets collapse into one *node*. Nodes with the same band key share a *bucket*. Only
the connected components are needed, so the pairs within a bucket are never materialized:

1. Each node is compared with one pivot per bucket. This connects a duplicate cluster of any size at linear cost.
2. Buckets that still span several components are split into bounded-size tiles, in which sketches are compared
   across components. Text is fetched only for nodes with a similar sketch, and each tile emits a spanning forest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemimic.llm.components import connected_components, merge_labels, relabel
from tablemimic.llm.documents import (
    fetch_texts,
    filter_kept_docs,
    add_doc_keys,
    hint_shuffle_hash,
    doc_sort_key,
)
from tablemimic.llm.key_filter import KeyBloomFilter
from tablemimic.llm.minhash import SIGNATURE_SCHEMA, MinHash
from tablemimic.llm.tasks import (
    make_arrow_udf,
    map_batches,
    map_groups,
    iter_rows,
    repartition_if_small,
)
from tablemimic.operators.skew import join_salted
from tablemimic.sources.scratch import materialize

# A tile compares two blocks of about BLOCK_LOAD shingles each. Every node adds a fixed overhead of NODE_LOAD.
BLOCK_LOAD = 500_000
NODE_LOAD = 1_000

_TILE_KEYS = ["bucket", "first_block", "second_block"]
_TILE_ASSIGNMENT_SCHEMA = "bucket long, first_block int, second_block int, block int, node long, component long"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of similar texts, and is null only if all
    of its ids are null. Exactly one row per component is kept: the one with that id, even if the id is duplicated.
    Texts that are null or have no words never match anything and are always kept.
    """
    return _compute_dedup_decisions(docs, minhash).select(
        "doc_key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    return filter_kept_docs(docs, _compute_dedup_decisions(docs, minhash))


def _compute_dedup_decisions(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = add_doc_keys(docs)
    signature_udf = make_arrow_udf(
        docs.sparkSession, minhash.signatures, SIGNATURE_SCHEMA
    )
    signatures = (
        repartition_if_small(texts)
        .select("doc_key", signature_udf(F.col("text")).alias("signature"))
        .select("doc_key", "signature.*")
    )
    numbered_signatures = materialize(
        signatures.withColumn("row_no", F.monotonically_increasing_id()), "signatures"
    )
    nodes = _deduplicate_shingle_sets(numbered_signatures)

    bucket_members = _find_shared_buckets(nodes)
    candidate_nodes = nodes.drop("digest", "first").join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    candidate_docs = materialize(
        fetch_texts(texts, materialize(candidate_nodes, "candidates")).drop("doc_key"),
        "pool",
    )
    labels = connected_components(
        _find_pivot_edges(bucket_members, candidate_docs, minhash)
    )
    labels = merge_labels(
        labels,
        connected_components(
            _find_tile_edges(
                _assign_tiles(bucket_members, labels), candidate_docs, minhash
            )
        ),
    )

    initial_components = nodes.select(
        "digest", "first", F.col("node").alias("component")
    )
    components = materialize(
        relabel(initial_components, "component", labels, hot=False), "components"
    )
    representatives = materialize(
        components.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    representative_by_digest = join_salted(
        components, representatives, ["component"]
    ).select("digest", "leader")
    representative = F.coalesce("leader", doc_sort_key())
    return join_salted(
        numbered_signatures, representative_by_digest, ["digest"], "left"
    ).select(
        "doc_key",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["row_no"] == F.col("row_no")).alias("kept"),
    )


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    first_doc = F.min(
        F.struct(
            doc_sort_key().alias("first"), "doc_key", "n_shingles", "bands", "sketch"
        )
    ).alias("set")
    distinct_sets = rows.where("n_shingles > 0").groupBy("digest").agg(first_doc)
    return materialize(
        distinct_sets.select(
            "digest", F.col("set.first.row_no").alias("node"), "set.*"
        ),
        "nodes",
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``n_shingles`` and the bucket's ``pivot`` for buckets with more than one node."""
    bucket_members = nodes.select(
        "node", "n_shingles", F.explode("bands").alias("bucket")
    )
    # Use the same hash order for every band, so that a cluster's buckets mostly pick the same pivot.
    pivot = F.min_by("node", F.xxhash64("node")).alias("pivot")
    bucket_stats = bucket_members.groupBy("bucket").agg(
        pivot, F.count("*").alias("size")
    )
    buckets = materialize(bucket_stats.where("size > 1").drop("size"), "buckets")
    candidates = KeyBloomFilter(buckets, buckets["bucket"]).possible(
        bucket_members, bucket_members["bucket"]
    )
    return materialize(
        join_salted(candidates, buckets, ["bucket"], same_keys=bucket_members),
        "members",
    )


def _find_pivot_edges(
    bucket_members: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = bucket_members.where("node != pivot").select("node", "pivot").distinct()
    pivots = candidate_docs.selectExpr(
        "node AS pivot", "sketch AS pivot_sketch", "text AS pivot_text"
    )
    xor_words = (
        F.col("sketch")[i].bitwiseXOR(F.col("pivot_sketch")[i])
        for i in range(minhash.sketch_words)
    )
    candidate_pairs = join_salted(
        pairs, pivots.drop("pivot_text"), ["pivot"], same_keys=bucket_members
    )
    filtered_pairs = candidate_docs.join(
        hint_shuffle_hash(candidate_pairs), "node"
    ).where(sum(map(F.bit_count, xor_words)) <= minhash.sketch_limit)
    with_node_text = filtered_pairs.select("node", "pivot", "text")
    with_both_texts = join_salted(
        with_node_text, pivots.drop("pivot_sketch"), ["pivot"], same_keys=bucket_members
    )
    return map_batches(
        with_both_texts, partial(_verify_pairs, minhash), "node long, pivot long"
    )


def _verify_pairs(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    get_pivot_shingles = lru_cache(maxsize=1)(minhash.shingles)
    for row in iter_rows(batches):
        node_shingles = minhash.shingles(row.text)
        pivot_shingles = get_pivot_shingles(row.pivot_text)
        if minhash.is_similar(
            len(np.intersect1d(node_shingles, pivot_shingles, assume_unique=True)),
            len(node_shingles),
            len(pivot_shingles),
        ):
            yield row.node, row.pivot


def _assign_tiles(bucket_members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per node and tile, so that each cross-component pair in a bucket is compared exactly once.

    In a large bucket, the component with the highest load gets dedicated blocks, which are not compared with each
    other.
    """
    node_loads = bucket_members.selectExpr(
        "bucket", "node", "node AS component", f"n_shingles + {NODE_LOAD} AS load"
    )
    labelled_members = materialize(
        relabel(node_loads, "component", labels, hot=False), "members"
    )
    component_stats = labelled_members.groupBy("bucket", "component").agg(
        F.sum("load").alias("load"), F.count("*").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("load", "size", "component")).alias("main"),
        F.sum("load").alias("load"),
        F.sum("size").alias("size"),
    )
    is_large = F.col("load") > BLOCK_LOAD
    multi_component_buckets = bucket_stats.where("size > main.size").select(
        "bucket",
        F.when(is_large, F.col("main.component")).alias("main"),
        F.when(is_large, _blocks(F.col("main.load"), F.col("main.size")))
        .otherwise(0)
        .alias("main_blocks"),
        _blocks(F.expr("load - main.load"), F.expr("size - main.size")).alias(
            "other_blocks"
        ),
    )
    assignments = join_salted(
        labelled_members, materialize(multi_component_buckets, "unsettled"), ["bucket"]
    ).selectExpr(
        "*",
        "if(component = main, other_blocks + pmod(hash(node), main_blocks), pmod(hash(node), other_blocks)) AS block",
        "explode(sequence(0, other_blocks + if(component = main, 0, main_blocks) - 1)) AS met",
    )
    tile_key_exprs = [
        "bucket",
        "least(block, met) AS first_block",
        "greatest(block, met) AS second_block",
    ]
    return assignments.selectExpr(*tile_key_exprs, "block", "node", "component")


def _blocks(load: Column, size: Column) -> Column:
    return F.least(F.ceil(load / BLOCK_LOAD), size).cast("int")


def _find_tile_edges(
    assignments: DataFrame, candidate_docs: DataFrame, minhash: MinHash
) -> DataFrame:
    prefiltered = map_groups(
        assignments.join(candidate_docs.drop("text"), "node"),
        _TILE_KEYS,
        "node",
        partial(_prefilter_tile, minhash),
        _TILE_ASSIGNMENT_SCHEMA,
    )
    with_texts = hint_shuffle_hash(prefiltered).join(candidate_docs, "node")
    return map_groups(
        with_texts,
        _TILE_KEYS,
        "node",
        partial(_verify_tile, minhash),
        "one long, other long",
    )


def _prefilter_tile(minhash: MinHash, group: Iterator[tuple]) -> Iterator[tuple]:
    rows = list(group)
    is_candidate = np.zeros(len(rows), bool)
    for i, candidates in _find_similar_sketches(minhash, rows):
        is_candidate[i] = is_candidate[candidates] = True
    for i in np.flatnonzero(is_candidate):
        row = rows[i]
        yield row.bucket, row.first_block, row.second_block, row.block, row.node, row.component


def _verify_tile(minhash: MinHash, group: Iterator[tuple]) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs by exact Jaccard similarity and yield one edge per component merge."""
    rows = list(group)
    sizes = np.array([row.n_shingles for row in rows])
    components = np.array([row.component for row in rows])
    unique_shingles, shingle_ids = np.unique(
        np.concatenate([minhash.shingles(row.text) for row in rows]),
        return_inverse=True,
    )
    shingle_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(unique_shingles), np.int32)
    for i, candidates in _find_similar_sketches(minhash, rows):
        candidates = candidates[components[candidates] != components[i]]
        if not len(candidates):
            continue
        shingle_mask[shingle_sets[i]] = 1
        hits = shingle_mask[
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        ]
        shingle_mask[shingle_sets[i]] = 0
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for component in np.unique(
            components[
                candidates[
                    minhash.is_similar(intersection_sizes, sizes[i], sizes[candidates])
                ]
            ]
        ):
            yield int(component), int(components[i])
            components[components == component] = components[i]


def _find_similar_sketches(
    minhash: MinHash, rows: list[tuple]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with the indices of their candidate matches in other components.

    Pairs that already collided in an earlier band are skipped.
    """
    tile = rows[0]
    blocks, components, sizes, sketches, bands = (
        np.array([getattr(row, name) for row in rows])
        for name in ("block", "component", "n_shingles", "sketch", "bands")
    )
    # View as unsigned, because NumPy's popcount uses the absolute value of a signed integer.
    sketches = sketches.view(np.uint64)
    earlier_bands = bands[:, : np.argmax(tile.bands == tile.bucket)]
    second_block_indices = np.flatnonzero(blocks == tile.second_block)
    for i in np.flatnonzero(blocks == tile.first_block).tolist():
        candidates = (
            second_block_indices[i + 1 :]
            if tile.first_block == tile.second_block
            else second_block_indices
        )
        candidates = candidates[components[candidates] != components[i]]
        if len(candidates):
            candidates = candidates[
                np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
                <= minhash.sketch_limit
            ]
        if len(candidates):
            passes_size_filter = minhash.is_similar(
                np.minimum(sizes[i], sizes[candidates]), sizes[i], sizes[candidates]
            )
            candidates = candidates[
                passes_size_filter
                & (earlier_bands[candidates] != earlier_bands[i]).all(axis=1)
            ]
        if len(candidates):
            yield i, candidates
