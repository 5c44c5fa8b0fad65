"""Test near-duplicate components against an all-pairs Jaccard comparison of full shingle sets."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablemimic.llm import components, near_dedup
from tablemimic.llm.minhash import MinHash
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows_equal, table


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for i in Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def reference_near_dedup(rows, width):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
            if words
        }
        for words in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    labels = reference_connected_components(
        len(rows),
        ((i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)),
    )
    return [
        (rows[i][0], len(shingle_sets[i]), rows[label][0], label == i)
        for i, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    ("width", "block_load"),
    [(2, 12_000), (5, near_dedup.BLOCK_LOAD)],
    ids=["tiled", "whole"],
)
def test_components_match_all_pairs_reference(spark, monkeypatch, width, block_load):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", block_load)
    words = [f"w{n}" for n in range(400)]
    near_threshold = [
        apply_random_edits(generate_text(1, 60 * width), seed, seed % 12)
        for seed in range(150)
    ]
    sliding_windows = [" ".join(words[i : i + 100]) for i in range(0, 300, 8)]
    sizes = (("a", 80), ("a", 100), ("b", 79), ("b", 100))
    boundary_cases = [
        " ".join(f"{prefix}{n}" for n in range(size + width - 1))
        for prefix, size in sizes
    ]
    long_text = generate_text(2, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        *near_threshold,
        *sliding_windows,
        *boundary_cases,
        long_text,
    ]
    texts += [
        apply_random_edits(long_text, 0, 50),
        generate_text(2, 20_000) + " " + generate_text(3, 20_000),
    ]
    Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "x"),
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
        (900, "same id"),
    ]
    actual_df = near_dedup.find_near_duplicates(
        make_documents(spark, rows), MinHash(shingle_words=width)
    )
    assert_rows_equal(actual_df, reference_near_dedup(rows, width))


def test_threshold_pairs_pass_lsh_filters_and_dissimilar_pairs_fail_sketch():
    minhash = MinHash(shingle_words=1)

    def compare_pairs(n_shared):
        texts = [
            " ".join(f"{pair}w{n}" for n in range(size))
            for pair in range(1_000)
            for size in (100, n_shared)
        ]
        signatures = minhash.signatures(pa.array(texts).cast(pa.binary()))
        bands, sketches = (
            np.array(signatures.field(name).to_pylist()) for name in ("bands", "sketch")
        )
        distances = np.bitwise_count(
            (sketches[::2] ^ sketches[1::2]).view(np.uint64)
        ).sum(axis=1)
        return (bands[::2] == bands[1::2]).any(
            axis=1
        ), distances <= minhash.sketch_limit

    assert np.all(compare_pairs(80)) and not compare_pairs(40)[1].any()


def test_graph_exceeding_task_limit_is_contracted_iteratively(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 120)
    nodes = Random(4).sample(range(600), 600)
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((nodes[201], leaf) for leaf in nodes[202:400]),
    ]
    edges += [*zip(nodes[400::2], nodes[401::2]), (nodes[0], nodes[0]), edges[0][::-1]]
    expected = [
        (node, label)
        for node, label in enumerate(reference_connected_components(600, edges))
        if node != label
    ]
    assert_rows_equal(
        components.connected_components(table(spark, "a long, b long", edges)), expected
    )
