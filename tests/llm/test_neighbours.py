"""Test the vector index against brute-force nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tablemimic.llm.dimension_scan import VectorBlock, Quantizer, find_candidate_pairs
from tablemimic.llm.neighbours import VectorIndex, build_index, measure_recall, search
from tests.support import assert_rows_equal, table


def make_vectors(spark, rows, element_type="float"):
    vectors_df = table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    return vectors_df.selectExpr(
        "*", "'mine' AS score", "'mine' AS rank", "'mine' AS query_id"
    ).repartition(3)


@pytest.mark.parametrize("spread", [0, 3], ids=["uniform", "clustered"])
def test_search_meets_recall_target_with_exact_distances(spark, spread):
    rng = np.random.default_rng(spread)
    points = (
        rng.normal(size=(3_000, 40))
        + spread * rng.normal(size=(30, 40))[rng.integers(30, size=3_000)]
    )
    points[2_000:] = points[0]
    points = points.astype(np.float32).astype(np.float64)
    vectors_df = make_vectors(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, sample_rows=1_500)
    queries_df = vectors_df.where("vec_id % 20 = 0")

    neighbours = defaultdict(list)
    for row in sorted(search(index, queries_df).collect()):
        assert row.score == pytest.approx(
            math.dist(points[row.query_id], points[row.vec_id]), rel=1e-12
        )
        assert row.rank == len(neighbours[row.query_id]) + 1
        neighbours[row.query_id].append(row.vec_id)
    hits = 0
    for query_id in range(0, 3_000, 20):
        nearest = np.argsort(
            np.square(points - points[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(set(neighbours[query_id]) & set(nearest[nearest != query_id][:10]))
    assert hits >= 0.93 * 1_500 and neighbours[2_000] == [0, *range(2_001, 2_010)]
    assert index.layout.parts.max() > 4
    if spread:
        assert (
            measure_recall(index, queries_df) == hits / 1_500
            and index.layout.quantizer.probes < 8
        )


def test_search_skips_invalid_rows_and_returns_all_valid_rows(spark):
    rows = [
        (1, [0.0, 3.0]),
        (2, [4.0, 0.0]),
        (2, [4.0, 0.0]),
        (3, [-4.0, 0.0]),
        (None, [1.0, 1.0]),
        (4, None),
        (5, []),
    ]
    rows += [
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [-math.inf, 1.0]),
        (10, [1.0, 2.0, 3.0]),
    ]
    vectors_df = make_vectors(spark, rows, "double")
    expected = [
        (1, 1, 2, 5.0),
        (1, 2, 3, 5.0),
        (2, 1, 1, 5.0),
        (2, 2, 3, 8.0),
        (3, 1, 1, 5.0),
        (3, 2, 2, 8.0),
    ]
    assert_rows_equal(search(build_index(vectors_df), vectors_df), expected)
    for subset_df in (vectors_df.limit(0), vectors_df.where("vec_id = 1")):
        assert search(build_index(subset_df), subset_df).collect() == []


def test_saved_index_supports_queries_from_another_table(spark, tmp_path):
    vectors_df = make_vectors(spark, [(1, [0.0, 3.0]), (2, [4.0, 0.0])])
    queries_df = make_vectors(spark, [(9, [4.0, 3.0])])
    for name, df, expected in (
        ("some", vectors_df, [(9, 1, 2, 3.0), (9, 2, 1, 4.0)]),
        ("none", vectors_df.limit(0), []),
    ):
        build_index(df).save(f"{tmp_path}/{name}")
        assert_rows_equal(
            search(VectorIndex.load(spark, f"{tmp_path}/{name}"), queries_df), expected
        )


def test_prunes_candidate_only_when_partial_distance_exceeds_bound():
    quantizer = Quantizer(np.eye(64), np.zeros((1, 64)), np.ones(1), 1)
    one_hot = np.eye(64)[0]
    uniform = np.full(64, 1 / 8)

    def make_block(ids, *vectors):
        return VectorBlock(
            np.array(ids),
            np.array(vectors),
            quantizer.column_blocks(np.array(vectors), np.float64),
        )

    args = (
        make_block([0], np.zeros(64)),
        np.array([1.1]),
        make_block([1, 2], one_hot, uniform),
        10,
    )
    assert find_candidate_pairs(*args, epsilon=2.1)[1].tolist() == [1]
    assert find_candidate_pairs(*args, epsilon=math.inf)[1].tolist() == [0, 1]
