"""Approximate nearest neighbours by Euclidean distance: an inverted file (IVF) index with an adaptive dimension scan.

The index is a materialized table of blocks, each a bounded-size chunk of one inverted list. Queries are batched and
joined to the blocks. Each query probes its nearest list first, and the resulting search radius is used to prune
candidates early in the remaining lists. Neither the vectors nor the queries need to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemimic.llm.dimension_scan import (
    COLUMN_BLOCK_SIZE,
    VectorBlock,
    Quantizer,
    find_nearest_centroids,
    scan_block,
)
from tablemimic.llm.model_files import load_arrays, save_arrays
from tablemimic.llm.tasks import make_arrow_udf, map_batches, map_groups, iter_rows
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import create_small_df

BLOCK_ROWS = 512

# Lists longer than this, or than twice the average, are hash-partitioned into parts that separate tasks store and scan.
_ROWS_PER_PART = 100_000
_CELLS_PER_BATCH = 1 << 21
_BLOCK_SCHEMA = "list_no int, part int, ids binary, vectors binary, columns binary"
_QUERY_BATCH_SCHEMA = (
    "list_no int, part int, query_ids binary, queries binary, radii binary"
)
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexLayout:
    """How vectors map to blocks: the quantizer, the number of parts per list, and the dtype of stored values."""

    quantizer: Quantizer
    parts: np.ndarray
    dtype: np.dtype

    @property
    def dimensions(self) -> int:
        return len(self.quantizer.rotation)


@dataclass(frozen=True)
class VectorIndex:
    """The materialized blocks of all valid vectors. ``layout`` is None if the index is empty."""

    layout: IndexLayout | None
    blocks: DataFrame

    def save(self, path: str) -> None:
        """Save the index to a new directory: the blocks as Parquet, then the layout, which marks the write complete."""
        self.blocks.write.parquet(f"{path}/blocks")
        layout = self.layout
        arrays = (
            {
                "parts": layout.parts,
                "dtype": layout.dtype.name,
                **vars(layout.quantizer),
            }
            if layout
            else {}
        )
        save_arrays(
            self.blocks.sparkSession, f"{path}/layout.npz", VectorIndex, **arrays
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        arrays = load_arrays(spark, f"{path}/layout.npz", cls)
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
        if not arrays:
            return cls(None, blocks)
        quantizer = Quantizer(
            arrays["rotation"],
            arrays["centroids"],
            arrays["sampled"],
            int(arrays["probes"]),
        )
        return cls(
            IndexLayout(quantizer, arrays["parts"], np.dtype(str(arrays["dtype"]))),
            blocks,
        )


def build_index(
    vectors: DataFrame, k: int = 10, recall: float = 0.98, sample_rows: int = 32_768
) -> VectorIndex:
    """Index every valid row of ``vectors``, which must have ``vec_id`` and ``embedding`` columns.

    The quantizer is fitted on a sample of at most ``sample_rows`` rows, and its probe count is tuned to reach
    ``recall`` for ``k`` neighbours on that sample. Rows are dropped if their id is null, or if their vector is null,
    all zeros, not of the most common dimension, or contains a null or non-finite value. Duplicate ids keep the
    lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    valid_vectors = materialize(_clean_vectors(vectors), "vectors")
    most_common_size = (
        valid_vectors.groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        return VectorIndex(None, create_small_df(spark, [], _BLOCK_SCHEMA))
    dimensions, n_rows = most_common_size
    valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
    downsampled = valid_vectors.where(
        F.xxhash64("vec_id") % max(1, n_rows // (2 * sample_rows)) == 0
    )
    sample = (
        downsampled.orderBy(F.xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample_matrix = _to_matrix(sample)
    n_lists = max(1, min(math.isqrt(n_rows), len(sample_matrix) // 16))
    quantizer = Quantizer.fit(sample_matrix.astype(np.float64), n_lists, k, recall)
    parts_per_list = np.ceil(
        np.maximum(quantizer.sampled, 1)
        * (n_rows / len(sample_matrix))
        / min(_ROWS_PER_PART, 2 * n_rows / n_lists)
    )
    layout = IndexLayout(
        quantizer, parts_per_list.astype(np.int64), sample_matrix.dtype
    )

    list_assignment = make_arrow_udf(
        spark, partial(_assign_lists, layout), "list_no int, parts long"
    )(F.col("embedding"))
    assigned_vectors = valid_vectors.withColumn("home", list_assignment).selectExpr(
        "vec_id",
        "embedding",
        "home.list_no",
        "int(pmod(xxhash64(vec_id, 1), home.parts)) AS part",
    )
    blocks = map_groups(
        assigned_vectors,
        ["list_no", "part"],
        "vec_id",
        partial(_pack_blocks, layout),
        _BLOCK_SCHEMA,
    )
    return VectorIndex(layout, materialize(blocks, "index"))


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, epsilon: float = 2.1
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` neighbours found per query.

    ``queries`` has the same schema and validation as the indexed table, and a query never matches its own id.
    ``score`` is the exact double-precision distance between the original vectors, and ties go to the smaller id. If
    the index has at most ``k`` other rows, all are returned. A larger ``epsilon`` prunes later and improves recall.
    """
    spark, layout = queries.sparkSession, index.layout
    if layout is None:
        return _select_top_k(create_small_df(spark, [], _MATCH_SCHEMA), k)
    route_udf = make_arrow_udf(spark, partial(_route_queries, layout, k), "array<int>")
    valid_queries = _clean_vectors(queries).where(
        F.size("embedding") == layout.dimensions
    )
    routed_queries = materialize(
        valid_queries.toDF("query_id", "embedding").withColumn(
            "lists", route_udf(F.col("embedding"))
        ),
        "queries",
    )

    def probe_lists(probes: DataFrame) -> DataFrame:
        query_batches = map_batches(
            probes, partial(_pack_queries, layout), _QUERY_BATCH_SCHEMA
        )
        joined = index.blocks.join(query_batches.hint("merge"), ["list_no", "part"])
        return map_batches(
            joined, partial(_scan_blocks, layout, k, epsilon), _MATCH_SCHEMA
        )

    initial_probes = routed_queries.withColumns(
        {"lists": F.slice("lists", 1, 1), "radius": F.lit(math.inf)}
    )
    initial_matches = materialize(
        _select_top_k(probe_lists(initial_probes), k), "first"
    )
    radii = initial_matches.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("radius")
    )
    remaining_probes = routed_queries.join(radii, "query_id", "left").withColumns(
        {
            "lists": F.slice("lists", 2, F.size("lists")),
            "radius": F.coalesce("radius", F.lit(math.inf)),
        }
    )
    return _select_top_k(
        initial_matches.drop("rank").unionByName(probe_lists(remaining_probes)), k
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, k: int = 10, epsilon: float = 2.1
) -> float:
    """Return the recall@k of ``search``, using an exact scan of all lists as ground truth."""
    if index.layout is None:
        return 1.0
    exhaustive_quantizer = replace(
        index.layout.quantizer, probes=len(index.layout.parts)
    )
    ground_truth = search(
        replace(index, layout=replace(index.layout, quantizer=exhaustive_quantizer)),
        queries,
        k,
        math.inf,
    )
    matches = search(index, queries, k, epsilon).select(
        "query_id", "vec_id", F.lit(1).alias("hit")
    )
    n_expected, n_hits = (
        ground_truth.join(matches, ["query_id", "vec_id"], "left")
        .agg(F.count("*"), F.count("hit"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding_type = (
        "array<float>"
        if dict(vectors.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type)
    )
    is_finite_nonzero = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return (
        typed_vectors.where(f"vec_id IS NOT NULL AND {is_finite_nonzero}")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(len(embeddings), -1)


def _assign_lists(layout: IndexLayout, embeddings: pa.Array) -> pa.Array:
    list_nos = find_nearest_centroids(
        _to_matrix(embeddings), layout.quantizer.centroids
    )
    return pa.StructArray.from_arrays(
        [list_nos.astype(np.int32), layout.parts[list_nos]], ["list_no", "parts"]
    )


def _route_queries(layout: IndexLayout, k: int, embeddings: pa.Array) -> pa.Array:
    chunks = np.split(
        _to_matrix(embeddings), range(BLOCK_ROWS, len(embeddings), BLOCK_ROWS)
    )
    return pa.array(
        [route for chunk in chunks for route in layout.quantizer.routes(chunk, k)],
        pa.list_(pa.int32()),
    )


def _pack_blocks(layout: IndexLayout, rows: Iterator[tuple]) -> Iterator[tuple]:
    for chunk in batched(rows, BLOCK_ROWS):
        ids = np.array([row.vec_id for row in chunk], np.int64)
        vectors = np.stack([row.embedding for row in chunk])
        columns = layout.quantizer.column_blocks(vectors, layout.dtype)
        yield chunk[0].list_no, chunk[
            0
        ].part, ids.tobytes(), vectors.tobytes(), columns.tobytes()


def _pack_queries(
    layout: IndexLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        ids = batch["query_id"].to_numpy()
        radii = batch["radius"].to_numpy()
        vectors = _to_matrix(batch["embedding"]).astype(np.float64)
        probed_lists = batch["lists"].flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(ids)), batch["lists"].value_lengths().to_numpy()
        )[np.argsort(probed_lists)]
        list_nos, counts = np.unique(probed_lists, return_counts=True)
        for list_no, indices in zip(
            list_nos.tolist(), np.split(query_indices, np.cumsum(counts))
        ):
            payload = (
                ids[indices].tobytes(),
                vectors[indices].tobytes(),
                radii[indices].tobytes(),
            )
            yield from (
                (list_no, part, *payload) for part in range(layout.parts[list_no])
            )


def _scan_blocks(
    layout: IndexLayout, k: int, epsilon: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for row in iter_rows(batches):
        ids, radii = np.frombuffer(row.ids, np.int64), np.frombuffer(row.radii)
        columns = np.frombuffer(row.columns, layout.dtype).reshape(
            -1, len(ids), COLUMN_BLOCK_SIZE
        )
        block = VectorBlock(
            ids, np.frombuffer(row.vectors, layout.dtype).reshape(len(ids), -1), columns
        )
        query_ids = np.frombuffer(row.query_ids, np.int64)
        query_vectors = np.frombuffer(row.queries).reshape(len(radii), -1)
        chunk_size = max(1, _CELLS_PER_BATCH // block.vectors.size)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(radii), chunk_size)
        ):
            queries = VectorBlock(
                query_ids[chunk],
                query_vectors[chunk],
                layout.quantizer.column_blocks(query_vectors[chunk], layout.dtype),
            )
            yield from zip(
                *(
                    column.tolist()
                    for column in scan_block(queries, radii[chunk], block, k, epsilon)
                )
            )
