"""Size-balanced sharding using longest-processing-time (LPT) scheduling of groups that must be co-located.

Groups of equal size are interchangeable, so the scheduler only needs a histogram of group sizes. Sizes that sum to
``n`` have fewer than ``sqrt(2 * n)`` distinct values, which bounds the schedule regardless of the number of groups.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemimic.llm.documents import text_bytes
from tablemimic.llm.numbering import add_group_row_number
from tablemimic.operators.skew import join_lookup, join_salted
from tablemimic.sources.scratch import materialize

_SCHEDULE_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def text_size() -> Column:
    """Return the text's length in UTF-8 bytes (0 if null), plus one for the separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


def text_group_key() -> Column:
    """Return a content hash that keeps identical texts in the same shard. Null is treated as empty."""
    return F.unhex(F.sha2(text_bytes(), 256))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    group_key: Column,
    size: Column,
    order_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. ``slot`` numbers a shard's rows by a hash of ``order_cols``.

    Rows with the same ``group_key``, including null, share a shard. Groups are assigned largest first to the shard
    with the lowest total ``size``, with ties going to the lowest shard id, so totals differ by at most one group.
    Null or negative sizes count as 0, and duplicate rows are counted separately. Other columns are preserved.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = F.struct("*").withField("shard", F.lit(0)).withField("slot", F.lit(0))
    keyed = df.select(
        F.struct(group_key.alias("value")).alias("group"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(*order_cols).alias("mix"),
        payload.alias("row"),
    )
    materialized = materialize(keyed, "rows")
    group_sizes = materialize(
        materialized.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    n_rows = materialized.count()

    histogram = (
        group_sizes.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    shard_plan = _build_schedule_table(histogram, n_shards)
    ranked = materialize(
        add_group_row_number(group_sizes, "size", ["group"], "rank", n_rows), "ranks"
    )
    scheduled = join_lookup(
        ranked,
        df.sparkSession.createDataFrame(shard_plan),
        ["size"],
        "inner",
        shard_plan.nbytes,
    )
    assignments = scheduled.selectExpr(
        "group", "shards[size(filter(ends, bound -> bound <= rank))] AS shard"
    )

    sharded = materialize(
        join_salted(materialized, assignments, ["group"]).drop("group"), "shards"
    )
    numbered = add_group_row_number(sharded, "shard", ["mix", "size"], "slot", n_rows)
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``docs`` to new Parquet partitions ``path/shard=<n>``, sorted by slot, with identical texts co-located."""
    sharded = materialize(
        assign_shards(docs, n_shards, text_group_key(), text_size()), "sharded"
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def schedule(
    histogram: Iterable[tuple[int, int]], n_shards: int
) -> Iterator[tuple[int, Counter[int]]]:
    """Yield (size, groups per shard) for each (size, group count) in a histogram sorted by descending size."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size, remaining in histogram:
        groups_per_shard = Counter()
        while remaining:
            # Shards within one group of the minimum load receive groups round-robin until they reach the next
            # shard's load, so assign those rounds in bulk.
            candidates = [heapq.heappop(heap)]
            while (
                heap
                and len(candidates) < remaining
                and heap[0] < (candidates[0][0] + size, candidates[0][1])
            ):
                candidates.append(heapq.heappop(heap))
            rounds = remaining // len(candidates)
            if heap and size:
                rounds = max(1, min(rounds, (heap[0][0] - candidates[-1][0]) // size))
            for load, shard in candidates:
                heapq.heappush(heap, (load + rounds * size, shard))
                groups_per_shard[shard] += rounds
            remaining -= rounds * len(candidates)
        yield size, groups_per_shard


def _build_schedule_table(histogram: pa.Table, n_shards: int) -> pa.Table:
    """Build a lookup table from group size to the assigned shards and each shard's exclusive end rank."""
    size_counts = zip(*(map(int, column.to_numpy()) for column in histogram.columns))
    rows = (
        (size, list(counts), list(accumulate(counts.values())))
        for size, counts in schedule(size_counts, n_shards)
    )
    batches = [
        pa.record_batch(list(zip(*chunk)), schema=_SCHEDULE_SCHEMA)
        for chunk in batched(rows, 10_000)
    ]
    return (
        pa.Table.from_batches(batches, _SCHEDULE_SCHEMA)
        if batches
        else _SCHEDULE_SCHEMA.empty_table()
    )
