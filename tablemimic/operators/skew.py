"""Skew-aware joins and running totals.

Skew is the normal case here: one catch-all patient accounts for a tenth of all appointments, and a few area-code
fields make up most of a profile. Each operator measures its input and splits hot keys only when necessary.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    array_literal,
    as_columns,
    ident,
    is_in,
)
from tablemimic.sources.scratch import materialize

# A key with more rows than this is split over several tasks.
TASK_ROWS = 200_000
# Maximum in-memory size of a broadcast lookup.
BROADCAST_BYTES = 64 << 20

# Upper bound on the compression ratio of rows with distinct keys.
_MAX_COMPRESSION = 128
_MULTIPLIES_ROWS = re.compile(r"\b(Generate|Join|Expand|MapIn\w+)\b")
_BYTES_PER_ROW = 48
_SAMPLED_ROWS_PER_TASK = 100
_MAX_HOT_KEYS = 1_000
_MAX_SPLITS = 10_000
_SLICES_PER_SHUFFLE_PARTITION = 4


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_bytes: int | None = None,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with few rows per key.

    Broadcast the lookup if its measured size is small enough; otherwise fall back to ``join_salted``.
    Pass ``lookup_bytes`` if the size is already known.
    """
    if (
        _fits_broadcast(lookup)
        if lookup_bytes is None
        else lookup_bytes <= BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how, same_keys)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its rows over as many tasks as needed.

    Detecting hot keys takes an extra pass over the join keys of ``rows``. Pass ``same_keys`` to scan a cheaper
    DataFrame with the same keys instead, such as ``rows`` before earlier joins.
    """
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({ident(key)} AS {dtypes[key]})' for key in keys)})"
    hot_key_splits = _estimate_hot_key_splits(
        rows if same_keys is None else same_keys, key_hash
    )
    if not hot_key_splits:
        return rows.join(lookup.hint("merge"), list(keys), how)

    splits_map = f"map_from_arrays({array_literal(list(hot_key_splits), 'bigint')}, {array_literal(list(hot_key_splits.values()), 'bigint')})"
    n_splits = f"if({is_in(key_hash, hot_key_splits)}, {splits_map}[{key_hash}], 1L)"
    # Salting by input partition spreads even exact duplicates, and gives the same salt when a task is retried.
    salted = rows.selectExpr("*", f"spark_partition_id() % {n_splits} AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0L, {n_splits} - 1)) AS _salt"
    )
    return salted.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def has_hot_key(rows: DataFrame, key: str, max_rows: int) -> Sql:
    """Return a non-null predicate matching keys with more rows than half of ``TASK_ROWS`` or half a shuffle partition.

    ``max_rows`` is an upper bound on the row count of ``rows``. Detecting hot keys takes an extra pass over the ``key``
    column. Detection is based on a sample, but the result is the same for all rows with a given key.
    """
    if "collate" in dict(rows.dtypes)[key]:
        # Keys that are equal under a collation can hash differently, so treat every key as hot.
        return "true"
    rows_per_partition = max_rows / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = max(_SAMPLED_ROWS_PER_TASK, min(TASK_ROWS, rows_per_partition) / 2)
    key_hash = f"xxhash64({ident(key)})"
    sample = rows.selectExpr(f"{key_hash} AS key").sample(
        fraction=_SAMPLED_ROWS_PER_TASK / threshold, seed=0
    )
    hot_keys = (
        sample.groupBy("key").count().where(F.col("count") > _SAMPLED_ROWS_PER_TASK)
    )
    return is_in(
        key_hash,
        [row.key for row in hot_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)],
    )


def get_input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the inputs of ``df``, using file listings rather than a Spark job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_estimate_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def _fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a lookup is small enough to broadcast, scanning it only if its input size is inconclusive."""
    input_bytes = get_input_bytes(lookup)
    plan = lookup._jdf.queryExecution().optimizedPlan()
    if (
        input_bytes * _MAX_COMPRESSION <= BROADCAST_BYTES
        and not _MULTIPLIES_ROWS.search(plan.treeString())
    ):
        return True
    # Spark's estimate accounts for column pruning, but for a join it is the product of both sides' sizes.
    if min(input_bytes, _estimate_plan_bytes(plan)) > BROADCAST_BYTES:
        return False
    size_exprs = (
        f"16 + coalesce(octet_length(string({ident(name)})), 0)"
        for name in lookup.columns
    )
    measured_bytes = lookup.selectExpr(
        f"sum({_BYTES_PER_ROW} + {' + '.join(size_exprs)})"
    ).first()[0]
    return (measured_bytes or 0) <= BROADCAST_BYTES


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _estimate_hot_key_splits(rows: DataFrame, key_hash: Sql) -> dict[int, int]:
    """Estimate from a sample how many tasks each hot key needs. An undetected hot key is still joined correctly."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / TASK_ROWS)
    samples_per_task = TASK_ROWS * fraction
    counts = (
        rows.selectExpr(f"{key_hash} AS key")
        .sample(fraction=fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.where(F.col("count") > samples_per_task)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return {
        key: min(_MAX_SPLITS, 4 * math.ceil(count / samples_per_task))
        for key, count in hot_keys
    }


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
    tie_columns: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Add running totals of non-negative ``amounts`` per group of ``keys``, by ascending ``order_by`` with nulls first.

    For an amount named ``x``, add ``before_x`` (excluding the current row), ``running_x`` (including it) and ``total_x``.
    If ``tie_columns`` names leading columns of ``order_by``, also add ``tied_x``, which includes all rows tied on them.
    ``largest_group`` is an upper bound on the row count of any group; it is computed if not provided.
    """
    if largest_group is None:
        largest_group = (
            df.groupBy(*map(ident, keys))
            .agg(F.count("*").alias("_n"))
            .agg(F.max("_n"))
            .first()[0]
        )
    if (largest_group or 0) <= TASK_ROWS:
        return with_windowed_running_totals(df, keys, order_by, amounts, tie_columns)
    totals = _with_sliced_running_totals(df, keys, order_by, amounts)
    if not tie_columns:
        return totals
    peers = totals.withColumn("_peers", F.struct(*map(ident, [*keys, *tie_columns])))
    peer_totals = peers.groupBy("_peers").agg(
        *as_agg_columns(**{f"tied_{name}": f"max(running_{name})" for name in amounts})
    )
    return join_lookup(peers, materialize(peer_totals, "ties"), ["_peers"]).drop(
        "_peers"
    )


def with_windowed_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
    tie_columns: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_totals``, but using a plain window, for groups known to fit in one task."""
    return df.selectExpr(
        "*",
        *as_select_exprs(_build_window_totals(keys, order_by, amounts, tie_columns)),
    )


def _build_window_totals(
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
    tie_columns: Sequence[str] = (),
) -> dict[str, Sql]:
    partition_clause = f"PARTITION BY {', '.join(map(ident, keys))}" if keys else ""
    window_prefix = f"{partition_clause} ORDER BY {', '.join(map(ident, order_by))} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    totals = {}
    for name, amount in amounts.items():
        totals[f"before_{name}"] = (
            f"coalesce(sum({amount}) OVER ({window_prefix} 1 PRECEDING), 0)"
        )
        totals[f"running_{name}"] = f"sum({amount}) OVER ({window_prefix} CURRENT ROW)"
        totals[f"total_{name}"] = (
            f"sum({amount}) OVER ({window_prefix} UNBOUNDED FOLLOWING)"
        )
        if tie_columns:
            totals[f"tied_{name}"] = (
                f"sum({amount}) OVER ({partition_clause} ORDER BY {', '.join(map(ident, tie_columns))})"
            )
    return totals


def _with_sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Sql],
) -> DataFrame:
    """Range-partition the rows into even slices, compute running totals per slice, then add earlier slices' totals."""
    n_slices = _SLICES_PER_SHUFFLE_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = df.repartitionByRange(
        n_slices, *map(ident, [*keys, *order_by])
    ).withColumn("_slice", F.spark_partition_id())
    # Range boundaries come from a sample, so materialize the slices before two branches of the plan depend on them.
    materialized = materialize(
        with_windowed_running_totals(sliced, ["_slice", *keys], order_by, amounts),
        "slices",
    )
    local_totals = materialized.selectExpr(
        "*", f"struct({', '.join(['0', *map(ident, keys)])}) AS _group"
    )

    slice_totals = local_totals.groupBy("_group", "_slice").agg(
        *as_agg_columns(**{n: f"max(total_{n})" for n in amounts})
    )
    offset_exprs = _build_window_totals(
        ["_group"], ["_slice"], {f"slices_{name}": ident(name) for name in amounts}
    )
    # Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    offsets = (
        slice_totals.selectExpr(
            "_group",
            "_slice",
            *as_select_exprs(offset_exprs),
            "count(*) OVER (PARTITION BY _group) AS _spans",
        )
        .where("_spans > 1")
        .drop("_spans")
    )
    adjusted_totals = {}
    for name in amounts:
        adjusted_totals[f"before_{name}"] = (
            f"coalesce(before_slices_{name}, 0) + before_{name}"
        )
        adjusted_totals[f"running_{name}"] = (
            f"coalesce(before_slices_{name}, 0) + running_{name}"
        )
        adjusted_totals[f"total_{name}"] = (
            f"coalesce(total_slices_{name}, total_{name})"
        )
    joined = local_totals.join(F.broadcast(offsets), ["_group", "_slice"], "left")
    return joined.withColumns(as_columns(adjusted_totals)).drop(
        "_group", "_slice", *offset_exprs
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    largest_group: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, without requiring a group to fit in one task."""
    numbered = with_running_totals(
        df, keys, order_by, {"rows": "1"}, largest_group=largest_group
    )
    return numbered.withColumnRenamed("running_rows", name).drop(
        "before_rows", "total_rows"
    )
