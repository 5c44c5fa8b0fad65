"""Roll up rare codes into shorter prefixes that are frequent enough to publish, instead of suppressing them."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tablemimic.functions.sql import as_agg_columns
from tablemimic.operators.disclosure import apply_policy
from tablemimic.sources.scratch import materialize
from tablemimic.specs import DisclosurePolicy

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ORDER = ["table_name", "field_name", "code"]
_SCHEMA = "table_name string, field_name string, code string, n bigint, n_values bigint, settled boolean"
_BATCH_ROWS = 10_000


def coarsen_rare_codes(
    counts_df: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Roll up raw ``count_values`` output, returning each remaining ``code`` with its ``weight`` and ``n_values``.

    Starting with the longest, each rare code is truncated by one character and its counts are merged into that prefix,
    until it meets the minimum frequency or is empty. Counts are suppressed only if the empty prefix is still too rare.
    Nulls are ignored.

    Codes are range-partitioned and sorted, and each task finalizes the prefixes fully contained in its partition.
    A second pass merges the prefixes that span partition boundaries. This takes two sorts, regardless of code length
    or how many codes share a field or prefix.
    """
    non_null_df = counts_df.where("value_string IS NOT NULL")
    codes_df = non_null_df.selectExpr(
        "table_name", "field_name", "value_string AS code", "n", "1L AS n_values"
    )
    sorted_df = codes_df.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    first_pass_df = materialize(
        _roll_up_partitions(sorted_df, policy.min_frequency, whole_fields=False),
        "coarsened",
    )

    boundary_df = (
        first_pass_df.where("NOT settled")
        .groupBy(*_ORDER)
        .agg(*as_agg_columns(n="sum(n)", n_values="sum(n_values)"))
    )
    by_field_df = boundary_df.repartition(
        "table_name", "field_name"
    ).sortWithinPartitions(*_ORDER)
    coarsened_df = first_pass_df.where("settled").unionByName(
        _roll_up_partitions(by_field_df, policy.min_frequency, whole_fields=True)
    )
    return apply_policy(coarsened_df.drop("settled"), policy)


def _roll_up_partitions(
    sorted_df: DataFrame, min_frequency: int, whole_fields: bool
) -> DataFrame:
    def roll_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results = (
            (*field_key, *result)
            for field_key, field_rows in groupby(rows, key=lambda row: row[:2])
            for result in _roll_up_prefixes(
                (row[2:] for row in field_rows), min_frequency, whole_fields
            )
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                list(zip(*chunk)), names=[*_ORDER, "n", "n_values", "settled"]
            )

    return sorted_df.mapInArrow(roll_up_partition, _SCHEMA)


def _roll_up_prefixes(
    codes: Iterable[tuple[str, int, int]], min_frequency: int, is_whole_field: bool
) -> Iterator[tuple[str, int, int, bool]]:
    """Roll up sorted codes in a single pass, keeping only a stack of the current code's prefixes in memory.

    Unless ``is_whole_field`` is set, prefixes of the first and last codes may also occur in another partition,
    so their partial counts are emitted with ``settled`` set to false.
    """
    prefix_stack, first_code = [["", 0, 0]], None

    def pop_to_depth(
        depth: int, may_span_partitions: bool
    ) -> Iterator[tuple[str, int, int, bool]]:
        while len(prefix_stack[-1][0]) > depth:
            code, n, n_values = prefix_stack.pop()
            if len(prefix_stack[-1][0]) < depth:
                prefix_stack.append([code[:depth], 0, 0])
            if not is_whole_field and (
                may_span_partitions or first_code.startswith(code)
            ):
                yield code, n, n_values, False
            elif n >= min_frequency:
                yield code, n, n_values, True
            else:
                prefix_stack[-1][1] += n
                prefix_stack[-1][2] += n_values

    for code, n, n_values in codes:
        first_code = code if first_code is None else first_code
        yield from pop_to_depth(
            len(commonprefix([prefix_stack[-1][0], code])), may_span_partitions=False
        )
        if code:
            prefix_stack.append([code, n, n_values])
        else:
            prefix_stack[0] = [code, n, n_values]
    yield from pop_to_depth(0, may_span_partitions=True)
    yield *prefix_stack[0], is_whole_field
