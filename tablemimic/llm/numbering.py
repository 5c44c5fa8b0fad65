"""Distributed row numbering within groups that are too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_SLICE = 500_000
_MIN_SLICES = 64


def add_group_row_number(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    output_col: str,
    max_group_size: int,
) -> DataFrame:
    """Add ``output_col``, a consecutive 0-based row number within each ``group_col`` group.

    Each group is hash-partitioned into slices on ``order_cols``. Slices are numbered independently, then offset by
    the row count of the preceding slices. The numbering depends only on the data. ``df`` is scanned twice.
    """
    n_slices = max(_MIN_SLICES, math.ceil(max_group_size / _ROWS_PER_SLICE))
    slice_no = F.pmod(F.xxhash64(*order_cols), F.lit(n_slices))
    sliced = df.select(
        F.col(group_col).alias("group"),
        slice_no.alias("slice"),
        F.struct("*").alias("row"),
    )
    offset = F.sum("count").over(Window.partitionBy("group").orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = (
        sliced.groupBy("group", "slice")
        .count()
        .select("group", "slice", offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("group", "slice").orderBy(
            *(F.col("row")[c] for c in order_cols)
        )
    )
    with_offsets = sliced.join(slice_offsets.hint("shuffle_hash"), ["group", "slice"])
    return with_offsets.select(
        "row.*", (F.col("before") + row_number - 1).alias(output_col)
    )
