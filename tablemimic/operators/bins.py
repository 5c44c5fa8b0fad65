"""Weighted sampling as a join: each value maps to a bin in [0, 1), and a random draw selects the bin containing it.

The bin lookup is a range join, which Spark would run by comparing each row with every value of its field. Instead,
the range is split into cells, each bin is exploded into the cells it overlaps, and the cell is used as a join key.

Bins are sorted by weight, so narrow bins cluster near 0. Cells are evenly spaced on a square-root scale, so they are
also narrower near 0. Each row then matches two candidate bins on average, and the join avoids skew whether one value
has nearly all the weight or a million values have equally small weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    as_columns,
    ident,
    passthrough_exprs,
)
from tablemimic.operators import skew
from tablemimic.operators.skew import join_lookup, with_running_totals

HAS_VALID_WEIGHT: Sql = "weight > 0 AND weight < double('inf')"

_CELLS_PER_BIN = 2
_BYTES_PER_BIN = 100
# Minimum number of cells per group in a shuffle join, so that even a single-valued field is spread out.
_MIN_SHUFFLED_CELLS = 1024


@dataclass(frozen=True)
class BinSizeEstimate:
    """Upper bounds on the size of a bin table, computed from the input weights."""

    groups: int
    largest_group: int
    bytes: int

    @property
    def lookup_bytes(self) -> int:
        return (_CELLS_PER_BIN + 1) * self.bytes

    @property
    def fits_broadcast(self) -> bool:
        return self.lookup_bytes <= skew.BROADCAST_BYTES


def compute_group_sizes(
    weights: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    **extra_aggs: Sql,
) -> DataFrame:
    """Return each group's row count ``n``, estimated ``bytes`` and extra aggregates, ignoring invalid weights."""
    json_expr = f"to_json(struct({', '.join(map(ident, value_cols))}))"
    aggs = as_agg_columns(
        n="count(*)",
        bytes=f"sum({_BYTES_PER_BIN} + octet_length({json_expr}))",
        **extra_aggs,
    )
    return weights.where(HAS_VALID_WEIGHT).groupBy(*keys).agg(*aggs)


def estimate_bin_size(
    weights: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> BinSizeEstimate:
    totals = (
        compute_group_sizes(weights, keys, value_cols)
        .selectExpr("count(*)", "max(n)", "sum(bytes)")
        .first()
    )
    return BinSizeEstimate(*(metric or 0 for metric in totals))


def build_weight_bins(
    weights: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    with_ties: bool = False,
    largest_group: int | None = None,
) -> DataFrame:
    """Build a bin for each distinct combination of ``value_cols`` within each group of ``keys``.

    Weights of duplicate rows are summed, and rows without a positive finite weight are dropped. Bins are sorted by
    weight, then by value, and cover [0, 1) without gaps: ``bin_lower`` is inclusive and ``bin_upper`` is exclusive.
    ``with_ties`` adds ``tied_weight``, the sum of all weights less than or equal to the row's weight.
    """
    if largest_group is None:
        largest_group = estimate_bin_size(weights, keys, value_cols).largest_group
    summed_df = (
        weights.where(HAS_VALID_WEIGHT)
        .groupBy(*keys, *value_cols)
        .agg(*as_agg_columns(weight="sum(weight)"))
    )
    sum_exprs = {"weight": "weight", "bins": "1"}
    tie_cols = ["weight"] if with_ties else []
    totals_df = with_running_totals(
        summed_df, keys, ["weight", *value_cols], sum_exprs, tie_cols, largest_group
    )
    return totals_df.selectExpr(
        *keys,
        *value_cols,
        "weight",
        "total_weight",
        "running_weight",
        *(["tied_weight"] if with_ties else []),
        "before_weight / total_weight AS bin_lower",
        "running_weight / total_weight AS bin_upper",
        "before_bins AS bin_no",
        "total_bins AS n_bins",
    )


@dataclass(frozen=True)
class BinLookup:
    """A bin lookup table and the size estimate used to choose its join strategy."""

    bins: DataFrame
    keys: Sequence[str]
    size: BinSizeEstimate

    @classmethod
    def of(
        cls, weights: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
    ) -> BinLookup:
        size = estimate_bin_size(weights, keys, value_cols)
        return cls(
            build_weight_bins(
                weights, keys, value_cols, largest_group=size.largest_group
            ),
            keys,
            size,
        )

    def for_each_group(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        per_group: Mapping[str, Sql] | None = None,
    ) -> DataFrame:
        """Prepare ``df`` for ``look_up`` by joining it, on some or all keys, to the groups that have bins.

        ``per_group`` defines extra columns that depend only on the keys, so they need not be computed per row.
        """
        columns = {**passthrough_exprs(self.keys), **self._group, **(per_group or {})}
        groups_df = self.bins.where("bin_no = 0").selectExpr(*as_select_exprs(columns))
        return join_lookup(df, groups_df, on, how, self.size.groups * _BYTES_PER_BIN)

    def look_up(
        self, df: DataFrame, draw: Sql, outputs: Mapping[str, Sql]
    ) -> DataFrame:
        """Add ``outputs``, computed from the bin containing each row's ``draw``, or nulls if no bin matches."""
        bins_df = self.bins.selectExpr("*", *as_select_exprs(self._group))
        return _join_cells(df, bins_df, draw, outputs, self.size.fits_broadcast)

    @property
    def _group(self) -> dict[str, Sql]:
        """Group key and bin count expressions. A 64-bit hash is a much cheaper join key than several strings."""
        return {
            "_group": f"xxhash64(to_json(struct({', '.join(map(ident, self.keys))})))",
            "_bins": "n_bins",
        }


@dataclass(frozen=True)
class SingleGroupLookup:
    """A variant of ``BinLookup`` in which all rows sample from a single group of at most ``n_bins`` bins."""

    bins: DataFrame
    n_bins: int
    broadcast: bool

    def look_up(
        self, df: DataFrame, draw: Sql, outputs: Mapping[str, Sql]
    ) -> DataFrame:
        group_cols = as_columns({"_group": "0L", "_bins": f"{self.n_bins}L"})
        return _join_cells(
            df.withColumns(group_cols),
            self.bins.withColumns(group_cols),
            draw,
            outputs,
            self.broadcast,
        )


def _join_cells(
    df: DataFrame,
    bins_df: DataFrame,
    draw: Sql,
    outputs: Mapping[str, Sql],
    broadcast: bool,
) -> DataFrame:
    join_hint, min_cells = (
        ("broadcast", 1) if broadcast else ("merge", _MIN_SHUFFLED_CELLS)
    )

    def to_cell(point: Sql) -> Sql:
        return (
            f"bigint(sqrt({point}) * greatest({_CELLS_PER_BIN} * _bins, {min_cells}))"
        )

    cells_df = bins_df.selectExpr(
        "_group",
        *as_select_exprs({**outputs, "_lower": "bin_lower", "_upper": "bin_upper"}),
        f"explode(sequence({to_cell('bin_lower')}, {to_cell('bin_upper')})) AS _cell",
    )
    draws_df = df.selectExpr(
        "*",
        f"{draw} AS _draw",
        f"if(_draw >= 0 AND _draw < 1, {to_cell('_draw')}, NULL) AS _cell",
    )
    candidates_df = draws_df.join(cells_df.hint(join_hint), ["_group", "_cell"], "left")
    sampled_df = candidates_df.where(
        "_lower IS NULL OR (_lower <= _draw AND _draw < _upper)"
    )
    return sampled_df.drop("_group", "_bins", "_cell", "_draw", "_lower", "_upper")
