"""Look up a random draw's bin without a join, for distributions small enough to inline in the query."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablemimic.functions.sql import Sql, array_literal

_MAX_CELLS_PER_BIN = 64


@dataclass(frozen=True)
class _Grid:
    """A lookup grid that is evenly spaced after taking ``roots`` square roots, with at most one bin edge per cell.

    ``last_cell`` covers everything from the last edge onward, as the widest bin often has nearly all the weight.
    """

    roots: int
    scale: float
    last_cell: int

    @classmethod
    def separating(cls, upper_bounds: np.ndarray) -> _Grid | None:
        """Return the smallest grid that separates these bin edges, or ``None`` if it would be too large."""
        candidates = []
        for roots in range(4):
            edges = cls(roots, 1.0, 0).positions(upper_bounds[:-1])
            min_width = float(np.diff(edges).min(initial=1.0))
            last_edge = float(edges.max(initial=0.0))
            if (
                last_edge < min_width * _MAX_CELLS_PER_BIN * len(upper_bounds)
                and min_width > 1e-300
            ):
                scale = 1.001 / min_width
                candidates.append(cls(roots, scale, int(last_edge * scale)))
        return min(candidates, key=lambda grid: grid.last_cell, default=None)

    def positions(self, points: np.ndarray) -> np.ndarray:
        for _ in range(self.roots):
            points = np.sqrt(points)
        return points * self.scale

    def cell(self, point: Sql) -> Sql:
        return f"int(least({'sqrt(' * self.roots}{point}{')' * self.roots} * {self.scale!r}D, {self.last_cell}D))"


@dataclass(frozen=True)
class ConstantBins:
    """The ordered bins of a single distribution, looked up through expressions over array literals."""

    rows: pa.Table
    types: Mapping[str, str]
    grid: _Grid

    @classmethod
    def of(cls, rows: pa.Table, types: Mapping[str, str]) -> ConstantBins | None:
        """Build the lookup, or return ``None`` if the weights span so many orders of magnitude that a join is better."""
        grid = _Grid.separating(rows["bin_upper"].to_numpy())
        return cls(rows, types, grid) if grid else None

    def look_up(self, draw: Sql, column: str) -> Sql:
        """Look up ``column`` in the bin containing ``draw``. Types that are lossy in JSON are encoded as ints or strings."""
        values = self.rows[column]
        data_type = self.types[column]
        if data_type == "date":
            epoch_days = array_literal(values.cast(pa.int32()).to_pylist(), "int")
            return f"date_from_unix_date({epoch_days}[{self._bin_no(draw)}])"
        if data_type.startswith(("decimal", "timestamp", "binary")):
            string_values = array_literal(
                values.cast(pa.string()).to_pylist(), "string"
            )
            return f"CAST({string_values} AS array<{data_type}>)[{self._bin_no(draw)}]"
        return f"{array_literal(values.to_pylist(), data_type)}[{self._bin_no(draw)}]"

    def _bin_no(self, draw: Sql) -> Sql:
        """Build the bin index expression. A draw falls in either the first bin of its grid cell or the next bin."""
        upper_bounds = self.rows["bin_upper"].to_numpy()
        if len(upper_bounds) == 1:
            return "0"
        first_bin_by_cell = np.searchsorted(
            self.grid.positions(upper_bounds[:-1]), np.arange(self.grid.last_cell + 1)
        )
        first_bin = f"{array_literal(first_bin_by_cell.tolist(), 'int')}[{self.grid.cell(draw)}]"
        return f"{first_bin} + int({draw} >= {array_literal(upper_bounds.tolist(), 'double')}[{first_bin}])"
