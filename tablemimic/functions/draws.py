"""Deterministic random number generation.

Each random value is a hash of a seed, a label for its purpose, and the row's key. Unlike ``rand()``, it does not
depend on partitioning or row order, so a retried task, a restarted stream or a larger cluster produces the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from tablemimic.functions.sql import Sql, ident, literal

DEFAULT_SEED = 42

_FRACTION_BITS = 53
_MAX_DRAW = 1.0 - 2.0**-_FRACTION_BITS


@dataclass(frozen=True)
class RowRandom:
    """A per-row random number generator. Generators with different ``salt`` values are independent.

    A constant salt is folded into a single number, so only the keys are hashed per row.
    """

    keys: tuple[Sql, ...]
    salt: Sql

    @classmethod
    def keyed_on(cls, columns: Sequence[str], seed: int = DEFAULT_SEED) -> RowRandom:
        """Create a generator keyed on ``columns``, which should not be null. Equal keys get the same values."""
        if not columns:
            raise ValueError("repeatable draws need at least one key column")
        return cls(tuple(ident(column) for column in columns), f"{int(seed)}L")

    def named(self, *labels: str | int) -> RowRandom:
        """Derive an independent generator by salting with constant ``labels``."""
        return self.named_by(*(literal(label) for label in labels))

    def named_by(self, *label_exprs: Sql) -> RowRandom:
        """Like ``named``, but salt with SQL expressions evaluated per row."""
        return replace(self, salt=f"xxhash64({', '.join((self.salt, *label_exprs))})")

    def per(self, key: Sql) -> RowRandom:
        """Derive a generator that is also keyed on ``key``."""
        return replace(self, keys=(*self.keys, key))

    def uniform(self) -> Sql:
        """Return a uniform random double in [0, 1)."""
        return f"(shiftrightunsigned({self._bits()}, {64 - _FRACTION_BITS}) * {2.0**-_FRACTION_BITS!r}D)"

    def below(self, limit: int | Sql) -> Sql:
        """Return a random bigint in [0, ``limit``). ``limit`` must be positive."""
        return f"pmod({self._bits()}, {limit})"

    def _bits(self) -> Sql:
        return f"xxhash64({', '.join((self.salt, *self.keys))})"


def interpolate_between(low: Sql, high: Sql, fraction: Sql) -> Sql:
    """Linearly interpolate from ``low`` to ``high`` by ``fraction``, clamping the result to those bounds."""
    interpolated = f"{low} + {fraction} * ({high} - {low})"
    return f"greatest(least({low}, {high}), least(greatest({low}, {high}), {interpolated}))"


def cumulative_weights(weights: Sql) -> Sql:
    """Return the cumulative sums of a weights array, treating anything but a positive finite number as 0."""
    valid_weight = "if(share > 0 AND share < double('inf'), share, 0D)"
    merge_fn = f"(totals, share) -> array_append(totals, coalesce(try_element_at(totals, -1), 0D) + {valid_weight})"
    return f"aggregate({weights}, CAST(array() AS array<double>), {merge_fn})"


def weighted_choice(values: Sql, cum_weights: Sql, draw: Sql) -> Sql:
    """Sample from ``values`` using a uniform ``draw`` and ``cumulative_weights``; null if no weight is positive."""
    total = f"try_element_at({cum_weights}, -1)"
    return f"if({total} > 0, get({values}, size(filter({cum_weights}, edge -> edge / {total} <= {draw}))), NULL)"


def width_outside_bin(lower: Sql, upper: Sql) -> Sql:
    """Return how much of the unit interval lies outside the bin from ``lower`` to ``upper``."""
    return f"({lower} + (1D - {upper}))"


def rescale_outside_bin(draw: Sql, lower: Sql, upper: Sql) -> Sql:
    """Rescale a uniform draw to the range outside one bin, which avoids rejection sampling."""
    scaled = f"({draw} * {width_outside_bin(lower, upper)})"
    return f"if({scaled} < {lower}, {scaled}, least({upper} + ({scaled} - {lower}), {_MAX_DRAW!r}D))"
