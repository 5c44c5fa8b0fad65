"""Generate synthetic keys and identifiers that never collide with real values, without retaining any real value."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, StringType

from tablemimic.errors import SchemaMismatch
from tablemimic.functions.draws import RowRandom
from tablemimic.functions.sql import Sql, ident, literal
from tablemimic.operators.reshape import require_columns

_MOCK_PREFIX = "MOCK"
_WHOLE_NUMBER_BITS = {
    "tinyint": 7,
    "smallint": 15,
    "int": 31,
    "bigint": 63,
    "float": 24,
    "double": 53,
}
_RANDOM_VALUES = 10**12


class KeySpace(NamedTuple):
    """A range of ``size`` keys unused by a column: ``prefix`` followed by ``first``, ``first + step`` and so on."""

    prefix: str
    first: int
    step: int
    size: int

    def key(self, index: Sql, data_type: DataType) -> Sql:
        """Return the key at a zero-based index. On type overflow, the job fails rather than produce duplicate keys."""
        value = f"{self.first}L + {self.step}L * {index}"
        prefixed = f"concat({literal(self.prefix)}, {value})"
        return (
            f"CAST({prefixed if self.prefix else value} AS {data_type.simpleString()})"
        )

    def random_key(self, rng: RowRandom, data_type: DataType) -> Sql:
        return self.key(rng.below(f"{min(self.size, _RANDOM_VALUES)}L"), data_type)


def find_unused_key_spaces(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, KeySpace]:
    """Find a key space disjoint from the values of each string or numeric column, in a single scan.

    Numeric keys start at the next power of ten beyond the real values; string keys use a prefix that no real value has.
    A key space therefore reveals no more about the real keys than their number of digits.
    """
    types = {column.name: column.dataType for column in require_columns(df, columns)}
    if not types:
        return {}
    bounds_row = df.selectExpr(
        *(
            _build_bounds_expression(ident(name), data_type)
            for name, data_type in types.items()
        )
    ).first()
    return {
        name: _allocate_key_space(name, data_type, *bounds)
        for (name, data_type), bounds in zip(types.items(), bounds_row)
    }


def _build_bounds_expression(column: Sql, data_type: DataType) -> Sql:
    if isinstance(data_type, StringType):
        return f"array(0, max(length(regexp_extract({column}, '^(?:{_MOCK_PREFIX})*+', 0))))"
    return f"array(min({column}), max({column}))"


def _allocate_key_space(
    name: str, data_type: DataType, low: float | None, high: float | None
) -> KeySpace:
    if isinstance(data_type, StringType):
        return KeySpace(
            _MOCK_PREFIX * ((high or 0) // len(_MOCK_PREFIX) + 1), 0, 1, 2**62
        )
    if isinstance(data_type, DecimalType):
        limit = 10 ** min(18, data_type.precision - data_type.scale)
    elif data_type.simpleString() in _WHOLE_NUMBER_BITS:
        limit = 2 ** _WHOLE_NUMBER_BITS[data_type.simpleString()]
    else:
        raise SchemaMismatch(
            f"no keys can be invented for {name}, which is neither text nor a number"
        )
    positive_offset, negative_offset = (
        10 ** len(str(int(max(0, bound)))) for bound in (high or 0, -(low or 0))
    )
    if min(positive_offset, negative_offset) >= limit:
        raise SchemaMismatch(
            f"the values of {name} span its whole type, which leaves no room for invented ones"
        )
    if positive_offset <= max(negative_offset, limit // 2):
        return KeySpace("", positive_offset, 1, limit - positive_offset)
    return KeySpace("", -negative_offset, -1, limit - negative_offset)
