"""Pivot and unpivot between wide format (one column per field) and long format (one row per cell)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    IntegralType,
    NullType,
    NumericType,
    StructField,
)

from tablemimic.errors import SchemaMismatch, UnknownName
from tablemimic.functions.parsing import TEMPORAL_TYPES
from tablemimic.functions.sql import (
    Sql,
    as_select_exprs,
    array_literal,
    array_of,
    ident,
    is_in,
    literal,
    passthrough_exprs,
)
from tablemimic.operators.skew import join_lookup
from tablemimic.schema import CATEGORICAL
from tablemimic.sources.small import collect_bounded
from tablemimic.specs import Records

# The value columns (slots) of a long table, and their types.
SLOTS = {"value_string": "string", "value_numeric": "double", "value_date": "date"}

MAX_PIVOT_COLUMNS = 10_000

_LOCAL_TIME = "timestamp_ntz"

# Spark disables vectorised reads and whole-stage codegen above 100 columns, so wide tables are read in column batches.
# Parquet is columnar, so each column is still read only once, and the batches run in parallel.
_COLUMNS_PER_SCAN = 32
# Batches are also capped by total SQL length, above which the JVM would not compile the generated code.
_SQL_LENGTH_PER_SCAN = 2_500


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def require_columns(df: DataFrame, columns: Iterable[str]) -> list[StructField]:
    required = list(columns)
    missing = [name for name in required if name not in df.schema.names]
    if missing:
        raise UnknownName(f"unknown columns: {', '.join(missing)}")
    return [df.schema[name] for name in required]


def build_slot_columns(slot: str, value: Sql) -> dict[str, Sql]:
    """Build the three value columns of a long table, with ``value`` in ``slot`` and null in the others."""
    return {
        name: value if name == slot else f"CAST(NULL AS {sql_type})"
        for name, sql_type in SLOTS.items()
    }


def stack(
    df: DataFrame,
    keep: Mapping[str, Sql],
    fields: Mapping[str, Sql],
    summarise: Callable[[DataFrame], DataFrame] = lambda cells: cells,
) -> DataFrame:
    """Unpivot to one row per input row and field, with the ``keep`` columns, ``field_name`` and ``value``.

    ``fields`` must be non-empty and share one type. ``summarise`` may aggregate the cells while fields are still
    identified by the integer ``field_no``, which is much cheaper to group by than a name. It must keep that column.
    """
    batch_dfs, offset = [], 0
    for batch in _batch_fields_for_scan(fields):
        values = array_of(fields[name] for name in batch)
        batch_dfs.append(
            df.selectExpr(
                *as_select_exprs(keep), f"{offset} AS _first", f"{values} AS _values"
            )
        )
        offset += len(batch)
    # Union the batches before exploding so that the loop over cells is generated and compiled only once.
    exploded = union_all(batch_dfs).selectExpr(
        *map(ident, keep), "_first", "posexplode(_values) AS (_place, value)"
    )
    cells = summarise(
        exploded.selectExpr(*map(ident, keep), "_first + _place AS field_no", "value")
    )
    return cells.selectExpr(
        "* EXCEPT (field_no)",
        f"{array_literal(list(fields), 'string')}[field_no] AS field_name",
    )


def _batch_fields_for_scan(fields: Mapping[str, Sql]) -> Iterator[list[str]]:
    batch, sql_length = [], 0
    for name, expr in fields.items():
        if batch and (
            len(batch) == _COLUMNS_PER_SCAN
            or sql_length + len(expr) > _SQL_LENGTH_PER_SCAN
        ):
            yield batch
            batch, sql_length = [], 0
        batch.append(name)
        sql_length += len(expr)
    yield batch


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "field_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into name-value pairs, keeping nulls.

    The value keeps the columns' type if they share one, is numeric if all are numeric, and is a string otherwise.
    """
    require_columns(df, keep)
    common_type = _common_type(
        [column.dataType for column in require_columns(df, columns)]
    )
    pairs = [
        f"{literal(column)}, CAST({ident(column)} AS {common_type})"
        for column in columns
    ]
    stack_expr = (
        f"stack({len(pairs)}, {', '.join(pairs)})"
        if pairs
        else "stack(1, string(NULL), string(NULL))"
    )
    melted = df.selectExpr(
        *map(ident, keep), f"{stack_expr} AS ({ident(name)}, {ident(value)})"
    )
    return melted if pairs else melted.limit(0)


def _common_type(types: Sequence[DataType]) -> str:
    if len({data_type.simpleString() for data_type in types}) == 1:
        return types[0].simpleString()
    for base_type, widest_type in (
        (IntegralType, "bigint"),
        (NumericType, "double"),
        (DateType, "date"),
    ):
        if types and all(isinstance(data_type, base_type) for data_type in types):
            return widest_type
    return "string"


def to_long(
    records: Records, keep: Sequence[str] = (), timestamps: bool = False
) -> DataFrame:
    """Unpivot each column not in ``keep`` into the value column for its data type, with its declared ``value_type``.

    Numbers are cast to doubles, timestamps to dates, and non-temporal types to strings. If ``timestamps`` is set,
    an additional ``value_timestamp`` column preserves the full local time.
    """
    require_columns(records.rows, keep)
    groups: dict[tuple[str, str, str], dict[str, Sql]] = {}
    for column in records.rows.schema:
        if column.name not in keep:
            slot = _get_slot_for_column(column)
            sql_type = (
                _LOCAL_TIME
                if timestamps and column.dataType.typeName().startswith("timestamp")
                else SLOTS[slot]
            )
            group = groups.setdefault(
                (slot, sql_type, records.spec.value_type(column.name)), {}
            )
            group[column.name] = f"CAST({ident(column.name)} AS {sql_type})"

    def unpivot_group(
        slot: str, sql_type: str, value_type: str, fields: Mapping[str, Sql]
    ) -> DataFrame:
        stacked = stack(
            records.rows,
            {"table_name": records.table_name, **passthrough_exprs(keep)},
            fields,
        )
        columns = {
            **passthrough_exprs(["table_name", *keep, "field_name"]),
            "value_type": literal(value_type),
        }
        columns |= build_slot_columns(slot, f"CAST(value AS {SLOTS[slot]})")
        if timestamps:
            columns["value_timestamp"] = (
                "value" if sql_type == _LOCAL_TIME else f"CAST(NULL AS {_LOCAL_TIME})"
            )
        return stacked.selectExpr(*as_select_exprs(columns))

    return union_all(unpivot_group(*key, fields) for key, fields in groups.items())


def _get_slot_for_column(column: StructField) -> str:
    if not isinstance(column.dataType, (AtomicType, NullType)):
        raise SchemaMismatch(
            f"the nested column {column.name} has no place in a long table"
        )
    if isinstance(column.dataType, NumericType):
        return "value_numeric"
    return (
        "value_date" if isinstance(column.dataType, TEMPORAL_TYPES) else "value_string"
    )


def attach_value_types(cells: DataFrame, field_types: DataFrame) -> DataFrame:
    """Add ``value_type`` to long rows from a lookup with one row per ``field_name``, defaulting to categorical."""
    joined = join_lookup(
        cells, field_types.select("field_name", "value_type"), ["field_name"]
    )
    return joined.withColumn(
        "value_type",
        F.expr(f"coalesce(nullif(value_type, ''), {literal(CATEGORICAL)})"),
    )


def to_wide(
    cells: DataFrame,
    keys: Sequence[str],
    value: str,
    fields: Sequence[str] | None = None,
    name: str = "field_name",
) -> DataFrame:
    """Pivot to one row per key and one column per field, taking the maximum if a cell has several values.

    If ``fields`` is omitted, the columns are inferred from the data, which costs an extra pass.
    """
    require_columns(cells, [*keys, name, value])
    if fields is None:
        distinct_fields = cells.select(ident(name)).dropna().distinct()
        fields = sorted(
            row[0]
            for row in collect_bounded(
                "fields to pivot", distinct_fields, MAX_PIVOT_COLUMNS
            )
        )
    selected_cells = cells.where(is_in(ident(name), fields))
    return (
        selected_cells.groupBy(*map(ident, keys))
        .pivot(ident(name), list(fields))
        .agg(F.max(ident(value)))
    )
