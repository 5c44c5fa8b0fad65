"""Join columns from ancestor tables along declared foreign keys, for example before profiling a child table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablemimic.errors import UnknownName
from tablemimic.functions.sql import Sql, as_select_exprs, ident
from tablemimic.operators.skew import join_lookup


@dataclass(frozen=True, eq=False)
class ForeignKey:
    """``columns`` maps the child's key columns to the parent's, which must uniquely identify a parent row.

    Only parent rows that satisfy ``where`` are joined.
    """

    parent: KeyedTable
    columns: Mapping[str, str]
    where: Sql = "true"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A table and its foreign keys. Declare it twice, under two names, if it is a parent in two roles."""

    name: str
    rows: DataFrame
    foreign_keys: Sequence[ForeignKey] = ()


JoinPath = tuple[ForeignKey, ...]


def add_parent_fields(
    table: KeyedTable, fields: Mapping[str, str], header: DataFrame | None = None
) -> DataFrame:
    """Add each of ``fields``, which maps an output column to a source column in the nearest ancestor that has it.

    A column may be qualified with tables that its join path must include, as in ``supplier.n_name``. ``header`` is a
    single-row table of delivery metadata; it supplies the fields that no ancestor has. All rows are preserved: a
    null key or a missing parent yields nulls for the rest of the path. Names are case-insensitive.
    """
    field_paths, constants = {}, {}
    for alias, column_ref in fields.items():
        *qualifiers, column = column_ref.lower().split(".")
        paths = [
            p
            for p in _find_join_paths(table, column)
            if set(qualifiers) <= {fk.parent.name.lower() for fk in p}
        ]
        shortest_paths = [path for path in paths if len(path) == min(map(len, paths))]
        if len(shortest_paths) > 1:
            raise UnknownName(
                f"several key paths reach {column_ref}; prefix it with a table on the one you mean"
            )
        if shortest_paths:
            field_paths[alias] = (shortest_paths[0], column)
        elif header is not None and _has(header, column_ref):
            constants[alias] = header.select(ident(column_ref)).scalar()
        else:
            raise UnknownName(
                f"no declared key path from {table.name} reaches {column_ref}"
            )
    joined = _join_along_paths(table.rows, field_paths).withColumns(constants)
    return joined.select(*map(ident, [*table.rows.columns, *fields]))


def _has(df: DataFrame, column: str) -> bool:
    return column.lower() in map(str.lower, df.columns)


def _find_join_paths(table: KeyedTable, column: str) -> Iterator[JoinPath]:
    if _has(table.rows, column):
        yield ()
    for fk in table.foreign_keys:
        yield from ((fk, *subpath) for subpath in _find_join_paths(fk.parent, column))


def _join_along_paths(
    df: DataFrame, field_paths: Mapping[str, tuple[JoinPath, str]]
) -> DataFrame:
    """Join the most distant ancestors first, so the largest table is joined once per parent rather than once per hop."""
    joined = df.selectExpr(
        "*",
        *as_select_exprs(
            {
                alias: ident(name)
                for alias, (path, name) in field_paths.items()
                if not path
            }
        ),
    )
    for fk in dict.fromkeys(path[0] for path, _ in field_paths.values() if path):
        subpaths = {
            alias: (path[1:], name)
            for alias, (path, name) in field_paths.items()
            if path[:1] == (fk,)
        }
        parent = _join_along_paths(
            fk.parent.rows.where(fk.where),
            {f"_{alias}": source for alias, source in subpaths.items()},
        )
        join_keys = {
            child_key: ident(parent_key) for child_key, parent_key in fk.columns.items()
        }
        lookup = parent.selectExpr(
            *as_select_exprs(
                join_keys | {alias: ident(f"_{alias}") for alias in subpaths}
            )
        )
        joined = join_lookup(joined, lookup, list(fk.columns), same_keys=df)
    return joined
