"""Safe quoting of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import datetime
import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Sql = str
"""A Spark SQL expression string."""

Scalar = str | bool | int | float | datetime.date | None

# The dollar sign is escaped because Spark substitutes ${...} in SQL text, even inside quotes.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def ident(name: str) -> Sql:
    """Quote a column name as a SQL identifier so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> Sql:
    """Convert a Python value to a SQL literal. Floats become doubles, not decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"({value})" if value < 0 else str(value)
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    raise TypeError(f"no SQL constant for a {type(value).__name__}")


def array_literal(values: Sequence, element_type: str) -> Sql:
    """Build a constant array. JSON encoding gives the optimizer a single node to fold, regardless of array size."""
    json_text = json.dumps(list(values), separators=(",", ":"))
    return f"from_json({literal(json_text)}, 'array<{element_type}>')"


def array_of(elements: Iterable[Sql]) -> Sql:
    return f"array({', '.join(elements)})"


def is_in(value: Sql, options: Iterable[Scalar]) -> Sql:
    """Check whether ``value`` is in ``options``; false if ``options`` is empty."""
    in_list = ", ".join(literal(option) for option in options)
    return f"({value} IN ({in_list}))" if in_list else "false"


def count_below(sorted_array: Sql, value: Sql, max_length: int) -> Sql:
    """Count the elements below ``value`` by binary search of an ascending array of up to ``max_length`` elements."""
    steps = array_of(
        str(1 << power) for power in reversed(range(max(1, max_length.bit_length())))
    )
    return f"aggregate({steps}, 0, (_at, _step) -> if(get({sorted_array}, _at + _step - 1) < {value}, _at + _step, _at))"


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the whole text matches. Unlike ``$``, the anchor used here does not accept a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def labels_where(conditions: Mapping[str, Sql]) -> Sql:
    """Build an array of the labels whose condition is true, in the order given."""
    nullable_labels = array_of(
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(CAST({nullable_labels} AS array<string>))"


def as_select_exprs(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Convert named expressions to arguments for ``selectExpr``."""
    return [
        f"{expression} AS {ident(name)}" for name, expression in expressions.items()
    ]


def as_columns(expressions: Mapping[str, Sql | Column]) -> dict[str, Column]:
    """Convert named expressions to a column mapping for ``withColumns``."""
    return {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in expressions.items()
    }


def as_agg_columns(**expressions: Sql) -> list[Column]:
    """Convert named expressions to arguments for ``agg``."""
    return [F.expr(expression) for expression in as_select_exprs(expressions)]


def passthrough_exprs(names: Iterable[str]) -> dict[str, Sql]:
    """Build named expressions that select the given columns unchanged."""
    return {name: ident(name) for name in names}
