"""Add reproducible random columns to an existing table."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tablemimic.functions.draws import DEFAULT_SEED, RowRandom
from tablemimic.functions.patterns import generate_matching_text
from tablemimic.functions.sql import Scalar, Sql, array_of, as_columns, ident, literal
from tablemimic.functions.strings import TextSpec, random_text
from tablemimic.operators.reshape import require_columns
from tablemimic.operators.skew import join_lookup, number_rows
from tablemimic.sources.scratch import materialize

ColumnGenerator = Callable[[RowRandom], Sql]
"""A function that builds a column's SQL expression from a per-row random number generator."""

_BYTES_PER_OPTION = 40


def fill_columns(
    df: DataFrame,
    keys: Sequence[str],
    generators: Mapping[str, ColumnGenerator],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add independent random columns. A value depends only on the seed, the column's name and the row's ``keys``."""
    require_columns(df, keys)
    rng = RowRandom.keyed_on(keys, seed)
    return df.withColumns(
        as_columns(
            {name: generate(rng.named(name)) for name, generate in generators.items()}
        )
    )


def weighted_choice(weights: Mapping[Scalar, float]) -> ColumnGenerator:
    """Return a generator that samples values in proportion to their weights, which need not sum to 1."""
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    *values, last = [value for value, weight in weights.items() if weight > 0]
    thresholds = [
        cumulative / sum(weights.values())
        for cumulative in accumulate(weights[value] for value in values)
    ]

    def generate(rng: RowRandom) -> Sql:
        cases = (
            f"WHEN {rng.uniform()} < {threshold!r}D THEN {literal(value)}"
            for value, threshold in zip(values, thresholds)
        )
        return (
            f"CASE {' '.join(cases)} ELSE {literal(last)} END"
            if values
            else literal(last)
        )

    return generate


def uniform_choice(values: Iterable[Scalar]) -> ColumnGenerator:
    """Return a generator that samples uniformly from the distinct values. Use ``fill_from_column`` for a table."""
    options = list(dict.fromkeys(values))
    if not options:
        raise ValueError("there is no value to choose from")
    return (
        lambda rng: f"{array_of(map(literal, options))}[int({rng.below(len(options))})]"
    )


def uniform_integer(
    low: int | Sql, high: int | Sql, data_type: str = "int"
) -> ColumnGenerator:
    """Return a generator of uniform integers in ``[low, high]``; values are null for a null bound or an empty range."""
    range_size = f"bigint({high}) - bigint({low}) + 1"
    return (
        lambda rng: f"CASE WHEN ({low}) <= ({high}) THEN CAST(({low}) + {rng.below(range_size)} AS {data_type}) END"
    )


def text_from_shape(spec: TextSpec) -> ColumnGenerator:
    return lambda rng: random_text(rng, spec)


def text_from_pattern(pattern: str | re.Pattern) -> ColumnGenerator:
    return lambda rng: generate_matching_text(rng, pattern)


def fill_from_column(
    df: DataFrame,
    keys: Sequence[str],
    output_column: str,
    source: DataFrame,
    source_column: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``output_column``, sampled uniformly from the distinct non-null source values; null if there are none.

    The values are indexed and joined, so the source column may have any cardinality.
    """
    require_columns(df, keys)
    options = materialize(
        source.selectExpr(f"{ident(source_column)} AS {ident(output_column)}")
        .dropna()
        .distinct(),
        "options",
    )
    count, size_bytes = options.selectExpr(
        "count(*)", f"sum(octet_length(string({ident(output_column)})))"
    ).first()
    lookup = number_rows(options, [], [output_column], "_option", largest_group=count)
    indexed = df.selectExpr(
        "*",
        f"1 + {RowRandom.keyed_on(keys, seed).named(output_column).below(max(count, 1))} AS _option",
    )
    size_bytes = (size_bytes or 0) + count * _BYTES_PER_OPTION
    return join_lookup(
        indexed.drop(output_column), lookup, ["_option"], lookup_bytes=size_bytes
    ).drop("_option")
