"""Validate every stored mock row against rules that profiles omit: IDs, derived columns, ordering and entity overlap."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from tablemimic.functions.patterns import min_match_length
from tablemimic.functions.sql import (
    Sql,
    as_agg_columns,
    as_select_exprs,
    array_of,
    ident,
    literal,
    full_match,
)
from tablemimic.operators.conform import conform
from tablemimic.operators.reshape import stack, union_all
from tablemimic.specs import MockSpec, Records

TOLERANCE = 0.000001


def check_mock_rules(
    mocks: Sequence[Records], specs: Mapping[str, MockSpec]
) -> DataFrame:
    """Return ``n_rows``, ``bad_rows`` and ``passed`` per table, ``rule`` and field; ``specs`` is keyed by family.

    * ``id_shape``: an identifier is not null and matches its pattern; integers are zero-padded first.
    * ``derived``: a derived column matches the value recomputed from the row's other columns.
    * ``date_order``: columns declared as ascending are non-decreasing, with nulls last.
    * ``own_patient``: the entity key is null or appears in none of the other tables.
    """
    row_violations = [
        _count_row_violations(mock, specs[mock.name.partition("_")[0]])
        for mock in mocks
    ]
    return union_all([*row_violations, _count_shared_entities(mocks)]).selectExpr(
        "*", "bad_rows = 0 AS passed"
    )


def _count_row_violations(mock: Records, spec: MockSpec) -> DataFrame:
    conformed = conform(
        mock.rows.withColumn("_table", F.expr(mock.table_key)),
        spec.layout,
        keep=["_table"],
    )
    predicates = {
        f"{rule} {name}": predicate for rule, name, predicate in _build_row_rules(spec)
    }
    aggs = as_agg_columns(n_rows="count(*)", bad_rows="count_if(value IS NOT TRUE)")
    counts = stack(
        conformed,
        {"_table": "_table"},
        predicates,
        lambda df: df.groupBy("_table", "field_no").agg(*aggs),
    )
    labels = {
        "table_name": mock.name_from("_table"),
        "rule": "split(field_name, ' ', 2)[0]",
        "field_name": "split(field_name, ' ', 2)[1]",
    }
    return counts.selectExpr(*as_select_exprs(labels), "n_rows", "bad_rows")


def _build_row_rules(spec: MockSpec) -> Iterator[tuple[str, str, Sql]]:
    for name, pattern in {**spec.entity_ids, **spec.record_ids}.items():
        id_string = f"string({ident(name)})"
        if isinstance(spec.layout[name].dataType, IntegralType):
            id_string = f"lpad({id_string}, greatest(length({id_string}), {min_match_length(pattern)}), '0')"
        yield "id_shape", name, full_match(id_string, pattern)

    formulas = {
        name: formula for stage in spec.derivations for name, formula in stage.items()
    }
    for name in spec.derived:
        predicate = _matches_formula(
            ident(name), formulas.get(name, "NULL"), spec.layout[name].dataType
        )
        for columns in spec.ascending.values():
            # The columns were sorted after derivation, so the formula's input value can now be in any of them.
            for source in (
                ident(column)
                for column in columns
                if ident(column) in formulas.get(name, "")
            ):
                predicate = (
                    f"exists({array_of(map(ident, columns))}, {source} -> {predicate})"
                )
        yield "derived", name, predicate

    for name, columns in spec.ascending.items():
        comparisons = (
            f"({later} IS NULL OR {earlier} <= {later})"
            for earlier, later in pairwise(map(ident, columns))
        )
        yield "date_order", name, " AND ".join(comparisons)


def _matches_formula(actual: Sql, formula: Sql, data_type: DataType) -> Sql:
    expected = f"try_cast({formula} AS {data_type.simpleString()})"
    if isinstance(data_type, (DoubleType, FloatType)):
        return f"({actual} <=> {expected} OR abs({actual} - {expected}) <= {literal(TOLERANCE)})"
    return f"({actual} <=> {expected})"


def _count_shared_entities(mocks: Sequence[Records]) -> DataFrame:
    def select_entity_keys(mock: Records) -> DataFrame:
        key = mock.spec.entity_key
        columns = {
            "table_name": mock.table_name,
            "field_name": literal(key),
            "entity": f"string({ident(key)})",
        }
        return mock.rows.selectExpr(*as_select_exprs(columns))

    # Aggregate first, so even a heavily skewed entity has only one row per table in its window partition.
    counts = (
        union_all(map(select_entity_keys, mocks))
        .groupBy("table_name", "field_name", "entity")
        .count()
    )
    flagged = counts.selectExpr(
        "*", "count(entity) OVER (PARTITION BY entity) > 1 AS shared"
    )
    aggs = as_agg_columns(
        rule="'own_patient'", n_rows="sum(count)", bad_rows="sum(if(shared, count, 0))"
    )
    return flagged.groupBy("table_name", "field_name").agg(*aggs)
