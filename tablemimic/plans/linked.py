"""Generate drop-in mocks of related tables, with the source schemas and synthetic keys that preserve their joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

from tablemimic.errors import Refused, UnknownName
from tablemimic.functions.draws import DEFAULT_SEED, RowRandom
from tablemimic.functions.parsing import TEMPORAL_TYPES
from tablemimic.functions.sql import as_select_exprs, ident, literal, passthrough_exprs
from tablemimic.operators.generate import MockTable
from tablemimic.operators.keys import KeySpace, find_unused_key_spaces
from tablemimic.operators.profile import profile_fields
from tablemimic.operators.relationships import (
    to_relationship_rows,
    build_record_count_histogram,
)
from tablemimic.operators.reshape import union_all
from tablemimic.operators.review import ReviewRules, require_no_blocking_findings
from tablemimic.operators.skew import with_running_totals
from tablemimic.operators.spine import (
    ENTITY_NO,
    ROW_NO,
    entity_range,
    estimate_task_count,
    explode_records,
)
from tablemimic.operators.summaries import REPEATABLE_SUMMARIES
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.schema import CONTINUOUS, DATE, RELATIONSHIP
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.sources.tables import Tables
from tablemimic.specs import DisclosurePolicy, MockSpec, Records, TableSpec

# Typical number of columns per row, used to size tasks.
_VALUES_PER_ROW = 20
_LAYOUTS_SCHEMA = (
    "table_name string, layout string,"
    " key_spaces map<string, struct<prefix: string, first: bigint, step: bigint, size: bigint>>"
)


@dataclass(frozen=True)
class LinkedTable:
    """A table definition whose ``foreign_key`` references the primary key of the ``parent`` table.

    ``identifiers`` lists additional columns that need synthetic values. Columns not listed in ``value_types``
    default to continuous for fractional types, date for dates and timestamps, and categorical otherwise.
    """

    name: str
    primary_key: str | None = None
    parent: str | None = None
    foreign_key: str | None = None
    identifiers: Sequence[str] = ()
    value_types: Mapping[str, str] = field(default_factory=dict)

    @property
    def own_keys(self) -> list[str]:
        return [
            key
            for key in (self.primary_key, *self.identifiers)
            if key and key != self.foreign_key
        ]

    @property
    def invented(self) -> list[str]:
        return [*self.own_keys, *filter(None, [self.foreign_key])]


def profile_linked_tables(
    source: Tables,
    tables: Sequence[LinkedTable],
    store: ProfileStore,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> None:
    """Overwrite the store with the tables' profile and save their schemas and key spaces to ``<store>_layouts``.

    A child table's record count histogram includes parents with no children, and its field profiles include
    orphan rows. Key and identifier values are never stored.
    """
    tables_by_name = _index_by_name(tables)
    layout_rows = []

    def profile_table(name: str) -> DataFrame:
        table = tables_by_name[name]
        df = source.read(name)
        layout_rows.append(
            (
                name,
                df.schema.toDDL(),
                list(find_unused_key_spaces(df, table.own_keys).items()),
            )
        )
        field_profile_df = profile_fields(
            Records(df, name, _build_table_spec(table, df.schema)),
            policy,
            REPEATABLE_SUMMARIES,
        )
        if table.parent:
            parent_keys_df = source.read(table.parent).selectExpr(
                f"{ident(tables_by_name[table.parent].primary_key)} AS key"
            )
            child_counts_df = df.groupBy(
                F.col(ident(table.foreign_key)).alias("key")
            ).count()
            counts_df = parent_keys_df.join(child_counts_df, "key", "left").selectExpr(
                "coalesce(count, 0) AS n_records"
            )
        else:
            counts_df = df.selectExpr("1L AS n_records")
        histogram_df = build_record_count_histogram(
            counts_df.withColumn("table_name", F.lit(name))
        )
        relationships_df = to_relationship_rows(
            histogram_df, table.primary_key, table.foreign_key or table.primary_key
        )
        return materialize(field_profile_df.unionByName(relationships_df), "profile")

    store.replace(
        union_all(run_in_parallel(source.spark, tables_by_name, profile_table).values())
    )
    store.area.replace(
        _get_layouts_table_name(store),
        create_small_df(source.spark, layout_rows, _LAYOUTS_SCHEMA),
    )


def mock_linked_tables(
    store: ProfileStore,
    tables: Sequence[LinkedTable],
    target: Tables,
    scale: float = 1.0,
    policy: DisclosurePolicy = DisclosurePolicy(),
    seed: int = DEFAULT_SEED,
) -> None:
    """Overwrite each table in ``target`` with mock data generated from the output of ``profile_linked_tables``.

    Root tables get ``scale`` times their source row count. Raises if the profile has a blocking finding.
    """
    tables_by_name = _index_by_name(tables)
    spark = target.spark
    profile_df = store.read()
    require_no_blocking_findings(
        profile_df,
        ReviewRules.for_profile(policy, [k for t in tables for k in t.invented]),
    )
    metadata = {
        row.table_name: row
        for row in collect_bounded(
            "tables", store.area.read(_get_layouts_table_name(store))
        )
    }

    spines, row_counts = {}, {}
    for name, table in tables_by_name.items():
        if table.parent:
            spines[name], row_counts[name] = _generate_child_rows(
                profile_df, name, row_counts[table.parent], seed
            )
        else:
            source_count = (
                store.read(name)
                .where(F.col("value_type") == RELATIONSHIP)
                .agg(F.sum("weight"))
                .first()[0]
            )
            row_counts[name] = round(scale * (source_count or 0))
            spines[name] = entity_range(spark, row_counts[name], _VALUES_PER_ROW).toDF(
                "_number"
            )

    def write_mock_table(name: str) -> None:
        table = tables_by_name[name]
        schema = StructType.fromDDL(metadata[name].layout)
        key_spaces = metadata[name].key_spaces
        sampled_schema = StructType(
            [column for column in schema if column.name not in table.invented]
        )
        mock = MockTable(
            profile_df,
            name,
            MockSpec(sampled_schema, one_record_each=True),
            seed,
            1 / len(tables_by_name),
        )
        exprs = passthrough_exprs(schema.names)
        rng = RowRandom.keyed_on(["_number"], seed).named(name)
        for key in table.own_keys:
            key_space = KeySpace(*key_spaces[key])
            data_type = schema[key].dataType
            is_unique = key == table.primary_key
            exprs[key] = (
                key_space.key("_number", data_type)
                if is_unique
                else key_space.random_key(rng.named(key), data_type)
            )
        if table.parent:
            key_space = KeySpace(
                *metadata[table.parent].key_spaces[
                    tables_by_name[table.parent].primary_key
                ]
            )
            exprs[table.foreign_key] = key_space.key(
                "_parent", schema[table.foreign_key].dataType
            )
        target.replace(
            name, mock.records_of(spines[name]).selectExpr(*as_select_exprs(exprs))
        )

    run_in_parallel(spark, tables_by_name, write_mock_table)


def _generate_child_rows(
    profile_df: DataFrame, name: str, n_parents: int, seed: int
) -> tuple[DataFrame, int]:
    """Return child rows with a contiguous zero-based ``_number`` and a ``_parent`` index, plus the row count."""
    spark = profile_df.sparkSession
    histogram_df = profile_df.where(f"value_type = {literal(RELATIONSHIP)}")
    counts_df = MockTable(
        histogram_df, name, MockSpec(StructType()), seed
    ).record_counts(entity_range(spark, n_parents))
    n_rows, max_children = (
        value or 0
        for value in counts_df.agg(F.sum("n_records"), F.max("n_records")).first()
    )
    offsets_df = with_running_totals(
        counts_df, [], [ENTITY_NO], {"rows": "n_records"}, largest_group=n_parents
    )
    child_df = explode_records(
        offsets_df.repartition(estimate_task_count(spark, n_rows, _VALUES_PER_ROW)),
        "n_records",
        max_children,
    )
    return (
        child_df.selectExpr(
            f"{ENTITY_NO} AS _parent", f"before_rows + {ROW_NO} AS _number"
        ),
        n_rows,
    )


def _build_table_spec(table: LinkedTable, schema: StructType) -> TableSpec:
    inferred_types = {
        column.name: CONTINUOUS
        for column in schema
        if isinstance(column.dataType, FractionalType)
    }
    inferred_types |= {
        column.name: DATE
        for column in schema
        if isinstance(column.dataType, TEMPORAL_TYPES)
    }
    return TableSpec(
        value_types={**inferred_types, **table.value_types}, exclude=table.invented
    )


def _index_by_name(tables: Sequence[LinkedTable]) -> dict[str, LinkedTable]:
    tables_by_name: dict[str, LinkedTable] = {}
    for table in tables:
        if bool(table.parent) != bool(table.foreign_key) or not (
            table.parent or table.primary_key
        ):
            raise Refused(
                f"{table.name} needs a primary key, or a parent and a foreign key to it"
            )
        if table.parent and not (
            table.parent in tables_by_name and tables_by_name[table.parent].primary_key
        ):
            raise UnknownName(
                f"declare {table.parent}, with its primary key, before its child {table.name}"
            )
        tables_by_name[table.name] = table
    return tables_by_name


def _get_layouts_table_name(store: ProfileStore) -> str:
    return f"{store.name}_layouts"
