"""Profile a standalone table, check the profile and generate mock data in one step, without defining a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tablemimic.functions.draws import DEFAULT_SEED, RowRandom
from tablemimic.functions.sql import as_columns
from tablemimic.operators.conform import conform
from tablemimic.operators.generate import MockTable
from tablemimic.operators.keys import find_unused_key_spaces
from tablemimic.operators.profile import profile_records
from tablemimic.operators.review import ReviewRules, require_no_blocking_findings
from tablemimic.operators.skew import number_rows
from tablemimic.operators.spine import ENTITY_NO, ROW_NO
from tablemimic.operators.summaries import REPEATABLE_SUMMARIES
from tablemimic.schema import DATE, ID, RELATIONSHIP
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.specs import DisclosurePolicy, MockSpec, Records


def generate_mock_rows(
    records: Records,
    store: ProfileStore,
    n_entities: int | None = None,
    policy: DisclosurePolicy = DisclosurePolicy(),
    seed: int = DEFAULT_SEED,
    max_records: int | None = None,
) -> DataFrame:
    """Generate mock rows for the profiled columns of ``records``, with ``entity_no`` and ``row_no`` instead of keys.

    The table's profile is merged into ``store``, and the result reads only from that store. ``n_entities`` defaults
    to the source entity count. For a table without an entity key, it is required and sets the row count.
    Raises if the profile has a blocking finding, such as an email address among its values.
    """
    if records.split_by:
        raise ValueError("a look-alike is made of one table at a time")
    if n_entities is None and not records.spec.entity_key:
        raise ValueError("say how many rows to draw for a table without an entity key")
    store.put(records.name, profile_records(records, policy, REPEATABLE_SUMMARIES))

    profile_df = store.read(records.name)
    require_no_blocking_findings(
        profile_df, ReviewRules.for_profile(policy, records.spec.keys)
    )
    spec = _build_mock_spec(records, max_records)
    if n_entities is None:
        histogram_df = profile_df.where(
            (F.col("value_type") == RELATIONSHIP)
            & (F.col("value_string") == spec.entity_key)
        )
        n_entities = int(histogram_df.agg(F.sum("weight")).first()[0] or 0)
    return MockTable(profile_df, records.name, spec, seed).generate(n_entities)


def with_synthetic_keys(
    mock_df: DataFrame, records: Records, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add synthetic keys to ``generate_mock_rows`` output and conform it to the full schema of ``records``.

    Code written against the result also runs on the source table. The record key is unique, the entity key is
    constant per entity, and other keys and identifiers are random. None of them collides with a value in the
    source column. Excluded and derived columns are null.
    """
    spec, schema = records.spec, records.rows.schema
    key_columns = [
        name
        for name in schema.names
        if name in spec.keys or spec.value_type(name) == ID
    ]
    rng = RowRandom.keyed_on([ENTITY_NO, ROW_NO], seed).named(records.name)
    index_exprs = {spec.record_key: ENTITY_NO, spec.entity_key: ENTITY_NO}
    if spec.record_key and spec.entity_key:
        mock_df, index_exprs[spec.record_key] = (
            number_rows(mock_df, [], [ENTITY_NO, ROW_NO], "_number"),
            "(_number - 1)",
        )
    key_exprs = {}
    for name, key_space in find_unused_key_spaces(records.rows, key_columns).items():
        data_type = schema[name].dataType
        key_exprs[name] = (
            key_space.key(index_exprs[name], data_type)
            if name in index_exprs
            else key_space.random_key(rng.named(name), data_type)
        )
    return conform(
        mock_df.withColumns(as_columns(key_exprs)), schema, expect_missing=schema.names
    )


def _build_mock_spec(records: Records, max_records: int | None) -> MockSpec:
    """Build a spec with the profiled columns' source types. Dates use ``DateType``, as they are profiled by day."""
    columns = [
        StructField(
            column.name,
            (
                DateType()
                if records.spec.value_type(column.name) == DATE
                else column.dataType
            ),
        )
        for column in records.fields()
    ]
    entity_key = records.spec.entity_key
    return MockSpec(
        StructType(columns),
        max_records=max_records,
        entity_key=entity_key,
        one_record_each=not entity_key,
    )
