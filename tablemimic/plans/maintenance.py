"""Idempotent deployment-time migrations for stored profiles and mock tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemimic.dataset import MOCK_PREFIX, Dataset
from tablemimic.errors import Refused
from tablemimic.layouts import compare_schemas
from tablemimic.operators.conform import conform
from tablemimic.operators.legacy import (
    ENTITY_DATE_FIELD,
    flatten_legacy_profile,
    is_legacy_schema,
)
from tablemimic.plans.parallel import run_in_parallel
from tablemimic.schema import DEMOGRAPHIC_DATE
from tablemimic.sources.profile_store import ProfileStore, validate_profile_schema
from tablemimic.sources.tables import Tables

log = logging.getLogger(__name__)

CREATED = "created"
MIGRATED = "migrated"
REPLACED = "replaced"
SKIPPED = "skipped"
UPGRADED = "upgraded"


def get_backup_table_name(store: ProfileStore) -> str:
    """Return the name of the table in the store's area that holds the legacy nested rows after an upgrade."""
    return f"{store.name}_nested_backup"


def upgrade_profile_store(store: ProfileStore, backup_table: str | None = None) -> str:
    """Back up and flatten a store that uses the legacy nested schema. Skip a store that is missing or already flat."""
    if not store.exists():
        return SKIPPED
    existing_df = store.area.read(store.name)
    if not is_legacy_schema(existing_df.schema):
        validate_profile_schema(existing_df, f"the store {store.name}")
        return SKIPPED
    store.area.replace(backup_table or get_backup_table_name(store), existing_df)
    store.rewrite(flatten_legacy_profile)
    if not store.read().where(F.col("value_type") == DEMOGRAPHIC_DATE).isEmpty():
        log.warning(
            "the former layout kept no values for %s; profile that field afresh",
            ENTITY_DATE_FIELD,
        )
    return UPGRADED


def init_profile_store(store: ProfileStore, replace: bool = False) -> str:
    """Ensure the store exists with the current schema. Existing rows are kept unless ``replace`` is set."""
    if store.exists() and not replace:
        return upgrade_profile_store(store)
    if store.exists() and is_legacy_schema(store.area.read(store.name).schema):
        upgrade_profile_store(store)
    action = REPLACED if store.exists() else CREATED
    store.clear()
    return action


def migrate_table(area: Tables, name: str, layout: StructType) -> str:
    """Rewrite a table with the ``layout`` schema, unless the table is missing or already matches it.

    The old data is retained until the new files are read back and pass schema and row count validation. It is then
    deleted if this run wrote it; otherwise ``prune`` lists it.
    """
    if not area.exists(name):
        return SKIPPED
    existing_df = area.read(name)
    if _has_layout(existing_df.schema, layout, area.partition_columns(name)):
        return SKIPPED
    n_rows = existing_df.count()

    def validate_migration(migrated_df: DataFrame) -> None:
        compare_schemas(migrated_df.schema, layout).require_same(
            f"the migrated table {name}"
        )
        if migrated_df.count() != n_rows:
            raise Refused(f"migrating {name} would change its number of rows")

    partition_by = [
        column for column in area.partition_columns(name) if column in layout.names
    ]
    area.rewrite(
        name,
        lambda df: conform(df, layout, strict=True),
        partition_by,
        validate_migration,
    )
    for path in area.prune(name):
        log.info("the backup of %s at %s is no longer needed", name, path)
    return MIGRATED


def _has_layout(
    schema: StructType, layout: StructType, partition_by: list[str]
) -> bool:
    """Return whether the schemas match, ignoring the position of partition columns, which a catalog lists last."""
    actual_names, expected_names = (
        [name for name in struct.names if name not in partition_by]
        for struct in (schema, layout)
    )
    return actual_names == expected_names and compare_schemas(schema, layout).same


def migrate_mock_tables(area: Tables, dataset: Dataset) -> dict[str, str]:
    """Migrate each of the dataset's stored mock tables to its family's schema and return the action taken per table."""
    prefixes = tuple(f"{MOCK_PREFIX}{family.name}_" for family in dataset.families)
    schemas = {
        n: dataset.layout(dataset.family_of(n).name)
        for n in area.tables()
        if n.startswith(prefixes)
    }
    return run_in_parallel(
        area.spark, schemas, lambda name: migrate_table(area, name, schemas[name])
    )
