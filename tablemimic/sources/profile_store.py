"""Profile storage, laid out so that a single table or field can be read without a full scan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.functions.sql import as_agg_columns
from tablemimic.layouts import compare_schemas
from tablemimic.schema import PROFILE_COLUMNS, PROFILE_SCHEMA
from tablemimic.sources.area import Area
from tablemimic.sources.scratch import materialize
from tablemimic.sources.small import create_small_df
from tablemimic.sources.tables import Tables

DEFAULT_PROFILE_TABLE = "profile"


def validate_profile_schema(
    profile: DataFrame, description: str = "the profile"
) -> DataFrame:
    """Return the profile in canonical column order, raising if its columns or types differ from ``PROFILE_SCHEMA``."""
    compare_schemas(profile.schema, PROFILE_SCHEMA).require_same(description)
    return profile.select(*PROFILE_COLUMNS)


@dataclass(frozen=True)
class ProfileStore:
    """A stored profile, partitioned by table and sorted by field.

    Partitioning by field as well would create thousands of small files.
    """

    area: Tables
    name: str = DEFAULT_PROFILE_TABLE

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> ProfileStore:
        """Return a store in this run's scratch space. It does not exist until the first write."""
        return cls(Area.scratch(spark, label))

    def exists(self) -> bool:
        return self.area.exists(self.name)

    def read(
        self, table_name: str | None = None, field_name: str | None = None
    ) -> DataFrame:
        profile = validate_profile_schema(
            self.area.read(self.name), f"the store {self.name}"
        )
        if self.area.partition_columns(self.name):
            # Spark reads an empty partition value back as null, and profiles have no null table names.
            profile = profile.fillna({"table_name": ""})
        for column, filter_value in (
            ("table_name", table_name),
            ("field_name", field_name),
        ):
            if filter_value is not None:
                profile = profile.where(F.col(column) == filter_value)
        return profile

    def fingerprint(self) -> str:
        """Return a fingerprint of the store's file metadata that also detects in-place overwrites by other tools."""
        metadata_df = (
            self.area.read(self.name)
            .select("_metadata.*")
            .select("file_name", "file_size", "file_modification_time")
        )
        digest = (
            metadata_df.distinct()
            .selectExpr("count(*)", "bit_xor(xxhash64(*))")
            .first()
        )
        return "/".join(map(str, digest))

    def contents(self) -> DataFrame:
        """Return the row count, distinct row count and total weight per table and field.

        Duplicate rows indicate that the same data was appended twice.
        """
        row_counts_df = self.read().groupBy(*PROFILE_COLUMNS).count()
        aggregations = as_agg_columns(
            n_rows="sum(count)",
            n_distinct="count(*)",
            total_weight="sum(weight * count)",
        )
        return row_counts_df.groupBy("table_name", "field_name").agg(*aggregations)

    def made_from(self) -> str | None:
        """Return the lineage tag recorded when the profile was last replaced."""
        return self.area.made_from(self.name)

    def replace(self, profile: DataFrame, made_from: str = "") -> None:
        """Overwrite the entire profile, rebalancing it to avoid small files."""
        self.area.replace(
            self.name, _rebalance_for_write(profile), ["table_name"], made_from
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the stored data, whatever its schema, and overwrite it with the resulting profile."""
        self.area.rewrite(
            self.name, lambda df: _rebalance_for_write(transform(df)), ["table_name"]
        )

    def copy_from(self, source: ProfileStore) -> None:
        self.replace(source.read(), made_from=source.fingerprint())

    def is_copy_of(self, source: ProfileStore) -> bool:
        return self.made_from() == source.fingerprint()

    def clear(self) -> None:
        self.area.replace(
            self.name,
            create_small_df(self.area.spark, [], PROFILE_SCHEMA),
            ["table_name"],
        )

    def append(self, profile: DataFrame) -> None:
        self.area.append(self.name, _rebalance_for_write(profile))

    def merge(self, profile: DataFrame) -> None:
        """Overwrite the partition of each table in ``profile``, leaving all other partitions unchanged.

        Partitions are replaced in full, so values that have since become too rare to publish are removed.
        """
        self.area.replace_partitions(self.name, _rebalance_for_write(profile))

    def put(self, table_name: str, profile: DataFrame) -> None:
        """Write one table's profile, creating the store if needed. An empty profile deletes that table's rows."""
        if not self.exists():
            self.replace(profile)
        elif (materialized_df := materialize(profile, "profile")).isEmpty():
            self.rewrite(
                lambda df: df.where(F.coalesce("table_name", F.lit("")) != table_name)
            )
        else:
            self.merge(materialized_df)

    def compact(self) -> None:
        """Compact the small files created by appends."""
        self.rewrite(lambda df: df)


def _rebalance_for_write(profile: DataFrame) -> DataFrame:
    # Unlike repartitioning, rebalancing splits a skewed table_name partition across several tasks.
    return (
        validate_profile_schema(profile)
        .hint("rebalance", "table_name")
        .sortWithinPartitions("table_name", "field_name")
    )
