"""The common interface for table storage backends."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Verifier = Callable[[DataFrame], None]
"""A callback that receives newly written data, read back from storage, and raises to reject it."""


class Tables(ABC):
    spark: SparkSession

    @abstractmethod
    def tables(self) -> list[str]:
        """Return all table names in sorted order."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table, raising ``MissingTableError`` if it does not exist."""

    @abstractmethod
    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: str = "",
    ) -> None:
        """Overwrite the table's data and schema with ``rows``. ``made_from`` is a lineage tag for the inputs."""

    @abstractmethod
    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""

    @abstractmethod
    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        verify: Verifier | None = None,
    ) -> None:
        """Rewrite a table by applying ``transform``. No data is lost on interruption or failed verification."""

    @abstractmethod
    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to an existing table with the same columns and types."""

    @abstractmethod
    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Overwrite only the partitions of an existing table that appear in ``rows``. This is idempotent."""

    @abstractmethod
    def partition_columns(self, name: str) -> list[str]:
        """Return the table's partition columns."""

    @abstractmethod
    def prune(self, name: str) -> list[str]:
        """Delete old table versions written by this run, and return those left to the backend's retention policy."""

    def made_from(self, name: str) -> str | None:
        """Return the lineage tag recorded when the table was last replaced, if the backend tracks lineage."""
        return None

    def count_rows(self, names: Sequence[str]) -> dict[str, int]:
        """Return the row count of each table, computed in a single job."""
        if not names:
            return {}
        tagged_dfs = (
            self.read(name).select(F.lit(name).alias("name")) for name in names
        )
        return dict.fromkeys(names, 0) | dict(
            reduce(DataFrame.union, tagged_dfs).groupBy("name").count().collect()
        )
