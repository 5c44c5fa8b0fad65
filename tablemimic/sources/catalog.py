"""Table storage backed by the Spark catalog, for teams that read from or publish to a metastore."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemimic.errors import MissingTableError
from tablemimic.functions.sql import ident, literal
from tablemimic.layouts import compare_schemas
from tablemimic.sources.small import collect_bounded, create_small_df
from tablemimic.sources.tables import Tables, Verifier

_BACKUP_SUFFIX = "_rewrite_backup"
_LINEAGE_PROPERTY = "tablemimic.made_from"


class Database(Tables):
    """A catalog database that can be used in place of a ``Area``.

    ``replace`` is atomic when ``table_format`` is transactional, but not for Parquet. Rewrites therefore read from
    a backup table, and reads fall back to that backup if an interrupted job has left the table missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str = "parquet",
        **writer_options: str,
    ) -> None:
        self.spark = spark
        self.name = name
        self._format = table_format
        self._options = writer_options

    def __str__(self) -> str:
        return self.name

    def tables(self) -> list[str]:
        table_rows = collect_bounded(
            "tables",
            self.spark.sql(f"SHOW TABLES IN {self.name}").where("NOT isTemporary"),
        )
        return sorted(
            {row.tableName.removesuffix(_BACKUP_SUFFIX) for row in table_rows}
        )

    def exists(self, name: str) -> bool:
        return self._has(name) or self._has(name + _BACKUP_SUFFIX)

    def read(self, name: str) -> DataFrame:
        if not self.exists(name):
            raise MissingTableError(
                f"there is no table {name} in the database {self.name}"
            )
        return self.spark.table(
            self._qualified(name if self._has(name) else name + _BACKUP_SUFFIX)
        )

    def save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        mode: str = "append",
    ) -> None:
        """Write ``rows`` to a table, creating it if needed. ``mode`` is a Spark save mode."""
        writer = rows.write.format(self._format).options(**self._options).mode(mode)
        writer.saveAsTable(
            self._qualified(name), partitionBy=list(partition_by) or None
        )

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> bool:
        if self.exists(name):
            return False
        self.save(
            name,
            create_small_df(self.spark, [], schema),
            partition_by,
            mode="errorifexists",
        )
        return True

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: str = "",
    ) -> None:
        self.save(name, rows, partition_by, mode="overwrite")
        if made_from:
            property_sql = f"{literal(_LINEAGE_PROPERTY)} = {literal(made_from)}"
            self.spark.sql(
                f"ALTER TABLE {self._qualified(name)} SET TBLPROPERTIES ({property_sql})"
            )

    def made_from(self, name: str) -> str | None:
        if not self._has(name):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._qualified(name)}").collect()
        ).get(_LINEAGE_PROPERTY)

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        verify: Verifier | None = None,
    ) -> None:
        backup_name = name + _BACKUP_SUFFIX
        # Fail before writing anything if the transform is incompatible with the table.
        transform(self.read(name))
        needs_backup = self._has(name)
        if needs_backup:
            self.replace(backup_name, self.read(name), self.partition_columns(name))
        backup_df = self.read(backup_name)
        backup_partition_columns = self.partition_columns(backup_name)
        try:
            self.replace(name, transform(backup_df), partition_by)
            if verify:
                verify(self.read(name))
        except Exception:
            self.replace(name, backup_df, backup_partition_columns)
            raise
        if needs_backup:
            self.spark.sql(f"DROP TABLE {self._qualified(backup_name)}")

    def prune(self, name: str) -> list[str]:
        return (
            [f"{self.name}.{name}{_BACKUP_SUFFIX}"]
            if self._has(name) and self._has(name + _BACKUP_SUFFIX)
            else []
        )

    def partition_columns(self, name: str) -> list[str]:
        columns = (
            self.spark.catalog.listColumns(self._qualified(name))
            if self._is_partitioned(name)
            else []
        )
        return [column.name for column in columns if column.isPartition]

    def insert(self, name: str, rows: DataFrame, overwrite: bool = False) -> None:
        """Append to or overwrite an existing table, preserving its definition and grants."""
        self._in_order_of(name, rows).write.insertInto(self._qualified(name), overwrite)

    def append(self, name: str, rows: DataFrame) -> None:
        self.insert(name, rows)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        rows, partition_by = self._in_order_of(name, rows), self.partition_columns(name)
        partition_key = F.struct(*map(ident, partition_by))
        partitions_df = rows.select(partition_key.alias("_replaced")).distinct()
        anti_join_args = (
            partitions_df,
            partition_key == F.col("_replaced"),
            "left_anti",
        )
        self.rewrite(
            name,
            lambda existing_df: existing_df.join(*anti_join_args).unionByName(rows),
            partition_by,
        )

    def _is_partitioned(self, name: str) -> bool:
        if not self._has(name):
            return False
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE {self._qualified(name)}"
        ).collect()
        return any(row.col_name.startswith("# Partition") for row in describe_rows)

    def _in_order_of(self, name: str, rows: DataFrame) -> DataFrame:
        target_schema = self.read(name).schema
        compare_schemas(rows.schema, target_schema).require_same(f"the rows for {name}")
        return rows.select(*map(ident, target_schema.names))

    def _has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{ident(name)}"
