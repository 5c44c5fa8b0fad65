"""A storage area is a folder of named Parquet tables that share the same access permissions.

Source records, draft profiles, released profiles, mock tables and user copies each have a separate area.

Replacing a table writes a new version folder next to the previous one, then commits it with a marker file::

    <area>/<table>/v000001/part-....parquet
    <area>/<table>/v000001/_table.json

Readers use the latest committed version, so an interrupted job leaves the table unchanged and a job can overwrite
a table it is reading. Each table supports one writer at a time. An externally delivered ``<area>/<table>.parquet``
is also readable, and serves as the table until it is first replaced. External Parquet files located directly in
``<area>/<table>`` are read-only.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemimic.errors import MissingTableError, Refused, SchemaMismatch
from tablemimic.functions.sql import Sql, ident
from tablemimic.layouts import compare_schemas
from tablemimic.sources.files import Location, own_folders
from tablemimic.sources.scratch import create_scratch_folder
from tablemimic.sources.tables import Tables, Verifier

_MARKER_FILE = "_table.json"
_PARQUET_SUFFIX = ".parquet"
_VERSION_PATTERN = re.compile(r"v[0-9]{6,}")
_SPLIT_COLUMN = "split_table_name"


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. ``made_from`` is a writer-supplied lineage tag that identifies its input."""

    folder: Location
    schema: StructType
    partition_by: Sequence[str]
    made_from: str


class Area(Tables):
    def __init__(self, spark: SparkSession, path: str) -> None:
        if not path:
            raise ValueError("an area needs a path")
        self.spark = spark
        self.root = Location(spark, str(path))

    def __str__(self) -> str:
        return self.root.path

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Area:
        """Create an empty storage area in this run's scratch space."""
        return cls(spark, create_scratch_folder(spark, label).path)

    def tables(self) -> list[str]:
        entries = (
            entry for entry in self.root.children() if not entry.startswith(("_", "."))
        )
        names = {
            _decode_table_name(entry.removesuffix(_PARQUET_SUFFIX)) for entry in entries
        }
        return sorted(name for name in names if self.exists(name))

    def exists(self, name: str) -> bool:
        return self._current_folder(name) is not None or self.delivered(name).exists()

    def current(self, name: str) -> TableVersion | None:
        """Return the table's latest committed version, or ``None`` if it has none."""
        folder = self._current_folder(name)
        if folder is None:
            return None
        marker = json.loads((folder / _MARKER_FILE).read_text())
        return TableVersion(
            folder,
            StructType.fromJson(marker["schema"]),
            marker["partition_by"],
            marker["made_from"],
        )

    def made_from(self, name: str) -> str | None:
        version = self.current(name)
        return version.made_from if version else None

    def delivered(self, name: str) -> Location:
        """Return the location for an unversioned table written by an external tool or a streaming file sink."""
        folder = self.root / encode_table_name(name)
        return (
            folder
            if _contains_data(folder)
            else self.root / (encode_table_name(name) + _PARQUET_SUFFIX)
        )

    def read(self, name: str) -> DataFrame:
        version = self.current(name)
        if version is not None:
            df = self.spark.read.schema(version.schema).parquet(version.folder.path)
            return (
                df.selectExpr(*map(ident, version.schema.names))
                if version.partition_by
                else df
            )
        if not self.delivered(name).exists():
            raise MissingTableError(f"there is no table {name} in {self.root.path}")
        return self.spark.read.parquet(self.delivered(name).path)

    def create(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> bool:
        if self.exists(name):
            return False
        _write_commit_marker(self._next_folder(name), schema, partition_by)
        return True

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: str = "",
        verify: Verifier | None = None,
    ) -> None:
        """Atomically overwrite the table's data and schema with ``rows``.

        ``verify`` receives the written data, read back with an inferred schema, and can raise to prevent the commit.
        """
        folder = self._next_folder(name)
        rows.write.partitionBy(*partition_by).parquet(folder.path)
        if verify:
            casts = {
                column: F.col(ident(column)).cast(rows.schema[column].dataType)
                for column in partition_by
            }
            has_files = any(
                not entry.startswith(("_", ".")) for entry in folder.children()
            )
            verify(
                self.spark.read.parquet(folder.path).withColumns(casts)
                if has_files
                else rows.limit(0)
            )
        _write_commit_marker(folder, rows.schema, partition_by, made_from)

    def rewrite(
        self,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        verify: Verifier | None = None,
    ) -> None:
        self.replace(name, transform(self.read(name)), partition_by, verify=verify)

    def partition_columns(self, name: str) -> list[str]:
        version = self.current(name)
        return list(version.partition_by) if version else []

    def replace_each(self, rows: DataFrame, table_name: Sql) -> list[str]:
        """Replace one table per value of ``table_name`` in a single pass over ``rows``, and return their names."""
        staging = own_folders.claim(self.root / f"_split-{uuid.uuid4().hex}")
        tagged_df = rows.withColumn(_SPLIT_COLUMN, F.hex(F.expr(table_name)))
        tagged_df.write.partitionBy(_SPLIT_COLUMN).parquet(staging.path)
        names = []
        for entry in staging.children():
            column, _, value = entry.partition("=")
            if column == _SPLIT_COLUMN:
                names.append(bytes.fromhex(value).decode())
                folder = self._next_folder(names[-1])
                (staging / entry).move_to(folder)
                _write_commit_marker(folder, rows.schema, ())
        own_folders.remove(staging)
        return sorted(names)

    def append(self, name: str, rows: DataFrame) -> None:
        writer, path = self._writer_into(name, rows)
        # With the default attempt ID, the commit would also pick up files left behind by a killed append.
        attempt_id = str(uuid.uuid4().int % 2**31)
        writer.mode("append").option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).parquet(path)

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        writer, path = self._writer_into(name, rows)
        if not self.current(name).partition_by:
            raise SchemaMismatch(f"table {name} has no partitions to replace")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )

    def prune(self, name: str) -> list[str]:
        current = self._current_folder(name)
        superseded = [folder for folder in self._folders(name) if folder != current]
        return [folder.path for folder in superseded if not own_folders.remove(folder)]

    def _writer_into(self, name: str, rows: DataFrame) -> tuple[DataFrameWriter, str]:
        version = self.current(name)
        if version is None:
            raise MissingTableError(
                f"there is no writable table {name} in {self.root.path}"
            )
        compare_schemas(rows.schema, version.schema).require_same(
            f"the rows for {name}"
        )
        aligned_df = rows.selectExpr(*map(ident, version.schema.names))
        return aligned_df.write.partitionBy(*version.partition_by), version.folder.path

    def _numbers(self, name: str) -> list[int]:
        entries = (self.root / encode_table_name(name)).children()
        return sorted(
            (int(entry[1:]) for entry in entries if _VERSION_PATTERN.fullmatch(entry)),
            reverse=True,
        )

    def _folder(self, name: str, version_number: int) -> Location:
        return self.root / encode_table_name(name) / f"v{version_number:06d}"

    def _folders(self, name: str) -> list[Location]:
        return [
            self._folder(name, version_number) for version_number in self._numbers(name)
        ]

    def _current_folder(self, name: str) -> Location | None:
        return next(
            (
                folder
                for folder in self._folders(name)
                if (folder / _MARKER_FILE).exists()
            ),
            None,
        )

    def _next_folder(self, name: str) -> Location:
        if _contains_data(self.root / encode_table_name(name)):
            raise Refused(
                f"the folder of table {name} holds another tool's files, so nothing is written into it"
            )
        return own_folders.claim(
            self._folder(name, max(self._numbers(name), default=0) + 1)
        )


def _contains_data(folder: Location) -> bool:
    return any(
        entry.endswith(_PARQUET_SUFFIX) or "=" in entry for entry in folder.children()
    )


def _write_commit_marker(
    folder: Location,
    schema: StructType,
    partition_by: Sequence[str],
    made_from: str = "",
) -> None:
    marker = {
        "schema": schema.jsonValue(),
        "partition_by": list(partition_by),
        "made_from": made_from,
    }
    (folder / _MARKER_FILE).create_text(json.dumps(marker))


def encode_table_name(table: str) -> str:
    """Escape a table name to prevent path traversal and hidden folders, since names can come from data."""
    if not table:
        raise ValueError("a table needs a name")
    return re.sub(
        r"^_|[^A-Za-z0-9_-]", lambda match: "~" + match.group().encode().hex("~"), table
    )


def _decode_table_name(folder: str) -> str:
    return unquote(folder.replace("~", "%"))
