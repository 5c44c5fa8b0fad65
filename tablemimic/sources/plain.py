"""Unversioned tables that any Parquet reader can open, for output consumed outside this library."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablemimic.sources.area import Area, encode_table_name
from tablemimic.sources.tables import Verifier


class PlainFolder(Area):
    """Stores each table as Parquet files directly in ``<folder>/<table>``.

    A table is written to a staging folder and then moved into place. Its previous files are moved to
    ``<folder>/_superseded``, which readers skip. Deleting them is left to the folder's retention policy.
    """

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        made_from: str = "",
        verify: Verifier | None = None,
    ) -> None:
        target = self.root / encode_table_name(name)
        unique_name = f"{encode_table_name(name)}-{uuid.uuid4().hex[:12]}"
        staging = self.root / "_drafts" / unique_name
        rows.write.partitionBy(*partition_by).parquet(staging.path)
        if verify:
            verify(self.spark.read.parquet(staging.path))
        if target.exists():
            target.move_to(self.root / "_superseded" / unique_name)
        staging.move_to(target)
