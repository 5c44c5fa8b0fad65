"""Shared streaming utilities: file sources, triggers and exactly-once writes to multiple tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablemimic.errors import SchemaMismatch
from tablemimic.layouts import compare_schemas
from tablemimic.sources.area import Area
from tablemimic.sources.files import Location, own_folders


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files arriving under ``path`` as a stream. Use ``maxFilesPerTrigger`` to limit the micro-batch size."""
    if Location(spark, path).is_file():
        # Spark's file source requires a directory or a glob, so use a glob that matches only this file.
        directory, _, filename = path.rpartition("/")
        path = f"{directory or '.'}/{{{filename}}}"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming job.

    ``checkpoint`` is a shared directory for one job's progress and state, and is as sensitive as the job's input.
    ``every`` is the trigger interval, such as ``"5 minutes"``. If unset, the job processes available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def batch_label(self, batch_id: int) -> str:
        """Return a micro-batch label that is unique across jobs."""
        return f"{hashlib.sha256(self.checkpoint.rstrip('/').encode()).hexdigest()[:12]}-{batch_id}"

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        triggered_writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{self.checkpoint.rstrip('/')}/{name}"
        ).start()


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across Spark jobs and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def write_idempotent(df: DataFrame, output_dir: Location) -> None:
    """Write ``df`` to ``output_dir`` atomically, unless a previous attempt has already committed it."""
    if not output_dir.exists():
        staging_dir = Location(
            output_dir.spark, f"{output_dir.path}-{uuid.uuid4().hex[:12]}"
        )
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(own_folders.claim(output_dir))


def append_idempotent(area: Area, name: str, df: DataFrame, batch_label: str) -> None:
    """Append a micro-batch to an unpartitioned table, creating it if needed. Replays add no duplicates.

    Files are staged in a hidden per-batch directory and then moved. The directory remains as a commit marker.
    """
    if area.exists(name):
        compare_schemas(df.schema, area.read(name).schema).require_same(
            f"the rows for {name}"
        )
    if area.partition_columns(name):
        raise SchemaMismatch(f"a stream cannot append to the partitioned table {name}")
    version = area.current(name)
    table_dir = version.folder if version else area.delivered(name)
    batch_dir = table_dir / "_batches" / batch_label
    write_idempotent(df, batch_dir)
    for filename in batch_dir.children():
        if filename.startswith("part-"):
            (batch_dir / filename).move_to(table_dir / filename)


def append_to_tables(
    stream_df: DataFrame,
    split: Callable[[DataFrame], Mapping[str, DataFrame]],
    area: Area,
    config: StreamConfig,
) -> list[StreamingQuery]:
    """Cache each micro-batch and append its rows to the tables that ``split`` routes them to."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as cached_df:
            for name, table_df in split(cached_df).items():
                append_idempotent(area, name, table_df, config.batch_label(batch_id))

    return [config.start(stream_df.writeStream.foreachBatch(append_batch), "appends")]


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
