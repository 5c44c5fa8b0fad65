"""Helpers for running this package's Python code in Spark tasks on small Arrow batches.

Callables are broadcast, so a model is sent to each executor once and its caches are reused across tasks.
"""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import groupby
from operator import attrgetter
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablemimic.operators.skew import get_input_bytes
from tablemimic.sources.scratch import get_checkpoint_folder

# Maximum input size per Python call, unless a single row is larger. At this size the allocator reuses memory for
# temporary arrays instead of requesting it from the operating system for every slice.
SLICE_BYTES = 640 << 10

_OUTPUT_BATCH_ROWS = 4096
_LEAST_TASK_BYTES = 256 << 10
_SMALL_INPUT_BYTES_PER_CORE = 16 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def make_arrow_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap ``compute`` in a single-column Arrow UDF that returns one value per row."""
    broadcast_fn = _broadcast(spark, compute)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_fn.value, _split_batches(batches))

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches and return the rows it yields."""
    broadcast_fn = _broadcast(df.sparkSession, compute)
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _rows_to_batches(
            broadcast_fn.value(_split_batches(batches)), pa_schema
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_by: str,
    compute: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to an iterator over each group's sorted rows. Per-group overhead is only microseconds."""
    grouped = df.repartition(*keys).sortWithinPartitions(*keys, sort_by)
    return map_batches(grouped, partial(_apply_per_group, keys, compute), schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as named tuples, with list values converted to NumPy arrays."""
    row_type = None
    for batch in batches:
        row_type = row_type or namedtuple("Row", batch.schema.names)
        columns = (
            (
                c.to_numpy(zero_copy_only=False)
                if pa.types.is_list(c.type)
                else c.to_pylist()
            )
            for c in batch
        )
        yield from map(row_type, *columns)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input that has too few files to use the available cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    n_partitions = min(cores, math.ceil(input_bytes / _LEAST_TASK_BYTES))
    if input_bytes <= cores * _SMALL_INPUT_BYTES_PER_CORE and n_partitions > max(
        1, len(df.inputFiles())
    ):
        return df.repartition(n_partitions)
    return df


def _apply_per_group(
    keys: Sequence[str], compute: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for _, group in groupby(iter_rows(batches), attrgetter(*keys)):
        yield from compute(group)


def _split_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            yield from _split_batches(
                [batch.slice(0, len(batch) // 2), batch.slice(len(batch) // 2)]
            )
        elif len(batch):
            yield batch


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(buffer) >= _OUTPUT_BATCH_ROWS or buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _broadcast(spark: SparkSession, compute: Callable) -> Broadcast:
    """Broadcast ``compute`` after ensuring that current and future executors can import this library."""
    sc = spark.sparkContext
    if sc not in _contexts_with_library:
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files("tablemimic"), "tablemimic")
        zip_path = (
            get_checkpoint_folder(spark) / f"tablemimic-{uuid.uuid4().hex[:12]}.zip"
        )
        zip_path.create_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri())
        _contexts_with_library.add(sc)
    return sc.broadcast(compute)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
