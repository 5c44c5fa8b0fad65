"""Store a tokenized corpus as seekable Zstandard files that executors read and write directly.

    <folder>/tokens/*.zst    Documents sorted by ascending ID; see ``seekable`` for the format
    <folder>/index           Parquet: each document's ``doc_id``, ``file``, ``position`` and ``n_tokens``
    <folder>/files           Parquet: each ``file`` and its global token offset, ``start``; written last

Each task attempt writes uniquely named files, and only those listed in the committed index belong to the corpus.
A lost executor can therefore leave orphaned files behind, but cannot corrupt the corpus.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemimic.functions.sql import array_literal, count_below
from tablemimic.llm.documents import add_doc_keys
from tablemimic.llm.seekable import (
    DocumentFrames,
    TokenReader,
    TokenWriter,
    compress,
    id_width,
)
from tablemimic.llm.tasks import (
    map_batches,
    map_groups,
    iter_rows,
    repartition_if_small,
)
from tablemimic.llm.tokens import DocumentEncoder
from tablemimic.operators.skew import get_input_bytes
from tablemimic.sources.files import Location

# Roll over to a new file once the token count or the document count reaches its limit.
FILE_TOKENS = 1 << 28
MAX_DOCUMENTS_PER_FILE = 1 << 20

_FRAMES_SCHEMA = (
    "doc_id long, version long, n_tokens long, content binary, entries binary"
)
_INDEX_SCHEMA = "doc_id long, file string, position int, n_tokens long"
_FILES_SCHEMA = "file string, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_LEAST_TASK_BYTES = 256 << 10
_SAMPLED_IDS_PER_TASK = 50
_STREAM_BUFFER_BYTES = 4 << 20
_LOOKUP_BUFFER_BYTES = 16 << 10


def write_tokens(docs: DataFrame, folder: str, encoder: DocumentEncoder) -> None:
    """Tokenize ``docs`` and write them to a new ``folder``, which both Spark and PyArrow must be able to access.

    Every row becomes a document; null or empty text produces only the end token. Null document IDs sort first, and
    rows with duplicate IDs are written consecutively in a deterministic order. Empty input produces no token files.
    """
    spark = docs.sparkSession
    root = Location(docs.sparkSession, folder)
    texts = add_doc_keys(docs).select("doc_key.*", "text")
    width = id_width(encoder.largest_id)
    # Compress documents on the map side so that only their compressed frames are shuffled.
    frames_df = map_batches(
        repartition_if_small(texts),
        partial(_compress_documents, encoder, width),
        _FRAMES_SCHEMA,
    )
    sorted_df = frames_df.repartitionById(
        *_plan_range_partitions(texts)
    ).sortWithinPartitions("doc_id", "version")
    write_partition = partial(_write_files, (root / "tokens").uri(), width, FILE_TOKENS)
    map_batches(sorted_df, write_partition, _INDEX_SCHEMA).write.parquet(
        (root / "index").path
    )

    files_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet((root / "index").path)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n"))
    )
    start = F.sum("n").over(Window.orderBy("file")) - F.col("n")
    files_df.select("file", start.alias("start")).write.parquet((root / "files").path)


def read_tokens(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all tokenized documents, or only those listed in ``wanted.doc_id``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` (little-endian 32-bit token
    IDs). Only the frames of the returned documents are decompressed, and each is verified against its checksum.
    """
    root = Location(spark, folder)
    files_df = spark.read.schema(_FILES_SCHEMA).parquet((root / "files").path)
    tokens_uri = (root / "tokens").uri()
    if wanted is None:
        return map_batches(
            files_df.repartition(max(1, files_df.count())),
            partial(_read_files, tokens_uri),
            _DOCUMENTS_SCHEMA,
        )
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet((root / "index").path)
    matched_df = index_df.join(
        wanted.select("doc_id").distinct(), "doc_id", "left_semi"
    ).join(files_df, "file")
    return map_groups(
        matched_df,
        ["file"],
        "position",
        partial(_read_positions, tokens_uri),
        _DOCUMENTS_SCHEMA,
    )


def _plan_range_partitions(texts: DataFrame) -> tuple[int, Column]:
    """Return the partition count and an expression that maps ``doc_id`` to its range partition.

    This avoids ``repartitionByRange``, whose sampling pass would tokenize the documents a second time.
    """
    spark = texts.sparkSession
    input_bytes = get_input_bytes(texts)
    n_rows = texts.count()
    tasks_by_size = (
        input_bytes
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    tasks_by_parallelism = min(
        spark.sparkContext.defaultParallelism, input_bytes // _LEAST_TASK_BYTES
    )
    n_tasks = max(1, min(n_rows, max(tasks_by_size, tasks_by_parallelism)))
    sample_df = (
        texts.select("doc_id")
        .dropna()
        .sample(min(1.0, _SAMPLED_IDS_PER_TASK * n_tasks / max(1, n_rows)), seed=0)
    )
    sampled_ids = np.sort(sample_df.toArrow()["doc_id"].to_numpy())
    bounds = [
        int(chunk[-1])
        for chunk in np.array_split(sampled_ids, n_tasks)[:-1]
        if len(chunk)
    ]
    return len(bounds) + 1, F.expr(
        count_below(array_literal(bounds, "bigint"), "doc_id", len(bounds))
    )


def _compress_documents(
    encoder: DocumentEncoder, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor()
    for batch in batches:
        for doc_key, encoded in zip(
            iter_rows([batch.drop_columns("text")]), encoder.encode(batch["text"])
        ):
            token_ids = np.frombuffer(encoded, "<u4")
            yield *doc_key, len(token_ids), *compress(token_ids, width, compressor)


def _write_files(
    folder: str, width: int, file_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    documents = iter_rows(batches)
    for file_index, first_row in enumerate(documents):
        file_name = f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.zst"
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=_STREAM_BUFFER_BYTES
        ) as stream:
            writer, tokens_written = TokenWriter(stream, width), 0
            for position, row in enumerate(chain([first_row], documents)):
                writer.add(row.doc_id, DocumentFrames(row.content, row.entries))
                tokens_written += row.n_tokens
                yield row.doc_id, file_name, position, row.n_tokens
                if (
                    tokens_written >= file_tokens
                    or position + 1 >= MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()


def _read_files(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for row in iter_rows(batches):
        yield from _read_documents(f"{folder}/{row.file}", row.start, None)


def _read_positions(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    first_row = next(rows)
    return _read_documents(
        f"{folder}/{first_row.file}",
        first_row.start,
        (row.position for row in chain([first_row], rows)),
    )


def _read_documents(
    uri: str, start: int, positions: Iterable[int] | None
) -> Iterator[tuple]:
    fs, path = _resolve_file_system(uri)
    buffer_size = _STREAM_BUFFER_BYTES if positions is None else _LOOKUP_BUFFER_BYTES
    with io.BufferedReader(fs.open_input_file(path), buffer_size) as stream:
        reader = TokenReader(stream)
        for position in range(len(reader.doc_ids)) if positions is None else positions:
            token_ids = reader.read(position)
            yield reader.doc_ids[position], start + int(reader.starts[position]), len(
                token_ids
            ), token_ids.astype("<u4").tobytes()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
