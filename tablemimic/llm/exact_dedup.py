"""Exact deduplication using composable polynomial fingerprints, verified byte by byte.

The hash treats a text's bytes as the coefficients of a polynomial. Shifting each chunk's hash by the number of bytes
that follow it and summing the results gives the hash of the whole text, so the chunks of a large document can be
hashed in parallel. Fingerprints only identify candidate groups, whose members are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemimic.llm.documents import (
    fetch_texts,
    filter_kept_docs,
    add_doc_keys,
    doc_sort_key,
)
from tablemimic.llm.tasks import (
    make_arrow_udf,
    map_batches,
    iter_rows,
    repartition_if_small,
)
from tablemimic.operators.skew import join_salted
from tablemimic.sources.scratch import materialize

WHITESPACE = b" \t\n\v\f\r"

_DOC_KEY_SCHEMA = "doc_key struct<doc_id: long, version: long>"
_LIMB_BITS = 31


@dataclass(frozen=True)
class Fingerprinter:
    """Computes polynomial hashes of texts. ``ignored`` holds the ASCII characters removed before comparison."""

    ignored: bytes = WHITESPACE
    chunk_bytes: int = 1 << 16
    base: int = 0x1B873593CC9E2D51
    modulus: int = (1 << 61) - 1

    def __post_init__(self) -> None:
        if not 0 < self.chunk_bytes <= 1 << 24 or not 1 < self.modulus < 1 << 62:
            raise ValueError(
                "chunks take 1 to 2**24 bytes, and the modulus must be below 2**62"
            )

    def shifted_hash(self, chunk: bytes, bytes_after: int = 0) -> int:
        """Return the contribution of ``chunk`` to the hash of a text in which ``bytes_after`` bytes follow it."""
        high, low = (
            self._power_limbs[:, self.chunk_bytes - len(chunk) :]
            @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return (
            ((high << _LIMB_BITS) + low)
            * pow(self.base, bytes_after, self.modulus)
            % self.modulus
        )

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return each normalised text's size and SHA-256, plus its hash if it fits in one chunk or else its chunks."""
        summaries = []
        for text in texts.to_pylist():
            content = text.translate(None, self.ignored)
            is_single_chunk = len(content) <= self.chunk_bytes
            hash_or_chunks = (
                (self.shifted_hash(content), None)
                if is_single_chunk
                else (None, list(self._chunks(content)))
            )
            summaries.append(
                (len(content), hashlib.sha256(content).digest(), *hash_or_chunks)
            )
        field_types = {
            "n_bytes": pa.int64(),
            "sha256": pa.binary(),
            "hash": pa.int64(),
            "chunks": pa.list_(pa.binary()),
        }
        return pa.array(summaries, pa.struct(field_types))

    def hash_chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_rows(batches):
            bytes_after = row.n_bytes - row.chunk_no * self.chunk_bytes - len(row.chunk)
            yield row.doc_key, self.shifted_hash(row.chunk, bytes_after)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_rows(batches):
            for chunk_no, chunk in enumerate(
                self._chunks(row.text.translate(None, self.ignored))
            ):
                yield row.doc_key, row.n_bytes, row.hash, chunk_no, chunk

    def _chunks(self, content: bytes) -> Iterator[bytes]:
        return (
            content[offset : offset + self.chunk_bytes]
            for offset in range(0, len(content), self.chunk_bytes)
        )

    @cached_property
    def _power_limbs(self) -> np.ndarray:
        """Descending powers of the base, split into high and low limbs so a chunk's dot product fits in 64 bits."""
        powers = accumulate(
            repeat(self.base, self.chunk_bytes - 1),
            lambda a, b: a * b % self.modulus,
            initial=1,
        )
        return np.stack(np.divmod(np.fromiter(powers, np.int64)[::-1], 1 << _LIMB_BITS))


def find_copies(
    docs: DataFrame, fingerprints: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Texts are duplicates if they are identical after removing the ignored characters; null is treated as empty. Each
    group keeps the text with the most code points, breaking ties by smallest id, nulls last. Repeated rows all count
    toward the group size, and at most one is kept. ``text_sha256`` identifies the normalised text in manifests and
    is not used for deduplication.
    """
    digest = F.lower(F.hex("sha256")).alias("text_sha256")
    return _find_verified_groups(docs, fingerprints).select(
        "doc_key.doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame, fingerprints: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, with all their columns."""
    return filter_kept_docs(docs, _find_verified_groups(docs, fingerprints))


def _find_verified_groups(docs: DataFrame, fingerprints: Fingerprinter) -> DataFrame:
    texts = add_doc_keys(docs)
    hashed_docs = _add_fingerprints(texts, fingerprints)
    candidate_groups = _select_canonical_rows(hashed_docs, ["n_bytes", "hash"])
    candidate_keys = materialize(
        candidate_groups.where("group_size > 1")
        .select("doc_key", "n_bytes", "hash")
        .distinct(),
        "suspects",
    )
    chunk_schema = (
        f"{_DOC_KEY_SCHEMA}, n_bytes long, hash long, chunk_no int, chunk binary"
    )
    chunks = map_batches(
        fetch_texts(texts, candidate_keys), fingerprints.cut, chunk_schema
    )
    # Min and max hold only two chunks in memory per group and are partially aggregated before the shuffle.
    comparisons = chunks.groupBy("n_bytes", "hash", "chunk_no").agg(
        (F.min("chunk") != F.max("chunk")).alias("differs")
    )
    collisions = materialize(comparisons.where("differs").drop("differs"), "collisions")
    if collisions.isEmpty():
        return candidate_groups
    resolved_docs = hashed_docs.join(
        _resolve_hash_collisions(chunks, collisions), "doc_key", "left"
    ).fillna({"variant": ""})
    return _select_canonical_rows(
        materialize(resolved_docs, "variants"), ["n_bytes", "hash", "variant"]
    )


def _add_fingerprints(texts: DataFrame, fingerprints: Fingerprinter) -> DataFrame:
    return_schema = "n_bytes long, sha256 binary, hash long, chunks array<binary>"
    summarise_udf = make_arrow_udf(
        texts.sparkSession, fingerprints.summarise, return_schema
    )
    n_chars = F.length(F.col("text").cast("string")).alias("n_chars")
    summaries = repartition_if_small(texts).select(
        "doc_key", n_chars, summarise_udf(F.col("text")).alias("summary")
    )
    numbered = summaries.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_key",
        "n_chars",
        "summary.*",
    )
    doc_summaries = materialize(numbered, "fingerprints")

    chunks = doc_summaries.select(
        "doc_key", "n_bytes", F.posexplode("chunks").alias("chunk_no", "chunk")
    ).distinct()
    chunk_hashes = map_batches(
        chunks, fingerprints.hash_chunks, f"{_DOC_KEY_SCHEMA}, term long"
    )
    hash_sum = F.sum(F.col("term").cast("decimal(38, 0)")) % fingerprints.modulus
    combined_hashes = materialize(
        chunk_hashes.groupBy("doc_key").agg(hash_sum.cast("long").alias("hash")),
        "combined",
    )
    multi_chunk_docs = (
        doc_summaries.where("hash IS NULL")
        .drop("hash")
        .join(combined_hashes, "doc_key")
    )
    return (
        doc_summaries.where("hash IS NOT NULL")
        .unionByName(multi_chunk_docs)
        .drop("chunks")
    )


def _select_canonical_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    best_row = F.min(F.struct(-F.col("n_chars"), doc_sort_key().alias("row")))["row"]
    duplicate_groups = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("size"), best_row.alias("keeper"))
        .where("size > 1")
    )
    canonical_row = F.coalesce("keeper", doc_sort_key())
    decisions = join_salted(
        df, materialize(duplicate_groups, "groups"), keys, "left"
    ).select(
        *df.columns,
        canonical_row["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical_row["row_no"] == F.col("row_no")).alias("kept"),
    )
    return materialize(decisions, "keepers")


def _resolve_hash_collisions(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Assign each document with a hash collision a ``variant`` that identifies its content in the differing chunks."""
    join_keys = collisions.columns
    differing_chunks = materialize(
        chunks.join(collisions, join_keys, "left_semi"), "disputes"
    )
    content_no = F.row_number().over(Window.partitionBy(*join_keys).orderBy("chunk"))
    content_ids = (
        differing_chunks.drop("doc_key")
        .distinct()
        .withColumn("content", F.concat_ws(":", "chunk_no", content_no))
    )
    labelled_chunks = join_salted(differing_chunks, content_ids, [*join_keys, "chunk"])
    return labelled_chunks.groupBy("doc_key").agg(
        F.array_join(F.sort_array(F.collect_set("content")), ",").alias("variant")
    )
