"""Join keys for documents whose ids may be null or duplicated, and helpers to apply keep/drop decisions to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemimic.llm.key_filter import KeyBloomFilter
from tablemimic.sources.scratch import materialize


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def add_doc_keys(docs: DataFrame) -> DataFrame:
    """Select ``text`` as UTF-8 bytes and a non-null ``doc_key`` shared only by rows with the same id and text."""
    return docs.select(
        _build_doc_key(docs).alias("doc_key"), text_bytes().alias("text")
    )


def doc_sort_key() -> Column:
    """Build a sort key that orders rows by id, nulls last. Requires a ``doc_key`` and a unique ``row_no``."""
    doc_id = F.col("doc_key.doc_id")
    return F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), "row_no")


def hint_shuffle_hash(keys: DataFrame) -> DataFrame:
    """Mark ``keys`` as the build side of a shuffle hash join with the texts.

    It grows with the corpus, so it is never broadcast. Hashing it per partition avoids sorting the texts.
    """
    return keys.hint("shuffle_hash")


def fetch_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``texts`` to the materialized ``keys`` on ``doc_key``, using a Bloom filter to reduce the shuffle."""
    candidates = KeyBloomFilter(keys, keys["doc_key.doc_id"]).possible(
        texts, texts["doc_key.doc_id"]
    )
    return candidates.join(hint_shuffle_hash(keys), "doc_key")


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions``, which has a ``doc_key`` and ``kept`` flag per row. Preserves all columns."""
    keep_flags = decisions.groupBy("doc_key").agg(
        F.bool_and("kept").alias("all"), F.bool_or("kept").alias("one")
    )
    affected_keys = materialize(keep_flags.where(~F.col("all")), "dropped")
    bloom_filter = KeyBloomFilter(affected_keys, affected_keys["doc_key.doc_id"])
    doc_id = docs["doc_id"].cast("long")
    candidates = bloom_filter.possible(docs, doc_id)
    join_condition = _build_doc_key(docs) == affected_keys["doc_key"]
    unaffected_docs = bloom_filter.absent(docs, doc_id).union(
        candidates.join(hint_shuffle_hash(affected_keys), join_condition, "left_anti")
    )
    duplicate_keys = affected_keys.where("one")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = candidates.join(
        hint_shuffle_hash(duplicate_keys), join_condition, "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _build_doc_key(docs: DataFrame) -> Column:
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("version"),
    )
