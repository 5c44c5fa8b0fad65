"""Predefined jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``embeddings``.

Each job applies one operator to a whole table and returns digests instead of large texts and token id arrays.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.llm import (
    exact_dedup,
    language,
    near_dedup,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    token_files,
)
from tablemimic.llm.documents import text_bytes
from tablemimic.llm.minhash import MinHash
from tablemimic.llm.sentence_pieces import PieceModel, round_trip
from tablemimic.llm.tasks import make_arrow_udf
from tablemimic.llm.tokens import ID_BYTES, DocumentEncoder, get_vocabulary_path
from tablemimic.llm.words import flat_bytes
from tablemimic.sources.scratch import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
N_SHARDS = 16


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(
        _read_table(spark, folder), MinHash(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return the position of each piece."""
    pieces = packing.tokenize_into_pieces(
        _read_table(spark, folder),
        DocumentEncoder(get_vocabulary_path(BYTE_VOCABULARY)),
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    doc_metadata = _read_table(spark, folder).select(
        "doc_id",
        sharding.text_group_key().alias("group"),
        sharding.text_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        doc_metadata, N_SHARDS, F.col("group"), F.col("size")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to seekable token files, then read them back and checksum the token ids."""
    corpus_path = create_scratch_folder(spark, "corpus").path
    token_files.write_tokens(
        _read_table(spark, folder),
        corpus_path,
        DocumentEncoder(get_vocabulary_path(BYTE_VOCABULARY)),
    )
    return (
        token_files.read_tokens(spark, corpus_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece ids, decode them, and return the token count and digests."""
    model = PieceModel.load(get_vocabulary_path(PIECE_VOCABULARY))
    digest_udf = make_arrow_udf(
        spark,
        _round_trip_digests,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    encoded = round_trip(_read_table(spark, folder).select("doc_id", "text"), model)
    return encoded.select(
        "doc_id", digest_udf(F.col("pieces")).alias("digests")
    ).select("doc_id", "digests.*")


def _round_trip_digests(pieces: pa.StructArray) -> pa.Array:
    """Return the token count and the SHA-256 digests of the comma-separated decimal ids and the decoded text."""
    (packed, bounds), decoded = map(flat_bytes, pieces.flatten())
    ids, bounds = packed.view("<u4"), bounds // ID_BYTES
    ids_csv, offsets = flat_bytes(
        _build_decimal_strings(1 << int(ids.max(initial=0)).bit_length()).take(ids)
    )
    columns = {
        "n_tokens": np.diff(bounds),
        "ids_sha256": [
            sha256(ids_csv[start:end][:-1]).hexdigest()
            for start, end in pairwise(offsets[bounds])
        ],
        "decoded_sha256": [
            sha256(decoded.values[start:end]).hexdigest()
            for start, end in pairwise(decoded.bounds)
        ],
    }
    return pa.record_batch(columns).to_struct_array()


@cache
def _build_decimal_strings(count: int) -> pa.Array:
    return pa.array([f"{number}," for number in range(count)], pa.large_string())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_table(spark, folder).withColumn("held_out", _in_fold(2, of=4))
    scored = language.identify_language(
        docs, language.train_language_model(docs.where("NOT held_out"))
    )
    return scored.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.rejected",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = _read_table(spark, folder, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents from training."""
    docs = _read_table(spark, folder)
    held_out = _in_fold(1, of=3)
    model = quality.train_quality_model(
        docs, _read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document and return counts and a digest of the pattern matches, plus a list of all spans."""
    pii_df = pii.find_personal_data(
        _read_table(spark, folder).select("doc_id", "text"), pii.default_model()
    )
    pattern_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def to_csv(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(to_csv(pattern_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, pii.PATTERN_KINDS),
        digest,
        to_csv(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and identify the one to keep in each group."""
    return exact_dedup.find_copies(_read_table(spark, folder))


def _read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
