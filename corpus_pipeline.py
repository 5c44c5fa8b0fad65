"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

The input folder must contain ``documents.parquet``, and ``TOKENIZER_DIR`` points to the vocabulary folder. Each stage
reads the full output of the previous stage and is materialized before the next one starts, so losing an executor
only loses its running tasks. With ``--work <folder>``, stage outputs are persisted there and an interrupted run
resumes after the last completed stage. Every stage except the last preserves its input columns. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.llm import exact_dedup, language, near_dedup, packing, pii
from tablemimic.llm.queries import BYTE_VOCABULARY
from tablemimic.llm.tokens import DocumentEncoder, get_vocabulary_path
from tablemimic.session import build_session
from tablemimic.sources.area import Area
from tablemimic.sources.scratch import clear_scratch, materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labeled rows, then drop texts with no letters or no clear language.

    This also drops null and empty texts. Rows with a null ``lang`` are excluded from training but still classified.
    """
    return language.drop_unidentified(docs, language.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are kept at most once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles, and keep the smallest id in each cluster.

    Texts with no words never match and are kept. Null ids sort last, and other identical rows are kept once.
    """
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    masked_df = pii.redact(docs, pii.default_model())
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2,048-token sequence.

    Only documents longer than a sequence are split. Null or empty text encodes to just the end-of-document token,
    and duplicate rows are each packed.
    """
    pieces_df = packing.tokenize_into_pieces(
        docs, DocumentEncoder(get_vocabulary_path(BYTE_VOCABULARY))
    )
    return packing.pack_pieces(pieces_df).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(source: str, work: Area) -> DataFrame:
    """Like ``run``, but persist each stage's output in ``work`` and skip stages whose input files are unchanged."""
    docs = work.spark.read.parquet(f"{source}/documents.parquet")
    for name, stage in STAGES:
        fingerprint = _fingerprint_files(docs)
        if work.made_from(name) != fingerprint:
            work.replace(name, stage(work.spark, docs, source), made_from=fingerprint)
        docs = work.read(name)
    return docs


def _fingerprint_files(df: DataFrame) -> str:
    files_df = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return str(files_df.agg(F.bit_xor(F.xxhash64(*files_df.columns))).first()[0])


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work",
        help="a shared folder that keeps each stage's table, so that a stopped run resumes",
    )
    args = parser.parse_args()
    spark = build_session()
    try:
        source, work = args.source, args.work
        pieces_df = (
            run_resumable(source, Area(spark, work)) if work else run(spark, source)
        )
        packing.assemble_sequences(pieces_df).write.parquet(args.target)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
