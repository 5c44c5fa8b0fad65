"""Small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "  leading and trailing  ",
    "tabs\tand\n\nlines \r\n and\u00a0 wide\u2003 spaces\u3000\n",
    "it's Ünïcödé, 漢字 and 😀\U00012000!",
    "<|endoftext|> <s> ▁mark\x00�",
    "a" * 5_000 + " " * 100 + "1" * 300,
]

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = """
    ids spans score language shard slot size group row rank piece start length offset sequence_id kept keep_id doc_key
    row_no hash node component digest version all one count _salt
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ID, text, any ``extra_schema`` fields and ``CONFLICTING_COLUMNS``."""
    docs_df = table(
        spark, f"doc_id long, text string{extra_schema and ', '}{extra_schema}", rows
    )
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    ).repartition(3)
