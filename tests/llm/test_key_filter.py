"""Test that the pre-join Bloom filter has no false negatives, and few false positives unless saturated."""

import pytest
from pyspark.sql import functions as F

from tablemimic.llm import key_filter
from tablemimic.llm.key_filter import KeyBloomFilter


def collect_numbers(df):
    return {number for number, in df.collect()}


@pytest.mark.parametrize(
    ("max_blocks", "most_in_vain"), [(key_filter.MAX_BLOCKS, 60), (2, 18_000)]
)
def test_splits_rows_into_disjoint_sets_without_false_negatives(
    spark, monkeypatch, max_blocks, most_in_vain
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).select(F.nullif("id", F.lit(0)).alias("words"))
    keys_df = df.where("words IS NULL OR words % 10 = 0")
    bloom_filter = KeyBloomFilter(keys_df, keys_df["words"])
    candidates = collect_numbers(bloom_filter.possible(df, df["words"]))
    absent = collect_numbers(bloom_filter.absent(df, df["words"]))
    assert (
        candidates >= collect_numbers(keys_df)
        and len(candidates) <= 2_000 + most_in_vain
    )
    assert not candidates & absent and len(candidates | absent) == 20_000


def test_empty_filter_reports_all_rows_absent(spark):
    df, keys_df = spark.range(5), spark.range(0)
    bloom_filter = KeyBloomFilter(keys_df, keys_df["id"])
    assert (
        bloom_filter.possible(df, df["id"]).isEmpty()
        and bloom_filter.absent(df, df["id"]).count() == 5
    )
