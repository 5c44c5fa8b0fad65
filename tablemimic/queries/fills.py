"""Queries that generate deterministic pseudorandom columns for the keys of existing tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.functions.strings import TextSpec, get_alphabet
from tablemimic.operators import fill
from tablemimic.queries.inputs import Inputs

TEXT_SHAPES = {
    "any_letters": TextSpec(get_alphabet("letters")),
    "eight_digits": TextSpec(get_alphabet("digits"), 8, 8),
    "custom_code": TextSpec("acgt", 12, 12),
    "marked_code": TextSpec(
        get_alphabet("uppercase"), 5, 8, include="-#", exclude="IO"
    ),
}
TEXT_PATTERNS = {
    "mock_id": r"TEST[0-9a-zA-Z]{28}",
    "branch_code": r"^(AB|CDE)-\d{2,4}$",
    "class_code": r"[^AEIOU]\s\w\D",
    "echo_code": r"([a-z]{3})=\1",
    "repeat_code": r"(ab){2}c*",
    "free_text": r".{1,5}",
    "ahead_code": r"foo(?=bar)",
}


def _fill_appointments(
    spark: SparkSession, data_dir: str, generators: Mapping[str, fill.ColumnGenerator]
) -> DataFrame:
    return fill.fill_columns(
        Inputs(spark, data_dir).distinct_keys("outpatient", "attendkey"),
        ["attendkey"],
        generators,
    )


def fill_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a priority and an attendance flag for each appointment by weighted sampling."""
    generators = {
        "mock_priority": fill.weighted_choice(
            {"routine": 3, "soon": 2, "urgent": 1, "unused": 0}
        ),
        "mock_attended": fill.weighted_choice({1: 0.9, 0: 0.1}),
    }
    return _fill_appointments(spark, data_dir, generators)


def fill_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a specialty for each appointment uniformly from the distinct specialties in the data."""
    outpatient_df = Inputs(spark, data_dir).read("outpatient")
    keys_df = outpatient_df.select("attendkey").dropna().distinct()
    return fill.fill_from_column(
        keys_df, ["attendkey"], "mock_mainspef", outpatient_df, "mainspef"
    )


def fill_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each episode, sample an offset of -3 to 3 days and a day within its duration."""
    grouped_episodes = (
        Inputs(spark, data_dir)
        .read("admitted")
        .dropna(subset="epikey")
        .groupBy("epikey")
    )
    generators = {
        "shift_days": fill.uniform_integer(-3, 3),
        "event_day": fill.uniform_integer(0, "max_epidur"),
    }
    return fill.fill_columns(
        grouped_episodes.agg(F.max("epidur").alias("max_epidur")),
        ["epikey"],
        generators,
    )


def fill_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one random string per spec in ``TEXT_SHAPES`` for each appointment."""
    return _fill_appointments(
        spark,
        data_dir,
        {name: fill.text_from_shape(spec) for name, spec in TEXT_SHAPES.items()},
    )


def fill_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one matching string per regex in ``TEXT_PATTERNS`` for each appointment."""
    return _fill_appointments(
        spark,
        data_dir,
        {
            name: fill.text_from_pattern(pattern)
            for name, pattern in TEXT_PATTERNS.items()
        },
    )
