"""Infer the value types of columns in typed and untyped tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.functions.parsing import COMMON_DATE_FORMATS
from tablemimic.operators.classify import (
    inspect_columns,
    inspect_dates,
    inspect_numbers,
    inspect_sample,
    inspect_text,
    collect_value_types,
)
from tablemimic.operators.percentiles import explode_percentiles
from tablemimic.operators.profile import profile_fields
from tablemimic.operators.reshape import union_all
from tablemimic.operators.summaries import REPEATABLE_SUMMARIES
from tablemimic.queries.inputs import Inputs
from tablemimic.specs import Records, TableSpec

EXTRACT_IDENTIFIERS = ("pseudo_id", "attendkey", "token_person_id")


def _inspect_appointments(
    spark: SparkSession, data_dir: str, inspect_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return union_all(
        inspect_fn(inputs.read(name)).select(F.lit(name).alias("source_table"), "*")
        for name in ("outpatient_extract", "outpatient")
    )


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date columns in the typed and untyped appointment tables."""
    return _inspect_appointments(spark, data_dir, inspect_dates)


def detect_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns with non-numeric values in the untyped appointment table."""
    return inspect_text(Inputs(spark, data_dir).read("outpatient_extract"))


def detect_continuous_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect numeric columns that hold measurements rather than codes in the admission and emergency tables."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        inspect_numbers(inputs.read(name)).select(
            F.lit(name).alias("source_table"), "*"
        )
        for name in ("admitted", "emergency")
    )


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the value type of each column in the typed and untyped appointment tables from a full scan."""
    return _inspect_appointments(spark, data_dir, inspect_columns).select(
        "source_table", "field_name", "value_type"
    )


def classify_columns_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the value type of each column in the untyped appointment table from a 1% sample."""
    return inspect_sample(
        Inputs(spark, data_dir).read("outpatient_extract"), fraction=0.01
    ).selectExpr(
        "field_name",
        "n_rows AS sample_rows",
        "is_date AS has_date",
        "is_text AS has_text",
        "has_fraction",
        "many_values",
        "value_type",
    )


def classify_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the untyped appointment table using inferred value types, with one row per percentile."""
    extract_df = (
        Inputs(spark, data_dir).read("outpatient_extract").drop(*EXTRACT_IDENTIFIERS)
    )
    spec = TableSpec(
        value_types=collect_value_types(inspect_columns(extract_df)),
        date_formats=COMMON_DATE_FORMATS,
    )
    profile_df = profile_fields(
        Records(extract_df, "outpatient_extract", spec), summaries=REPEATABLE_SUMMARIES
    )
    return explode_percentiles(profile_df, "value_numeric_array").selectExpr(
        "field_name",
        "value_type",
        "value_string",
        "value_date",
        "percentile",
        "value AS value_numeric",
        "weight",
    )
