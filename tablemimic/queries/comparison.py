"""Compare the reviewed profile with the draft, and reported durations with calculated ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemimic.operators import compare, quality
from tablemimic.operators.reshape import SLOTS
from tablemimic.queries.inputs import Inputs
from tablemimic.schema import FIELD_KEYS


def _read_reviewed_and_draft(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("reviewed_profile"), inputs.read("draft_profile")


def diff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that appear only in the reviewed profile or only in the draft."""
    return compare.diff_tables(*_read_reviewed_and_draft(spark, data_dir)).differences


def diff_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return draft values that are not in the reviewed profile, ignoring weights."""
    reviewed_df, draft_df = _read_reviewed_and_draft(spark, data_dir)
    columns = [*FIELD_KEYS, *SLOTS, "value_string_array"]
    return compare.diff_subset(
        draft_df.select(*columns), reviewed_df.select(*columns)
    ).differences


def diff_tables_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profiles like ``diff_tables``, with a tolerance of 1/16 for numeric values and weights."""
    diff_df = compare.diff_tables_approx(
        *_read_reviewed_and_draft(spark, data_dir), tolerance=1 / 16
    ).differences
    renames = {
        "first_value_numeric": "first_numeric",
        "second_value_numeric": "second_numeric",
    }
    return diff_df.withColumn(
        "pair_no", diff_df.pair_no.cast("int")
    ).withColumnsRenamed(renames)


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes whose reported and calculated waiting times differ."""
    wait_times_df = (
        Inputs(spark, data_dir)
        .read("admitted")
        .select("fyear", "epikey", "elecdur", "elecdur_calc")
    )
    return compare.diff_columns(wait_times_df, "elecdur", "elecdur_calc").differences


def diff_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes whose calculated length of stay differs from the reported one by more than 25%."""
    stays_df = (
        Inputs(spark, data_dir)
        .read("admitted")
        .select("fyear", "epikey", "speldur", "speldur_calc")
    )
    return compare.diff_columns_approx(
        stays_df, "speldur", "speldur_calc", tolerance=0.25
    ).differences


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift in each categorical distribution between the reviewed profile and the draft."""
    return quality.compute_profile_drift(*_read_reviewed_and_draft(spark, data_dir))
