"""Queries for the individual generation steps: weight bins and each sampling method in long format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.hospital import MAX_RECORDS
from tablemimic.operators import bins, draw_long
from tablemimic.operators.reshape import SLOTS, union_all
from tablemimic.operators.spine import ENTITY_NO, ROW_NO
from tablemimic.queries.inputs import Inputs
from tablemimic.schema import CATEGORICAL

_PATIENT_COLUMNS = ("table_name", f"{ENTITY_NO} AS patient_no")


def weight_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and cumulative bins for every categorical field of the reviewed profile."""
    categorical_df = (
        Inputs(spark, data_dir)
        .read("reviewed_profile")
        .where(F.col("value_type") == CATEGORICAL)
    )
    bins_df = bins.build_weight_bins(
        categorical_df, ["table_name", "field_name"], ["value_string"], with_ties=True
    )
    return bins_df.drop("bin_no", "n_bins")


def entity_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered row per requested patient in each table."""
    return (
        Inputs(spark, data_dir)
        .requested_patients(values_each=1)
        .selectExpr(*_PATIENT_COLUMNS)
    )


def generate_weighted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a value of every categorical, discrete and date field for each requested patient."""
    inputs = Inputs(spark, data_dir)
    sampled_df = draw_long.sample_weighted_values(
        inputs.requested_patients(values_each=500), inputs.read("released_profile")
    )
    return sampled_df.selectExpr(*_PATIENT_COLUMNS, "field_name", "value_type", *SLOTS)


def generate_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a value of every continuous field for each requested patient."""
    inputs = Inputs(spark, data_dir)
    patients_df = inputs.requested_patients(values_each=50)
    sampled_df = draw_long.sample_continuous_values(
        patients_df, inputs.read("released_profile")
    )
    return sampled_df.selectExpr(*_PATIENT_COLUMNS, "field_name", "value")


def generate_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate numbered records for each requested patient, sampling the record count from the profile."""
    inputs = Inputs(spark, data_dir)
    patients_df = inputs.requested_patients(values_each=10)
    records_df = draw_long.generate_entity_records(
        patients_df, inputs.read("released_profile"), MAX_RECORDS
    )
    return records_df.selectExpr(*_PATIENT_COLUMNS, ROW_NO)


def generate_patient_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sex and ethnicity for ten records per requested patient, and include the source distribution."""
    inputs = Inputs(spark, data_dir)
    patients_df = inputs.requested_patients(values_each=200)
    sampled_df = draw_long.sample_entity_categories(
        patients_df, inputs.read("released_profile"), n_records=10
    )
    return sampled_df.selectExpr(
        *_PATIENT_COLUMNS,
        ROW_NO,
        "field_name",
        "value_string_array",
        "weight_array",
        "value_string",
    )


def generate_patient_birth_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the birth month for ten records per requested patient, with occasional simulated recording errors."""
    inputs = Inputs(spark, data_dir)
    patients_df = inputs.requested_patients(values_each=100)
    sampled_df = draw_long.sample_entity_dates(
        patients_df, inputs.read("released_profile"), n_records=10
    )
    return sampled_df.selectExpr(
        *_PATIENT_COLUMNS,
        ROW_NO,
        "field_name",
        "true_value",
        "incidence",
        "value_string",
    )


def generate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all of the table family's identifiers for three records per requested patient."""
    inputs = Inputs(spark, data_dir)
    patients_df = inputs.requested_patients(values_each=100)

    def generate_family_ids(family: str) -> DataFrame:
        family_patients_df = patients_df.where(
            F.substring_index("table_name", "_", 1) == family
        )
        return draw_long.draw_ids(
            family_patients_df, inputs.dataset.mock_spec(family), n_records=3
        )

    ids_df = union_all(
        generate_family_ids(family.name) for family in inputs.dataset.families
    )
    return ids_df.selectExpr(*_PATIENT_COLUMNS, ROW_NO, "field_name", "id_value")
