"""Quality checks of stored mock tables against the real data, their source profile and the generation rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemimic.hospital import EMERGENCY, MAX_RECORDS, PATIENT_KEY, YEAR_COLUMN
from tablemimic.operators import models, quality
from tablemimic.operators.reshape import union_all
from tablemimic.plans import publishing
from tablemimic.queries.inputs import Inputs
from tablemimic.schema import CATEGORICAL, DEMOGRAPHIC_CATEGORICAL
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.specs import Records

MOCK_PATIENT_PATTERN = "TEST[0-9a-zA-Z]{28}"
# Visit attributes that an acquaintance might know and could use to re-identify a patient.
QUASI_IDENTIFIERS = ("arrivaldate", "sex", "ethnos", "resgor")
ASSOCIATION_COLUMNS = (
    "aearrivalmode",
    "aeattenddisp",
    "aedepttype",
    "ethnos",
    "gortreat",
    "resgor",
    "sex",
)

_AMBULANCE = "aearrivalmode = '1'"
_MAJOR_UNIT = "aedepttype = '01'"
_ADMITTED = "aeattenddisp = '01'"

ADMISSION_FEATURES = {
    "ambulance": _AMBULANCE,
    "major_unit": _MAJOR_UNIT,
    "female": "sex = '2'",
    "over_four_hours": "depdur > 240",
}
# Sampling preserves marginal distributions, so detecting mock records relies on interactions between columns.
REALISM_FEATURES = {
    "treated_in_home_region": "resgor <=> gortreat",
    "treated_in_home_commissioning_region": "cr_residence <=> cr_treatment",
    "ambulance": _AMBULANCE,
    "major_unit": _MAJOR_UNIT,
    "admitted": _ADMITTED,
    "ambulance_to_major_unit": f"{_AMBULANCE} AND {_MAJOR_UNIT}",
    "admitted_from_ambulance": f"{_AMBULANCE} AND {_ADMITTED}",
    "admitted_from_major_unit": f"{_MAJOR_UNIT} AND {_ADMITTED}",
}


def _read_real_and_mock(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read("emergency"), inputs.read("mock_emergency")


def mock_fidelity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the mock and real distributions of each categorical column, per year."""
    inputs = Inputs(spark, data_dir)
    (real_df, mock_df), spec = _read_real_and_mock(inputs), inputs.dataset.table_spec(
        EMERGENCY.name
    )
    common_cols = [
        name
        for name in real_df.columns
        if name in mock_df.columns and name != YEAR_COLUMN
    ]
    categorical_cols = [
        name
        for name in common_cols
        if spec.value_type(name) in (CATEGORICAL, DEMOGRAPHIC_CATEGORICAL)
    ]
    report_df = quality.compute_mock_fidelity(
        real_df, mock_df, YEAR_COLUMN, categorical_cols
    )
    return report_df.select(
        YEAR_COLUMN,
        "field_name",
        "real_values",
        "mock_values",
        "distance",
        "unsupported_rows",
    )


def mock_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mock rows per year that contain a real identifier or match exactly one real visit on quasi-identifiers."""
    inputs = Inputs(spark, data_dir)
    real_df, mock_df = _read_real_and_mock(inputs)
    return quality.count_mock_leaks(
        mock_df,
        real_df,
        related=[inputs.read("admitted"), inputs.read("outpatient")],
        by=YEAR_COLUMN,
        entity_key=PATIENT_KEY,
        entity_pattern=MOCK_PATIENT_PATTERN,
        record_key=EMERGENCY.record_key,
        quasi_identifiers=QUASI_IDENTIFIERS,
    )


def field_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure associations among ``ASSOCIATION_COLUMNS`` in real and mock visits, expecting weaker ones in the mock data."""
    inputs = Inputs(spark, data_dir)
    combined_df = union_all(
        inputs.read(name).select(
            F.lit(name).alias("source_table"), *ASSOCIATION_COLUMNS
        )
        for name in ("emergency", "mock_emergency")
    )
    return quality.compute_field_association(
        combined_df, ASSOCIATION_COLUMNS, by=["source_table"]
    )


def model_transfer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train admission classifiers on real and on mock visits, then evaluate both on the latest year of real data."""
    real_df, mock_df = _read_real_and_mock(Inputs(spark, data_dir))
    is_latest_year = F.col(YEAR_COLUMN) == "2021"
    training_sets = {"real": real_df.where(~is_latest_year), "mock": mock_df}
    return models.evaluate_model_transfer(
        training_sets,
        real_df.where(is_latest_year),
        ADMISSION_FEATURES,
        label=_ADMITTED,
    )


def real_or_mock_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each visit in one year is mock, using a classifier trained on the previous year."""
    columns = [
        YEAR_COLUMN,
        "aekey",
        "cr_residence",
        "cr_treatment",
        *ASSOCIATION_COLUMNS,
    ]
    real_df, mock_df = _read_real_and_mock(Inputs(spark, data_dir))
    visits_df = union_all(
        df.select(F.lit(df is mock_df).alias("is_mock"), *columns)
        for df in (real_df, mock_df)
    )
    classifier = models.Classifier.train(
        visits_df.where(F.col(YEAR_COLUMN) == "1819"), REALISM_FEATURES, "is_mock"
    )
    test_df = visits_df.where(F.col(YEAR_COLUMN) == "1920")
    return test_df.selectExpr(
        "is_mock", "aekey", "resgor", "gortreat", f"{classifier.score} AS score"
    )


def _read_sampled_tables(inputs: Inputs) -> list[Records]:
    return [
        inputs.dataset.records(family.name, inputs.read(f"drawn_{family.name}"))
        for family in inputs.dataset.families
    ]


def mock_follows_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each family's sampled fields and per-patient record counts against the source profile."""
    inputs = Inputs(spark, data_dir)
    store = ProfileStore(inputs, "drawn_profile")
    return publishing.check_against_profile(
        _read_sampled_tables(inputs), store, inputs.dataset, MAX_RECORDS
    ).report


def check_mock_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mock rows with malformed IDs, incorrect derived values, unsorted dates or patients shared across tables."""
    inputs = Inputs(spark, data_dir)
    return publishing.check_rows(_read_sampled_tables(inputs), inputs.dataset).report
