"""The hospital dataset: inpatient episodes, outpatient appointments and emergency visits."""

from pyspark.sql import DataFrame

from tablemimic.dataset import Dataset, TableFamily
from tablemimic.operators.derive import (
    derive_age_in_years,
    derive_ages,
    derive_code_summaries,
    sort_across_columns,
    derive_short_codes,
)

PATIENT_KEY = "pseudo_id"
YEAR_COLUMN = "fyear"

# Maximum records per mock patient in the predefined queries, so that none reproduces the catch-all patient.
MAX_RECORDS = 10_000

# Episode date columns in chronological order, from the decision to admit to the discharge.
EPISODE_DATES = ("elecdate", "admidate", "epistart", "epiend", "disdate")

AGES_AT_ADMISSION = derive_ages(
    "admidate", "mydob", coded="startage", fractional="startage_calc"
)

ADMITTED = TableFamily(
    name="admitted",
    record_key="epikey",
    years=range(2001, 2021),
    derivations=[
        AGES_AT_ADMISSION
        | sort_across_columns(EPISODE_DATES)
        | derive_code_summaries("diag", slots=20)
        | derive_code_summaries("opertn", slots=24)
    ],
    ascending={"episode_dates": EPISODE_DATES},
)
OUTPATIENT = TableFamily(
    name="outpatient",
    record_key="attendkey",
    years=range(2003, 2021),
    derivations=[
        derive_age_in_years("apptage", "apptage_calc")
        | derive_code_summaries("diag", slots=12)
        | derive_code_summaries("opertn", slots=24)
    ],
)
EMERGENCY = TableFamily(
    name="emergency",
    record_key="aekey",
    years=range(2007, 2021),
    derivations=[
        derive_age_in_years("arrivalage", "arrivalage_calc")
        # These short codes also keep three characters, despite their names.
        | derive_short_codes("diag3", "diag2", slots=12)
        | derive_short_codes("treat3", "treat2", slots=12)
    ],
)


def hospital_dataset(field_specs: DataFrame) -> Dataset:
    return Dataset(
        [ADMITTED, OUTPATIENT, EMERGENCY], PATIENT_KEY, YEAR_COLUMN, field_specs
    )
