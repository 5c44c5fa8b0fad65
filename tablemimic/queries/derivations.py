"""Queries that apply the mock data post-processing derivations to real records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemimic.functions.codes import slot_column_names
from tablemimic.functions.sql import Sql, array_of
from tablemimic.hospital import AGES_AT_ADMISSION, EPISODE_DATES
from tablemimic.operators import derive
from tablemimic.queries.inputs import Inputs

WAITING_TIME_DERIVATIONS = (
    ("wait_minutes", "bigint(tretdur) - initdur"),
    ("wait_hours", "wait_minutes / 60"),
    ("triage_band", "triage_score"),
    ("wait_minutes", "if(wait_minutes < 0, 0, wait_minutes)"),
    ("long_wait", "wait_minutes > 240"),
)


def derive_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the coded and fractional age at each admission."""
    admissions_df = (
        Inputs(spark, data_dir).read("admitted").select("epikey", "admidate", "mydob")
    )
    return derive.apply_derivations(admissions_df, AGES_AT_ADMISSION)


def order_episode_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each episode's five dates in ascending order and flag reordered rows in ``changed``."""
    episodes_df = (
        Inputs(spark, data_dir)
        .read("admitted")
        .select("fyear", "epikey", *EPISODE_DATES)
    )
    dates_expr = array_of(EPISODE_DATES)
    sort_exprs = derive.sort_across_columns(EPISODE_DATES) | {"_before": dates_expr}
    return derive.apply_derivations(
        episodes_df, sort_exprs, {"changed": f"_before <> {dates_expr}"}
    ).drop("_before")


def carry_patient_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate sex and ethnicity from each patient's first appointment of the year to their others that year."""
    partition_cols = ["fyear", "pseudo_id"]
    order_cols = ["apptdate", "attendkey", "sex", "ethnos"]
    appointments_df = (
        Inputs(spark, data_dir).read("outpatient").select(*partition_cols, *order_cols)
    )
    columns = {"first_sex": "sex", "first_ethnos": "ethnos"}
    return derive.propagate_first_values(
        appointments_df, partition_cols, order_cols, columns
    ).select(*partition_cols, "attendkey", *columns)


def derive_columns_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emergency waiting times from a sequence of dependent derivations, one of which is skipped."""
    visits_df = (
        Inputs(spark, data_dir)
        .read("emergency")
        .select("fyear", "aekey", "initdur", "tretdur")
    )
    return derive.derive_in_order(visits_df, WAITING_TIME_DERIVATIONS).rows.drop(
        "initdur", "tretdur"
    )


def read_postprocessed(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Read a table family, apply all its derivations and conform the result to its full schema."""
    inputs = Inputs(spark, data_dir)
    return derive.finish(inputs.read(family), inputs.dataset.mock_spec(family))


def _slots(prefix: str, num_slots: int) -> Sql:
    return f"{array_of(slot_column_names(prefix, num_slots))} AS {prefix}"


def _code_summary_columns(prefix: str, num_slots: int) -> list[Sql]:
    return [
        _slots(f"{prefix}_3", num_slots),
        f"{prefix}_3_concat",
        f"{prefix}_4_concat",
        f"{prefix}_count",
    ]


def postprocess_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted dates, ages and code summaries for each episode."""
    columns = [
        "fyear",
        "epikey",
        "pseudo_id",
        "mydob",
        *EPISODE_DATES,
        "startage",
        "startage_calc",
    ]
    episodes_df = read_postprocessed(spark, data_dir, "admitted")
    return episodes_df.selectExpr(
        *columns,
        *_code_summary_columns("diag", 20),
        *_code_summary_columns("opertn", 24),
    )


def postprocess_outpatient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded age and code summaries for each appointment."""
    columns = [
        "fyear",
        "attendkey",
        "pseudo_id",
        "apptdate",
        "reqdate",
        "dnadate",
        "apptage",
        "apptage_calc",
    ]
    appointments_df = read_postprocessed(spark, data_dir, "outpatient")
    return appointments_df.selectExpr(
        *columns,
        *_code_summary_columns("diag", 12),
        *_code_summary_columns("opertn", 24),
    )


def postprocess_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded age and truncated diagnosis and treatment codes for each emergency visit."""
    columns = [
        "fyear",
        "aekey",
        "pseudo_id",
        "arrivaldate",
        "arrivalage",
        "arrivalage_calc",
    ]
    return read_postprocessed(spark, data_dir, "emergency").selectExpr(
        *columns, _slots("diag2", 12), _slots("treat2", 12)
    )
