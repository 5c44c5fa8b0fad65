"""DuckDB SQL for the expected output of the streaming jobs once all available input is processed."""

from tablemimic.queries import review_sql
from tablemimic.queries.profiling_sql import RECORDS_PER_PATIENT, value_weights
from tablemimic.queries.shared_sql import (
    parse_leading_date_sql,
    union_all_sql,
    parse_integer_sql,
)

APPOINTMENT_VALUE_WEIGHTS = f"""
    SELECT table_name, field_name, value_type, value_string, value_numeric, value_date, weight
    FROM ({union_all_sql(value_weights(value_type, ["outpatient"]) for value_type in ("CATEGORICAL", "DISCRETE", "DATE"))})"""

APPOINTMENTS_PER_PATIENT = f"""
    SELECT table_name, n_records, weight FROM ({RECORDS_PER_PATIENT}) WHERE field_name = 'attendkey'"""


def _any_condition_sql(conditions: dict[str, str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions.values())


def _has_rare_string_match_sql(condition: str) -> str:
    matches_expr = f"[1 FOR value IN {review_sql.STRING_VALUES} IF length(value) > 5 AND ({condition})]"
    return f"{review_sql.IS_RARE} AND len({matches_expr}) > 0"


SCREENING_OUTCOMES = f"""
    SELECT table_name,
        CASE WHEN {review_sql.IS_INVALID_WEIGHT} THEN 'check_disclosure_controls'
             WHEN {review_sql.IS_BANNED} THEN 'check_banned_fields'
             WHEN {_any_condition_sql(review_sql.KEY_VIOLATION_CONDITIONS)} THEN 'check_key_fields'
             WHEN {_has_rare_string_match_sql(review_sql.IS_HEALTH_NUMBER)} THEN 'scan_health_numbers'
             WHEN {_has_rare_string_match_sql(_any_condition_sql(review_sql.CONTACT_CONDITIONS))} THEN 'scan_contact_details'
             ELSE 'passed' END AS outcome,
        count(*) AS n_rows
    FROM draft_profile GROUP BY 1, 2"""

_CAST_EXPRESSIONS = {
    "fyear": "e.fyear",
    "partyear": parse_integer_sql("e.partyear", "INT"),
    "pseudo_id": "e.pseudo_id",
    "attendkey": parse_integer_sql("e.attendkey", "BIGINT"),
    "apptage": parse_integer_sql("e.apptage", "INT"),
    "apptdate": parse_leading_date_sql("e.apptdate"),
    "reqdate": parse_leading_date_sql("e.reqdate"),
    "dnadate": parse_leading_date_sql("e.dnadate"),
    "waitdays": parse_integer_sql("e.waitdays", "INT"),
    "waiting": parse_integer_sql("e.waiting", "BIGINT"),
}
_FAILED_CAST_FIELDS = ", ".join(
    f"CASE WHEN e.{name} IS NOT NULL AND ({cast_expr}) IS NULL THEN '{name}' END"
    for name, cast_expr in sorted(_CAST_EXPRESSIONS.items())
)

TYPED_APPOINTMENTS = f"""
    SELECT {", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _CAST_EXPRESSIONS.items())},
        concat_ws(',', {_FAILED_CAST_FIELDS}) AS bad_fields, bad_fields <> '' AS quarantined
    FROM outpatient_extract e"""
