"""DuckDB SQL equivalents of the derivation queries."""

from tablemimic.queries.shared_sql import FAMILY_KEYS, unpivot_sql, union_all_sql

_DATE_COLUMNS = ("elecdate", "admidate", "epistart", "epiend", "disdate")
_DATE_LIST = f"[{', '.join(f'a.{name}' for name in _DATE_COLUMNS)}]"
_SORTED_DATES = f"list_sort({_DATE_LIST}, 'ASC', 'NULLS LAST')"
_SORTED_DATE_COLUMNS = ", ".join(
    f"{_SORTED_DATES}[{index}] AS {name}" for index, name in enumerate(_DATE_COLUMNS, 1)
)

_INFANT_AGE_FRACTIONS = "[0.002, 0.010, 0.048, 0.167, 0.375, 0.625, 0.875]::DOUBLE[]"
_AGE_EXPRESSIONS = f"""
    CASE WHEN days < 365 THEN 7000 + band WHEN days >= 43800 THEN 120 ELSE round(days / 365) END::INT AS startage,
    CASE WHEN days < 365 THEN ({_INFANT_AGE_FRACTIONS})[band] WHEN days >= 43800 THEN 120 ELSE days / 365 END AS startage_calc"""


def _with_age_bands_sql(relation: str) -> str:
    return f"""(
        SELECT *, 1 + len([last FOR last IN [0, 6, 28, 90, 181, 272, 364] IF days > last]) AS band
        FROM (SELECT *, CASE WHEN regexp_full_match(mydob, '(0[1-9]|1[0-2])[0-9]{{4}}')
                        THEN admidate - make_date(mydob[3:6]::INT, mydob[1:2]::INT, 1) END AS days
              FROM {relation})) a"""


def _slots(prefix: str, num_slots: int, template: str = "{}") -> str:
    return f"[{', '.join(template.format(f'{prefix}_{slot:02d}') for slot in range(1, num_slots + 1))}]"


def _code_summary_columns_sql(prefix: str, num_slots: int) -> str:
    full_codes = _slots(f"{prefix}_4", num_slots)
    truncated_codes = _slots(f"{prefix}_4", num_slots, "left({}, 3)")
    return f"""
        {truncated_codes} AS {prefix}_3,
        rtrim(array_to_string([coalesce(code, '') FOR code IN {truncated_codes}], ','), ',') AS {prefix}_3_concat,
        rtrim(array_to_string([coalesce(code, '') FOR code IN {full_codes}], ','), ',') AS {prefix}_4_concat,
        nullif(len([code FOR code IN {full_codes} IF code NOT IN ('&', '-')]), 0)::INT AS {prefix}_count"""


def decode_age_sql(age_col: str) -> str:
    return f"CASE WHEN {age_col} BETWEEN 7001 AND 7007 THEN ({_INFANT_AGE_FRACTIONS})[{age_col} - 7000] ELSE {age_col} END"


AGES_AT_ADMISSION = f"SELECT epikey, admidate, mydob, {_AGE_EXPRESSIONS} FROM {_with_age_bands_sql('admitted')}"

ORDERED_EPISODE_DATES = f"""
    SELECT fyear, epikey, {_SORTED_DATE_COLUMNS}, {_SORTED_DATES} IS DISTINCT FROM {_DATE_LIST} AS changed FROM admitted a"""

FINALIZED_EPISODES = f"""
    SELECT fyear, epikey, pseudo_id, mydob, {_SORTED_DATE_COLUMNS}, {_AGE_EXPRESSIONS},
        {_code_summary_columns_sql("diag", 20)}, {_code_summary_columns_sql("opertn", 24)}
    FROM {_with_age_bands_sql('admitted')}"""

FINALIZED_APPOINTMENTS = f"""
    SELECT fyear, attendkey, pseudo_id, apptdate, reqdate, dnadate, apptage, {decode_age_sql("apptage")} AS apptage_calc,
        {_code_summary_columns_sql("diag", 12)}, {_code_summary_columns_sql("opertn", 24)}
    FROM outpatient"""

FINALIZED_VISITS = f"""
    SELECT fyear, aekey, pseudo_id, arrivaldate, arrivalage, {decode_age_sql("arrivalage")} AS arrivalage_calc,
        {_slots("diag3", 12, "left({}, 3)")} AS diag2, {_slots("treat3", 12, "left({}, 3)")} AS treat2
    FROM emergency"""

FIRST_PATIENT_VALUES = """
    SELECT fyear, pseudo_id, attendkey,
        CASE WHEN pseudo_id IS NULL THEN sex ELSE first_value(sex) OVER patient END AS first_sex,
        CASE WHEN pseudo_id IS NULL THEN ethnos ELSE first_value(ethnos) OVER patient END AS first_ethnos
    FROM outpatient
    WINDOW patient AS (PARTITION BY fyear, pseudo_id
                       ORDER BY apptdate NULLS LAST, attendkey NULLS LAST, sex NULLS LAST, ethnos NULLS LAST)"""

WAITING_TIMES = """
    SELECT fyear, aekey, CASE WHEN wait < 0 THEN 0 ELSE wait END AS wait_minutes, wait / 60 AS wait_hours,
        wait > 240 AS long_wait
    FROM (SELECT fyear, aekey, tretdur::BIGINT - initdur AS wait FROM emergency)"""


def _build_code_summary_checks(prefix: str, num_slots: int) -> dict[str, str]:
    checks = {
        f"{prefix}_3_{slot:02d}": f"due.{prefix}_3[{slot}]"
        for slot in range(1, num_slots + 1)
    }
    return checks | {
        f"{prefix}_{suffix}": f"due.{prefix}_{suffix}"
        for suffix in ("3_concat", "4_concat", "count")
    }


def _derived_rule_checks_sql(
    family: str, expected_columns_sql: str, checks: dict[str, str]
) -> str:
    predicates = ", ".join(
        f"d.{name} IS NOT DISTINCT FROM {expected}" for name, expected in checks.items()
    )
    return f"""
        SELECT '{family}_' || fyear AS table_name, 'derived' AS rule,
            unnest({list(checks)}) AS field_name, unnest([{predicates}]) AS holds
        FROM (SELECT d, fyear, {expected_columns_sql} FROM drawn_{family} d) due"""


_PATIENT_ROWS = union_all_sql(
    f"SELECT '{family}_' || fyear AS table_name, pseudo_id FROM drawn_{family}"
    for family in FAMILY_KEYS
)
_CANDIDATE_ADMISSIONS = f"""(
    SELECT * EXCLUDE (dates), unnest(dates) AS admidate
    FROM (SELECT row_number() OVER () AS row_no, fyear, mydob, startage AS coded, startage_calc AS years,
              {_DATE_LIST} AS dates
          FROM drawn_admitted a))"""
_RULE_OUTCOMES = [
    *(f"""SELECT table_name, 'id_shape' AS rule, field_name, regexp_full_match(
                CASE WHEN data_type = 'bigint' THEN repeat('0', id_pattern[7:8]::INT - length(value)) ELSE '' END
                || value, id_pattern) AS holds
            FROM ({unpivot_sql(f"drawn_{family}", f"'{family}_' || fyear AS table_name")}) JOIN field_specs USING (field_name)
            WHERE value_type = 'ID'""" for family in FAMILY_KEYS),
    _derived_rule_checks_sql(
        "admitted",
        f"{_code_summary_columns_sql('diag', 20)}, {_code_summary_columns_sql('opertn', 24)}",
        _build_code_summary_checks("diag", 20)
        | _build_code_summary_checks("opertn", 24),
    ),
    _derived_rule_checks_sql(
        "outpatient",
        f"{_code_summary_columns_sql('diag', 12)}, {_code_summary_columns_sql('opertn', 24)}, {decode_age_sql('apptage')} AS age",
        _build_code_summary_checks("diag", 12)
        | _build_code_summary_checks("opertn", 24)
        | {"apptage_calc": "age"},
    ),
    _derived_rule_checks_sql(
        "emergency",
        f"{decode_age_sql('arrivalage')} AS age",
        {
            f"{prefix}2_{slot:02d}": f"left(d.{prefix}3_{slot:02d}, 3)"
            for prefix in ("diag", "treat")
            for slot in range(1, 13)
        }
        | {"arrivalage_calc": "age"},
    ),
    f"""SELECT 'admitted_' || fyear AS table_name, 'derived' AS rule,
            unnest(['startage', 'startage_calc']) AS field_name,
            unnest([bool_or(coded IS NOT DISTINCT FROM startage),
                    bool_or(years IS NOT DISTINCT FROM startage_calc OR abs(years - startage_calc) <= 1e-6)]) AS holds
        FROM (SELECT row_no, fyear, coded, years, {_AGE_EXPRESSIONS} FROM {_with_age_bands_sql(_CANDIDATE_ADMISSIONS)}) GROUP BY row_no, fyear""",
    f"""SELECT 'admitted_' || fyear AS table_name, 'date_order' AS rule, 'episode_dates' AS field_name,
            {_SORTED_DATES} IS NOT DISTINCT FROM {_DATE_LIST} AS holds
        FROM drawn_admitted a""",
    f"""SELECT table_name, 'own_patient' AS rule, 'pseudo_id' AS field_name,
            pseudo_id IS NULL OR count(DISTINCT table_name) OVER (PARTITION BY pseudo_id) = 1 AS holds
        FROM ({_PATIENT_ROWS})""",
]

MOCK_RULE_VIOLATIONS = f"""
    SELECT table_name, rule, field_name, count(*) AS n_rows, count(*) FILTER (holds IS NOT TRUE) AS bad_rows,
        bad_rows = 0 AS passed
    FROM ({union_all_sql(_RULE_OUTCOMES)}) GROUP BY 1, 2, 3"""
