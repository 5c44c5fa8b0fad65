"""DuckDB SQL for the disclosure checks."""

from tablemimic.queries.profiling_sql import SLOT_VALUES
from tablemimic.queries.shared_sql import (
    FAMILY_KEYS,
    ROUNDED_WEIGHT,
    unpivot_by_type_sql,
    union_all_sql,
    parse_integer_sql,
)

_KEY_FIELDS = "('pseudo_id', 'aekey', 'epikey', 'attendkey')"
_WHITESPACE_PATTERN = r"[\x09-\x0d ]"
_VALUE_WITHOUT_WHITESPACE = f"regexp_replace(value, '{_WHITESPACE_PATTERN}', '', 'g')"
_PHONE_PATTERN = (
    r"(\+44\d{10}|\(?0(\d{4}\)?\d{6}|\d{3}\)?\d{7}|\d{2}\)?\d{8}))(#\d{3,4})?"
)

IS_RARE = "weight < 100 AND value_type <> 'RELATIONSHIP'"
STRING_VALUES = (
    "CASE WHEN value_string IS NULL THEN value_string_array ELSE [value_string] END"
)
IS_INVALID_WEIGHT = "value_type <> 'RELATIONSHIP' AND (weight < 5 OR weight % 5 <> 0)"
IS_BANNED = """field_name IN ('health_number', 'new_health_number', 'token_person_id', 'person_id', 'patient_id',
    'mpsid', 'lopatid', 'patpathid', 'bookrefno', 'cdsuniqueid', 'susrecid', 'attendno', 'attendid', 'preferer')"""
KEY_VIOLATION_CONDITIONS = {
    "key_values": f"value_type <> 'RELATIONSHIP' AND field_name IN {_KEY_FIELDS}",
    "extra_payload": """value_type = 'RELATIONSHIP'
        AND NOT (value_date IS NULL AND value_string_array IS NULL AND weight_array IS NULL)""",
    "unknown_key": f"value_type = 'RELATIONSHIP' AND value_string NOT IN {_KEY_FIELDS}",
}
IS_HEALTH_NUMBER = """regexp_full_match(value, '[0-9]{10}')
    AND (11 - list_sum([try_cast(value[i] AS INT) * (11 - i) FOR i IN range(1, 10)]) % 11) % 11
        = try_cast(value[10] AS INT)"""
CONTACT_CONDITIONS = {
    "email": rf"regexp_matches({_VALUE_WITHOUT_WHITESPACE}, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z]{{2}}')",
    "postcode": f"""regexp_matches({_VALUE_WITHOUT_WHITESPACE}, '[A-Za-z][0-9][A-Za-z0-9]?[0-9][A-Za-z]{{2}}')
        AND field_name NOT IN ('referorg', 'purcode', 'gpprac')""",
    "phone": f"length(value) > 10 AND regexp_full_match({_VALUE_WITHOUT_WHITESPACE}, '{_PHONE_PATTERN}')",
}

_RARE_STRING_VALUES = f"""(
    SELECT DISTINCT * FROM (
        SELECT table_name, field_name, unnest({STRING_VALUES}) AS value, weight FROM draft_profile WHERE {IS_RARE})
    WHERE length(value) > 5)"""

DISCLOSURE_CONTROL_VIOLATIONS = f"""
    SELECT *, weight < 5 AS below_threshold, weight % 5 <> 0 AS not_rounded FROM draft_profile WHERE {IS_INVALID_WEIGHT}"""

BANNED_FIELDS = f"""
    SELECT table_name, field_name, count(*) AS n_rows, sum(weight) AS total_weight
    FROM draft_profile WHERE {IS_BANNED} GROUP BY ALL"""

KEY_FINDINGS = union_all_sql(
    f"""SELECT table_name, field_name, value_type, value_string, value_numeric, weight, '{finding}' AS finding
        FROM draft_profile WHERE {condition}"""
    for finding, condition in KEY_VIOLATION_CONDITIONS.items()
)

HEALTH_NUMBERS = f"SELECT * FROM {_RARE_STRING_VALUES} WHERE {IS_HEALTH_NUMBER}"

CONTACT_DETAILS = union_all_sql(
    f"SELECT *, '{kind}' AS kind FROM {_RARE_STRING_VALUES} WHERE {condition}"
    for kind, condition in CONTACT_CONDITIONS.items()
)

RARE_WORDS = f"SELECT * FROM {_RARE_STRING_VALUES} WHERE regexp_full_match(value, '[A-Za-z]{{6,}}')"

INNER_WHITE_SPACE = f"""
    SELECT *, regexp_replace(value, '^ +|{_WHITESPACE_PATTERN}+$', '', 'g') AS trimmed, {_VALUE_WITHOUT_WHITESPACE} AS no_spaces
    FROM {_RARE_STRING_VALUES} WHERE trimmed <> no_spaces"""

_NUMBER_TEXT = r"""
    CASE WHEN isinf(value_numeric) THEN replace(value_numeric::VARCHAR, 'inf', 'Infinity')
         WHEN value_numeric = 0 OR (abs(value_numeric) >= 0.001 AND abs(value_numeric) < 1e7)
             THEN value_numeric::VARCHAR
         ELSE regexp_replace(
             [form FOR form IN [printf('%.' || digits || 'e', value_numeric) FOR digits IN range(1, 17)]
              IF form::DOUBLE = value_numeric][1],
             'e\+?(-?)0*', 'E\1') END"""

RARE_VALUES = f"""
    SELECT table_name, field_name, value_type,
        coalesce(value_string, element, {_NUMBER_TEXT}, value_date::VARCHAR) AS value,
        length(value)::INT AS value_length, weight
    FROM (SELECT *, unnest(CASE WHEN len(value_string_array) > 0 THEN value_string_array ELSE [NULL] END) AS element
          FROM draft_profile WHERE {IS_RARE})
    WHERE value_length > 5"""

LENGTH_OUTLIERS = f"""
    SELECT table_name, field_name, value_type, value, weight, value_length,
        quantile_disc(value_length, 0.5) OVER field AS median_length, avg(value_length) OVER field AS mean_length,
        min(value_length) OVER field AS min_length, max(value_length) OVER field AS max_length,
        abs(value_length - median_length) AS distance
    FROM ({RARE_VALUES}) WINDOW field AS (PARTITION BY table_name, field_name, value_type)"""

FIELD_CARDINALITIES = """
    SELECT *, row_number() OVER (ORDER BY records_per_value NULLS LAST, table_name, field_name, value_type) AS risk_rank
    FROM (SELECT table_name, field_name, value_type, count(*) AS n_values, sum((weight < 100)::INT)::BIGINT AS n_rare,
              sum(weight) AS total_weight, sum(weight) / count(*) AS records_per_value
          FROM draft_profile WHERE value_type <> 'RELATIONSHIP' GROUP BY ALL)"""

_FINDINGS_PER_TABLE = union_all_sql(
    f"""SELECT table_name, '{check_name}' AS check_name, {is_blocking} AS blocking, count(found.table_name) AS n_findings
        FROM (SELECT DISTINCT table_name FROM draft_profile) LEFT JOIN ({findings_sql}) found USING (table_name)
        GROUP BY table_name"""
    for check_name, is_blocking, findings_sql in (
        ("check_disclosure_controls", True, DISCLOSURE_CONTROL_VIOLATIONS),
        ("check_banned_fields", True, BANNED_FIELDS),
        ("check_key_fields", True, KEY_FINDINGS),
        ("scan_health_numbers", True, HEALTH_NUMBERS),
        ("scan_contact_details", True, CONTACT_DETAILS),
        ("scan_words", False, RARE_WORDS),
        ("scan_whitespace", False, INNER_WHITE_SPACE),
    )
)

REVIEW_SUMMARY = f"""
    SELECT *, NOT bool_or(blocking AND n_findings > 0) OVER (PARTITION BY table_name) AS table_passed
    FROM ({_FINDINGS_PER_TABLE})"""

SUSPICIOUS_NOTES = """
    SELECT attendkey, notes, regexp_extract(notes, '[0-9]{6,}|@[a-z]+') AS first_match
    FROM outpatient_extract WHERE first_match <> ''"""

RARE_CONTINUOUS_VALUES = f"""
    SELECT table_name, field_name, value::DOUBLE AS value_numeric, count(*) AS n_records
    FROM {unpivot_by_type_sql("CONTINUOUS")} WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) < 5"""

_VALUE_ENTITY_COUNTS = union_all_sql(
    f"""SELECT table_name, field_name, value_type, {value_expr}, {ROUNDED_WEIGHT}, count(*) AS n_records,
            count(DISTINCT pseudo_id) + max((pseudo_id IS NULL)::INT) AS n_patients
        FROM {unpivot_by_type_sql(value_type)} GROUP BY 1, 2, 3, 4"""
    for value_type, value_expr in SLOT_VALUES.items()
)

EXPOSED_VALUES = f"""
    SELECT table_name, field_name, value_type, value_string, value_numeric, value_date, weight, n_records, n_patients
    FROM ({_VALUE_ENTITY_COUNTS}) WHERE n_records >= 5 AND n_patients < 5"""

_LAYOUT_COLUMNS = union_all_sql(
    f"""SELECT table_name, field_name, data_type, value_type AS declared
        FROM (SELECT DISTINCT table_name, split_part(table_name, '_', 1) AS family FROM draft_profile)
        JOIN (SELECT *, '{family}' AS family FROM field_specs WHERE {family}_pos > 0) USING (family)"""
    for family in FAMILY_KEYS
)
_IS_LOST_ON_CAST = f"""CASE
    WHEN value_type = 'CATEGORICAL' AND data_type = 'int'
        THEN value_string IS NOT NULL AND ({parse_integer_sql("value_string", "INT")}) IS NULL
    WHEN value_type = 'DISCRETE' AND data_type = 'int' THEN trunc(value_numeric) NOT BETWEEN -2147483648 AND 2147483647
    WHEN value_type = 'DISCRETE' AND data_type = 'decimal(16,15)' THEN abs(value_numeric) >= 10 END"""
_HAS_GAP = """len([i FOR i IN range(1, len(value_numeric_array))
    IF value_numeric_array[i] IS NOT NULL AND value_numeric_array[i + 1] IS NOT NULL]) > 0"""

PROFILE_COVERAGE = f"""
    SELECT table_name, field_name, data_type,
        CASE WHEN declared = 'ID' THEN 'invented' WHEN declared = 'DERIVED' THEN 'derived'
             WHEN count(value_type) > 0 THEN 'drawn' ELSE 'nothing_to_draw' END AS source,
        CASE WHEN source = 'drawn' THEN coalesce(sum(weight) FILTER ({_IS_LOST_ON_CAST}) / sum(weight), 0) END AS lost_share
    FROM ({_LAYOUT_COLUMNS})
    LEFT JOIN (FROM draft_profile WHERE CASE value_type WHEN 'CONTINUOUS' THEN {_HAS_GAP}
                                        WHEN 'RELATIONSHIP' THEN false ELSE weight > 0 END)
        USING (table_name, field_name)
    GROUP BY table_name, field_name, data_type, declared"""
