"""DuckDB SQL equivalents of the comparison queries."""

_VALUE_COLUMNS = "table_name, field_name, value_type, value_string, value_numeric, value_date, value_string_array"
_EXACT_MATCH_COLUMNS = """table_name, field_name, value_type, value_string, value_date,
    value_string_array, value_numeric_array, weight_array"""


def _exceeds_tolerance_sql(first: str, second: str, tolerance: str) -> str:
    return f"""CASE WHEN isfinite({first}::DOUBLE) AND isfinite({second}::DOUBLE)
        THEN abs({first}::DOUBLE - {second}) > {tolerance} * abs({first}::DOUBLE)
        ELSE {first} IS DISTINCT FROM {second} END"""


UNSHARED_PROFILE_ROWS = """
    SELECT 'first_only' AS side, * FROM (FROM reviewed_profile EXCEPT FROM draft_profile)
    UNION ALL
    SELECT 'second_only', * FROM (FROM draft_profile EXCEPT FROM reviewed_profile)"""

UNREVIEWED_VALUES = f"SELECT {_VALUE_COLUMNS} FROM draft_profile EXCEPT SELECT {_VALUE_COLUMNS} FROM reviewed_profile"

PROFILE_ROWS_BEYOND_TOLERANCE = f"""
    WITH numbered AS (
        SELECT side, struct_pack({_EXACT_MATCH_COLUMNS}) AS exact, value_numeric, weight,
            row_number() OVER (PARTITION BY side, {_EXACT_MATCH_COLUMNS}
                               ORDER BY value_numeric NULLS FIRST, weight NULLS FIRST)::INT AS pair_no
        FROM ({UNSHARED_PROFILE_ROWS}))
    SELECT unnest(coalesce(a.exact, b.exact)), coalesce(a.pair_no, b.pair_no) AS pair_no,
        CASE WHEN a.side IS NULL OR b.side IS NULL THEN coalesce(a.side, b.side) ELSE 'differs' END AS status,
        a.value_numeric AS first_numeric, a.weight AS first_weight,
        b.value_numeric AS second_numeric, b.weight AS second_weight
    FROM (FROM numbered WHERE side = 'first_only') a
    FULL JOIN (FROM numbered WHERE side = 'second_only') b
        ON a.exact IS NOT DISTINCT FROM b.exact AND a.pair_no = b.pair_no
    WHERE status <> 'differs'
        OR {_exceeds_tolerance_sql("a.value_numeric", "b.value_numeric", "0.0625")} OR {_exceeds_tolerance_sql("a.weight", "b.weight", "0.0625")}"""

DIFFERING_WAITS = """
    SELECT fyear, epikey, elecdur, elecdur_calc FROM admitted WHERE elecdur IS DISTINCT FROM elecdur_calc"""

DIFFERING_STAYS = f"""
    SELECT fyear, epikey, speldur, speldur_calc,
        abs(speldur::DOUBLE - speldur_calc) / nullif(abs(speldur::DOUBLE), 0) AS relative_difference
    FROM admitted WHERE {_exceeds_tolerance_sql("speldur", "speldur_calc", "0.25")}"""


def _value_shares_sql(profile_table: str) -> str:
    return f"""(
        SELECT table_name, field_name, [value_string] AS value,
            sum(weight) / sum(sum(weight)) OVER (PARTITION BY table_name, field_name) AS share
        FROM {profile_table} WHERE value_type = 'CATEGORICAL' AND weight > 0 GROUP BY table_name, field_name, value_string)"""


PROFILE_DRIFT = f"""
    SELECT table_name, field_name, count(*) - count(a.share) AS values_added,
        count(*) - count(b.share) AS values_removed, count(a.share + b.share) AS values_kept,
        CASE WHEN count(a.share) > 0 AND count(b.share) > 0
             THEN sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 END AS distance
    FROM {_value_shares_sql("reviewed_profile")} a FULL JOIN {_value_shares_sql("draft_profile")} b USING (table_name, field_name, value)
    GROUP BY 1, 2"""
