"""DuckDB SQL equivalents of the column classification queries."""

from tablemimic.queries.shared_sql import (
    NUMBER_PATTERN,
    ROUNDED_WEIGHT,
    unpivot_sql,
    parse_exact_date_sql,
    percentiles,
    union_all_sql,
)

_ANY_DATE = "coalesce({})".format(
    ", ".join(
        [
            parse_exact_date_sql("value"),
            parse_exact_date_sql("value", r"(\d{4})(\d\d)(\d\d)", r"\1-\2-\3"),
            parse_exact_date_sql("value", r"(\d\d)/(\d\d)/(\d\d)", r"20\3-\2-\1"),
            parse_exact_date_sql("value", r"(\d\d)/(\d\d)/(\d{4})", r"\3-\2-\1"),
            parse_exact_date_sql("value", r"(\d\d)(\d\d)(\d\d)", r"20\3-\2-\1"),
        ]
    )
)


def column_stats_sql(*tables: str) -> str:
    """Build a query that computes exact statistics for every column of the given tables."""
    return union_all_sql(
        f"""SELECT '{table}' AS source_table, column_name AS field_name, column_type, count(value) AS n_values,
                count({_ANY_DATE}) FILTER (column_type IN ('VARCHAR', 'DATE')) AS n_dates,
                count(*) FILTER (column_type = 'VARCHAR' AND NOT regexp_full_match(value, {NUMBER_PATTERN})) AS n_text,
                count(*) FILTER (regexp_full_match(value, {NUMBER_PATTERN})
                    AND try_cast(value AS DOUBLE) <> floor(try_cast(value AS DOUBLE))) > 0 AS has_fraction,
                count(DISTINCT value) AS n_distinct
            FROM (DESCRIBE {table}) LEFT JOIN ({unpivot_sql(table)}) c ON c.field_name = column_name GROUP BY 1, 2, 3"""
        for table in tables
    )


DATE_COLUMNS = f"""
    SELECT source_table, field_name, n_dates, column_type = 'DATE' OR n_dates > 0 AS is_date
    FROM ({column_stats_sql("outpatient_extract", "outpatient")})"""

TEXT_COLUMNS = f"SELECT field_name, n_values, n_text, n_text > 0 AS is_text FROM ({column_stats_sql('outpatient_extract')})"

COLUMN_TYPES = f"""
    SELECT source_table, field_name,
        CASE WHEN column_type = 'DATE' OR n_dates > 0 THEN 'DATE'
             WHEN n_text > 0 THEN 'CATEGORICAL'
             WHEN n_distinct > 100 OR has_fraction THEN 'CONTINUOUS'
             ELSE 'CATEGORICAL' END AS value_type
    FROM ({column_stats_sql("outpatient_extract", "outpatient")})"""

INFERRED_PROFILE = f"""
    WITH typed AS MATERIALIZED (
        SELECT field_name, value_type, value
        FROM ({unpivot_sql("outpatient_extract")}) JOIN ({COLUMN_TYPES}) USING (field_name)
        WHERE source_table = 'outpatient_extract' AND field_name NOT IN ('pseudo_id', 'attendkey', 'token_person_id'))
    SELECT field_name, value_type, CASE WHEN value_type = 'CATEGORICAL' THEN value END AS value_string,
        CASE WHEN value_type = 'DATE' THEN {_ANY_DATE} END AS value_date,
        NULL::INT AS percentile, NULL::DOUBLE AS value_numeric, {ROUNDED_WEIGHT}
    FROM typed WHERE value_type <> 'CONTINUOUS' GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5
    UNION ALL
    SELECT field_name, value_type, NULL, NULL, unnest(range(2, 100))::INT, unnest(points), NULL
    FROM (SELECT field_name, value_type, {percentiles("try_cast(value AS DOUBLE)")} AS points
          FROM typed WHERE value_type = 'CONTINUOUS' GROUP BY 1, 2)"""
