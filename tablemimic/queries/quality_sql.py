"""DuckDB SQL for the mock data quality metrics."""

from itertools import combinations

from tablemimic.queries.shared_sql import unpivot_sql, union_all_sql


def _value_counts_sql(table: str) -> str:
    return f"""(
        SELECT fyear, field_name, [value] AS boxed, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY fyear, field_name) AS share
        FROM ({unpivot_sql(table, "fyear")}) JOIN field_specs USING (field_name)
        WHERE value_type IN ('CATEGORICAL', 'DEMOGRAPHIC_CATEGORICAL', '') AND field_name <> 'fyear'
        GROUP BY fyear, field_name, value)"""


MOCK_FIDELITY = f"""
    SELECT fyear, field_name, count(r.n) AS real_values, count(m.n) AS mock_values,
        sum(abs(coalesce(r.share, 0) - coalesce(m.share, 0))) / 2 AS distance,
        coalesce(sum(m.n) FILTER (coalesce(r.n, 0) < 5), 0)::BIGINT AS unsupported_rows
    FROM {_value_counts_sql("emergency")} r FULL JOIN {_value_counts_sql("mock_emergency")} m USING (fyear, field_name, boxed)
    GROUP BY 1, 2 HAVING real_values > 0 AND mock_values > 0"""

MOCK_LEAKS = """
    SELECT fyear, count(*) AS n_rows,
        count(*) FILTER (pseudo_id IS NULL OR NOT regexp_full_match(pseudo_id, 'TEST[0-9a-zA-Z]{28}')) AS malformed_ids,
        count(*) FILTER (pseudo_id IN (SELECT pseudo_id FROM admitted UNION SELECT pseudo_id FROM outpatient
                                       UNION SELECT pseudo_id FROM emergency)) AS real_patients,
        count(*) FILTER (aekey IN (SELECT aekey FROM emergency)) AS real_keys,
        count(*) FILTER (alike = 1) AS unique_matches
    FROM mock_emergency
    LEFT JOIN (SELECT arrivaldate, sex, ethnos, resgor, count(*) AS alike FROM emergency GROUP BY ALL)
        USING (arrivaldate, sex, ethnos, resgor)
    GROUP BY fyear"""

_ASSOCIATION_COLUMNS = (
    "aearrivalmode",
    "aeattenddisp",
    "aedepttype",
    "ethnos",
    "gortreat",
    "resgor",
    "sex",
)
_OBSERVED_COUNTS = union_all_sql(
    f"""SELECT '{table}' AS source_table, '{a}' AS field_a, '{b}' AS field_b, [{a}] AS a, [{b}] AS b, count(*) AS n
        FROM {table} GROUP BY {a}, {b}"""
    for table in ("emergency", "mock_emergency")
    for a, b in combinations(_ASSOCIATION_COLUMNS, 2)
)

FIELD_ASSOCIATION = f"""
    WITH observed AS ({_OBSERVED_COUNTS}),
    rows_a AS (SELECT source_table, field_a, field_b, a, sum(n) AS n_a FROM observed GROUP BY ALL),
    rows_b AS (SELECT source_table, field_a, field_b, b, sum(n) AS n_b FROM observed GROUP BY ALL),
    totals AS (SELECT source_table, field_a, field_b, sum(n)::BIGINT AS n_rows FROM observed GROUP BY ALL),
    tested AS (
        SELECT source_table, field_a, field_b, n_rows, count(DISTINCT a) AS values_a, count(DISTINCT b) AS values_b,
            sum((coalesce(n, 0) - n_a * n_b / n_rows) ** 2 / (n_a * n_b / n_rows)) AS chi_square
        FROM totals JOIN rows_a USING (source_table, field_a, field_b)
        JOIN rows_b USING (source_table, field_a, field_b)
        LEFT JOIN observed USING (source_table, field_a, field_b, a, b)
        GROUP BY 1, 2, 3, 4)
    SELECT *, sqrt(chi_square / (n_rows * nullif(least(values_a, values_b) - 1, 0))) AS association FROM tested"""
