"""DuckDB SQL equivalents of the profiling queries."""

from tablemimic.queries.shared_sql import (
    FAMILY_KEYS,
    EMPTY_PROFILE,
    ROUNDED_WEIGHT,
    parse_exact_date_sql,
    percentiles,
    unpivot_by_type_sql,
    union_all_sql,
)

SLOT_VALUES = {
    "CATEGORICAL": "value AS value_string",
    "DISCRETE": "value::DOUBLE AS value_numeric",
    "DATE": f"{parse_exact_date_sql('value')} AS value_date",
}


def value_weights(value_type: str, families=tuple(FAMILY_KEYS)) -> str:
    return f"""
        SELECT table_name, field_name, value_type, {SLOT_VALUES[value_type]}, {ROUNDED_WEIGHT}
        FROM {unpivot_by_type_sql(value_type, families)} GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5"""


CATEGORY_WEIGHTS = (
    f"SELECT * EXCLUDE (value_type) FROM ({value_weights('CATEGORICAL')})"
)
DISCRETE_WEIGHTS = f"SELECT * EXCLUDE (value_type) FROM ({value_weights('DISCRETE')})"
DATE_WEIGHTS = f"SELECT * EXCLUDE (value_type) FROM ({value_weights('DATE')})"

SORTED_CONTINUOUS_VALUES = f"""
    SELECT table_name, field_name, list(value::DOUBLE ORDER BY value::DOUBLE) FILTER (value IS NOT NULL) AS sorted
    FROM {unpivot_by_type_sql("CONTINUOUS")} GROUP BY ALL"""

LINE_ITEM_PERCENTILES = union_all_sql(
    f"""SELECT '{name}' AS field_name, unnest(range(2, 100))::INT AS percentile, unnest(points) AS value, n_values
        FROM (SELECT {percentiles(name)} AS points, count({name}) AS n_values FROM lineitem)"""
    for name in ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
)

PATIENT_CATEGORY_DISTRIBUTIONS = f"""
    WITH shares AS (
        SELECT table_name, field_name, pseudo_id, value,
            floor(10 * count(*) / sum(count(*)) OVER (PARTITION BY table_name, field_name, pseudo_id) + 0.5) / 10 share
        FROM {unpivot_by_type_sql("DEMOGRAPHIC_CATEGORICAL")} GROUP BY 1, 2, 3, 4),
    mixes AS (
        SELECT table_name, field_name, list(value ORDER BY value NULLS FIRST) AS value_string_array,
            list(share ORDER BY value NULLS FIRST) AS weight_array
        FROM shares GROUP BY table_name, field_name, pseudo_id)
    SELECT *, {ROUNDED_WEIGHT} FROM mixes GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5"""

PATIENT_BIRTH_MONTHS = f"""
    WITH counts AS (
        SELECT table_name, pseudo_id, value, count(*) AS n FROM {unpivot_by_type_sql("DEMOGRAPHIC_DATE")} GROUP BY ALL),
    modes AS (
        SELECT table_name, first(value ORDER BY n DESC, value NULLS LAST) AS value_string, max(n) / sum(n) AS share
        FROM counts GROUP BY table_name, pseudo_id)
    SELECT table_name, value_string, {ROUNDED_WEIGHT}, avg(share) AS incidence FROM modes GROUP BY 1, 2 HAVING count(*) >= 5"""

RECORDS_PER_PATIENT = union_all_sql(
    f"""SELECT '{family}_' || fyear AS table_name, '{key}' AS field_name, n_records, count(*)::DOUBLE AS weight
        FROM (SELECT fyear, count(DISTINCT {key}) AS n_records FROM {family}
              WHERE pseudo_id IS NOT NULL GROUP BY fyear, pseudo_id)
        GROUP BY ALL"""
    for family, key in FAMILY_KEYS.items()
)

COUNTED_DATASET_PROFILE = union_all_sql(
    [
        EMPTY_PROFILE,
        *map(value_weights, SLOT_VALUES),
        f"SELECT *, 'DEMOGRAPHIC_CATEGORICAL' AS value_type FROM ({PATIENT_CATEGORY_DISTRIBUTIONS})",
        f"""SELECT * RENAME (incidence AS value_numeric), 'mydob' AS field_name, 'DEMOGRAPHIC_DATE' AS value_type
            FROM ({PATIENT_BIRTH_MONTHS})""",
        f"""SELECT * EXCLUDE (n_records), n_records::DOUBLE AS value_numeric, 'RELATIONSHIP' AS value_type,
                'pseudo_id' AS value_string
            FROM ({RECORDS_PER_PATIENT})""",
    ]
)

ADMITTED_FIELD_PROFILE = union_all_sql(
    [
        f"FROM ({COUNTED_DATASET_PROFILE}) WHERE table_name LIKE 'admitted%' AND value_type <> 'RELATIONSHIP'",
        f"""SELECT table_name, field_name, value_type, {percentiles("value::DOUBLE")} AS value_numeric_array
            FROM {unpivot_by_type_sql("CONTINUOUS", ["admitted"])} GROUP BY 1, 2, 3""",
    ]
)

COUNTED_ORDERS_PROFILE = union_all_sql(
    [
        EMPTY_PROFILE,
        *(
            f"""SELECT 'orders' AS table_name, '{name}' AS field_name, '{value_type}' AS value_type, {name}{alias_sql}, {ROUNDED_WEIGHT}
                FROM orders GROUP BY 4 HAVING count(*) >= 10"""
            for name, value_type, alias_sql in (
                ("o_orderstatus", "CATEGORICAL", " AS value_string"),
                ("o_orderpriority", "CATEGORICAL", " AS value_string"),
                ("o_orderdate", "DATE", "::DATE AS value_date"),
            )
        ),
        """SELECT 'orders' AS table_name, 'o_orderkey' AS field_name, 'RELATIONSHIP' AS value_type,
               'o_custkey' AS value_string, n::DOUBLE AS value_numeric, count(*)::DOUBLE AS weight
           FROM (SELECT count(*) AS n FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey) GROUP BY n""",
    ]
)

PATIENTS_PER_MONTH = union_all_sql(
    [
        EMPTY_PROFILE,
        f"""SELECT table_name, field_name, value_type, value_date, avg(n) AS value_numeric, {ROUNDED_WEIGHT}
            FROM (SELECT table_name, field_name, value_type, date_trunc('month', value::DATE)::DATE AS value_date,
                      pseudo_id, count(*) AS n
                  FROM {unpivot_by_type_sql("DATE", ["outpatient"])} WHERE pseudo_id IS NOT NULL GROUP BY ALL)
            GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5""",
    ]
)

POLICY_COSTS = f"""
    SELECT table_name, field_name, min_frequency, rounding,
        count(*) FILTER (n >= min_frequency) AS values_kept,
        count(*) FILTER (n < min_frequency) AS values_dropped,
        coalesce(sum(n) FILTER (n < min_frequency), 0)::BIGINT AS rows_dropped,
        coalesce(sum(floor(n / rounding + 0.5) * rounding) FILTER (n >= min_frequency), 0)::BIGINT AS total_weight
    FROM (SELECT *, unnest([1, 1, 5, 10, 100]) AS min_frequency, unnest([1, 5, 5, 5, 100]) AS rounding
          FROM (SELECT table_name, field_name, value, count(*) AS n
                FROM {unpivot_by_type_sql("CATEGORICAL", ["outpatient"])} GROUP BY ALL))
    GROUP BY 1, 2, 3, 4"""

COARSENED_CODES = f"""
    WITH RECURSIVE counts AS (
        SELECT table_name, field_name, value AS code, count(*) AS n FROM {unpivot_by_type_sql("CATEGORICAL", ["admitted"])}
        WHERE field_name IN ('diag_4_01', 'opertn_4_01', 'lsoa11') AND value IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT table_name, field_name, code, max(length(code)) OVER () AS len, n, 1::BIGINT AS n_values FROM counts
        UNION ALL
        SELECT table_name, field_name, CASE WHEN length(code) = len AND n < 5 THEN left(code, len - 1) ELSE code END,
            len - 1, sum(n)::BIGINT, sum(n_values)::BIGINT
        FROM steps WHERE len > 0 GROUP BY 1, 2, 3, 4)
    SELECT table_name, field_name, code, (round(n / 5) * 5)::DOUBLE AS weight, n_values
    FROM steps WHERE len = 0 AND n >= 5"""

YEARLY_TABLE_AUDIT = union_all_sql(
    f"""WITH stored AS (
            SELECT fyear, count(*) AS n_rows,
                (SELECT count(*) FROM (DESCRIBE {family}) WHERE column_name NOT IN
                    (SELECT field_name FROM field_specs WHERE value_type IN ('ID', 'DERIVED')))::INT AS n_fields,
                count(DISTINCT pseudo_id) AS n_patients, count(*) - count(pseudo_id) AS null_patient_rows,
                count(*) - count({key}) AS null_key_rows, count(DISTINCT {key}) FILTER (uses > 1) AS repeated_keys
            FROM (SELECT fyear, pseudo_id, {key}, count(*) OVER (PARTITION BY fyear, {key}) AS uses FROM {family})
            GROUP BY fyear)
        SELECT '{family}_' || code AS table_name, n_rows IS NOT NULL AS present, stored.* EXCLUDE (fyear)
        FROM (SELECT printf('%02d%02d', y, y + 1) AS code FROM range({first_year}, 21) years(y))
        LEFT JOIN stored ON code = fyear"""
    for (family, key), first_year in zip(FAMILY_KEYS.items(), (1, 3, 7))
)
