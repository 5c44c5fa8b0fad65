"""DuckDB SQL for the reshaping queries."""

from tablemimic.queries.shared_sql import (
    unpivot_sql,
    parse_leading_date_sql,
    parse_integer_sql,
)

CONFORMED_EXTRACT = f"""
    SELECT fyear, {parse_integer_sql("e.partyear", "INT")} AS partyear, pseudo_id,
        {parse_integer_sql("e.attendkey", "BIGINT")} AS attendkey, {parse_integer_sql("e.apptage", "INT")} AS apptage,
        NULL::DOUBLE AS apptage_calc, {parse_leading_date_sql("e.apptdate")} AS apptdate, NULL::VARCHAR AS attendid,
        NULL::VARCHAR AS diag_3_01, diag_4_01, NULL::INT AS diag_count, {parse_leading_date_sql("e.dnadate")} AS dnadate,
        ethnos, gpprac, mainspef, priority, {parse_leading_date_sql("e.reqdate")} AS reqdate, sex,
        {parse_integer_sql("e.waitdays", "INT")} AS waitdays, {parse_integer_sql("e.waiting", "BIGINT")} AS waiting, provdist
    FROM outpatient_extract e"""

ADMITTED_CELLS = f"""
    SELECT table_name, pseudo_id, epikey, field_name, coalesce(nullif(s.value_type, ''), 'CATEGORICAL') AS value_type,
        CASE WHEN column_type = 'VARCHAR' THEN value END AS value_string,
        CASE WHEN column_type NOT IN ('VARCHAR', 'DATE') THEN value::DOUBLE END AS value_numeric,
        CASE WHEN column_type = 'DATE' THEN value::DATE END AS value_date
    FROM ({unpivot_sql("admitted", "'admitted_' || fyear AS table_name, pseudo_id, epikey")})
    LEFT JOIN field_specs s USING (field_name)
    JOIN (DESCRIBE admitted) ON column_name = field_name
    WHERE field_name NOT IN ('pseudo_id', 'epikey')"""

MELTED_EPISODES = f"""
    SELECT * FROM ({unpivot_sql("admitted", "fyear, epikey")})
    WHERE field_name IN ('admidate', 'disdate', 'epidur', 'sex', 'diag_4_01')"""

_SLOT_WEIGHTS = ", ".join(
    f"max(weight) FILTER (field_name = 'diag_4_{slot:02d}') AS diag_4_{slot:02d}"
    for slot in range(1, 21)
)
DIAGNOSIS_WEIGHTS_BY_SLOT = f"""
    SELECT table_name, value_string, {_SLOT_WEIGHTS} FROM reviewed_profile
    WHERE value_type = 'CATEGORICAL' AND regexp_full_match(field_name, 'diag_4_(0[1-9]|1[0-9]|20)') GROUP BY 1, 2"""

LINE_ITEMS_WITH_PARENTS = """
    SELECT l_orderkey, l_linenumber, l_suppkey, o_orderpriority, c_mktsegment,
        home.n_name AS customer_nation, r_name AS customer_region, origin.n_name AS supplier_nation
    FROM lineitem
    LEFT JOIN orders ON o_orderkey = l_orderkey
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation home ON home.n_nationkey = c_nationkey
    LEFT JOIN region ON r_regionkey = home.n_regionkey
    LEFT JOIN supplier ON s_suppkey = l_suppkey AND s_acctbal > 0
    LEFT JOIN nation origin ON origin.n_nationkey = s_nationkey"""
