"""DuckDB SQL fragments shared by the independent reference queries."""

FAMILY_KEYS = {"admitted": "epikey", "outpatient": "attendkey", "emergency": "aekey"}

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
ROUNDED_WEIGHT = "(round(count(*) / 5) * 5)::DOUBLE AS weight"
EMPTY_PROFILE = "SELECT * FROM released_profile WHERE false"


def union_all_sql(queries) -> str:
    return "\nUNION ALL BY NAME\n".join(f"({query})" for query in queries)


def unpivot_sql(table: str, id_columns: str = "0 AS unused") -> str:
    """Build a query that unpivots every column of a table into ``field_name`` and a string ``value``."""
    return f"""
        SELECT kept.*, field_name, value
        FROM (SELECT struct_pack({_struct_fields_sql(id_columns)}) AS kept, COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (kept))))"""


def _struct_fields_sql(columns: str) -> str:
    column_parts = (column.rpartition(" AS ") for column in columns.split(", "))
    return ", ".join(f"{name} := {expr or name}" for expr, _, name in column_parts)


def unpivot_by_type_sql(value_type: str, families=tuple(FAMILY_KEYS)) -> str:
    """Build a subquery that unpivots the fields of one value type, keeping the yearly table name and patient ID."""
    unpivoted_sql = union_all_sql(
        unpivot_sql(family, f"'{family}_' || fyear AS table_name, pseudo_id")
        for family in families
    )
    return f"""(
        SELECT c.*, '{value_type}' AS value_type FROM ({unpivoted_sql}) c LEFT JOIN field_specs s USING (field_name)
        WHERE coalesce(nullif(s.value_type, ''), 'CATEGORICAL') = '{value_type}')"""


def parse_exact_date_sql(
    expr: str, pattern: str = r"\d{4}-\d\d-\d\d", iso_replacement: str = ""
) -> str:
    """Build an expression that parses a date from a string that fully matches ``pattern``.

    ``iso_replacement`` reorders the pattern's capture groups into yyyy-MM-dd.
    """
    iso_expr = (
        f"regexp_replace({expr}, '{pattern}', '{iso_replacement}')"
        if iso_replacement
        else expr
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({iso_expr} AS DATE) END"


def parse_integer_sql(expr: str, target_type: str) -> str:
    truncated = f"trunc(try_cast(trim({expr}) AS DECIMAL(38, 15)))"
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) THEN try_cast({truncated} AS {target_type}) END"


def parse_leading_date_sql(expr: str) -> str:
    return parse_exact_date_sql(f"split_part(trim({expr}, ' '), ' ', 1)")


def percentiles(expr: str) -> str:
    """Build an aggregate expression that returns nearest-rank percentiles 2 to 99 as a list."""
    sorted_values = f"list({expr} ORDER BY {expr}) FILTER ({expr} IS NOT NULL)"
    return f"list_select(coalesce({sorted_values}, []), [(p * count({expr}) + 99) // 100 FOR p IN range(2, 100)])"
