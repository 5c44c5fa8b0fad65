"""DuckDB SQL for weight bins and patient numbering."""


def category_bins_sql(profile_table: str) -> str:
    return f"""
        SELECT *, (running_weight - weight) / total_weight AS bin_lower, running_weight / total_weight AS bin_upper
        FROM (
            SELECT *, sum(weight) OVER field AS total_weight,
                sum(weight) OVER (field ORDER BY weight, value_string NULLS FIRST) AS running_weight,
                sum(weight) OVER (field ORDER BY weight) AS tied_weight
            FROM (SELECT table_name, field_name, value_string, sum(p.weight) AS weight FROM {profile_table} p
                  WHERE value_type = 'CATEGORICAL' AND p.weight > 0 GROUP BY ALL)
            WINDOW field AS (PARTITION BY table_name, field_name))"""


WEIGHT_BINS = category_bins_sql("reviewed_profile")

NUMBERED_PATIENTS = """
    SELECT table_name, unnest(range(sum(n_patients)::BIGINT)) AS patient_no
    FROM mock_requests WHERE n_patients > 0 GROUP BY table_name"""
