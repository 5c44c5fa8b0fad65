"""Profile relationship cardinality as a records-per-parent histogram that exposes no key values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tablemimic.functions.sql import as_agg_columns, as_select_exprs, ident, literal
from tablemimic.operators.conform import as_profile
from tablemimic.operators.skew import TASK_ROWS, has_hot_key
from tablemimic.schema import RELATIONSHIP
from tablemimic.specs import Records

_PARENT_KEYS = ("table_name", "parent")


def count_records_per_parent(
    records: Records, foreign_key: str, exact: bool = True
) -> DataFrame:
    """Count distinct record keys per non-null ``foreign_key`` as ``n_records``, or rows if there is no record key.

    The exact count first detects hot parent keys. Only their records are shuffled twice: by parent and record key
    to spread them across tasks, then to sum the partial counts. The estimate shuffles one fixed-size sketch per parent.
    """
    record_key = records.spec.record_key
    columns = {"table_name": records.table_name, "parent": ident(foreign_key)}
    links = records.rows.selectExpr(
        *as_select_exprs(
            {**columns, "record": ident(record_key) if record_key else "1"}
        )
    )
    distinct_count = (
        "count(DISTINCT record)" if exact else "approx_count_distinct(record)"
    )
    aggregations = as_agg_columns(
        n_records=distinct_count if record_key else "count(*)"
    )
    valid_links = links.where("parent IS NOT NULL")
    if not (exact and record_key):
        return valid_links.groupBy(*_PARENT_KEYS).agg(*aggregations)
    n_rows = records.rows.count()
    is_hot = has_hot_key(valid_links, "parent", n_rows)
    skewed = valid_links.where(is_hot)
    non_skewed = valid_links.where(f"NOT {is_hot}")
    return (
        skewed.groupBy(*_PARENT_KEYS)
        .agg(*aggregations)
        .union(_count_sorted(non_skewed, n_rows))
    )


def _count_sorted(links: DataFrame, most_rows: int) -> DataFrame:
    """Count distinct non-null records per parent from the last row's ``dense_rank``, with one shuffle by parent.

    This needs one sort per task, whereas ``count(DISTINCT)`` after the same shuffle would hold four hash tables.
    """
    # These rows compress so well that sizing partitions by bytes would put too many rows in each task.
    n_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(most_rows / TASK_ROWS),
    )
    # Spark sorts fastest when the leading sort column has high cardinality.
    window = "OVER (PARTITION BY parent, table_name ORDER BY record NULLS LAST)"
    window_exprs = {
        "n_records": f"bigint(dense_rank() {window}) - if(record IS NULL, 1, 0)",
        "is_last": f"lead(true) {window} IS NULL",
    }
    return (
        links.repartition(n_partitions, "parent")
        .selectExpr(*_PARENT_KEYS, *as_select_exprs(window_exprs))
        .where("is_last")
        .drop("is_last")
    )


def build_record_count_histogram(record_counts: DataFrame) -> DataFrame:
    """Count parents per ``n_records``. The counts identify no parent, so they are neither suppressed nor rounded."""
    return record_counts.groupBy("table_name", "n_records").agg(
        *as_agg_columns(weight="double(count(*))")
    )


def to_relationship_rows(
    histogram: DataFrame, record_key: str | None, foreign_key: str
) -> DataFrame:
    """Convert a histogram to profile rows containing the two key column names but none of their values."""
    profile_exprs = {
        "field_name": literal(record_key or foreign_key),
        "value_type": literal(RELATIONSHIP),
        "value_string": literal(foreign_key),
        "value_numeric": "n_records",
    }
    return as_profile(
        histogram.selectExpr("table_name", "weight", *as_select_exprs(profile_exprs))
    )
