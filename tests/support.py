"""Helpers for building small DataFrames and asserting on deterministic and random results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from functools import cache
from pathlib import Path

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tablemimic.schema import PROFILE_COLUMNS, PROFILE_SCHEMA
from tablemimic.sources.small import create_small_df

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def table(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    return create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def make_profile(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a profile from partial rows, defaulting to categorical values of field ``f`` in table ``t``."""
    defaults = {"table_name": "t", "field_name": "f", "value_type": "CATEGORICAL"}
    return create_small_df(
        spark,
        [[(defaults | row).get(name) for name in PROFILE_COLUMNS] for row in rows],
        PROFILE_SCHEMA,
    )


def evaluate(
    spark: SparkSession, expression: str, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a SQL expression with each value as column ``x`` and return the results in input order."""
    df = table(spark, f"place int, x {data_type}", enumerate(values)).repartition(2)
    return [
        result for _, result in sorted(df.selectExpr("place", expression).collect())
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(value) -> str:
    if isinstance(value, (list, tuple)):
        return "\x00".join(map(_sort_key, value)) + "\x01"
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows, expected_rows = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else sort_rows(rows)
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _values_equal(a, b)
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = duck(data_dir).sql(sql)
    types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(zip(*actual.toArrow().to_pydict().values()), expected.fetchall())


def assert_count_within_tolerance(
    count: float, expected: float, extra_tolerance: float = 0
) -> None:
    """Assert that a count is within six standard deviations plus six, so chance failures are negligible."""
    assert abs(count - expected) <= 6 + 6 * math.sqrt(expected) + extra_tolerance


def assert_matches_distribution(values: Iterable, weights: Mapping) -> None:
    """Assert that frequencies are proportional to the weights and values with zero or no weight never occur."""
    counts = Counter(values)
    assert not {value for value in counts if not weights.get(value)}
    total = sum(weights.values())
    for value, weight in weights.items():
        assert_count_within_tolerance(counts[value], counts.total() * weight / total)


def assert_uniform(values: Iterable, options: Iterable) -> None:
    assert_matches_distribution(values, dict.fromkeys(options, 1))


def compute_joint_weights(first: Mapping, second: Mapping) -> dict:
    """Return the joint weights of two independent distributions."""
    return {
        (a, b): weight_a * weight_b
        for a, weight_a in first.items()
        for b, weight_b in second.items()
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def failing(df: DataFrame, condition: str = "true") -> DataFrame:
    """Return ``df`` with an assertion that fails the job on any row matching ``condition``."""
    return df.where(f"assert_true(NOT ({condition}), 'stopped') IS NULL")


def count_shuffled_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of shuffle records written by the jobs that ``action`` triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    attempts = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # Long sessions evict skipped stages first, regardless of age. Every completed stage must still be in the store.
        with suppress(Py4JJavaError):
            attempts.append(store.lastStageAttempt(stage_id))
    n_completed = sum(attempt.status().name() == "COMPLETE" for attempt in attempts)
    assert n_completed == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)
