"""Build the spine of numbered entities and records that sampled mock values are added to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tablemimic.functions.sql import Sql, as_agg_columns, ident

ENTITY_NO = "entity_no"
ROW_NO = "row_no"

# Generated data has no input files to size its tasks by, so they are sized by the number of values to sample.
_MAX_VALUES_PER_TASK = 200_000_000
_MIN_VALUES_PER_TASK = 750_000
_MAX_ENTITIES_PER_TASK = 1_000_000

# An entity with more records than this is split into blocks.
BLOCK_RECORDS = 100_000


def entity_range(
    spark: SparkSession, n_entities: int, values_each: float = 1
) -> DataFrame:
    """Return entities 0 to ``n_entities - 1``, partitioned for sampling ``values_each`` values per entity."""
    n_entities = max(n_entities, 0)
    return spark.range(
        0, n_entities, 1, estimate_task_count(spark, n_entities, values_each)
    ).toDF(ENTITY_NO)


def sum_requested_sizes(requests: DataFrame) -> DataFrame:
    """Sum the positive ``n_patients`` values for each requested ``table_name``."""
    return requests.groupBy("table_name").agg(
        *as_agg_columns(n_patients="sum(greatest(n_patients, 0))")
    )


def explode_entities(
    sizes: DataFrame, count_column: str, values_each: float = 1
) -> DataFrame:
    """Explode each row into the number of rows given by ``count_column``, numbered from 0 in ``entity_no``.

    Rows are split into blocks and repartitioned evenly before being exploded, so a very large request is spread
    over several tasks and the exploded rows are never shuffled. A task holds one block of entity numbers in memory
    and emits them one at a time.
    """
    positive_sizes = sizes.where(f"{ident(count_column)} > 0")
    n_entities = (
        positive_sizes.selectExpr(f"sum({ident(count_column)})").first()[0] or 0
    )
    n_tasks = estimate_task_count(sizes.sparkSession, n_entities, values_each)
    block_size = max(1, math.ceil(n_entities / (4 * n_tasks)))
    blocks = positive_sizes.selectExpr(
        "*",
        f"explode(sequence(0L, {ident(count_column)} - 1L, {block_size}L)) AS _first",
    )
    entity_numbers = (
        f"sequence(_first, least(_first + {block_size}L, {ident(count_column)}) - 1L)"
    )
    entities = (
        blocks.repartition(n_tasks)
        .selectExpr("*", f"explode({entity_numbers}) AS {ENTITY_NO}")
        .drop("_first", count_column)
    )
    # Whole-stage codegen fuses an explode with the steps after it and buffers all output for one input row: here,
    # every value of a whole block. Coalescing to the same partition count ends the codegen stage without a shuffle.
    return entities.coalesce(n_tasks)


def explode_records(
    entities: DataFrame, count: int | Sql, max_count: int = 0
) -> DataFrame:
    """Explode each entity into ``count`` records, numbered from 0 in ``row_no``.

    If ``max_count`` exceeds ``BLOCK_RECORDS``, records are split into blocks and repartitioned before being exploded.
    """
    if max_count <= BLOCK_RECORDS:
        return entities.selectExpr(
            "*", f"explode(if({count} > 0, sequence(0, {count} - 1), NULL)) AS {ROW_NO}"
        )
    block_starts = f"explode(if({count} > 0, sequence(0, {count} - 1, {BLOCK_RECORDS}), NULL)) AS _first"
    n_tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_numbers = f"explode(sequence(_first, _first + least({BLOCK_RECORDS}, {count} - _first) - 1)) AS {ROW_NO}"
    return (
        entities.selectExpr("*", block_starts)
        .repartition(n_tasks)
        .selectExpr("*", row_numbers)
        .drop("_first")
    )


def estimate_task_count(
    spark: SparkSession, n_entities: int, values_each: float
) -> int:
    """Estimate the number of tasks for sampling ``values_each`` values for each of ``n_entities`` entities."""
    n_values = n_entities * values_each
    min_tasks = max(
        math.ceil(n_values / _MAX_VALUES_PER_TASK),
        math.ceil(n_entities / _MAX_ENTITIES_PER_TASK),
    )
    target_parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_values / _MIN_VALUES_PER_TASK),
    )
    return max(1, min_tasks, target_parallelism)
