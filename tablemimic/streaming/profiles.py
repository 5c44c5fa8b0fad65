"""Streaming jobs that incrementally update a stored profile.

Raw counts and keys are held only in Spark's state store. Each job needs a dedicated profile store, which receives
only data that is safe to retain. Records may arrive months late or be redelivered at any time, so late data is never
dropped; on a large deployment, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from tablemimic.errors import Refused
from tablemimic.functions.sql import (
    as_agg_columns,
    as_select_exprs,
    ident,
    is_in,
    literal,
)
from tablemimic.operators.cells import build_slot_expressions
from tablemimic.operators.conform import as_profile
from tablemimic.operators.disclosure import apply_policy
from tablemimic.operators.relationships import to_relationship_rows
from tablemimic.operators.reshape import SLOTS, stack
from tablemimic.schema import VALUE_COLUMN_BY_TYPE, DISCRETE, FIELD_KEYS, PROFILE_SCHEMA
from tablemimic.sources.files import Location, own_folders
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.small import collect_bounded
from tablemimic.specs import DisclosurePolicy, Records
from tablemimic.streaming.runner import StreamConfig, computed_once, write_idempotent


def stream_value_counts(
    records: Records,
    store: ProfileStore,
    config: StreamConfig,
    policy: DisclosurePolicy = DisclosurePolicy(),
) -> list[StreamingQuery]:
    """Profile the categorical, discrete and date columns. The policy applies to running totals, not per batch.

    The state holds one count per value. Each batch emits only the publishable totals that changed, and only the
    affected tables are rewritten. If the columns change, the job reprocesses all files.
    """
    exprs_by_type = {
        kind: build_slot_expressions(records, kind) for kind in VALUE_COLUMN_BY_TYPE
    }
    # A single aggregation must handle all types, so values are cast to strings. Adding 0 normalizes -0.0 to 0.0.
    string_exprs = {
        n: f"string({v}{' + 0D' * (kind == DISCRETE)})"
        for kind, exprs in exprs_by_type.items()
        for n, v in exprs.items()
    }
    if not string_exprs:
        raise ValueError(
            "the table has no categorical, discrete or date column to count"
        )
    id_columns = {"table_key": records.table_key}
    counts_df = stack(
        records.rows,
        id_columns,
        string_exprs,
        lambda df: df.groupBy(*df.columns).count(),
    )
    type_cases = " ".join(
        f"WHEN {is_in('field_name', exprs)} THEN {literal(kind)}"
        for kind, exprs in exprs_by_type.items()
    )
    columns = {
        "table_name": records.name_from("table_key"),
        "value_type": f"CASE {type_cases} END",
        "n": "count",
    }
    for kind, value_column in VALUE_COLUMN_BY_TYPE.items():
        columns[value_column] = (
            f"if(value_type = {literal(kind)}, try_cast(value AS {SLOTS[value_column]}), NULL)"
        )
    totals_df = as_profile(
        apply_policy(
            counts_df.selectExpr("field_name", *as_select_exprs(columns)), policy
        )
    )
    job_name = f"counts-{hashlib.sha256(repr(string_exprs).encode()).hexdigest()[:12]}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df) as updates_df:
            if batch_id:
                _merge_totals(
                    updates_df,
                    store,
                    Location(store.area.spark, config.checkpoint)
                    / f"{job_name}-{batch_id}",
                )
            else:
                store.replace(updates_df)
                store.area.prune(store.name)

    return [
        config.start(
            totals_df.writeStream.outputMode("update").foreachBatch(process_batch),
            job_name,
        )
    ]


def _merge_totals(
    updates_df: DataFrame, store: ProfileStore, journal: Location
) -> None:
    """Upsert totals into the store, keeping the larger weight because totals only increase.

    The result is staged in ``journal`` first so that an interrupted merge can be retried.
    """
    affected_tables = [
        row.table_name
        for row in collect_bounded("tables", updates_df.select("table_name").distinct())
    ]
    if not affected_tables:
        return
    combined_df = updates_df.unionByName(
        store.read().where(is_in("table_name", affected_tables))
    )
    write_idempotent(
        as_profile(
            combined_df.groupBy(*FIELD_KEYS, *SLOTS).agg(
                *as_agg_columns(weight="max(weight)")
            )
        ),
        journal,
    )
    store.merge(store.area.spark.read.schema(PROFILE_SCHEMA).parquet(journal.path))
    own_folders.remove(journal)


def stream_relationships(
    records: Records, store: ProfileStore, config: StreamConfig
) -> list[StreamingQuery]:
    """Maintain a histogram of distinct records per entity. Redelivered records are counted once.

    The state holds each distinct entity-record pair and one count per entity. Each batch applies histogram deltas
    for its own entities only. The store records the last applied batch, so replaying it is idempotent.
    The first batch, which by default holds the whole backlog, has no previous counts to compute and shuffles less.
    """
    spec = records.spec
    if not (spec.entity_key and spec.record_key):
        raise ValueError("the spec must name an entity key and a record key")
    columns = {
        "table_name": records.table_name,
        "parent": ident(spec.entity_key),
        "record": ident(spec.record_key),
    }
    new_pairs_df = _deduplicate_stream(
        records.rows.selectExpr(*as_select_exprs(columns)).where("parent IS NOT NULL")
    )
    # Each pair adds to a running total and to a per-batch count, keyed by a timestamp that is stable across replays.
    # The watermark evicts per-batch counts right after the batch, but never the totals, which have no timestamp.
    # In the first batch the two counts would be equal, so only the running total is computed.
    timestamps_expr = (
        "if(in_first_batch, array(NULL), array(NULL, current_timestamp()))"
    )
    timestamped_df = new_pairs_df.selectExpr(
        "*", f"explode({timestamps_expr}) AS batch"
    )
    aggregations = as_agg_columns(links="count(*)", records="count(record)")
    counts_df = (
        timestamped_df.withWatermark("batch", "0 seconds")
        .groupBy("table_name", "parent", "batch")
        .agg(*aggregations)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_label = store.made_from()
        if last_batch_label == config.batch_label(batch_id):
            # Consume the replayed batch anyway: Spark only commits state for batches whose rows were read.
            batch_df.write.format("noop").mode("overwrite").save()
            return
        deltas_df = _compute_histogram_deltas(batch_df, batch_id)
        if batch_id:
            if last_batch_label != config.batch_label(batch_id - 1):
                raise Refused(
                    f"the store {store.name} was changed by something other than this job"
                )
            deltas_df = deltas_df.union(
                store.read().selectExpr("table_name", "bigint(value_numeric)", "weight")
            )
        histogram_df = deltas_df.groupBy("table_name", "n_records").agg(
            *as_agg_columns(weight="sum(change)")
        )
        profile = to_relationship_rows(
            histogram_df.where("weight > 0"), spec.record_key, spec.entity_key
        )
        store.replace(profile, made_from=config.batch_label(batch_id))
        store.area.prune(store.name)

    return [
        config.start(
            counts_df.writeStream.outputMode("update").foreachBatch(process_batch),
            "relationships",
        )
    ]


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows across the whole stream and add an ``in_first_batch`` flag.

    On a stream, ``dropDuplicates`` shuffles every row, sending all duplicates of a row to a single task.
    To reduce skew, each Arrow batch is deduplicated map-side before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark exposes the micro-batch ID only as a task-local property; there is no SQL function for it.
        is_first_batch = (
            TaskContext.get().getLocalProperty("streaming.sql.batchId") == "0"
        )
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
                .cast(batch.schema)
            )
            yield from distinct.add_column(
                0, "in_first_batch", pa.repeat(is_first_batch, len(distinct))
            ).to_batches()

    output_schema = StructType(
        [StructField("in_first_batch", BooleanType()), *stream_df.schema]
    )
    return stream_df.mapInArrow(deduplicate_batches, output_schema).dropDuplicates(
        stream_df.columns
    )


def _compute_histogram_deltas(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Return histogram deltas per updated entity: +1 for its new record count and -1 for its previous one, if any."""
    if not batch_id:
        return batch_df.where("batch IS NULL").selectExpr(
            "table_name", "records AS n_records", "1D AS change"
        )
    aggregations = as_agg_columns(
        now="if(count(batch) = 1, max(records), raise_error('the clock has gone back behind an earlier batch'))",
        before="sum(if(batch IS NULL, records, -records))",
        known="sum(if(batch IS NULL, links, -links)) > 0",
    )
    deltas_expr = "stack(2, now, 1D, before, if(known, -1D, 0D)) AS (n_records, change)"
    return (
        batch_df.groupBy("table_name", "parent")
        .agg(*aggregations)
        .selectExpr("table_name", deltas_expr)
    )
