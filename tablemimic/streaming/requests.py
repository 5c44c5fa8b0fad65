"""Streaming generation of mock patient records on request."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemimic.dataset import MOCK_PREFIX, Dataset
from tablemimic.functions.draws import DEFAULT_SEED
from tablemimic.operators.generate import MockTable
from tablemimic.operators.spine import ENTITY_NO, ROW_NO, explode_entities
from tablemimic.plans.generation import filter_by_families, sum_requested_patients
from tablemimic.plans.parallel import CONCURRENT_JOBS, run_in_parallel
from tablemimic.sources.area import Area
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.streaming.runner import StreamConfig, append_idempotent, computed_once

REQUEST_SCHEMA = "request_id bigint, table_name string, n_patients int"
SERVED_PREFIX = "served_"

_NUMBERING_COLUMNS = ("request_id", ENTITY_NO, ROW_NO)


def serve_requests(
    requests: DataFrame,
    store: ProfileStore,
    target: Area,
    dataset: Dataset,
    config: StreamConfig,
    families: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    max_records: int | None = None,
) -> list[StreamingQuery]:
    """Append each request's records to ``mock_<table_name>`` using that table's schema, creating it if needed.

    ``served_<table_name>`` maps each record's identifiers to its ``request_id``, ``entity_no`` and ``row_no``. The
    generated rows depend only on the seed, the request and the profile snapshot read at job start. Writes are
    idempotent, so replaying a micro-batch after a restart adds no duplicates.
    """
    profile = store.read()

    @lru_cache(CONCURRENT_JOBS)
    def get_mock_table(name: str) -> MockTable:
        spec = dataset.mock_spec(dataset.family_of(name).name, max_records)
        return MockTable(profile, name, spec, seed, budget_share=1 / CONCURRENT_JOBS)

    def serve_table(name: str, requests_df: DataFrame, label: str) -> None:
        table = get_mock_table(name)
        table_requests_df = requests_df.where(F.col("table_name") == name).select(
            "request_id", "n_patients"
        )
        records_df = table.records_of(
            explode_entities(table_requests_df, "n_patients", table.values_per_entity)
        )
        append_idempotent(
            target, MOCK_PREFIX + name, records_df.drop(*_NUMBERING_COLUMNS), label
        )
        id_columns = [*table.spec.entity_ids, *table.spec.record_ids]
        append_idempotent(
            target,
            SERVED_PREFIX + name,
            records_df.select(*_NUMBERING_COLUMNS, *id_columns),
            label,
        )

    def serve_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as requests_df:
            label = config.batch_label(batch_id)
            run_in_parallel(
                requests_df.sparkSession,
                sum_requested_patients(requests_df),
                lambda name: serve_table(name, requests_df, label),
            )

    filtered_df = filter_by_families(requests, dataset, families).where(
        "n_patients > 0"
    )
    return [config.start(filtered_df.writeStream.foreachBatch(serve_batch), "requests")]


def read_served_records(target: Area, table_name: str) -> DataFrame:
    """Return a mock table's requested records with their ``request_id``, ``entity_no`` and ``row_no``."""
    served_df = target.read(SERVED_PREFIX + table_name)
    return served_df.join(
        target.read(MOCK_PREFIX + table_name),
        served_df.drop(*_NUMBERING_COLUMNS).columns,
    )
