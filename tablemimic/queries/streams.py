"""Queries that run each streaming job over all available data in a stored table and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemimic.dataset import MOCK_PREFIX
from tablemimic.functions.sql import literal
from tablemimic.hospital import MAX_RECORDS
from tablemimic.operators.reshape import SLOTS, union_all
from tablemimic.operators.review import PASSED
from tablemimic.operators.spine import ENTITY_NO, ROW_NO
from tablemimic.queries.generation import (
    EMERGENCY_OUTPUT_COLUMNS,
    build_empty_mock_result,
)
from tablemimic.queries.inputs import Inputs
from tablemimic.schema import FIELD_KEYS, PROFILE_SCHEMA
from tablemimic.sources.area import Area
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.scratch import create_scratch_folder
from tablemimic.specs import Records
from tablemimic.streaming import profiles, screening
from tablemimic.streaming.requests import (
    REQUEST_SCHEMA,
    serve_requests,
    read_served_records,
)
from tablemimic.streaming.runner import StreamConfig, read_file_stream, await_queries

TYPED_APPOINTMENT_SCHEMA = (
    "fyear string, partyear int, pseudo_id string, attendkey bigint, apptage int,"
    " apptdate date, reqdate date, dnadate date, waitdays int, waiting bigint"
)


def _read_stream(
    inputs: Inputs, table: str, schema: StructType | str | None = None
) -> DataFrame:
    return read_file_stream(
        inputs.spark, inputs.delivered(table).path, schema or inputs.read(table).schema
    )


def _read_appointment_stream(inputs: Inputs) -> Records:
    return inputs.dataset.records("outpatient", _read_stream(inputs, "outpatient"))


def _create_run_once_schedule(spark: SparkSession) -> StreamConfig:
    return StreamConfig(create_scratch_folder(spark, "progress").path)


def stream_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain value counts over the appointment stream, with disclosure controls applied."""
    store = ProfileStore.scratch(spark, "counts")
    await_queries(
        profiles.stream_value_counts(
            _read_appointment_stream(Inputs(spark, data_dir)),
            store,
            _create_run_once_schedule(spark),
        )
    )
    return store.read().select(*FIELD_KEYS, *SLOTS, "weight")


def stream_profile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the histogram of appointments per patient over a stream that may redeliver records."""
    store = ProfileStore.scratch(spark, "relationships")
    await_queries(
        profiles.stream_relationships(
            _read_appointment_stream(Inputs(spark, data_dir)),
            store,
            _create_run_once_schedule(spark),
        )
    )
    return store.read().selectExpr(
        "table_name", "bigint(value_numeric) AS n_records", "weight"
    )


def stream_review_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run disclosure checks on the streamed draft profile and count rows by table and outcome."""
    area = Area.scratch(spark, "screened")
    table = "profile"
    draft_stream = _read_stream(
        Inputs(spark, data_dir), "draft_profile", PROFILE_SCHEMA
    )
    await_queries(
        screening.screen_profile_rows(
            draft_stream, area, table, _create_run_once_schedule(spark)
        )
    )
    outcomes_df = (
        area.read(table)
        .withColumn("outcome", F.lit(PASSED))
        .unionByName(area.read(screening.get_quarantine_table_name(table)))
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.count("*").alias("n_rows")
    )


def stream_conform_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped appointment stream and return the union of accepted and quarantined rows."""
    area = Area.scratch(spark, "typed")
    table = "appointments"
    extract_stream = _read_stream(Inputs(spark, data_dir), "outpatient_extract")
    await_queries(
        screening.cast_text_records(
            extract_stream,
            StructType.fromDDL(TYPED_APPOINTMENT_SCHEMA),
            area,
            table,
            _create_run_once_schedule(spark),
        )
    )
    quarantined_df = area.read(screening.get_quarantine_table_name(table)).selectExpr(
        "* EXCEPT (original)", "true AS quarantined"
    )
    return (
        area.read(table)
        .selectExpr("*", "'' AS bad_fields", "false AS quarantined")
        .unionByName(quarantined_df)
    )


def stream_generate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process streamed requests for mock emergency patients and return the main columns of all stored visits."""
    inputs = Inputs(spark, data_dir)
    target = Area.scratch(spark, "mock")
    request_stream = _read_stream(inputs, "mock_requests", REQUEST_SCHEMA)
    store = ProfileStore(inputs, "released_profile")
    options = {"families": ["emergency"], "max_records": MAX_RECORDS}
    await_queries(
        serve_requests(
            request_stream,
            store,
            target,
            inputs.dataset,
            _create_run_once_schedule(spark),
            **options,
        )
    )

    def read_visits(table: str) -> DataFrame:
        key_exprs = [
            "request_id",
            f"int({ENTITY_NO}) AS patient_no",
            ROW_NO,
            f"{literal(table)} AS table_name",
        ]
        return read_served_records(target, table).selectExpr(
            *key_exprs, *EMERGENCY_OUTPUT_COLUMNS
        )

    if tables := [
        name.removeprefix(MOCK_PREFIX)
        for name in target.tables()
        if name.startswith(MOCK_PREFIX)
    ]:
        return union_all(map(read_visits, tables))
    key_schema = "request_id bigint, patient_no int, row_no int, table_name string"
    return build_empty_mock_result(
        inputs, "emergency", key_schema, EMERGENCY_OUTPUT_COLUMNS
    )
