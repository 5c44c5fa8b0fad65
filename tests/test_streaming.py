"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tablemimic import Records, TableSpec
from tablemimic.plans import generation, publishing
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.streaming import profiles, screening
from tablemimic.streaming.requests import (
    REQUEST_SCHEMA,
    serve_requests,
    read_served_records,
)
from tablemimic.streaming.runner import StreamConfig, read_file_stream, await_queries
from tests.support import assert_rows_equal, make_profile, collect_sorted_rows, table


class FileStreamSource:
    """An input directory for a streaming job, together with the job's checkpoint location."""

    def __init__(self, base_dir: Path) -> None:
        self.path = str(base_dir / "inbox")
        self.progress = base_dir / "progress"
        self.schedule = StreamConfig(str(self.progress))

    def deliver(self, df):
        """Append one Parquet file and return a stream that reads all files, one per micro-batch."""
        df.coalesce(1).write.mode("append").parquet(self.path)
        return read_file_stream(
            df.sparkSession, self.path, df.schema, maxFilesPerTrigger="1"
        )

    def crash_before_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
        for commits_dir in self.progress.glob("*/commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commits_dir.iterdir()
                if entry.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path)


def test_disclosure_policy_applies_to_cumulative_counts(spark, inbox, new_area):
    store = ProfileStore(new_area())

    def run_and_collect(stream_df):
        await_queries(
            profiles.stream_value_counts(Records(stream_df, "t"), store, inbox.schedule)
        )
        return collect_sorted_rows(store.read(), "value_string", "weight")

    assert run_and_collect(
        inbox.deliver(table(spark, "x string", ["a", "a", "rare", *[None] * 7]))
    ) == [(None, 5)]
    inbox.crash_before_last_commit()
    inbox.deliver(table(spark, "x string", ["a", "a", None]))
    assert run_and_collect(inbox.deliver(table(spark, "x string", ["a", "rare"]))) == [
        ("a", 5),
        (None, 10),
    ]
    assert len((store.area.root / store.name).children()) == 1


def test_batch_rewrites_only_tables_with_changed_published_counts(
    spark, inbox, new_area
):
    store = ProfileStore(new_area())

    def ingest_and_list_files(*rows):
        stream_df = inbox.deliver(table(spark, "year string, x double", rows))
        records = Records(
            stream_df,
            "t",
            TableSpec(value_types={"x": "DISCRETE"}, exclude=["year"]),
            split_by="year",
        )
        await_queries(profiles.stream_value_counts(records, store, inbox.schedule))
        return sorted(store.read().inputFiles())

    initial_files = ingest_and_list_files(*[("a", 0.0), ("b", 0.0)] * 5)
    assert ingest_and_list_files(("a", 7.0)) == initial_files
    updated_files = ingest_and_list_files(*[("b", -0.0), ("b", 0.1)] * 5)
    assert updated_files[0] == initial_files[0] and updated_files[1] != initial_files[1]
    expected = [("t_a", 0, 5), ("t_b", 0, 10), ("t_b", 0.1, 5)]
    assert (
        collect_sorted_rows(store.read(), "table_name", "value_numeric", "weight")
        == expected
    )


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key, value):
        original_conf[key] = spark.conf.get(key)
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def test_count_state_retains_one_row_per_patient(spark, inbox, new_area, settings):
    settings("spark.sql.shuffle.partitions", "1")
    for batch_id in range(10):
        stream_df = inbox.deliver(
            table(
                spark,
                "e int, k int",
                [(patient_id, batch_id) for patient_id in range(30)],
            )
        )
    store = ProfileStore(new_area())
    [query] = profiles.stream_relationships(
        Records(stream_df, "t", TableSpec("k", "e")), store, inbox.schedule
    )
    await_queries([query])
    state_row_counts = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ]
    assert max(state_row_counts) == 60 and state_row_counts[-1] == 30
    assert collect_sorted_rows(store.read(), "value_numeric", "weight") == [(10, 30)]


def test_deduplicates_records_and_updates_histogram_across_batches(
    spark, inbox, new_area, settings
):
    # Disable the trailing no-data batch, which only evicts state, so each crash replays a batch with records.
    settings("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    store = ProfileStore(new_area())

    def ingest_and_collect(*rows):
        records = Records(
            inbox.deliver(table(spark, "e string, k int", rows)),
            "t",
            TableSpec("k", "e"),
        )
        await_queries(profiles.stream_relationships(records, store, inbox.schedule))
        return collect_sorted_rows(store.read(), "value_numeric", "weight")

    assert ingest_and_collect(("a", 1), ("b", None), (None, 9)) == [(0, 1), (1, 1)]
    inbox.crash_before_last_commit()
    assert ingest_and_collect(("a", 1), ("a", 2), ("b", 1), ("b", 3)) == [(2, 2)]
    inbox.crash_before_last_commit()
    assert ingest_and_collect(("a", 2)) == [(2, 2)]
    assert ingest_and_collect(("a", None), ("b", 4), ("c", 1)) == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    store.clear()
    with pytest.raises(StreamingQueryException, match="other than this job"):
        ingest_and_collect(("d", 1))


def test_backlog_updates_state_once_per_patient(spark, inbox, new_area):
    stream_df = inbox.deliver(
        table(
            spark,
            "e int, k int",
            [(record_id % 30, record_id) for record_id in range(90)],
        )
    )
    store = ProfileStore(new_area())
    [query] = profiles.stream_relationships(
        Records(stream_df, "t", TableSpec("k", "e")), store, inbox.schedule
    )
    await_queries([query])
    assert [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ] == [30]
    assert collect_sorted_rows(store.read(), "value_numeric", "weight") == [(3, 30)]


@pytest.mark.parametrize("backlog", [0, 1, 5, 10])
def test_null_and_duplicate_key_counts_are_independent_of_backlog_size(
    spark, inbox, new_area, backlog
):
    rows = [
        (None, 1),
        ("a", 1),
        ("a", 1),
        ("b", None),
        ("", None),
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("", None),
        ("c", 3),
    ]
    store = ProfileStore(new_area())
    for batch in (rows[:backlog], rows[backlog:]):
        records = Records(
            inbox.deliver(table(spark, "e string, k int", batch)),
            "t",
            TableSpec("k", "e"),
        )
        await_queries(profiles.stream_relationships(records, store, inbox.schedule))
    assert collect_sorted_rows(store.read(), "value_numeric", "weight") == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]


def test_profile_rows_are_stored_or_quarantined_exactly_once(spark, inbox, new_area):
    area = new_area()
    valid_row = {"value_string": "a", "weight": 5}
    for rows in ([valid_row, valid_row], [valid_row, {"weight": 4}]):
        await_queries(
            screening.screen_profile_rows(
                inbox.deliver(make_profile(spark, rows)),
                area,
                "profile",
                inbox.schedule,
            )
        )
        inbox.crash_before_last_commit()
    assert_rows_equal(ProfileStore(area).read(), make_profile(spark, [valid_row] * 3))
    assert collect_sorted_rows(
        area.read("profile_quarantine"), "weight", "outcome"
    ) == [(4, "check_disclosure_controls")]


def test_records_with_failed_casts_are_quarantined_with_original_text(
    spark, inbox, new_area
):
    area = new_area()
    schema = StructType.fromDDL("n int")
    for raw_values in (["1.5", None], ["1,204", "2"]):
        await_queries(
            screening.cast_text_records(
                inbox.deliver(table(spark, "n string", raw_values)),
                schema,
                area,
                "t",
                inbox.schedule,
            )
        )
        inbox.crash_before_last_commit()
    assert collect_sorted_rows(area.read("t")) == [(1,), (2,), (None,)]
    assert collect_sorted_rows(
        area.read("t_quarantine"), "original.n", "bad_fields"
    ) == [("1,204", "n")]


def test_requests_are_served_exactly_once_regardless_of_batching(
    spark, dataset, clinic_profile, tmp_path, new_area
):
    requests = [
        (1, "visits_1819", 4),
        (2, "visits_1819", 3),
        (3, "visits_1819", 0),
        (4, "visits_0001", 2),
        (5, "other", 2),
    ]

    def serve_batches(label, *batches):
        source = FileStreamSource(tmp_path / label)
        target = new_area(f"{label}_mock")
        for batch in batches:
            requests_df = source.deliver(table(spark, REQUEST_SCHEMA, batch))
            await_queries(
                serve_requests(
                    requests_df, clinic_profile, target, dataset, source.schedule
                )
            )
            source.crash_before_last_commit()
        assert list(target.count_rows(target.tables()).values()) == [0, 21, 0, 21]
        return read_served_records(target, "visits_1819")

    single_batch_df = serve_batches("a", requests)
    assert set(single_batch_df.columns) == {
        "request_id",
        "entity_no",
        "row_no",
        *dataset.layout("visits").names,
    }
    assert single_batch_df.select("patient").distinct().count() == 7
    assert_rows_equal(serve_batches("b", requests[1:], requests[:1]), single_batch_df)


def test_generated_table_passes_validation_after_requests_append_rows(
    spark, dataset, clinic_profile, inbox, new_area
):
    target = new_area()
    generation.generate_tables({"visits_1819": 40}, clinic_profile, target, dataset)
    for request in ((1, "visits_1819", 4), (2, "visits_1819", 6)):
        requests_df = inbox.deliver(table(spark, REQUEST_SCHEMA, [request]))
        await_queries(
            serve_requests(requests_df, clinic_profile, target, dataset, inbox.schedule)
        )
        inbox.crash_before_last_commit()
    stored_df = target.read("mock_visits_1819")
    assert stored_df.count() == stored_df.distinct().count() == 150
    assert publishing.check_tables(target, dataset).passed
    assert publishing.check_rows(
        publishing.read_mock_tables(target, dataset), dataset
    ).passed
