"""End-to-end job tests on a small dataset, covering outputs, validation errors and idempotency."""

import gc
import weakref
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyarrow import parquet
from pyspark.sql.types import StructType

from tablemimic import DisclosurePolicy, Records, TableSpec
from tablemimic.errors import (
    DisclosureRisk,
    MissingTableError,
    Refused,
    SchemaMismatch,
    UnknownName,
)
from tablemimic.operators.conform import conform
from tablemimic.operators.reshape import union_all
from tablemimic.operators.summaries import STANDARD_SUMMARIES, summarise_counts
from tablemimic.plans import generation, ingest, maintenance, publishing, release
from tablemimic.plans.end_to_end import STAGES, FamilyPipeline
from tablemimic.plans.look_alike import generate_mock_rows
from tablemimic.plans.profiling import profile_dataset
from tablemimic.plans.review import Review, review_store
from tablemimic.sources.catalog import Database
from tablemimic.sources.plain import PlainFolder
from tablemimic.sources.profile_store import ProfileStore
from tests import clinic
from tests.support import (
    assert_rows_equal,
    failing,
    make_profile,
    collect_sorted_rows,
    table,
)


def test_ingest_splits_by_year_and_audits_expected_tables(spark, dataset, new_area):
    source = new_area("source")
    yearly = new_area("yearly")
    rows = [
        ("9900", "a", 1),
        ("9900", "a", 1),
        ("9900", None, None),
        ("9900", "A", None),
        ("5051", "b", 2),
    ]
    source.replace(
        "calls", table(spark, "year string, patient string, visit bigint", rows)
    )
    assert (
        ingest.store_yearly_tables(source, yearly, dataset)
        == ["calls_5051", "calls_9900"]
        == yearly.tables()
    )
    report = ingest.audit_yearly_tables(yearly, dataset)
    assert collect_sorted_rows(report.where("present")) == [
        ("calls_9900", True, 4, 1, 2, 1, 2, 1)
    ]
    assert report.where("NOT present AND n_rows IS NULL").count() == 4


def test_yearly_tables_and_single_extract_produce_same_profile(
    dataset, clinic_records, clinic_profile, new_area
):
    yearly = new_area("yearly")
    store = ProfileStore(new_area())
    ingest.store_yearly_tables(clinic_records, yearly, dataset)
    yearly.replace(
        "visits_1920", yearly.read("visits_1920").selectExpr("*", "'A' AS group_01")
    )
    for _ in range(2):
        profile_dataset(yearly, store, dataset)
    non_continuous = "value_type <> 'CONTINUOUS'"
    assert_rows_equal(
        store.read().where(non_continuous), clinic_profile.read().where(non_continuous)
    )
    assert collect_sorted_rows(
        store.read("visits_1819", "code_01"), "value_string", "weight"
    ) == [("A1", 150), ("B1", 150)]


def test_unexpected_year_is_profiled(spark, dataset, new_area):
    source = new_area("source")
    store = ProfileStore(new_area())
    for name in ("calls_5051", "calls_extract"):
        source.replace(
            name,
            table(
                spark,
                "year string, patient string, visit bigint",
                [("5051", "a", 1)] * 5,
            ),
        )
    profile_dataset(source, store, dataset)
    assert collect_sorted_rows(store.read(), "table_name", "field_name") == [
        ("calls_5051", "visit"),
        ("calls_5051", "year"),
    ]


def test_failed_profiling_leaves_store_unchanged(
    spark, dataset, clinic_records, new_area
):
    def summarise_with_id_leak(cells, policy):
        renamed_df = cells.selectExpr(
            "* EXCEPT (field_name, value_string)",
            "'patient' field_name",
            "entity value_string",
        )
        return summarise_counts(renamed_df, DisclosurePolicy(1, 1))

    store = ProfileStore(new_area())
    store.replace(make_profile(spark, [{}]))
    with pytest.raises(DisclosureRisk, match="patient"):
        profile_dataset(
            clinic_records,
            store,
            dataset,
            summaries={**STANDARD_SUMMARIES, "DATE": summarise_with_id_leak},
        )
    with pytest.raises(MissingTableError):
        profile_dataset(new_area("empty"), store, dataset)
    assert store.read().count() == 1


def test_request_validation_assigns_first_matching_status(spark):
    confirmed_at = datetime(2021, 5, 4, 12, 56)
    cases = [
        ({}, confirmed_at + timedelta(seconds=599), "released"),
        (
            {},
            confirmed_at.replace(hour=14, tzinfo=timezone(timedelta(hours=2))),
            "released",
        ),
        ({}, confirmed_at + timedelta(seconds=600), "unconfirmed"),
        ({}, confirmed_at - timedelta(seconds=600), "unconfirmed"),
        ({"safety_dt": "2021-05-04 12:56:00"}, confirmed_at, "bad_date"),
        ({"approved_date": "2021-02-30"}, datetime(2000, 1, 1), "bad_date"),
        ({"reviewer_name": "", "safety_dt": "now"}, confirmed_at, "incomplete"),
        ({"approver_email": None}, confirmed_at, "incomplete"),
    ]
    requests = union_all(
        replace(clinic.RELEASE_FORM, **overrides).as_request(spark, now)
        for overrides, now, _ in cases
    )
    assert [row.status for row in release.validate_requests(requests).collect()] == [
        status for *_, status in cases
    ]


def test_release_overwrites_target_and_writes_audit_log_unless_rejected(
    spark, dataset, clinic_profile, new_area
):
    target = ProfileStore(new_area("open"))
    audit = new_area("audit")
    request = clinic.RELEASE_FORM.as_request(spark, clinic.NOW)
    review = review_store(clinic_profile, new_area("reports"), dataset.review_rules())
    with pytest.raises(MissingTableError):
        release.release_profile(request, clinic_profile, target, audit, review)
    target.replace(make_profile(spark, [{}]))
    with pytest.raises(Refused, match="unconfirmed"):
        release.release_profile(
            clinic.RELEASE_FORM.as_request(spark), clinic_profile, target, audit, review
        )
    assert target.read().count() == 1 and audit.tables() == []

    release.release_profile(request, clinic_profile, target, audit, review)
    assert_rows_equal(target.read(), clinic_profile.read())
    reviewer = ("A. Checker", "checker@clinic.example", date(2021, 4, 28))
    approver = ("B. Manager", "manager@clinic.example", date(2021, 5, 2))
    assert collect_sorted_rows(audit.read(release.AUDIT_TABLE)) == [
        (clinic.NOW, "secure", "open", "profile", *reviewer, *approver)
    ]


def test_release_rejects_unreviewed_or_unsafe_draft(spark, data_dir, new_area):
    draft = ProfileStore(PlainFolder(spark, data_dir), "draft_profile")
    target = ProfileStore(new_area("open"))
    request = clinic.RELEASE_FORM.as_request(spark, clinic.NOW)
    audit = new_area("audit")
    target.clear()
    with pytest.raises(DisclosureRisk, match="not been reviewed"):
        release.release_profile(
            request, draft, target, audit, Review(new_area("reports"))
        )
    with pytest.raises(DisclosureRisk, match="scan_health_numbers"):
        release.process_requests(request, draft, target, audit)
    assert target.read().isEmpty() and audit.tables() == []


def test_republishing_leaves_no_stale_rows_for_any_parquet_reader(
    spark, new_area, tmp_path
):
    source, users_dir = new_area(), tmp_path / "users"
    for n_rows in (9, 4):
        source.replace("mock_1", spark.range(n_rows))
        publishing.publish_tables(
            source, PlainFolder(spark, str(users_dir)), publishing.TableFilter("mock")
        )
    assert (
        spark.read.parquet(str(users_dir / "mock_1")).count()
        == parquet.read_table(users_dir / "mock_1").num_rows
        == 4
    )
    assert spark.read.parquet(str(users_dir), recursiveFileLookup=True).count() == 4


def test_generation_matches_schema_and_is_deterministic(
    dataset, clinic_profile, new_area, caplog
):
    target = new_area()
    patient_counts = {"visits_1819": 40, "visits_1920": 40, "calls_9900": 5}
    generation.generate_tables(patient_counts, clinic_profile, target, dataset)
    first_run = {
        name: collect_sorted_rows(target.read(name)) for name in target.tables()
    }
    assert "calls_9900" in caplog.text
    assert collect_sorted_rows(
        generation.build_generation_report(
            patient_counts, clinic_profile, target, dataset
        )
    ) == [
        ("calls_9900", "mock_calls_9900", 5, False, 3, 0, 0),
        ("visits_1819", "mock_visits_1819", 40, True, 8, 40, 120),
        ("visits_1920", "mock_visits_1920", 40, True, 8, 40, 120),
    ]
    combined_df = target.read("mock_visits_1819").union(target.read("mock_visits_1920"))
    assert (
        combined_df.schema == dataset.layout("visits")
        and combined_df.select("patient").distinct().count() == 80
    )
    assert collect_sorted_rows(
        combined_df.select("code_01", "group_01").distinct()
    ) == [("A1", "A"), ("B1", "B")]

    generation.generate_tables(patient_counts, clinic_profile, target, dataset)
    assert {
        name: collect_sorted_rows(target.read(name)) for name in target.tables()
    } == first_run


def test_resume_regenerates_only_tables_with_changed_inputs(
    dataset, clinic_profile, new_area
):
    target = new_area()
    store = ProfileStore(new_area("open"))

    def resume_and_get_versions(patient_counts):
        generation.generate_tables(patient_counts, store, target, dataset, resume=True)
        return [int(target.current(name).folder.path[-1]) for name in target.tables()]

    store.copy_from(clinic_profile)
    assert resume_and_get_versions({"visits_1819": 5, "visits_1920": 5}) == [1, 1]
    assert resume_and_get_versions({"visits_1819": 5, "visits_1920": 6}) == [1, 2]
    store.merge(clinic_profile.read().where("field_name <> 'sex'"))
    assert resume_and_get_versions({"visits_1819": 5}) == [2, 2]


def test_plan_is_garbage_collected_after_write_and_not_rebuilt_on_resume(
    dataset, clinic_profile, new_area, monkeypatch
):
    target = new_area()
    patient_counts = {"visits_1819": 5}
    plans = weakref.WeakValueDictionary()
    generation.generate_tables(
        patient_counts,
        clinic_profile,
        target,
        dataset,
        resume=True,
        on_stored=plans.setdefault,
    )
    gc.collect()
    assert target.count_rows(target.tables()) == {"mock_visits_1819": 15} and not plans
    monkeypatch.setattr(generation, "MockTable", None)
    generation.generate_tables(
        patient_counts, clinic_profile, target, dataset, resume=True
    )


@pytest.mark.parametrize(
    ("max_records", "expected"), [(None, 260_000), (10_000, 10_000)]
)
def test_records_per_patient_are_capped_only_when_max_records_is_set(
    spark, dataset, new_area, max_records, expected
):
    store = ProfileStore(new_area("open"))
    target = new_area()
    histogram = {
        "table_name": "calls_0001",
        "value_type": "RELATIONSHIP",
        "value_numeric": 260_000,
        "weight": 1,
    }
    store.replace(make_profile(spark, [histogram]))
    generation.generate_tables(
        {"calls_0001": 1}, store, target, dataset, max_records=max_records
    )
    counts = (
        target.read("mock_calls_0001")
        .selectExpr("count(*)", "count(DISTINCT visit)")
        .first()
    )
    assert counts[0] == expected and counts[1] > 0.999 * expected


def test_generation_rejects_unknown_family_before_writing(
    dataset, clinic_profile, new_area
):
    with pytest.raises(UnknownName, match="letters"):
        generation.generate_tables(
            {"visits_1819": 1, "letters_1819": 1}, clinic_profile, new_area(), dataset
        )
    assert new_area().tables() == []


@pytest.mark.parametrize("to_catalog", [False, True])
def test_publishing_overwrites_only_selected_tables(spark, new_area, to_catalog):
    spark.sql("CREATE DATABASE IF NOT EXISTS users_test")
    source = new_area()
    target = Database(spark, "users_test") if to_catalog else new_area("users")
    source.replace_each(
        table(
            spark, "name string", ["mock_1", "mock_1", "mock_2", "mock_3", "profile"]
        ),
        "name",
    )
    for name in ("mock_1", "mock_2"):
        target.replace(name, spark.range(7))
    table_filter = publishing.TableFilter(
        "mock_[0-9]",
        include=["mock_1", "mock_2", "profile", "mock_9"],
        exclude=["mock_2"],
    )
    assert collect_sorted_rows(
        publishing.publish_tables(source, target, table_filter)
    ) == [
        ("mock_1", "published", 2, 2),
        ("mock_2", "excluded", 1, None),
        ("mock_3", "not_included", 1, None),
        ("profile", "no_match", 1, None),
    ]
    assert target.count_rows(target.tables()) == {
        "mock_1": 2,
        "mock_2": 7,
    } and target.read("mock_1").columns == ["name"]
    assert publishing.TableFilter("mock").outcome("mock_3") == "published"


def test_check_tables_validates_row_count_and_schema(spark, dataset, new_area):
    area = new_area()
    assert not publishing.check_tables(area, dataset).passed
    calls_df = spark.range(101).selectExpr(
        "id AS visit", "'p' AS patient", "'y' AS year"
    )
    area.replace("mock_calls_0001", calls_df)
    assert publishing.check_tables(area, dataset).passed
    area.replace("mock_calls_0102", calls_df.limit(100))
    area.replace(
        "mock_calls_0203",
        calls_df.selectExpr("int(visit) AS visit", "1 AS b", "2 AS a", "year"),
    )
    checks = publishing.check_tables(area, dataset)
    assert not checks.passed
    assert collect_sorted_rows(checks.report.where("NOT passed")) == [
        ("mock_calls_0102", 100, "", "", "", False),
        ("mock_calls_0203", 101, "patient", "a,b", "visit", False),
    ]
    area.replace("mock_letters_0001", calls_df)
    with pytest.raises(UnknownName):
        publishing.check_tables(area, dataset)


def test_migration_preserves_data_on_failure_and_deletes_backup_on_success(
    spark, dataset, new_area, monkeypatch
):
    area, name = new_area(), "mock_calls_0001"
    area.replace(
        name,
        table(
            spark,
            "visit string, stray int, year string",
            [("3.7", 1, "y"), ("x", 2, "y")],
        ),
    )
    backup = area.current(name).folder
    with pytest.raises(SchemaMismatch, match="patient"):
        maintenance.migrate_table(
            area, name, StructType.fromDDL("patient string NOT NULL")
        )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            maintenance, "conform", lambda df, *_, **__: failing(df, "stray = 2")
        )
        maintenance.migrate_mock_tables(area, dataset)
    with monkeypatch.context() as patch, pytest.raises(Refused, match="number of rows"):
        patch.setattr(
            maintenance, "conform", lambda df, schema, **_: conform(df.limit(1), schema)
        )
        maintenance.migrate_mock_tables(area, dataset)
    assert area.read(name).count() == 2 and area.current(name).folder == backup

    assert maintenance.migrate_mock_tables(area, dataset) == {name: "migrated"}
    assert (
        collect_sorted_rows(area.read(name)) == [("y", None, 3), ("y", None, None)]
        and not backup.exists()
    )
    assert maintenance.migrate_mock_tables(area, dataset) == {name: "skipped"}
    assert (
        maintenance.migrate_table(area, "absent", dataset.layout("calls")) == "skipped"
    )


def test_init_creates_store_and_overwrites_only_when_replace_is_set(spark, new_area):
    store = ProfileStore(new_area())
    assert maintenance.upgrade_profile_store(store) == "skipped" and not store.exists()
    assert maintenance.init_profile_store(store) == "created"
    store.append(make_profile(spark, [{}, {}]))
    assert (
        maintenance.init_profile_store(store) == "skipped" and store.read().count() == 2
    )
    assert (
        maintenance.init_profile_store(store, replace=True) == "replaced"
        and store.read().count() == 0
    )
    store.area.replace(store.name, spark.range(1))
    with pytest.raises(SchemaMismatch):
        maintenance.init_profile_store(store)
    assert (
        maintenance.init_profile_store(store, replace=True) == "replaced"
        and store.read().count() == 0
    )


def test_legacy_nested_store_is_backed_up_and_upgraded_once(spark, data_dir, new_area):
    schema = (
        spark.read.parquet(f"{data_dir}/legacy_profile.parquet")
        .schema["metadata"]
        .dataType.simpleString()
    )
    percentile_template = (
        '{"summary": {"value_type": "CONTINUOUS", "continuous": {"value": %s}}}'
    )
    percentile_rows = [
        ("size", percentile_template % value) for value in (2, 1, 2, "null")
    ]
    flat_row = (
        "code",
        '{"summary": {"categorical": {"value_type": "FLAT", "flat": {"value": "a", "weight": 5}}}}',
    )
    weights_json = '[{"value": "x", "weight": 0.8}, {"weight": 0.3}]'
    distribution_json = f'{{"value_type": "NESTED", "nested": {{"value": {weights_json}, "weight": 10}}}}'
    rows = [
        *percentile_rows,
        flat_row,
        flat_row,
        ("sex", f'{{"summary": {{"categorical": {distribution_json}}}}}'),
        (
            "mydob",
            '{"summary": {"date": {"format": "MMyyyy", "weight": 5, "noise": []}}}',
        ),
        (
            "key",
            '{"value_type": "RELATIONSHIP", "relationship": {"mapping": 3, "frequency": 7}}',
        ),
        ("blank", None),
    ]
    nested_df = table(spark, "field_name string, json string", rows)
    nested_df = nested_df.selectExpr(
        "'t' AS table_name", "field_name", f"from_json(json, '{schema}') AS metadata"
    )
    store = ProfileStore(new_area())
    store.area.replace(store.name, nested_df)

    assert [maintenance.init_profile_store(store) for _ in range(2)] == [
        "upgraded",
        "skipped",
    ]
    assert store.area.read(maintenance.get_backup_table_name(store)).count() == len(
        rows
    )
    assert collect_sorted_rows(store.read().drop("table_name", "value_date")) == [
        ("blank", None, None, None, None, None, None, None),
        ("code", "CATEGORICAL", "a", None, None, None, 5, None),
        ("key", "RELATIONSHIP", None, 3, None, None, 7, None),
        ("mydob", "DEMOGRAPHIC_DATE", "MMyyyy", None, [], None, 5, []),
        (
            "sex",
            "DEMOGRAPHIC_CATEGORICAL",
            None,
            None,
            ["x", None],
            None,
            10,
            [0.8, 0.3],
        ),
        ("size", "CONTINUOUS", None, None, None, [1, 2, 2], None, None),
    ]


def test_mock_rows_depend_only_on_profile_regardless_of_source_partitioning(
    spark, new_area
):
    spec = TableSpec(
        "visit", "patient", value_types={"minutes": "CONTINUOUS", "day": "DATE"}
    )
    source = new_area("source")
    store = ProfileStore(new_area())
    source.replace("visits", clinic.make_visits(spark).repartition(5))
    mock_df = generate_mock_rows(Records(source.read("visits"), "visits", spec), store)
    assert mock_df.columns == [
        "entity_no",
        "row_no",
        "year",
        "sex",
        "code_01",
        "day",
        "minutes",
    ]
    assert (
        mock_df.inputFiles() == []
        and mock_df.count() == 300
        and mock_df.where("code_01 = 'rare'").isEmpty()
    )
    assert_rows_equal(
        mock_df,
        generate_mock_rows(
            Records(clinic.make_visits(spark).coalesce(1), "visits", spec), store
        ),
    )
    assert (
        generate_mock_rows(
            Records(source.read("visits").select("sex"), "people"), store, n_entities=7
        ).count()
        == 7
    )


def make_family_run(dataset, source, new_area, prefix):
    return FamilyPipeline(
        dataset,
        "visits",
        source,
        *(new_area(f"{prefix}_{area}") for area in ("secure", "open", "users")),
    )


def test_running_stages_separately_matches_full_run(
    spark, dataset, clinic_records, new_area
):
    request = clinic.RELEASE_FORM.as_request(spark, clinic.NOW)
    full_run = make_family_run(dataset, clinic_records, new_area, "a")
    assert full_run.run(request)
    assert collect_sorted_rows(full_run.report().drop("profile_rows")) == [
        (name, 300, True, True, 100, 100, 300, 0, True)
        for name in ("visits_1819", "visits_1920")
    ]
    for stage in STAGES:
        stage_run = make_family_run(
            dataset,
            clinic_records if stage == "profile" else new_area("no_records"),
            new_area,
            "b",
        )
        assert stage_run.run(request, stage, stage)
    for name in full_run.users.tables():
        assert_rows_equal(stage_run.users.read(name), full_run.users.read(name))


def test_blocking_finding_stops_pipeline_before_release(spark, dataset, new_area):
    source = new_area("source")
    request = clinic.RELEASE_FORM.as_request(spark, clinic.NOW)
    # Inject a fake email address into a code column, in enough rows that it is not suppressed.
    code_expr = "if(visit < 10, 'jo@mail.example', code_01) AS code_01"
    source.replace(
        "visits", clinic.make_visits(spark).selectExpr("* EXCEPT (code_01)", code_expr)
    )
    pipeline = make_family_run(dataset, source, new_area, "a")
    assert not pipeline.run(request)
    with pytest.raises(DisclosureRisk):
        pipeline.run(request, first="release")
    assert pipeline.open_area.tables() == pipeline.users.tables() == []
    report = (
        pipeline.report().drop("table_name", "source_rows", "profile_rows").distinct()
    )
    assert collect_sorted_rows(report) == [(False, False, 100, 0, 0, 0, False)]
