"""Tests for the CLI using the small synthetic clinic dataset."""

import json
import shlex
from datetime import UTC, datetime

import pytest

from tablemimic import cli
from tablemimic.cli.command import DATASETS
from tablemimic.sources.profile_store import ProfileStore
from tests import clinic
from tests.support import make_profile, collect_sorted_rows, table


@pytest.fixture
def run(spark, clinic_records, tmp_path, capsys, monkeypatch):
    monkeypatch.setitem(DATASETS, "clinic", clinic.dataset)
    records = clinic_records.root.path
    approval_args = " ".join(
        f"--{field.replace('_', '-')} '{value}'"
        for field, value in vars(clinic.RELEASE_FORM).items()
        if field.startswith(("review", "approv"))
    )

    def run_command(command: str, expect: str = "success") -> dict:
        sign_off = f"{approval_args} --safety-dt '{datetime.now(UTC):%Y-%m-%d %H:%M}'"
        dataset_args = f"--dataset clinic --field-specs {records}/field_specs"
        exit_code = cli.main(
            shlex.split(
                command.format(
                    dataset=dataset_args,
                    sign_off=sign_off,
                    records=records,
                    work=tmp_path,
                )
            ),
            spark,
        )
        result = json.loads(capsys.readouterr().out)
        assert (result["status"], exit_code) == (
            expect,
            int(expect == "failed"),
        ), result["message"]
        return result

    return run_command


def test_stages_run_as_separate_commands(run):
    assert (
        len(run("ingest {dataset} --source {records} --target {work}/yearly")["report"])
        == 5
    )
    run("profile {dataset} --source {work}/yearly --store {work}/secure/profile")
    release = "release --store {work}/secure/profile --target {work}/open --audit {work}/secure {sign_off}"
    release += " --reports {work}/reports"
    assert "not been reviewed" in run(release, expect="failed")["message"]
    review = "review --store {work}/secure/profile --reports {work}/reports --key-fields patient,visit"
    run(review + " --banned-fields sex", expect="failed")
    run(review)
    exposure = "exposure {dataset} --source {records} --store {work}/secure/profile --reports {work}/reports"
    assert run(exposure)["message"] == "196 exposed_percentiles, 0 exposed_values"
    assert "must be set up" in run(release, expect="failed")["message"]
    run("init-store --store {work}/open/profile")
    run(release)
    generated = run(
        "generate {dataset} --store {work}/open/profile --target {work}/open --patients 50"
    )
    assert [row["n_rows"] for row in generated["report"]] == [150, 150]
    published = run(
        "publish {dataset} --source {work}/open --users {work}/users --exclude mock_visits_1819,other"
    )
    assert [row["outcome"] for row in published["report"]] == [
        "excluded",
        "published",
        "no_match",
    ]
    run("check {dataset} --area {work}/users --store {work}/open/profile")
    assert run("coverage {dataset} --store {work}/open/profile")["report"] == []
    run("migrate {dataset} --area {work}/users", expect="skipped")


def test_run_can_pause_for_sign_off(run):
    command = "run {dataset} --family visits --source {records} --secure {work}/s --open {work}/o --users {work}/u"
    assert "incomplete" in run(command, expect="failed")["message"]
    run(command + " --last review")
    run(command + " --first release {sign_off}")


def test_single_table_and_store_commands(run, new_area):
    spec = "--table {records}/visits --record-key visit --entity-key patient --exclude year,sex"
    assert {
        row["value_type"] for row in run("classify --table {records}/visits")["report"]
    } >= {"DATE", "CONTINUOUS"}
    run(f"profile-table {spec} --infer-types --store {{work}}/area/inferred")
    types = "--types day=DATE,minutes=CONTINUOUS"
    run(
        f"mock-table {spec} {types} --store {{work}}/area/declared --output {{work}}/area/mock"
    )
    assert new_area().read("mock").count() == 300
    run("diff --first {work}/area/inferred --second {work}/area/mock", expect="failed")
    run("merge-store --store {work}/area/declared --profile {work}/area/inferred")
    run("compact-store --store {work}/area/declared")
    run("upgrade-store --store {work}/area/declared", expect="skipped")
    run(
        "diff --first {work}/area/inferred --second {work}/area/declared --tolerance 0 --output {work}/area/differences"
    )


def test_streaming_command_processes_available_data_and_stops(
    spark, run, new_area, tmp_path
):
    table(
        spark, "year string, patient string, visit bigint", [("0001", "a", 1)] * 6
    ).write.parquet(str(tmp_path / "in"))
    path_args = (
        "--inbox {work}/in --checkpoint {work}/progress --store {work}/area/profile"
    )
    run("stream-counts {dataset} --family calls " + path_args)
    assert collect_sorted_rows(
        ProfileStore(new_area()).read(), "table_name", "field_name", "weight"
    ) == [("calls_0001", "year", 5)]


def test_rejects_unknown_names_and_missing_options(run):
    generate = "generate {dataset} --store {work}/profile --target {work}/mock --requests {records}/visits"
    assert (
        "unknown dataset"
        in run(generate + " --dataset shops", expect="failed")["message"]
    )
    assert (
        "unknown family"
        in run(generate + " --families letters", expect="failed")["message"]
    )
    with pytest.raises(SystemExit):
        run("profile {dataset} --source {records}")


def test_long_report_is_stored_in_full_and_truncated_when_printed(spark, run, new_area):
    new_area().replace(
        "profile",
        make_profile(spark, [{"table_name": f"visits_{n}"} for n in range(800)]),
    )
    result = run(
        "coverage {dataset} --store {work}/area/profile --report-table {work}/area/gaps"
    )
    assert result["report_lines"] == new_area().read("gaps").count() == 4_000
    assert len(result["report"]) == cli.MAX_PRINTED_LINES


def test_profile_passes_review_under_the_same_policy(spark, run, new_area):
    new_area().replace("letters", table(spark, "letter string", ["a"] * 7))
    policy_args = " --store {work}/area/profile --min-frequency 7 --rounding 5"
    run("profile-table --table {work}/area/letters" + policy_args)
    run("review --reports {work}/reports" + policy_args)
