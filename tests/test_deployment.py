"""Tests for profile stores, the audit log and mock tables stored as regular tables in the session catalog."""

import uuid

import pytest

from tablemimic.errors import MissingTableError, Refused
from tablemimic.plans import release
from tablemimic.plans.deployment import STAGES, Deployment
from tablemimic.plans.review import review_store
from tablemimic.sources.catalog import Database
from tablemimic.sources.profile_store import ProfileStore
from tests import clinic
from tests.support import failing, make_profile, collect_sorted_rows, table


@pytest.fixture
def new_database(spark):
    def create() -> Database:
        name = f"test_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {name}")
        return Database(spark, name)

    return create


def test_deployment_creates_queryable_catalog_tables(
    spark, dataset, data_root, new_database
):
    secure, open_area, admin, users = (new_database() for _ in range(4))
    deployment = Deployment(dataset, secure, open_area, admin, users)
    request = clinic.RELEASE_FORM.as_request(spark, clinic.NOW)
    secure.replace(
        "profile", make_profile(spark, [{"value_string": "a", "weight": 5}] * 2)
    )
    with pytest.raises(MissingTableError):
        deployment.run(request, ["release"])
    with pytest.raises(Refused, match="requests"):
        deployment.run()

    open_area.replace(
        "profile",
        spark.read.parquet(f"{data_root}/sf0.001/legacy_profile.parquet").limit(20),
    )
    open_area.replace(
        "mock_calls_0001",
        table(spark, "visit string, stray int", [("3.7", 1), ("x", 2)]),
    )
    for stage in (*STAGES, "publish"):
        deployment.run(request, [stage])
    assert collect_sorted_rows(deployment.inventory().drop("null_cells")) == [
        ("admin", "releases", 1, 10),
        ("open", "mock_calls_0001", 2, 3),
        ("open", "profile", 2, 10),
        ("open", "profile_backup", 20, 3),
        ("secure", "profile", 2, 10),
        ("users", "mock_calls_0001", 2, 3),
    ]
    assert (
        spark.sql(f"SHOW TABLES IN {open_area}").where("NOT isTemporary").count() == 3
    )
    assert collect_sorted_rows(spark.table(f"{users}.mock_calls_0001")) == [
        (None, None, 3),
        (None, None, None),
    ]


def test_failed_or_interrupted_rewrite_loses_no_rows(spark, new_database, monkeypatch):
    database = new_database()
    database.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        database.rewrite("t", failing)
    assert spark.table(f"{database}.t").count() == 3

    def replace_with_interrupt(name, df, *_):
        if name == "t":
            spark.sql(f"DROP TABLE {database}.t")
            raise KeyboardInterrupt
        database.save(name, df, mode="overwrite")

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(database, "replace", replace_with_interrupt)
        database.rewrite("t", lambda df: df)
    assert database.count_rows(database.tables()) == {"t": 3}
    database.rewrite("t", lambda df: df.selectExpr("id + 1 AS n"))
    assert collect_sorted_rows(spark.table(f"{database}.t")) == [(1,), (2,), (3,)]
    assert database.prune("t") == [f"{database}.t_rewrite_backup"]


def test_catalog_store_supports_merge_compaction_review_and_release(
    spark, new_database
):
    secure = new_database()
    target = ProfileStore(new_database())
    store = ProfileStore(secure)
    for name, weight in (("a", 5), ("b", 10), ("a", 15)):
        store.put(name, make_profile(spark, [{"table_name": name, "weight": weight}]))
    store.compact()
    target.clear()
    request = clinic.RELEASE_FORM.as_request(spark, clinic.NOW)
    release.release_profile(request, store, target, secure, review_store(store, secure))
    assert collect_sorted_rows(target.read(), "table_name", "weight") == [
        ("a", 15),
        ("b", 10),
    ] and target.is_copy_of(store)
