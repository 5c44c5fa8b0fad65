"""Tests for storage areas, profile stores, catalog tables and scratch space, including interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import parquet

from tablemimic import PROFILE_SCHEMA
from tablemimic.errors import MissingTableError, Refused, SchemaMismatch, SizeLimitError
from tablemimic.sources import area as area_module
from tablemimic.sources.catalog import Database
from tablemimic.sources.files import Location, ManagedFolderRegistry, own_folders
from tablemimic.sources.profile_store import ProfileStore
from tablemimic.sources.scratch import clear_scratch, materialize, create_scratch_folder
from tablemimic.sources.small import collect_bounded
from tests.support import (
    assert_rows_equal,
    failing,
    make_profile,
    collect_sorted_rows,
    table,
)


def test_replace_can_change_the_schema_and_read_from_the_target_table(spark, new_area):
    area = new_area()
    area.replace("t", spark.range(3))
    area.replace("t", area.read("t").selectExpr("string(id + 1) AS text"))
    assert collect_sorted_rows(new_area().read("t")) == [("1",), ("2",), ("3",)]


def test_failed_write_leaves_tables_unchanged(spark, new_area):
    area = new_area()
    area.replace("t", spark.range(3))
    for write in (area.replace, area.append, lambda _, df: area.replace("new", df)):
        with pytest.raises(Exception, match="stopped"):
            write("t", failing(spark.range(0, 100, 1, 4), "id = 99"))
    assert area.tables() == ["t"] and area.read("t").count() == 3
    area.replace("t", spark.range(5))
    assert area.read("t").count() == 5


def test_append_ignores_temporary_files_from_a_killed_append(spark, new_area):
    area = new_area()
    area.replace("t", spark.range(3))
    spark.range(50).write.parquet(
        (area.current("t").folder / "_temporary/0/task_202101010000_0001_m_000000").path
    )
    area.append("t", spark.range(1))
    assert area.read("t").count() == 4


def test_table_names_from_data_cannot_cause_path_traversal(spark, new_area, tmp_path):
    names = ["../outside", "_hidden", "a b/é~41*", "x.parquet"]
    area = new_area()
    assert (
        area.replace_each(table(spark, "name string", names * 2), "name")
        == sorted(names)
        == area.tables()
    )
    assert all(collect_sorted_rows(area.read(name)) == [(name,)] * 2 for name in names)
    assert [entry.name for entry in tmp_path.iterdir()] == ["area"]


def test_delivered_tables_are_readable_but_never_modified(spark, new_area, tmp_path):
    area = new_area()
    spark.range(2).write.parquet(str(tmp_path / "area" / "given.parquet"))
    assert area.count_rows(area.tables()) == {"given": 2}
    with pytest.raises(MissingTableError):
        area.append("given", spark.range(1))
    area.replace("given", spark.range(0))
    assert area.count_rows(area.tables()) == {"given": 0} and area.prune("given") == []
    assert spark.read.parquet(area.delivered("given").path).count() == 2


def test_folder_written_by_another_tool_is_read_only(spark, new_area, tmp_path):
    area = new_area()
    spark.range(2).selectExpr("id", "1 AS part").write.partitionBy("part").parquet(
        str(tmp_path / "area" / "theirs")
    )
    assert area.count_rows(area.tables()) == {"theirs": 2}
    with pytest.raises(Refused, match="another tool"):
        area.replace("theirs", spark.range(1))


def test_only_folders_created_by_the_current_run_are_removed(
    spark, new_area, monkeypatch, tmp_path
):
    area = new_area()
    area.replace("t", spark.range(1))
    previous_run_folder = area.current("t").folder
    # Simulate a new run. The patched attribute must match the registry's name in the area module.
    monkeypatch.setattr(area_module, "own_folders", ManagedFolderRegistry())
    area.replace("t", spark.range(2))
    current_run_folder = area.current("t").folder
    area.replace("t", spark.range(3))
    assert area.prune("t") == [previous_run_folder.path]
    assert (
        previous_run_folder.exists()
        and not current_run_folder.exists()
        and area.read("t").count() == 3
    )
    assert not own_folders.remove(Location(spark, str(tmp_path))) and tmp_path.exists()


def weights(spark, **tables):
    return make_profile(
        spark,
        [
            {"table_name": name, "weight": w}
            for name, values in tables.items()
            for w in values
        ],
    )


def test_empty_store_has_the_profile_schema(new_area):
    store = ProfileStore(new_area())
    store.clear()
    assert (
        store.read().schema.simpleString() == PROFILE_SCHEMA.simpleString()
        and store.read().count() == 0
    )


def test_table_names_round_trip_and_prune_partitions(spark, new_area):
    store = ProfileStore(new_area())
    profile_df = weights(
        spark, **{"0102": [5], "": [10], "a/b=c": [15], "T": [1], "t": [2]}
    )
    store.replace(profile_df)
    assert_rows_equal(store.read(), profile_df)
    assert collect_sorted_rows(store.read("", "f"), "weight") == [(10,)]
    single_table_df = store.read("0102")
    assert (
        collect_sorted_rows(single_table_df, "weight") == [(5,)]
        and single_table_df.rdd.getNumPartitions() == 1
    )


def test_merge_replaces_whole_tables_and_preserves_other_files(spark, new_area):
    store = ProfileStore(new_area())
    store.replace(weights(spark, kept=[5, 5], changed=[5, 10]))
    unchanged_files = [path for path in store.read().inputFiles() if "=kept/" in path]
    for _ in range(2):
        store.merge(weights(spark, changed=[15], added=[None, None]))
        assert_rows_equal(
            store.read(), weights(spark, kept=[5, 5], changed=[15], added=[None, None])
        )
    assert unchanged_files and set(unchanged_files) < set(store.read().inputFiles())


def test_empty_profile_replaces_the_existing_profile(spark, new_area):
    store = ProfileStore(new_area())
    for name, values in (("a", [5]), ("b", [10]), ("a", [])):
        store.put(name, weights(spark, **{name: values}))
    assert_rows_equal(store.read(), weights(spark, b=[10]))


def test_fingerprint_changes_when_a_delivered_profile_is_overwritten_in_place(
    spark, new_area, tmp_path
):
    store = ProfileStore(new_area(""))
    fingerprints = set()
    for values in ([5], [5, 10]):
        parquet.write_table(
            weights(spark, t=values).toArrow(), tmp_path / "profile.parquet"
        )
        fingerprints |= {store.fingerprint(), store.fingerprint()}
    assert len(fingerprints) == 2


def test_merge_and_append_require_an_existing_store_with_a_matching_schema(
    spark, new_area
):
    store = ProfileStore(new_area())
    for write in (store.merge, store.append):
        with pytest.raises(MissingTableError):
            write(weights(spark, t=[5]))
    store.clear()
    for write in (store.merge, store.append):
        with pytest.raises(SchemaMismatch):
            write(
                weights(spark, t=[5]).selectExpr(
                    "* EXCEPT (weight)", "int(weight) AS weight"
                )
            )


def test_compaction_preserves_rows_and_reduces_file_count(spark, new_area):
    store = ProfileStore(new_area())
    store.clear()
    for _ in range(3):
        store.append(weights(spark, a=[5, 10], b=[None]))
    store.compact()
    assert len(store.read().inputFiles()) == 2
    assert collect_sorted_rows(store.contents()) == [
        ("a", "f", 6, 2, 45),
        ("b", "f", 3, 1, None),
    ]


def test_catalog_tables_support_save_read_and_insert_by_name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sources_test")
    database = Database(spark, "sources_test", compression="gzip")
    df = table(spark, "part string, n int", [("a", 1)])
    with pytest.raises(MissingTableError):
        database.insert("t", df)
    database.save("t", df, partition_by=["part"])
    database.insert("t", df)
    assert (
        database.tables() == ["t"]
        and collect_sorted_rows(database.read("t"), "part", "n") == [("a", 1)] * 2
    )
    database.insert("t", df.selectExpr("part", "2 AS n"), overwrite=True)
    assert collect_sorted_rows(database.read("t"), "n") == [(2,)]


def test_scratch_tables_are_stored_in_the_checkpoint_dir_until_cleared(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "not_ours").mkdir(exist_ok=True)
    [file_uri] = materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
    scratch_file = Path(file_uri.removeprefix("file://"))
    assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    clear_scratch(spark)
    assert not scratch_file.exists() and (checkpoint_dir / "not_ours").exists()


def test_create_scratch_folder_raises_on_a_cluster_without_a_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "x")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded("numbers", spark.range(3), limit=3)) == 3
    with pytest.raises(SizeLimitError):
        collect_bounded("numbers", spark.range(4), limit=3)
