"""Mock tables preserve their source schemas and use synthetic keys."""

from collections import Counter

import pytest
from pyspark.sql.types import StringType

from tablemimic import Records, TableSpec
from tablemimic.errors import DisclosureRisk, SchemaMismatch, UnknownName
from tablemimic.operators.keys import find_unused_key_spaces
from tablemimic.plans.linked import (
    LinkedTable,
    mock_linked_tables,
    profile_linked_tables,
)
from tablemimic.plans.look_alike import generate_mock_rows, with_synthetic_keys
from tablemimic.queries import generation
from tablemimic.sources.profile_store import ProfileStore
from tests import clinic
from tests.support import (
    assert_matches_distribution,
    assert_rows_equal,
    duck,
    evaluate,
    table,
)

SHOP_TABLES = [
    LinkedTable("shops", "shop", identifiers=["owner"]),
    LinkedTable("sales", "sale", "shops", "shop"),
]


def test_key_spaces_do_not_overlap_source_values(spark):
    source_df = table(
        spark,
        "a int, b int, c string, d tinyint",
        [(999, 2**31 - 1, "MOCK7", 120), (-5, 0, "x", -120)],
    )
    key_spaces = find_unused_key_spaces(source_df, ["a", "b", "c"])
    assert [key_spaces[name][:3] for name in "abc"] == [
        ("", 1000, 1),
        ("", -10, -1),
        ("MOCKMOCK", 0, 1),
    ]
    assert evaluate(spark, key_spaces["c"].key("x", StringType()), [7], "bigint") == [
        "MOCKMOCK7"
    ]
    assert find_unused_key_spaces(source_df.limit(0), ["a", "c"])["c"].prefix == "MOCK"
    with pytest.raises(SchemaMismatch, match="no room"):
        find_unused_key_spaces(source_df, ["d"])


def test_single_mock_table_preserves_full_source_schema(spark, new_area):
    visits_df = clinic.make_visits(spark).selectExpr("*", "visit + 7 AS ticket")
    records = Records(
        visits_df,
        "visits",
        TableSpec("visit", "patient", value_types={"ticket": "ID"}, exclude=["sex"]),
    )
    mock_df = with_synthetic_keys(
        generate_mock_rows(records, ProfileStore(new_area())), records
    )
    rows = mock_df.collect()
    assert (
        mock_df.dtypes == visits_df.dtypes
        and len({row.visit for row in rows}) == len(rows) == 300
    )
    assert set(Counter(row.patient for row in rows).values()) == {3}
    assert all(
        min(row.visit, row.ticket) >= 1000
        and row.patient.startswith("MOCK")
        and not row.sex
        for row in rows
    )


def test_mock_generation_rejects_contact_details(spark, new_area):
    # Repeat a fake email address on enough rows for one person that it is not suppressed.
    shops_df = table(
        spark,
        "shop int, owner string, contact string",
        [(n, "jo", "jo@mail.example") for n in range(6)],
    )
    source = new_area("source")
    store = ProfileStore(new_area())
    target = new_area("mock")
    with pytest.raises(DisclosureRisk, match="scan_contact_details"):
        generate_mock_rows(
            Records(shops_df, "shops", TableSpec("shop", "owner")), store
        )
    source.replace("shops", shops_df)
    profile_linked_tables(source, SHOP_TABLES[:1], store)
    with pytest.raises(DisclosureRisk, match="scan_contact_details"):
        mock_linked_tables(store, SHOP_TABLES[:1], target)
    with pytest.raises(UnknownName, match="before its child"):
        mock_linked_tables(store, SHOP_TABLES[::-1], target)
    assert target.tables() == []


def test_linked_rows_are_deterministic_across_task_and_block_sizes(
    spark, new_area, monkeypatch
):
    source = new_area("source")
    store = ProfileStore(new_area())
    source.replace(
        "shops",
        spark.range(40).selectExpr("int(id) AS shop", "concat('owner', id) AS owner"),
    )
    source.replace(
        "sales",
        spark.range(200).selectExpr(
            "id AS sale", "int(id % 20) AS shop", "id / 8 AS price"
        ),
    )
    profile_linked_tables(source, SHOP_TABLES, store)
    mock_linked_tables(store, SHOP_TABLES, new_area("one"), scale=2)
    monkeypatch.setattr("tablemimic.operators.skew.TASK_ROWS", 3)
    monkeypatch.setattr("tablemimic.operators.spine.BLOCK_RECORDS", 4)
    mock_linked_tables(store, SHOP_TABLES, new_area("other"), scale=2)
    for name in ("shops", "sales"):
        assert new_area("one").read(name).dtypes == source.read(name).dtypes
        assert_rows_equal(new_area("one").read(name), new_area("other").read(name))
    assert new_area("one").read("shops").count() == 80


def test_mock_sales_tables_match_source_join_cardinality(spark, dirty_dir):
    conn = duck(dirty_dir)
    conn.register("mock", generation.mock_linked_tables(spark, dirty_dir).toArrow())

    def fetch_column(sql):
        return [value for value, in conn.sql(sql).fetchall()]

    assert fetch_column("SELECT count(DISTINCT c_custkey) FROM mock") == fetch_column(
        "SELECT count(*) FROM customer"
    )
    for col_name, source_table in (
        ("c_custkey", "customer"),
        ("c_name", "customer"),
        ("l_partkey", "lineitem"),
    ):
        assert (
            fetch_column(
                f"SELECT {col_name} FROM mock SEMI JOIN {source_table} USING ({col_name})"
            )
            == []
        )
    order_counts_sql = "SELECT count(o_orderkey) FROM customer LEFT JOIN orders ON c_custkey = o_custkey GROUP BY c_custkey"
    mock_order_counts = fetch_column(
        "SELECT count(DISTINCT o_orderkey) FROM mock GROUP BY c_custkey"
    )
    assert_matches_distribution(
        mock_order_counts, Counter(fetch_column(order_counts_sql))
    )
    line_counts_sql = "SELECT count(l_orderkey) FROM {} WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey"
    source_line_counts = fetch_column(
        line_counts_sql.format("orders LEFT JOIN lineitem ON o_orderkey = l_orderkey")
    )
    assert_matches_distribution(
        fetch_column(line_counts_sql.format("mock")), Counter(source_line_counts)
    )
    flags_sql = "SELECT l_returnflag FROM {} WHERE l_orderkey IS NOT NULL"
    assert_matches_distribution(
        fetch_column(flags_sql.format("mock")),
        Counter(fetch_column(flags_sql.format("lineitem"))),
    )
