"""Check physical query plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from tablemimic.queries import (
    comparison,
    derivations,
    fills,
    profiling,
    reshaping,
    review,
    sampling,
)
from tests.support import get_executed_plan


def get_parquet_scans(df) -> list:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    return [node for node in nodes if node.nodeName().startswith("Scan parquet")]


def get_scanned_columns(df) -> list[str]:
    return [
        name
        for scan in get_parquet_scans(df)
        for name in scan.requiredSchema().fieldNames()
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reshaping.records_to_long, 0),
        (reshaping.conform_extract, 0),
        (derivations.postprocess_admitted, 0),
        (review.rare_values, 0),
        (review.scan_contact_details, 1),
        (comparison.diff_tables, 1),
        (fills.fill_pattern, 1),
        (profiling.profile_categorical, 3),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_shuffle_count(spark, data_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_executed_plan(query(spark, data_dir))))
        == shuffles
    )


def test_value_counts_read_each_column_once_with_vectorized_scans(spark, data_dir):
    result = profiling.compare_disclosure_policies(spark, data_dir)
    scanned_cols = [name for name in get_scanned_columns(result) if name != "fyear"]
    assert len(scanned_cols) == len(set(scanned_cols)) > 100 and not {
        "pseudo_id",
        "attendkey",
        "apptdate",
    } & set(scanned_cols)
    assert all(scan.supportsColumnar() for scan in get_parquet_scans(result))


def test_postprocessed_table_projection_prunes_unused_columns(spark, data_dir):
    scanned_cols = {
        re.sub(r"_\d\d$", "", name)
        for name in get_scanned_columns(
            derivations.postprocess_emergency(spark, data_dir)
        )
    }
    assert scanned_cols == {
        "fyear",
        "aekey",
        "pseudo_id",
        "arrivaldate",
        "arrivalage",
        "diag3",
        "treat3",
    }


def test_parent_lookups_prune_columns_and_push_down_filters_even_when_salted(
    spark, data_root, any_size
):
    result = reshaping.lookup_parent_fields(spark, str(data_root / "sf0.001"))
    assert {
        name for name in get_scanned_columns(result) if name.startswith("l_")
    } == set(result.columns[:3])
    assert any(
        "s_acctbal" in scan.dataFilters().toString()
        for scan in get_parquet_scans(result)
    )
    assert ("_salt" in get_executed_plan(result)) == (any_size == "splits")


def test_long_format_generation_does_not_shuffle_sampled_rows(spark, data_dir):
    plan = get_executed_plan(sampling.generate_weighted_values(spark, data_dir))
    assert "SortMergeJoin" not in plan and not re.search(
        r"Exchange hashpartitioning\([^)]*entity_no", plan
    )
