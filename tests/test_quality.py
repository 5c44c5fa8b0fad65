"""Tests for mock data quality metrics, using tables small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.types import StructType

from tablemimic import MockSpec
from tablemimic.operators import models, quality
from tablemimic.operators.coverage import profile_coverage
from tests.support import assert_rows_equal, make_profile, collect_sorted_rows, table


def test_drift_is_zero_for_scaled_weights_and_null_for_a_new_field(spark, any_size):
    def profile(**fields):
        rows = (
            {"field_name": f, "value_string": v, "weight": w}
            for f, values in fields.items()
            for v, w in values
        )
        return make_profile(spark, rows)

    old_df = profile(
        same=[("a", 10), (None, 20)], moved=[("a", 5), ("a", 5), ("b", 10), ("c", 0)]
    )
    new_df = profile(
        same=[("a", 70), (None, 140)], moved=[("a", 5), ("c", 15)], new=[("a", 5)]
    )
    drift = collect_sorted_rows(
        quality.compute_profile_drift(old_df, new_df).drop("table_name")
    )
    assert drift == [
        ("moved", 1, 1, 1, 0.75),
        ("new", 1, 0, 0, None),
        ("same", 0, 0, 2, 0.0),
    ]


def test_coverage_reports_columns_that_would_be_generated_as_null(spark):
    schema = StructType.fromDDL(
        "key bigint, age int, unweighted string, absent date, decade int"
    )
    spec = MockSpec(schema, record_ids={"key": "[0-9]{9}"}, derived=["decade"])
    values = [
        ("age", "7", 10),
        ("age", None, 5),
        ("age", "seven", 5),
        ("unweighted", "a", 0),
        ("unused", "a", 5),
    ]
    rows = [
        {"table_name": "visits_1819", "field_name": f, "value_string": v, "weight": w}
        for f, v, w in values
    ]
    report_df = profile_coverage(
        make_profile(spark, [*rows, {"table_name": "other_1819"}]), {"visits": spec}
    )
    assert collect_sorted_rows(report_df, "field_name", "source", "lost_share") == [
        ("absent", "nothing_to_draw", None),
        ("age", "drawn", 0.25),
        ("decade", "derived", None),
        ("key", "invented", None),
        ("unweighted", "nothing_to_draw", None),
    ]


def test_fidelity_counts_values_that_should_have_been_suppressed(spark):
    real_df = table(
        spark, "year int, x int", [(1, 7)] * 5 + [(1, None)] * 4 + [(1, 8), (2, 7)]
    )
    mock_df = table(
        spark, "year int, x string", [(1, "7"), (1, "7"), (1, None), (1, "9"), (3, "7")]
    )
    report_df = quality.compute_mock_fidelity(real_df, mock_df, "year", ["x"])
    assert_rows_equal(
        report_df.select(
            "year", "real_values", "mock_values", "distance", "unsupported_rows"
        ),
        [(1, 3, 3, 0.25, 2)],
    )


def test_leak_check_counts_each_mock_row_once_and_never_matches_nulls(spark):
    schema = "year int, person string, key int, trait string"
    real_df = table(
        spark,
        schema,
        [
            (0, "p1", 1, "rare"),
            (0, "p1", 1, "common"),
            (0, None, None, "common"),
            (0, "p3", 3, None),
        ],
    )
    mock_rows = [(1, "p1", 1, "rare")] * 2 + [
        (1, "p2", 9, "common"),
        (1, None, None, None),
        (2, "M1", 8, "new"),
    ]
    related_dfs = [table(spark, "person string", ["p1", "p2"])]
    leaks_df = quality.count_mock_leaks(
        table(spark, schema, mock_rows),
        real_df,
        related_dfs,
        "year",
        "person",
        "M[0-9]",
        "key",
        ["trait"],
    )
    assert collect_sorted_rows(leaks_df) == [(1, 4, 4, 3, 2, 2), (2, 1, 0, 0, 0, 0)]


def test_association_is_zero_for_independent_and_one_for_fully_dependent_fields(
    spark, any_size
):
    df = spark.range(60).selectExpr(
        "nullif(id % 3, 0) AS a", "(id + 1) % 3 AS b", "id % 4 AS c", "1 AS d"
    )
    report = (
        quality.compute_field_association(df, ["d", "c", "b", "a"])
        .where("field_a = 'a'")
        .orderBy("field_b")
        .collect()
    )
    assert [(row.n_rows, row.values_a, row.values_b) for row in report] == [
        (60, 3, 3),
        (60, 3, 4),
        (60, 3, 1),
    ]
    assert [row.chi_square for row in report] == [pytest.approx(120), 0, 0]
    assert [row.association for row in report] == [pytest.approx(1), 0, None]
    assert quality.compute_field_association(df.limit(0), ["a", "b"]).isEmpty()


FEATURES = {"a": "a = 1", "b": "b = 1"}


def examples(spark, linked: bool):
    probability_expr = "0.1 + 0.5 * a + 0.3 * b" if linked else "0.45"
    df = spark.range(4000).selectExpr("id", "id % 2 AS a", "int(id % 3 = 0) AS b")
    return df.selectExpr(
        "a", "b", f"pmod(xxhash64(id), 1000) / 1000 < {probability_expr} AS y"
    )


def test_training_on_aggregated_counts_matches_spark_ml_on_raw_rows(spark):
    train_df = examples(spark, linked=True)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        train_df.selectExpr("*", "int(y) label")
    )
    expected = LogisticRegression(
        regParam=2 * models.DEFAULT_PENALTY, standardization=False, tol=1e-12
    ).fit(features_df)
    fitted = models.Classifier.train(train_df, FEATURES, "y")
    assert [fitted.intercept, *fitted.coefficients.values()] == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-5
    )


def test_model_beats_baseline_only_when_training_labels_depend_on_features(spark):
    linked_df = examples(spark, linked=True)
    training_sets = {
        "linked": linked_df,
        "unlinked": examples(spark, linked=False),
        "one_label": linked_df.where("y"),
    }
    report = {
        row.trained_on: row
        for row in models.evaluate_model_transfer(
            training_sets, linked_df, FEATURES, "y"
        ).collect()
    }
    assert report["linked"].log_loss < report["linked"].baseline_loss - 0.1
    assert report["unlinked"].log_loss == pytest.approx(
        report["unlinked"].baseline_loss, abs=0.03
    )
    assert report["one_label"][-2:] == (None, None)
    assert collect_sorted_rows(
        models.evaluate_model_transfer(
            {"x": linked_df}, linked_df.limit(0), FEATURES, "y"
        )
    ) == [("x", 4000, 0, None, None)]


def test_classifier_handles_separable_and_empty_training_data(spark):
    train_df = examples(spark, linked=True)
    separable_model = models.Classifier.train(train_df, FEATURES, "a = 1")
    assert (
        np.isfinite(separable_model.intercept) and separable_model.coefficients["a"] > 5
    )
    assert collect_sorted_rows(
        train_df.selectExpr(
            models.Classifier.train(train_df.limit(0), FEATURES, "y").score
        ).distinct()
    ) == [(0.5,)]
