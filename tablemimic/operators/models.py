"""Small models that test what can be learnt from mock data.

The models are logistic regressions on binary features. One aggregation reduces any number of rows to counts per
feature pattern, which are sufficient statistics for such a model. Fitting and evaluating on those counts is exact
and deterministic, and needs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tablemimic.functions.sql import Sql, as_agg_columns, literal
from tablemimic.operators.reshape import union_all
from tablemimic.sources.small import collect_bounded, create_small_df

MAX_FEATURES = 16
# L2 regularization strength: the loss is the mean log loss plus this times the sum of squared feature coefficients.
DEFAULT_PENALTY = 0.0005

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PatternCounts:
    """Row and positive-label counts per observed pattern. A pattern is a 1 for the intercept followed by the features."""

    patterns: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @property
    def n_rows(self) -> int:
        return int(self.rows.sum())

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.positives.sum() < self.rows.sum()

    def log_loss(self, coefficients: np.ndarray) -> float:
        logits = self.patterns @ coefficients
        return float(
            (self.rows * np.logaddexp(0, logits) - self.positives * logits).sum()
            / self.n_rows
        )

    def baseline(self) -> np.ndarray:
        """Return the coefficients of an intercept-only model that always predicts the positive rate."""
        coefficients = np.zeros(self.patterns.shape[1])
        coefficients[0] = np.log(
            self.positives.sum() / (self.n_rows - self.positives.sum())
        )
        return coefficients


def count_patterns(
    datasets: Mapping[str, DataFrame], features: Mapping[str, Sql], label: Sql
) -> dict[str, PatternCounts]:
    """Count feature patterns per dataset in one job. Null features count as false; rows with a null label are skipped."""
    if not 0 < len(features) <= MAX_FEATURES:
        raise ValueError(f"a model needs between 1 and {MAX_FEATURES} features")
    bitmask = " + ".join(
        f"if({feature}, {1 << bit}, 0)" for bit, feature in enumerate(features.values())
    )
    labelled = union_all(
        df.selectExpr(
            f"{literal(name)} AS name", f"{bitmask} AS pattern", f"{label} AS label"
        )
        for name, df in datasets.items()
    )
    grouped = labelled.where("label IS NOT NULL").groupBy("name", "pattern")
    counts = grouped.agg(*as_agg_columns(rows="count(*)", positives="count_if(label)"))
    collected = sorted(
        collect_bounded("feature patterns", counts, len(datasets) << len(features))
    )

    def build_pattern_counts(name: str) -> PatternCounts:
        patterns, row_counts, positives = (
            np.array([row[1:] for row in collected if row[0] == name], int)
            .reshape(-1, 3)
            .T
        )
        bits = (patterns[:, None] >> np.arange(len(features))) & 1
        return PatternCounts(
            np.column_stack([np.ones(len(patterns)), bits]), row_counts, positives
        )

    return {name: build_pattern_counts(name) for name in datasets}


def fit_logistic(counts: PatternCounts, penalty: float = DEFAULT_PENALTY) -> np.ndarray:
    """Fit the intercept and feature coefficients using Newton's method with step halving."""
    l2_weights = np.full(counts.patterns.shape[1], penalty)
    l2_weights[0] = 0

    def loss(candidate: np.ndarray) -> float:
        return counts.log_loss(candidate) + l2_weights @ candidate**2

    coefficients = counts.baseline()
    for _ in range(_MAX_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -counts.patterns @ coefficients))
        gradient = (
            counts.patterns.T @ (counts.rows * probs - counts.positives) / counts.n_rows
            + 2 * l2_weights * coefficients
        )
        hessian_weights = counts.rows * probs * (1 - probs) / counts.n_rows
        step = np.linalg.lstsq(
            (counts.patterns.T * hessian_weights) @ counts.patterns
            + np.diag(2 * l2_weights),
            gradient,
        )[0]
        while (
            loss(coefficients - step) > loss(coefficients)
            and np.abs(step).max() > _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
    return coefficients


def evaluate_model_transfer(
    training_sets: Mapping[str, DataFrame],
    test_df: DataFrame,
    features: Mapping[str, Sql],
    label: Sql,
) -> DataFrame:
    """Train a model on each set and evaluate it on ``test_df``, alongside that set's intercept-only baseline.

    A model trained on mock data should do no better than its baseline. Both losses are null if the training set
    does not contain both classes or the test set is empty.
    """
    counts = count_patterns({**training_sets, "": test_df}, features, label)
    test_counts = counts.pop("")

    def evaluate(name: str, train_counts: PatternCounts) -> tuple:
        losses = (None, None)
        if train_counts.has_both_labels and test_counts.n_rows:
            losses = (
                test_counts.log_loss(fit_logistic(train_counts)),
                test_counts.log_loss(train_counts.baseline()),
            )
        return (name, train_counts.n_rows, test_counts.n_rows, *losses)

    schema = "trained_on string, n_train bigint, n_test bigint, log_loss double, baseline_loss double"
    return create_small_df(
        test_df.sparkSession, [evaluate(*item) for item in counts.items()], schema
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted logistic regression. Features with the largest ``coefficients`` are the most predictive of the label."""

    features: Mapping[str, Sql]
    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def train(
        cls, df: DataFrame, features: Mapping[str, Sql], label: Sql
    ) -> Classifier:
        """Fit a classifier. If ``df`` does not contain both classes, all coefficients are zero and every score is 0.5."""
        counts = count_patterns({"training": df}, features, label)["training"]
        fitted = (
            fit_logistic(counts)
            if counts.has_both_labels
            else np.zeros(len(features) + 1)
        )
        return cls(features, float(fitted[0]), dict(zip(features, fitted[1:].tolist())))

    @property
    def score(self) -> Sql:
        """The SQL expression for the predicted probability that a row's label is true."""
        terms = (
            f"if({self.features[name]}, {literal(weight)}, 0D)"
            for name, weight in self.coefficients.items()
        )
        return f"1D / (1D + exp(-({' + '.join([literal(self.intercept), *terms])})))"
