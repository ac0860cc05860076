"""A linear model on categorical features for ranking rows, trained on historical binary labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowsieve.functions.columns import typed_literal, stack

# Features must have low cardinality; this caps the value-pair counts collected to the driver.
MAX_VALUE_PAIRS = 200_000

# L2 regularization strength, expressed as an equivalent number of training examples.
_RIDGE_PENALTY = 10.0


@dataclass(frozen=True)
class CategoricalModel:
    """Models log odds as the ``intercept`` plus the weight of each of the row's feature values."""

    intercept: float
    weights: Mapping[str, dict[str, float]]

    def chance(self) -> Column:
        """Return the predicted probability of a positive label. Unseen values have zero weight."""
        log_odds = F.lit(self.intercept)
        for feature, value_weights in self.weights.items():
            log_odds += F.zeroifnull(
                typed_literal(value_weights, "map<string,double>")[F.col(feature)]
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_categorical_model(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str
) -> CategoricalModel:
    """Fit a model of the probability that ``label`` is true from low-cardinality string columns.

    Features must be non-null, and ``weight`` is the number of examples a row represents. This is a
    linear discriminant: a least-squares fit, rescaled to log odds by its residual variance
    (Haggstrom, "Logistic regression and discriminant analysis by ordinary least squares", 1983).
    Training takes one pass to count pairs of feature values. The counts are exact regardless of
    row order, so the fit is deterministic.
    """
    counts = _count_value_pairs(train_df, features, label, weight)
    values, gram, positive_counts = _cross_products(counts)
    value_counts = gram.diagonal()
    # Laplace smoothing keeps the model defined when a class is missing from the training data.
    n_total = value_counts.sum() / len(features) + 2
    base_rate = (positive_counts.sum() / len(features) + 1) / n_total

    scatter = gram - np.outer(value_counts, value_counts) / n_total
    covariance = positive_counts - value_counts * base_rate
    coefs = np.linalg.solve(scatter + _RIDGE_PENALTY * np.eye(len(values)), covariance)
    intercept = base_rate - coefs @ value_counts / n_total
    variance = base_rate * (1 - base_rate) - coefs @ covariance / n_total

    prior = (
        np.log(base_rate / (1 - base_rate)) + (1 / base_rate - 1 / (1 - base_rate)) / 2
    )
    weights = {feature: {} for feature in features}
    for (feature, value), coef in zip(values, coefs):
        weights[feature][value] = float(coef / variance)
    return CategoricalModel(float(prior + (intercept - 0.5) / variance), weights)


def _count_value_pairs(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str
) -> list[Row]:
    def to_feature_struct(feature: str) -> Column:
        return F.struct(F.lit(feature).alias("trait"), F.col(feature).alias("value"))

    pairs = stack(
        {"first": to_feature_struct(first), "second": to_feature_struct(second)}
        for first, second in combinations_with_replacement(features, 2)
    )
    counts = (
        train_df.groupBy(*features, label)
        .agg(F.sum(weight).alias("_n"))
        .select(label, "_n", pairs)
        .groupBy("first", "second")
        .agg(F.sum("_n"), F.sum(F.col("_n") * F.col(label).cast("int")))
        .orderBy("first", "second")
        .take(MAX_VALUE_PAIRS + 1)
    )
    if len(counts) > MAX_VALUE_PAIRS:
        raise ValueError(f"the traits have more than {MAX_VALUE_PAIRS} pairs of values")
    return counts


def _cross_products(counts: Sequence[Row]) -> tuple[list[Row], np.ndarray, np.ndarray]:
    """Return the feature values, their Gram (co-occurrence) matrix and positive-label counts."""
    values = [first for first, second, *_ in counts if first == second]
    indices = {value: index for index, value in enumerate(values)}
    gram = np.zeros((len(values), len(values)))
    positive_counts = np.zeros(len(values))
    for first, second, n_total, n_positive in counts:
        gram[indices[first], indices[second]] = gram[
            indices[second], indices[first]
        ] = n_total
        if first == second:
            positive_counts[indices[first]] = n_positive
    return values, gram, positive_counts
