"""Standardisation and ordinary least squares, both computed from a single aggregation of means and covariances."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from playtally.errors import NoTrainingRowsError

# A feature is collinear if earlier features leave less than this fraction of its variance unexplained.
DEPENDENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Scaling:
    """Z-score scaling using the population standard deviation. A constant column is only centred."""

    center: float
    scale: float

    @classmethod
    def of_moments(cls, mean: float, variance: float) -> "Scaling":
        return cls(float(mean), math.sqrt(variance) or 1.0)

    def apply(self, column: str) -> Column:
        return expr(f"({column} - {self.center!r}D) / {self.scale!r}D")


@dataclass(frozen=True)
class LinearModel:
    """Fitted linear model. Features in ``scalings`` are standardised before ``weights`` are applied."""

    intercept: float
    weights: Mapping[str, float]
    scalings: Mapping[str, Scaling]
    n_rows: int

    def fitted_value(self) -> Column:
        value = lit(self.intercept)
        for name, weight in self.weights.items():
            value += weight * (
                self.scalings[name].apply(name) if name in self.scalings else col(name)
            )
        return value

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "LinearModel":
        scalings = {
            name: Scaling(**scaling) for name, scaling in settings["scalings"].items()
        }
        return cls(**{**settings, "scalings": scalings})


def _moments(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, column means and population covariance matrix."""
    means_sql = ", ".join(f"avg({column})" for column in columns)
    covars_sql = ", ".join(
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    n_rows, mean, upper_triangle = df.selectExpr(
        "count(*)", f"array({means_sql})", f"array({covars_sql})"
    ).first()
    if not n_rows:
        raise NoTrainingRowsError("means and covariances need at least one row")
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    return n_rows, np.array(mean), covariance + np.triu(covariance, 1).T


def fit_scaling(train_df: DataFrame, column: str) -> Scaling:
    """Fit z-score scaling for a column."""
    _, mean, covariance = _moments(train_df, [column])
    return Scaling.of_moments(mean[0], covariance[0, 0])


def _find_independent_features(covariance: np.ndarray) -> list[int]:
    selected: list[int] = []
    for i, variance in enumerate(covariance.diagonal()):
        explained = covariance[i, selected] @ np.linalg.solve(
            covariance[np.ix_(selected, selected)], covariance[selected, i]
        )
        if variance - explained > DEPENDENCE_TOLERANCE * variance:
            selected.append(i)
    return selected


def fit_linear_regression(
    train_df: DataFrame,
    features: Sequence[str],
    target: Column,
    standardized: Sequence[str] = (),
) -> LinearModel:
    """Fit ordinary least squares with an intercept, for a small number of features.

    A feature that is linearly dependent on earlier ones, such as a constant, gets weight 0. MLlib would
    split the weight among them, or fall back to an iterative solver.
    """
    n_rows, mean, covariance = _moments(
        train_df.withColumn("_target", target), [*features, "_target"]
    )
    selected = _find_independent_features(covariance[:-1, :-1])
    coefficients = np.zeros(len(features))
    coefficients[selected] = np.linalg.solve(
        covariance[np.ix_(selected, selected)], covariance[selected, -1]
    )

    intercept, weights, scalings = mean[-1], {}, {}
    for i, name in enumerate(features):
        if name in standardized:
            scalings[name] = Scaling.of_moments(mean[i], covariance[i, i])
            weights[name] = float(coefficients[i]) * scalings[name].scale
        else:
            weights[name] = float(coefficients[i])
            intercept -= coefficients[i] * mean[i]
    return LinearModel(float(intercept), weights, scalings, n_rows)
