"""Baseline models to compare the neural network against."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

from pricewright.errors import TrainingError
from pricewright.operators.scaling import Scaler
from pricewright.operators.splits import TRAIN

# Singular values below this fraction of the largest are treated as rounding noise.
COLLINEARITY_TOLERANCE = 1e-12

# Keep the forest small: all trees are trained together, so depth determines the number of passes over the data.
RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 8,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.7",
}


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature, in unscaled units."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a linear model by solving the normal equations, computed with two aggregations over `df`.

    `df` must have no missing values. For constant or collinear features, this returns the
    minimum-norm solution on standardised features, which MLlib's solvers do not guarantee.
    """
    columns = [*features, label]
    scaler = Scaler.fit(df, columns)
    if None in scaler.means:
        raise TrainingError("there are no complete rows to train on")

    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments_df = df.select(scaler.columns()).agg(
        *(avg(col(columns[i]) * col(columns[j])) for i, j in pairs)
    )
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(pairs, moments_df.first()):
        moments[i, j] = moments[j, i] = moment

    nonconstant = np.flatnonzero(np.diag(moments)[:-1])
    scaled_weights = np.zeros(len(features))
    scaled_weights[nonconstant] = np.linalg.lstsq(
        moments[np.ix_(nonconstant, nonconstant)],
        moments[nonconstant, -1],
        COLLINEARITY_TOLERANCE,
    )[0]
    weights = scaled_weights * scaler.scales[-1] / scaler.scales[:-1]
    return LinearModel(
        float(scaler.means[-1] - weights @ scaler.means[:-1]),
        dict(zip(features, weights.tolist())),
    )


def fit_predict_random_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    seed: int,
    rows_per_partition: int,
) -> DataFrame:
    """Fit a random forest on the train split and add a `prediction` column to all rows.

    `df` must have no missing values.
    """
    train_df = df.filter(col("split") == TRAIN)
    train_count = train_df.count()
    if not train_count:
        raise TrainingError("there are no complete rows to train on")
    # MLlib seeds its sampling per partition, so repartition and sort by key for reproducible results.
    train_df = train_df.repartition(
        math.ceil(train_count / rows_per_partition), key
    ).sortWithinPartitions(key)

    assembler = VectorAssembler(inputCols=list(features), outputCol="_inputs")
    forest = RandomForestRegressor(
        featuresCol="_inputs",
        labelCol=label,
        seed=seed,
        bootstrap=False,
        **RANDOM_FOREST_PARAMS,
    )
    return (
        forest.fit(assembler.transform(train_df))
        .transform(assembler.transform(df))
        .drop("_inputs")
    )
