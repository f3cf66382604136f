"""Standardise model inputs using their mean and population standard deviation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)


def compute_feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one row per feature in a single pass: feature_no, value_count, mean, std, scale, lowest, highest.

    Nulls are ignored per feature. A constant feature gets a scale of 1, so that it becomes
    0 when standardised.
    """
    summaries = [
        struct(
            lit(name).alias("feature"),
            lit(feature_no).alias("feature_no"),
            count(name).alias("value_count"),
            avg(name).alias("mean"),
            stddev_pop(name).alias("std"),
            F.min(name).cast("double").alias("lowest"),
            F.max(name).cast("double").alias("highest"),
        )
        for feature_no, name in enumerate(features, start=1)
    ]
    # Detect constant features by min == max, since summing equal values introduces floating-point error.
    is_constant = col("lowest") == col("highest")
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("mean", when(is_constant, col("lowest")).otherwise(col("mean")))
        .withColumn("std", when(is_constant, 0.0).otherwise(col("std")))
        .withColumn("scale", when(col("std") == 0, 1.0).otherwise(col("std")))
    )


@dataclass(frozen=True)
class Scaler:
    """Standardises each feature as (x - mean) / scale. Both are None for a feature with no non-null values."""

    features: tuple[str, ...]
    means: tuple[float | None, ...]
    scales: tuple[float | None, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaler:
        stats = {
            row.feature: row
            for row in compute_feature_statistics(df, features).collect()
        }
        means = tuple(stats[name]["mean"] for name in features)
        return cls(
            tuple(features), means, tuple(stats[name]["scale"] for name in features)
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> Scaler:
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    def columns(self) -> list[Column]:
        """Return the standardised feature columns, preserving their order and names."""
        return [
            ((col(name) - lit(mean).cast("double")) / lit(scale).cast("double")).alias(
                name
            )
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def rounded(self) -> Scaler:
        """Return a copy with each mean and scale rounded to about eight significant digits of the scale.

        The last digits of a distributed sum depend on how the rows were partitioned, and training
        would amplify those differences into a different model.
        """
        digits = [7 - math.floor(math.log10(scale)) for scale in self.scales]
        return Scaler(
            self.features,
            tuple(map(round, self.means, digits)),
            tuple(map(round, self.scales, digits)),
        )
