"""Column expressions that validate stored models without loading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    forall,
    get,
    isnull,
    lit,
    transform,
    try_element_at,
)

from pricewright.functions.numbers import finite


def is_valid_model() -> Column:
    """Return whether a `run_models` row describes a network that can be evaluated; never null.

    Layer widths must be positive, with one input per feature and a single output. The weights and
    optional scaler arrays must have matching lengths, and no array may contain null or non-finite values.
    """
    features = col("features")
    layers = col("layers")
    feature_count = array_size(features)
    # Count in doubles so that very large widths cannot overflow. The output layer has no outgoing weights.
    layer_counts = transform(
        layers, lambda width, i: (width + 1.0) * coalesce(get(layers, i + 1), lit(0))
    )
    weight_count = aggregate(layer_counts, lit(0.0), lambda total, count: total + count)

    is_valid = (
        (array_size(layers) >= 2)
        & forall(layers, lambda width: width > 0)
        & (get(layers, 0) == feature_count)
        & (try_element_at(layers, lit(-1)) == 1)
        & forall(features, lambda name: name.isNotNull())
        & _is_finite_array("weights", weight_count)
        & (isnull("means") | _is_finite_array("means", feature_count))
        & (isnull("stds") | _is_finite_array("stds", feature_count))
    )
    return coalesce(is_valid, lit(False))


def has_required_features(available_columns: Sequence[str]) -> Column:
    """Return whether every feature of a `run_models` row is in `available_columns`."""
    return forall("features", lambda name: name.isin(*available_columns))


def _is_finite_array(column: str, expected_size: Column) -> Column:
    return (array_size(column) == expected_size) & forall(
        column, lambda value: finite(value).isNotNull()
    )
