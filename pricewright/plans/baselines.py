"""Baseline models for benchmarking the neural networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from pricewright.learning.baselines import fit_least_squares, fit_predict_random_forest
from pricewright.learning.training import Schedule
from pricewright.operators.splits import TEST
from pricewright.parameters import (
    DEFAULT_SEED,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    DateWindow,
    require_positive,
)
from pricewright.plans.inputs import HousingData, materialize_examples
from pricewright.plans.priced_rows import LabeledDataset
from pricewright.session import run_concurrently
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.workspace import Workspace


def linear_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    training_window: DateWindow = TRAINING_WINDOW,
    scoring_window: DateWindow = SCORING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Regress price on the seven sale inputs by least squares; return the coefficients and each window's MSE."""
    data = HousingData(spark, data_dir, workspace)
    train_df = materialize_examples(data.complete_sales(training_window))
    model = fit_least_squares(train_df, SALE_INPUTS, "price")

    mse = avg((model.predict() - col("price")) ** 2)
    train_metrics, scoring_metrics = run_concurrently(
        spark,
        train_df.agg(count("*").alias("train_rows"), mse.alias("train_mse")).first,
        data.complete_sales(scoring_window).agg(mse.alias("december_mse")).first,
    )
    terms = {"intercept": model.intercept, **model.coefficients}
    rows = (
        {
            "term": term,
            "coefficient": value,
            **train_metrics.asDict(),
            **scoring_metrics.asDict(),
        }
        for term, value in terms.items()
    )
    schema = "term string, coefficient double, train_rows bigint, train_mse double, december_mse double"
    return create_dataframe(spark, rows, schema)


def tree_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    shard_rows: int = Schedule.shard_rows,
) -> DataFrame:
    """Fit a random forest on the source records; return each record's prediction and the test MSE."""
    require_positive(shard_rows=shard_rows)
    dataset = LabeledDataset.of_source_records(spark, data_dir, [TEST], seed)
    predictions_df = fit_predict_random_forest(
        dataset.rows, dataset.key, dataset.features, "price", seed, shard_rows
    )
    test_df = predictions_df.filter(col("split") == TEST)
    test_mse = test_df.agg(avg((col("prediction") - col("price")) ** 2)).first()[0]
    return predictions_df.select(
        "record_id",
        "split",
        "price",
        col("prediction").alias("predicted_price"),
        lit(test_mse).alias("test_mse"),
    )
