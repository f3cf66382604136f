"""Evaluation jobs for registered models.

The `pairs` column counts sale rows with both a price and a prediction. Error is prediction minus price.
Unless stated otherwise, jobs use the Production model and do not deduplicate rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    floor,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from pricewright.learning.model import Model
from pricewright.operators.features import attach_features
from pricewright.operators.ordering import top_n_per_group, add_row_numbers
from pricewright.operators.quantiles import approximate_percentiles
from pricewright.operators.scaling import Scaler
from pricewright.parameters import (
    POST_TRAINING_WINDOW,
    CALENDAR_YEAR,
    EXPERIMENT,
    LATER_WINDOW,
    SALE_MODEL,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    DateWindow,
    require_positive,
)
from pricewright.plans.feature_definitions import ALL_FEATURE_LOOKUPS
from pricewright.plans.inputs import HousingData
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import SALE_INPUTS
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import Workspace
from pricewright.tracking.registry import (
    MODELS_PER_PAGE,
    ModelVersion,
    predict_with_version,
)
from pricewright.tracking.tracker import Metric, Run

EVALUATION_WINDOWS = {
    "training": TRAINING_WINDOW,
    "later": LATER_WINDOW,
    "scoring": SCORING_WINDOW,
}
ERROR_PERCENTILES = (50, 90, 99)

_VERSION_ERRORS_SCHEMA = (
    "model_version bigint, model_stage string, pairs bigint, mse double, mae double"
)


def evaluate_model(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Evaluate the model on the training, later and scoring windows, and log the result as a run."""
    data = HousingData(spark, data_dir, workspace)
    production = data.production()
    tracker = data.tracker()
    run = Run(
        tracker.experiment(EXPERIMENT),
        {"model_name": SALE_MODEL, "model_version": production.version},
    )

    window_name = coalesce(
        *(
            when(window.contains("sale_date"), name)
            for name, window in EVALUATION_WINDOWS.items()
        )
    )
    mse = avg(_prediction_error() ** 2)
    scored_label = when(_prediction_error().isNotNull(), col("price"))
    has_label_variance = F.min(scored_label) < F.max(scored_label)
    metrics_df = (
        data.sale_inputs(DateWindow(TRAINING_WINDOW.start, SCORING_WINDOW.end))
        .withColumn("predicted_price", production.model.predict(SALE_INPUTS))
        .groupBy(window_name.alias("window_name"))
        .agg(
            count("*").alias("sale_rows"),
            count(_prediction_error()).alias("pairs"),
            mse.alias("mse"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(_prediction_error())).alias("mae"),
            when(has_label_variance, 1 - try_divide(mse, var_pop(scored_label))).alias(
                "r2"
            ),
        )
    )
    metrics_by_window = {
        name: dict(zip(metrics_df.columns[1:], values))
        for name, *values in metrics_df.collect()
    }
    results = {
        name: metrics_by_window.get(name, {"sale_rows": 0, "pairs": 0})
        for name in EVALUATION_WINDOWS
    }

    for name, metrics in results.items():
        run.params[f"{name}_window"] = EVALUATION_WINDOWS[name]
        run.metrics += [
            Metric(f"{name}_{metric_name}", 1, value)
            for metric_name, value in metrics.items()
        ]
    tracker.log(run)
    return create_dataframe(
        spark,
        ({"window_name": name, **metrics} for name, metrics in results.items()),
        metrics_df.schema,
    )


def evaluate_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = SALE_MODEL,
    window: DateWindow = POST_TRAINING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Evaluate every registered version of a model on the same sales, and rank the versions by MSE.

    Each page of versions is scored in a single pass over the sales. Ties in MSE (to nine decimal places)
    go to the higher version. A version that cannot score any sale gets a null rank.
    """
    data = HousingData(spark, data_dir, workspace)
    registry = data.registry()
    sales_df = (
        data.sale_inputs(window)
        .filter(isnotnull("price"))
        .select(*SALE_INPUTS, "price")
    )
    if registry.versions_of(name).count() > MODELS_PER_PAGE:
        sales_df = materialize(sales_df)
    page_error_dfs = (
        materialize(_compute_version_errors(sales_df, page))
        for page in registry.pages(name)
    )
    errors_df = reduce(
        DataFrame.unionByName,
        page_error_dfs,
        create_dataframe(spark, [], _VERSION_ERRORS_SCHEMA),
    )
    ranked_df = add_row_numbers(
        errors_df,
        [F.round("mse", 9).asc_nulls_last(), desc("model_version")],
        "place",
        start=1,
    )
    return ranked_df.withColumn(
        "place", when(col("pairs") > 0, col("place").cast("int"))
    )


def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = CALENDAR_YEAR,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Aggregate errors by the stored features that the model does not use: age, location and vacation."""
    data = HousingData(spark, data_dir, workspace)
    feature_tables = data.features(with_vacations=True)
    matched_sales_df = attach_features(
        data.sales(window), feature_tables, ALL_FEATURE_LOOKUPS
    ).filter(isnotnull("location"))
    return (
        _get_labeled_predictions(data, matched_sales_df)
        .groupBy("house_age", "location", "is_vacation")
        .agg(
            count("*").alias("pairs"),
            avg("price").alias("mean_price"),
            avg(_prediction_error()).alias("mean_error"),
            avg(_prediction_error() ** 2).alias("mse"),
        )
    )


def observed_vs_predicted(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = POST_TRAINING_WINDOW,
    bin_width: float = 0.25,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Bin observed and predicted prices into a 2D histogram, a scalable alternative to a scatter plot."""
    require_positive(bin_width=bin_width)
    data = HousingData(spark, data_dir, workspace)
    return (
        _get_labeled_predictions(data, data.sale_inputs(window))
        .groupBy(
            floor(col("price") / bin_width).alias("observed_bin"),
            floor(col("predicted_price") / bin_width).alias("predicted_bin"),
        )
        .agg(
            count("*").alias("pairs"),
            avg("price").alias("mean_observed"),
            avg("predicted_price").alias("mean_predicted"),
        )
    )


def largest_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 20,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return the distinct sales with the largest absolute errors in each month, for manual review."""
    require_positive(places=places)
    data = HousingData(spark, data_dir, workspace)
    output_cols = ["sale_id", "house_id", "price", "predicted_price"]
    abs_errors_df = _get_labeled_predictions(
        data, data.sale_inputs(CALENDAR_YEAR)
    ).select(
        "month", *output_cols, F.round(F.abs(_prediction_error()), 6).alias("miss")
    )
    return top_n_per_group(abs_errors_df, "month", "miss", "sale_id", places).select(
        "month", "place", *output_cols
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Compute approximate percentiles of the absolute error for each month."""
    data = HousingData(spark, data_dir, workspace)
    abs_errors_df = _get_labeled_predictions(
        data, data.sale_inputs(CALENDAR_YEAR)
    ).select("month", F.abs(_prediction_error()).alias("miss"))
    return approximate_percentiles(
        abs_errors_df, "month", "miss", ERROR_PERCENTILES
    ).select(
        "month",
        "percentile",
        col("value_count").alias("pairs"),
        col("quantile").alias("abs_error"),
    )


def unscaled_scoring_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = SCORING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Measure the daily training-serving skew in predictions that omitting the scaler at scoring time would cause."""
    data = HousingData(spark, data_dir, workspace)
    model = data.production().model
    unscaled_model = Model(Scaler.identity(model.features), model.layers, model.weights)
    gap = F.abs(col("scaled") - col("unscaled"))
    return (
        data.sale_inputs(window)
        .withColumns(
            {
                "scaled": model.predict(SALE_INPUTS),
                "unscaled": unscaled_model.predict(SALE_INPUTS),
            }
        )
        .filter(isnotnull("scaled"))
        .groupBy("sale_date")
        .agg(
            count("*").alias("scored_rows"),
            avg("scaled").alias("mean_scaled"),
            avg("unscaled").alias("mean_unscaled"),
            avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
        )
    )


def input_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = POST_TRAINING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Measure the MSE increase from ablating each feature, to show which features are worth looking up.

    A feature is ablated by fixing it at its mean from the model's scaler. All features are evaluated in one pass.
    """
    data = HousingData(spark, data_dir, workspace)
    model = data.production().model
    ablated_predictions = {
        f"without_{name}": model.blind_to(name).predict(SALE_INPUTS)
        for name in SALE_INPUTS
    }
    scored_df = data.sale_inputs(window).withColumns(
        {"predicted_price": model.predict(SALE_INPUTS), **ablated_predictions}
    )
    feature_metrics = (
        struct(
            lit(name).alias("feature"),
            count("*").alias("pairs"),
            avg(_prediction_error() ** 2).alias("mse"),
            avg((col(prediction_col) - col("price")) ** 2).alias("mse_without"),
        )
        for name, prediction_col in zip(SALE_INPUTS, ablated_predictions)
    )
    metrics_df = (
        scored_df.filter(_prediction_error().isNotNull())
        .agg(array(*feature_metrics).alias("inputs"))
        .select(inline("inputs"))
    )
    return metrics_df.withColumn("increase", col("mse_without") - col("mse"))


def _prediction_error() -> Column:
    return col("predicted_price") - col("price")


def _get_labeled_predictions(data: HousingData, sales_df: DataFrame) -> DataFrame:
    return data.scored(sales_df.filter(isnotnull("price"))).filter(
        isnotnull("predicted_price")
    )


def _compute_version_errors(
    sales_df: DataFrame, versions: list[ModelVersion]
) -> DataFrame:
    error_cols = {
        f"error_{index}": predict_with_version(version, SALE_INPUTS) - col("price")
        for index, version in enumerate(versions)
    }
    version_metrics = (
        struct(
            lit(version.version).cast("bigint").alias("model_version"),
            lit(version.stage).alias("model_stage"),
            count(error_col).alias("pairs"),
            avg(col(error_col) ** 2).alias("mse"),
            avg(F.abs(error_col)).alias("mae"),
        )
        for version, error_col in zip(versions, error_cols)
    )
    return (
        sales_df.withColumns(error_cols)
        .agg(array(*version_metrics).alias("versions"))
        .select(inline("versions"))
    )
