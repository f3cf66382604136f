"""Profiling and drift reports for the training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    month,
    sequence,
    stddev_pop,
    struct,
    when,
)

from pricewright.operators.quantiles import approximate_percentiles, sketch_salt
from pricewright.operators.scaling import compute_feature_statistics
from pricewright.parameters import CALENDAR_YEAR, TRAINING_WINDOW, DateWindow
from pricewright.plans.inputs import HousingData
from pricewright.sources.files import read_table
from pricewright.sources.records import create_dataframe
from pricewright.sources.schemas import HOUSE_COLUMNS, HOUSE_INPUTS
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import Workspace

PROFILE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# 2**14 registers give a standard error of 0.8% in a few kilobytes.
HLL_PRECISION = 14


def input_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_window: DateWindow = TRAINING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Report the monthly drift of each house feature from the scaler's training baseline.

    Mean shift and spread are in units of the baseline's standard deviation. `outside_count` counts the
    values outside the baseline's min-max range, where a model has to extrapolate.
    """
    source = HousingData(spark, data_dir, workspace)

    def build_drift_metrics(baseline: Row) -> Column:
        value = col(baseline.feature)
        mean, scale, min_value, max_value = (
            lit(baseline[name]).cast("double")
            for name in ("mean", "scale", "lowest", "highest")
        )
        return struct(
            lit(baseline.feature).alias("feature"),
            count(value).alias("value_count"),
            ((avg(value) - mean) / scale).alias("mean_shift"),
            (stddev_pop(value) / scale).alias("std_ratio"),
            count_if(~value.between(min_value, max_value)).alias("outside_count"),
        )

    in_either_window = baseline_window.contains("sale_date") | CALENDAR_YEAR.contains(
        "sale_date"
    )
    enriched_sales = source.with_inputs(
        source.table("house_sells").filter(in_either_window)
    )
    sale_features = materialize(
        enriched_sales.select("sale_date", "month", *HOUSE_INPUTS)
    )
    baselines = compute_feature_statistics(
        sale_features.filter(baseline_window.contains("sale_date")), HOUSE_INPUTS
    ).collect()
    sales_in_year = sale_features.filter(CALENDAR_YEAR.contains("sale_date"))
    monthly_drift = sales_in_year.groupBy("month").agg(
        array(*map(build_drift_metrics, baselines)).alias("inputs")
    )
    return monthly_drift.select("month", inline("inputs"))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column with approximate quantiles to reveal skew and outliers before scaling."""
    columns = [*HOUSE_COLUMNS, "price"]
    values = read_table(spark, data_dir, "housing_raw").unpivot(
        [], columns, "column_name", "value"
    )
    # A null placeholder row per column keeps it in the profile even if the table is empty.
    placeholders = create_dataframe(
        spark,
        ({"column_name": name} for name in columns),
        "column_name string, value double",
    )
    return approximate_percentiles(
        values.unionByName(placeholders), "column_name", "value", PROFILE_PERCENTILES
    )


def approx_houses_per_window(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate the number of distinct houses sold per month and year to date.

    The sales are scanned once to build monthly HyperLogLog sketches, which are merged for the year-to-date counts.
    """
    sales = (
        HousingData(spark, data_dir, workspace)
        .sales(CALENDAR_YEAR)
        .filter(isnotnull("house_id"))
    )
    sketches = (
        sales.withColumn("lane", sketch_salt())
        .groupBy(month("sale_date").alias("sold_in"), "lane")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("house_id", HLL_PRECISION).alias("sketch"),
        )
    )

    def estimate_distinct_count(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))

    is_sale_month = col("sold_in") == col("month")
    estimates = (
        sketches.withColumn(
            "month", explode(sequence(col("sold_in").cast("bigint"), lit(12)))
        )
        .groupBy("month")
        .agg(
            F.sum(when(is_sale_month, col("rows"))).alias("sale_rows"),
            estimate_distinct_count(when(is_sale_month, col("sketch"))).alias("houses"),
            estimate_distinct_count(col("sketch")).alias("houses_to_date"),
        )
    )
    return (
        spark.range(1, 13, 1, 1)
        .toDF("month")
        .join(estimates, "month", "left")
        .fillna(0)
    )
