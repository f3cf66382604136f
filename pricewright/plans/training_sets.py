"""Training set preparation: feature lookup, validation, splitting and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from pricewright.functions.dates import start_of_day, year_month
from pricewright.operators.features import FeatureLookup, attach_features
from pricewright.operators.scaling import Scaler, compute_feature_statistics
from pricewright.operators.splits import (
    HOLDOUT_SHARE,
    TEST,
    exact_split,
    stable_split,
    tail_split,
)
from pricewright.parameters import (
    DEFAULT_SEED,
    LATER_WINDOW,
    SCORING_WINDOW,
    TRAINING_WINDOW,
    DateWindow,
)
from pricewright.plans.feature_definitions import (
    ALL_FEATURE_LOOKUPS,
    SALE_INPUT_LOOKUPS,
)
from pricewright.plans.inputs import HousingData
from pricewright.session import run_concurrently
from pricewright.sources.files import read_table
from pricewright.sources.schemas import DATE_INPUTS, HOUSE_INPUTS, SALE_INPUTS
from pricewright.sources.scratch import materialize, materialized
from pricewright.sources.workspace import SILVER, TRACKING, Workspace


def preview_sales_window(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    rows: int = 1000,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return the first sales in a window, ordered by date and ID, for inspection before training or scoring."""
    sort_keys = ("sale_date", "sale_id")
    preview = (
        HousingData(spark, data_dir, workspace)
        .sales(window)
        .orderBy(*sort_keys)
        .limit(rows)
    )
    row_no = row_number().over(Window.orderBy(*sort_keys))
    return preview.select(
        row_no.alias("row_no"), "sale_id", "house_id", "sale_date", "price"
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    lookups: Sequence[FeatureLookup] = SALE_INPUT_LOOKUPS,
    label: str = "price",
    exclude: Sequence[str] = ("sale_id", "house_id", "sale_date", "recorded_at"),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Join features to the window's sales, placing the label last and dropping the `exclude` columns."""
    data = HousingData(spark, data_dir, workspace)
    feature_tables = data.features(with_vacations=lookups != SALE_INPUT_LOOKUPS)
    return attach_features(data.sales(window), feature_tables, lookups, label, exclude)


def lookup_all_features(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Join all saved house and date features to every sale, keeping the keys and label."""
    data = HousingData(spark, data_dir, workspace)
    store = data.saved_features(workspace or Workspace.isolated(spark))
    return attach_features(
        data.table("house_sells"),
        store,
        ALL_FEATURE_LOOKUPS,
        "price",
        exclude=["recorded_at"],
    )


def lookup_coverage(
    spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Report lookup coverage per month and model input, with missing values broken down by cause."""
    data = HousingData(spark, data_dir, workspace)
    sales = attach_features(
        data.table("house_sells"), data.features(), ALL_FEATURE_LOOKUPS
    )

    def compute_coverage(feature: str, lookup_key: str, match_indicator: str) -> Column:
        key_count = count(lookup_key)
        match_count = count(match_indicator)
        value_count = count(feature)
        return struct(
            lit(feature).alias("feature"),
            (count("*") - key_count).alias("null_key"),
            (key_count - match_count).alias("unknown_key"),
            (match_count - value_count).alias("no_value"),
            value_count.alias("filled"),
        )

    coverage = [compute_coverage(name, "house_id", "location") for name in HOUSE_INPUTS]
    coverage += [compute_coverage(name, "sale_date", name) for name in DATE_INPUTS]
    by_month = sales.groupBy(year_month(col("sale_date")).alias("yyyy_mm")).agg(
        array(*coverage).alias("inputs")
    )
    return by_month.select("yyyy_mm", inline("inputs"))


def screen_training_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Save the window's sales that are valid for training, and quarantine the rest with a rejection reason."""
    data = HousingData(spark, data_dir, workspace)
    workspace = workspace or Workspace.isolated(spark)
    validation_status = (
        when(isnull("house_id"), "null_house")
        .when(isnull("location"), "unknown_house")
        .when(greatest(*map(isnull, SALE_INPUTS)), "missing_feature")
        .when(isnull("price"), "missing_label")
        .otherwise("ok")
    )
    sales_with_status = (
        attach_features(data.sales(window), data.features(), ALL_FEATURE_LOOKUPS)
        .groupBy("sale_id", *SALE_INPUTS, "price", validation_status.alias("verdict"))
        .agg(count("*").alias("copies"))
    )

    is_valid = col("verdict") == "ok"
    with materialized(sales_with_status) as validated:
        valid_sales, quarantined_sales = run_concurrently(
            spark,
            partial(
                workspace.table(SILVER, "training_sales").replace,
                validated.filter(is_valid),
            ),
            partial(
                workspace.table(SILVER, "training_quarantine").replace,
                validated.filter(~is_valid),
            ),
        )
    return valid_sales.unionByName(quarantined_sales).select(
        "sale_id", "verdict", "copies"
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    test_share: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Create a reproducible random train/test split of the window's distinct sales, with an exact test fraction."""
    sales = (
        HousingData(spark, data_dir, workspace)
        .sales(window)
        .select("sale_id", "sale_date")
        .distinct()
    )
    return exact_split(materialize(sales), "sale_id", {TEST: test_share}, seed)


def split_stable_under_growth(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
    cutoff: date = LATER_WINDOW.start,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Hold out approximately `test_share` of all sales for testing, keeping assignments stable as new sales arrive.

    For a given seed the split depends only on the sale ID, so sales recorded before `cutoff` keep their earlier split.
    """
    sales = HousingData(spark, data_dir, workspace).table("house_sells")
    deduped = sales.select(
        "sale_id", (col("recorded_at") < start_of_day(cutoff)).alias("seen_earlier")
    ).distinct()
    earlier_split = when(col("seen_earlier"), col("split")).alias("earlier_split")
    return stable_split(deduped, "sale_id", test_share, seed).select(
        "sale_id", "seen_earlier", earlier_split, "split"
    )


def validation_holdout(
    spark: SparkSession, data_dir: str, *, validation_share: float = HOLDOUT_SHARE
) -> DataFrame:
    """Drop source records with missing values and hold out the last `validation_share`, ordered by record ID."""
    complete_records = read_table(spark, data_dir, "housing_raw").dropna()
    return tail_split(
        complete_records.select("record_id"), "record_id", validation_share
    )


def scaler_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = TRAINING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Compute each feature's standardization statistics from the window's sales, and save them in input order."""
    statistics = compute_feature_statistics(
        HousingData(spark, data_dir, workspace).sale_inputs(window), SALE_INPUTS
    )
    table = (workspace or Workspace.isolated(spark)).table(TRACKING, "sale_scaler")
    return table.replace(statistics.drop("lowest", "highest"))


def scaler_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    training_window: DateWindow = TRAINING_WINDOW,
    scoring_window: DateWindow = SCORING_WINDOW,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Standardize training and scoring features with a scaler fitted only on the training window."""
    data = HousingData(spark, data_dir, workspace)
    scaler = Scaler.fit(data.sale_inputs(training_window), SALE_INPUTS)
    is_training = training_window.contains("sale_date")
    sales = data.with_inputs(
        data.table("house_sells").filter(
            is_training | scoring_window.contains("sale_date")
        )
    )
    set_name = when(is_training, "training").otherwise("scoring")
    return sales.select("sale_id", set_name.alias("set_name"), *scaler.columns())
