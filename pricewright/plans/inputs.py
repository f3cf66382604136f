"""Views of the input tables shared by most jobs."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pricewright.errors import ModelUnavailableError
from pricewright.functions.dates import DATE_PARTS
from pricewright.operators.calendar import build_calendar
from pricewright.operators.features import FeatureStore, FeatureTable, attach_features
from pricewright.parameters import CALENDAR_YEAR, PRODUCTION, SALE_MODEL, DateWindow
from pricewright.plans.feature_definitions import (
    DATE_TABLE,
    HOUSE_TABLE,
    SALE_INPUT_LOOKUPS,
    date_feature_table,
    house_feature_table,
    save_feature_tables,
)
from pricewright.sources.files import (
    fingerprint,
    has_table,
    read_table,
    nullify_non_finite,
)
from pricewright.sources.schemas import SALE_INPUTS, SCHEMAS
from pricewright.sources.scratch import materialize
from pricewright.sources.workspace import SILVER, Workspace
from pricewright.tracking.logs import parse_trials
from pricewright.tracking.registry import ModelRegistry, ModelVersion
from pricewright.tracking.tracker import TRACKING_TABLES, Tracker

CALENDAR_TABLE = "dates"
# A workspace's sale facts may come from data preparation, monthly batch loads or streaming ingestion.
LOADED_SALES = "sales_by_month"
INGESTED_SALES = "arrived_sales"
SALE_TABLES = ("house_sells", LOADED_SALES, INGESTED_SALES)


@dataclass(frozen=True)
class HousingData:
    """Access to the input tables in a data directory.

    Houses, sales, the calendar, feature tables, runs and model versions saved in `workspace` take
    precedence over the input files, so a job can use what earlier jobs loaded, trained or promoted.
    """

    spark: SparkSession
    data_dir: str
    workspace: Workspace | None = None

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in `SCHEMAS`, with missing numeric values as null."""
        if self.workspace and name in TRACKING_TABLES:
            return self._tracked(name)
        silver_tables = self._silver(*SALE_TABLES) if name == "house_sells" else []
        return (
            reduce(_union_new_sales, silver_tables).select(SCHEMAS[name].names)
            if silver_tables
            else self.delivered(name)
        )

    def delivered(self, name: str) -> DataFrame:
        """Read a load job's source table from the silver layer, falling back to the input files."""
        silver_tables = self._silver(name)
        return (
            silver_tables[0].select(SCHEMAS[name].names)
            if silver_tables
            else read_table(self.spark, self.data_dir, name)
        )

    def tracker(self, *tables_to_copy: str, but: Collection[str] = ()) -> Tracker:
        """Return the tracker that a job logs to.

        A persistent workspace first imports all input tracking tables except those in `but`, so new runs extend
        the history instead of shadowing it. Without one, an isolated workspace is seeded with only `tables_to_copy`.
        """
        tracker = Tracker(self.workspace or Workspace.isolated(self.spark))
        requested_tables = (
            [name for name in TRACKING_TABLES if name not in but]
            if self.workspace
            else tables_to_copy
        )
        available_tables = (
            name
            for name in requested_tables
            if has_table(self.spark, self.data_dir, name)
        )
        tracker.adopt(
            {
                name: read_table(self.spark, self.data_dir, name)
                for name in available_tables
            }
        )
        return tracker

    def calendar(self) -> DataFrame:
        silver_tables = self._silver(CALENDAR_TABLE)
        return (
            silver_tables[0].select("calendar_date", *DATE_PARTS)
            if silver_tables
            else build_calendar(self.spark, CALENDAR_YEAR)
        )

    def sales_fingerprint(self, *extra_tables: str) -> str:
        """Return a fingerprint that changes when the sales, house features or any of `extra_tables` change."""
        return fingerprint(
            self.features()[HOUSE_TABLE].rows,
            *map(self.table, ("house_sells", *extra_tables)),
        )

    def sales(self, window: DateWindow) -> DataFrame:
        """Return the sales dated within the window, including duplicates."""
        return self.table("house_sells").filter(window.contains("sale_date"))

    def house_features(self) -> FeatureTable:
        return house_feature_table(self.table("house_data"))

    def date_features(self) -> FeatureTable:
        return date_feature_table(self.calendar(), self.table("vacations"))

    def saved_features(self, workspace: Workspace) -> FeatureStore:
        """Return the job's feature store with both feature tables, reusing any saved by earlier jobs."""
        builders = {HOUSE_TABLE: self.house_features, DATE_TABLE: self.date_features}
        existing_tables = self._kept_features()
        return save_feature_tables(
            workspace,
            *(
                build()
                for name, build in builders.items()
                if name not in existing_tables
            ),
        )

    def features(self, with_vacations: bool = False) -> Mapping[str, FeatureTable]:
        """Return both feature tables, computing unsaved ones on the fly. Vacations are only read if requested."""
        calendar = FeatureTable(DATE_TABLE, ["calendar_date"], self.calendar())
        date_features = (
            date_feature_table(calendar.rows, self.table("vacations"))
            if with_vacations
            else calendar
        )
        return ChainMap(
            self._kept_features(),
            {HOUSE_TABLE: self.house_features(), DATE_TABLE: date_features},
        )

    def with_inputs(self, sales: DataFrame, distinct: bool = False) -> DataFrame:
        """Join the seven sale features. With `distinct`, deduplicate by `sale_id` before the joins widen the rows."""
        dedup_keys = ["sale_id"] if distinct else []
        return attach_features(
            sales, self.features(), SALE_INPUT_LOOKUPS, once_per=dedup_keys
        )

    def sale_inputs(self, window: DateWindow, distinct: bool = False) -> DataFrame:
        """Return the window's sales with their seven features, optionally deduplicated."""
        return self.with_inputs(self.sales(window), distinct)

    def complete_sales(self, window: DateWindow) -> DataFrame:
        """Return the window's deduplicated sales that have a price and all seven features."""
        return self.sale_inputs(window, distinct=True).dropna(
            subset=[*SALE_INPUTS, "price"]
        )

    def trials(self) -> DataFrame:
        return parse_trials(self.table("runs"), self.table("run_params"))

    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.table("model_registry"), self.table("run_models"))

    def production(self) -> ModelVersion:
        """Load the Production version of the sale model; raise if it is missing or invalid."""
        return self.registry().load_stage(SALE_MODEL, PRODUCTION)

    def trainable_production(self) -> ModelVersion:
        """Like `production`, but also raise if the model requires a feature that sales do not have."""
        version = self.production()
        if not version.model.can_score(SALE_INPUTS):
            raise ModelUnavailableError(
                f"version {version.version} of {SALE_MODEL!r} needs inputs that sales lack"
            )
        return version

    def scored(self, sale_features: DataFrame) -> DataFrame:
        """Add the Production model's `predicted_price` to sales that already have their features."""
        return sale_features.withColumn(
            "predicted_price", self.production().model.predict(SALE_INPUTS)
        )

    def _kept_features(self) -> Mapping[str, FeatureTable]:
        return FeatureStore(self.workspace) if self.workspace else {}

    def _silver(self, *names: str) -> list[DataFrame]:
        tables = (
            [self.workspace.table(SILVER, name) for name in names]
            if self.workspace
            else []
        )
        return [table.read() for table in tables if table.exists()]

    def _tracked(self, name: str) -> DataFrame:
        tracker = Tracker(self.workspace)
        if tracker.table(name).exists() or not has_table(
            self.spark, self.data_dir, name
        ):
            return nullify_non_finite(tracker.read(name))
        return read_table(self.spark, self.data_dir, name)


def materialize_examples(sale_features: DataFrame) -> DataFrame:
    """Materialize sale IDs, features and prices so that training passes do not repeat the feature lookups."""
    return materialize(sale_features.select("sale_id", *SALE_INPUTS, "price"))


def _union_new_sales(sales: DataFrame, more: DataFrame) -> DataFrame:
    return sales.unionByName(
        more.join(sales.select("sale_id").distinct(), "sale_id", "anti"),
        allowMissingColumns=True,
    )
