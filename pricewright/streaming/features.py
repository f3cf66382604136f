"""Streaming upserts into the house feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.features import FeatureStore
from pricewright.plans.feature_definitions import HOUSE_TABLE, house_feature_table
from pricewright.plans.feature_tables import (
    UPDATE_ORDER,
    get_latest_updates,
    with_null_update_order,
)
from pricewright.plans.inputs import HousingData
from pricewright.sources.workspace import Workspace
from pricewright.streaming.batches import FILES_PER_BATCH, process_available_files


def stream_house_features(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert house updates into the house feature table, handling late, duplicate and out-of-order records.

    Each row tracks the update that wrote it and is only superseded by a newer one. A batch writes only its
    latest update per house, as a new layer of the table that training and scoring use for feature lookups.
    """
    data = HousingData(spark, data_dir, workspace)
    storage = FeatureStore(workspace or Workspace.isolated(spark)).storage(HOUSE_TABLE)
    if not (storage.table.exists() and storage.is_layered()):
        initial = data.features()[HOUSE_TABLE]
        storage.create(
            with_null_update_order(initial.rows),
            initial.key,
            initial.description,
            recency=UPDATE_ORDER,
            layered=True,
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        storage.upsert(
            house_feature_table(get_latest_updates(batch_df), *UPDATE_ORDER).rows
        )

    process_available_files(
        data, "house_updates", storage.table, upsert_batch, files_per_batch
    )
    return storage.read().drop("changed_at")
