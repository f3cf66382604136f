"""Teardown of a workspace's databases, experiment and registered model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pricewright.operators.features import FeatureStore
from pricewright.parameters import EXPERIMENT, SALE_MODEL
from pricewright.session import run_concurrently
from pricewright.sources.records import create_dataframe
from pricewright.sources.workspace import FEATURE_STORE, GOLD, SILVER, Workspace
from pricewright.tracking.milestones import MILESTONE_TABLE
from pricewright.tracking.tracker import TRACKING_TABLES, Tracker

DATA_DATABASES = (SILVER, GOLD, FEATURE_STORE)


def clean_up(
    workspace: Workspace, *, experiment: str = EXPERIMENT, model_name: str = SALE_MODEL
) -> DataFrame:
    """Drop the three data databases, and delete the experiment, its runs and the registered model.

    Missing objects are ignored, so the cleanup is idempotent. Returns the row counts of the
    tracking tables before and after, and the number of remaining databases.
    """
    spark = workspace.spark
    tracker = Tracker(workspace)
    store = FeatureStore(workspace)
    counts_before = _row_counts(tracker)
    # Drop the milestones first so that jobs do not treat steps as complete once their tables are dropped.
    tracker.table(MILESTONE_TABLE).drop()
    for name in store:
        store.drop(name)
    for database in DATA_DATABASES:
        workspace.drop_database(database)
    run_concurrently(
        spark,
        partial(tracker.delete_experiment, experiment),
        partial(tracker.delete_model, model_name),
    )

    remaining_count = sum(map(workspace.has_database, DATA_DATABASES))
    rows = (
        {
            "table_name": name,
            "rows_before": rows_before,
            "rows_after": rows_after,
            "databases_left": remaining_count,
        }
        for name, rows_before, rows_after in zip(
            TRACKING_TABLES, counts_before, _row_counts(tracker)
        )
    )
    return create_dataframe(
        spark,
        rows,
        "table_name string, rows_before bigint, rows_after bigint, databases_left int",
    )


def _row_counts(tracker: Tracker) -> list[int]:
    return run_concurrently(
        tracker.spark, *(tracker.read(name).count for name in TRACKING_TABLES)
    )
