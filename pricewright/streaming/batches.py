"""Micro-batch processing of streaming input tables with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from pricewright.parameters import require_positive
from pricewright.plans.inputs import HousingData
from pricewright.sources.files import stream_table
from pricewright.sources.workspace import Table

FILES_PER_BATCH = 1000


def process_available_files(
    data: HousingData,
    source: str,
    target: Table,
    process_batch: Callable[[DataFrame, int], None],
    files_per_batch: int,
) -> None:
    """Call `process_batch(batch_df, batch_id)` until all available files in `source` are processed.

    The last batch may be replayed with the same ID after a restart, so `process_batch` must be idempotent.
    The checkpoint path includes the `target` table's ID to keep the two in sync: dropping or
    replacing the table causes the source to be reprocessed from the beginning.
    """
    require_positive(files_per_batch=files_per_batch)
    checkpoint_path = f"{target.workspace.root}/streams/{target.name}/{target.properties()['table_id']}"
    query = (
        stream_table(data.spark, data.data_dir, source, files_per_batch)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
