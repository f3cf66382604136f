"""Deduplication of streaming sales across batches, with no limit on how late duplicates can arrive."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, month, year

from pricewright.operators.keys import filter_new_rows
from pricewright.sources.records import empty_table
from pricewright.sources.workspace import Table

_PARTITION_COLUMNS = ["booked_month", "batch_id"]


@dataclass(frozen=True)
class SaleLedger:
    """A table of deduplicated sales plus any `added_columns`, partitioned by booking month and first-seen batch.

    Duplicates share a booking month, so only matching months are scanned. Each batch deduplicates against
    earlier batches only and overwrites its own partitions, so it is safe to replay after any interruption.
    """

    table: Table
    added_columns: Mapping[str, Column] = field(default_factory=dict)

    def clear(self) -> DataFrame:
        """Reset the ledger to an empty table and return it."""
        empty_sales = empty_table(self.table.spark, "house_sells")
        return self.table.replace(
            self._entries(_with_booked_month(empty_sales), batch_id=0),
            _PARTITION_COLUMNS,
        )

    def add(self, sales: DataFrame, batch_id: int) -> DataFrame:
        """Write the sales not seen in any earlier batch and return the written rows."""
        existing_sales = (
            self.table.read().filter(col("batch_id") < batch_id) if batch_id else None
        )
        new_sales = filter_new_rows(
            _with_booked_month(sales),
            existing_sales,
            "sale_id",
            partition="booked_month",
        )
        self.table.replace_partitions(
            self._entries(new_sales.hint("rebalance", "booked_month"), batch_id),
            _PARTITION_COLUMNS,
        )
        return self.table.read().filter(col("batch_id") == batch_id)

    def _entries(self, sales: DataFrame, batch_id: int) -> DataFrame:
        return sales.withColumns(
            {**self.added_columns, "batch_id": lit(batch_id).cast("bigint")}
        )


def _with_booked_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        "booked_month", year("recorded_at") * 100 + month("recorded_at")
    )
