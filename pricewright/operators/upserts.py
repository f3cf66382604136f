"""Persisted tables that support upserts by primary key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pricewright.errors import ParameterError
from pricewright.operators.keys import get_latest_per_key, require_valid_key
from pricewright.sources.scratch import materialized
from pricewright.sources.workspace import Table

# Partition column of a layered table: 0 for the base layer, incremented by each upsert.
LAYER = "layer"
# Compact when the layer count exceeds MAX_LAYERS, or the total row count exceeds GROWTH times the largest layer.
MAX_LAYERS, GROWTH = 200, 4


class KeyedTable:
    """A persisted table with a validated primary key, recorded in the table properties."""

    def __init__(self, table: Table):
        self.table = table

    def create(
        self,
        rows: DataFrame,
        key: Sequence[str],
        description: str | None = None,
        partition_by: Sequence[str] = (),
        recency: Sequence[str] = (),
        layered: bool = False,
    ) -> DataFrame:
        """Create or replace the table with `rows`, failing on null or duplicate keys.

        If `recency` columns are given, an upsert never overwrites a row with an older one; nulls sort oldest.

        Plain tables are rewritten on upsert. `layered` tables are merge-on-read: each upsert appends a partition
        and `read` returns the latest row per key. Call `compact` before querying a layered table by name.
        """
        if layered and partition_by:
            raise ParameterError(
                "a keyed table is divided either into layers or by columns"
            )
        return self.table.replace(
            rows.withColumn(LAYER, lit(0)) if layered else rows,
            [LAYER] if layered else partition_by,
            description,
            {"primary_key": " ".join(key), "recency": " ".join(recency)},
            check=partial(require_valid_key, key=key, subject=self.table.name),
        ).drop(LAYER)

    def read(self) -> DataFrame:
        """Return a snapshot with one row per key. The next upsert does not affect the result."""
        stored_df = self.table.read()
        if not self.is_layered():
            return stored_df
        base_df = stored_df.filter(col(LAYER) == 0).drop(LAYER)
        top_layer = self._top_layer()
        if not top_layer:
            return base_df
        key, recency = self.key(), self.recency()
        changes_df = get_latest_per_key(
            stored_df.filter(col(LAYER).between(1, top_layer)), key, [*recency, LAYER]
        )
        return _merge_changes(base_df, changes_df, key, recency)

    def key(self) -> list[str]:
        return self.table.properties()["primary_key"].split()

    def recency(self) -> list[str]:
        return self.table.properties().get("recency", "").split()

    def is_layered(self) -> bool:
        return self.table.properties()["partition_by"] == LAYER

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or replace whole rows by key. Idempotent, and safe to retry after an interruption.

        Larger layered tables are compacted less often, so the amortized cost scales with the size of the changes.
        """
        key = self.key()
        stored_df = self.table.read().drop(LAYER)
        with materialized(changes_df.select(stored_df.columns)) as staged_df:
            require_valid_key(staged_df, key, f"the changes to {self.table.name}")
            if not self.is_layered():
                self.table.rewrite(
                    _merge_changes(stored_df, staged_df, key, self.recency())
                )
                return
            self.table.append(staged_df.withColumn(LAYER, lit(self._top_layer() + 1)))
        rows_per_layer = dict(self.table.read().groupBy(LAYER).count().collect())
        if len(rows_per_layer) > MAX_LAYERS or GROWTH * max(
            rows_per_layer.values(), default=0
        ) < sum(rows_per_layer.values()):
            self.compact()

    def compact(self) -> None:
        """Merge all layers of a layered table into the base layer."""
        self.table.rewrite(self.read().withColumn(LAYER, lit(0)))

    def _top_layer(self) -> int:
        partitions = self.table.spark.sql(
            f"SHOW PARTITIONS {self.table.name}"
        ).collect()
        return max(
            (int(row.partition.removeprefix(f"{LAYER}=")) for row in partitions),
            default=0,
        )


def _merge_changes(
    stored_df: DataFrame, changes_df: DataFrame, key: list[str], recency: Sequence[str]
) -> DataFrame:
    if recency:
        matched_df = stored_df.join(changes_df.select(key), key, "semi").withColumn(
            LAYER, lit(0)
        )
        changes_df = get_latest_per_key(
            matched_df.unionByName(changes_df.withColumn(LAYER, lit(1))),
            key,
            [*recency, LAYER],
        )
    return (
        stored_df.join(changes_df.select(key), key, "anti")
        .unionByName(changes_df.drop(LAYER))
        .select(stored_df.columns)
    )
