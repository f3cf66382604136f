"""Size-balanced sharding using Karmarkar-Karp differencing, with identical texts kept in the same shard.

Differencing is sequential, so it runs independently on blocks of groups. The few groups that are too
large to balance within a block are assigned first, recursively. Each block then starts from its
proportional share of the resulting shard loads, so the combined result needs no further rebalancing.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from pricewright.llm.frames import (
    IntermediateTables,
    require,
    saved,
    sum_weights_by_slice,
    unique_column_names,
    text_or_empty,
    with_offsets,
)

BLOCK_GROUPS = 20_000
# Rows with the same text are salted into up to this many parts for numbering, so no task gets all of them.
_PARTS_PER_GROUP = 4096
# A group is heavy if fewer than this many groups of its size would fill one block's share of a shard.
_LIGHT_GROUPS_PER_SHARD = 4


def assign_shards(
    docs: DataFrame, shards: int, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Add each row's `size`, its zero-based `shard`, and its `slot`, a contiguous zero-based index in the shard.

    The size is the text's UTF-8 byte length plus one for a separator. Rows with identical texts (null
    counts as empty) form a group that stays in one shard even if it exceeds the target shard size; the
    remaining shards are then balanced among themselves. Some shards are empty if there are too few groups.

    Duplicate rows and rows with a null id each get their own slot. Slots are ordered by a content hash,
    so the result does not depend on the order or partitioning of the input. Each task holds about
    `block_groups` groups at a time.
    """
    require(
        shards >= 1 and block_groups >= 1, "shards and block_groups must be at least 1"
    )
    size_col, digest_col, salt_col, shard_col, first_slot_col = unique_column_names(
        docs, "size", "digest", "part", "shard", "first_slot"
    )
    keyed = docs.withColumns(
        {
            size_col: octet_length(text_or_empty()).cast("bigint") + 1,
            digest_col: unhex(substring(sha2(text_or_empty(), 256), 1, 32)),
            salt_col: pmod(F.hash("doc_id"), lit(_PARTS_PER_GROUP)),
        }
    )
    with IntermediateTables() as tables:
        by_part = keyed.groupBy(
            col(digest_col).alias("digest"), col(salt_col).alias("part")
        )
        parts = tables.save(
            by_part.agg(count("*").alias("n_rows"), F.sum(size_col).alias("size"))
        )
        groups = tables.save(parts.groupBy("digest").agg(F.sum("size").alias("size")))
        group_shards = _assign_groups_to_shards(
            groups,
            shards,
            max(block_groups, 4 * _LIGHT_GROUPS_PER_SHARD * shards),
            tables,
        )

        assigned_parts = tables.save(
            parts.join(group_shards.drop("size"), "digest").withColumn(
                "draw", xxhash64("digest", "part")
            )
        )
        totals = sum_weights_by_slice(assigned_parts, "shard", "draw", "n_rows")
        numbered = with_offsets(
            assigned_parts,
            totals,
            "shard",
            ["draw", "digest", "part"],
            "n_rows",
            "first_slot",
        )
        assignments = saved(
            numbered.select("digest", "part", "shard", "first_slot")
        ).toDF(digest_col, salt_col, shard_col, first_slot_col)

    slot = (
        col(first_slot_col)
        + row_number().over(Window.partitionBy(digest_col, salt_col).orderBy("doc_id"))
        - 1
    )
    output_cols = {"size": col(size_col), "shard": col(shard_col), "slot": slot}
    # Every row has an assignment. An inner join would hash each text again to null-check the join key.
    return (
        keyed.join(assignments, [digest_col, salt_col], "left")
        .withColumns(output_cols)
        .drop(size_col, digest_col, salt_col, shard_col, first_slot_col)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Multiple tasks write each shard; reading its files in name order yields the rows in slot order.
    """
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return a shard for each size using the largest differencing method, given the initial shard `loads`.

    A partial partition lists its non-empty subsets as (sum, representative member), largest sum first.
    The two partitions with the largest spread are merged, pairing the largest subsets of one with the
    smallest of the other, until one remains. The initial loads form an extra partial partition whose
    members represent the shards.
    """
    shards = len(loads)
    parents = list(range(shards + len(sizes)))

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple:
        subsets.sort(reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == shards else 0
        return min_sum - subsets[0][0], subsets[0][1], subsets

    heap = [
        make_heap_entry([(size, member)]) for member, size in enumerate(sizes, shards)
    ]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        n_unpaired_left = shards - len(right)
        n_unpaired_right = shards - len(left)
        combined = left[:n_unpaired_left] + right[:n_unpaired_right]
        for (left_sum, member), (right_sum, other_member) in zip(
            left[n_unpaired_left:], reversed(right[n_unpaired_right:])
        ):
            parents[max(member, other_member)] = min(member, other_member)
            combined.append((left_sum + right_sum, min(member, other_member)))
        heapq.heappush(heap, make_heap_entry(combined))

    # Parents have lower indices, so one pass resolves every member to its root, which is its shard.
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[shards:]


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, block_groups: int, tables: IntermediateTables
) -> DataFrame:
    """Add a `shard` column to rows of `digest` and `size`."""
    n_groups, total_size = groups.agg(count("*"), F.sum("size")).first()
    if not n_groups:
        return groups.withColumn("shard", lit(0))
    n_blocks = math.ceil(n_groups / block_groups)
    # Fewer than half the groups can exceed this, so the recursion terminates. A single block can balance any sizes.
    heavy_threshold = (
        total_size
        if n_blocks == 1
        else total_size // (n_blocks * shards * _LIGHT_GROUPS_PER_SHARD)
    )
    heavy_assignments = _assign_groups_to_shards(
        groups.filter(col("size") > heavy_threshold), shards, block_groups, tables
    )
    loads = dict(heavy_assignments.groupBy("shard").sum("size").collect())
    light_total = total_size - sum(loads.values())

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["digest", "size"]).sort_by("digest")
        sizes = block["size"].to_pylist()
        block_fraction = sum(sizes) / light_total
        block_loads = [loads.get(shard, 0) * block_fraction for shard in range(shards)]
        return block.append_column(
            "shard", pa.array(partition_by_differencing(sizes, block_loads), pa.int32())
        )

    light_groups = groups.filter(col("size") <= heavy_threshold).withColumn(
        "block", pmod(xxhash64("digest"), lit(n_blocks))
    )
    light_assignments = light_groups.groupBy("block").applyInArrow(
        assign_block, "digest binary, size bigint, shard int"
    )
    return tables.save(light_assignments).unionByName(heavy_assignments)
