"""Training examples sharded across the cluster for repeated passes that each sum per-shard vectors."""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lit, pmod, when

from pricewright.errors import TrainingError
from pricewright.operators.scaling import Scaler
from pricewright.operators.splits import TEST, TRAIN, VALIDATION

SPLITS = (TRAIN, VALIDATION, TEST)

# Maximum number of shard results aggregated by a single task or collect.
FAN_IN = 32
# Shards are grouped into tasks of up to this many rows to amortise per-task overhead.
TASK_ROWS = 1_000_000
# Full tasks are cheapest, so they are used unless the busiest core exceeds its even share of shards by this factor.
MAX_OVERLOAD = 1.2
# Full tasks only save one shuffle, so shards are also rebalanced if that takes more rows than this off the busiest core.
MAX_OVERLOAD_ROWS = 200_000
# Maximum number of examples per cached block.
BLOCK_ROWS = 32_768

# A shard's examples keyed by split, in the format `network` expects. The arrays may be read-only.
Shard = dict[str, np.ndarray]
# Maps a shard ID and its examples to a vector.
ShardFunction = Callable[[int, Shard], np.ndarray]
# Maps a single-pass iterable of (shard ID, shard) pairs to vectors keyed by shard ID.
MultiShardFunction = Callable[[Iterable[tuple[int, Shard]]], dict[int, np.ndarray]]


@dataclass(frozen=True)
class ShardedExamples:
    """Standardised examples, cached as binary blocks that NumPy can read without conversion.

    Shard assignment, shard order and summation order depend only on the rows, not on their partitioning
    or the cluster. The same rows therefore train the same model, even if a task is retried.
    Each task processes `shards_per_task` consecutive shards, which does not affect the results.

    Passes read the rows of `blocks` from `cached`, which stores them already serialised for Python workers.
    A cached DataFrame would be decoded and converted to Arrow batches again on every pass.
    """

    blocks: DataFrame
    cached: RDD
    shards: int
    counts: dict[str, int]
    scaler: Scaler
    precision: type[np.floating]
    shards_per_task: int

    def sum(self, work: ShardFunction) -> np.ndarray:
        """Apply `work` to every shard in one pass and sum the resulting vectors with a tree reduction."""
        example_dtype = np.dtype((self.precision, len(self.scaler.features) + 2))
        # A task with a full group of FAN_IN shards sums them map-side, in the same order as after a shuffle.
        group_size = FAN_IN if self.shards_per_task == FAN_IN else 1
        partial_sums = self.cached.mapPartitions(
            _make_shard_mapper(work, example_dtype, group_size)
        )
        reducer = _make_sum_reducer()
        num_partials = math.ceil(self.shards / group_size)
        while num_partials > FAN_IN:
            num_partials = math.ceil(num_partials / FAN_IN)
            num_partitions = min(num_partials, partial_sums.context.defaultParallelism)
            partial_sums = partial_sums.groupBy(
                lambda kv: kv[0] // FAN_IN, num_partitions
            ).mapValues(reducer)
        total = reducer(partial_sums.collect())
        partial_sums.cleanShuffleDependencies()
        return total


@contextmanager
def shard_examples(
    rows: DataFrame,
    key: str,
    scaler: Scaler,
    label: str,
    shard_rows: int,
    sizes: Mapping[str, int] | None = None,
    precision: type[np.floating] = np.float32,
) -> Iterator[ShardedExamples]:
    """Shard and cache complete rows that have a unique `key` and a `split` column; unpersist them on exit.

    Uses the fewest shards that average at most `shard_rows` rows each. Rows are counted per split unless
    `sizes` is provided. Single precision halves both the cache size and the time per pass, and is
    sufficient for mini-batch training.
    """
    split_counts = dict.fromkeys(SPLITS, 0) | dict(
        sizes or rows.groupBy("split").count().collect()
    )
    if not split_counts[TRAIN]:
        raise TrainingError("there are no complete rows to train on")
    num_shards = math.ceil(sum(split_counts.values()) / shard_rows)
    shards_per_task = _shards_per_task(
        num_shards, shard_rows, rows.sparkSession.sparkContext.defaultParallelism
    )

    spark_type = "float" if precision == np.float32 else "double"
    # One array column is cheaper to send to Python than a column per value, because Spark measures every column per row.
    values = array(
        *(column.cast(spark_type) for column in [*scaler.columns(), col(label)])
    )
    split_idx = coalesce(
        *(when(col("split") == split, idx) for idx, split in enumerate(SPLITS))
    )
    bucket_id = pmod(F.hash(key), lit(num_shards)) * len(SPLITS) + split_idx
    # Sort in the block packer: one (shard, split) bucket fits in the CPU cache, but a whole partition does not.
    blocks_df = (
        rows.select(
            bucket_id.alias("pile"), col(key).alias("key"), values.alias("values")
        )
        .repartitionById(
            math.ceil(num_shards / shards_per_task),
            floor(col("pile") / (shards_per_task * len(SPLITS))).cast("int"),
        )
        .mapInArrow(_make_block_packer(), "shard int, split string, block binary")
    )
    cached_rdd = blocks_df.rdd.map(tuple).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield ShardedExamples(
            blocks_df,
            cached_rdd,
            num_shards,
            split_counts,
            scaler,
            precision,
            shards_per_task,
        )
    finally:
        cached_rdd.unpersist()


def _shards_per_task(shards: int, shard_rows: int, cores: int) -> int:
    """Return the maximum shards per task, or a balanced count if the last wave of tasks would leave many cores idle."""
    max_per_task = max(1, min(FAN_IN, TASK_ROWS // shard_rows))
    full_waves, remainder = divmod(shards, max_per_task * cores)
    peak_load = full_waves * max_per_task + min(remainder, max_per_task)
    balanced_per_task = math.ceil(shards / ((full_waves + 1) * cores))
    excess_rows = (peak_load - (full_waves + 1) * balanced_per_task) * shard_rows
    if (
        full_waves
        and peak_load <= MAX_OVERLOAD * math.ceil(shards / cores)
        and excess_rows <= MAX_OVERLOAD_ROWS
    ):
        return max_per_task
    return balanced_per_task


# Task functions are closures so that they are pickled by value and the executors do not need the package installed.


def jointly(work: MultiShardFunction) -> ShardFunction:
    """Wrap `work` so a task processes all its shards in one call. No shard's vector may depend on other shards."""

    def process_shard(shard_id: int, shard: Shard) -> np.ndarray:
        return work([(shard_id, shard)])[shard_id]

    process_shard.jointly = work
    return process_shard


def _make_block_packer():
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = defaultdict(list)
        for batch in batches:
            bucket_ids = batch["pile"].to_numpy()
            values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
            bucket_order = np.argsort(bucket_ids, stable=True)
            keys = batch["key"].take(bucket_order)
            examples = np.insert(values, -1, 1, axis=1).take(bucket_order, axis=0)
            unique_ids, starts = np.unique(bucket_ids[bucket_order], return_index=True)
            for bucket_id, (start, stop) in zip(
                unique_ids.tolist(), pairwise([*starts.tolist(), len(bucket_order)])
            ):
                buckets[bucket_id].append((keys[start:stop], examples[start:stop]))
        for bucket_id in sorted(buckets):
            (shard_id, split_idx), (keys, chunks) = divmod(bucket_id, len(SPLITS)), zip(
                *buckets.pop(bucket_id)
            )
            key_order = pc.array_sort_indices(
                pa.concat_arrays(keys), null_placement="at_start"
            )
            examples = np.concatenate(chunks).take(
                key_order.to_numpy().astype(int), axis=0
            )
            for block in np.split(
                examples, range(BLOCK_ROWS, len(examples), BLOCK_ROWS)
            ):
                shard_column = pa.array([shard_id], pa.int32())
                yield pa.record_batch(
                    {
                        "shard": shard_column,
                        "split": [SPLITS[split_idx]],
                        "block": [block.tobytes()],
                    }
                )

    return pack_blocks


def _make_shard_mapper(work: ShardFunction, example_dtype: np.dtype, group_size: int):
    process_shards = getattr(
        work,
        "jointly",
        lambda shards: {shard_id: work(shard_id, shard) for shard_id, shard in shards},
    )

    def concat_blocks(blocks: list[np.ndarray]) -> np.ndarray:
        return (
            blocks[0]
            if len(blocks) == 1
            else np.concatenate([np.empty(0, example_dtype), *blocks])
        )

    def decode_shard(blocks: Iterable[tuple[int, str, bytes]]) -> Shard:
        blocks_by_split = {split: [] for split in SPLITS}
        for _, split, block in blocks:
            blocks_by_split[split].append(np.frombuffer(block, example_dtype))
        return {
            split: concat_blocks(split_blocks)
            for split, split_blocks in blocks_by_split.items()
        }

    def process_partition(
        blocks: Iterable[tuple[int, str, bytes]],
    ) -> list[tuple[int, np.ndarray]]:
        # Workers run garbage collection after each task. Excluding the imported modules saves about 40 ms per task.
        if not gc.get_freeze_count():
            gc.freeze()
        with np.errstate(all="ignore"):
            # The block packer emits blocks sorted by shard ID, so shards can be streamed one at a time.
            vectors = process_shards(
                (shard_id, decode_shard(shard_blocks))
                for shard_id, shard_blocks in groupby(blocks, itemgetter(0))
            )
            groups = groupby(vectors, lambda shard_id: shard_id // group_size)
            return [
                (
                    group_id,
                    np.sum(
                        [vectors[shard_id] for shard_id in shard_ids],
                        axis=0,
                        dtype=float,
                    ),
                )
                for group_id, shard_ids in groups
            ]

    return process_partition


def _make_sum_reducer():
    def sum_in_key_order(partial_sums: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        with np.errstate(all="ignore"):
            return np.sum(
                [vector for _, vector in sorted(partial_sums, key=itemgetter(0))],
                axis=0,
            )

    return sum_in_key_order
