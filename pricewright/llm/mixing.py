"""Mix sources to target weights by Sainte-Lague apportionment, using only DataFrame operations.

Each source's documents, in a seeded order, form a circular sequence of words that is split into equal
blocks. Each shard's blocks are apportioned to the sources by highest quotient, and each source fills
its quotas with consecutive blocks, starting from a seeded position. A source whose target exceeds
its size wraps around, so the repeat counts of its words differ by at most one.

Only tables with a few rows per source are ever sorted globally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from pricewright.llm.frames import (
    WORD_PATTERN,
    IntermediateTables,
    bind_once,
    require,
    saved,
    sum_weights_by_slice,
    unique_column_names,
    text_or_empty,
    with_struct_fields,
    with_offsets,
)


@dataclass(frozen=True)
class MixSettings:
    """Word budget, repeat limit, shard count and block size for a mix.

    The mix contains `budget_share` times the corpus word count, with no word used more than `max_repeats`
    times. Blocks have `block_words` words, or fewer if a source would otherwise be allocated fewer than
    `min_blocks` blocks, which limits the rounding error for small sources.
    """

    budget_share: float = 1.0
    max_repeats: float = 3
    shards: int = 16
    block_words: int = 1024
    min_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        require(
            self.budget_share >= 0 and self.max_repeats > 0,
            "the budget and the repeats cannot be negative",
        )
        require(
            min(self.shards, self.block_words, self.min_blocks) >= 1,
            "shards and blocks must be at least 1",
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `weight_cycle`, round-robin in code point order with null last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", get(weights, source_idx % len(weight_cycle)))
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add columns describing each row's contribution to the mix.

    - `size`: the row's word count. `source_size`: the word count of its source.
    - `target`: the source's target word count. The budget is split by weight; any amount a source cannot
      supply within `max_repeats` is redistributed to the other sources, also by weight.
    - `parts`: the selected word spans, each with `shard`, `first_word` (zero-based) and `n_words`.
    - `taken`: the total word count of these spans, including repeats.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    contribute nothing. If a source is listed more than once, its weights are summed. Duplicate rows
    and rows with a null id all count; ties in the seeded order are broken by id, then by size.
    The result is deterministic for the same rows and settings, regardless of partitioning.
    """
    [allocation_col] = unique_column_names(docs, "share")
    return with_struct_fields(
        _with_allocation(docs, weights, settings, allocation_col), col(allocation_col)
    ).drop(allocation_col)


def resample_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `plan_mix` selects it.

    At most two documents per source are partially selected; these are rounded to whole copies.
    """
    allocation_col, copy_col = unique_column_names(docs, "share", "copy")
    n_copies = F.round(
        try_divide(col(allocation_col)["taken"], col(allocation_col)["size"])
    ).cast("int")
    allocated = _with_allocation(docs, weights, settings, allocation_col)
    return allocated.withColumn(copy_col, explode(array_repeat(lit(0), n_copies))).drop(
        allocation_col, copy_col
    )


def compute_capped_targets(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add each source's `target` word count, computed from its `source_size` and non-negative `weight`.

    Sources reach their caps in ascending order of cap / weight. Treating any prefix of that order as capped
    gives a rate of words per unit weight for the remaining sources; the true rate is the maximum of these.
    """
    cap = col("source_size") * float(max_repeats)
    cap_per_weight = try_divide(cap, "weight")
    cap_window = Window.orderBy(cap_per_weight.asc_nulls_last(), "source")
    global_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    uncapped_weight = F.sum("weight").over(
        Window.orderBy(cap_per_weight.desc_nulls_first(), desc("source"))
    )
    budget = F.sum("source_size").over(global_window) * float(budget_share)
    with_rates = sources.withColumn(
        "rate", try_divide(budget - capped_words, uncapped_weight)
    )
    uncapped_target = col("weight") * coalesce(
        F.max("rate").over(global_window), lit(0.0)
    )
    return with_rates.withColumn("target", least(cap, uncapped_target)).drop("rate")


def apportion_sainte_lague(house_targets: DataFrame) -> DataFrame:
    """Add the `seats` apportioned to each `source` by `target`, out of the `house_size` seats in its `house`.

    Seats go to the highest quotients target / 1, / 3, / 5 and so on, with ties broken by source order.
    With n sources, each seat count is bounded by the source's proportional share of `house_size` - n / 2
    and of `house_size` + n / 2, so only about 3n quotients need ranking regardless of house size.
    """
    house_window = Window.partitionBy("house")
    share = coalesce(try_divide("target", F.sum("target").over(house_window)), lit(0.0))
    margin = count("*").over(house_window) / 2
    with_bounds = house_targets.withColumns(
        {
            "sure": floor(greatest(col("house_size") - margin, lit(0)) * share),
            "most": ceil((col("house_size") + margin) * share),
        }
    )
    candidate_seats = with_bounds.withColumn(
        "open_seats", col("house_size") - F.sum("sure").over(house_window)
    ).withColumn(
        "seat", explode(sequence(col("sure") + 1, greatest("most", col("sure") + 1)))
    )
    quotient = col("target") / (2 * col("seat") - 1)
    is_awarded = row_number().over(
        house_window.orderBy(quotient.desc(), "source")
    ) <= col("open_seats")
    grouped = candidate_seats.withColumn(
        "won", is_awarded & (col("target") > 0)
    ).groupBy(house_targets.columns)
    return grouped.agg((F.min("sure") + count_if("won")).alias("seats"))


def _with_allocation(
    docs: DataFrame, weights: DataFrame, settings: MixSettings, output_col: str
) -> DataFrame:
    """Add a struct column containing the fields documented in `plan_mix`."""
    source_col, size_col, hash_col, offset_col, plan_col = unique_column_names(
        docs, "source", "size", "draw", "offset", "plan"
    )
    with_sizes = docs.withColumns(
        {
            source_col: _source_key(),
            size_col: regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint"),
        }
    )
    # Include the size so that rows with a null id do not all hash to the same value.
    hashed = with_sizes.withColumn(
        hash_col, xxhash64(lit(settings.seed), "doc_id", size_col)
    )
    with IntermediateTables() as steps:
        totals = steps.save(
            sum_weights_by_slice(hashed, source_col, hash_col, size_col)
        )
        plans = (
            _build_source_plans(totals, weights, settings)
            .select("source", struct("*"))
            .toDF("group", plan_col)
        )
        slices = saved(totals.join(plans, "group"))

    planned = with_offsets(
        hashed, slices, source_col, [hash_col, "doc_id", size_col], size_col, offset_col
    )
    allocation = _compute_allocation(
        col(offset_col), col(size_col), col(plan_col), settings
    )
    return planned.withColumn(output_col, allocation).drop(
        source_col, size_col, hash_col, offset_col, plan_col
    )


def _source_key() -> Column:
    """Encode `source` as a non-null string key that sorts the null source last."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))


def _build_source_plans(
    totals: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's size, target, start offset (`first_word`) and cumulative words per shard (`shard_ends`)."""
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_key().alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = totals.groupBy(col("group").alias("source")).agg(
        F.sum("total").alias("source_size")
    )
    sources = sizes.join(source_weights, "source", "left").fillna({"weight": 0.0})
    targets = compute_capped_targets(
        sources, settings.budget_share, settings.max_repeats
    )

    global_window = Window.partitionBy()
    min_target = F.min(nullif("target", lit(0))).over(global_window)
    block_words = greatest(
        least(floor(min_target / settings.min_blocks), lit(settings.block_words)),
        lit(1),
    )
    n_blocks = F.round(F.sum("target").over(global_window) / block_words).cast("bigint")
    # Sainte-Lague is house-monotone: a source never loses a seat as the house grows. House k covers the first
    # k shards, so consecutive differences give the per-shard quotas and rounding errors do not accumulate.
    house_targets = (
        targets.withColumns({"block_words": block_words, "blocks": n_blocks})
        .withColumn("house", explode(sequence(lit(1), lit(settings.shards))))
        .withColumn("house_size", expr(f"blocks * house div {settings.shards}"))
    )
    cumulative_words = least(
        col("seats") * col("block_words"),
        floor(col("source_size") * settings.max_repeats),
    )
    n_source_blocks = greatest(expr("source_size div block_words"), lit(1))
    first_word = pmod(xxhash64(lit(settings.seed), "source"), n_source_blocks) * col(
        "block_words"
    )
    return (
        apportion_sainte_lague(house_targets)
        .groupBy("source", "source_size", "target", first_word.alias("first_word"))
        .agg(sort_array(collect_list(cumulative_words)).alias("shard_ends"))
    )


def _compute_allocation(
    offset: Column, size: Column, plan: Column, settings: MixSettings
) -> Column:
    """Compute the per-shard allocation for a document of `size` words at `offset` in its source's word sequence."""

    def build_epoch_parts(epoch: Column) -> Column:
        doc_start = offset + epoch * plan["source_size"] - plan["first_word"]

        def build_part(shard_end: Column, shard: Column) -> Column:
            part_start = greatest(doc_start, get(plan["shard_ends"], shard - 1), lit(0))
            n_words = least(doc_start + size, shard_end) - part_start
            return struct(
                shard.alias("shard"),
                (part_start - doc_start).alias("first_word"),
                n_words.alias("n_words"),
            )

        return F.filter(
            transform(plan["shard_ends"], build_part), lambda part: part["n_words"] > 0
        )

    def build_allocation(parts: Column) -> Column:
        total_words = aggregate(
            parts, lit(0).cast("bigint"), lambda acc, part: acc + part["n_words"]
        )
        source_fields = plan["source_size"].alias("source_size"), plan["target"].alias(
            "target"
        )
        return struct(
            size.alias("size"),
            *source_fields,
            total_words.alias("taken"),
            parts.alias("parts"),
        )

    epochs = sequence(lit(0), lit(math.ceil(settings.max_repeats)))
    return bind_once(flatten(transform(epochs, build_epoch_parts)), build_allocation)
