"""Train, validation and test splits for rows with a unique integer key."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, when

from pricewright.errors import ParameterError
from pricewright.functions.draws import random_bits, random_fraction
from pricewright.operators.ordering import add_row_numbers

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT_SHARE = 0.2

# Each histogram has at most 2**12 bins per split boundary.
_HISTOGRAM_BITS = 12


def exact_split(
    rows: DataFrame, key: str, holdouts: Mapping[str, float], seed: int
) -> DataFrame:
    """Add a `split` column, assigning each holdout in order its fraction of the remaining rows, rounded up.

    Rows are assigned in order of a seeded hash of the key, and the remainder is labeled "train".
    Boundary hashes are located with histograms, which avoids sorting or shuffling the rows.
    The key column is scanned several times, so `rows` should be cheap to recompute.
    """
    key_hash = random_bits(key, seed, "split")
    draws = rows.select(key_hash.alias("draw"))
    coarse_histogram = _histogram(draws, 64 - _HISTOGRAM_BITS) if holdouts else {}

    sizes = split_sizes(sum(coarse_histogram.values()), holdouts)
    boundary_ranks = {
        name: rank for name, rank in zip(holdouts, accumulate(sizes.values())) if rank
    }
    split_cases = [
        when(key_hash <= max_hash, name)
        for name, max_hash in _find_hashes_at_ranks(
            draws, coarse_histogram, boundary_ranks
        ).items()
    ]
    return rows.withColumn("split", coalesce(*split_cases, lit(TRAIN)))


def split_sizes(total: int, holdouts: Mapping[str, float]) -> dict[str, int]:
    """Return how many of `total` rows `exact_split` assigns to each holdout, followed by "train"."""
    sizes = {}
    for name, fraction in holdouts.items():
        sizes[name] = math.ceil(
            _to_exact_fraction(fraction) * (total - sum(sizes.values()))
        )
    return sizes | {TRAIN: total - sum(sizes.values())}


def stable_split(
    rows: DataFrame, key: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add a `split` column by hashing each key. Sizes are approximate, but assignments are stable as data changes."""
    is_test = random_fraction(key, seed, "stable split") < float(
        _to_exact_fraction(test_fraction)
    )
    return rows.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def tail_split(rows: DataFrame, key: str, validation_fraction: float) -> DataFrame:
    """Add `row_no` in key order and `split`, holding out the last fraction of rows (rounded up) for validation."""
    fraction = _to_exact_fraction(validation_fraction)
    numbered_df = add_row_numbers(rows, [key], "row_no", start=1)
    train_count = math.floor((1 - fraction) * numbered_df.count())
    return numbered_df.withColumn(
        "split", when(col("row_no") <= train_count, TRAIN).otherwise(VALIDATION)
    )


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a decimal to an exact `Fraction`, so floating-point error cannot shift a rounded row count by one."""
    if not 0 <= fraction <= 1:
        raise ParameterError(f"a share must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


class _HistogramBin(NamedTuple):
    """A histogram bin: its hash prefix, its row count, and the target rank within the bin."""

    prefix: int
    size: int
    rank: int


def _find_hashes_at_ranks(
    draws: DataFrame, coarse_histogram: dict[int, int], ranks: Mapping[str, int]
) -> dict[str, int]:
    """Return the hash at each 1-based rank by iteratively refining the bin that contains it."""
    bins = {
        name: _find_bin_for_rank(coarse_histogram, rank) for name, rank in ranks.items()
    }
    hidden_bits = 64 - _HISTOGRAM_BITS
    while bins and hidden_bits:
        all_bins_small = all(
            hash_bin.size <= 2**_HISTOGRAM_BITS for hash_bin in bins.values()
        )
        step_bits = hidden_bits if all_bins_small else min(hidden_bits, _HISTOGRAM_BITS)
        candidates_df = draws.filter(
            shiftright("draw", hidden_bits).isin(
                [hash_bin.prefix for hash_bin in bins.values()]
            )
        )
        hidden_bits -= step_bits
        fine_histogram = _histogram(candidates_df, hidden_bits)
        for name, hash_bin in bins.items():
            sub_histogram = {
                prefix: size
                for prefix, size in fine_histogram.items()
                if prefix >> step_bits == hash_bin.prefix
            }
            bins[name] = _find_bin_for_rank(sub_histogram, hash_bin.rank)
    return {name: hash_bin.prefix for name, hash_bin in bins.items()}


def _histogram(draws: DataFrame, hidden_bits: int) -> dict[int, int]:
    return dict(draws.groupBy(shiftright("draw", hidden_bits)).count().collect())


def _find_bin_for_rank(histogram: Mapping[int, int], rank: int) -> _HistogramBin:
    for prefix, size in sorted(histogram.items()):
        if rank <= size:
            return _HistogramBin(prefix, size, rank)
        rank -= size
    raise RuntimeError("the rows changed while they were being split")
