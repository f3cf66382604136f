"""Deterministic random values derived from a seeded hash of the row key.

`rand()` depends on partitioning and row order. Hashing the key gives the same value regardless
of either, including when a lost task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, date_add, lit, pmod, shiftrightunsigned, xxhash64

from pricewright.functions.dates import day_literal
from pricewright.parameters import DateWindow


def random_bits(key: str, seed: int, salt: str) -> Column:
    """Return 64 random bits per key. Different salts give independent values.

    For a fixed seed and salt, xxHash64 is a bijection on bigints, so distinct integer keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), col(key).cast("bigint"))


def random_fraction(key: str, seed: int, salt: str) -> Column:
    """Return a uniform random value in [0, 1)."""
    return shiftrightunsigned(random_bits(key, seed, salt), 11) / float(2**53)


def random_date(key: str, seed: int, salt: str, window: DateWindow) -> Column:
    """Return a date sampled uniformly from `window`."""
    offset = pmod(random_bits(key, seed, salt), lit(window.days))
    return date_add(day_literal(window.start), offset.cast("int"))
