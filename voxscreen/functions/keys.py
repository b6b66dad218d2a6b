"""Stable hashing of keys for reproducible splits and folds.

`randomSplit` and `rand` depend on how rows are partitioned, so a split made
twice can put the same row on both sides.  Hashing the key instead gives every
row a side that depends on nothing but its key: h(seed, key) is the first 8
hex digits of md5("<seed>:<key>") read as an unsigned 32-bit number.  All
rows of one key (copies, or a speaker's recordings) land together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(seed: int, key: Column | str) -> Column:
    """h(seed, key) as a bigint in [0, 2^32)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_side(key: Column | str, seed: int = 0, test_percent: int = 20) -> Column:
    """'test' when h(seed, key) mod 100 falls in the top `test_percent`, else 'train'."""
    return F.when(key_hash(seed, key) % 100 >= 100 - test_percent, F.lit("test")).otherwise(F.lit("train"))


def keyed_fold(key: Column | str, folds: int = 3, seed: int = 1) -> Column:
    """Validation fold h(seed, key) mod `folds`, an int in [0, folds)."""
    return (key_hash(seed, key) % folds).cast("int")
