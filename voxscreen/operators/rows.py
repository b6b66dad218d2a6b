"""Row-level helpers for wide tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxscreen.functions.sqltext import ident


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies.

    The non-key columns travel as one struct, so the de-duplicating
    aggregate keeps a single value per key instead of one per column (which
    for hundreds of columns generates very large code).  Partial aggregation
    in each task removes local copies before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    packed = df.select(*keys, F.expr("struct(" + ", ".join(ident(c) for c in rest) + ")").alias("_row"))
    return packed.dropDuplicates(keys).select(*keys, "_row.*").select(*df.columns)
