"""What the text operators share: reading rows, keeping intermediate tables,
and removing rows by key.

Rows are known by their id together with a hash of their text, so tables with
repeated ids or null ids work: rows alike in both count as repeats of one
document.  Columns other than the named id and text columns are never read,
so their names may clash with any used here.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir

#: Tables of keys with up to this many rows (about 16 bytes each) are sent to
#: every executor; larger ones are joined by a shuffle.
MAX_BROADCAST_KEYS = 2_000_000
#: Most rows of texts or sets that are sent to a Python worker at once.
MAX_BATCH_ROWS = 1000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fp, text): null texts are empty, fp is a hash of the text."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("fp"), text.alias("text"))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder on the shared store and read it back.

    This cuts the lineage, survives lost executors, and lets later joins see
    plain tables, whose hot keys adaptive execution can split.  Meanwhile rows
    go to Python in small batches, as whole texts may be long.
    """
    path = f"{new_run_dir(df.sparkSession, 'llm')}/{name}"
    conf = df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    conf.set(BATCH_ROWS, min(int(before), MAX_BATCH_ROWS))
    try:
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, at most `most` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)


def few(keys: DataFrame, most: int = MAX_BROADCAST_KEYS) -> bool:
    """Whether a stored table of keys is small enough to be broadcast."""
    return keys.limit(most + 1).count() <= most


def sized(keys: DataFrame, most: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """`keys`, marked for broadcast if it has at most `most` rows."""
    return F.broadcast(keys) if few(keys, most) else keys


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Both sides speak of the same (id, fp); null ids are equal."""
    return left["id"].eqNullSafe(right["id"]) & (left["fp"] == right["fp"])


def without(docs: DataFrame, removed: DataFrame, repeated: DataFrame | None = None,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of `docs`, all columns, but for those whose (id, fp) is in `removed`.

    Of rows whose (id, fp) is in `repeated`, one of each is kept.  Texts are
    shuffled only if the keys are too many to broadcast.
    """
    def key(keys: DataFrame) -> Column:
        fp = F.xxhash64(F.coalesce(docs[text_col].cast("string"), F.lit("")))
        return docs[id_col].eqNullSafe(keys["id"]) & (fp == keys["fp"])

    removed = sized(removed.select("id", "fp"))
    if repeated is None or repeated.isEmpty():
        return docs.join(removed, key(removed), "left_anti")
    repeated = sized(repeated.select("id", "fp"))
    once = docs.join(repeated, key(repeated), "left_semi").dropDuplicates([id_col, text_col])
    gone = sized(removed.unionByName(repeated))
    return docs.join(gone, key(gone), "left_anti").unionByName(once)
