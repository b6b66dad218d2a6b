"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(rows: DataFrame, keys: list[str], order: str, separator: str) -> DataFrame:
    """(keys, sha256): the digest of each group's `piece` texts in UTF-8, joined
    by `separator` in the order of a column.

    Null pieces count as empty.  A group's pieces pass through one task, as the
    digest needs them in order, but only a batch of them is in memory.
    """
    schema = rows.select(*keys).schema

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between, group, sha, kinds = separator.encode(), None, None, None

        def made(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * (len(keys) + 1)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[*keys, "sha256"])

        for batch in batches:
            kinds, done = [*(batch.schema.field(k).type for k in keys), pa.string()], []
            for *key, piece in zip(*(batch[c].to_pylist() for c in [*keys, "piece"])):
                if key == group:
                    sha.update(between)
                else:
                    if sha:
                        done.append((*group, sha.hexdigest()))
                    group, sha = key, hashlib.sha256()
                sha.update((piece or "").encode())
            yield made(done)
        if sha:
            yield made([(*group, sha.hexdigest())])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return rows.select(*keys, order, "piece").repartition(*keys).sortWithinPartitions(*keys, order).mapInArrow(digest, f"{columns}, sha256 string")
