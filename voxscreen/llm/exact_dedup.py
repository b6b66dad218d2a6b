"""Exact duplicates by content-defined chunk recipes.

A text is cut where a hash of its last eight bytes meets a condition, so equal
texts are cut alike whatever surrounds them.  Its recipe is the ordered list
of its chunks' identifiers.  Documents are compared by recipe, a few bytes for
each kilobyte of text.  Only documents that share a recipe send their chunks,
each distinct chunk once per task, to check that an identifier stands for one
content; chunks that clash get further identifiers and the recipes are
compared again with these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import same_row, sized, store, texts

MEAN_CHUNK = 4096
LONGEST_CHUNK = 65536


def chunk_ends(data: bytes, mean: int = MEAN_CHUNK, longest: int = LONGEST_CHUNK) -> list[int]:
    """End offsets of the chunks of `data`; the last is its length."""
    ends = []
    if len(data) > 8:
        windows = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        mixed = windows * np.uint64(0x9E3779B97F4A7C15)
        ends = (np.flatnonzero(mixed < np.uint64(2**64 // mean)) + 8).tolist()
    out, last = [], 0
    for end in [*ends, len(data)]:
        while end - last > longest:
            last += longest
            out.append(last)
        if end > last or not out and end == len(data):
            out.append(end)
            last = end
    return out


def chunks(data: bytes, mean: int = MEAN_CHUNK) -> list[bytes]:
    """The contents of the chunks of `data`, in order."""
    ends = chunk_ends(data, mean)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          mean_chunk: int = MEAN_CHUNK, id_bytes: int = 16) -> DataFrame:
    """One row per row of `docs`: (id, fp, keep_id, group_size, kept, repeats, text_sha256).

    Of rows with equal texts, one with the largest id is kept.  A null text is
    an empty text.  Null ids count as smallest.  `repeats` is the number of
    rows with this id and text; one of them is kept at most.  An empty table
    gives an empty result.  `id_bytes` is the length of a chunk identifier;
    any length gives the same result, short ones with more checks.
    """
    rows = texts(docs, id_col, text_col)

    def recipe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes, digests = [], []
            for text in batch["text"]:
                data = text.as_buffer().to_pybytes()
                recipes.append(b"".join(hashlib.blake2b(c, digest_size=id_bytes).digest()
                                        for c in chunks(data, mean_chunk)))
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["fp"], pa.array(recipes, pa.binary()), pa.array(digests, pa.string())],
                names=["id", "fp", "recipe", "text_sha256"])

    kind = rows.schema["id"].dataType.simpleString()
    recipes = rows.mapInArrow(recipe, f"id {kind}, fp long, recipe binary, text_sha256 string")
    recipes = store(recipes.groupBy("id", "fp", "recipe", "text_sha256").agg(F.count("*").alias("repeats"))
                    .withColumn("variants", F.lit("")), "recipes")
    groups = _groups(recipes)

    shared = groups.where("members > 1").select("recipe")
    suspects = store(recipes.join(shared, "recipe", "left_semi").select("id", "fp"), "suspects")
    clashing = _clashing_chunks(rows, suspects, mean_chunk, id_bytes)
    if clashing is not None:
        recipes = store(recipes.drop("variants").join(clashing, ["text_sha256", "fp"], "left")
                        .withColumn("variants", F.coalesce("variants", F.lit(""))), "resolved")
        groups = _groups(recipes)

    decided = recipes.join(groups, ["recipe", "variants"])
    copy = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return (decided.withColumn("copy", copy)
            .select("id", "fp", "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "repeats", "text_sha256"))


def _groups(recipes: DataFrame) -> DataFrame:
    return store(recipes.groupBy("recipe", "variants")
                 .agg(F.max("id").alias("keep_id"), F.sum("repeats").alias("group_size"),
                      F.count("*").alias("members")), "groups")


def _clashing_chunks(rows: DataFrame, suspects: DataFrame, mean: int, id_bytes: int) -> DataFrame | None:
    """(text_sha256, fp, variants) of texts with a chunk whose identifier also
    stands for another content; None if there are none."""
    suspects = sized(suspects)
    candidates = rows.join(suspects, same_row(rows, suspects), "left_semi")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fp, text in zip(batch["fp"], batch["text"]):
                data = text.as_buffer().to_pybytes()
                parts = chunks(data, mean)
                digests = [hashlib.blake2b(c, digest_size=id_bytes).digest() for c in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([fp.as_py()] * len(parts), pa.int64()),
                     pa.array([hashlib.sha256(data).hexdigest()] * len(parts), pa.string()),
                     pa.array(range(len(parts)), pa.int32()), pa.array(digests, pa.binary()),
                     pa.array(parts, pa.binary())], names=["fp", "text_sha256", "position", "chunk_id", "content"])

    used = candidates.select("fp", "text").mapInArrow(
        explode, "fp long, text_sha256 string, position int, chunk_id binary, content binary")
    contents = used.groupBy("chunk_id", "content").agg(F.lit(1).alias("one"))
    clashes = store(contents.groupBy("chunk_id").agg(F.count("*").alias("n")).where("n > 1"), "clashes")
    if clashes.isEmpty():
        return None
    affected = store(used.join(clashes.select("chunk_id"), "chunk_id", "left_semi").distinct(), "affected")
    numbered = store(affected.select("chunk_id", "content").distinct()
                     .withColumn("variant", F.row_number().over(
                         Window.partitionBy("chunk_id").orderBy("content"))), "numbered")
    return (affected.join(numbered, ["chunk_id", "content"])
            .groupBy("text_sha256", "fp")
            .agg(F.sort_array(F.collect_list(F.struct("position", "variant"))).cast("string").alias("variants")))
