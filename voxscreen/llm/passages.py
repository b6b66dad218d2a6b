"""Passages that occur in several places, exactly or with some words changed,
wherever lines break and whatever surrounds them.

Every window of WORDS words is marked by the smallest hash among the runs of
RUN words within it.  Places that share a passage mostly share a mark, so a
small table of marks tells which regions of the texts can repeat anything.
These regions are cut at words chosen by their content, which gives the same
pieces wherever a passage stands, and the pieces are compared by MinHash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import same_row, sized, store, texts
from .minhash import PERCENT, WORD_BANDS, WORD_ROWS, near_duplicate_pieces, split_lines, word_shingles

WORDS = 50
RUN = 16
#: A cut has the smallest hash among this many word pairs on each side, so
#: pieces have more words than this, and about twice as many on average.  Of passages of
#: 51 words, 1 in 700 has no whole piece; longer ones practically always have.
REACH = 5

_SPACE = bytes(byte in b" \t\n\r\x0b\x0c" for byte in range(256))


def _run_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hash of each run of `size` words, a power of two."""
    mixed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = 1
    while width < size:
        mixed = (mixed[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ mixed[width:]
        mixed ^= mixed >> np.uint64(29)
        width *= 2
    return mixed


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each `size` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends."""
    space = np.frombuffer((b" " + text + b" ").translate(_SPACE), bool)
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def window_marks(text: bytes, words: int = WORDS, run: int = RUN) -> np.ndarray:
    """The mark of each window of `words` words; none for shorter texts."""
    found = text.split()
    if len(found) < words:
        return np.zeros(0, np.int64)
    return _least_of(_run_hashes(found, run), words - run + 1).view(np.int64)


def content_pieces(text: bytes, reach: int = REACH) -> list[tuple[int, bytes]]:
    """A text cut before words chosen by their content: each piece of more than
    `reach` words with its first byte's place."""
    words = text.split()
    if len(words) <= reach:
        return []
    begin, end = _edges(text)
    pairs = np.pad(_run_hashes(words, 2), reach, constant_values=np.uint64(2**64 - 1))
    around = _least_of(pairs, reach)
    here = pairs[reach:-reach]
    cuts = np.flatnonzero((here < around[: len(here)]) & (here <= around[reach + 1 :]))
    first = np.concatenate([[0], cuts[cuts > 0]])
    last = np.append(first[1:], len(begin)) - 1
    long = last - first >= reach
    begin = begin[first[long]].tolist()
    return [(a, text[a:b]) for a, b in zip(begin, end[last[long]].tolist())]


def repeated_regions(docs: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(place, text): the parts of texts in which each window of `words` words
    has a mark that occurs elsewhere too.  `place` holds the row's id and fp and the
    part's first byte."""
    rows = texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # a mark that a text has in two separate places counts twice
            found = []
            for text in batch["text"]:
                marks = window_marks(text.as_buffer().to_pybytes(), words)
                found.append(marks[np.flatnonzero(np.diff(marks, prepend=~marks[:1]))])
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            yield pa.RecordBatch.from_arrays([batch["id"].take(owner), batch["fp"].take(owner), pa.array(np.concatenate([np.zeros(0, np.int64), *found]))],
                                             names=["id", "fp", "mark"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, start, part = [], [], []
            for row, (text, marks) in enumerate(zip(batch["text"], batch["marks"])):
                data = text.as_buffer().to_pybytes()
                begin, end = _edges(data)
                at = np.flatnonzero(np.isin(window_marks(data, words), marks.values.to_numpy()))
                for windows in np.split(at, np.flatnonzero(np.diff(at) > words) + 1):
                    owner.append(row)
                    start.append(begin[windows[0]])
                    part.append(data[start[-1] : end[windows[-1] + words - 1]].decode())
            taken = pa.array(owner, pa.int64())
            place = pa.StructArray.from_arrays([batch["id"].take(taken), batch["fp"].take(taken), pa.array(start, pa.int32())], names=["id", "fp", "start"])
            yield pa.RecordBatch.from_arrays([place, pa.array(part, pa.string())], names=["place", "text"])

    marks = store(rows.mapInArrow(mark, f"id {kind}, fp long, mark long"), "marks")
    repeated = sized(store(marks.groupBy("mark").count().where("count > 1").select("mark"), "repeated"))
    near = sized(store(marks.join(repeated, "mark", "left_semi").groupBy("id", "fp").agg(F.collect_set("mark").alias("marks")), "near"), 200_000)
    found = rows.join(near, same_row(rows, near)).select(rows["id"], rows["fp"], "text", "marks")
    return store(found.mapInArrow(extract, f"place struct<id: {kind}, fp: long, start: int>, text string"), "regions")


def repeated_passages(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per paragraph, and per piece of a passage of at least `words` words, that occurs elsewhere too, the one kept included:
    (id, fp, paragraph, start, n_bytes, component, members, keep_id, keep_paragraph, keep_start, kept).

    A paragraph is a line, numbered from 0 in `paragraph`; pieces of passages have
    their first byte's place in `start` instead.  Each kind is compared with
    its own.  They are linked when they share `percent` of their five-word runs,
    and the place with the smallest id is kept.  Rows alike in id and text repeat
    each other's pieces.  Null, empty and short texts have no passages, and an
    empty table gives an empty result.
    """
    rows = texts(docs, id_col, text_col)
    whole = rows.select(F.struct("id", "fp", F.lit(None).cast("int").alias("start")).alias("place"), "text")
    found = near_duplicate_pieces([(texts(whole, "place"), split_lines), (texts(repeated_regions(docs, words, id_col, text_col), "place"), content_pieces)],
                                  word_shingles, percent, (WORD_ROWS, WORD_BANDS))

    def place(of: str, number: str) -> tuple[Column, Column]:
        return F.when(F.col(f"{of}.start").isNull(), F.col(number)), F.col(f"{of}.start") + F.col(number)

    (paragraph, start), (keep_paragraph, keep_start) = place("id", "line"), place("keep_id", "keep_line")
    return found.select("id.id", "id.fp", paragraph.alias("paragraph"), start.alias("start"), "n_bytes", "component", "members",
                        F.col("keep_id.id").alias("keep_id"), keep_paragraph.alias("keep_paragraph"), keep_start.alias("keep_start"), "kept")
