"""Packing documents into training sequences by the sum-of-squares rule.

Texts become token ids on the executors.  Only lengths are packed: pieces are
dealt to groups of a bounded size, and each group places its pieces, longest
first, where the sum over gaps of (number of open sequences with that gap)^2
becomes smallest.  That keeps many different gaps open, so later pieces find
one they fill exactly.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices, store

#: How the byte-level vocabulary cuts a text into parts that are encoded alone.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: A space before other white space or the end belongs to no word.
LOOSE_SPACE = re.compile(r" (?:\s|$)")
END_ID = 2
#: Words whose ids a worker remembers, and texts whose ids it holds at once.
MAX_WORDS = 250_000
SLICE = 250
CAPACITY = 1024
#: Pieces packed together by one task, on average.
GROUP_PIECES = 50_000


class TextIds:
    """Token ids of texts as little-endian 32-bit numbers.

    Words with their leading space are encoded alone, which gives the same ids
    as the whole text, so each word is encoded once and looked up afterwards.
    The words new in a list of texts are encoded in one call; their ids part
    where a token starts with a space.  Holds about MAX_WORDS words.
    """

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PARTS, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.starts = np.zeros(max(*ranks.values(), *SPECIAL.values()) + 1, bool)
        self.starts[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for text in texts:
            if LOOSE_SPACE.search(text) or any(s in text for s in SPECIAL):
                yield self.whole(text)
                continue
            first, *words = text.split(" ")
            new = list(set(words).difference(self.words))
            if new:
                if len(self.words) > MAX_WORDS:
                    self.words.clear()
                    new = list(set(words))
                ids = np.array(self.encoding.encode_ordinary(" " + " ".join(new)), "<u4")
                cuts = (4 * np.flatnonzero(self.starts[ids])).tolist()
                data = ids.tobytes()
                self.words.update(zip(new, (data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)]))))
            yield self.whole(first) + b"".join(map(self.words.__getitem__, words))


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]): the token pieces of every row.

    A document is its text's ids and `end_id`; null and empty texts have only
    that.  Longer ones than `capacity` are cut so that all pieces but the first
    are full.  `ranks_file` lists the tokens of a byte-level vocabulary by
    rank and is readable on every executor.  `with_ids` adds the ids as little-endian 32-bit numbers.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TextIds(ranks_file)
        for batch in slices(batches, SLICE):
            rows = []
            for row, ids in enumerate(ids_of([t or "" for t in batch["text"].to_pylist()])):
                ids += end
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total])):
                    part = ids[4 * a : 4 * b]
                    rows.append((row, piece, a, b - a, zlib.crc32(part), part if with_ids else b""))
            of = list(zip(*rows)) or [()] * 6
            columns = [batch["id"].take(pa.array(of[0], pa.int64())), pa.array(of[1], pa.int32()),
                       *(pa.array(c, pa.int64()) for c in of[2:5])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(of[5], pa.binary())][: 5 + with_ids],
                                             names=["id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])

    columns = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(cut, columns)


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_with = [[] for _ in range(capacity + 1)]  # sequences by remaining gap
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for k, size in enumerate(lengths.tolist()):
        gaps = np.arange(size, capacity)
        # change of the sum of squares: one sequence fewer with this gap, one more with the rest of it
        change = 2 * (np.where(gaps > size, count[gaps - size], -0.5) - count[gaps]) + 2
        change[count[gaps] == 0] = np.inf
        best = int(gaps[change.argmin()]) if len(gaps) and np.isfinite(change.min()) else 0
        if best:
            at = open_with[best].pop()
            count[best] -= 1
        else:
            best, at, made = capacity, made, made + 1
        sequence[k], offset[k] = at, capacity - best
        if rest := best - size:
            open_with[rest].append(at)
            count[rest] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, in gapless sequences.

    Full pieces are sequences of their own.  Pieces that are alike in all
    columns are packed one by one.  No pieces give no sequences.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    # repeated rows are alike in every column, so their place in the stored table deals them out
    spread = F.xxhash64("id", "piece", "ids_crc32", F.monotonically_increasing_id())
    dealt = pieces.withColumn("group", F.pmod(spread, F.lit(groups)).cast("int"))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        sequence, group["offset"] = place(group["length"].to_numpy(), capacity)
        group["sequence_id"] = group["group"].to_numpy(np.int64) * 2**32 + sequence
        return group.drop(columns="group")

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInPandas(fill, f"{columns}, offset long, sequence_id long")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every piece of every document goes: (id, piece, start, length,
    ids_crc32, offset, sequence_id).  The ranks file defaults to the
    byte-level one in the folder TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(store(token_pieces(docs, ranks_file, capacity, END_ID, id_col, text_col), "pieces"), capacity)
