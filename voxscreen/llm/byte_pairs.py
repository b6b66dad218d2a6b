"""Byte-level BPE: texts to token ids and back.

A text is cut into parts by the vocabulary's split pattern, and each part is
merged on its own: of all neighbouring tokens, the pair with the lowest rank,
the leftmost of equals, is joined until no pair is in the vocabulary.  A
segment tree over the part's byte positions holds the lowest pair rank, so a
part without a break of any kind, however long, costs a logarithm a merge.
Parts met before are looked up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are cut into parts.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of up to so many bytes are merged many at a time, and remembered; longer ones one by one.
WIDTHS = (8, 16, 32)
#: How many parts are remembered; beyond it only those in use are kept.
MAX_KNOWN = 300_000
_NONE = 1 << 40
#: Texts turned into Arrow arrays at once, which bounds a worker's memory.
SLICE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank, which is also the id, of each token of a vocabulary file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


def merge_bytes(part: bytes, ranks: dict[bytes, int], longest: int) -> list[int]:
    """Token ids of one part; `longest` is the length of the longest token."""
    if part in ranks:
        return [ranks[part]]
    n = len(part)
    leaves = 1 << max(0, n - 2).bit_length()
    none = 1 << 62
    # a pair is its rank, then its place: the least of two is the better rank, and the left one of equals
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        if (rank := ranks.get(part[i : i + 2])) is not None:
            tree[leaves + i] = rank << 32 | i
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    end, before = list(range(1, n + 1)), list(range(-1, n))  # of the token that starts at a place

    def put(at: int, value: int) -> None:
        node = leaves + at
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            least = value if value < other else other
            if tree[node] == least:
                return
            tree[node] = value = least

    def pair(at: int) -> int:
        """The value of the token at a place and the one after it."""
        middle = end[at]
        if middle < n and end[middle] - at <= longest and (rank := ranks.get(part[at : end[middle]])) is not None:
            return rank << 32 | at
        return none

    while (best := tree[1]) != none:
        at = best & 0xFFFFFFFF
        gone = end[at]
        end[at] = end[gone]
        before[end[at]] = at
        put(gone, none) if gone < n - 1 else None
        put(at, pair(at))
        if before[at] >= 0:
            put(before[at], pair(before[at]))
    out, at = [], 0
    while at < n:
        out.append(ranks[part[at : end[at]]])
        at = end[at]
    return out


class Encoder:
    """Token ids of texts as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.longest = ranks, max(map(len, ranks), default=0)
        self.parts = regex.compile(PARTS).findall
        self.known: dict[str, bytes] = {}
        joined = sorted((ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.joined = np.array(joined, np.int64).reshape(-1, 2).T.copy()
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.two = np.array([ranks.get(bytes([a, b]), _NONE) for a in range(256) for b in range(256)])

    def _rank(self, left: np.ndarray, right: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """The id of each two tokens' joined bytes; _NONE if it has none, or not `inside`."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(inside & (self.pairs[at] == pair), self.joined[at], _NONE)

    def merge_many(self, parts: list[bytes], width: int) -> list[bytes]:
        """As `merge_bytes` for many parts of at most `width` bytes, a power of two, a
        merge of each at a time; row k of `tree` is the segment tree of part k."""
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        data = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in parts]), np.uint8).reshape(-1, width)
        token, place = self.bytes[data], np.arange(width)
        tree = np.full((len(parts), 2 * width), _NONE * width)
        pairs = self.two[data[:, :-1].astype(np.int32) << 8 | data[:, 1:]]
        tree[:, width:-1] = np.where(place[:-1] < size[:, None] - 1, pairs, _NONE) * width + place[:-1]
        for low in (1 << k for k in reversed(range(width.bit_length() - 1))):
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        token[place >= size[:, None]] = -1
        end = np.tile(np.arange(1, width + 2), (len(parts), 1))
        before = end - 2
        row = np.arange(len(parts))
        while len(row := row[tree[row, 1] < _NONE * width]):
            best = tree[row, 1]
            at, made = best % width, best // width
            gone = end[row, at]
            after = end[row, gone]
            end[row, at], before[row, after] = after, at
            token[row, at], token[row, gone] = made, -1
            left = before[row, at]
            values = (np.full(len(row), _NONE), self._rank(made, token[row, after % width], after < size[row]),
                      self._rank(token[row, left], made, left >= 0))
            for spot, value in zip((gone, at, np.maximum(left, 0)), values):
                node = width + spot
                # a part's first token has none before it: its own value stays
                tree[row, node] = np.where((left < 0) & (value is values[2]), tree[row, node], value * width + spot)
                while node[0] > 1:
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        data, ends = token[token >= 0].astype("<u4").tobytes(), (4 * np.cumsum((token >= 0).sum(axis=1))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, parts: set[str]) -> None:
        """Add the ids of new parts to the known ones."""
        short: dict[int, list[tuple[str, bytes]]] = {width: [] for width in WIDTHS}
        for part in parts:
            data = part.encode()
            if data in self.ranks or len(data) > WIDTHS[-1]:
                self.known[part] = np.array(merge_bytes(data, self.ranks, self.longest), "<u4").tobytes()
            else:
                short[next(w for w in WIDTHS if len(data) <= w)].append((part, data))
        for width, found in short.items():
            if found:
                names, data = zip(*found)
                self.known.update(zip(names, self.merge_many(data, width)))

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self.parts(text) for text in texts]
        used = set().union(*cut)
        new = used.difference(self.known)
        if len(self.known) + len(new) > MAX_KNOWN:
            self.known = {part: self.known[part] for part in used.difference(new)}
        self._learn(new)
        out = [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        for part in new:
            if len(part) > WIDTHS[-1]:
                del self.known[part]
        return out


def _by_slices(convert: Callable[[pa.Array], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, max(1, len(batch)), SLICE):
                yield convert(batch.slice(start, SLICE))

    return run


def _ranks_path(ranks_file: str | None) -> str:
    return ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(text: Column, ranks_file: str | None = None) -> Column:
    """Token ids of a text column as binary, four little-endian bytes each.

    Null and empty texts have none.  Special tokens have no meaning; their
    strings are ordinary text.  `ranks_file` lists the tokens of a vocabulary
    that has all 256 bytes, and is readable on every executor; it defaults to
    the multilingual one in the folder TOKENIZER_DIR.
    """
    path = _ranks_path(ranks_file)

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = Encoder(read_ranks(path))
        yield from _by_slices(lambda texts: pa.array(ids_of([t or "" for t in texts.to_pylist()]), pa.binary()))(batches)

    return encoded(text.cast("string"))


def decode(ids: Column, ranks_file: str | None = None) -> Column:
    """The bytes that a column of token ids (as `encode` makes them) stands for;
    null ids give no bytes, and an id without a token fails."""
    path = _ranks_path(ranks_file)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = {rank: token for token, rank in read_ranks(path).items()}.__getitem__
        yield from _by_slices(lambda rows: pa.array(
            [b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in rows.to_pylist()], pa.binary()))(batches)

    return decoded(ids)
