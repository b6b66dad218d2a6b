"""The trie of conversation prefixes, found by peeling off last turns.

Conversations are sorted by their turns and dealt to tasks in ranges, so those
that begin alike lie side by side.  Each task starts at its greatest depth:
conversations that end there are merged with the nodes that survived from
below, each group of equal prefixes becomes a node, the last turn is stripped,
and what remains is grouped again, down to the root.

A prefix may go on in the next range, however many conversations share it.
Only nodes at the ends of a range can; they are added up afterwards, and what
was counted once in every range is put right along their (few) ancestors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sized, store
from .digests import joined_digests

NODE = ["depth", "high", "low"]
_PEELED = ("depth int, high long, low long, up_high long, up_low long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, words long, edge boolean, ends string, ends_sha256 string")
_SETTLED = "depth int, high long, low long, more_leaves long, more_saved long, more_children long"


def turn_key(role: Column, text: Column) -> Column:
    """16 bytes that tell turns of different role or text apart; null counts as empty."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    return F.unhex(F.md5(F.concat(F.md5(role), F.md5(text))))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def peel(ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, words: np.ndarray) -> Iterator[dict[str, np.ndarray | list]]:
    """Nodes of one range of conversations, sorted by turns and then by id, a
    depth at a time from the deepest to the root.

    `sizes` has their numbers of turns; `keys` (two numbers each) and `words`
    are those of all turns in order.
    """
    by_size = np.argsort(sizes, kind="stable")
    ends = np.searchsorted(sizes[by_size], np.arange(sizes.max() + 2))  # where conversations of each size begin
    turn, spot = np.cumsum(sizes) - sizes, np.cumsum(sizes + 1) - sizes - 1
    prefix = np.zeros((len(keys) + len(ids), 2), np.uint64)
    for depth in range(1, len(ends) - 1):
        rows = by_size[ends[depth]:]
        prefix[spot[rows] + depth] = _mix(_mix(prefix[spot[rows] + depth - 1] + np.uint64(depth)) ^ keys[turn[rows] + depth - 1])

    none = np.zeros(0, np.int64)
    rows, conv, n, leaves, saved, waiting = none, none, none, none, none, None
    for depth in range(len(ends) - 2, -1, -1):
        ended = np.sort(by_size[ends[depth]:ends[depth + 1]])
        both = np.concatenate([rows, ended])
        order = np.argsort(both, kind="stable")
        both, below = both[order], order < len(rows)
        own = prefix[spot[both] + depth]
        first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]).any(axis=1)]))

        def total(survived: np.ndarray, new: int) -> np.ndarray:
            return np.add.reduceat(np.concatenate([survived, np.full(len(ended), new)])[order], first)

        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(both))))
        conv = np.minimum.reduceat(np.concatenate([conv, ids[ended]])[order], first)
        if waiting:  # the nodes below now know their parents
            waiting["parent_conv_id"] = conv[group[below]]
            yield waiting
        n, children, leaves = total(n, 1), np.add.reduceat(below.astype(np.int64), first), total(leaves, 0)
        leaves[children == 0] = 1
        rows = both[first]
        length = words[turn[rows] + depth - 1] if depth else np.zeros(len(rows), np.int64)
        saved = total(saved, 0) + (n - 1) * length
        key, up = prefix[spot[rows] + depth].view(np.int64), prefix[spot[rows] + max(depth - 1, 0)].view(np.int64)
        edge = np.zeros(len(rows), bool)  # a range's first and last conversation begin with its outermost nodes
        edge[0] = sizes[0] >= depth and rows[0] == 0
        edge[-1] |= sizes[-1] >= depth and (prefix[spot[-1] + depth] == prefix[spot[rows[-1]] + depth]).all()
        members, cuts = ids[ended], np.append(0, np.cumsum(np.bincount(group[~below], minlength=len(rows)))).tolist()
        texts = [",".join(map(str, members[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
        waiting = {
            "depth": np.full(len(rows), depth, np.int32), "high": key[:, 0], "low": key[:, 1], "up_high": up[:, 0], "up_low": up[:, 1],
            "conv_id": conv, "parent_conv_id": np.full(len(rows), -1), "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "words": length, "edge": edge, "ends": pa.array([t if e else None for t, e in zip(texts, edge)], pa.string()),
            "ends_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in texts]}
    yield waiting


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`peel` on all rows of a task."""
    read = [b for b in batches if b.num_rows]
    if not read:
        return
    table = pa.Table.from_batches(read).combine_chunks()
    path = table["path"].combine_chunks()
    turns = path.flatten()
    keys = np.frombuffer(b"".join(turns.field("key").to_pylist()), np.uint64).reshape(-1, 2)
    for level in peel(table["conv_id"].to_numpy(), path.value_lengths().to_numpy().astype(np.int64), keys, turns.field("words").to_numpy().astype(np.int64)):
        yield pa.RecordBatch.from_pydict(level)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What shared nodes have to add to their sums, from the deepest up."""
    rows = sorted(chain.from_iterable(b.to_pylist() for b in batches), key=lambda r: -r["depth"])
    more = {(r["depth"], r["high"], r["low"]): [r["leaf"] - r["leaf_parts"], (r["parts"] - 1) * r["words"], 0] for r in rows}
    for r in rows:
        if r["depth"]:
            leaves, saved, _ = more[r["depth"], r["high"], r["low"]]
            above = more[r["depth"] - 1, r["up_high"], r["up_low"]]
            above[0] += leaves
            above[1] += saved
            above[2] -= r["parts"] - 1
    if more:
        found = list(zip(*((*key, *values) for key, values in more.items())))
        yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.int32()), *(pa.array(c, pa.int64()) for c in found[1:])],
                                         names=[c.split()[0] for c in _SETTLED.split(", ")])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (depth 0) included:
    (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256).

    `turns` has the columns conv_id (whole numbers), turn, role and text; others
    are not read.  `conversations` (one column of ids) adds those without turns.
    A node is named by its depth and the smallest id that begins with it,
    `conv_id`.  `n_leaves` and `saved_tokens`, the words that storing shared
    turns once saves, cover everything below the node too.  `ends_sha256` is
    the digest of the comma-joined ids of the conversations that end there.

    Turns are ordered by `turn`, nulls first, and equal ones by a hash of role
    and text; repeated rows are turns of their own.  Null roles and texts count
    as empty; rows without conv_id are left out.  Without conversations there
    are no nodes.  One task holds the hashes of a conversation's turns.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"), turn_key(F.col("role"), F.col("text")).alias("key"),
                 F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("at"))
    if conversations is not None:
        ids = conversations.toDF("conv_id").where("conv_id is not null").distinct()
        turns = turns.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = turns.groupBy("conv_id").agg(F.expr("transform(array_sort(collect_list(at)), t -> struct(t.key as key, t.words as words))").alias("path"))
    order = [F.col("path.key"), F.col("conv_id")]
    peeled = store(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_peel_range, _PEELED), "peeled")

    leaf = (F.col("n_children") == 0).cast("long")
    shared = store(peeled.where("edge").groupBy(*NODE).agg(
        F.count("*").alias("parts"), *[F.first(c).alias(c) for c in ("up_high", "up_low", "words")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.min(leaf).alias("leaf"), F.sum(leaf).alias("leaf_parts")).where("parts > 1 or depth = 0"), "shared")
    settled = shared.select(*NODE, "up_high", "up_low", "parts", "words", "leaf", "leaf_parts").coalesce(1).mapInArrow(_settle, _SETTLED)
    chunks = peeled.where("ends != ''").join(shared.select(*NODE), NODE, "left_semi")
    chunks = chunks.select(*NODE, F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("from"), F.col("ends").alias("piece"))
    digests = joined_digests(chunks, NODE, "from", ",").withColumnRenamed("sha256", "sha")
    empty = hashlib.sha256(b"").hexdigest()
    whole = store(shared.join(settled, NODE).join(digests, NODE, "left").select(
        *NODE, "up_high", "up_low", "conv_id", "n_convs", (F.col("n_children") + F.col("more_children")).alias("n_children"),
        (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens"),
        F.coalesce("sha", F.lit(empty)).alias("ends_sha256")), "whole")

    parents = sized(whole.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("above")))
    nodes = peeled.join(sized(whole.select(*NODE)), NODE, "left_anti").unionByName(whole, allowMissingColumns=True)
    return nodes.join(parents, ["depth", "up_high", "up_low"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.coalesce("above", F.when(F.col("depth") > 0, F.col("parent_conv_id"))).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
