"""Exact similarity join of documents on word shingles by PartEnum signatures.

Two sets that reach the wanted Jaccard similarity have sizes close to each
other and differ in at most k elements.  For each band of sizes, all possible
shingles are dealt to more than k parts; the two sets must agree on the rest
of the parts, and each part of a set gives a signature.  Parts with few
shingles say little and are left out; sets with too many such parts also give
their smallest shingles as signatures, which keeps the guarantee (two sets
that only agree on such parts both have too many of them).  Shingles that many
documents hold are left to the second kind of signature, so passages that they
share bring no one together.

Within a signature's documents a few are compared with all others.  Documents
that these links leave apart are compared with one another only where their
sizes, and the places of the shared shingle in their orders, allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import same_row, sized, slices, store, texts
from .graph import components

SHINGLE = 5
PERCENT = 80
#: A shingle is frequent if so many documents hold it.  So many of them, the most
#: frequent ones, are sent to the executors.  Results don't depend on them.
FREQUENT = 40
MAX_FREQUENT = 1_000_000
#: Shingles that a task counts at once, about.
COUNTED = 4_000_000
PARITIES = 2048
#: Texts whose sets a worker holds at once.
SLICE = 250

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class Shingles:
    """The set of word shingles of a text as sorted 64-bit hashes."""

    def __init__(self, size: int = SHINGLE):
        self.size = size

    def __call__(self, data: bytes) -> np.ndarray:
        words = data.translate(_LOWER).split()
        each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(self.size, len(words))
        if not width:
            return each
        mixed = np.full(len(each) - width + 1, width, np.uint64)
        for k in range(width):
            mixed ^= each[k : k + len(mixed)]
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed.sort()
        return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


class Members:
    """Tells which of some hashes are in a table that holds the first `bits`
    bits of hashes, in order."""

    def __init__(self, table: np.ndarray, bits: int):
        self.table, self.bits = table, bits
        self.begun = np.zeros(1 << 24, bool)  # most hashes are ruled out by their first 24 bits
        self.begun[(table >> np.uint64(bits - 24)).astype(np.int64)] = True

    def __call__(self, items: np.ndarray) -> np.ndarray:
        found = self.begun[(items >> np.uint64(40)).astype(np.int64)]
        at = np.flatnonzero(found)
        begin = items[at] >> np.uint64(64 - self.bits)
        found[at] = self.table[np.minimum(np.searchsorted(self.table, begin), len(self.table) - 1)] == begin if len(at) else False
        return found


def band_starts(percent: int, most: int) -> list[int]:
    """First sizes of the bands; similar sets lie in one band or in neighbours."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return starts


def signatures(items: np.ndarray, common: np.ndarray, percent: int = PERCENT, least: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of one set of hashes, and for those that are a single
    shingle how many of the set come before it in the order; 0 for others.
    `common` tells which of the hashes are frequent ones.

    For the set's band of sizes and the one below, k is the largest number of
    elements in which similar sets differ; the rest of the 1.5 k + 2 parts agree.
    """
    n = len(items)
    if not n:
        return items, items
    starts = band_starts(percent, n)
    band = len(starts) - 2
    own = items[~common]
    high = own >> np.uint64(32)
    sums_of = own * np.uint64(0xD6E8FEB86659FD93) ^ own >> np.uint64(31)
    out, short = [], False
    for scheme in (band, band - 1):
        if scheme < 0:
            continue
        largest = starts[scheme + 1] - 1
        k = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
        parts = k + k // 2 + 2
        part = high * np.uint64(parts) >> np.uint64(32)  # equal ranges of hashes, which are sorted
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts))) if len(part) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(part)))
        full = sizes >= least
        if parts - full.sum() >= parts - k:
            short = True
        if len(first):
            sums = np.add.reduceat(sums_of, first)
            out.append(_mix((sums ^ part[first] << np.uint64(40)) + np.uint64(scheme))[full])
    before = np.zeros(sum(map(len, out)), np.uint64)
    if short:
        ranked = np.concatenate([own, items[common]])[: n - -(-n * percent // 100) + 1]
        out.append(_mix(ranked + np.uint64(1)))
        before = np.append(before, np.arange(len(ranked), dtype=np.uint64))
    return np.concatenate(out), before


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def parities(items: np.ndarray) -> bytes:
    """For each of PARITIES cells, whether an odd number of the set falls in it.
    Two sets differ in at least as many elements as they have unequal cells."""
    return np.packbits(np.bincount((items >> np.uint64(20)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1).tobytes()


def _set_rows(rows: DataFrame, size: int) -> DataFrame:
    """(id, fp, n, digest, odd) of every row: the size of its set, a 128-bit hash of it, and its parities."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Shingles(size)
        for batch in slices(batches, SLICE):
            sets = [read(t.as_buffer().to_pybytes()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["fp"], pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array(map(parities, sets), pa.binary())], names=["id", "fp", "n", "digest", "odd"])

    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, fp long, n long, digest binary, odd binary")


def _frequent(rows: DataFrame, size: int, shingles: int) -> tuple[np.ndarray, int]:
    """The first bits of the hashes of all shingles that at least FREQUENT of the
    rows hold, in order, and how many bits these are.

    `shingles` is about how many the rows hold together.  Hashes that begin alike
    are counted by one task, which gets 32 further bits of each.
    """
    shared = max(0, shingles // COUNTED).bit_length()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, held, many = Shingles(size), [], 0

        def dealt() -> pa.RecordBatch:
            begin = np.sort(np.concatenate([np.zeros(0, np.uint64), *held]) >> np.uint64(32 - shared))
            part = (begin >> np.uint64(32)).astype(np.int64)
            first = np.flatnonzero(np.diff(part, prepend=-1))
            rest = [x.tobytes() for x in np.split(begin.astype("<u4"), first[1:])] if len(first) else []
            return pa.RecordBatch.from_arrays([pa.array(part[first]), pa.array(rest, pa.binary())], names=["part", "rest"])

        for batch in slices(batches, SLICE):
            held += [read(t.as_buffer().to_pybytes()) for t in batch["text"]]
            many += sum(map(len, held[-batch.num_rows:]))
            if many > COUNTED // 4:
                yield dealt()
                held, many = [], 0
        yield dealt()

    def count(part: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
        rest = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in found["rest"]]))
        first = np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]]))
        times = np.diff(np.append(first, len(rest)))
        often = times >= FREQUENT
        return pa.table({"shingle": rest[first[often]].astype(np.int64) + (part[0].as_py() << 32), "times": times[often].astype(np.int64)})

    dealt_out = rows.select("text").mapInArrow(deal, "part long, rest binary")
    counted = store(dealt_out.groupBy("part").applyInArrow(count, "shingle long, times long"), "frequent")
    most = counted.orderBy(F.desc("times"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow()
    return np.sort(most["shingle"].to_numpy().astype(np.uint64)), 32 + shared


def _possible(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The rows (a, b) of `pairs` whose sizes and parities allow a link."""
    def allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("odd_a", "odd_b"))
            differ = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
            most = batch["n"].to_numpy() * (100 - percent) // (100 + percent)
            yield batch.filter(pa.array(differ <= most)).select(["a", "b"])

    a = known.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("odd").alias("odd_a"))
    b = known.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("odd").alias("odd_b"))
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return (pairs.join(a, "a").join(b, "b").where(near).select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), "odd_a", "odd_b")
            .mapInArrow(allowed, "a long, b long"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows (a, b) of `pairs` whose sets are similar enough."""
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(x.as_buffer(), "V5") for x in (a, b))
                both = len(set(a.tolist()).intersection(b.tolist()))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    a = sets.select(F.col("id").alias("a"), F.col("items").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("items").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_a", "set_b").mapInArrow(similar, "a long, b long")


def unconnected(met: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, signature, before, root) for the signatures whose documents aren't all in one component."""
    roots = roots.withColumnRenamed("node", "id")
    placed = store(met.select("signature", "id", "before").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "placed")
    mixed = placed.groupBy("signature").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    return store(placed.join(mixed.select("signature"), "signature", "left_semi"), "mixed")


def closest(mixed: DataFrame, turn: int) -> DataFrame:
    """(signature, b): for each signature the document `b.id` to compare with all
    others.  Of changed copies, the one with the fewest shingles of its own is
    the closest to the others; `turn` decides between equals."""
    return mixed.groupBy("signature").agg(F.expr(f"min(struct(before, root, xxhash64(id, signature, {turn}) as dice, id))").alias("b"))


def comparable(mixed: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents in different components that share a signature
    and may be similar.

    What comes before the first shared shingle is not shared, so the rest of
    each set must hold the wanted overlap.  The smaller set of a pair can have
    little before it, which leaves few documents on that side of the join even
    where very many share a passage.
    """
    sets = mixed.join(sizes, "id").withColumn("rest", F.col("n") - F.col("before"))
    a = sets.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
    a, b = (side.select("signature", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "root", "n", "rest")]) for side, name in ((a, "a"), (sets, "b")))
    ordered = F.struct("n_a", "id_a") < F.struct("n_b", "id_b")
    enough = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("n_a") + F.col("n_b"))
    met = a.join(b, "signature").where((F.col("root_a") != F.col("root_b")) & ordered & enough)
    return met.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def similar_groups(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: (id, fp, n_shingles, component_id, repeats).

    Rows are linked when 100 * |intersection| >= percent * |union| of their
    sets; `component_id` is the smallest id reachable by links.  Null texts are
    empty; texts without words are linked with nothing.  Rows with one id are
    one document with several texts; `repeats` counts those with the same text
    too.  Rows with a null id are linked with nothing and have a null
    `component_id`.  Ids are whole numbers.
    """
    rows = texts(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    measured = store(_set_rows(rows, size).groupBy("id", "fp", "n", "digest", "odd").agg(F.count("*").alias("repeats")), "measured")
    equal = store(measured.where("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("first")), "equal")
    copies = store(measured.join(equal, "digest").where("id > first").select("id", "fp", "first").distinct(), "copies")

    gone = sized(copies.select("id", "fp"))
    unique = rows.where("id is not null").join(gone, same_row(rows, gone), "left_anti")
    held = measured.agg(F.sum("n")).first()[0] or 0
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(unique, size, held))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, often = Shingles(size), Members(*frequent.value)
        for part in slices(batches, SLICE):
            sets = [read(t.as_buffer().to_pybytes()) for t in part["text"]]
            made, before = zip(*[signatures(s, often(s), percent) for s in sets])
            owner = pa.array(np.repeat(np.arange(len(made)), [len(m) for m in made]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(made).view(np.int64)), part["id"].take(owner), pa.array(np.concatenate(before).astype(np.int32))],
                names=["signature", "id", "before"])

    signed = unique.select("id", "text").mapInArrow(sign, "signature long, id long, before int")
    signed.createOrReplaceTempView(view := f"signed_{id(signed)}")
    met = store(docs.sparkSession.sql(f"""
        select signature, id, before, low, high from (
            select signature, id, before, min(id) over (partition by signature) as low, max(id) over (partition by signature) as high from {view})
        where low < high"""), "met")
    docs.sparkSession.catalog.dropTempView(view)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Shingles(size)  # 40 bits of each hash tell the shingles of two documents apart
        for batch in slices(batches, SLICE):
            sets = [np.ascontiguousarray(read(t.as_buffer().to_pybytes()).view(np.uint8).reshape(-1, 8)[:, 2:7]).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.binary())], names=["id", "items"])

    def link(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar; whole sets are read only for those whose sizes and parities allow it."""
        pairs = store(_possible(pairs, measured, percent), "possible")
        needed = sized(store(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "needed"))
        sets = unique.join(needed, "id", "left_semi").select("id", "text").mapInArrow(pack, "id long, items binary")
        return _linked(pairs, store(sets, "sets"), percent)

    ends = met.groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    stars = ends.select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where("a != b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    roots = components(link(stars))
    mixed = unconnected(met, roots)
    for turn in range(2):  # others of the same component may be closer than the first two
        near = mixed.join(store(closest(mixed, turn), "pivot"), "signature").where("root != b.root").select("id", "b.id")
        near = near.toDF("a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        roots = components(roots.union(link(near)))
        mixed = unconnected(mixed.drop("root"), roots)
    sizes = sized(store(measured.select("id", "n").distinct(), "sizes"))
    more = link(comparable(mixed, sizes, percent))
    same_set = copies.select("id", "first")
    found = components(roots.union(more).union(same_set)).select(F.col("node").alias("member"), "root")

    copy = F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))
    out = measured.join(sized(found), F.col("id") == F.col("member"), "left")
    return (out.withColumn("copy", copy)
            .select("id", "fp", F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id"), "repeats", "copy"))
