"""Near-duplicate lines and paragraphs by MinHash.

Every line's signature is cut into bands; lines that agree in a band are
candidates, and their exact Jaccard similarity decides.  Links are joined to
components by a distributed union-find, and one line of each component stays.
Within a band's lines all are compared with a few of them.  Lines that these
links leave apart are compared with one another where they share one of their
rarest shingles, as similar lines must, so lines built around the same words
neither hide near copies nor meet all with all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import sized, slices, store, texts
from .graph import components
from .jaccard_join import comparable, unconnected

PERCENT = 80
#: 13 bands of 4 rows miss one in a thousand pairs with a similarity of 0.8.
ROWS, BANDS = 4, 13
#: 7 bands of 2 rows do too.  Different texts seldom share runs of words, so these are enough for them.
WORD_ROWS, WORD_BANDS = 2, 7
#: So many of the most frequent shingles are sent to the executors with their
#: counts.  Results don't depend on it.
MAX_FREQUENT = 1_000_000
#: Shingles that are hashed at once.
CACHED = 131_072
#: Band hashes that a task sorts at once, about.
SORTED = 250_000

Shingler = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
Cutter = Callable[[bytes], list[tuple[int, bytes]]]


def split_lines(text: bytes) -> list[tuple[int, bytes]]:
    """The lines of a text that have words, with their numbers from 0."""
    return [(i, line) for i, line in enumerate(text.split(b"\n")) if line.strip()]


def character_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of eight bytes of each line, one after the other, and
    their numbers.  A shorter line is one run."""
    lines = [line.ljust(8, b"\0") for line in lines]
    sizes = np.array([len(line) for line in lines], np.int64)
    data = b"".join(lines)
    windows = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    inside = np.ones(len(data), bool)
    for back in range(1, 8):
        inside[np.cumsum(sizes) - back] = False
    return _mix(windows[inside[: len(windows)]]), sizes - 7


def word_shingles(lines: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words of each line and their numbers.  Of
    fewer words all are one run."""
    words = [line.split() for line in lines]
    many = np.fromiter(map(len, words), np.int64, len(words))
    each = np.pad(np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, many.sum()), (0, size))
    sizes = np.maximum(many - size + 1, np.minimum(many, 1))
    starts = np.repeat(np.cumsum(many) - many - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    width = np.repeat(np.minimum(many, size), sizes)
    mixed = width.astype(np.uint64)
    for k in range(size):
        mixed = np.where(width > k, _mix(mixed ^ each[starts + k]), mixed)
    return mixed, sizes


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def band_hashes(values: np.ndarray, sizes: np.ndarray, rows: int = ROWS, bands: int = BANDS) -> np.ndarray:
    """One row of band hashes for each line; every line has a shingle."""
    ends = np.cumsum(sizes)
    narrow = values.astype(np.uint32)
    odd = np.random.default_rng(1).integers(0, 2**31, (bands, rows, 2), np.uint32) * np.uint32(2) + np.uint32(1)
    least = np.empty((bands, rows, len(sizes)), np.uint32)
    first = 0
    while first < len(sizes):  # so few lines at a time that their shingles stay in the processor's cache
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + CACHED, "right")))
        part, starts = narrow[begin : ends[last - 1]], ends[first:last] - sizes[first:last] - begin
        mixed = np.empty_like(part)
        for band in range(bands):
            for row, (seed, factor) in enumerate(odd[band]):
                np.bitwise_xor(part, seed, out=mixed)
                np.multiply(mixed, factor, out=mixed)
                np.minimum.reduceat(mixed, starts, out=least[band, row, first:last])
        first = last
    out = np.empty((len(sizes), bands), np.uint64)
    for band in range(bands):
        made = np.full(len(sizes), band + 1, np.uint64)
        for row in least[band]:
            made = _mix(made ^ row)
        out[:, band] = made
    return out.view(np.int64)


def deal_bands(bands: np.ndarray, units: np.ndarray, bits: int) -> pa.RecordBatch:
    """Band hashes and their lines, dealt to 2**bits parts: (part, ends, inner).

    Of the lines that share a band here, two go to the band's part (`ends`),
    which is enough to tell there that the band is shared.  The others are known
    to share it and are dealt by line (`inner`), so no part gets all lines of a
    very common band.
    """
    order = np.argsort(bands)
    bands, units = bands[order], units[order]
    new = np.concatenate([[True], bands[1:] != bands[:-1], [True]])[: len(bands) + 1]
    end = new[:-1] | new[1:]
    rows = np.stack([bands, units], axis=1)
    sides = []
    for chosen, key in ((end, bands), (~end, _mix(units.view(np.uint64)).view(np.int64))):
        part = (key[chosen].view(np.uint64) >> np.uint64(32)).astype(np.int64) >> (32 - bits)
        by_part = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[by_part], np.arange(1, 1 << bits))
        sides.append([x.tobytes() for x in np.split(rows[chosen][by_part], cuts)])
    return pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int64()), *[pa.array(x, pa.binary()) for x in sides]], names=["part", "ends", "inner"])


def shared_bands(dealt: pa.Table) -> pa.Table:
    """(band, unit) of one part for the bands of more than one line."""
    ends, inner = (np.frombuffer(b"".join(dealt[c].to_pylist()), np.int64).reshape(-1, 2) for c in ("ends", "inner"))
    ends = ends[np.lexsort((ends[:, 1], ends[:, 0]))]
    first = np.flatnonzero(np.concatenate([[True], ends[1:, 0] != ends[:-1, 0]])) if len(ends) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(ends)))
    several = ends[first, 1] != ends[first + sizes - 1, 1]
    found = np.concatenate([ends[np.repeat(several, sizes)], inner])
    return pa.table({"band": found[:, 0], "unit": found[:, 1]})


def _distinct(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The distinct hashes of each line in order, the line's number in the first
    12 bits; for up to 4096 lines."""
    keys = np.sort(np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(52), sizes) | values >> np.uint64(12))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _per_line(keys: np.ndarray, lines: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=lines)


def set_traits(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's number of distinct hashes, and for each of 256 cells whether
    an odd number of them falls in it, as four integers.  Two sets differ in at
    least as many elements as they have unequal cells."""
    keys = _distinct(values, sizes)
    cells = (keys >> np.uint64(52)) << np.uint64(8) | keys & np.uint64(255)
    odd = np.bincount(cells.astype(np.int64), minlength=256 * len(sizes)) & 1
    return _per_line(keys, len(sizes)), np.packbits(odd).view(np.int64).reshape(-1, 4)


def similar_sets(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """For each pair of lines, given the hashes of both sides, whether their sets are similar enough."""
    lines = len(a[1])
    a, b = _distinct(*a), _distinct(*b)
    both = _per_line(np.intersect1d(a, b, assume_unique=True), lines)
    return 100 * both >= percent * (_per_line(a, lines) + _per_line(b, lines) - both)


def rarest_shingles(items: np.ndarray, frequent: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first of a set of hashes in an order that begins with rare ones, as
    many as hold one that any similar set has too."""
    seen = np.zeros(len(items), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, items), len(frequent) - 1)
        seen = np.where(frequent[at] == items, counts[at], 0)
    return items[np.lexsort((items, seen))][: len(items) - -(-len(items) * percent // 100) + 1]


def _shared_rare_shingles(mixed: DataFrame, content: DataFrame, shingles: Shingler, percent: int) -> DataFrame:
    """Pairs (a, b) of lines of `mixed` in different components that may be similar."""
    def sets(batch: pa.RecordBatch) -> list[np.ndarray]:
        values, sizes = shingles(batch["content"].to_pylist())
        return [np.unique(x) for x in np.split(values, np.cumsum(sizes)[:-1])] if len(sizes) else []

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *sets(batch)]).view(np.int64))], names=["shingle"])

    roots = sized(store(mixed.select("id", "root").distinct(), "apart"))
    lines = store(content.join(roots, content["unit"] == roots["id"]).select("id", "root", "content"), "lines")
    counted = (lines.select("content").mapInArrow(each, "shingle long")
               .groupBy("shingle").count().where(F.col("count") > 1).orderBy(F.desc("count"), "shingle").limit(MAX_FREQUENT).toArrow())
    hashes = counted["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = content.sparkSession.sparkContext.broadcast((hashes[order], counted["count"].to_numpy()[order]))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                found = sets(batch)
                first = [rarest_shingles(x, *frequent.value, percent) for x in found]
                many = [len(x) for x in first]
                owner = pa.array(np.repeat(np.arange(len(many)), many))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(first).view(np.int64)), batch["id"].take(owner), batch["root"].take(owner),
                     pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in many])),
                     pa.array(np.repeat([len(x) for x in found], many))], names=["signature", "id", "root", "before", "n"])

    ranked = store(lines.mapInArrow(rare, "signature long, id long, root long, before int, n long"), "ranked")
    return comparable(ranked.drop("n"), sized(ranked.where("before = 0").select("id", "n")), percent)


def near_duplicate_lines(docs: DataFrame, shingles: Shingler = character_shingles, percent: int = PERCENT,
                         bands: tuple[int, int] = (ROWS, BANDS), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line that repeats another, exactly or nearly, the one kept included:
    (id, fp, line, n_bytes, component, members, keep_id, keep_line, kept).

    Lines end at a line feed and are numbered from 0; those without words take
    no part.
    `bands` are the rows of a band and the number of bands.
    Of a component, the line with the smallest id and number is kept.  Rows
    alike in id and text repeat each other's lines under the same numbers, and
    those of one of the rows count as kept.  Null texts have no lines, and an
    empty table gives an empty result.
    """
    return near_duplicate_pieces([(texts(docs, id_col, text_col), split_lines)], shingles, percent, bands)


def near_duplicate_pieces(sources: list[tuple[DataFrame, Cutter]], shingles: Shingler, percent: int, bands: tuple[int, int]) -> DataFrame:
    """As near_duplicate_lines, for several tables (id, fp, text) at once, each
    with its way to cut texts into numbered pieces.  Pieces are compared only
    with those of the same table."""
    kind = sources[0][0].schema["id"].dataType.simpleString()

    def gather(columns: list[str], task: Callable[[Cutter, int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        """What `task` gives for the texts of all tables; it gets the number of the table."""
        def part(rows: DataFrame, cut: Cutter, table: int) -> DataFrame:
            return rows.select(*columns).mapInArrow(lambda batches: task(cut, table, batches), schema)

        return reduce(DataFrame.union, [part(rows, cut, table) for table, (rows, cut) in enumerate(sources)])

    def lines(cut: Cutter, table: int, text: pa.Scalar) -> list[tuple[int, int, bytes]]:
        """Number, hash and bytes of each piece."""
        return [(i, xxhash.xxh3_64_intdigest(line, table) - 2**63, line) for i, line in cut(text.as_buffer().to_pybytes())]

    def locate(cut: Cutter, table: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, i, len(line), unit) for row, t in enumerate(batch["text"]) for i, unit, line in lines(cut, table, t)]
            owner, at, size, unit = list(zip(*found)) or [()] * 4
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"].take(owner), batch["fp"].take(owner), pa.array(at, pa.int32()),
                                              pa.array(size, pa.int32()), pa.array(unit, pa.int64())], names=["id", "fp", "line", "n_bytes", "unit"])

    def distinct_lines(cut: Cutter, table: int, batch: pa.RecordBatch, seen: set[int]) -> dict[int, bytes]:
        """Lines not seen by this task before; it forgets the oldest when there are many."""
        new = {unit: line for t in batch["text"] for _, unit, line in lines(cut, table, t)}
        new = {unit: line for unit, line in new.items() if unit not in seen}
        if len(seen) > 1_000_000:
            seen.clear()
        seen.update(new)
        return new

    def sign(cut: Cutter, table: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, many = [], 0
        for batch in slices(batches, 500):
            if new := distinct_lines(cut, table, batch, seen):
                hashes = band_hashes(*shingles(list(new.values())), *bands) ^ np.int64(table)
                held.append((hashes.ravel(), np.repeat(np.fromiter(new, np.int64), hashes.shape[1])))
                many += hashes.size
            if many > 4 * SORTED:
                yield deal_bands(*map(np.concatenate, zip(*held)), bits)
                held, many = [], 0
        if held:
            yield deal_bands(*map(np.concatenate, zip(*held)), bits)

    def spell(cut: Cutter, table: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            new = distinct_lines(cut, table, batch, seen)
            yield pa.RecordBatch.from_arrays([pa.array(new.keys(), pa.int64()), pa.array(new.values(), pa.binary())], names=["unit", "content"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                n, odd = set_traits(*shingles(batch["content"].to_pylist()))
                yield pa.RecordBatch.from_arrays([batch["unit"], batch["content"], pa.array(n), *[pa.array(x) for x in odd.T.copy()]],
                                                 names=["unit", "content", "n", "odd0", "odd1", "odd2", "odd3"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                keep = similar_sets(*(shingles(batch[c].to_pylist()) for c in ("content_a", "content_b")), percent)
                yield batch.filter(pa.array(keep)).select(["a", "b"])

    places = store(gather(["id", "fp", "text"], locate, f"id {kind}, fp long, line int, n_bytes int, unit long"), "places")
    # most bands hold one line only, so these go before anything else is worked out
    bits = (places.count() * bands[1] // SORTED).bit_length()
    dealt = gather(["text"], sign, "part long, ends binary, inner binary")
    met = store(dealt.groupBy("part").applyInArrow(shared_bands, "band long, unit long"), "met")
    dice = [F.expr(f"min_by(unit, xxhash64(unit, {k}))") for k in range(2)]
    pivots = sized(store(met.groupBy("band").agg(F.array(F.min("unit"), F.max("unit"), *dice).alias("pivots"), F.count("*").alias("n")), "pivots"), 500_000)
    wanted = sized(store(met.select("unit").distinct(), "wanted"))
    content = store(gather(["text"], spell, "unit long, content binary").join(wanted, "unit", "left_semi")
                    .groupBy("unit").agg(F.first("content").alias("content"))
                    .mapInArrow(measure, "unit long, content binary, n long, odd0 long, odd1 long, odd2 long, odd3 long"), "content")

    def link(pairs: DataFrame) -> DataFrame:
        a, b = (content.select(*[F.col(c).alias(f"{c}_{side}") for c in content.columns]).withColumnRenamed(f"unit_{side}", side) for side in "ab")
        differ = " + ".join(f"bit_count(odd{k}_a ^ odd{k}_b)" for k in range(4))
        return (pairs.join(a, "a").join(b, "b").where(f"({differ}) * {100 + percent} <= (n_a + n_b) * {100 - percent}")
                .select("a", "b", "content_a", "content_b").mapInArrow(similar, "a long, b long"))

    stars = met.join(pivots, "band").select("unit", F.explode("pivots").alias("other")).where("unit != other")
    roots = components(link(stars.select(F.least("unit", "other").alias("a"), F.greatest("unit", "other").alias("b")).distinct()))
    # of up to three lines, the smallest and largest have met all others
    crowded = met.join(pivots.where("n > 3"), "band").select(F.col("band").alias("signature"), F.col("unit").alias("id"), F.lit(0).alias("before")).distinct()
    mixed = unconnected(crowded, roots)
    if not mixed.isEmpty():
        roots = components(roots.union(link(_shared_rare_shingles(mixed, content, shingles, percent))))
    roots = roots.withColumnRenamed("node", "unit")

    placed = store(places.join(sized(roots), "unit", "left").withColumn("component", F.coalesce("root", "unit")).drop("unit", "root"), "placed")
    groups = store(placed.groupBy("component").agg(F.count("*").alias("members"), F.min(F.struct("id", "line", "fp")).alias("keep"))
                   .where("members > 1"), "groups")
    return (placed.join(groups, "component")
            .select("id", "fp", "line", "n_bytes", "component", "members", F.col("keep.id").alias("keep_id"), F.col("keep.line").alias("keep_line"),
                    F.struct("id", "line", "fp").eqNullSafe(F.col("keep")).alias("kept")))


def remove_lines(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the lines that `found` (of near_duplicate_lines) doesn't keep."""
    gone = store(found.where("not kept").groupBy("id", "fp").agg(F.collect_set("line").alias("gone")), "gone")
    gone = sized(gone.select(F.col("id").alias("gone_id"), F.col("fp").alias("gone_fp"), "gone"), 200_000)
    text = F.coalesce(docs[text_col], F.lit(""))
    left = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(gone["gone"], i)), "\n")
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]) & (F.xxhash64(text) == gone["gone_fp"]), "left")
    return joined.select(*[F.when(gone["gone"].isNull(), docs[c]).otherwise(left).alias(c) if c == text_col else docs[c] for c in docs.columns])
