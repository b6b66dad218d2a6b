"""Benchmark passages in a corpus, found by a positional inverted index.

The index holds, for each term and document, the positions of the term.  A
phrase is looked up from its two rarest terms: each position of a term says
where the phrase would start, and where both agree, the other terms' lists,
moved by their offsets, must agree too.  Only terms that the benchmark uses are indexed, unless
they are too many to send to every executor; then all terms are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from .common import few, sized, store, texts

WINDOW = 10
MAX_BROADCAST_TERMS = 1_000_000

#: Bytes of words: digits, lower-case letters and everything outside ASCII.
#: Capitals become lower-case, all else separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of a whole text as UTF-8; none for a null text."""
    return (text or "").encode().translate(_WORDS).split()


@F.udf(ArrayType(StringType()))
def word_list(text: str | None) -> list[str]:
    """The words of a text, for short texts such as benchmark items."""
    return [w.decode() for w in words(text)]


def build_index(docs: DataFrame, terms: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store and return (term, id, fp, positions) for every row and term.

    `terms` (one string column) limits the index to these.  One more row for
    each row of `docs`, with a null term, has the number of words as its only
    position.  Each task writes its part sorted by term, so a look-up skips
    most of the stored blocks.
    """
    wanted = None
    if terms is not None and few(terms, MAX_BROADCAST_TERMS):
        wanted = docs.sparkSession.sparkContext.broadcast({r[0].encode(): i for i, r in enumerate(terms.collect())})
    rows = texts(docs, id_col, text_col)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = dict(wanted.value) if wanted else {}
            owners, codes, places, lengths = [], [], [], []
            for row, text in enumerate(batch["text"]):
                found = text.as_buffer().to_pybytes().translate(_WORDS).split()
                lengths.append(len(found))
                if wanted is None:
                    code = np.fromiter((numbers.setdefault(w, len(numbers)) for w in found), np.int64, len(found))
                else:
                    code = np.fromiter((numbers.get(w, -1) for w in found), np.int64, len(found))
                place = np.flatnonzero(code >= 0)
                owners.append(np.full(len(place), row))
                codes.append(code[place])
                places.append(place)
            owner, code, place = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (owners, codes, places))
            order = np.lexsort((place, owner, code))
            owner, code, place = owner[order], code[order], place[order]
            first = np.flatnonzero(np.diff(code, prepend=-1) | np.diff(owner, prepend=-1)) if len(code) else np.zeros(0, np.int64)
            names = pa.array([w.decode() for w in numbers], pa.string())
            many = np.concatenate([first, len(code) + np.arange(len(lengths) + 1)])
            taken = pa.array(np.concatenate([owner[first], np.arange(len(lengths))]))
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([names.take(pa.array(code[first])), pa.nulls(len(lengths), pa.string())]),
                 batch["id"].take(taken), batch["fp"].take(taken),
                 pa.ListArray.from_arrays(pa.array(many, pa.int32()), pa.array(np.concatenate([place, lengths]), pa.int32()))],
                names=["term", "id", "fp", "positions"])

    kind = rows.schema["id"].dataType.simpleString()
    return store(rows.mapInArrow(post, f"term string, id {kind}, fp long, positions array<int>"), "index")


def phrase_matches(index: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item_id, id, fp, start): every place where `window` consecutive words of
    an item, or all words of a shorter one, occur in a document.

    `items` has the columns item_id and terms (its list of words).  Items
    without words match nothing; repeated items match as one.
    """
    items = store(items.where("size(terms) > 0").distinct().withColumn("item", F.xxhash64("item_id", "terms")), "items_used")
    places = items.select("item", F.posexplode("terms").alias("at", "term"))
    counts = index.where("term is not null").groupBy("term").agg(F.sum(F.size("positions")).alias("n"))
    anchors = sized(store(
        places.join(counts, "term", "left")
        .groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("all"))
        .select("item", F.posexplode(F.expr(f"""
            array_distinct(transform(sequence(0, greatest(size(all) - {window}, 0)),
                w -> slice(array_sort(transform(slice(all, w + 1, {window}),
                    x -> struct(x.n as n, x.at as at, x.term as term))), 1, 2)))""")).alias("pair", "rarest"))
        .where("rarest[0].n > 0")
        .select("item", "pair", F.size("rarest").alias("wanted"), F.explode("rarest").alias("x"))
        .select("item", "pair", "wanted", "x.at", "x.term"), "anchors"))
    starts = store(index.join(anchors, "term")
                   .select("item", "pair", "wanted", "id", "fp", "at", F.explode("positions").alias("p"))
                   .groupBy("item", "pair", "wanted", "id", "fp", (F.col("p") - F.col("at")).alias("start"))
                   .agg(F.min("at").alias("low"), F.max("at").alias("high"))
                   .where("wanted = 1 or low < high")
                   .select("item", "id", "fp", "start").distinct(), "starts")

    found_in = sized(store(starts.select("id", "fp").distinct(), "found_in"))
    used = sized(places.select("term").distinct())
    lists = store(index.join(used, "term", "left_semi")
                  .join(found_in, index["id"].eqNullSafe(found_in["id"]) & (index["fp"] == found_in["fp"]), "left_semi"), "lists")
    # all starts of a document are looked up in a list at once, so long lists are read once
    expected = (starts.groupBy("item", "id", "fp").agg(F.collect_list("start").alias("starts")).join(sized(items), "item")
                .select("item_id", "terms", F.col("id").alias("doc"), F.col("fp").alias("doc_fp"), "starts", F.posexplode("terms").alias("at", "word")))
    agreed = (expected.join(lists, (F.col("word") == F.col("term")) & F.col("doc").eqNullSafe(F.col("id")) & (F.col("doc_fp") == F.col("fp")))
              .select("item_id", F.size("terms").alias("length"), "id", "fp", "at",
                      F.explode(F.expr("array_intersect(transform(starts, s -> s + at), positions)")).alias("place"))
              .groupBy("item_id", "length", "id", "fp", (F.col("place") - F.col("at")).alias("start"))
              .agg(F.sort_array(F.collect_set("at")).alias("at")))
    length = f"least({window}, length)"
    return (agreed.where(f"size(at) >= {length}")
            .select("item_id", "id", "fp", "start", F.explode(F.expr(f"""
                filter(slice(at, 1, size(at) - {length} + 1), (x, i) -> at[i + {length} - 1] = x + {length} - 1)""")).alias("at"),
                F.expr(length).alias("length"))
            .select("item_id", "id", "fp", (F.col("start") + F.col("at")).alias("start"), "length").distinct())


def places_near(lists: Sequence[np.ndarray], within: int) -> np.ndarray:
    """The positions of the first sorted list that have one of each other list at most `within` away."""
    places = np.asarray(lists[0])
    for other in lists[1:]:
        after = np.searchsorted(other, places - within)
        places = places[(after < len(other)) & (np.take(other, after, mode="clip") <= places + within)]
    return places


def proximity_matches(index: DataFrame, items: DataFrame, terms: int = 3, within: int = 20) -> DataFrame:
    """(item_id, id, fp, position): places of an item's rarest word that have
    its `terms` rarest words, in any order, at most `within` words away.

    Words that no document has are passed over, so copies with changed words
    match; items with fewer than `terms` others (or than all their words) don't."""
    counts = index.where("term is not null").groupBy("term").agg(F.sum(F.size("positions")).alias("n"))
    rare = (items.where("size(terms) > 0").select("item_id", F.least(F.size(F.array_distinct("terms")), F.lit(terms)).alias("least"),
                                                  F.explode(F.array_distinct("terms")).alias("term"))
            .join(counts, "term")
            .groupBy("item_id").agg(F.sort_array(F.collect_set(F.struct("n", "term"))).alias("all"), F.max("least").alias("least"))
            .where("size(all) >= least").select("item_id", F.slice("all", 1, terms).alias("rare")))
    wanted = sized(store(rare.select("item_id", F.size("rare").alias("wanted"), F.posexplode("rare").alias("rank", "of"))
                         .select("item_id", "wanted", "rank", "of.term"), "rare"))
    lists = index.join(wanted, "term").groupBy("item_id", "wanted", "id", "fp").agg(
        F.sort_array(F.collect_set(F.struct("rank", "positions"))).alias("lists"))

    @F.pandas_udf("array<int>")
    def places(positions: pd.Series) -> pd.Series:
        return positions.map(lambda found: places_near(found, within))

    return (lists.where("size(lists) = wanted")
            .select("item_id", "id", "fp", F.explode(places(F.col("lists")["positions"])).alias("position")))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  nearby: bool = False) -> DataFrame:
    """One row per row of `docs`: (id, fp, n_words, n_hit, n_items, item_ids),
    and with `nearby` near_item_ids, the items with proximity matches.

    `n_hit` counts the words inside any phrase match, `item_ids` are the items
    matched, sorted as strings.  Null and empty texts have no words; null item
    texts match nothing; items with a null id count as item "null".
    """
    items = store(items.select(F.coalesce(items[item_id_col].cast("string"), F.lit("null")).alias("item_id"),
                               word_list(items[item_text_col]).alias("terms")), "items")
    terms = items.select(F.explode("terms").alias("term")).distinct()
    index = build_index(docs, terms, id_col, text_col)
    hits = (phrase_matches(index, items, window)
            .groupBy("id", "fp")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                 F.collect_set(F.struct("start", "length")).alias("runs"))
            .select(F.col("id").alias("doc"), F.col("fp").alias("doc_fp"), "item_ids",
                    F.expr("""aggregate(array_sort(runs), struct(0 as n, 0 as end), (done, r) -> struct(
                        done.n + greatest(0, r.start + r.length - greatest(done.end, r.start)) as n,
                        greatest(done.end, r.start + r.length) as end), done -> done.n)""").alias("n")))
    hits = sized(store(hits, "hits"))
    rows = index.where("term is null").select("id", "fp", F.col("positions")[0].cast("long").alias("n_words"))
    found = (rows.join(hits, rows["id"].eqNullSafe(hits["doc"]) & (rows["fp"] == hits["doc_fp"]), "left")
            .select("id", "fp", "n_words", F.coalesce("n", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
    if not nearby:
        return found
    near = proximity_matches(index, items).groupBy("id", "fp").agg(F.array_sort(F.collect_set("item_id")).alias("near_item_ids"))
    near = sized(store(near.toDF("near_id", "near_fp", "near_item_ids"), "near"), 200_000)
    return (found.join(near, found["id"].eqNullSafe(near["near_id"]) & (found["fp"] == near["near_fp"]), "left").drop("near_id", "near_fp")
            .withColumn("near_item_ids", F.coalesce("near_item_ids", F.array().cast("array<string>"))))
