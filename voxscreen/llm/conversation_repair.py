"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or takes turns between user and assistant,
ends with the assistant, and may open with one system turn.  What has been said
so far is one of four states, so the cheapest edits are a shortest path through
four states a turn.  It is found by divide and conquer in linear space: costs
from the start and costs to the end meet in the middle, the best state there is
fixed, and both halves are solved alone.  Of equally cheap edits those whose
letters come first in the alphabet are taken: costs from the start carry the
order of the letters that lead to each state, which settles ties at the crossing.

Turns are sorted and dealt to tasks in ranges, so a conversation may lie in
several segments.  A segment is summed up by its costs between all states; the
same search over these tables fixes the states at which segments meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import store

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: States: nothing yet, or the last turn was the system's, the user's or the assistant's.
ROLES = ("", "system", "user", "assistant")
#: The state after a changed or inserted turn, and the states a kept turn may follow.
NEXT = (2, 2, 3, 2)
FOLLOWS = {1: (0,), 2: (0, 1, 3), 3: (2,)}
#: What inserting at the end costs in each state.
TAILS = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))
#: Stands for a missing turn number, which sorts first.
NO_TURN = -(2**63)

Table = tuple[tuple[tuple[int, str | int] | None, ...], ...]
Reach = tuple[tuple[int, int] | None, ...]


@cache
def moves(code: int) -> Table:
    """Of a turn, the least cost and the letters from each state to each other.

    `code` is three times the state that the turn's own role leads to (0 for
    other roles) plus 0 for sound turns, 1 for cut off ones, and 2 for those that must go.
    """
    own, fault = divmod(code, 3)
    table = []
    for start in range(4):
        best: list[tuple[int, str] | None] = [None] * 4
        state = start
        for inserted in range(3):
            options = [(state, DELETE, "D")]
            if fault < 2:
                options.append((NEXT[state], REROLE + CUT_OFF * fault, "R"))
                if state in FOLLOWS.get(own, ()):
                    options.append((own, KEEP + CUT_OFF * fault, "K"))
            for end, cost, letter in options:
                found = (cost + INSERT * inserted, "I" * inserted + letter)
                best[end] = min(best[end] or found, found)
            state = NEXT[state]
        table.append(tuple(best))
    return tuple(table)


@lru_cache(200_000)
def ahead(reach: Reach, item: int | Table) -> tuple[Reach, int]:
    """Costs from the start after one more turn (or table), less the smallest of
    them, and that.  Each cost comes with the place of its letters in the
    alphabetical order; all letters up to a turn end with its own, so none are the beginning of others."""
    table = moves(item) if isinstance(item, int) else item
    found = []
    for end in range(4):
        ways = [(reach[s][0] + table[s][end][0], reach[s][1], table[s][end][1]) for s in range(4) if reach[s] and table[s][end]]
        found.append(min(ways) if ways else None)
    order = sorted(way[1:] for way in found if way)
    least = min(way[0] for way in found if way)
    return tuple(way and (way[0] - least, order.index(way[1:])) for way in found), least


@lru_cache(200_000)
def behind(reach: Reach, item: int | Table) -> Reach:
    """Costs to the end from before one more turn (or table)."""
    table = moves(item) if isinstance(item, int) else item
    found = [min((table[s][e][0] + reach[e][0] for e in range(4) if reach[e] and table[s][e]), default=None) for s in range(4)]
    least = min(cost for cost in found if cost is not None)
    return tuple(None if cost is None else (cost - least, 0) for cost in found)


def _only(state: int) -> Reach:
    return tuple((0, 0) if s == state else None for s in range(4))


def crossings(items: Sequence[int | Table], start: int, end: int) -> list[int]:
    """The state after each turn (or table) on the best way from one state to another."""
    if len(items) < 2:
        return [end] * len(items)
    middle = len(items) // 2
    before, after = _only(start), _only(end)
    for item in items[:middle]:
        before, _ = ahead(before, item)
    for item in reversed(items[middle:]):
        after = behind(after, item)
    state = min((before[s][0] + after[s][0], before[s][1], s) for s in range(4) if before[s] and after[s])[2]
    return crossings(items[:middle], start, state) + crossings(items[middle:], state, end)


def table_of(codes: bytes) -> Table:
    """Costs between all states over a run of turns, with the order of their letters."""
    table = []
    for start in range(4):
        reach, total = _only(start), 0
        for code in codes:
            reach, least = ahead(reach, code)
            total += least
        table.append(tuple(way and (way[0] + total, way[1]) for way in reach))
    return tuple(table)


def last_state(tables: Sequence[Table]) -> int:
    """The state in which the best way through a whole conversation ends."""
    reach = _only(0)
    for table in tables:
        reach, _ = ahead(reach, table)
    return min((reach[s][0] + TAILS[s][0], reach[s][1], TAILS[s][1], s) for s in range(4) if reach[s])[3]


_ROW = "struct<at:long,role:string,text_md5:string,copies:long>"
_SEGMENTS = (f"conv_id long, place long, codes binary, turns array<{_ROW}>, table array<int>, blank long, duplicate long, truncated long, "
             "illegal long, n_turns long, first_turn long, last_turn long")
_JOINTS = "conv_id long, place long, start int, end int, tail string, gaps long, more_illegal long"
_EDITS = "conv_id long, place long, audit string, cost long, kept array<struct<position:long,at:long,role:string,text_md5:string,new_role:string>>"
_LEGAL = np.zeros((4, 4), bool)
_LEGAL[[1, 2, 3], [2, 3, 2]] = True


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a batch of sorted turns."""
    for batch in batches:
        if not batch.num_rows:
            continue
        conv, at, copies, own, blank, first, cut = (batch[c].to_numpy(zero_copy_only=False) for c in ("conv_id", "at", "copies", "own", "blank", "first", "cut"))
        starts = np.flatnonzero(np.diff(conv, prepend=conv[0] - 1))
        ends = np.append(starts[1:], len(conv))
        fault = np.where(blank | ~first, 2, cut)
        codes = (3 * own + fault).astype(np.uint8).tobytes()
        tables = [table_of(codes[a:b]) for a, b in zip(starts, ends)]
        joined = conv[1:] == conv[:-1]
        illegal = copies - 1
        illegal[1:] += joined & ~_LEGAL[own[:-1], own[1:]]
        known = at != NO_TURN
        new_turn = known & np.append(True, ~joined | (at[1:] != at[:-1]))

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values.astype(np.int64), starts))

        turns = pa.StructArray.from_arrays([batch[c] for c in ("at", "role", "text_md5", "copies")], names=["at", "role", "text_md5", "copies"])
        columns = {
            "conv_id": batch["conv_id"].take(pa.array(starts)), "place": batch["place"].take(pa.array(starts)),
            "codes": pa.array([codes[a:b] for a, b in zip(starts, ends)], pa.binary()),
            "turns": pa.ListArray.from_arrays(pa.array(np.append(starts, len(conv)), pa.int32()), turns),
            # costs and orders of the 16 moves; -1 where there is none
            "table": pa.array([[x for row in t for move in row for x in (move or (-1, -1))] for t in tables], pa.list_(pa.int32())),
            "blank": total(copies * blank), "duplicate": total(np.where(blank, 0, copies - first)), "truncated": total(first & cut & ~blank),
            "illegal": total(illegal), "n_turns": total(new_turn),
            "first_turn": pa.array(np.minimum.reduceat(np.where(known, at, 2**63 - 1), starts)), "last_turn": pa.array(at[ends - 1])}
        yield pa.RecordBatch.from_pydict(columns)


def _joints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation's segments, the states between which each is repaired."""
    names = [c.split()[0] for c in _JOINTS.split(", ")]
    for batch in batches:
        rows = []
        for conv, parts in zip(batch["conv_id"].to_pylist(), batch["parts"].to_pylist()):
            tables = []
            for part in parts:
                flat = [None if cost < 0 else (cost, order) for cost, order in zip(part["table"][::2], part["table"][1::2])]
                tables.append(tuple(tuple(flat[k : k + 4]) for k in range(0, 16, 4)))
            end = last_state(tables)
            states = [0, *crossings(tables, 0, end)]
            illegal, distinct = 0, sum(part["n_turns"] for part in parts)
            for a, b in zip(parts, parts[1:]):
                illegal += not _LEGAL[a["last"], b["first"]]
                distinct -= a["last_turn"] == b["first_turn"]
            gaps = parts[-1]["last_turn"] - min(p["first_turn"] for p in parts) + 1 - distinct if distinct else 0
            for k, part in enumerate(parts):
                whole = k == len(parts) - 1
                rows.append((conv, part["place"], states[k], states[k + 1], TAILS[end][1] if whole else "", gaps if whole else 0, illegal if whole else 0))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], names=names)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each segment, and the turns that remain or are new."""
    kept_type = pa.list_(pa.struct([("position", pa.int64()), ("at", pa.int64()), ("role", pa.string()), ("text_md5", pa.string()), ("new_role", pa.string())]))
    for batch in batches:
        out = []
        for conv, place, codes, turns, start, end, tail in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "codes", "turns", "start", "end", "tail"))):
            audit, cost, kept, state = [], 0, [], start

            def insert(position: int) -> int:
                kept.append((position, None, None, None, ROLES[NEXT[state]]))
                return NEXT[state]

            for k, (code, turn, after) in enumerate(zip(codes, turns, crossings(codes, start, end))):
                price, letters = moves(code)[state][after]
                for i in range(len(letters) - 1):
                    state = insert(8 * (place + k) + i)
                if letters[-1] != "D":
                    kept.append((8 * (place + k) + 2, turn["at"], turn["role"], turn["text_md5"], turn["role"] if letters[-1] == "K" else ROLES[after]))
                audit.append(letters + "D" * (turn["copies"] - 1))
                cost += price + DELETE * (turn["copies"] - 1)
                state = after
            for i in range(len(tail)):
                state = insert(8 * (place + len(codes) - 1) + 3 + i)
            out.append((conv, place, "".join(audit) + tail, cost + INSERT * len(tail), [dict(zip(("position", "at", "role", "text_md5", "new_role"), x)) for x in kept]))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), kept_type))],
                                         names=["conv_id", "place", "audit", "cost", "kept"])


def _keyed(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"),
                                                     F.coalesce("role", F.lit("")).alias("role"), F.md5(text).alias("text_md5"), text.alias("text"))


def find_edits(turns: DataFrame) -> DataFrame:
    """Store and return the cheapest edits of every conversation, in segments:
    (conv_id, place, audit, cost, kept, gaps, blank, duplicate, truncated, illegal).

    `turns` has the columns conv_id (whole numbers), turn, role and text; others
    are not read.  Turns are ordered by `turn`, nulls first, and equal ones by
    role and a hash of the text.  Null roles and texts count as empty; rows
    without conv_id are left out.  A turn's first fault counts: it is blank,
    repeats the role and text of an earlier one, or is cut off (it doesn't end
    with a full stop, exclamation or question mark).  Blank and repeated turns are deleted.

    The letters of `audit` are D, I, K and R for deleting, inserting, keeping
    and giving another role.  Sums and joined audits of a conversation's
    segments, in the order of `place`, are those of the conversation; see `edit_report`.
    """
    kinds = F.when(F.startswith("role", F.lit("s")), 1).when(F.startswith("role", F.lit("u")), 2).when(F.startswith("role", F.lit("a")), 3).otherwise(0)
    key = ["conv_id", "at", "role", "text_md5"]
    rows = _keyed(turns).select(*key, (~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]"))).alias("blank"), (~F.rlike("text", F.lit(r"[.!?][\x20\x09-\x0D]*\z"))).alias("cut"))
    rows = rows.groupBy(*key, "blank", "cut").agg(F.count("*").alias("copies"))
    seen = rows.groupBy("conv_id", "role", "text_md5").agg(F.min("at").alias("first_at"))
    rows = rows.join(seen, ["conv_id", "role", "text_md5"]).select(*key, "copies", kinds.alias("own"), "blank", "cut", (F.col("at") == F.col("first_at")).alias("first"))
    placed = rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("place", F.monotonically_increasing_id())
    segments = store(placed.mapInArrow(_segments, _SEGMENTS), "segments")

    def own(turn: str) -> str:
        return f"cast(conv(hex(substring(codes, {turn}, 1)), 16, 10) as int) div 3"

    parts = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "table", "n_turns", "first_turn", "last_turn", F.expr(own("1")).alias("first"), F.expr(own("-1")).alias("last")))).alias("parts"))
    joints = parts.mapInArrow(_joints, _JOINTS)
    joined = store(segments.join(joints, ["conv_id", "place"]), "joined")
    edits = joined.select("conv_id", "place", "codes", "turns", "start", "end", "tail").mapInArrow(_edits, _EDITS)
    counts = joined.select("conv_id", "place", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("more_illegal")).alias("illegal"))
    return store(edits.join(counts, ["conv_id", "place"]), "edits")


def edit_report(edits: DataFrame) -> DataFrame:
    """One row per conversation that has turns:
    (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)."""
    audit = F.expr("array_join(transform(array_sort(collect_list(struct(place, audit))), x -> x.audit), '')")
    return edits.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], audit.alias("audit"))


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns after the edits, which
    `find_edits` found for `turns`.  Inserted turns have empty texts."""
    key = ["conv_id", "at", "role", "text_md5"]
    kept = edits.select("conv_id", F.inline("kept"))
    texts = _keyed(turns).groupBy(*key).agg(F.first("text").alias("text"))
    return kept.join(texts, key, "left").select("conv_id", "position", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
