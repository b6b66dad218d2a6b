"""Repairs against a search of all edits.  All turns, damaged ones included, are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from voxscreen.llm.conversation_repair import edit_report, find_edits, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string"
SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    """Each turn's first fault."""
    seen, out = set(), []
    for _, role, text in turns:
        spoken = text.strip(" \t\n\r\x0b\x0c")
        out.append("blank" if not spoken else "duplicate" if (role, text) in seen else "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, repaired turns) of the best of all edits, for a few turns."""
    ways = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        cut = 5 * (fault == "truncated")
        ways.append([(2, "D", None)] + [(cut, "K", (role, text)), (1 + cut, "R", ("user", text)), (1 + cut, "R", ("assistant", text))] * (fault not in ("blank", "duplicate")))
    new = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    best = {"": (0, "", [])}  # of all edits so far, the best for each order of roles
    for options in [*ways, [(0, "", None)]]:
        found = {}
        for roles, (cost, audit, made) in best.items():
            for (c1, l1, before), (c2, l2, turn) in itertools.product(new, options):
                out = [*made, *before, *([turn] if turn else [])]
                key, value = "".join(r[:1] or "?" for r, _ in out), (cost + c1 + c2, audit + l1 + l2, out)
                if re.fullmatch("s?(ua)*u?", key) and (key not in found or value[:2] < found[key][:2]):
                    found[key] = value
        best = found
    return min((v for k, v in best.items() if SOUND.fullmatch(k)), key=lambda v: v[:2])


@pytest.fixture(params=["10000", "3"])
def segments(spark, request):
    """How many turns a segment has at most."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_edits_match_a_search_of_all(spark, segments):
    dice, talks = random.Random(5), {}
    for conv in range(150):
        talks[conv] = [(dice.choice([None, 1, 2, 3, 4, 7]), dice.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                        dice.choice(["Yes.", "No!", "So it", " \n", f"Number {dice.randrange(99)}?", f"{dice.randrange(99)} and"])) for _ in range(dice.randrange(1, 8))]
    rows = [(conv, *turn, "x") for conv, talk in talks.items() for turn in talk]
    table = spark.createDataFrame([*rows, (None, 1, "user", "left out", "x")], SCHEMA)
    edits = find_edits(table)
    report = {r.conv_id: r for r in edit_report(edits).collect()}
    left = {}
    for r in sorted(repaired_turns(table, edits).collect(), key=lambda r: r.position):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(report) == set(talks)
    for conv, talk in talks.items():
        talk = sorted(talk, key=lambda t: (-1 if t[0] is None else t[0], t[1], hashlib.md5(t[2].encode()).hexdigest()))
        found, want, known = report[conv], faults(talk), [t[0] for t in talk if t[0] is not None]
        assert (found.blank, found.duplicate, found.truncated) == tuple(want.count(f) for f in ("blank", "duplicate", "truncated"))
        assert found.gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
        assert found.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert (found.cost, found.audit, left.get(conv, [])) == cheapest(talk)


def test_long_empty_and_odd_conversations(spark):
    turns = [(1, k, "user" if k % 2 else "assistant", f"Turn {k}.", "x") for k in range(1, 30_002)]
    turns += [(2, 1, None, None, "x"), (3, 1, "user", "word " * 300_000 + ".", "x"), (3, 1, "user", "word " * 300_000 + ".", "x"), (4, 5, "system", "Be kind.", "x")]
    found = {r.conv_id: (r.audit, r.cost) for r in edit_report(find_edits(spark.createDataFrame(turns, SCHEMA))).collect()}
    assert found == {1: ("K" * 30_000 + "D", 2), 2: ("D", 2), 3: ("DD", 4), 4: ("D", 2)}
    assert edit_report(find_edits(spark.createDataFrame([], SCHEMA))).count() == 0
