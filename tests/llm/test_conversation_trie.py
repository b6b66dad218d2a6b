"""The prefix trie against a plain walk over all prefixes.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from voxscreen.llm.conversation_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_nodes(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The trie's rows from a dictionary with every prefix of every conversation."""
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        """Leaves and saved words of a subtree."""
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.fixture(params=[1, 7])
def ranges(spark, request):
    """How many ranges the conversations are dealt to."""
    names = {"spark.sql.shuffle.partitions": str(request.param), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_nodes_match_a_plain_walk(spark, ranges):
    dice, paths = random.Random(3), {}
    for conv in range(60):
        paths[conv] = [("user" if d % 2 else "system", f"{dice.choice('ab')} b" * (1 + d % 3)) for d in range(dice.randrange(6))]
    paths |= {conv: [("user", "same start"), ("assistant", "same answer"), ("user", "")] for conv in range(100, 140)}
    paths |= {200: [("user", f"turn {d}") for d in range(90)], 201: [("user", f"turn {d}") for d in range(70)], 202: []}
    rows = [(conv, None if d == 0 else d, role or None, text or None, 1) for conv, path in paths.items() for d, (role, text) in enumerate(path)]
    dice.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in paths], "id long")
    found = prefix_nodes(spark.createDataFrame([*rows, (None, 1, "user", "left out", 1)], SCHEMA), ids).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_nodes(paths)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_nodes(empty).count() == 0
    assert [tuple(r)[:7] for r in prefix_nodes(empty, spark.createDataFrame([(5,), (5,), (3,)], "id long")).collect()] == [(3, 0, None, 2, 0, 1, 0)]


def test_repeated_rows_and_long_texts(spark):
    long = "word " * 200_000
    rows = [(1, 1, "user", long, 0), (1, 1, "user", long, 0), (2, 1, "user", long, 0)]
    found = {tuple(r)[:7] for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 200_000), (1, 1, 1, 2, 1, 1, 200_000), (1, 2, 1, 1, 0, 1, 0)}
