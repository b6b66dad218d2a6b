"""Frequent shingles are counted in every document.  All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from voxscreen.llm import jaccard_join
from voxscreen.llm.jaccard_join import FREQUENT, Members, Shingles


def test_every_document_counts(spark):
    often, seldom = "one two three four five six seven", "red green blue black white pink"
    texts = [(f"{often} {k}a {k}b {k}c {k}d {k}e",) for k in range(FREQUENT)]
    texts += [(f"{seldom} {k}f {k}g {k}h {k}i {k}j",) for k in range(FREQUENT - 1)]
    rows = spark.createDataFrame(texts, "text string").selectExpr("monotonically_increasing_id() as id", "text").repartition(7)
    for shingles in (500, 20 * jaccard_join.COUNTED):  # counted by one task and by many
        found, bits = jaccard_join._frequent(rows, 5, shingles)
        assert found.tolist() == np.sort(Shingles()(often.encode()) >> np.uint64(64 - bits)).tolist()


def test_members_of_a_table_are_told():
    rng = np.random.default_rng(4)
    held, others = (rng.integers(0, 2**64, n, np.uint64) for n in (3000, 2000))
    others[:500] = held[:500] ^ np.uint64(1 << 32)  # these begin with the same 24 bits
    for bits in (32, 35):
        table = np.unique(held >> np.uint64(64 - bits))
        items = np.sort(np.concatenate([held[:1000], others]))
        assert Members(table, bits)(items).tolist() == np.isin(items >> np.uint64(64 - bits), table).tolist()
    assert not Members(table[:0], 32)(items).any() and Members(table, 35)(items[:0]).tolist() == []
