"""Phrase matches against a search of every window.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from voxscreen.llm.decontamination import contamination, places_near


def plain_search(text, items, window=10):
    words, hit, found = (text or "").split(), set(), set()
    for item, content in items.items():
        terms = (content or "").split()
        size = min(window, len(terms))
        windows = {tuple(terms[k : k + size]) for k in range(len(terms) - size + 1)} if terms else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    # few different words, so phrases overlap and repeat
    texts = {k: " ".join(rng.choices("ab" if k % 3 else "abcd", k=rng.randint(0, 150))) for k in range(40)} | {100: None, 101: "a " * 60}
    items = {str(k): " ".join(rng.choices("ab", k=n)) for k, n in enumerate((1, 3, 7, 9, 10, 11, 14, 30))} | {"a": "a " * 12, "none": None, "empty": " "}
    found = contamination(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                          spark.createDataFrame(list(items.items()), "item_id string, text string"), nearby=True).collect()
    assert {r.id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {k: plain_search(t, items) for k, t in texts.items()}


def test_a_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(1, "same " * 300_000), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "same " * 12), ("y", "same other")], "item_id string, text string")
    found = {r.id: r for r in contamination(docs, items, nearby=True).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].item_ids, found[1].near_item_ids) == (300_000, 300_000, ["x"], ["x"])
    assert found[2].n_hit == 0


def test_places_near():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lists = [np.unique(rng.integers(0, 400, rng.integers(1, 30))).astype(np.int32) for _ in range(3)]
        want = [p for p in lists[0] if all(min(abs(p - q) for q in other) <= 20 for other in lists)]
        assert places_near(lists, 20).tolist() == want
