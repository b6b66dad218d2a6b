"""Sets of shingles compared in batches against Python sets.  All lines are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from voxscreen.llm.minhash import character_shingles, set_traits, similar_sets, word_shingles


@pytest.mark.parametrize("shingles", [character_shingles, word_shingles])
def test_batches_match_python_sets(shingles):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(40)]
    first = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(400)] + ["a", "a a a a a a a a", "x" * 5000, "é"]
    rates = [rng.choice([0, 0.01, 0.05, 0.5]) for _ in first]
    second = [" ".join("other" if rng.random() < rate else w for w in line.split()) for line, rate in zip(first, rates)]
    a, b = ([line.encode() for line in side] for side in (first, second))

    def sets(lines):
        values, sizes = shingles(lines)
        return [set(x.tolist()) for x in np.split(values, np.cumsum(sizes)[:-1])]

    want = [100 * len(x & y) >= 80 * len(x | y) for x, y in zip(sets(a), sets(b))]
    assert similar_sets(shingles(a), shingles(b), 80).tolist() == want and 50 < sum(want) < 350
    (n_a, odd_a), (n_b, odd_b) = set_traits(*shingles(a)), set_traits(*shingles(b))
    assert n_a.tolist() == [len(x) for x in sets(a)]
    differ = np.bitwise_count((odd_a ^ odd_b).view(np.uint64)).sum(axis=1)
    assert all(d <= len(x ^ y) for d, x, y in zip(differ.tolist(), sets(a), sets(b)))
    possible = differ * 180 <= (n_a + n_b) * 20
    assert all(p or not w for p, w in zip(possible, want)) and possible.sum() < 1.5 * sum(want)
