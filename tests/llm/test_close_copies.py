"""Groups of changed copies and lines that share bands.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from voxscreen.llm import jaccard_join
from voxscreen.llm.minhash import deal_bands, shared_bands


def test_closest_copy_is_compared_with_all(spark):
    """Document 5 has the fewest shingles that come before the shared one, so the fewest of its own."""
    mixed = spark.createDataFrame([(1, 70, 9, 1), (5, 70, 0, 4), (8, 70, 12, 1), (9, 71, 3, 2), (6, 71, 4, 1)], "id long, signature long, before int, root long")
    for turn in range(2):
        assert {row.signature: row.b.id for row in jaccard_join.closest(mixed, turn).collect()} == {70: 5, 71: 9}


def test_bands_of_several_lines_are_found():
    rng = np.random.default_rng(2)
    bands, units = rng.integers(-2**63, 2**63, 300)[rng.integers(0, 300, 900)], rng.integers(-2**63, 2**63, 900)
    bands[:300] = 7  # one very common band
    bands, units = np.append(bands, bands[-50:]), np.append(units, units[-50:])  # some lines are seen by two tasks
    lines = {band: set(units[bands == band].tolist()) for band in set(bands.tolist())}
    want = {(band, unit) for band, found in lines.items() if len(found) > 1 for unit in found}
    for bits in (0, 3):
        dealt = [deal_bands(bands[part], units[part], bits).to_pylist() for part in (slice(0, 500), slice(500, 900), slice(900, 950))]
        found, most = set(), 0
        for rows in zip(*dealt):
            part = shared_bands(pa.Table.from_pylist(list(rows)))
            found |= set(zip(part["band"].to_pylist(), part["unit"].to_pylist()))
            most = max(most, part.num_rows)
        assert found == want and (not bits or most < 250)
