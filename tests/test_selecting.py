"""Feature selection against a plain greedy search over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from voxscreen.plans import selecting
from voxscreen.plans.common import voice, voice_features
from voxscreen.plans.training import training_side


def test_selection_matches_a_plain_search(spark):
    folder = data_dir("sf0.1")
    names = voice_features(voice(spark, folder))
    rows = training_side(spark, folder).select("features", "label").collect()
    x, y = np.array([r.features.toArray() for r in rows]), np.array([r.label for r in rows])

    def r(a, b):
        return 0.0 if np.ptp(a) == 0 or np.ptp(b) == 0 else abs(np.corrcoef(a, b)[0, 1])

    relevance, left, chosen = [r(v, y) for v in x.T], [k for k, v in enumerate(x.T) if np.ptp(v)], []
    overlap = dict.fromkeys(left, 0.0)
    for _ in range(12):
        score = {k: relevance[k] - overlap[k] / max(1, len(chosen)) for k in left}
        best = min(k for k in left if score[k] >= max(score.values()) - 1e-9)
        chosen.append((names[best], relevance[best], score[best]))
        left.remove(best)
        overlap = {k: overlap[k] + r(x[:, k], x[:, best]) for k in left}
    found = selecting.select_features(spark, folder).orderBy("position").collect()
    assert [f.position for f in found] == list(range(1, 104)) and len({f.feature_name for f in found}) == 103
    assert [f.feature_name for f in found[:12]] == [c[0] for c in chosen]
    assert [v for f in found[:12] for v in (f.relevance, f.score)] == pytest.approx([v for c in chosen for v in c[1:]], abs=1e-8)


def test_constant_features_are_left_out():
    between = np.array([[1.0, 0.2, 0.0, 0.5], [0.2, 1.0, 0.0, 0.5], [0.0, 0.0, 0.0, 0.0], [0.5, 0.5, 0.0, 1.0]])
    assert [(k, round(s, 9)) for k, _, s in selecting.choose(between)] == [(0, 0.5), (1, 0.3)]
