"""Two weighted sets draw the same shingle as often as their weighted Jaccard similarity says."""

from __future__ import annotations

import numpy as np
import pytest

from gridmill.llm import near_dedup


@pytest.mark.parametrize("shared", [200, 320, 380])
def test_equal_draws_follow_similarity(shared):
    source = np.random.default_rng(1)
    weights = np.ones(near_dedup.SLOTS)
    weights[source.integers(0, near_dedup.SLOTS, 20_000)] = 0.3
    draws = near_dedup._slot_draws(weights)
    equal, expected = [], []
    for _ in range(60):
        left, other = source.integers(0, 2 ** 63, (2, 400)).astype(np.uint64)
        right = np.concatenate([left[:shared], other[shared:]])
        # Some shingles stand in a text twice.
        left, right = np.append(left, left[:60]), np.append(right, right[:30])
        equal.append((near_dedup._draw(left, weights, *draws) == near_dedup._draw(right, weights, *draws)).mean())
        expected.append(near_dedup._jaccard(near_dedup._weighted(left, weights), near_dedup._weighted(right, weights)))
    assert np.mean(equal) == pytest.approx(np.mean(expected), abs=0.03)
