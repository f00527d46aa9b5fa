"""Shingle sets that are just alike enough to be linked always have a family key in common."""

from __future__ import annotations

import numpy as np
import pytest

from cohortwright.llm.copies import family_keys


@pytest.mark.parametrize("similarity", [0.8, 0.9])
@pytest.mark.parametrize("size", [1, 2, 5, 30, 100, 171, 257, 600, 2000])
def test_linked_sets_share_a_key(size, similarity):
    rng = np.random.default_rng(size)
    for _ in range(50):
        ours = rng.integers(0, 2**63, size, dtype=np.int64).astype(np.uint64)
        more = rng.integers(0, 2**63, int(size / similarity + 1e-9) - size, dtype=np.int64).astype(np.uint64)
        theirs = np.concatenate([ours, more])
        shared = np.intersect1d(family_keys(np.unique(ours), similarity), family_keys(np.unique(theirs), similarity))
        assert len(shared)
