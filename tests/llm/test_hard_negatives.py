"""Hard negatives against all scores written out."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from replenix.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank string"


def made_up_rows() -> list[tuple]:
    """Vectors in a few directions with ties, repeated rows, and some that take no part."""
    rng = random.Random(6)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.3) for m in middles[i % 5]], rng.randrange(3)) for i in range(400)]
    rows += [(400 + i, rows[i][1], rows[i][2]) for i in range(40)]  # equal scores
    rows += [(500, [math.nan] * 6, 1), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (502, None, 1), (503, rows[0][1], None),
             (None, rows[0][1], 1), (504, [math.inf] * 6, 2), (505, [2.0, 1.0], 0), (510, [0.0] * 6, 1)]
    return rows + rows[:7]


def plain_search(rows: list[tuple]) -> set[tuple]:
    known = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and None not in vector and np.isfinite(vector).all():
            whole = np.floor(np.float32(vector).astype(float) * 256)
            known[i] = label, np.append(whole, np.zeros(6 - len(whole))).astype(int)
    found = set()
    for a in (i for i in known if i % 10 == 0):
        scores = {i: int(known[a][1] @ v) for i, (_, v) in known.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:5]:
            fits = [i for i in ranked if known[i][0] != known[a][0] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_negatives_equal_a_plain_search(spark, monkeypatch, small):
    """With small limits, the rows spread over many tasks, lists and steps."""
    if small:
        for name, value in (("ANCHORS_A_TASK", 20), ("ROWS_A_TASK", 60), ("CLUSTER", 4), ("STEP", 16), ("RANGES", 8)):
            monkeypatch.setattr(hn, name, value)
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = hn.mine(frame, F.col("vec_id") % 10 == 0).collect()
    want = plain_search(rows)
    assert len(got) == len(want) > 100
    assert set(map(tuple, got)) == want


def test_members_stop_where_the_bound_proves_the_rest_useless():
    """Two opposite groups: walks for one of them never reach the other, whose labels would fail to compare."""
    rng = np.random.default_rng(1)
    near, far = (np.round(rng.normal(m, 5, (300, 4))) for m in (100, -100))
    labels = np.array([0] * 300 + [math.nan] * 300)
    looked = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            looked.append(np.size(key))
            return np.asarray(super().__getitem__(key))

    rows = hn.Rows(np.arange(600), labels, np.vstack((near, far)).view(Watched))
    anchors = hn.Rows(np.arange(900, 910), np.zeros(10), near[:10])
    step, hn.STEP = hn.STEP, 50
    try:
        ranges = np.arange(10), np.full(10, -np.inf), np.full(10, np.inf)
        key, score, place = hn.walk(anchors, rows, np.full((1, 4), 0.5), *ranges, True, 3)
    finally:
        hn.STEP = step
    assert sum(looked) <= 300
    scores = near[:10] @ near.T
    assert np.array_equal(np.sort(score), np.sort(np.sort(scores, axis=1)[:, -3:].ravel()))


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.mine(empty, F.col("vec_id") % 10 == 0).count() == 0
