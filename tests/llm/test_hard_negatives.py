"""Hard negatives against a comparison of all pairs on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wharf.llm import hard_negatives as mining

VECTORS = "vec_id long, embedding array<float>, label int, v string, positive int, row_group int"


def literal(rows, anchors, positives=5, negatives=10):
    """All hard negatives by comparing every anchor with every row."""
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, av, al in known:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(av, v)), i, label) for i, v, label in known)
        for minus, positive, _ in [s for s in scored if s[2] == al and s[1] != a][:positives]:
            hard = [(i, -s) for s, i, label in scored if label != al and -30 * minus <= -100 * s <= -90 * minus]
            out += [(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(hard[:negatives], 1)]
    return out


@pytest.fixture
def made_up():
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.2) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(300):
        label = i % 4
        near = centres[label] if i % 3 else centres[(label + 1) % 4]
        vector = [float(np.float32(c + rng.gauss(0, 0.05))) for c in near]
        rows.append((i, centres[0] if i % 5 == 0 else vector, label))
    rows[7], rows[8] = (7, None, 1), (8, rows[8][1], None)
    rows[9], rows[10] = (9, [None] + rows[9][1][1:], 1), (10, [float("nan")] + rows[10][1][1:], 2)
    rows[11], rows[12], rows[13] = (11, [float("inf")] * 12, 3), (12, [0.5, -0.5], 0), (13, [], 1)
    return [(i, v if v is None else [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


@pytest.mark.parametrize("group_rows", [16_384, 40])
def test_negatives_equal_all_pairs(spark, made_up, monkeypatch, group_rows):
    monkeypatch.setattr(mining, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(mining, "_ROWS", 32 if group_rows == 40 else 8_192)
    vectors = spark.createDataFrame([(*r, "x", 1, 2) for r in made_up], VECTORS)
    found = sorted(map(tuple, mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    expected = sorted(literal(made_up, set(range(0, 300, 10))))
    assert found == expected and len(expected) > 500


def test_scores_are_exact():
    rng = np.random.default_rng(4)
    for largest in (3, 150, 5_000, mining.LARGEST):
        a, rows = rng.integers(-largest, largest + 1, (7, 50)), rng.integers(-largest, largest + 1, (23, 50))
        assert (mining.exact_scores(a, rows) == a @ rows.T).all()


def test_nothing_to_mine(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert mining.hard_negatives(nothing, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, "", 0, 0), (None, [1.0], 1, "", 0, 0), (1, [1.0], 2, "", 0, 0)], VECTORS)
    assert mining.hard_negatives(alone, F.col("vec_id") == 0).count() == 0
