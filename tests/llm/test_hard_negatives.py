"""Hard negatives against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from headwise.llm import hard_negatives as hard

SCHEMA = "id long, label int, vector array<long>, tree int, place string"  # clashing names


def brute_force(rows, is_anchor):
    """Rows of the result by scoring all pairs."""
    rows = sorted({i: (i, label, v) for i, label, v in rows if label is not None and v is not None and None not in v}.values())
    found = []
    for i, label, vector in filter(lambda row: is_anchor(row[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in rows if j != i)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, n) for s, n, other in scored if other != label and 30 * -ps <= 100 * -s <= 90 * -ps]
            found += [(i, p, rank, n, -ps, -s) for rank, (s, n) in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    base = random.integers(-40, 41, (12, 8))
    vectors = np.vstack([random.integers(-40, 41, (500, 8)), *[b + random.integers(-2, 3, (30, 8)) for b in base], np.repeat(base[:2], 40, axis=0)])
    return [(i, int(random.integers(4)), v.tolist()) for i, v in enumerate(vectors[random.permutation(len(vectors))])]


@pytest.mark.parametrize("sizes", [(512, 16_384, 4096), (9, 30, 50)])
def test_matches_all_pairs(spark, monkeypatch, rows, sizes):
    for name, size in zip(("TREE", "PASS", "PIECE"), sizes):
        monkeypatch.setattr(hard, name, size)
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(3)
    found = hard.hard_negatives(frame, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, lambda i: i % 10 == 0)


def test_bounds_leave_most_scores_out():
    """Of anchors close together, all but the first look at few candidates."""
    looked = []

    class Counting(hard._Positives):
        def take(self, scores, ids):
            looked.append(len(scores))
            super().take(scores, ids)

    import pandas as pd
    random = np.random.default_rng(1)
    pack = lambda vectors: [v.astype(np.float32).tobytes() for v in vectors]
    anchors = pd.DataFrame({"tree": 0, "id": range(8), "label": 1, "vector": pack(100 + random.integers(0, 2, (8, 16)))})
    others = pd.DataFrame({"id": range(8, 1008), "label": 1, "vector": pack(random.integers(-100, 101, (1000, 16)))})
    others.loc[:9, "vector"] = pack(np.full((10, 16), 99))
    list(hard._search([hard._span(anchors)], lambda anchor: Counting(anchor, 5))(iter([others.iloc[:10], others.iloc[10:]])))
    assert sum(looked[9:]) < 0.1 * 8 * 990


def test_nulls_repeats_and_short_vectors(spark):
    rows = [(0, 1, [10, 0]), (0, 1, [10, 0]), (1, 1, [10]), (2, 2, [5, 1]), (3, 2, [9, 9]), (4, 2, None), (5, None, [5, 5]), (6, 2, [5, None]),
            (7, 2, [10, 0]), (None, 2, [5, 0]), (8, 2, [])]
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    found = hard.hard_negatives(frame, F.col("id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 3, 100, 90), (0, 1, 2, 2, 100, 50)]
    assert hard.hard_negatives(frame, F.col("id") == 99).count() == 0
    assert hard.hard_negatives(frame.limit(0), F.col("id") == 0).count() == 0
