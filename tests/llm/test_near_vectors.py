"""Near-duplicate vectors against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from headwise.llm import near_vectors as near

SCHEMA = "vec_id long, embedding array<float>, label int, node int, vector string"  # clashing names


def brute_force(rows, threshold=0.98):
    """(links, component) of each id by all pairs."""
    usable = [(i, np.array(v, float), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)]
    links, parent = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for label in {r[2] for r in usable}:
        ids, vectors = zip(*[(i, v) for i, v, other in usable if other == label])
        unit = np.stack([v / np.linalg.norm(v) for v in vectors])
        for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= threshold, 1))):
            links[ids[a]] += 1
            links[ids[b]] += 1
            low, high = sorted((find(ids[a]), find(ids[b])))
            parent[high] = low
    return {i: (links[i], find(i)) for i in links}


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    base = random.normal(size=(500, 32)).astype(np.float32)
    vectors = [*base]
    for i in range(60):  # near copies, some of them near the threshold
        noise = random.normal(size=(1 + i % 9, 32)) * np.linalg.norm(base[i]) / np.sqrt(32) * (0.05 + 0.15 * (i % 3) / 2)
        vectors += [*(base[i] + noise).astype(np.float32)]
    vectors += [base[70] + (random.normal(size=32) * 0.05).astype(np.float32) for _ in range(400)] + [base[80]] * 300 + [base[90] * 3]
    order = random.permutation(len(vectors))
    return [(int(i), vectors[k].tolist(), 1 if k % 500 in (70, 80, 90) or k > 560 else int(k % 3)) for i, k in enumerate(order)]


def compare(spark, rows):
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    found = {r.vec_id: r for r in near.near_vectors(frame).collect()}
    assert len(found) == len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    return {i: (r.n_links, r.component_id) for i, r in found.items()}


@pytest.mark.parametrize("lists,block", [(near.LIST, near.BLOCK), (100, 64)])
def test_matches_brute_force(spark, monkeypatch, rows, lists, block):
    monkeypatch.setattr(near, "LIST", lists)
    monkeypatch.setattr(near, "BLOCK", block)
    found, wanted = compare(spark, rows), brute_force(rows)
    assert all(found[i][0] <= wanted[i][0] for i in wanted)  # none below the threshold
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in wanted.values())
    assert np.mean([found[i][1] == wanted[i][1] for i in wanted]) > 0.99


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1),
            (7, [0.0, 0.0], 1), (8, [1.0, None], 1), (9, [1.0, float("nan")], 1), (10, [float("inf"), 0.0], 1), (11, [1.0], 1), (12, [0.0, 0.0], 1)]
    found = compare(spark, rows)
    assert {i: found[i] for i in (1, 2, 11)} == {1: (2, 1), 2: (2, 1), 11: (2, 1)}  # a short vector is filled up
    assert all(found[i] == (0, i) for i in found if i not in (1, 2, 11))


def test_no_vectors(spark):
    assert near.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert compare(spark, [(1, None, 1)]) == {1: (0, 1)}
