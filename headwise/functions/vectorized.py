"""Pandas-side helpers run inside Spark tasks (Arrow batches).

Spark ships this module's functions to the Python workers by value, so the
package need not be installed on executors.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _kmeans_pp(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ seeding: spread the first centres by squared distance."""
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.asarray(centers)[None]) ** 2).sum(-1), axis=1)
        total = d2.sum()
        if total <= 0:
            break
        centers.append(x[rng.choice(len(x), p=d2 / total)])
    return np.asarray(centers)


def lloyd(x: np.ndarray, k: int, seed: int = 42) -> np.ndarray:
    """Labels of a converged Lloyd run from k-means++ seeds.

    Stops when no point changes cluster, so every point ends nearest to its
    own cluster's mean.  Empty clusters are dropped and labels renumbered
    0..m-1 in label order.
    """
    n = len(x)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    if k <= 1:
        return np.zeros(n, dtype=np.int32)
    rng = np.random.default_rng(seed)
    centers = _kmeans_pp(x, min(k, n), rng)
    labels = np.argmin(((x[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)
    while True:
        present = np.unique(labels)
        centers = np.stack([x[labels == c].mean(axis=0) for c in present])
        d = ((x[:, None, :] - centers[None]) ** 2).sum(-1)
        current = np.searchsorted(present, labels)
        best = np.argmin(d, axis=1)
        keep = d[np.arange(n), current] <= d[np.arange(n), best]
        new = np.where(keep, current, best)
        if np.array_equal(new, current):
            break
        labels = present[new]
    _, dense = np.unique(labels, return_inverse=True)
    return dense.astype(np.int32)



def kmeans_fitter(width: int, seed: int):
    """Pandas function: label the points of each row by ``lloyd``.

    A row holds one group: its points' features, ``width`` for each point in
    turn, and the number of clusters.
    """
    def fit(features: pd.Series, k: pd.Series) -> pd.Series:
        groups = [np.asarray(x, dtype="float64").reshape(-1, width) for x in features]
        return pd.Series([lloyd(np.where(np.isnan(x), 0.0, x), int(c), seed) for x, c in zip(groups, k)], dtype="object")
    return fit


def canonical_names(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, inner runs made one space."""
    return names.map(lambda s: None if s is None else
                     " ".join(unicodedata.normalize("NFC", s).split()))
