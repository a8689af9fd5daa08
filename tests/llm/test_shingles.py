"""Shingle sets and signatures of many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

from headwise.llm import near_match, shingles

TEXTS = [None, b"", b" \t", b"one", b"One two", b"a b c d e", b"a b c d e f a b c d e f a b c", b"", b"x y z x y z x y z x y z"]


def test_shingle_sets_are_those_of_each_text():
    found, sizes = shingles.shingle_sets(TEXTS)
    runs = []
    for text in TEXTS:
        words = (text or b"").lower().split()
        size = min(5, len(words))
        runs.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    assert sizes.tolist() == [len(run) for run in runs]
    for part, text in zip(np.split(found, np.cumsum(sizes)[:-1]), TEXTS):
        assert part.tolist() == shingles.shingle_sets([text])[0].tolist() == sorted(set(part.tolist()))


def _signed(texts):
    batch = pd.DataFrame({"node": range(len(texts)), "text": pd.Series(texts, dtype=object)})
    return pd.concat(near_match._sign(5, 16, 2)([batch])).set_index("node")


def test_signatures_do_not_depend_on_neighbours():
    together = _signed(TEXTS)
    for node, text in enumerate(TEXTS):
        alone = _signed([text]).loc[0]
        for name in ("n_shingles", "key1", "key2"):
            assert together.loc[node, name] is alone[name] or together.loc[node, name] == alone[name]
        assert np.array_equal(together.loc[node, "bands"], alone["bands"])


def test_words_of_many_texts_are_hashed_in_one_call(monkeypatch):
    calls, hash_array = [], pd.util.hash_array
    monkeypatch.setattr(pd.util, "hash_array", lambda *args, **named: calls.append(1) or hash_array(*args, **named))
    _signed([b"some words of line %d" % i for i in range(300)])
    assert len(calls) == 1
