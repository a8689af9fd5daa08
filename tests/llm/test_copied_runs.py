"""Runs of words copied between texts, against a brute-force search."""

import random

from headwise.llm import passages
from headwise.llm.copied_runs import NEAR, RUN, copied_runs, without_runs

SCHEMA = "doc_id long, text string, word string, run string"  # the last two names clash with the operator's own


def _words(seed, count):
    return [f"w{x}" for x in random.Random(seed).choices(range(5000), k=count)]


def _shared(texts, size):
    """Pairs of texts with ``size`` words in a row in common."""
    runs = {i: {tuple(w[at:at + size]) for at in range(len(w) - size + 1)} for i, w in texts.items()}
    return {(i, j) for i in texts for j in texts if i < j and runs[i] & runs[j]}


def test_every_long_run_is_found_and_removed(spark):
    size, texts = RUN + NEAR - 1, {}
    for pair in range(12):  # copies of 20 to 64 words in the middle of other words
        copied = _words(100 + pair, 20 + 4 * pair)
        for side in range(2):
            i = 2 * pair + side
            texts[i] = _words(i, 7 * i) + copied + _words(50 + i, 90 - i)
    rows = [(i, " ".join(w).upper() if i % 4 else "\n".join(w), "x", None) for i, w in texts.items()]
    docs = spark.createDataFrame([*rows, (90, None, None, None), (91, "", "", ""), (92, "one two", "", "")], SCHEMA)
    found = copied_runs(docs)
    pairs = {(r.first_doc_id, r.doc_id) for r in found.collect()}
    assert _shared(texts, size) <= pairs <= _shared(texts, RUN)
    cut = {r.doc_id: r for r in passages.remove_runs(docs, found).collect()}
    assert len(cut) == 27 and cut[90].text is None and cut[91].text == "" and cut[92].text == "one two"
    assert not _shared({i: cut[i].text.lower().split() for i in texts}, size)
    assert all(cut[i].text == text for i, text, *_ in rows if i % 2 == 0)  # first copies stay whole


def test_overlapping_runs_go_as_one():
    text = " ".join(map(str, range(12)))
    assert without_runs(text, [2, 4], run=4) == "0 1 8 9 10 11"
    assert without_runs(text, [2, 6, 9], run=3) == "0 1 5 "
    assert without_runs(text, [0], run=12) == ""


def test_a_text_that_repeats_one_word_keeps_one_run(spark):
    docs = spark.createDataFrame([(1, "so " * 500, "", ""), (2, "so " * 100, "", "")], SCHEMA)
    cut = {r.doc_id: r.text.split() for r in passages.remove_runs(docs, copied_runs(docs)).collect()}
    assert len(cut[1]) < 2 * RUN and cut[2] == []


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeats(empty).isEmpty()
