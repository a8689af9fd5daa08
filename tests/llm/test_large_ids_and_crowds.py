"""Document ids of 64 bits, crowded keys and clashing column names; the texts are made up."""

import random

import pytest

from headwise.llm import copied_runs, graph, line_dedup, near_match, passages
from headwise.llm.exact_dedup import exact_duplicates
from headwise.llm.numbering import small_ids

IDS = [-(1 << 63), -(1 << 40), -3, 5, 1 << 39, (1 << 63) - 1]


def _line(seed, count=40):
    return " ".join(f"w{x}" for x in random.Random(seed).choices(range(5000), k=count))


def _table(spark, texts, ids=IDS):
    return spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3)


TEXTS = [_line(1), f"{_line(2)}\n{_line(1)}", None, f"short\n{_line(2)}", "", f"{_line(3)}\n{_line(2)}"]


def test_ids_are_numbered_in_order(spark):
    docs, numbers = small_ids(_table(spark, [*TEXTS, "again"], [*IDS, IDS[0]]))
    assert {r.doc_id: r.number for r in numbers.collect()} == {x: i for i, x in enumerate(IDS)}
    assert sorted(r.doc_id for r in docs.collect()) == [0, *range(6)]
    assert small_ids(_table(spark, TEXTS, range(6)))[1] is None


@pytest.mark.parametrize("repeats", [passages.repeated_passages, line_dedup.repeated_lines])
def test_repeats_under_any_ids(spark, repeats):
    small = {(IDS[r[0]], r[1], IDS[r[2]], r[3]) for r in repeats(_table(spark, TEXTS, range(6))).collect()}
    assert small == {(IDS[1], 1, IDS[0], 0), (IDS[3], 1, IDS[1], 0), (IDS[5], 1, IDS[1], 0)}
    assert {tuple(r) for r in repeats(_table(spark, TEXTS)).collect()} == small


def test_runs_under_any_ids_and_in_rows_delivered_twice(spark):
    copied = _line(9, 60)
    docs = _table(spark, [f"a {copied} {copied}", f"b c {copied}", f"b c {copied}", None], [IDS[0], IDS[5], IDS[5], 0])
    found = {tuple(r) for r in copied_runs.copied_runs(docs).collect()}
    assert {(r[0], r[2]) for r in found} == {(IDS[0], IDS[0]), (IDS[5], IDS[0])}
    assert min(word for doc, word, _ in found if doc == IDS[0]) > 60 - copied_runs.NEAR  # the first copy stays


def test_columns_named_like_the_operators_own(spark):
    rows = [(i, text, "kept", i, "x.y") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string, row long, `a.b` string")
    cut = passages.remove_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [
        (0, TEXTS[0], "kept", 0, "x.y"), (1, _line(2), "kept", 1, "x.y"), (2, None, "kept", 2, "x.y"),
        (3, "short", "kept", 3, "x.y"), (4, "", "kept", 4, "x.y"), (5, _line(3), "kept", 5, "x.y")]


def test_crowded_bucket_compares_all_blocks(spark, monkeypatch):
    # Every text shares one sentence, so they meet; pairs of them are near copies.
    monkeypatch.setattr(near_match, "BLOCK", 4)
    monkeypatch.setattr(near_match, "STRIP", 2)
    common, texts = _line(0, 30), []
    for i in range(60):
        own = _line(100 + i, 22)
        texts += [f"{common} {own}", f"{common} {own} end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    found = {r.node: r.component for r in near_match.near_groups(docs, bands=8, rows=1).collect()}
    assert found == {i: i - i % 2 for i in range(120)}


@pytest.mark.parametrize("one_task", [0, graph.ONE_TASK])
def test_crowded_node(spark, monkeypatch, one_task):
    monkeypatch.setattr(graph, "ONE_TASK", one_task)
    star = spark.createDataFrame([(5000, i) for i in range(3000)] + [(7000 + i, 7001 + i) for i in range(9)], "a long, b long")
    found = {r.node: r.component for r in graph.components(star).collect()}
    assert found == {**{i: 0 for i in range(3000)}, 5000: 0, **{7000 + i: 7000 for i in range(10)}}


def test_crowded_text(spark):
    docs = spark.createDataFrame([(i, "same" if i % 3 else f"own {i}") for i in range(3000)], "doc_id long, text string")
    rows = exact_duplicates(docs).collect()
    assert len(rows) == 3000
    assert all((r.keep_id, r.group_size) == ((2999, 2000) if r.doc_id % 3 else (r.doc_id, 1)) for r in rows)
