"""The prefix trie against plain Python, over few and many shards."""

import hashlib

import pytest

from headwise.llm import prefix_trie as trie

ROOT_ONLY = hashlib.sha256(b"").hexdigest()


def expected(conversations):
    """Nodes of made-up conversations whose turns are one-word texts."""
    members = {}
    for conv, path in conversations.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    rows = []
    for path, convs in members.items():
        under = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in under), sum(p not in parents for p in under),
                     sum(len(members[p]) - 1 for p in under if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def turns_of(spark, conversations):
    rows = [(c, n, "user", word, "x", 7) for c, path in conversations.items() for n, word in enumerate(path)]
    schema = "conv_id long, turn long, role string, text string, path string, owner int"  # clashing names
    return spark.createDataFrame(rows, schema), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.fixture(scope="module")
def conversations():
    texts = {c: tuple("abc"[c // 3 ** d % 3] for d in range(c % 6)) for c in range(1, 200)}
    return texts | {c: ("a", "b", "c") for c in range(200, 400)}  # a large group of copies


@pytest.mark.parametrize("shard", [trie.SHARD, 40, 3])
def test_nodes_match_plain_python(spark, monkeypatch, conversations, shard):
    monkeypatch.setattr(trie, "SHARD", shard)
    monkeypatch.setattr(trie, "BATCH", 5)
    found = trie.prefix_trie(*turns_of(spark, conversations)).collect()
    assert sorted(map(tuple, found), key=str) == expected(conversations)


def test_nulls_empty_texts_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "hi  there"), (1, None, None, None), (2, None, "", ""), (2, 3, "user", "hi  there"), (2, 3, "user", "hi  there"),
            (None, 1, "user", "lost")]
    found = trie.prefix_trie(spark.createDataFrame(rows, schema)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_children, r.saved_tokens) for r in found] == [
        (1, 0, 2, 1, 2), (1, 1, 2, 1, 2), (1, 2, 2, 1, 2), (2, 3, 1, 0, 0)]
    assert trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0


def test_long_conversation(spark):
    path = tuple(str(n) for n in range(3000))
    found = trie.prefix_trie(*turns_of(spark, {5: path, 9: path[:2000] + ("other",)}))
    assert found.count() == 3002
    assert found.where("n_convs = 2").count() == 2001
