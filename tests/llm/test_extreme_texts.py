"""Very long words and runs of white space, encoded as the public library would."""

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from headwise.llm import byte_pairs, line_dedup
from headwise.llm.byte_pairs import decode_texts, encode_texts
from headwise.llm.lm_scoring import most_frequent
from headwise.llm.packing import pack_documents
from headwise.llm.tokens import PATTERN, parse_ranks, read_ranks, token_ids

MILLION = 1_000_000


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=parse_ranks(read_ranks()), special_tokens={})


def test_runs_of_white_space(library):
    random = np.random.default_rng(2)
    parts = ["a", "9", "'s", " ", "\n", "　", "\x1c", " " * 999, " " * 1000, "\t" * 1001, " \n" * 700]
    for _ in range(200):
        text = "".join(random.choice(parts, 7))
        assert token_ids(text, read_ranks()).tolist() == library.encode_ordinary(text)


def test_long_words_merge_as_short_ones(spark, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LONG", 8)
    letters = np.random.default_rng(3).choice(list("etaoinshré "), 20_000)
    words = byte_pairs.pa.array([word.encode() for word in "".join(letters).split(" ") if word], byte_pairs.pa.binary())
    ids, first, count = byte_pairs.RankMap(read_ranks()).fold(words)
    for word, start, size in zip(words.to_pylist(), first, count):
        assert ids[start:start + size].tolist() == library.encode_ordinary(word.decode())


def test_a_million_characters(spark, library):
    letters = "".join(np.random.default_rng(4).choice(list("etaoinshr"), MILLION))
    texts = {1: "a" + " " * MILLION + "b", 2: letters, 3: "=" * MILLION}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    ids = {r.doc_id: r for r in decode_texts(encode_texts(docs, read_ranks()), read_ranks()).collect()}
    assert all(ids[i].decoded == texts[i].encode() for i in texts)
    assert np.frombuffer(ids[2].ids, "<u4").tolist() == library.encode_ordinary(letters)
    assert pack_documents(docs, read_ranks()).count() > 0


def test_most_frequent_rows(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([900, 500, 40, 40, 7, 1, 1, 1])], "word long, n long")
    assert [sorted(most_frequent(counts, most)["n"]) for most in (0, 1, 3, 4, 8)] == [
        [], [900], [500, 900], [40, 40, 500, 900], [1, 1, 1, 7, 40, 40, 500, 900]]
    assert most_frequent(counts.limit(0), 5).empty


def test_lines_of_repeating_letters(spark):
    """Moved segments look alike here, so every way to meet is needed."""
    random = np.random.default_rng(6)
    lines = {"".join(random.choice(list("ab"), size)) for size in range(30, 34) for _ in range(12)}
    lines |= {t[:k] + t[k + 1:] for t in lines for k in (0, 9, 10, 11, 19, 20, 21)} | {t[:9] + "a" + t[9:20] + t[21:] for t in lines}
    table = spark.createDataFrame(list(enumerate(sorted(t for t in lines if len(t) >= 30))), "first long, text string")
    pairs = table.alias("l").join(table.alias("r"), F.expr("l.first < r.first AND levenshtein(l.text, r.text) <= 2"))
    want = {tuple(row) for row in pairs.select("l.first", "r.first").collect()}
    assert want and {tuple(row) for row in line_dedup.similar_lines(table).collect()} == want
