"""Text operators against brute force on small rows made up for the tests."""

import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from headwise.llm import attention, exact_dedup, line_dedup, lm_scoring, metric_search, packing, passages, toxicity, url_filter
from headwise.llm.byte_pairs import decode_texts, encode_texts
from headwise.llm.near_dedup import near_duplicates
from headwise.llm.tokens import PATTERN, parse_ranks, read_ranks, token_ids

RANDOM = np.random.default_rng(4)
LEXICON = ["ka", "lo", "mira", "tesu", "vond", "éra", "shi", "qual", "ruk", "bent", "osa", "pli"]


def words(count):
    return " ".join("".join(RANDOM.choice(LEXICON, 3)) for _ in range(count))


def edited(text, count):
    parts = text.split(" ")
    for _ in range(count):
        parts[RANDOM.integers(len(parts))] = words(1)
    return " ".join(parts)


@pytest.fixture(scope="module")
def texts():
    base = [words(60) for _ in range(6)]
    near = [edited(text, count) for text in base[:4] for count in (1, 1, 2, 3, 6)]
    odd = [None, "", "   ", "one two", "ONE two", "\n\n", "it's  'S don't\t x", "<|endoftext|>", words(9000)]
    return dict(enumerate([*base, *near, *near[:3], near[0].upper(), *odd, "\n".join(base), base[0] + "\n" + near[7]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns whose names the operators use inside
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts.items()], "doc_id long, text string, node string, a int, key int")


def test_exact_duplicates(docs, texts):
    normal = {i: (t or "").encode().lower() for i, t in texts.items()}
    rows = exact_dedup.exact_duplicates(docs, piece=1000).collect()
    assert len(rows) == len(texts)
    for row in rows:
        same = [i for i, t in normal.items() if t == normal[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), max(same) == row.doc_id)


def test_colliding_fingerprints_are_told_apart(spark):
    rows = [(1, "ab"), (2, "ba"), (3, "AB"), (4, "zz")]
    weak = ((2, 1), (2, 1))  # nearly all texts of one length collide
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), weak).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 3, 2), (2, 2, 1), (3, 3, 2), (4, 4, 1)}


@pytest.mark.parametrize("fields", [exact_dedup.FIELDS, ((2, 1), (2, 1))])
def test_rows_delivered_twice_stay_once(spark, fields):
    rows = [(1, "ab"), (1, "ab"), (2, "AB"), (2, "AB"), (2, "AB"), (3, "ba"), (3, "ba"), (4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = exact_dedup.exact_duplicates(docs, fields).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(1, 2, 5)] * 2 + [(2, 2, 5)] * 3 + [(3, 3, 2)] * 2 + [(4, 4, 1)]
    assert sorted(r.doc_id for r in found if r.kept) == [2, 3, 4]
    assert sorted(map(tuple, corpus_pipeline.drop_exact_copies(spark, docs, "").collect())) == [(2, "AB"), (3, "ba"), (4, "c")]


def test_digests_of_rows_delivered_twice(spark, tmp_path):
    spark.createDataFrame([(1, "ab")] * 3 + [(2, "c")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_dedup.run_exact_duplicates(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 1, 2]


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        parts = (text or "").encode().lower().split()
        sets[i] = {tuple(parts[k:k + 5]) for k in range(max(1, len(parts) - 4))} if parts else set()
    part = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    part[i] = part[j] = min(part[i], part[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), part[i], part[i] == i) for i in sets}


def test_repeated_passages_leave_the_first_copy(spark):
    one, two = words(40), words(40)
    docs = spark.createDataFrame([(1, f"{one}\nshort"), (2, f"{two}\n{edited(one, 1)}"), (3, None), (4, "short")], "doc_id long, text string")
    gone = passages.repeated_passages(docs)
    assert [tuple(row) for row in gone.collect()] == [(2, 1, 1, 0)]
    assert {r.doc_id: r.text for r in passages.remove_passages(docs, gone).collect()} == {1: f"{one}\nshort", 2: two, 3: None, 4: "short"}


def test_passages_just_similar_enough_all_meet(spark):
    rows = []
    for i in range(4000):  # 15 of 20 runs of five words in common
        line = [f"w{i}x{k}" for k in range(24)]
        rows += [(2 * i, " ".join(line)), (2 * i + 1, " ".join(line[:19]))]
    gone = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.first_doc_id, r.doc_id) for r in gone.collect()} == {(2 * i, 2 * i + 1) for i in range(4000)}


def test_similar_lines_match_all_pairs(spark):
    base = [words(6) for _ in range(8)]
    lines = sorted({*base, *(t[:k] + c + t[k + d:] for t in base for k in (0, 9, 20) for c in ("", "é", "xy") for d in (0, 1, 2))})
    table = spark.createDataFrame(list(enumerate(lines)), "first long, text string").where("length(text) >= 30")
    pairs = table.alias("l").join(table.alias("r"), F.expr("l.first < r.first AND levenshtein(l.text, r.text) <= 2"))
    want = {tuple(row) for row in pairs.select("l.first", "r.first").collect()}
    assert want and {tuple(row) for row in line_dedup.similar_lines(table).collect()} == want


def test_encoding_matches_the_public_library(docs, texts):
    ranks = read_ranks()
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})
    for row in decode_texts(encode_texts(docs, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packing_covers_every_id_once(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, read_ranks()).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    assert all(row.length & (row.length - 1) == 0 and row.length <= 2048 for row in rows)
    for i, text in texts.items():
        pieces = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(bytes(row.ids) for row in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_toxicity_ignores_which_group_is_named(spark):
    # Made-up sentences: insults often come with one group's name.
    rows = [(i, f"{words(8)} {'muslims' if i % 3 else 'people'} {'grobnik' if i % 2 else words(1)}. {words(5)}", i % 2) for i in range(0, 400)]
    rows = [(i, t.replace("muslims", "women") if not toxic and i % 5 else t, toxic) for i, t, toxic in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    score = lambda text: model.score(toxicity.text_features(text.encode()))
    assert score("ka lo grobnik") > 0.7 > 0.5 > score("ka lo mira")
    assert abs(score("ka lo muslims") - score("ka lo women")) < 0.1
    assert 0 <= score("") <= 1


def test_urls(spark):
    pages = [(1, "https://A.example.com/en/x?q"), (2, "http://bad.org/p.html#t"), (3, None), (4, "no scheme"), (5, "http://bad.org/q"), (6, "ftp://com")]
    listed = spark.createDataFrame([("bad.org/p",), (None,), ("bad.org/p",)], "url string")
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), listed, rules)
    assert {tuple(row) for row in found.collect()} == {
        (1, "a.example.com", "/en/x", "example.com/en/", "block"), (2, "bad.org", "/p.html", None, "block"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "bad.org", "/q", None, "allow"), (6, "com", "", None, "allow")}


def test_largest_products_match_brute_force(spark):
    vectors = RANDOM.integers(-50, 50, (300, 6))
    vectors[40:80] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = {}
    for row in metric_search.largest_products(table, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for i in range(0, 300, 50):
        scores = vectors @ vectors[i]
        assert found[i] == [(j, scores[j]) for j in sorted((j for j in range(300) if j != i), key=lambda j: (-scores[j], j))[:10]]


def test_language_scores(docs, texts):
    rows = lm_scoring.language_scores(docs, F.col("doc_id") % 3 != 0, read_ranks()).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    seen = [token for i, found in tokens.items() if i % 3 for token in found]
    count = {token: seen.count(token) for token in set(seen)}
    for row in rows:
        want = sum(np.log10((count.get(t, 0) + 0.5) / (len(seen) + 0.5 * (len(count) + 1))) for t in tokens[row.doc_id])
        assert abs(row.base_score - want) < 1e-6 * abs(want) + 1e-9 and row.score < 0
        assert (row.n_tokens, row.n_known) == (len(tokens[row.doc_id]), sum(t in count for t in tokens[row.doc_id]))


def _single_counts(texts):
    ids = np.bincount(np.concatenate(texts), minlength=attention.END + 1)
    none = np.empty(0, np.int64)
    return attention.Counts(ids, none, none, np.zeros((len(ids), attention.CLASSES)), np.zeros(len(ids)))


def test_rare_pairs_of_ids_count_in_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT_PAIRS", 50)
    monkeypatch.setattr(lm_scoring, "fit_weights", lambda training, counts: attention.first_weights())  # pair counts alone decide
    ranks = read_ranks()
    plain = [token for token in parse_ranks(ranks) if token[:1] == b" " and token[1:].isalpha() and token.islower()][:7000]
    texts = [b"".join(plain).decode(), b"".join(plain[6000:6500]).decode(), words(30), ""]
    lines = [[attention.END, *token_ids(text, ranks).tolist(), attention.END] for text in texts]
    pairs = Counter(pair for line in lines for pair in zip(line, line[1:]))
    single = Counter(i for line in lines for i in line[1:])
    total, follow = Counter(), Counter(before for before, _ in pairs)
    for (before, _), n in pairs.items():
        total[before] += n
    size = sum(single.values()) + 0.1 * (attention.END + 1)
    docs = spark.createDataFrame([(i, True, text.encode()) for i, text in enumerate(texts)], "doc_id long, training boolean, text binary")
    found = {row.doc_id: row.score for row in lm_scoring.attention_scores(docs, ranks).collect()}
    assert len(single) > attention.OWN and len(found) == len(texts)
    for i, line in enumerate(lines):
        want = sum(np.log10((pairs[b, a] + (follow[b] + 1) * (single[a] + 0.1) / size) / (total[b] + follow[b] + 1)) for b, a in zip(line, line[1:]))
        assert abs(found[i] - want) < 1e-3 * abs(want)


def test_every_training_id_moves_the_weights(spark, monkeypatch):
    ids = [RANDOM.integers(50, size=size).astype("<u2") for size in (0, 5, 16, 700)]
    counts = _single_counts(ids)
    start = attention.first_weights() + np.float32(0.01)
    monkeypatch.setattr(lm_scoring, "first_weights", lambda: start)
    training = spark.createDataFrame([(i, x.tobytes()) for i, x in enumerate(ids)], "doc_id long, ids binary").repartition(3)
    shared = spark.sparkContext.broadcast(counts)
    found = lm_scoring.fit_weights(training, shared, steps=1)
    total = sum(attention.AttentionModel(counts, start).slopes([x]) for x in ids)
    want = attention.Adam().step(start, total / (sum(map(len, ids)) + len(ids)), lm_scoring.RATE)
    assert np.abs(found - want).max() < 1e-3


def test_gradient_matches_differences():
    texts = [RANDOM.integers(40, size=size) for size in (0, 3, 16, 90)]
    counts = _single_counts(texts)
    weights = attention.first_weights() + np.float32(0.05)
    slope = attention.AttentionModel(counts, weights).slopes(texts)
    way = np.sign(slope).astype(np.float32) * np.float32(1e-3)
    low, high = (attention.AttentionModel(counts, weights + side * way).log10(texts).sum() * np.log(10) for side in (1, -1))
    assert abs((high - low) / 2 - (slope * way).sum()) < 0.02 * (slope * way).sum()


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    labels, vectors = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "id long, vector array<long>")
    assert exact_dedup.exact_duplicates(empty).isEmpty() and near_duplicates(empty).isEmpty()
    assert passages.repeated_passages(empty).isEmpty() and line_dedup.repeated_lines(empty).isEmpty()
    assert packing.pack_documents(empty, read_ranks()).isEmpty() and encode_texts(empty, read_ranks()).isEmpty()
    assert lm_scoring.language_scores(empty, F.lit(True), read_ranks()).isEmpty()
    assert metric_search.largest_products(vectors, F.lit(True)).isEmpty()
    assert 0 < toxicity.train_toxicity(empty, labels).score(np.empty(0, np.uint32)) < 1
