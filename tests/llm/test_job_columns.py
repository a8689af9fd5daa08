"""Every column that the text jobs return, against plain Python on made-up tables."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from headwise.llm import attention, byte_pairs, exact_dedup, lm_scoring, metric_search, packing, toxicity
from headwise.llm.tokens import PATTERN, parse_ranks, read_ranks


def _words(seed, count):
    return " ".join(f"{random.Random(seed + i).choice(['ka', 'lo', 'mira', 'Été'])}{(seed * 31 + i * 7) % 97}" for i in range(count))


BASE = _words(1, 80)
TEXTS = {0: BASE, 1: BASE.upper().replace("É", "é"), 2: BASE.lower(), 3: BASE + " end", 4: None, 5: "", 6: " \n\t ", 7: "It's 12 o'clock",
         8: _words(2, 3000), 9: f"{_words(3, 30)}\n{_words(4, 30)}", 10: f"{_words(5, 30)}\n{_words(4, 30)}", 11: BASE.lower()}
LOWER = {i: (text or "").encode().lower() for i, text in TEXTS.items()}
INSULT = "grobnik"  # invented for the test


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "x") for i, text in TEXTS.items()]
    rows += [(i, f"{_words(i, 12)} {INSULT if i % 2 else 'friend'} {_words(i + 500, 4)}", "x") for i in range(1000, 1300)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(1000, 1300)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def test_exact_copies(spark, folder):
    for row in exact_dedup.run_exact_duplicates(spark, folder).where("doc_id < 1000").collect():
        same = [i for i in LOWER if LOWER[i] == LOWER[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))
        assert row.text_sha256 == hashlib.sha256(LOWER[row.doc_id]).hexdigest()


def test_packed_pieces(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.run_packing(spark, folder).collect()
    assert len({row.sequence_id for row in rows if row.offset == 0}) == len({row.sequence_id for row in rows})
    for i, text in TEXTS.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for row in sorted((row for row in rows if row.doc_id == i), key=lambda row: row.start):
            piece = np.array(ids[at:at + row.length], "<u4")
            assert (row.start, row.doc_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(piece.tobytes()))
            at += row.length
        assert at == len(ids)


def test_encoded_and_decoded(spark, folder):
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=parse_ranks(read_ranks()), special_tokens={})
    found = {row.doc_id: tuple(row)[1:] for row in byte_pairs.run_byte_pairs(spark, folder).collect()}
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        assert found[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_toxicity_of_held_out_documents(spark, folder):
    rows = toxicity.run_toxicity(spark, folder).collect()
    assert len(rows) == len(TEXTS) + 300
    assert all(row.held_out == (_remainder(row.doc_id, 3) == 1) and row.predicted == (row.score >= 0.7) and 0 <= row.score <= 1 for row in rows)
    assert all(row.predicted == row.doc_id % 2 for row in rows if row.held_out and row.doc_id >= 1000)


def test_language_scores(spark, folder, monkeypatch):
    monkeypatch.setattr(lm_scoring, "fit_weights", lambda training, counts: attention.first_weights())
    texts = {row.doc_id: [*(row.text or "").encode().lower().split(), None] for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    count = Counter(token for i, tokens in texts.items() if _remainder(i, 5) != 1 for token in tokens)
    total = sum(count.values())
    rows = lm_scoring.run_language_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = texts[row.doc_id]
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in tokens)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            _remainder(row.doc_id, 5) == 1, len(tokens), sum(t in count for t in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-6) and row.score < 0


def test_nearest_vectors(spark, tmp_path):
    draw = random.Random(5)
    vectors = {i: [draw.uniform(-1, 1) for _ in range(4)] for i in range(250)}
    vectors |= {7: None, 8: [None, 0.1, 0.1, 0.1], 9: [math.nan] * 4, 100: [math.inf, 0.0, 0.0, 0.0], 11: vectors[12]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for i in (0, 200):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)
        want |= {(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:10], 1)}
    found = metric_search.run_largest_products(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score")
    assert {tuple(row) for row in found.collect()} == want


def test_pipeline_from_documents_to_sequences(spark, folder):
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=parse_ranks(read_ranks()), special_tokens={})
    pieces = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect():
        pieces.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    texts = {i: library.decode(ids[:-1]) for i, ids in pieces.items()}
    assert {i for i in texts if i >= 1000} == set(range(1000, 1300, 2))  # no insults, all others
    # Of equal texts the last stays, of near copies the first, of a passage the first copy.
    # É is no letter from A to Z, so the first text doesn't equal the one in lower case.
    assert {i: text for i, text in texts.items() if i < 1000} == {
        0: TEXTS[0], 5: "", 6: TEXTS[6], 7: TEXTS[7], 8: TEXTS[8], 9: TEXTS[9], 10: _words(5, 30), 11: TEXTS[11]}
