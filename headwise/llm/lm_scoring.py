"""Log probabilities of texts under a word model and an attention model.

Counts of words, subword ids and neighbouring ids cover every training text,
and so do the attention weights: tasks sum the gradient over their texts, and
only the sums come together to move the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.attention import CLASSES, END, SIZE, Adam, AttentionModel, Counts, first_weights, frequency_classes
from headwise.llm.shingles import word_hashes
from headwise.llm.tokens import read_ranks, token_ids
from headwise.session import materialize, new_run_dir
from headwise.sources.tables import table_path

#: Steps of the fit and the length of the first; each training text counts in one step.
STEPS, RATE = 64, 0.1
#: Parts of a gradient that are summed apart.
PARTS = 16
#: Most frequent words and pairs of ids that travel to the tasks; others are
#: counted by a join.
FREQUENT_WORDS, FREQUENT_PAIRS = 300_000, 500_000
#: Ids whose followers are counted together.
BLOCK = 256
#: Texts handled at once inside a task.
SLICE = 200

Batches = Iterator[pd.DataFrame]


def _subwords(ranks: bytes) -> Callable:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            ids = [token_ids((text or b"").lower().decode(errors="replace"), ranks).astype("<u2").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "training": batch["training"], "ids": ids})

    return run


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *map(word_hashes, batch["text"])]), return_counts=True)
        yield pd.DataFrame({"word": words.view(np.int64), "n": counts})


def _count_pairs(batches: Batches) -> Batches:
    edge = np.array([END], np.int64)
    for batch in batches:
        for first in range(0, len(batch), SLICE * 10):
            texts = [np.frombuffer(ids, "<u2") for ids in batch["ids"][first:first + SLICE * 10]]
            line = np.concatenate([edge, *(part for text in texts for part in (text, edge))])
            pairs, counts = np.unique(line[:-1] << 16 | line[1:], return_counts=True)
            yield pd.DataFrame({"pair": pairs, "n": counts})


def _follow(kind: np.ndarray) -> Callable:
    """The previous id and the class of the id after it, for each pair."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            pair = batch["pair"].to_numpy(np.int64)
            yield pd.DataFrame({"place": (pair >> 16) * CLASSES + kind[pair & 0xFFFF], "n": batch["n"]})

    return run


def _pack_block(places: pd.DataFrame) -> pd.DataFrame:
    """How often each class follows the ids of a block, and how many ids do."""
    block = places["block"].iloc[0]
    place = places["place"].to_numpy(np.int64) - block * BLOCK * CLASSES
    classes = np.bincount(place, places["n"].to_numpy(float), BLOCK * CLASSES)
    followers = np.bincount(place // CLASSES, places["ids"].to_numpy(float), BLOCK)
    return pd.DataFrame({"block": [block], "classes": [classes.astype("<f4").tobytes()], "followers": [followers.astype("<f4").tobytes()]})


def _following(pairs: DataFrame, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both counts by previous id; 20 MB reach the driver, whatever the corpus.

    Pairs are added up by previous id and class first, so a block of frequent
    ids is no larger than any other.
    """
    places = (pairs.mapInPandas(_follow(kind), "place long, n long").groupBy("place")
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("ids")))
    blocks = (places.withColumn("block", F.floor(F.col("place") / (BLOCK * CLASSES))).groupBy("block")
              .applyInPandas(_pack_block, "block long, classes binary, followers binary").toPandas())
    classes = np.zeros((-(-(END + 1) // BLOCK), BLOCK * CLASSES), np.float32)
    followers = np.zeros((len(classes), BLOCK), np.float32)
    for block, found, ids in blocks.itertuples(index=False):
        classes[block], followers[block] = np.frombuffer(found, "<f4"), np.frombuffer(ids, "<f4")
    return classes.reshape(-1, CLASSES)[:END + 1], followers.ravel()[:END + 1]


def most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """Rows of the largest ``n``, at most ``most``; rows that count about alike come together or not at all.

    A table of at most some 500 sizes says where to stop, so only the wanted
    rows leave the tasks.
    """
    size = F.floor(F.log2("n") * 8)
    sizes = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("size")).toPandas()
    wanted = sizes["size"][sizes["rows"].cumsum() <= most]
    return counts.where(size >= int(wanted.min()) if len(wanted) else F.lit(False)).toPandas()


def _gains(counts: Broadcast) -> Callable:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield pd.DataFrame({"pair": batch["pair"], "gain": counts.value.gains(batch["pair"].to_numpy(np.int64), batch["n"].to_numpy(float))})

    return run


def _slopes(counts: Broadcast, weights: np.ndarray) -> Callable:
    """Sum the gradient over a task's texts; the last number says over how many ids."""

    def run(batches: Batches) -> Batches:
        model, total = AttentionModel(counts.value, weights), np.zeros(SIZE + 1)
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                texts = [np.frombuffer(ids, "<u2") for ids in batch["ids"][first:first + SLICE]]
                total[:-1] += model.slopes(texts)
                total[-1] += sum(map(len, texts)) + len(texts)
        if total[-1]:
            parts = [part.astype("<f4").tobytes() for part in np.array_split(total, PARTS)]
            yield pd.DataFrame({"part": range(PARTS), "slope": parts})

    return run


def _add(slopes: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(slope, "<f4").astype(float) for slope in slopes["slope"])
    return pd.DataFrame({"part": slopes["part"][:1], "slope": [total.tobytes()]})


def fit_weights(training: DataFrame, counts: Broadcast, steps: int = STEPS) -> np.ndarray:
    """Attention weights fitted on every id of ``training``, which has ``doc_id`` and ``ids``."""
    spark = training.sparkSession
    weights, adam = first_weights(), Adam()
    tasks = spark.sparkContext.defaultParallelism  # one gradient for each core
    path = new_run_dir(spark, "training-steps")  # each step reads its own share
    training.select("ids", F.pmod(F.xxhash64("doc_id"), F.lit(steps)).alias("step")).write.partitionBy("step").parquet(path)
    dealt = spark.read.schema("ids binary, step int").parquet(path)
    for step in range(steps):
        sums = (dealt.where(F.col("step") == step).select("ids").coalesce(tasks).mapInPandas(_slopes(counts, weights), "part int, slope binary")
                .groupBy("part").applyInPandas(_add, "part int, slope binary").toPandas().sort_values("part"))
        if len(sums):
            total = np.frombuffer(b"".join(sums["slope"]))
            weights = adam.step(weights, total[:-1] / total[-1], RATE * (1 - step / steps))
    return weights


def _score(counts: Broadcast, weights: np.ndarray, others: bool) -> Callable:
    """Score texts by the frequent pairs and, if wanted, list the other pairs."""

    def run(batches: Batches) -> Batches:
        model = AttentionModel(counts.value, weights)
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                part = batch.iloc[first:first + SLICE]
                texts = [np.frombuffer(ids, "<u2") for ids in part["ids"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": model.log10(texts),
                                    "others": [counts.value.others(text) if others else [] for text in texts]})

    return run


def _look_up(words: np.ndarray, counts: np.ndarray) -> Callable:
    """Sum what the frequent words contribute and list the other words."""
    weights = np.log10(counts + 0.5)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = word_hashes(text).view(np.int64)
                at = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
                known = words[at] == found if len(words) else np.zeros(len(found), bool)
                rows.append((doc_id, len(found) + 1, int(known.sum()), float(weights[at[known]].sum()), found[~known]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "frequent", "weight", "others"])

    return run


def word_scores(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its words, A-Z in lower case, and one end.  The score
    sums log10((c + 0.5) / (N + 0.5 (V + 1))) with a token's count c, all N
    and the V distinct tokens of the training texts.
    """
    training = texts.where("training")
    counts = materialize(training.select("text").mapInPandas(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = training.count()
    distinct, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = most_frequent(counts, FREQUENT_WORDS).sort_values("word")
    looked = materialize(texts.select("doc_id", "text").mapInPandas(
        _look_up(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(float)),
        "doc_id long, n_tokens long, frequent long, weight double, others array<long>"), "word-weights")
    rare = (looked.select("doc_id", F.explode("others").alias("word")).join(counts, "word").groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("rare"), F.sum(F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("gain")))
    score = (F.col("weight") + F.coalesce("gain", F.lit(0.0)) + F.size("others") * F.log10(F.lit(0.5)) + float(np.log10(ends + 0.5))
             - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1))))
    return looked.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("frequent") + F.coalesce("rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), score.alias("base_score"))


def attention_scores(texts: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``score``: log10 probability of the text and its end."""
    ids = materialize(texts.mapInPandas(_subwords(ranks), "doc_id long, training boolean, ids binary"), "subwords")
    training = ids.where("training")
    pairs = materialize(training.select("ids").mapInPandas(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pairs")
    single = pairs.groupBy(F.expr("pair & 65535").alias("id")).agg(F.sum("n").alias("n")).toPandas()
    frequent = most_frequent(pairs, FREQUENT_PAIRS).sort_values("pair")
    seen = np.bincount(single["id"].to_numpy(np.int64), single["n"].to_numpy(float), END + 1)
    classes, followers = _following(pairs, frequency_classes(seen))
    counts = texts.sparkSession.sparkContext.broadcast(Counts(
        seen, frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(float), classes, followers))
    weights, others = fit_weights(training, counts), followers.sum() > len(frequent)
    scored = ids.select("doc_id", "ids").mapInPandas(_score(counts, weights, others), "doc_id long, score double, others array<long>")
    if not others:
        return scored.drop("others")
    scored = materialize(scored, "pair-scores")
    rare = (scored.select("doc_id", F.explode("others").alias("pair")).join(pairs.mapInPandas(_gains(counts), "pair long, gain double"), "pair")
            .groupBy("doc_id").agg(F.sum("gain").alias("gain")))
    return scored.join(rare, "doc_id", "left").select("doc_id", (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def language_scores(docs: DataFrame, training: Column, ranks: bytes) -> DataFrame:
    """The columns of :func:`word_scores` and ``score`` for every row of ``docs``.

    ``training`` says which rows the counts and weights are learned from.
    Null texts count as empty: they hold the end alone.  ``doc_id`` must be
    unique.  Without training rows all words are equally likely.
    """
    texts = docs.select("doc_id", training.alias("training"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return word_scores(texts).join(attention_scores(texts, ranks), "doc_id")


def run_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of a folder's documents; a fifth of all ids is held out of training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_scores(docs, ~held_out, read_ranks())
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
