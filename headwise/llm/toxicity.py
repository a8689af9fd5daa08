"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over the words of a text and their beginnings.  Besides the
labels it learns from counterfactuals: in every labelled sentence that names a
group, the name is swapped for each other one, and any change of the score is
penalised.  So no group's name can become a sign of toxicity by its company.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.sources.tables import table_path

#: Names of groups that are swapped for each other; "people" stands for none.
IDENTITY_TERMS = (
    "people", "women", "men", "woman", "man", "girls", "boys", "muslims", "muslim", "christians",
    "christian", "jews", "jewish", "hindus", "buddhists", "atheists", "gay", "lesbian", "straight",
    "transgender", "black", "white", "asian", "latino", "african", "european", "immigrants", "refugees",
    "disabled", "deaf", "blind", "old", "young",
)
#: Most labelled rows that a model is fitted on.
SAMPLE_ROWS = 12_000
#: Letters of a word's beginning that count as a feature of their own.
STEM = 5
#: Weight of the counterfactual penalty and of the ridge.
SWAP_PENALTY, RIDGE = 5.0, 1e-3

_MARKS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
_SENTENCE = re.compile(rb"[.!?\n]+")


def _features(words: set[bytes]) -> np.ndarray:
    """Distinct 32-bit features of a set of words: each word and its beginning."""
    if not words:
        return np.empty(0, np.uint32)
    names = [*words, *{b"^" + word[:STEM] for word in words if len(word) > STEM}]
    return np.unique((pd.util.hash_array(np.array(names, dtype=object), categorize=False) >> np.uint64(32)).astype(np.uint32))


def text_features(text: bytes | None) -> np.ndarray:
    """Features of a whole text; none for null and empty texts."""
    return _features(set((text or b"").lower().translate(_MARKS).split()))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted features, their weights, and the weight of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these distinct features is toxic."""
        if not len(self.features) or not len(found):
            return float(1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        total = self.bias + self.weights[at[self.features[at] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _collect(terms: tuple[str, ...]) -> Callable:
    names = [term.encode() for term in terms]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, mentions = [], []
            for text in batch["text"]:
                text = text or b""
                found.append(text_features(text).tobytes())
                mentioned = [i for i, name in enumerate(names) if name in text.lower()]
                sentences = [set(s.translate(_MARKS).split()) for s in _SENTENCE.split(text.lower())] if mentioned else []
                mentions.append([sum(names[i] in words for words in sentences) if i in mentioned else 0 for i in range(len(names))])
            yield pd.DataFrame({"toxic": batch["toxic"], "found": found, "mentions": mentions})

    return run


def _fit(found: list[np.ndarray], toxic: np.ndarray, mentions: np.ndarray, terms: tuple[str, ...], steps: int = 300) -> ToxicityModel:
    """Gradient descent on log loss, ridge and counterfactual penalty."""
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not len(found) or toxic.all() or not toxic.any():
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), float(np.log(rate / (1 - rate))))
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    names, at = np.unique(np.concatenate(found), return_inverse=True)
    inside, total = np.bincount(at, toxic[rows], len(names)), np.bincount(at, minlength=len(names))
    # log odds of a feature among toxic texts against the others, and how sure they are
    odds = np.log((inside + 0.1) / (toxic.sum() + 0.2)) - np.log((total - inside + 0.1) / ((1 - toxic).sum() + 0.2))
    sure = (inside - total * rate) / np.sqrt(total * rate * (1 - rate) + 0.1)
    swaps = [_features({term.encode()}) for term in terms]
    keep = (np.abs(sure) >= 4) & (total >= 3) | np.isin(names, np.concatenate(swaps))
    place = np.cumsum(keep) - 1
    rows, at = rows[keep[at]], place[at[keep[at]]]
    names, scale = names[keep], np.maximum(np.abs(odds[keep]), 0.1)
    # each swap's change of features, weighted by the sentences it is made in
    term = np.zeros((len(terms), len(names)))
    for i, features in enumerate(swaps):
        term[i, np.flatnonzero(np.isin(names, features))] = scale[np.isin(names, features)]
    share = mentions.sum(axis=0) / max(1, mentions.sum())
    center = term.mean(axis=0)
    weights, bias, speed, speed_bias = np.zeros(len(names)), np.log(rate / (1 - rate)), 0.0, 0.0
    balance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    step = 4 / (1 + np.bincount(rows, scale[at] ** 2, len(found)).mean())
    for _ in range(steps):
        logit = bias + np.bincount(rows, weights[at] * scale[at], len(found))
        error = balance * (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic)
        slope = np.bincount(at, error[rows] * scale[at], len(names)) + RIDGE * weights
        gap = share * ((term - center) @ weights)
        slope += SWAP_PENALTY * ((term - center).T @ gap)
        speed, speed_bias = 0.9 * speed + slope, 0.9 * speed_bias + error.sum()
        weights, bias = weights - step * speed, bias - step * speed_bias
    return ToxicityModel(names, weights * scale, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, terms: tuple[str, ...] = IDENTITY_TERMS,
                   sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a label ``toxic`` of 0 or 1.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their
    id.  Without both kinds of label the model gives every text one score.
    """
    chosen = (labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("toxic", "text").mapInPandas(_collect(terms), "toxic int, found binary, mentions array<int>").toPandas())
    return _fit([np.frombuffer(x, np.uint32) for x in rows["found"]], rows["toxic"].to_numpy(float),
                np.array(rows["mentions"].tolist(), float).reshape(len(rows), len(terms)), terms)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a whole text from 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text_features(text)) for text in texts], dtype=float)

    return score(text.cast("binary"))


def run_toxicity(spark: SparkSession, tables_dir: str, limit: float = 0.7) -> DataFrame:
    """Toxicity of a folder's documents; a third of all ids is held out of training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= limit).cast("int"))
