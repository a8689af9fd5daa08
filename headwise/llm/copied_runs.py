"""Long runs of words that a text shares with an earlier one, wherever they stand.

Paragraphs are compared as wholes elsewhere.  A passage copied into the middle of
another paragraph, or across several short lines, is found here: of all runs of
RUN words, those with the least hash in some neighbourhood of NEAR runs are
compared, so two texts that share RUN + NEAR - 1 words in a row share one of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.crowds import join_crowded
from headwise.llm.shingles import JOIN, word_hashes
from headwise.session import materialize

#: Words of a run, a power of two, and runs of which one is chosen: 50 shared words never go unseen.
RUN, NEAR = 32, 19
#: Texts whose runs are hashed together.
SLICE = 500
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick``, a minimum or maximum, over every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def chosen_runs(texts: list[np.ndarray], run: int = RUN, near: int = NEAR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and hash of the chosen runs of texts given as word hashes."""
    sizes = np.array([len(text) for text in texts], np.int64)
    hashes = np.concatenate([*texts, np.zeros(run, np.uint64)])
    half, factor = 1, JOIN
    while half < run:
        hashes = hashes[:-half] * factor + hashes[half:]
        half, factor = half * 2, np.uint64(int(factor) ** 2 & int(_LAST))
    hashes = hashes[:sizes.sum()]
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = place + run <= sizes[text]
    order = np.where(whole, hashes, _LAST)
    edge = np.full(near - 1, _LAST)
    least = _slide(np.concatenate((edge, order, edge)), near, np.minimum)
    chosen = np.flatnonzero(whole & (_slide(least, near, np.maximum) == order))
    return text[chosen], place[chosen], hashes[chosen]


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(np.int64)
        for first in range(0, len(batch), SLICE):
            text, place, hashes = chosen_runs([word_hashes(x) for x in batch["text"][first:first + SLICE]])
            again = pd.DataFrame({"text": text, "run": hashes}).duplicated()
            yield pd.DataFrame({"run": hashes.view(np.int64), "doc_id": ids[first + text], "word": place, "again": again})


def copied_runs(docs: DataFrame) -> DataFrame:
    """Runs to remove: ``doc_id``, ``word``, the number of a run's first word from
    0, and ``first_doc_id``, the document that keeps the run.

    Runs are equal when their words are, A-Z in lower case; the first by
    document and word stays.  Null texts and those of fewer than RUN words have
    none.  Rows that repeat a document keep the same runs each.
    """
    runs = materialize(docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= 2 * RUN - 1)
                       .mapInPandas(_choose, "run long, doc_id long, word int, again boolean"), "runs")
    shared = materialize(runs.groupBy("run").agg(F.min("doc_id").alias("first_doc_id"), F.count(F.lit(1)).alias("copies"))
                         .where("copies > 1"), "shared-runs")
    return (join_crowded(runs, shared, ["run"], "copies", runs.count())
            .where("doc_id != first_doc_id OR again").select("doc_id", "word", "first_doc_id"))


def without_runs(text: str, words: list[int], run: int = RUN) -> str:
    """A text without the runs that start at the given words; overlapping ones go as one."""
    spans = [match.span() for match in _WORD.finditer(text)]
    kept, at, end = [], 0, -1
    for word in sorted(words):
        if word > end:
            kept.append(text[at:spans[word][0]])
        end = max(end, word + run)
        at = spans[end][0] if end < len(spans) else len(text)
    return "".join([*kept, text[at:]])


def cut_runs(texts: pd.Series, words: pd.Series) -> pd.Series:
    """Texts without the listed runs; null where no runs are listed."""
    return pd.Series([None if at is None or text is None else without_runs(text, list(at)) for text, at in zip(texts, words)], dtype=object)
