"""Hard negatives for contrastive training, bounded along spanning trees of anchors.

Near anchors are joined in spanning trees.  If an anchor scores s with a
candidate, its neighbour in the tree scores within the edge's length times the
candidate's norm of s.  So most scores are only bounded, and the exact ones are
computed where the bounds overlap what an anchor still looks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headwise.session import materialize

#: Anchors expected in a tree, most sampled centres that anchors are dealt to,
#: and anchors expected in one pass over the candidates, which are sent to every task.
TREE, CENTRES, PASS = 512, 1024, 16_384
#: Candidates whose bounds are held together.
PIECE = 4096
#: Room for rounding in bounds; scores themselves are exact.
ROOM = 1e-6
PACKED = "id long, label {label}, vector binary"


def _pack(length: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["vector"] = [np.pad(np.asarray(v, np.float32), (0, length - len(v))).tobytes() for v in batch["vector"]]
            yield batch

    return run


def _unpack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float32).reshape(len(column), -1).astype(float)


def _nearest(centres: np.ndarray) -> Callable:
    def run(column: pd.Series) -> pd.Series:
        return pd.Series(((centres ** 2).sum(axis=1) - 2 * _unpack(column) @ centres.T).argmin(axis=1) if len(column) else [], dtype="int64")

    return run


def _span(anchors: pd.DataFrame) -> pd.DataFrame:
    """Minimum spanning tree of one group: anchors in an order in which parents come first."""
    anchors = anchors.sort_values("id", ignore_index=True)
    vectors = _unpack(anchors["vector"])
    order, parents, edges = [], [], []
    near, parent = np.full(len(vectors), np.inf), np.full(len(vectors), -1)
    place = np.full(len(vectors), -1)
    for number in range(len(vectors)):
        chosen = int(np.where(place < 0, near, np.inf).argmin()) if number else 0
        place[chosen] = number
        order.append(chosen)
        parents.append(place[parent[chosen]] if number else -1)
        edges.append(near[chosen] if number else 0.0)
        apart = np.sqrt(((vectors - vectors[chosen]) ** 2).sum(axis=1))
        closer = apart < near
        near[closer], parent[closer] = apart[closer], chosen
    return anchors.iloc[order].assign(place=range(len(order)), parent=parents, edge=edges)[["tree", "place", "parent", "edge", "id", "label", "vector"]]


class _Best:
    """The ``count`` best scores seen so far, ties to the smaller id."""

    __slots__ = ("count", "scores", "ids")

    def __init__(self, count: int):
        self.count, self.scores, self.ids = count, np.empty(0), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        return self.scores[-1] if len(self.scores) == self.count else -np.inf

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
            best = np.lexsort((ids, -scores))[:self.count]
            self.scores, self.ids = scores[best], ids[best]


class _Positives:
    """What an anchor looks for first: the best other rows of its label."""

    def __init__(self, anchor, count: int):
        self.anchor, self.best = anchor, _Best(count)

    def possible(self, same: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return same & (high >= self.best.least)

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.best.least) & (ids != self.anchor.id)
        self.best.add(scores[fits], ids[fits])

    def rows(self) -> list[tuple]:
        return [(self.anchor.id, i, None, s, None) for s, i in zip(self.best.scores, self.best.ids)]


class _Negatives:
    """What it looks for then: rows of other labels within a window below each positive."""

    def __init__(self, anchor, positives: list[tuple[int, int]], count: int, window: tuple[int, int]):
        self.anchor = anchor
        self.sought = [(i, s, window[0] * s / 100, window[1] * s / 100, _Best(count)) for i, s in positives]

    def possible(self, same: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if not self.sought:
            return np.zeros(len(same), bool)
        bottom = min(max(least, best.least) for _, _, least, _, best in self.sought)
        return ~same & (high >= bottom - ROOM) & (low <= max(most for *_, most, _ in self.sought) + ROOM)

    def take(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for _, _, least, most, best in self.sought:
            # A hundredth of a whole number is off by far less than the step to the next score.
            fits = (scores >= max(least - ROOM, best.least)) & (scores <= most + ROOM)
            best.add(scores[fits], ids[fits])

    def rows(self) -> list[tuple]:
        return [(self.anchor.id, i, n, s, score) for i, s, _, _, best in self.sought for score, n in zip(best.scores, best.ids)]


def _search(trees: list[pd.DataFrame], seeker: Callable) -> Callable:
    """Let every anchor of some trees look through all candidates of a task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = [(list(tree.itertuples()), _unpack(tree["vector"])) for tree in trees]
        seekers = [[seeker(anchor) for anchor in anchors] for anchors, _ in groups]
        for batch in batches:
            for start in range(0, len(batch), PIECE):
                piece = batch.iloc[start:start + PIECE]
                ids, labels, vectors = piece["id"].to_numpy(), piece["label"].to_numpy(), _unpack(piece["vector"])
                norms = np.sqrt((vectors ** 2).sum(axis=1))
                for (anchors, centres), looking in zip(groups, seekers):
                    low, high = np.empty((len(anchors), len(piece))), np.empty((len(anchors), len(piece)))
                    for k, (anchor, looks) in enumerate(zip(anchors, looking)):
                        same = labels == anchor.label
                        if anchor.parent < 0:
                            likely = np.ones(len(piece), bool)
                        else:
                            room = anchor.edge * norms * (1 + 1e-9) + ROOM
                            low[k], high[k] = low[anchor.parent] - room, high[anchor.parent] + room
                            likely = looks.possible(same, low[k], high[k])
                        if 2 * likely.sum() > len(piece):  # then the rest costs less than to leave it out
                            scores = low[k] = high[k] = vectors @ centres[k]
                            chosen = np.flatnonzero(looks.possible(same, scores, scores))
                            scores = scores[chosen]
                        else:
                            chosen = np.flatnonzero(likely)
                            scores = low[k, chosen] = high[k, chosen] = vectors[chosen] @ centres[k]
                        looks.take(scores, ids[chosen])
        rows = [row for looking in seekers for looks in looking for row in looks.rows()]
        yield pd.DataFrame(rows, columns=["anchor_id", "other", "negative_id", "positive_score", "negative_score"]).astype("Int64")

    return run


def _first(found: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hardest negatives for each anchor and each of its positives.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers
    below 2**20 in size; ``anchors`` says which rows are anchors.  A score is an
    inner product; higher scores come first, ties by smaller id.  An anchor's
    positives are its first ``positives`` other rows of the same label.  Of the
    rows of other labels that score between ``window`` percent of the positive's
    score, both ends included, the first ``negatives`` are returned:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null id, label, vector or component take no part.  Of several
    rows with one id, the one with the smallest label and vector counts.
    Shorter vectors count as filled up with zeros.  An anchor without positives,
    or whose windows are empty, has no rows.
    """
    spark = rows.sparkSession
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                        & ~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(False)))
    single = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    length = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = PACKED.format(label=rows.schema["label"].dataType.simpleString())
    packed = materialize(single.mapInPandas(_pack(length), schema), "candidates")
    chosen = packed.where(anchors)
    count = chosen.count()
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    if not count:
        return result

    # Near anchors share a tree; one around a crowded centre is split by a hash.
    wanted = min(CENTRES, -(-count // TREE))
    share = F.pmod(F.xxhash64("id"), F.lit(max(1, count // (2 * wanted)))) == 0
    drawn = chosen.where(share).select("vector").limit(wanted).toPandas() if wanted > 1 else pd.DataFrame()
    centres = _unpack(drawn["vector"]) if len(drawn) else np.zeros((1, length))
    dealt = materialize(chosen.withColumn("centre", F.pandas_udf(_nearest(centres), "long")("vector")), "anchors")
    parts = F.broadcast(dealt.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / TREE).alias("parts")))  # a row for each centre
    tree = (F.col("centre") * F.lit(1 << 32) + F.pmod(F.xxhash64("id"), "parts")).alias("tree")
    trees = materialize(dealt.join(parts, "centre").select(tree, "id", "label", "vector").groupBy("tree").applyInPandas(
        _span, f"tree long, place long, parent long, edge double, {schema}"), "anchor-trees")

    passes = -(-count // PASS)
    slices = []
    for number in range(passes):
        taken = trees.where(F.pmod(F.xxhash64("tree"), F.lit(passes)) == number).toPandas()  # about PASS anchors
        groups = [group.sort_values("place") for _, group in taken.groupby("tree")]
        found = "anchor_id long, other long, negative_id long, positive_score long, negative_score long"
        best = packed.mapInPandas(_search(groups, lambda anchor: _Positives(anchor, positives)), found)
        near = _first(best, ["anchor_id"], "positive_score", "other", positives).select("anchor_id", "other", "positive_score").toPandas()
        known = {anchor: list(zip(rows["other"], rows["positive_score"])) for anchor, rows in near.groupby("anchor_id")}
        seek = lambda anchor, known=known: _Negatives(anchor, known.get(anchor.id, []), negatives, window)
        best = packed.mapInPandas(_search(groups, seek), found)
        slices.append(materialize(_first(best, ["anchor_id", "other"], "negative_score", "negative_id", negatives).select(
            "anchor_id", F.col("other").alias("positive_id"), "rank", "negative_id", "positive_score", "negative_score"), "hard-negatives"))
    return reduce(DataFrame.unionByName, slices)
