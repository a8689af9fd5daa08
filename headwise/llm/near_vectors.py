"""Near-duplicate vectors by product quantisation.

Vectors of one length are links if they lie close enough together.  A coarse
quantiser, one set of centres for each half of the components, deals every
vector to an inverted list, which keeps a short code of what the centres leave
over.  A vector also visits the lists whose border it lies near.  There, tables
of distances to the code words give its distance to each entry, short by no more
than the entry's own coding error; so the tables leave no link out, and exact
cosines decide on the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.crowds import join_crowded
from headwise.llm.graph import components
from headwise.llm.metric_search import usable_vector
from headwise.session import materialize
from headwise.sources.tables import table_path

#: Vectors that centres and code words are fitted on, by a hash of their ids.
SAMPLE = 16_384
#: Vectors expected in an inverted list, and most centres of a half.
LIST, CENTRES = 2048, 1024
#: Components that share a code word, and code words to choose from.
WIDTH, WORDS = 8, 256
#: Most rows of a block; a crowded list is compared by pairs of blocks.
BLOCK = 1024
#: How far beyond its list's border a link is looked for, in standard deviations
#: of a linked vector's offset in a random direction.
PROBE = 4.0
#: Room for rounding in single precision.
ROOM = 1e-4


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of two arrays."""
    return np.maximum(0, (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * left @ right.T)


def _means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means, the same for the same points."""
    centres = points[np.random.default_rng(7).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        near = _squares(points, centres).argmin(axis=1)
        sizes = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, column, len(centres)) for column in points.T], axis=1) if points.shape[1] else centres
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Centres of both halves, and code words of what they leave over, by run of components."""

    halves: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, centres: int) -> Quantiser:
        cut = sample.shape[1] // 2
        halves = [_means(part, centres) for part in (sample[:, :cut], sample[:, cut:])]
        rest = sample - np.hstack([half[_squares(part, half).argmin(axis=1)] for part, half in zip((sample[:, :cut], sample[:, cut:]), halves)])
        return cls(halves, [_means(rest[:, start:start + WIDTH], WORDS) for start in range(0, rest.shape[1], WIDTH)])

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.halves[0].shape[1]
        return vectors[:, :cut], vectors[:, cut:]

    def centre(self, cell: np.ndarray) -> np.ndarray:
        return np.hstack([self.halves[0][cell // len(self.halves[1])], self.halves[1][cell % len(self.halves[1])]])

    def cells(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own list, then rows and lists of the others within ``reach`` of it."""
        found = []
        for part, half in zip(self.split(vectors), self.halves):
            squares = _squares(part, half)
            own = squares.argmin(axis=1)
            apart = np.sqrt(_squares(half, half))[own]
            border = np.divide(squares - squares[np.arange(len(part)), own][:, None], 2 * apart, out=np.zeros_like(squares), where=apart > 0)
            rows, codes = np.nonzero(border <= reach)
            found.append((own, pd.DataFrame({"row": rows, "code": codes, "far": border[rows, codes] ** 2})))
        (first, left), (second, right) = found
        both = left.merge(right, on="row")
        both = both[both["far_x"] + both["far_y"] <= reach ** 2]
        return first * len(self.halves[1]) + second, both["row"].to_numpy(), (both["code_x"] * len(self.halves[1]) + both["code_y"]).to_numpy()

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code words of what the centres leave over, and how far these are off."""
        codes, error = np.empty((len(rest), len(self.words)), np.uint8), np.zeros(len(rest))
        for i, words in enumerate(self.words):
            squares = _squares(rest[:, i * WIDTH:(i + 1) * WIDTH], words)
            codes[:, i] = squares.argmin(axis=1)
            error += squares[np.arange(len(rest)), codes[:, i]]
        return codes, np.sqrt(error)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every row of ``rest`` to every coded entry, by table lookup."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for i, words in enumerate(self.words):
            total += _squares(rest[:, i * WIDTH:(i + 1) * WIDTH], words).astype(np.float32)[:, codes[:, i]]
        return np.sqrt(total)


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(float)
    vectors /= np.abs(vectors).max(axis=1)[:, None]  # so that squares neither overflow nor vanish
    return vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None]


def _deal(quantiser: Quantiser, reach: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector in its own list with its code, and as a visitor in later lists."""
        for batch in batches:
            if not len(batch):
                continue
            vectors = _unit(batch["vector"])
            own, rows, cells = quantiser.cells(vectors, reach)
            codes, errors = quantiser.encode(vectors - quantiser.centre(own))
            stored = pd.Series([v.tobytes() for v in vectors])
            home = pd.DataFrame({"node": batch["node"].to_numpy(), "copies": batch["copies"].to_numpy(), "label": batch["label"].to_numpy(),
                                 "cell": own, "vector": stored, "code": [c.tobytes() for c in codes], "error": errors})
            later = cells > own[rows]
            yield pd.concat([home, home.iloc[rows[later]].assign(cell=cells[later], code=None, error=None)])

    return run


def _roots(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Smallest node that each row reaches by a symmetric table of links."""
    roots, left = nodes.copy(), linked.any(axis=1)
    for start in np.argsort(nodes, kind="stable"):
        if not left[start]:
            continue
        left[start] = False
        edge = np.array([start])
        while len(edge):
            roots[edge] = nodes[start]
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
    return roots


def _compare(quantiser: Quantiser, threshold: float) -> Callable:
    span = np.sqrt(max(0.0, 2 - 2 * threshold))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links among one or two blocks of one list, by row: their number and a root."""
        nodes, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        vectors = np.frombuffer(b"".join(rows["vector"]), float).reshape(len(rows), -1)
        home = np.flatnonzero(rows["code"].notna())
        linked = np.zeros((len(rows), len(rows)), bool)
        if len(home):
            codes = np.frombuffer(b"".join(rows["code"].iloc[home]), np.uint8).reshape(len(home), -1)
            limit = (span + ROOM + rows["error"].to_numpy(float)[home]).astype(np.float32)
            rest = vectors - quantiser.centre(rows["cell"].to_numpy()[:1])
            # Home rows meet once; blocks of one side were compared elsewhere.
            side, at_home = rows["side"].to_numpy(), rows["code"].notna().to_numpy()
            two = side.min() != side.max()
            for start in range(0, len(rows), 256):
                part = slice(start, start + 256)
                likely = quantiser.distances(rest[part], codes) <= limit
                likely &= ~at_home[part, None] | (nodes[part, None] > nodes[home])
                if two:
                    likely &= side[part, None] != side[home]
                across, down = np.flatnonzero(likely.any(axis=0)), np.flatnonzero(likely.any(axis=1))
                if len(down):
                    close = vectors[part][down] @ vectors[home[across]].T >= threshold
                    linked[np.ix_(start + down, home[across])] = close & likely[np.ix_(down, across)]
        linked |= linked.T
        found = linked.any(axis=1)
        return pd.DataFrame({"node": nodes, "links": linked @ copies, "root": _roots(linked, nodes)})[found]

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` has ``vec_id`` (unique long), ``label`` and ``embedding``.  Two
    vectors of one label are linked if their cosine is ``threshold`` or more;
    those just beyond the lists searched may be missed.  ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links, and ``kept`` marks that vector.  A vector that is null,
    empty or zero, holds a null or non-finite component, or has no label, links
    with nothing.  Shorter vectors count as filled up with zeros.

    Equal vectors are one node with a count, so copies never meet in pairs.
    """
    usable = vectors.where(F.col("label").isNotNull() & usable_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    usable = usable.select("vec_id", "label", "embedding")
    total, longest = usable.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not total:
        return alone
    filled = F.concat("embedding", F.array_repeat(F.lit(0).cast(usable.schema["embedding"].dataType.elementType), longest - F.size("embedding")))
    usable = usable.select("vec_id", "label", filled.alias("vector"))
    classes = materialize(usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    count = classes.count()
    drawn = classes.where(F.pmod(F.xxhash64("node"), F.lit(max(1, count // SAMPLE))) == 0).select("vector").limit(2 * SAMPLE).toPandas()
    if not len(drawn):
        drawn = classes.select("vector").limit(1).toPandas()
    quantiser = Quantiser.fit(_unit(drawn["vector"]), min(CENTRES, int(np.ceil(np.sqrt(count / LIST)))))
    reach = min(1.0, PROBE / np.sqrt(longest)) * np.sqrt(max(0.0, 2 - 2 * threshold))
    label = classes.schema["label"].dataType.simpleString()
    dealt = materialize(classes.mapInPandas(
        _deal(quantiser, reach), f"node long, copies long, label {label}, cell long, vector binary, code binary, error double"), "dealt-vectors")

    # A row of block i meets the rows of every block j: pairs (i, j) with i <= j.
    blocks = dealt.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    placed = join_crowded(dealt, blocks, ["label", "cell"], "size", dealt.count()).withColumn("side", F.pmod(F.xxhash64("node"), "blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = materialize(met.groupBy("label", "cell", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
                        .applyInPandas(_compare(quantiser, threshold), "node long, links long, root long"), "near-vectors")

    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = materialize(classes.join(links, "node", "left").join(joined, "node", "left").where("copies > 1 OR links IS NOT NULL").select(
        "node", "label", "vector", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "linked-vectors")
    copied = join_crowded(usable, linked.where("copies > 1"), ["label", "vector"], "copies", total).select("vec_id", "n_links", "component_id")
    single = linked.where("copies = 1").select(F.col("node").alias("vec_id"), "n_links", "component_id")
    marks = copied.unionByName(single).withColumnsRenamed({"n_links": "links", "component_id": "component"})
    return alone.join(marks, "vec_id", "left").select(
        "vec_id", F.coalesce("links", "n_links").alias("n_links"), F.coalesce("component", "component_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "component_id")).alias("kept"))


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors among a folder's embeddings."""
    return near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
