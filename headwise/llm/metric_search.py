"""Exact search for the largest inner products over a paged M-tree.

One more component, sqrt(M - |v|^2) with M the largest squared length, gives
all vectors one length; then the largest inner products are the smallest
Euclidean distances, and the triangle inequality holds.  The vectors are dealt
to pages around sampled centres.  Each page is a small M-tree: nodes with a
centre and a covering radius, whose entries keep their distance to it.

A query first searches the page it lies in, which gives it ten near vectors.
It then visits only pages, nodes and entries that the stored distances can't
exclude, nearest node first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headwise.session import materialize
from headwise.sources.tables import table_path

#: Vectors expected in a page and in a node.
PAGE, NODE = 4096, 64
#: Most sampled centres; pages around a crowded centre are split by a hash.
CENTRES = 2048
#: Queries and pages whose distances are computed together.
BLOCK = 1024
#: Relative room for rounding in bounds; scores themselves are exact integers.
ROOM = 1e-9


def scaled_vector(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component as a long, x taken as a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable_vector(vector: Column) -> Column:
    """Whether a vector is not null, not empty, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & F.coalesce(finite, F.lit(False))


def _lifted(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with the component that makes their squared length ``square``."""
    rest = np.sqrt(np.maximum(0, square - (vectors ** 2).sum(axis=1)))
    return np.column_stack((vectors, rest))


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squares = (left ** 2).sum(axis=1)[:, None] + (right ** 2).sum(axis=1) - 2 * left @ right.T
    return np.sqrt(np.maximum(0, squares))


def _deal(centres: np.ndarray, square: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["vector"].to_numpy()).astype(float)
                yield pd.DataFrame({"id": batch["id"], "centre": _distances(_lifted(vectors, square), centres).argmin(axis=1),
                                    "vector": [v.tobytes() for v in vectors]})

    return run


def _build(square: float) -> Callable:
    def run(page: pd.DataFrame) -> pd.DataFrame:
        """One page as a row: nodes one after the other, entries by node."""
        page = page.sort_values("id")
        ids = page["id"].to_numpy()
        vectors = np.frombuffer(b"".join(page["vector"]), float).reshape(len(page), -1)
        lifted = _lifted(vectors, square)
        centres = lifted[np.linspace(0, len(page) - 1, -(-len(page) // NODE)).astype(int)]
        near = _distances(lifted, centres)
        node = near.argmin(axis=1)
        order = np.argsort(node, kind="stable")
        parent = near[order, node[order]]
        radius = np.zeros(len(centres))
        np.maximum.at(radius, node[order], parent)
        middle = lifted.mean(axis=0)
        return pd.DataFrame({
            "page": [page["page"].iloc[0]], "middle": [middle.tobytes()], "radius": [_distances(lifted, middle[None]).max()],
            "ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()], "parents": [parent.tobytes()],
            "centres": [centres.tobytes()], "radii": [radius.tobytes()],
            "ends": [np.searchsorted(node[order], np.arange(len(centres)), "right").astype(np.int64).tobytes()]})

    return run


class _Page:
    """A page read back from its row, searched one query at a time."""

    def __init__(self, row, square: float):
        self.ids, self.ends = np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64)
        self.vectors = np.frombuffer(row.vectors, float).reshape(len(self.ids), -1)
        self.parents, self.radii = np.frombuffer(row.parents, float), np.frombuffer(row.radii, float)
        self.centres = np.frombuffer(row.centres, float).reshape(len(self.ends), -1)
        self.square = square

    def search(self, query_id: int, query: np.ndarray, least: float, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``count`` best entries scoring ``least`` or more: scores and ids."""
        length = query @ query
        near = np.sqrt(np.maximum(0, length + self.square - 2 * self.centres[:, :-1] @ query))
        room = ROOM * (length + self.square + 1)
        reach = lambda score: np.sqrt(max(0.0, length + self.square - 2 * score) + room) + np.sqrt(room)
        limit = reach(least) if np.isfinite(least) else np.inf
        scores, ids = np.empty(0), np.empty(0, np.int64)
        bounds = near - self.radii
        for node in np.argsort(bounds):
            if bounds[node] > limit:
                break
            entries = slice(self.ends[node - 1] if node else 0, self.ends[node])
            likely = np.flatnonzero(np.abs(self.parents[entries] - near[node]) <= limit) + entries.start
            likely = likely[self.ids[likely] != query_id]
            scores, ids = np.concatenate((scores, self.vectors[likely] @ query)), np.concatenate((ids, self.ids[likely]))
            best = np.lexsort((ids, -scores))[:count]
            scores, ids = scores[best], ids[best]
            if len(scores) == count:
                limit = min(limit, reach(scores[-1]))
        return scores, ids


def _visit(square: float, count: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                page, found = _Page(row, square), []
                for query in row.queries:
                    scores, ids = page.search(query["query_id"], np.frombuffer(query["query"], float),
                                              -np.inf if query["least"] is None else query["least"], count)
                    found.append(pd.DataFrame({"query_id": query["query_id"], "vec_id": ids, "score": scores.astype(np.int64)}))
                yield pd.concat(found)

    return run


def _reachable(square: float) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pages, queries in zip(batch["pages"], batch["queries"]):
                middles = np.stack([np.frombuffer(p["middle"], float) for p in pages])
                radii, names = np.array([p["radius"] for p in pages]), np.array([p["page"] for p in pages])
                vectors = np.stack([np.frombuffer(q["query"], float) for q in queries])
                least = np.array([-np.inf if q["least"] is None else q["least"] for q in queries], float)
                lengths = (vectors ** 2).sum(axis=1)
                near = np.sqrt(np.maximum(0, lengths[:, None] + (middles ** 2).sum(axis=1) - 2 * vectors @ middles[:, :-1].T))
                limit = np.sqrt(np.maximum(0, lengths + square - 2 * least) + ROOM * (lengths + square + 1)) * (1 + ROOM)
                home = np.array([q["page"] for q in queries])
                for i, j in enumerate((near - radii <= limit[:, None]) & (names != home[:, None])):
                    yield pd.DataFrame({"page": names[j], "query_id": queries[i]["query_id"], "query": queries[i]["query"], "least": least[i]})

    return run


def largest_products(vectors: DataFrame, queries: Column, count: int = 10) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best.

    ``vectors`` has ``id``, a unique long, and ``vector``, an array of whole
    numbers of one length below 2**20 in size; ``queries`` says which rows are
    queries.  Every other row is a candidate.  Scores are inner products, ties
    go to the smaller id, and a query with fewer candidates gets them all.  An
    empty table gives an empty one.
    """
    size, square = vectors.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x))).first()
    square = float(square or 0)
    sample = (vectors.orderBy(F.xxhash64("id"), "id").limit(min(CENTRES, -(-size // PAGE) or 1)).toPandas())
    centres = _lifted(np.stack(sample["vector"].to_numpy()).astype(float), square) if size else np.empty((0, 1))
    dealt = materialize(vectors.select("id", "vector").mapInPandas(_deal(centres, square), "id long, centre long, vector binary"), "dealt-vectors")
    crowd = F.broadcast(dealt.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / PAGE).alias("parts")))  # a row for each centre
    paged = dealt.join(crowd, "centre").withColumn("page", F.col("centre") * F.lit(1 << 40).cast("long") + F.pmod(F.xxhash64("id"), "parts"))
    pages = materialize(paged.groupBy("page").applyInPandas(
        _build(square), "page long, middle binary, radius double, ids binary, vectors binary, parents binary, centres binary, radii binary, ends binary"), "pages")

    asked = materialize(paged.where(queries).select("page", F.col("id").alias("query_id"), F.col("vector").alias("query")), "queries")
    block = F.pmod(F.xxhash64("query_id"), F.lit(asked.count() // BLOCK + 1)).alias("block")

    def visit(wanted: DataFrame) -> DataFrame:
        lists = wanted.groupBy("page", block).agg(F.collect_list(F.struct("query_id", "query", "least")).alias("queries"))
        return pages.join(lists, "page").mapInPandas(_visit(square, count), "query_id long, vec_id long, score long")

    near = materialize(visit(asked.withColumn("least", F.lit(None).cast("double"))), "near-vectors")
    known = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= count, F.min("score")).cast("double").alias("least"))
    bounded = asked.join(known, "query_id", "left").groupBy(block).agg(F.collect_list(F.struct("page", "query_id", "query", "least")).alias("queries"))
    groups = pages.count() // BLOCK + 1
    directory = (pages.groupBy(F.pmod(F.xxhash64("page"), F.lit(groups)).alias("group"))
                 .agg(F.collect_list(F.struct("page", "middle", "radius")).alias("pages")))
    others = (bounded.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(directory, "group")
              .select("pages", "queries").mapInPandas(_reachable(square), "page long, query_id long, query binary, least double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.unionByName(visit(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def run_largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding of a folder."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings")).where(usable_vector(F.col("embedding")))
    return largest_products(rows.select(F.col("vec_id").alias("id"), scaled_vector(F.col("embedding")).alias("vector")), F.col("id") % 100 == 0)
