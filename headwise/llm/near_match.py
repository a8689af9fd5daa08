"""Near-duplicate groups of texts by MinHash bands, confirmed on full sets.

The steps, each a Spark job over tables:

1. Every text becomes its shingle set's size, a content key, and one key for
   each band of MinHash minima.
2. Texts with equal sets collapse into the one with the smallest id.
3. Texts that share a band key meet in a bucket.  Each is compared with the
   bucket's smallest id; confirmed links merge most of a group of copies in
   time linear in its size.
4. Buckets that still hold several components are cut into blocks.  Strips of
   a bucket's blocks go to different tasks, where blocks are compared by
   sketches and short hashes; only pairs that link different components leave.
5. Those pairs are confirmed on the full sets, and all links give components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.llm.graph import components
from headwise.llm.shingles import MinHasher, distinct, jaccard_at_least, shingle_sets
from headwise.session import materialize

#: 32 bands of 4 minima miss a pair of similarity 0.75 once in 190,000 times.
BANDS, ROWS = 32, 4
#: Bytes of text whose shingles are hashed together; a longer text is alone.
SLICE_BYTES = 1 << 20
#: Minima in a sketch, of which one byte each is kept.
SKETCH = 128
#: How far below the threshold a pair's sketch may agree and still be
#: confirmed: over four standard deviations of the estimate.
SLACK = 0.16
#: Expected texts in one block of a crowded bucket.
BLOCK = 256
#: Blocks of a crowded bucket that one task compares with all later ones.
STRIP = 16
#: Ids that may be broadcast to filter a scan; more of them are shuffled.
BROADCAST_IDS = 2_000_000


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ends = np.cumsum([len(text or b"") for text in batch["text"]])
        for _, part in batch.groupby(ends // SLICE_BYTES):
            yield part


@lru_cache(maxsize=4)
def _hasher(bands: int, rows: int) -> MinHasher:
    return MinHasher(bands, rows)


def _cut(values: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Lists that lie one after the other, each as bytes."""
    return [part.tobytes() for part in np.split(values, np.cumsum(sizes)[:-1])]


def _sign(shingle_words: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _hasher(bands, rows)
        for batch in _slices(batches):
            found, sizes = shingle_sets(batch["text"], shingle_words)
            mixed = found * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
            empty, ends = sizes == 0, np.cumsum(sizes)
            out = pd.DataFrame({"node": batch["node"].to_numpy(), "n_shingles": sizes})
            for name, values in (("key1", found), ("key2", mixed)):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))  # differences of wrapped sums are right
                out[name] = pd.arrays.IntegerArray((sums[ends] - sums[ends - sizes]).view(np.int64), empty.copy())
            keys = hasher.band_keys(hasher.minima(found, sizes))
            out["bands"] = [None if none else key for none, key in zip(empty, keys)]
            yield out

    return run


def _sets(shingle_words: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = _hasher(1, SKETCH)
        for batch in _slices(batches):
            found, sizes = shingle_sets(batch["text"], shingle_words)
            sketches = (hasher.minima(found, sizes) & np.uint32(255)).astype(np.uint8)
            short = distinct((found >> np.uint64(32)).astype(np.uint32), sizes)
            yield pd.DataFrame({"node": batch["node"], "shingles": _cut(found, sizes), "sketch": [x.tobytes() for x in sketches], "short": _cut(*short)})

    return run


def _confirm(percent: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = [jaccard_at_least(np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64), percent)
                    for left, right in zip(batch["left"], batch["right"])]
            yield batch.loc[good, ["a", "b"]]

    return run


def _compare(percent: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for left, right, same in zip(batch["left"], batch["right"], batch["same"]):
                found += _links(left, right if not same else left, same, percent)
            yield pd.DataFrame(found, columns=["a", "b"])

    return run


def _links(left: list, right: list, same: bool, percent: int) -> list[tuple[int, int]]:
    """Pairs of two blocks that link different components.

    Sketches rule out most pairs.  The short hashes decide the others up to
    one hundredth; a pair clearly above the threshold joins its components
    here, so that no further pair between them is needed.
    """
    groups = {text["component"]: text["component"] for text in (*left, *right)}

    def group(name: int) -> int:
        while groups[name] != name:
            groups[name] = name = groups[groups[name]]
        return name

    found = []
    sketches = np.frombuffer(b"".join(text["sketch"] for text in right), np.uint8).reshape(len(right), -1)
    parts = np.array([text["component"] for text in right])
    sets = [np.frombuffer(text["short"], np.uint32) for text in right]
    for i, text in enumerate(left):
        first = i + 1 if same else 0
        agree = (sketches[first:] == np.frombuffer(text["sketch"], np.uint8)).mean(axis=1)
        own = np.frombuffer(text["short"], np.uint32)
        for j in first + np.flatnonzero((agree >= percent / 100 - SLACK) & (parts[first:] != text["component"])):
            one, other = group(text["component"]), group(right[j]["component"])
            if one != other and jaccard_at_least(own, sets[j], percent - 1):
                found.append((text["node"], right[j]["node"]))
                if jaccard_at_least(own, sets[j], percent + 1):
                    groups[one] = other
    return found


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose node is in ``ids``; few ids are broadcast, more shuffled."""
    few = ids.count() <= BROADCAST_IDS
    return texts.join(F.broadcast(ids) if few else ids, "node", "left_semi")


def near_groups(texts: DataFrame, percent: int = 75, shingle_words: int = 5,
                bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Size of its shingle set and group of every text.

    ``texts`` has ``node``, a unique long that is never null, and ``text``.
    Returns ``node``, ``n_shingles`` and ``component``: the smallest node that
    links reach.  A link joins texts whose distinct shingles, runs of
    ``shingle_words`` words, have an intersection of ``percent`` hundredths of
    their union at least.  Null, empty and blank texts have no shingles and no
    links, so each is its own component.  Rows that repeat a node get the same
    group each.  An empty table gives an empty one.
    """
    texts = texts.select("node", F.col("text").cast("binary").alias("text"))
    signed = materialize(texts.mapInPandas(_sign(shingle_words, bands, rows), "node long, n_shingles long, key1 long, key2 long, bands array<long>"), "signatures")
    same = ["n_shingles", "key1", "key2"]
    classes = materialize(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("node").alias("first")), "classes")
    heads = signed.join(classes.select(F.col("first").alias("node")), "node", "left_semi")

    banded = heads.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("root"), F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(banded.join(shared, "band"), "buckets")
    sets = materialize(_only(texts, members.select("node").distinct()).mapInPandas(
        _sets(shingle_words), "node long, shingles binary, sketch binary, short binary"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
        return materialize(pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right")
                           .mapInPandas(_confirm(percent), "a long, b long"), "links")

    stars = confirmed(members.where("node != root").select(F.col("root").alias("a"), F.col("node").alias("b")).distinct())
    first = components(stars)
    placed = members.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = materialize(placed, "placed")
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    blocks = (placed.join(split.select("band"), "band").join(sets.select("node", "sketch", "short"), "node")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)))
              .groupBy("band", "block").agg(F.collect_list(F.struct("node", "component", "sketch", "short")).alias("texts")))
    blocks = materialize(blocks, "blocks")
    strip = F.floor(F.col("block") / STRIP)
    left = blocks.select("band", strip.alias("strip"), F.col("block").alias("i"), F.col("texts").alias("left"))
    right = blocks.select("band", F.explode(F.sequence(F.lit(0).cast("long"), strip)).alias("strip"),
                          F.col("block").alias("j"), F.col("texts").alias("right"))
    likely = (left.join(right, ["band", "strip"]).where("i <= j").select("left", "right", F.expr("i = j").alias("same"))
              .mapInPandas(_compare(percent), "a long, b long"))
    rest = confirmed(likely.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    groups = components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(rest))

    grouped = materialize(classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
                          .select(*same, F.coalesce("component", "first").alias("component")), "groups")
    return signed.select("node", *same).join(grouped, same, "left").select(
        "node", "n_shingles", F.coalesce("component", "node").alias("component"))
