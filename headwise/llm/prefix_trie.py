"""The trie of turns that conversations start with, for sharing their prefixes.

A conversation is a path: one digest for each turn.  The paths are dealt to
sorted shards between sampled splitters.  A node that no splitter passes
through lies wholly in one shard, which finishes it alone.  The nodes on the
splitters' paths, the skeleton, may lie in many shards: each shard gives its
part of them, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwise.session import materialize

#: Conversations expected in a shard, most shards, and most turns on all splitters.
SHARD, SHARDS, SKELETON = 2048, 4096, 1 << 17
#: Sampled paths for each splitter.
SAMPLED = 8
#: Bytes of a turn's digest in a path.
STEP = 16
#: Finished nodes that a shard hands on together.
BATCH = 10_000
WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
#: What shards write: finished nodes, parts of skeleton nodes, and ids that end at these.
PART = ["kind", "conv_id", "depth", "parent_conv_id", "owner", "n_convs", "n_children", "n_leaves", "saved_tokens", "words", "ends"]
PART_SCHEMA = ", ".join(f"{name} {'string' if name in ('kind', 'ends') else 'long'}" for name in PART)


def turn_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (a digest of 16 bytes a turn) and ``words`` of each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct("turn", F.substring(digest, 1, 2 * STEP).alias("step"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.step", "")).alias("path"), F.col("t.words").alias("words")))


def _shared(left: bytes, right: bytes) -> int:
    """Number of turns that two paths start with alike."""
    depth, most = 0, min(len(left), len(right))
    while depth < most and left[depth:depth + STEP] == right[depth:depth + STEP]:
        depth += STEP
    return depth // STEP


def _skeleton(splitters: list[tuple[bytes, int]]) -> list[list[int]]:
    """For each splitter, the first splitter that shares its node of each depth."""
    owners = [[0]]
    for number in range(1, len(splitters)):
        path, before = splitters[number][0], splitters[number - 1][0]
        alike = _shared(path, before)
        owners.append(owners[-1][:alike + 1] + [number] * (len(path) // STEP - alike))
    return owners


class _Node:
    """An open node: what its members in this shard have added up to so far."""

    __slots__ = ("owner", "words", "least", "convs", "children", "leaves", "saved", "below", "ends")

    def __init__(self, owner: int | None, words: int):
        self.owner, self.words = owner, words
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.below, self.ends = [], None

    def add(self, least: int, convs: int) -> None:
        self.least = least if self.least is None else min(least, self.least)
        self.convs += convs


class _Shard:
    """Reads the sorted conversations of one shard and closes nodes as their members end."""

    def __init__(self, number: int, splitters: list, owners: list):
        self.edges = [(splitters[n][0], owners[n]) for n in (number, number + 1) if n < len(splitters)]
        self.path, self.open, self.done = b"", [_Node(0, 0)], []

    def read(self, conv_id: int, path: bytes, words) -> pd.DataFrame | None:
        """Take one conversation; return finished rows once there are many and none waits for its parent."""
        alike = _shared(path, self.path)
        self.close(alike)
        finished = self.finished() if len(self.done) >= BATCH and self.open[-1].owner is not None else None
        if len(path) > alike * STEP:
            shared = [(_shared(path, edge), owner) for edge, owner in self.edges]
            for depth in range(alike + 1, len(path) // STEP + 1):
                self.open.append(_Node(next((owner[depth] for most, owner in shared if depth <= most), None), int(words[depth - 1])))
        self.path = path
        last = self.open[-1]
        last.add(conv_id, 1)
        if last.owner is not None:
            last.ends = last.ends or []
            last.ends.append(str(conv_id))
        elif last.ends is None:
            last.ends = hashlib.sha256(str(conv_id).encode())
        else:
            last.ends.update(f",{conv_id}".encode())
        return finished

    def close(self, depth: int) -> None:
        """Close all nodes deeper than ``depth``."""
        while len(self.open) > depth + 1:
            self._finish(self.open.pop(), self.open[-1])

    def _finish(self, node: _Node, parent: _Node | None) -> None:
        depth = len(self.open)
        if parent is not None:
            parent.add(node.least, node.convs)
        if node.owner is not None:
            self.done.append(["part", node.least, depth, None, node.owner, node.convs, node.children, node.leaves, node.saved, node.words, None])
            if node.ends:
                self.done.append(["ends", int(node.ends[0]), depth, None, node.owner, 0, 0, 0, 0, 0, ",".join(node.ends)])
            return
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.words
        row = ["node", node.least, depth, None, parent.owner, node.convs, node.children, leaves, saved, node.words,
               node.ends.hexdigest() if node.ends else NO_ENDS]
        for child in node.below:
            child[3] = node.least
        parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved
        if parent.owner is None:
            parent.below.append(row)
        self.done.append(row)

    def finished(self) -> pd.DataFrame:
        rows, self.done = self.done, []
        return pd.DataFrame(rows, columns=PART).astype({"parent_conv_id": "Int64", "owner": "Int64"})

    def end(self) -> pd.DataFrame:
        self.close(0)
        self._finish(self.open.pop(), None)
        return self.finished()


def _read_shards(splitters: list, owners: list) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number = None, None
        for batch in batches:
            for row in zip(batch["shard"], batch["conv_id"], batch["path"], batch["words"]):
                if row[0] != number:
                    if shard:
                        yield shard.end()
                    number = row[0]
                    shard = _Shard(number, splitters, owners)
                rows = shard.read(*row[1:])
                if rows is not None:
                    yield rows
        if shard:
            yield shard.end()

    return run


def _join_skeleton(owners: list) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of skeleton nodes, deepest first, so that children come before parents."""
        table = pd.concat(batches, ignore_index=True).sort_values("depth", ascending=False)
        nodes = {(row["owner"], row["depth"]): row for row in table.to_dict("records")}
        for (owner, depth), node in nodes.items():
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            if depth:
                parent = nodes[owners[owner][depth - 1], depth - 1]
                node["parent_conv_id"] = parent["conv_id"]
                parent["n_children"] += 1
                parent["n_leaves"] += node["n_leaves"]
                parent["saved_tokens"] += node["saved_tokens"]
        if nodes:
            yield pd.DataFrame(list(nodes.values())).astype({"parent_conv_id": "Int64"})

    return run


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest over the sorted id lists of each node, read one list at a time."""
    node, digest = None, None
    for batch in batches:
        for owner, depth, ends in zip(batch["owner"], batch["depth"], batch["ends"]):
            if (owner, depth) == node:
                digest.update(b",")
            else:
                if node:
                    yield pd.DataFrame([(*node, digest.hexdigest())], columns=["owner", "depth", "ends_sha256"])
                node, digest = (owner, depth), hashlib.sha256()
            digest.update(ends.encode())
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["owner", "depth", "ends_sha256"])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation starts with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts count as empty, null turns come first, turns that share a number come
    in order of their digests, and rows without ``conv_id`` are left out.
    ``ids`` may name further conversations that have no turns.

    A node is named by its smallest member ``conv_id`` and its ``depth``, 0 for
    the root.  ``parent_conv_id`` names the parent (null for the root),
    ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` the
    childless nodes of the subtree, itself included.  ``saved_tokens`` counts
    the words a cache saves in the subtree if each node is read once instead of
    by every member.  ``ends_sha256`` is the digest of the comma-joined ids of
    members that end here.  No conversations give no rows.

    Turns are equal if 128 bits of their SHA-256 are.  A task holds one
    conversation's digests and, of the trie, one subtree beside the skeleton.
    """
    paths = materialize(turn_paths(turns, ids), "turn-paths")
    count, longest = paths.agg(F.count(F.lit(1)), F.max(F.size("words"))).first()
    shards = max(1, min(count // SHARD, SHARDS, SKELETON // max(longest or 0, 1)))
    step = max(1, count // (SAMPLED * shards))
    drawn = [] if shards == 1 else sorted((bytes(row.path), row.conv_id) for row in paths.where(
        F.pmod(F.xxhash64("conv_id"), F.lit(step)) == 0).select("path", "conv_id").toLocalIterator())
    splitters = [(b"", -(1 << 63)), *(drawn[len(drawn) * n // shards] for n in range(1, shards) if drawn)]
    splitters = sorted(set(splitters))
    owners = _skeleton(splitters)

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(splitters, pair) - 1 for pair in zip(path, conv_id)], dtype="int32")

    sharded = (paths.withColumn("shard", shard_of("path", "conv_id")).repartition(len(splitters), "shard")
               .sortWithinPartitions("shard", "path", "conv_id"))
    parts = materialize(sharded.mapInPandas(_read_shards(splitters, owners), PART_SCHEMA), "trie-parts")

    sums = parts.where("kind = 'part'").groupBy("owner", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("words").alias("words"))
    joined = sums.coalesce(1).mapInPandas(_join_skeleton(owners), sums.schema)  # at most SKELETON rows
    ends = (parts.where("kind = 'ends'").select("owner", "depth", "conv_id", "ends").repartition("owner", "depth")
            .sortWithinPartitions("owner", "depth", "conv_id").mapInPandas(_hash_ends, "owner long, depth long, ends_sha256 string"))
    skeleton = materialize(joined.join(ends, ["owner", "depth"], "left").fillna(NO_ENDS, "ends_sha256"), "skeleton")

    above = F.broadcast(skeleton.select("owner", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above")))
    local = (parts.where("kind = 'node'").withColumnRenamed("ends", "ends_sha256").join(above, ["owner", "depth"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return local.select(*NODE).unionByName(skeleton.select(*NODE))
