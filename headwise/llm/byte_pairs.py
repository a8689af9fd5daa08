"""Byte-level BPE encoding and decoding of whole texts.

A task splits its texts into words and encodes the distinct ones together: all
start as bytes, and every round merges each word's adjacent pair of lowest
rank, until no word has a ranked pair left.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.tokens import parse_ranks, read_ranks
from headwise.sources.tables import table_path

#: Characters encoded at once, which bounds a task's memory.
SLICE = 1 << 23
#: Bytes of a word from which its merges are kept in a queue, not in a table.
LONG = 4096
#: Rank of a pair that merges into nothing.
NONE = np.int32(1 << 30)
SPACE, LETTER, NUMBER, OTHER = range(4)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        first = category(chr(point))[0]
        if first in "LN":
            kinds[point] = LETTER if first == "L" else NUMBER
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order, as bytes, and each text's number of words.

    A word is a run of letters, numbers or other characters with the one space
    before it; an English contraction's ending; or white space, of which the
    last character stands apart if text follows.
    """
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    limits = np.concatenate(([0], np.cumsum([len(text) for text in texts]))).astype(np.int64)
    kinds = _kinds()[points]
    starts = np.zeros(len(points) + 1, bool)
    inner = np.ones(len(points), bool)  # whether the character before is in the same text
    inner[limits[:-1][limits[:-1] < len(points)]] = False
    change = np.zeros(len(points), bool)
    change[1:] = (kinds[1:] != kinds[:-1]) & inner[1:]
    after = np.flatnonzero(change & (kinds != SPACE))
    after = after[kinds[after - 1] == SPACE]  # text after white space
    joins = after[points[after - 1] == ord(" ")]
    starts[:-1] = change | ~inner
    starts[after - 1] = True
    starts[joins] = False
    for at in np.flatnonzero((points == ord("'")) & starts[:-1]).tolist():
        end = limits[np.searchsorted(limits, at, "right")]
        ending = re.match("'(?:[stmd]|re|ve|ll)", joined[at:min(at + 3, end)])
        if ending:
            stop = at + ending.end()
            starts[at + 1:stop] = False
            starts[stop] = True
    starts[limits] = True
    bytes_of = np.concatenate(([0], np.cumsum(1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), dtype=np.int32)))
    places = np.flatnonzero(starts)
    offsets = bytes_of[places].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
    return words, np.diff(np.searchsorted(places, limits))


class RankMap:
    """Ranked merges of a vocabulary, looked up for many pairs at once."""

    def __init__(self, content: bytes):
        ranks = parse_ranks(content)
        self.tokens, self.ids = pa.array(list(ranks), pa.binary()), np.array(list(ranks.values()), np.int64)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = sorted((ranks[token[:cut]] << 20 | ranks[token[cut:]], rank)
                       for token, rank in ranks.items() for cut in range(1, len(token))
                       if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs, self.merged = np.array(pairs or [(-1, NONE)], np.int64).T
        self.merged = self.merged.astype(np.int32)

    @cached_property
    def merges(self) -> dict[int, int]:
        """The same for one pair at a time."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each pair merges into, which is its rank; NONE for no merge."""
        keys = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) << 20 | right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], NONE)

    def fold(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, one after the other; each word's first and count."""
        whole = pc.fill_null(pc.index_in(words, value_set=self.tokens), -1).to_numpy()
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)
        lengths = np.diff(offsets)
        known, todo = np.flatnonzero(whole >= 0), np.flatnonzero(whole < 0)
        todo = todo[np.argsort(lengths[todo], kind="stable")]
        order, counts, ids = [known], [np.ones(len(known), np.int64)], [self.ids[whole[known]]]
        todo, long = np.split(todo, [np.searchsorted(lengths[todo], LONG)])
        for word in long.tolist():
            merged = self._merge_long(data[offsets[word]:offsets[word + 1]])
            order.append(np.array([word]))
            counts.append(np.array([len(merged)]))
            ids.append(merged)
        while len(todo):
            wide = int(lengths[todo[0]] * 5 // 4) + 1  # words of like length share a table
            count = int(np.searchsorted(lengths[todo], wide, "right"))
            part, todo = np.split(todo, [min(count, max(1, (1 << 21) // wide))])
            order.append(part)
            table = self._merge(offsets[part], lengths[part], data)
            counts.append((table >= 0).sum(axis=1))
            ids.append(table[table >= 0])
        order, counts, ids = (np.concatenate(x) for x in (order, counts, ids))
        first, count = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        first[order], count[order] = np.cumsum(counts) - counts, counts
        return ids.astype("<u4"), first, count

    def _merge_long(self, data: np.ndarray) -> np.ndarray:
        """Merge one long word's bytes; the queue holds each pair by rank and place."""
        merges, ids = self.merges, self.single[data].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.rank(self.single[data[:-1]], self.single[data[1:]])
        queue = list(zip(ranks[ranks < NONE].tolist(), np.flatnonzero(ranks < NONE).tolist()))
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            next_ = after[at]
            if ids[at] < 0 or next_ == len(ids) or merges.get(ids[at] << 20 | ids[next_]) != rank:
                continue  # the pair is gone
            ids[at], ids[next_], after[at] = rank, -1, after[next_]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids):
                    found = merges.get(ids[left] << 20 | ids[after[left]])
                    if found is not None:
                        heappush(queue, (found, left))
        return np.array([i for i in ids if i >= 0], np.int64)

    def _merge(self, offsets: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Merge the words' bytes, one row each, until no row has a ranked pair."""
        columns = np.arange(int(lengths.max()) + 1)
        inside = columns < lengths[:, None]
        table = np.where(inside, self.single[data[np.where(inside, offsets[:, None] + columns, 0)]], np.int32(-1))
        ranks = self.rank(table[:, :-1], table[:, 1:])
        live, columns = np.arange(len(table)), columns[:-1]
        while len(live):
            best = ranks[live].argmin(axis=1)
            lowest = ranks[live, best]
            live, best, lowest = (x[lowest < NONE] for x in (live, best, lowest))
            row = np.arange(len(live))
            kept = columns + (columns > best[:, None])
            moved = np.take_along_axis(table[live], kept, axis=1)
            moved[row, best] = lowest
            table[live, :-1], table[live, -1] = moved, -1
            edges = np.take_along_axis(ranks[live], np.minimum(kept, len(columns) - 1), axis=1)
            edges[:, -1] = NONE
            before, next_ = np.maximum(best - 1, 0), best + 1
            edges[row, best] = self.rank(lowest, table[live, next_])
            edges[row, before] = np.where(best > 0, self.rank(moved[row, before], lowest), edges[row, before])
            ranks[live] = edges
        return table


@lru_cache(maxsize=2)
def _rank_map(content: bytes) -> RankMap:
    return RankMap(content)


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its rows' sizes pass SLICE."""
    cuts = np.searchsorted(np.cumsum(sizes), np.arange(SLICE, int(sizes.sum()) + SLICE, SLICE), "left") + 1
    first = 0
    for cut in sorted({min(int(cut), len(batch)) for cut in cuts} | {len(batch)}):
        yield batch.slice(first, cut - first)
        first = cut


def _encode(content: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) if len(batch) else ():
                words, counts = split_words(part.column("text").to_pylist())
                coded = words.dictionary_encode()
                ids, first, size = _rank_map(content).fold(coded.dictionary)
                codes = coded.indices.to_numpy()
                sizes = size[codes]
                ends = np.concatenate(([0], np.cumsum(sizes)))
                taken = ids[np.arange(ends[-1]) + np.repeat(first[codes] - ends[:-1], sizes)].tobytes()
                limits = 4 * ends[np.concatenate(([0], np.cumsum(counts)))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(
                    [taken[a:b] for a, b in zip(limits[:-1], limits[1:])], pa.binary())], names=["doc_id", "ids"])

    return run


def _decode(content: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _rank_map(content)
        pieces = np.full(int(ranks.ids.max()) + 1, None, object)
        pieces[ranks.ids] = ranks.tokens.to_pylist()
        for batch in batches:
            for part in _slices(batch, pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False)) if len(batch) else ():
                texts = [b"".join(pieces[np.frombuffer(ids, "<u4")].tolist()) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    return run


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every row, little-endian unsigned 32-bit.

    Texts are encoded whole, names of special tokens as ordinary text.  Null
    and empty texts have no ids.  Rows that repeat are encoded one by one.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_encode(ranks), "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes of all ids in order."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), "doc_id long, ids binary, decoded binary")


def run_byte_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of a folder's documents, with digests of ids and decoded bytes."""
    ranks = read_ranks()
    texts = decode_texts(encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), ranks), ranks)
    return texts.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
