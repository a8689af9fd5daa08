"""Training sequences without padding: documents cut into binary lengths.

A document of n tokens becomes as many full sequences as fit and one piece for
each binary digit of the rest.  Each piece is a sequence of its own, so none
crosses documents, and sequences of one length batch together unpadded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.tokens import read_ranks, token_ids
from headwise.sources.tables import table_path

#: Id that ends every document.
END = 1
#: Documents whose pieces are handed to Spark at once.
SLICE = 200


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences, then falling powers of two that sum to the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in range(longest.bit_length(), -1, -1) if rest >> bit & 1]


def _cut(ranks: bytes, longest: int, end: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), SLICE):
                rows = []
                for doc_id, text in zip(batch["doc_id"][first:first + SLICE], batch["text"][first:first + SLICE]):
                    ids = np.append(token_ids(text, ranks), np.uint32(end)).astype("<u4")
                    start = 0
                    for length in binary_lengths(len(ids), longest):
                        rows.append((doc_id, start, length, len(ids), ids[start:start + length].tobytes()))
                        start += length
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def pack_documents(docs: DataFrame, ranks: bytes, longest: int = 2048, end: int = END) -> DataFrame:
    """One row for each sequence: ``doc_id``, ``start``, ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id``
    and ``offset``, always 0.

    ``longest`` must be a power of two.  Null and empty texts hold the end
    token alone.  Rows that repeat are packed one by one.  Sequence ids are
    unique but not dense, as numbering them costs no shuffle; compute the
    result once, as a write does, before using ids in several places.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    pieces = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        _cut(ranks, longest, end), "doc_id long, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder for each length."""
    packed.write.partitionBy("length").parquet(path)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A folder's documents as sequences of 2,048 tokens at most, with checksums."""
    packed = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), read_ranks())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
