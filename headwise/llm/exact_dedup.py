"""Exact duplicates by composable polynomial fingerprints, then by comparison.

A text's fingerprint is its bytes read as a polynomial modulo two primes.
The fingerprint of a text is the sum of its pieces' fingerprints, each shifted
by the number of bytes that follow it, so the pieces of a huge text can be
hashed by different tasks in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.crowds import join_crowded
from headwise.operators.lookups import broadcast_if_small
from headwise.session import materialize
from headwise.sources.tables import table_path

#: Pairs of modulus and base; both moduli are primes below 2**31.
FIELDS = ((2147483647, 1000003), (2147483629, 998244353))
#: Bytes hashed at once, and bytes of a text that one task hashes at most.
CHUNK, PIECE = 1 << 16, 1 << 22
#: Duplicates whose ids may be broadcast to filter a scan; more are shuffled.
BROADCAST_IDS = 2_000_000
PRINT = ["size", "print1", "print2"]


@lru_cache(maxsize=8)
def _powers(modulus: int, base: int) -> np.ndarray:
    """Powers of the base for one chunk, highest first."""
    values, power = np.empty(CHUNK, np.uint64), 1
    for i in range(CHUNK - 1, -1, -1):
        values[i] = power
        power = power * base % modulus
    return values


def fingerprint(data: bytes, following: int = 0, fields: tuple = FIELDS) -> list[int]:
    """Fingerprint of ``data`` as the part of a text that ``following`` bytes follow.

    Chunks are hashed on their own and joined by shifting; the sum of the
    results for all parts of a text, modulo each prime, is the text's own.
    """
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    results = []
    for modulus, base in fields:
        powers, total = _powers(modulus, base), 0
        for start in range(0, len(values), CHUNK):
            chunk = values[start:start + CHUNK]
            total = (total * pow(base, len(chunk), modulus) + int(chunk @ powers[CHUNK - len(chunk):])) % modulus
        results.append(total * pow(base, following, modulus) % modulus)
    return results


def _hash(fields: tuple) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = [fingerprint(data.lower(), rest, fields) for data, rest in zip(batch["data"], batch["rest"])]
            batch["print1"], batch["print2"] = [p[0] for p in prints], [p[1] for p in prints]
            yield batch[["row", "doc_id", *PRINT]]

    return run


def _pieces(size: int) -> str:
    """SQL for the pieces of the column ``data``: number, bytes, bytes that follow."""
    return (f"transform(sequence(0L, greatest(octet_length(data) - 1, 0) div {size}), i -> struct(i AS piece, "
            f"substring(data, int(i * {size} + 1), {size}) AS data, "
            f"greatest(octet_length(data) - (i + 1) * {size}, 0L) AS rest))")


def lowered(text: str) -> Column:
    """A text with A-Z, and no other letter, in lower case; null counts as empty."""
    return F.coalesce(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(""))


def exact_duplicates(docs: DataFrame, fields: tuple = FIELDS, piece: int = PIECE) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every row of ``docs``.

    Texts are equal when their bytes are after lower-casing A-Z; null counts
    as empty.  The largest ``doc_id`` of equal texts stays.  Rows may repeat a
    ``doc_id`` with its text: they count one by one in ``group_size``, and one
    of them at most is ``kept``.  Only ``doc_id``, never null, and ``text`` are
    read.  An empty table gives an empty one.

    Equal fingerprints only nominate groups.  The texts of each group are then
    compared piece by piece against a running smallest and largest piece, so
    no group meets in one task; a group whose texts differ is split by its
    whole texts.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    size = F.octet_length("data").cast("long").alias("size")
    row = F.monotonically_increasing_id().alias("row")
    columns = "row long, doc_id long, size long, print1 long, print2 long"
    short = texts.where(F.octet_length("data") <= piece).select(row, "doc_id", size, "data", F.lit(0).cast("long").alias("rest"))
    parts = (texts.where(F.octet_length("data") > piece)
             .select(row, "doc_id", size, "data")  # numbered before the rows are split
             .select("row", "doc_id", "size", F.explode(F.expr(_pieces(piece))).alias("part"))
             .select("row", "doc_id", "size", "part.data", "part.rest").repartition("row", "rest"))
    total = [(F.sum(name) % modulus).alias(name) for name, (modulus, _) in zip(PRINT[1:], fields)]
    prints = materialize(short.mapInPandas(_hash(fields), columns).unionByName(
        parts.mapInPandas(_hash(fields), columns).groupBy("row", "doc_id", "size").agg(*total)), "fingerprints")

    groups = materialize(prints.groupBy(*PRINT).agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .select(*PRINT, F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size"), "groups")
    grouped = join_crowded(prints, groups, PRINT, "group_size", prints.count())
    repeated = grouped.where("group_size > 1").select("doc_id", *PRINT).distinct()
    repeated = broadcast_if_small(materialize(repeated, "copies"), BROADCAST_IDS)
    copies = docs.select("doc_id", lowered("text").cast("binary").alias("data")).join(repeated, "doc_id")
    compared = (copies.select(*PRINT, F.explode(F.expr(_pieces(piece))).alias("part"))
                .groupBy(*PRINT, "part.piece").agg(F.min("part.data").alias("low"), F.max("part.data").alias("high")))
    mixed = materialize(compared.where("low != high").select(*PRINT).distinct(), "mixed")
    if not mixed.isEmpty():
        told = copies.join(mixed, PRINT)
        whole = materialize(told.groupBy(*PRINT, "data").agg(
            F.max("doc_id").alias("own_keep"), F.count(F.lit(1)).alias("own_size")), "whole-texts")
        own = told.join(whole, [*PRINT, "data"]).select("doc_id", *PRINT, "own_keep", "own_size").distinct()
        own = own.join(prints.join(mixed, PRINT).groupBy("doc_id", *PRINT).agg(F.max("row").alias("own_row")), ["doc_id", *PRINT])
        grouped = grouped.join(own, ["doc_id", *PRINT], "left").withColumns({
            "keep_id": F.coalesce("own_keep", "keep_id"), "group_size": F.coalesce("own_size", "group_size"),
            "keep_row": F.coalesce("own_row", "keep_row")})
    return grouped.select("doc_id", "keep_id", "group_size", F.expr("doc_id = keep_id AND row = keep_row").alias("kept"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among a folder's documents, with each text's SHA-256."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    digests = docs.select("doc_id", F.sha2(lowered("text").cast("binary"), 256).alias("text_sha256"))
    digests = digests.groupBy("doc_id").agg(F.max("text_sha256").alias("text_sha256"))  # rows may repeat
    return exact_duplicates(docs).join(digests, "doc_id")
