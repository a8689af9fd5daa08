"""Passages that repeat within or across documents, and their removal.

A passage is a line of a text with enough words.  Near-equal passages meet by
short MinHash bands, which find nearly all pairs of the wanted similarity;
as unrelated passages share no runs of words, few others meet.  What remains is
searched for long runs of words copied into other paragraphs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.copied_runs import copied_runs, cut_runs
from headwise.llm.near_match import near_groups
from headwise.llm.numbering import real_ids, small_ids
from headwise.session import materialize
from headwise.sources.tables import table_path

#: 16 bands of 2 minima miss a pair of similarity 0.75 once in 560,000 times.
BANDS, ROWS = 16, 2
#: Fewest words of a passage; shorter lines are headings, notices and lists.
LEAST_WORDS = 15
#: Lines of one text that a passage's number can tell apart.
LINES = 1 << 24
#: Bytes of removed places that may be broadcast; more are shuffled.
BROADCAST_BYTES = 64 << 20


def passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``node``, which orders passages by document and line, and ``text``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where(F.length("text") >= 2 * least_words - 1).where(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= least_words)
    return lines.select((F.col("doc_id") * F.lit(LINES).cast("long") + F.col("line")).alias("node"), "text")


def repeated_passages(docs: DataFrame, percent: int = 75, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages to remove: ``doc_id``, ``line`` from 0, and ``first_doc_id``
    and ``first_line`` of the copy that stays.

    Passages are linked when their distinct runs of five words share
    ``percent`` hundredths of their union.  Of each group of linked passages
    the first by document and line stays.  Null and empty texts have no
    passages.  ``doc_id`` must be unique.
    """
    docs, numbers = small_ids(docs)
    groups = near_groups(passages(docs, least_words), percent, bands=BANDS, rows=ROWS).where("node != component")
    line = F.lit(LINES)
    found = groups.select(
        F.shiftright("node", 24).alias("doc_id"), F.pmod("node", line).cast("int").alias("line"),
        F.shiftright("component", 24).alias("first_doc_id"),
        F.pmod("component", line).cast("int").alias("first_line"))
    return real_ids(found, numbers, "doc_id", "first_doc_id")


def _cut(docs: DataFrame, places: DataFrame, kind: str, cut: Callable[[Column, Column], Column]) -> DataFrame:
    """``docs`` with each text cut at its places, the values of the column ``kind``.

    Each document travels as one struct, so its columns may have any names.
    """
    gone = materialize(places.groupBy("doc_id").agg(F.collect_set(kind).alias("gone")), f"gone-{kind}s")
    size = gone.agg(F.sum(4 * F.size("gone") + 40)).first()[0] or 0
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        F.broadcast(gone) if size <= BROADCAST_BYTES else gone, "doc_id", "left")
    text = cut(F.col("row")["text"], F.col("gone"))
    return joined.select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))


def remove_passages(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines listed in ``repeated``; all rows and columns stay.

    A text whose every line goes becomes empty; null texts stay null.
    """
    def cut(text: Column, gone: Column) -> Column:
        kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i))
        return F.when(gone.isNull(), text).otherwise(F.array_join(kept, "\n"))

    return _cut(docs, repeated, "line", cut)


def remove_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` without the runs of words listed in ``runs``; all rows and columns stay."""
    def cut(text: Column, gone: Column) -> Column:
        return F.coalesce(F.pandas_udf(cut_runs, "string")(F.when(gone.isNotNull(), text), gone), text)

    return _cut(docs, runs, "word", cut)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left in the first document only."""
    cut = remove_passages(docs, repeated_passages(docs))
    return remove_runs(cut, copied_runs(cut))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document of a folder: lines removed, runs of words removed from
    the other lines, and the documents that keep them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    repeated = materialize(repeated_passages(docs), "repeated-passages")
    runs = copied_runs(remove_passages(docs, repeated))
    none = F.lit(None).cast("int")
    gone = (repeated.select("doc_id", "line", none.alias("word"), "first_doc_id")
            .union(runs.select("doc_id", none, "word", "first_doc_id")).groupBy("doc_id")
            .agg(*(F.sort_array(F.collect_set(name)).alias(name) for name in ("line", "word", "first_doc_id"))))
    lists = [F.coalesce(name, F.array().cast(kind)).alias(alias) for name, kind, alias in (
        ("line", "array<int>", "removed_lines"), ("word", "array<int>", "removed_runs"), ("first_doc_id", "array<bigint>", "kept_in"))]
    return docs.select("doc_id").join(gone, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("line") + F.size("word"), F.lit(0)).alias("n_removed"), *lists)
