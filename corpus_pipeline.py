"""From raw documents to training sequences, one stage after the other.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.exact_dedup import exact_duplicates
from headwise.llm.near_dedup import near_duplicates
from headwise.llm.packing import pack_documents
from headwise.llm.passages import remove_repeats
from headwise.llm.tokens import read_ranks
from headwise.llm.toxicity import toxicity_score, train_toxicity
from headwise.session import materialize
from headwise.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = train_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(toxicity_score(F.col("text"), model) < 0.7)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of largest id for each text, A-Z in lower case, once."""
    copies = materialize(exact_duplicates(docs).where("NOT kept").select("doc_id", "keep_id").distinct(), "exact-copies")
    rest = docs.join(copies.where("doc_id != keep_id"), "doc_id", "left_anti").select(*docs.columns)
    again = copies.where("doc_id = keep_id").select("doc_id")  # stays, but has several rows
    if again.isEmpty():
        return rest
    return rest.join(again, "doc_id", "left_anti").select(*docs.columns).union(
        rest.join(again, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document of smallest id for each group of near-duplicates."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each repeated passage left in the first one only."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens at most."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
