"""Near-duplicate documents: MinHash bands, confirmed links, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headwise.llm.near_match import near_groups
from headwise.sources.tables import table_path


def near_duplicates(docs: DataFrame, percent: int = 75, shingle_words: int = 5) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest document in its group) and ``kept``.

    Only ``doc_id``, unique and never null, and ``text`` are read; other
    columns may have any names.  Null and blank texts link with nothing and
    are kept.
    """
    groups = near_groups(docs.select(F.col("doc_id").alias("node"), "text"), percent, shingle_words)
    return groups.select(F.col("node").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         (F.col("node") == F.col("component")).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in a folder of tables."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
