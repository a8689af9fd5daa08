"""Document ids of any size, as numbers that fit into one long with a line's number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headwise.session import materialize

#: Ids and numbers stay below this in size, which leaves 24 bits for a line.
LIMIT = 1 << 39
#: Bits that a row's place within its partition takes in a generated id.
ROW_BITS = 33


def small_ids(docs: DataFrame, limit: int = LIMIT) -> tuple[DataFrame, DataFrame | None]:
    """``doc_id`` and ``text`` with small ids, and a table that gives the real ids back.

    Documents whose ids are small already are returned as they are, without a
    table.  Others, such as hashed ids, are numbered from 0 in the order of
    their ids; rows that repeat an id share its number.
    """
    docs = docs.select("doc_id", "text")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None or -limit <= low and high < limit:
        return docs, None
    place = F.monotonically_increasing_id()
    sorted_ids = materialize(docs.select("doc_id").distinct().orderBy("doc_id").select(
        "doc_id", F.shiftright(place, ROW_BITS).alias("part"), place.bitwiseAND((1 << ROW_BITS) - 1).alias("row")), "sorted-ids")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sorted_ids.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))  # one row for each task
    parts = parts.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    numbers = materialize(sorted_ids.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("row")).alias("number")), "document-numbers")
    return docs.join(numbers, "doc_id").select(F.col("number").alias("doc_id"), "text"), numbers


def real_ids(found: DataFrame, numbers: DataFrame | None, *columns: str) -> DataFrame:
    """``found`` with the numbers in ``columns`` turned back into document ids."""
    if numbers is None:
        return found
    names = found.columns
    for column in columns:
        found = found.withColumnRenamed(column, "number").join(numbers, "number").drop("number").withColumnRenamed("doc_id", f"real_{column}")
    return found.select(*(F.col(f"real_{name}").alias(name) if name in columns else name for name in names))
