"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is crowded above this share of all rows, so fewer than a thousand keys are.
CROWDED = 1 / 1000


def join_crowded(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each key.

    ``size`` names the column of ``groups`` that counts a key's rows, ``total``
    the rows of all keys.  The few crowded groups are broadcast, so that their
    rows stay where they are; all others are shuffled.
    """
    crowded = F.broadcast(groups.where(F.col(size) > total * CROWDED))
    others = groups.where(F.col(size) <= total * CROWDED)
    return rows.join(crowded, keys).unionByName(rows.join(crowded.select(*keys), keys, "left_anti").join(others, keys))
