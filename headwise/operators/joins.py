"""Joins on keys that may be NULL, such as selection columns meaning 'all'."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match NULL keys (``<=>``).

    Spark still plans this as a hash or sort-merge join on the keys.  The
    right side's key columns are dropped.
    """
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[right[k].alias(f"_rk_{k}") for k in keys],
                           *[right[c] for c in right.columns if c not in keys])
    cond = reduce(and_, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
