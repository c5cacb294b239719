"""Equi-joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed join partition only when both sides were
shuffled for the join itself.  A side that is already partitioned by the key,
such as the result of an aggregation, is taken as it is, and then a key shared
by a third of all rows ends up in one task.  Comparing a hash of the key as well
changes no result, since equal keys have equal hashes, but asks for a
partitioning that no earlier step has produced.  Both sides are shuffled and
the hot key can be split, with no threshold, no extra pass and no salt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def same_key(*pairs: tuple[Column, Column]) -> Column:
    """Join condition: every pair is equal, and so are the hashes of both sides."""
    equal = reduce(lambda x, y: x & y, [left == right for left, right in pairs])
    return equal & (F.xxhash64(*[p[0] for p in pairs]) == F.xxhash64(*[p[1] for p in pairs]))


def lookup_join(many: DataFrame, one: DataFrame, many_key: str, one_key: str, how: str = "left") -> DataFrame:
    """``many`` joined to ``one`` (at most one row per key) on many_key = one_key."""
    return many.join(one, same_key((many[many_key], one[one_key])), how)
