"""Gapless row numbers over a whole table, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the sort key and sorted within each
partition, so every partition holds one contiguous slice of the global order.
Each row learns its partition and its place inside it from
``monotonically_increasing_id`` (partition index in the upper bits, position
in the lower 33 bits), the rows are checkpointed so that both uses below see
the same placement, and a prefix sum over the per-partition counts gives each
partition its offset.  The counts are one number per partition (at most
``spark.sql.shuffle.partitions``), so they are read once and the offsets enter
the plan as a constant array indexed by the partition number.

A per-row salt taken from the input position is the last sort key, so exact
copies -- which compare equal on every column -- still get distinct, adjacent
numbers and a large group of copies is split across partitions instead of
landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import checkpointed

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


KEYS_A_BUCKET = 50_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in ascending ``order_by`` order
    (NULLs first, text by code point).  Ids are gapless and independent of how
    the input is partitioned; rows equal on every sort key are numbered in an
    arbitrary but adjacent order."""
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    sort_keys = keys + [F.col("_salt")]
    placed = (
        (salted.repartitionByRange(num_partitions, *sort_keys) if num_partitions else salted.repartitionByRange(*sort_keys))
        .sortWithinPartitions(*sort_keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_place"), _LOW_BITS))
        .withColumn("_idx", F.col("_place").bitwiseAND(F.lit(_LOW_MASK)))
        .drop("_salt", "_place")
    )
    placed = checkpointed(placed)
    counts = _counts_by(placed, "_part")
    out = placed.withColumn(
        id_col, (F.lit(start) + _lookup(_prefix_sums(counts), "_part") + F.col("_idx")).cast("bigint")
    )
    return out.drop("_part", "_idx")


def _counts_by(df: DataFrame, part: str, first: str | None = None) -> list:
    """Rows (and the smallest ``first`` value) of each partition from 0 to the last
    one with rows, read with one small aggregation."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if first:
        aggs.append(F.min(first).alias("_first"))
    got = {r[part]: r for r in df.groupBy(part).agg(*aggs).collect()}
    n = max(got, default=0) + 1
    if first:
        return [(got[i]["_n"], got[i]["_first"]) if i in got else (0, 0) for i in range(n)]
    return [got[i]["_n"] if i in got else 0 for i in range(n)]


def _prefix_sums(counts: list[int]) -> list[int]:
    """Number of rows before each partition."""
    return [0] + list(accumulate(counts))[:-1]


def _lookup(values: list[int], index_col: str) -> Column:
    """values[index] as a column, from a constant array."""
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col(index_col).cast("int") + 1)


def number_rows_by_dense_key(
    df: DataFrame,
    dense_key: str,
    key_count: int,
    then_by: Sequence[str],
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Gapless ids in (dense_key, *then_by) order, where ``dense_key`` takes
    values in 1..key_count (for example seed ids) and the sort key is unique.

    Equal ranges of the dense key form ``n`` buckets (``spark.sql.shuffle.partitions``
    at most, which bounds the offsets in the plan) by arithmetic, so no
    sampling pass over the input is needed and the input -- typically the
    output of joins -- is computed once.  A bucket lives in one shuffle
    partition, sorted, so a row's place in its bucket is its place in the
    partition minus the bucket's first place there."""
    most = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = num_partitions or min(max(int(key_count), 1) // KEYS_A_BUCKET + 1, most)
    span = max(int(key_count), 1)
    bucket = F.least(
        F.greatest(F.floor((F.col(dense_key) - 1) * F.lit(n) / F.lit(span)), F.lit(0)), F.lit(n - 1)
    ).cast("int")
    placed = (
        df.withColumn("_bucket", bucket)
        .repartitionById(n, F.col("_bucket"))
        .sortWithinPartitions("_bucket", dense_key, *then_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    placed = checkpointed(placed)
    stats = _counts_by(placed, "_bucket", first="_place")
    offsets = _prefix_sums([c for c, _ in stats])
    firsts = [f for _, f in stats]
    out = placed.withColumn(
        id_col,
        (F.lit(start) + _lookup(offsets, "_bucket") + F.col("_place") - _lookup(firsts, "_bucket")).cast("bigint"),
    )
    return out.drop("_bucket", "_place")
