"""Ordering operators: top-k, top-k per group, first row per key, and exact global numbering.

All of them keep the work distributed:

- ``top_k`` plans as ``TakeOrderedAndProject`` (each task keeps its own k best, no global sort);
- ``top_per_group``/``first_per_key`` use ``row_number`` with a rank filter, which Spark turns into
  a partial ``WindowGroupLimit`` before the shuffle, so a hot key sends at most k rows per map task;
- ``number_in_order`` numbers rows in a global order without pulling them into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows in the given order (all rows if fewer)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_k_ranked(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows with their 1-based rank. Only the k kept rows are ranked."""
    kept = top_k(df, order, k)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, k: int,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group in the given order, optionally with their rank."""
    window = Window.partitionBy(*keys).orderBy(*_cols(order))
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first in the given order (ties: any one of the tied rows)."""
    return top_per_group(df, keys, order, 1)


def number_in_order(df: DataFrame, group_col: str, seq_col: str, out: str = "row_no",
                    bucket_size: int = 1 << 20, keys: DataFrame | None = None) -> DataFrame:
    """Add the 1-based position of each row when all rows are sorted by ``(group_col, seq_col)``.

    ``(group_col, seq_col)`` must be unique in ``df`` and ``seq_col`` integral. Rows are cut into
    buckets of ``bucket_size`` consecutive ``seq_col`` values per group; the bucket sizes (a small
    table) give each bucket its offset by a running sum, and rows are numbered within their bucket.
    No window ever holds more than ``bucket_size`` rows, however large one group is.

    ``keys`` may supply the ``(group_col, seq_col)`` pairs from a narrower source (repeats allowed),
    so the bucket sizes are counted without recomputing ``df``.
    """
    def bucket_of(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_bucket", F.floor(F.col(seq_col) / F.lit(bucket_size)))

    with_bucket = bucket_of(df)
    if keys is None:
        sizes = with_bucket.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    else:
        sizes = bucket_of(keys.select(group_col, seq_col)).groupBy(group_col, "_bucket").agg(
            F.count_distinct(seq_col).alias("_n")
        )
    before = Window.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(group_col, "_bucket").orderBy(seq_col)
    return (
        with_bucket.join(offsets, [group_col, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )
