"""Approximate aggregates with stated error bounds.

Each is a mergeable sketch that Spark combines on the map side: HyperLogLog++ for distinct counts,
the Greenwald-Khanna quantile summary behind ``percentile_approx`` for quantiles. Returned
quantiles are always values that occur in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(c: Column, rel_error: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(c, rsd=rel_error)


def quantile_accuracy(rank_error: float) -> int:
    """``percentile_approx`` accuracy that keeps the rank error within ``rank_error * n``."""
    return max(100, int(round(10.0 / rank_error)))


def approx_quantiles(c: Column, probabilities, rank_error: float = 0.01) -> Column:
    """Array of approximate quantiles of ``c``, each within ``rank_error * n`` ranks of exact."""
    return F.percentile_approx(c, list(probabilities), quantile_accuracy(rank_error))


def frequent_items(df: DataFrame, item: str, support: float = 0.05, error: float = 0.01) -> DataFrame:
    """Items whose share of all rows reaches ``support``, with their count and the total.

    Counts are exact partial aggregates combined before the shuffle (one row per item and map
    task), which meets any count-error bound; items below ``support - error`` are left out, so
    every item at or above ``support`` is reported and none below ``error``. The total is summed
    over the small per-item table.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("approx_count"))
    total = F.sum("approx_count").over(Window.partitionBy())
    return (
        counts.withColumn("n_total", total.cast("bigint"))
        .where(F.col("approx_count") >= F.lit(max(support - error, error)) * F.col("n_total"))
    )
