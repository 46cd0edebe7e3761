"""Top-k and full rankings within groups.

``row_number`` filtered by ``<= k`` is planned by Spark as a ``WindowGroupLimit``
on both sides of the shuffle: each map task keeps at most ``k`` rows per group
before anything is exchanged, so a hot group costs ``k`` rows per task rather
than its full size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, partition_by: list[str | Column], order_by: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """Add a gap-free 1-based rank per group (ties already broken by ``order_by``)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(
    df: DataFrame,
    partition_by: list[str | Column],
    order_by: list[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k per group, with the rank in ``rank_col``."""
    return rank_within(df, partition_by, order_by, rank_col).where(F.col(rank_col) <= k)


def top_k_overall(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order_by``, numbered 1..k.

    Planned as a per-partition top-k followed by a single ``k``-row merge, so
    only ``k`` rows per partition move.
    """
    limited = df.orderBy(*order_by).limit(k)
    return top_k(limited.withColumn("_all", F.lit(0)), ["_all"], order_by, k, rank_col).drop("_all")
