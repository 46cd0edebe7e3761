"""Running sums over numbered rows, and running "k smallest values seen so far" over a time grid.

Running sums are taken within blocks of rows; the sums of whole blocks are added
up in the same way, so no task ever orders more than one block.

For the k smallest:

Given, per step of a regular time grid, the values that first appear at that
step, compute for every step the k smallest values that appeared at or before
it.  The grid is covered by a tree of power-of-two blocks: level ``j`` cuts
it into blocks of ``2^j`` steps, and every block keeps only its k smallest
values (a ``row_number() <= k`` per block, limited on each task before the
shuffle).  The prefix ending at step ``i`` is the union of at most
``log2(steps)`` blocks, one per set bit of ``i + 1``, so each step looks up its
blocks with one join and keeps the k smallest of what it finds.

Everything is one plan of ordinary aggregations and joins.  Its size depends
on the length of the time grid and on k, never on the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranking import top_k

# Rows that are added up in one go.
BLOCK = 1 << 12


def running_sum(rows: DataFrame, block: str, at: str, value: str, n: int, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over all rows up to and including each.

    ``at`` numbers the rows from 0 to ``n`` - 1, and ``block`` is that number
    divided by ``BLOCK``; rows that are already partitioned by it stay where they are.
    """
    upto = Window.partitionBy(block).orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = rows.withColumn(name, F.sum(value).over(upto))
    if n <= BLOCK:
        return within
    sums = rows.groupBy(block).agg(F.sum(value).alias("_sum")).withColumn("_above", F.floor(F.col(block) / BLOCK))
    before = running_sum(sums, "_above", block, "_sum", -(-n // BLOCK), "_upto")
    offsets = before.select(block, (F.col("_upto") - F.col("_sum")).alias("_before"))
    # Neither side may be gathered in one place: the number of blocks says little of the rows in them.
    return within.join(offsets.hint("shuffle_hash"), block).withColumn(name, F.col(name) + F.col("_before")).drop("_before")


def running_smallest(per_step: DataFrame, first: int, last: int, k: int, at: DataFrame | None = None) -> DataFrame:
    """``step, values``: the k smallest values with step <= ``step``.

    ``per_step`` has ``step`` (bigint) and ``value`` (string) rows; ``values``
    is sorted ascending (code points).  Results are given for the steps of
    ``at`` (a ``step`` column within [first, last]), or for every step in
    [first, last] when ``at`` is None; asking only for the steps that are
    needed keeps the lookups small.
    """
    spark = per_step.sparkSession
    steps = last - first + 1
    levels = max(1, steps.bit_length())
    level_ids = F.sequence(F.lit(0), F.lit(levels - 1))
    # Upsweep: every value joins the block containing its step at every level.
    placed = per_step.select(
        (F.col("step") - F.lit(first)).alias("_i"), "value", F.explode(level_ids).alias("_j")
    ).select("_j", F.expr("shiftright(_i, _j)").alias("_b"), "value")
    blocks = top_k(placed, ["_j", "_b"], [F.asc("value")], k, "_r").select("_j", "_b", "value")
    # Lookup: the prefix [0, i] is the level-j block (i + 1 >> j) - 1 for each set bit j of i + 1.
    if at is None:
        grid = spark.range(0, steps).withColumnRenamed("id", "_i")
    else:
        grid = at.select((F.col("step") - F.lit(first)).alias("_i")).distinct()
    covering = grid.select(
        "_i",
        F.explode(F.expr(f"filter(sequence(0, {levels - 1}), j -> (shiftright(_i + 1, j) & 1) = 1)")).alias("_j"),
    ).select("_i", "_j", (F.expr("shiftright(_i + 1, _j)") - 1).alias("_b"))
    found = covering.join(blocks, ["_j", "_b"])
    smallest = top_k(found, ["_i"], [F.asc("value")], k, "_r")
    lists = smallest.groupBy("_i").agg(F.sort_array(F.collect_list("value")).alias("values"))
    return grid.join(lists, "_i", "left").select(
        (F.col("_i") + F.lit(first)).alias("step"),
        F.coalesce("values", F.array().cast("array<string>")).alias("values"),
    )
