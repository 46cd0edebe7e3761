"""Packing of tokenized documents into training sequences of a fixed capacity.

Which lengths share a sequence is settled by minimum bin slack: a sequence
opens with the longest piece left, and a subset-sum over the lengths still
available, held in the bits of one integer, finds the combination that fills
the rest best.  Pieces of equal length are interchangeable, so the plan is made
from the histogram of lengths alone: at most one number per possible length,
however many documents there are.  Spark then hands every piece its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import common, tokens

CAPACITY = 1024
SEPARATOR = 2


def token_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    separator: int = SEPARATOR,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    A document is its ids followed by ``separator``, so null and empty texts
    are one piece of one token.  Longer documents are cut from the end, which
    leaves any shorter piece at the front.  ``ids`` holds the piece's ids as
    little-endian unsigned 32-bit numbers; ``start`` counts the ids before it.
    ``tokenizer`` is a rank file on every machine (default: in TOKENIZER_DIR).
    """
    path = tokenizer or common.tokenizer_file(tokens.BYTE_LEVEL)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.Encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                owner, piece, start, length, ids = [], [], [], [], []
                for row, text in enumerate(part.column("text")):
                    all_ids = np.append(encode(text.as_py() or ""), np.uint32(separator))
                    edges = [*range(len(all_ids), 0, -capacity), 0][::-1]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        owner.append(row), piece.append(k), start.append(a), length.append(b - a)
                        ids.append(all_ids[a:b].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(owner, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """The available lengths (longest first) whose sum comes closest to ``room``, as ``{length: times}``."""
    steps, reachable = [], 1
    within = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reachable >> room & 1:
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= reachable << length * times & within
            left, times = left - times, times * 2
        if reachable >> room & 1:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, by length and rank among the pieces of that length.

    Rows ``length, first, last, each, sequence, offset``: the pieces with rank
    ``first`` to ``last`` (excluded) fill ``each`` neighbouring places per
    sequence, from ``offset`` on, beginning with sequence ``sequence``.  A
    combination is used as often as the counts allow before the next is sought,
    so the plan's size depends on the number of lengths and not on the pieces.
    """
    left, used, plan, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest_combination(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(left[n] // each for n, each in chosen.items()), 0
        for n, each in sorted(chosen.items(), reverse=True):
            plan.append((n, used[n], used[n] + each * repeats, each, sequence, offset))
            used[n] += each * repeats
            left[n] -= each * repeats
            offset += n * each
            if not left[n]:
                del left[n]
        sequence += repeats
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Puts pieces (any rows with a ``length`` from 1 to ``capacity``) into as few sequences as it can.

    Returns the rows with ``sequence_id`` and ``offset``; the pieces of a
    sequence lie side by side from offset 0.  The same rows may be placed
    differently in another run.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    stored = common.materialize(
        pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("place"))
    )
    # Ranks are counted within one task's rows of one length, then shifted by what earlier tasks hold.
    stored = stored.withColumn("task", F.shiftright("place", 33))
    held = stored.groupBy("length", "task").count()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity), "length long, first long, last long, each long, sequence long, begin long"
    )
    rank = F.row_number().over(Window.partitionBy("length", "task").orderBy("place")) - 1
    ranked = stored.withColumn("local", rank).join(shifts, ["length", "task"]).withColumn("rank", F.col("local") + F.col("shift"))
    nth = F.col("rank") - F.col("first")
    # The plan has a bounded number of rows: some for each possible length.
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .select(
            "row.*",
            (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
            (F.col("begin") + nth % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens, with a checksum of the ids."""
    pieces = token_pieces(common.read_documents(spark, base_dir))
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(checked)
