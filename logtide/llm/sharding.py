"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  A document's label is its shard, at
first a hash of its id.  In every round, linked documents move to the shard that
holds most of their neighbours, each shard taking in only as many as its quota
has room for.  The quota is the whole shard: documents without copies belong
nowhere and fill what is left at the end.  So do texts whose copies are still
scattered after the last round, or for which their shard has become too small.

Texts with so many copies that a few of them fill a shard are given their places
first, the largest before the others.  There are never many of them.

The state is one row per text and *strand*, a slice of its copies by a hash of
their ids.  A text with very many copies is thus many rows and never one task's.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from . import common

SHARDS = 16
ROUNDS = 5
STRANDS_PER_SHARD = 64
BINS = 1024
# A text is large if its copies fill more than this part of a shard.
LARGE = 1 / 32
# How far beyond their number quotas reach while linked documents move; what a shard cannot hold leaves it at the end.
SLACK = 0.1
# The line of texts that fill what the others leave.
REST = -1


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and place of every document: ``doc_id, size, text_crc32, shard, slot``.

    Shards run from 0 and their numbers of documents differ by one at most;
    slots count from 0 within a shard without gaps.  Equal texts share a shard
    if one has room for them beside larger groups; more than a shard holds fill
    whole shards and share another.  ``size`` is the text's UTF-8 bytes plus
    one.  Null counts as empty.  Rows that repeat an id get a slot each.
    """
    strands = shards * STRANDS_PER_SHARD
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    nodes = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            # Should two texts share a hash, their documents are merely placed together.
            F.xxhash64(text).alias("link"),
            F.pmod(F.xxhash64(id_col), F.lit(strands)).cast("int").alias("strand"),
        )
    )
    state = nodes.groupBy("link", "strand").agg(F.count("*").alias("n"))
    copies = state.groupBy("link").agg(F.sum("n").alias("copies"))
    state = materialize(state.join(copies, "link").withColumn("shard", F.col("strand") % shards))
    total = nodes.count()
    each, longer = divmod(total, shards)
    sizes = [each + (k < longer) for k in range(shards)]
    is_large = (F.col("copies") > 1) & (F.col("copies") > each * LARGE)
    large = {r["link"]: r["copies"] for r in state.where(is_large).select("link", "copies").distinct().collect()}
    parts, room = place_large(large, sizes)
    alone, linked = state.where("copies = 1"), state.where((F.col("copies") > 1) & ~is_large)
    for number in range(rounds):
        linked = materialize(propagate(linked, room, number))
    large_spans = docs.sparkSession.createDataFrame(parts, "link long, first long, last long, begin long")
    spans = place_others(alone, linked, sizes, room).unionByName(large_spans)
    # Copies are numbered through their strands; a strand may reach over the end of a shard.
    earlier = Window.partitionBy("link").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    many = state.where("copies > 1").select("link", "strand", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counted = many.unionByName(alone.select("link", "strand", "n", F.lit(0).cast("long").alias("before")))
    spans = counted.join(spans, "link").where("before < last AND before + n > first")
    nth = F.row_number().over(Window.partitionBy("link", "strand").orderBy("doc_id")) - 1
    rank = F.col("before") + F.col("nth")
    placed = nodes.withColumn("nth", nth).join(spans, ["link", "strand"]).where((rank >= F.col("first")) & (rank < F.col("last")))
    place, edge = F.col("begin") + rank - F.col("first"), longer * (each + 1)
    # The first shards hold one document more if the number does not divide.
    in_longer = F.col("place") < edge
    shard = F.when(in_longer, F.floor(F.col("place") / (each + 1))).otherwise(longer + F.floor((F.col("place") - edge) / max(each, 1)))
    slot = F.when(in_longer, F.col("place") % (each + 1)).otherwise((F.col("place") - edge) % max(each, 1))
    return placed.withColumn("place", place).select(
        "doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot")
    )


def _loads(state: DataFrame, by: str, shards: int) -> list[int]:
    found = {r[by]: r["n"] for r in state.groupBy(by).agg(F.sum("n").alias("n")).collect()}
    return [found.get(k, 0) for k in range(shards)]


def place_large(copies: dict[int, int], sizes: list[int]) -> tuple[list[tuple[int, int, int, int]], list[int]]:
    """Places for texts with many copies, and the room they leave in each shard.

    Rows ``link, first, last, begin``: the copies ``first`` to ``last``
    (excluded) stand side by side from place ``begin`` of all documents.  The
    largest group goes first, to the fullest shard that can hold it.  One that
    fits nowhere fills the emptiest shard, and its rest is a group of its own.
    """
    ends, room, parts = list(accumulate(sizes)), list(sizes), []
    waiting = [(-n, link, 0) for link, n in copies.items()]
    heapq.heapify(waiting)
    while waiting:
        n, link, first = heapq.heappop(waiting)
        fitting = [k for k, free in enumerate(room) if free >= -n]
        shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
        taken = min(-n, room[shard])
        parts.append((link, first, first + taken, ends[shard] - room[shard]))
        room[shard] -= taken
        if taken < -n:
            heapq.heappush(waiting, (n + taken, link, first + taken))
    return parts, room


def propagate(state: DataFrame, quota: list[int], number: int) -> DataFrame:
    """One round: texts move to the shard with most of their copies, as far as quotas allow.

    ``quota`` is the number of these documents that each shard can hold.
    """
    shards = len(quota)
    loads = _loads(state, "shard", shards)
    # Were quotas no larger than the documents are many, hardly any could move.
    wider = max(1.0, sum(loads) * (1 + SLACK) / max(1, sum(quota)))
    room = [max(0.0, most * wider - load) for most, load in zip(quota, loads)]
    here = state.groupBy("link", "shard").agg(F.sum("n").alias("here"))
    open_shard = _look_up([float(r > 0) for r in room], F.col("shard")) > 0
    # Equally good shards are ranked by a hash for each text: neighbours agree, and no shard is everyone's choice.
    here = here.withColumn("merit", F.struct("here", F.xxhash64("link", "shard").alias("draw"), F.col("shard").alias("to")))
    goal = here.where(open_shard).groupBy("link").agg(F.max("merit").alias("goal"))
    wish = (
        state.join(here.join(goal, "link"), ["link", "shard"])
        .withColumn("to", F.col("goal.to"))
        .withColumn("moves", F.col("goal") != F.col("merit"))
    )
    flows = wish.where("moves").groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()
    asked, leaving = ([sum(f["n"] for f in flows if f[end] == k) for k in range(shards)] for end in ("to", "shard"))
    # Those who want to leave make room for as many to come.
    share = [min(1.0, (room[k] + leaving[k]) / max(1, asked[k])) for k in range(shards)]
    # Whole texts are let in at random while they fit.
    draw = F.pmod(F.xxhash64("link", F.lit(number)), F.lit(1_000_000)) / 1_000_000
    let_in = F.col("moves") & (draw < _look_up(share, F.col("to")))
    kept = state.join(goal, "link", "left_anti")
    return wish.select("link", "strand", "n", "copies", F.when(let_in, F.col("to")).otherwise(F.col("shard")).cast("int").alias("shard")).unionByName(
        kept.select("link", "strand", "n", "copies", F.col("shard").cast("int"))
    )


def _look_up(values: list[float], index: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), index.cast("int") + 1)


def place_others(alone: DataFrame, linked: DataFrame, sizes: list[int], room: list[int]) -> DataFrame:
    """Places for all texts but the large ones, as rows ``link, first, last, begin`` (see :func:`place_large`)."""
    shards, ends = len(sizes), list(accumulate(sizes))
    united = F.min("shard") == F.max("shard")
    texts = linked.groupBy("link").agg(
        F.first("copies").alias("copies"), F.when(united, F.min("shard")).otherwise(REST).alias("line"), F.lit(0).alias("zone")
    )
    lined = line_up(texts)
    stays = (F.col("line") != REST) & (F.col("start") + F.col("copies") <= _look_up(room, F.greatest("line", F.lit(0))))
    lined = materialize(lined.withColumn("stays", stays))
    settled, others = lined.where("stays"), lined.where("NOT stays")
    free = [r - n for r, n in zip(room, _loads(settled.withColumnRenamed("copies", "n"), "line", shards))]
    begin = _look_up([end - r for end, r in zip(ends, room)], F.col("line")) + F.col("start")
    settled = settled.select("link", F.lit(0).cast("long").alias("first"), F.col("copies").alias("last"), begin.cast("long").alias("begin"))
    # Groups come before single documents and the widest gaps before the others, so that few groups meet the end of a gap.
    rest = line_up(
        others.select("link", "copies", F.lit(REST).alias("line"), F.lit(0).alias("zone")).unionByName(
            alone.select("link", "copies", F.lit(REST).alias("line"), (F.col("shard") + 1).cast("int").alias("zone"))
        )
    )
    gaps, at = [], 0
    for k in sorted(range(shards), key=lambda k: -free[k]):
        gaps.append(F.struct(*(F.lit(v).cast("long").alias(c) for c, v in (("from", at), ("to", at + free[k]), ("begin", ends[k] - free[k])))))
        at += free[k]
    start, end = F.col("start"), F.col("start") + F.col("copies")
    met = F.filter(F.array(*gaps), lambda gap: (gap["from"] < end) & (gap["to"] > start))
    low = F.greatest("gap.from", start)
    return settled.unionByName(
        rest.withColumn("gap", F.explode(met)).select(
            "link",
            (low - start).alias("first"),
            (F.least("gap.to", end) - start).alias("last"),
            (F.col("gap.begin") + low - F.col("gap.from")).alias("begin"),
        )
    )


def line_up(texts: DataFrame) -> DataFrame:
    """Where each text begins in its line: ``link, copies, line, start``.

    A line is ordered by ``zone``.  Running sums go over zones first, then over
    bins of texts and then within each bin, so that no task sees more than one bin.
    """
    rows = texts.withColumn("bin", F.pmod(F.xxhash64("link", F.lit("bin")), F.lit(BINS)))
    bins = rows.groupBy("line", "zone", "bin").agg(F.sum("copies").alias("n"))
    before = lambda order, *by: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    zones = bins.groupBy("line", "zone").agg(F.sum("n").alias("n")).select("line", "zone", sum_before("n", before("zone", "line")).alias("zone_start"))
    bins = bins.select("line", "zone", "bin", sum_before("n", before("bin", "line", "zone")).alias("bin_start"))
    starts = bins.join(F.broadcast(zones), ["line", "zone"])
    inner = sum_before("copies", before("link", "line", "zone", "bin"))
    return rows.withColumn("inner", inner).join(starts, ["line", "zone", "bin"]).select(
        "link", "copies", "line", (F.col("zone_start") + F.col("bin_start") + F.col("inner")).alias("start")
    )


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equal numbers of rows, copies of a text together."""
    found = shard_documents(common.read_documents(spark, base_dir))
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
