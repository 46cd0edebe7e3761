"""Exact de-duplication by merging sorted digest runs in a tree.

Every task first sorts its own documents' digests into a run, in which equal
digests lie side by side and become one entry: the id to keep and the number of
copies.  The runs then meet in rounds.  In each round they form teams of
``FAN_IN``; every team deals its entries out again among its members by the next
digit of the digest, and each member merges the sorted entries it receives.  So
no round moves more than one entry per digest and run, however many copies a
text has, and after the last round no digest is in two runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common

FAN_IN = 8
DIGEST = ["run", "digest", "n_bytes"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """The text that is compared: A-Z lower-cased, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "last") -> DataFrame:
    """The group of equal texts every document is in.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  ``keep`` says which id of a group stays: ``"last"`` the
    largest, ``"first"`` the smallest.  Texts are equal if their lengths and
    SHA-256 digests agree after lower-casing A-Z; null counts as empty, so all
    null and empty texts form one group.  Rows repeating an id and text are
    kept or dropped together; a row without an id is kept only if its whole
    group has none.  An empty table gives an empty result.
    """
    body = F.encode(normalized(F.col(text_col)), "UTF-8")
    digests = common.materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.sha2(body, 256).alias("text_sha256"), F.octet_length(body).alias("n_bytes")
        )
    )
    merged = merge_runs(digests, keep)
    found = digests.join(merged, ["text_sha256", "n_bytes"])
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each digest of a sorted run: its first, with the copies of all."""
    held = None
    for batch in batches:
        batch = pa.concat_batches([held, batch]) if held else batch
        if not batch.num_rows:
            continue
        new = np.ones(batch.num_rows, dtype=bool)
        new[1:] = np.logical_or.reduce(
            [pc.not_equal(batch.column(c)[1:], batch.column(c)[:-1]).to_numpy(zero_copy_only=False) for c in DIGEST]
        )
        first = np.flatnonzero(new)
        sizes = pa.array(np.add.reduceat(batch.column("group_size").to_numpy(), first))
        merged = batch.take(pa.array(first))
        place = merged.schema.get_field_index("group_size")
        merged = merged.set_column(place, merged.schema.field(place), sizes)
        # The last digest may go on in the next batch.
        yield merged.slice(0, len(first) - 1)
        held = merged.slice(len(first) - 1)
    if held:
        yield held


def merge_runs(digests: DataFrame, keep: str) -> DataFrame:
    """One row per digest, ``text_sha256, n_bytes, keep_id, group_size``, by rounds of merging sorted runs."""
    best_first = {"last": F.desc_nulls_last, "first": F.asc_nulls_last}[keep]("keep_id")
    rounds, width = 1, FAN_IN
    while width < common.task_groups(digests.sparkSession):
        rounds, width = rounds + 1, width * FAN_IN
    runs = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(width)).alias("run"),
        F.unhex("text_sha256").alias("digest"),
        "n_bytes",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    merged = lambda rows: rows.sortWithinPartitions(*DIGEST, best_first).mapInArrow(merge_sorted, runs.schema)
    runs = merged(runs)
    key = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
    for level in range(rounds):
        place = FAN_IN**level
        mine, wanted = F.floor(F.col("run") / place) % FAN_IN, F.floor(key / place) % FAN_IN
        runs = merged(runs.withColumn("run", (F.col("run") + (wanted - mine) * place).cast("int")).repartitionById(width, "run"))
    return runs.select(F.lower(F.hex("digest")).alias("text_sha256"), "n_bytes", "keep_id", "group_size")


def exact_dedup_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays (the one with the largest id)."""
    return exact_groups(common.read_documents(spark, base_dir))


EXACT_DEDUP_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM d
WINDOW same AS (PARTITION BY text_sha256)
"""
