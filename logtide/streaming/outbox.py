"""Publishing shop events to a new topic, kept as a table of messages.

Every micro-batch becomes one folder of the table.  Each partition's offsets
continue where the batch before ended, without gaps; they are given out in
parallel, from the number of messages in each slice of a partition.  A small
record of the next offsets is written last: a batch that has one is never
written again, and one that lacks it is written again with the same offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions import decode
from ..plans.commerce import parse_events, producer_line
from ..sources.tables import exists
from .jobs import unique_message_stream

# Slices of a partition whose messages are numbered side by side.
SLICES = 64


def gapless_offsets(messages: DataFrame, first: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``messages`` with an ``offset`` each, and the next free offset of every partition.

    ``first`` has the offsets to begin with: ``partition, next``, one row for every partition.
    """
    source = ["source_partition", "source_offset"]
    sliced = messages.withColumn("slice", F.pmod(F.xxhash64(*source), F.lit(SLICES)))
    sizes = sliced.groupBy("partition", "slice").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("partition").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition and slice.
    starts = sizes.join(F.broadcast(first), "partition").select(
        "partition", "slice", (F.col("next") + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("partition", "slice").orderBy(*source))
    placed = sliced.withColumn("place", place).join(F.broadcast(starts), ["partition", "slice"])
    added = sizes.groupBy("partition").agg(F.sum("n").alias("added"))
    following = first.join(F.broadcast(added), "partition", "left").select(
        "partition", (F.col("next") + F.coalesce("added", F.lit(0))).alias("next")
    )
    return placed.withColumn("offset", F.col("start") + F.col("place") - 1).drop("slice", "start", "place"), following


def publish_events(
    messages: DataFrame, table: str, checkpoint: str, topic: str = "logs_stream", partitions: int = 8
) -> DataStreamWriter:
    """Appends every well-formed shop event of ``messages`` to the topic stored at ``table``, once.

    The table has the columns of a message queue, without keys, and the place
    of the message that each event came from.
    """
    lines = unique_message_stream(messages, None).select(
        "partition", "offset", "timestamp", decode(F.col("value")).alias("line")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, ends = batch.sparkSession, f"{table}-ends"
        if exists(spark, f"{ends}/batch={batch_id}/_SUCCESS"):
            # Read all the same, so that the query's own record of known messages is complete.
            batch.write.format("noop").mode("overwrite").save()
            return
        events = parse_events(batch).select(
            F.pmod(F.xxhash64("offset", "partition"), F.lit(partitions)).cast("int").alias("partition"),
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            F.lit(topic).alias("topic"),
            "timestamp",
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("key"),
            F.encode(producer_line(), "UTF-8").alias("value"),
        ).persist()
        if batch_id == 0:
            first = spark.range(partitions).select(F.col("id").cast("int").alias("partition"), F.lit(0).cast("long").alias("next"))
        else:
            first = spark.read.parquet(f"{ends}/batch={batch_id - 1}")
        placed, following = gapless_offsets(events, first)
        placed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        # Only the few finished rows go to one task; coalescing would have it count all messages.
        following.repartition(1).write.mode("overwrite").parquet(f"{ends}/batch={batch_id}")
        events.unpersist()

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def published_messages(spark: SparkSession, table: str) -> DataFrame:
    """All messages of the topic stored at ``table``."""
    return spark.read.parquet(table).drop("batch")
