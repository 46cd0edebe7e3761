"""Synthetic shop events in the producer's line format, for load tests.

Every value is drawn from a hash of the seed, the event's number and the field,
so any task can make any event, and the events don't depend on how the work is
divided.  Event times are running sums of random gaps, taken block by block.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ADD_TO_CART, PAGE_VIEW, SALE, producer_time_text
from ..operators.prefix import BLOCK, running_sum
from ..sources.tables import commerce_messages

REFERRERS, VISITORS, PAGES, PRODUCTS = 20, 100, 2000, 200
# Whole milliseconds from one event to the next: less than this.
GAP_MILLIS = 6000


def draw(seed: int, field: str, values: int) -> Column:
    """A number from 0 to ``values`` - 1 for each ``event_id``, drawn independently for each field."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), "event_id", F.lit(field)), F.lit(values))


def synthetic_events(spark: SparkSession, n: int, start_millis: int, seed: int = 0) -> DataFrame:
    """``event_id, event_time, line`` of ``n`` events, the first at ``start_millis`` after the epoch."""
    # Only block numbers are shuffled; each block's events are made where the block is.
    blocks = spark.range(-(-n // BLOCK)).withColumnRenamed("id", "block").repartition("block")
    last = F.least((F.col("block") + 1) * BLOCK, F.lit(n)) - 1
    events = blocks.select("block", F.explode(F.sequence(F.col("block") * BLOCK, last)).alias("event_id"))
    gap = F.when(F.col("event_id") > 0, draw(seed, "gap", GAP_MILLIS)).otherwise(0)
    timed = running_sum(events.withColumn("gap", gap), "block", "event_id", "gap", n, "since_start")
    time = F.timestamp_millis(F.lit(start_millis) + F.col("since_start"))
    choice = draw(seed, "action", 1000)
    action = F.when(choice < 334, PAGE_VIEW).when(choice < 667, ADD_TO_CART).otherwise(SALE)
    line = F.concat_ws(
        ",",
        producer_time_text(time),
        F.concat(F.lit("referer-"), draw(seed, "referrer", REFERRERS)),
        action,
        F.concat(F.lit("visitor-"), draw(seed, "visitor", VISITORS)),
        F.concat(F.lit("page-"), draw(seed, "page", PAGES)),
        F.concat(F.lit("product-"), draw(seed, "product", PRODUCTS)),
    )
    return timed.select("event_id", time.alias("event_time"), F.concat(line, F.lit("\n")).alias("line"))


def generate_clickstream(
    spark: SparkSession, base_dir: str, seed: int = 0, n: int | None = None, start: dt.datetime | None = None
) -> DataFrame:
    """As many synthetic events as the shop-activity topic has messages, from its earliest time on.

    ``n`` and ``start`` (with a time zone) override both.
    """
    messages = commerce_messages(spark, base_dir)
    if n is None:
        n = messages.select("partition", "offset").distinct().count()
    if start is None:
        start_millis = messages.agg(F.unix_millis(F.min("timestamp"))).first()[0] or 0
    else:
        start_millis = (start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)
    return synthetic_events(spark, n, start_millis, seed)
