"""Abandoned carts as a stream: reported once per session, as soon as the session has ended.

Two chained queries.  The first sums each visitor's events of a batch (10 s) and
emits the batch once it is closed: whether a product was sold, and how often it
was put in the cart after that.  The second keeps the open session of every
visitor in state; when the visitor has been idle for longer than the gap, a
timer reports what is left in the cart and removes the state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import ADD_TO_CART, SALE, decode
from ..operators.windows import MICROS, seconds
from .jobs import events_and_heartbeats, ordered_rows, unique_message_stream

BATCH_SCHEMA = (
    "window_end timestamp, visitor string, first_us long, last_us long, "
    "products array<string>, sold array<boolean>, adds array<long>, added_us array<long>"
)
STATE_SCHEMA = "start_us long, last_us long, products array<string>, adds array<long>, added_us array<long>"
REPORT = ["visitor", "start_us", "product", "cart_adds", "added_us"]
REPORT_SCHEMA = "visitor string, start_us long, product string, cart_adds long, added_us long"


def closed_cart_batches(messages: DataFrame, batch: int | str = 10, delay: int | str = 600) -> DataFrame:
    """Per closed batch and visitor (columns BATCH_SCHEMA): first and last event, and each product's cart.

    Messages with a null payload give rows without a visitor, which show how far time has come.
    """
    lines = unique_message_stream(messages, delay).select(
        "partition", "offset", "timestamp", decode(F.col("value")).alias("line")
    )
    e = events_and_heartbeats(lines)
    at = F.unix_micros("timestamp")
    place = lambda action: F.when(F.col("action") == action, F.struct(at.alias("at"), "partition", "offset"))
    products = e.groupBy(F.window("timestamp", f"{seconds(batch)} seconds"), "visitor", "product").agg(
        F.min(at).alias("first_us"),
        F.max(at).alias("last_us"),
        F.max(place(SALE)).alias("sale"),
        F.collect_list(place(ADD_TO_CART)).alias("adds"),
    )
    later = F.filter("adds", lambda add: F.col("sale").isNull() | (add > F.col("sale")))
    entry = F.struct(
        "product", F.col("sale").isNotNull().alias("sold"), F.size("left").cast("long").alias("adds"), F.array_max("left.at").alias("added_us")
    )
    visitors = products.withColumn("left", later).groupBy("window", "visitor").agg(
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.collect_list(F.when(F.col("sale").isNotNull() | (F.size("left") > 0), entry)).alias("items"),
    )
    columns = {"products": "product", "sold": "sold", "adds": "adds", "added_us": "added_us"}
    return visitors.select(
        F.col("window.end").alias("window_end"), "visitor", "first_us", "last_us",
        *(F.col(f"items.{field}").alias(name) for name, field in columns.items()),
    )


def cart_tracker(gap: int | str = "30 minutes"):
    """The ``applyInPandasWithState`` function that follows one visitor's session."""
    gap_us = seconds(gap) * MICROS

    def report(visitor: str, start: int, carts: dict[str, tuple[int, int]]) -> list[tuple]:
        return [(visitor, start, product, adds, added) for product, (adds, added) in carts.items()]

    def track(key, chunks, state):
        if key[0] is None:
            return
        start, last, *lists = state.get if state.exists else (None, None, [], [], [])
        carts = {product: (adds, added) for product, adds, added in zip(*lists)}
        if state.hasTimedOut:
            state.remove()
            if carts:
                yield pd.DataFrame(report(key[0], start, carts), columns=REPORT)
            return
        ended = []
        for first, latest, *items in ordered_rows(chunks, ["first_us", "last_us", "products", "sold", "adds", "added_us"]):
            if last is None or first - last > gap_us:
                ended += report(key[0], start, carts)
                start, carts = first, {}
            last = latest
            for product, sold, adds, added in zip(*items):
                before = 0 if sold else carts.pop(product, (0, 0))[0]
                carts.pop(product, None)
                if adds or before:
                    carts[product] = (before + int(adds), int(added))
        state.update((start, last, list(carts), [n for n, _ in carts.values()], [t for _, t in carts.values()]))
        state.setTimeoutTimestamp((last + gap_us) // 1000 + 1)
        if ended:
            yield pd.DataFrame(ended, columns=REPORT)

    return track


def abandoned_cart_stream(batches: DataFrame, gap: int | str = "30 minutes") -> DataFrame:
    """``visitor, session_start, product, cart_adds, last_added`` of ended sessions, from closed batches."""
    left = batches.withWatermark("window_end", "0 seconds").groupBy("visitor").applyInPandasWithState(
        cart_tracker(gap), REPORT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
    return left.select(
        "visitor",
        F.timestamp_micros("start_us").alias("session_start"),
        "product",
        "cart_adds",
        F.timestamp_micros("added_us").alias("last_added"),
    )
