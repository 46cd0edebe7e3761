"""Structured Streaming forms of the windowed jobs.

Every job takes a streaming DataFrame with the columns of the matching table
and returns a streaming DataFrame in append mode: a window's row is emitted
once, when the watermark (latest event time seen minus ``delay``) passes the
window's end.  Rows later than the watermark would be dropped, so ``delay``
must cover how far out of order the input can arrive.  Sliding windows are
computed from slide-sized panes, so each input row is aggregated once.

Results go to an exactly-once Parquet file sink (:func:`append_to_folder`) or,
for per-window rankings, through :func:`ranked_windows_stream`.  The checkpoint of
each query holds its source progress and aggregation state, so a stopped job
resumes where it left off with nothing lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import action_counts, commerce_columns, commerce_fields, decode
from ..operators.spans import count_spans, numbered_panes, window_copies, windows_of_spans
from ..operators.windows import seconds, shift, tumbling_aggregate
from ..plans.access_logs import busiest_urls
from ..plans.commerce import COUNTERS, activity_by_sql, parse_events
from ..plans.page_views import parse_views
from ..plans.words import tokens
from ..sources.tables import tasks_for

# Stored pane counts that a task holds.
TASK_PANES = 250_000


def _interval(duration: int | str) -> str:
    return f"{seconds(duration)} seconds"


def _with_end(df: DataFrame) -> DataFrame:
    return df.withColumn("window_end", F.col("window.end")).drop("window")


# --- text lines -----------------------------------------------------------------------


def word_counts_stream(lines: DataFrame, size: int | str = 1, delay: int | str = 60) -> DataFrame:
    """``window_end, word, n`` per tumbling window of ``arrival_ts``."""
    # No null filter before the aggregation: the optimizer would push it below
    # the watermark, and heartbeat rows (null value) must reach the watermark.
    # A null value simply yields no tokens.
    timed = lines.withWatermark("arrival_ts", _interval(delay))
    toks = timed.select("arrival_ts", F.explode(tokens(F.col("value"))).alias("word"))
    counts = toks.groupBy(F.window("arrival_ts", _interval(size)), "word").agg(F.count(F.lit(1)).alias("n"))
    return _with_end(counts).select("window_end", "word", "n")


WORD_COUNTS = "window_end timestamp, word string, n long"
VISITOR_COUNTS = "window_end timestamp, visitor string, sales long, cart_adds long, page_views long, events long"


def ordered_rows(chunks: Iterable[pd.DataFrame], columns: list[str]) -> list[tuple]:
    """A key's rows from all its chunks, by the first of ``columns``.

    Most keys have a row or two, for which data frame operations would take
    longer than all the rest.
    """
    rows = [row for chunk in chunks for row in zip(*(chunk[column].tolist() for column in columns))]
    return sorted(rows, key=itemgetter(0))


def running_totals(totals: dict[str, str | None]):
    """The ``applyInPandasWithState`` function that adds up a key's closed batches in time order.

    ``totals`` maps each new column to the column it sums, or to None to count
    the batches.  A key's rows may come in several chunks whose times overlap,
    so they are ordered together; there is one row per closed batch, whatever
    its count.
    """

    def add(key, chunks, state):
        before = state.get if state.exists else (0,) * len(totals)
        rows = pd.concat(list(chunks)).sort_values("window_end")
        added = {
            total: start + (rows[counted].cumsum() if counted else np.arange(1, len(rows) + 1))
            for (total, counted), start in zip(totals.items(), before)
        }
        rows = rows.assign(**added)
        state.update(tuple(int(rows[total].iloc[-1]) for total in totals))
        yield rows

    return add


def running_totals_stream(counts: DataFrame, key: str, totals: dict[str, str | None]) -> DataFrame:
    """``counts`` with running totals per ``key`` since the stream began (see :func:`running_totals`).

    ``counts`` is read from the sink of a job that emits closed batches (a
    stateful operator cannot follow an aggregation in one query), so the two
    queries form a chain through an exactly-once folder.  The totals live in
    this query's state store and never expire.  Only per-batch counts reach
    Python (vectorised through Arrow), never raw rows.
    """
    state = ", ".join(f"{total} long" for total in totals)
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in counts.schema)
    return counts.groupBy(key).applyInPandasWithState(
        running_totals(totals), f"{columns}, {state}", state, "append", GroupStateTimeout.NoTimeout
    )


# --- page views -----------------------------------------------------------------------


def unique_message_stream(messages: DataFrame, delay: int | str | None) -> DataFrame:
    """Drop repeated deliveries (same partition and offset) arriving within ``delay``.

    Without a delay every message counts however late it comes; the state then
    remembers each (partition, offset) for good.
    """
    if delay is None:
        return messages.dropDuplicates(["partition", "offset"])
    timed = messages.withWatermark("timestamp", _interval(delay))
    return timed.dropDuplicatesWithinWatermark(["partition", "offset"])


def partial_batches(messages: DataFrame, summarise, folder: str, checkpoint: str) -> DataStreamWriter:
    """Summaries of every micro-batch's unique messages, each in its own ``batch_id=`` folder.

    ``summarise`` takes decoded lines.  Rows of one window that came in several
    micro-batches are combined when they are read, so no message is ever late.
    A batch re-run after a failure overwrites its own folder.
    """
    unique = unique_message_stream(messages, None)
    lines = unique.select("partition", "offset", "timestamp", decode(F.col("value")).alias("line"))

    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def views_per_visitor(lines: DataFrame, size: int | str = 10) -> DataFrame:
    """``window_end, page, visitor, views``: the form in which views of several micro-batches can be combined."""
    return tumbling_aggregate(parse_views(lines), "timestamp", size, ["page", "visitor"], [F.count(F.lit(1)).alias("views")])


def sum_page_visitors(partials: DataFrame) -> DataFrame:
    """Views and exact distinct visitors per page and window, from :func:`views_per_visitor` rows.

    By visitor first, so no page ever gathers its visitors in one place.
    """
    visitors = partials.groupBy("window_end", "page", "visitor").agg(F.sum("views").alias("views"))
    return visitors.groupBy("window_end", "page").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("unique_visitors")
    )


# --- shop activity -----------------------------------------------------------------------


def events_and_heartbeats(lines: DataFrame) -> DataFrame:
    """Parsed shop events, and a row without any field for every message without a payload."""
    fields = lines.withColumn("fields", commerce_fields(F.col("line"))).where(F.col("line").isNull() | (F.size("fields") == 6))
    return fields.select("partition", "offset", "timestamp", *commerce_columns(F.col("fields")))


def visitor_activity_stream(
    messages: DataFrame, size: int | str = 300, slide: int | str = 10, delay: int | str = 600
) -> DataFrame:
    """Per visitor and sliding window: sales, cart adds, page views and events."""
    unique = unique_message_stream(messages, delay)
    lines = unique.select("partition", "offset", "timestamp", decode(F.col("value")).alias("line"))
    events = parse_events(lines)
    panes = events.groupBy(F.window("timestamp", _interval(slide)), "visitor").agg(*action_counts())
    windows = panes.groupBy(
        F.window(F.window_time("window"), _interval(size), _interval(slide)), "visitor"
    ).agg(*[F.sum(c).alias(c) for c in COUNTERS])
    return _with_end(windows).select("window_end", "visitor", *COUNTERS)


def activity_by_statement(messages: DataFrame, folder: str, checkpoint: str, size: int | str = 10) -> DataStreamWriter:
    """Runs the activity SQL statement on every micro-batch.

    A window's messages may come in several micro-batches, so its rows are
    summed when they are read.
    """
    return partial_batches(messages, lambda lines: activity_by_sql(parse_events(lines), size), folder, checkpoint)


def activity_per_pane(lines: DataFrame, slide: int | str = 10) -> DataFrame:
    """The activity counts of each visitor and slide-sized pane."""
    return tumbling_aggregate(parse_events(lines), "timestamp", slide, ["visitor"], action_counts())


def sum_activity(panes: DataFrame, size: int | str = 300, slide: int | str = 10) -> DataFrame:
    """Visitor activity per sliding window, from :func:`activity_per_pane` rows of any number of micro-batches."""
    spans = count_spans(numbered_panes(panes, slide), "visitor", window_copies(size, slide), tasks_for(panes, TASK_PANES), COUNTERS)
    return windows_of_spans(spans, slide).select("window_end", "visitor", *COUNTERS)


# --- access logs --------------------------------------------------------------------------


def _urls_keeping_heartbeats(timed: DataFrame) -> DataFrame:
    """``arrival_ts, url`` with a null url for heartbeat rows (null value)."""
    from ..functions import is_valid_line, url_or_label

    value = F.col("value")
    url = F.when(value.isNotNull(), url_or_label(value, is_valid_line(value)))
    return timed.select("arrival_ts", url.alias("url"))


def url_panes_stream(lines: DataFrame, slide: int | str = 10, delay: int | str = 60) -> DataFrame:
    """``window_end, url, n`` per closed pane.

    Heartbeat rows (null value) get a null url, which no real line has; they
    advance the watermark and are dropped by the consumer.
    """
    urls = _urls_keeping_heartbeats(lines.withWatermark("arrival_ts", _interval(delay)))
    panes = urls.groupBy(F.window("arrival_ts", _interval(slide)), "url").agg(F.count(F.lit(1)).alias("n"))
    return _with_end(panes).select("window_end", "url", "n")


def showing_closed_panes(lines: DataFrame, slide: int | str = 10, delay: int | str = 60) -> DataFrame:
    """``lines`` with a second row for each heartbeat (null value), in the last pane that the heartbeat closes.

    Closed panes then show how far time has come, also while traffic is quiet.
    """
    closed = shift(F.col("arrival_ts"), -seconds(delay) - seconds(slide))
    times = F.when(F.col("value").isNull(), F.array("arrival_ts", closed)).otherwise(F.array("arrival_ts"))
    return lines.select(F.explode(times).alias("arrival_ts"), "value")


# --- sinks ---------------------------------------------------------------------------------


def append_to_folder(df: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Exactly-once Parquet sink: committed files are listed in the sink's own log."""
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )


def ranked_windows_stream(
    panes: DataFrame, folder: str, checkpoint: str, size: int | str = 600, slide: int | str = 10, k: int = 10
) -> DataStreamWriter:
    """Ranks the ``k`` most requested urls of every sliding window, once, when the window's last pane has closed.

    ``panes`` comes from :func:`url_panes_stream`.  Every micro-batch stores its
    closed panes, and those before them that are still in an open window, in
    ``<folder>-panes``; so it reads only what the one before it stored.  A batch
    re-run after a failure overwrites its own folders.
    """
    copies = window_copies(size, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, stored = batch.sparkSession, f"{folder}-panes"
        held, ranked_to = numbered_panes(batch, slide).select("url", "step", "n"), None
        if batch_id:
            earlier = spark.read.parquet(f"{stored}/batch={batch_id - 1}")
            ranked_to = earlier.agg(F.max("step")).first()[0]
        if ranked_to is not None:
            held = held.unionByName(earlier.where(F.col("step") > ranked_to - copies))
        held.write.mode("overwrite").parquet(f"{stored}/batch={batch_id}")
        held = spark.read.parquet(f"{stored}/batch={batch_id}")
        closed_to = held.agg(F.max("step")).first()[0]
        following = None if ranked_to is None else ranked_to + 1
        spans = count_spans(held.where(F.col("url").isNotNull()), "url", copies, tasks_for(held, TASK_PANES))
        closed = spans.withColumns(
            {"first": F.greatest("first", F.lit(following)), "last": F.least("last", F.lit(closed_to))}
        ).where(F.col("last") >= F.col("first"))
        busiest_urls(closed, size, slide, k).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return panes.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)


def partial_word_counts(lines: DataFrame, folder: str, checkpoint: str, size: int | str = 1) -> DataStreamWriter:
    """Per micro-batch word counts per window, each batch in its own ``batch_id=`` folder.

    No state and no watermark: nothing is ever late, and each input file is
    read once (tracked by the checkpoint).  A batch re-run after a failure
    overwrites its own folder, so partial counts are written exactly once.
    :func:`sum_partial_counts` gives the final counts.
    """
    from ..plans.words import word_counts

    def write(batch: DataFrame, batch_id: int) -> None:
        word_counts(batch, size).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def sum_partial_counts(partials: DataFrame) -> DataFrame:
    """Final ``window_end, word, n`` from per-batch partial counts."""
    return partials.groupBy("window_end", "word").agg(F.sum("n").alias("n"))


# --- event-time windows ------------------------------------------------------------------------


def url_counts_event_time_stream(lines: DataFrame, size: int | str = 60, delay: int | str = 600) -> DataFrame:
    """URL counts per tumbling window of the request time written in each line.

    Lines whose request time is older than the watermark (newest request time
    seen minus ``delay``) are dropped as late; a window is emitted once the
    watermark passes its end.  Lines without a readable request time, or with
    one more than ``delay`` after their arrival, carry no event time and are
    left out.  Heartbeat rows (null value) advance the watermark to their arrival.
    """
    from ..functions import field, is_valid_line, request_time, url_or_label

    value = F.col("value")
    valid = is_valid_line(value)
    written = F.when(value.isNull(), F.col("arrival_ts")).when(valid, request_time(field(value, "date_time", valid)))
    timed = lines.select(
        "arrival_ts", written.alias("request_time"), F.when(value.isNotNull(), url_or_label(value, valid)).alias("url")
    ).where(F.col("request_time") <= shift(F.col("arrival_ts"), seconds(delay)))
    counts = timed.withWatermark("request_time", _interval(delay)).groupBy(
        F.window("request_time", _interval(size)), "url"
    ).agg(F.count("url").alias("n"))
    return _with_end(counts.where("n > 0")).select("window_end", "url", "n")


def visitor_activity_event_time_stream(
    messages: DataFrame, size: int | str = 300, slide: int | str = 10, delay: int | str = 600
) -> DataFrame:
    """Visitor activity in sliding windows of each event's recovered own time.

    The event time (12-hour producer text resolved against broker time)
    drives the only watermark: repeated deliveries, identical rows with the
    same event time, are dropped within it, events older than it are dropped
    as late, and windows are emitted once it passes their end.  Events dated
    more than ``delay`` after their broker time are left out, so that one wrong
    clock does not make all others late.  Heartbeats (null value) advance the
    watermark to their broker time.
    """
    from ..functions import producer_time

    events = events_and_heartbeats(messages.select("partition", "offset", "timestamp", decode(F.col("value")).alias("line")))
    written = F.when(F.col("event_ts").isNull(), F.col("timestamp")).otherwise(producer_time(F.col("event_ts"), F.col("timestamp")))
    timed = (
        events.withColumn("event_time", written)
        .where(F.col("event_time") <= shift(F.col("timestamp"), seconds(delay)))
        .withWatermark("event_time", _interval(delay))
        .dropDuplicatesWithinWatermark(["partition", "offset"])
    )
    panes = timed.groupBy(F.window("event_time", _interval(slide)), "visitor").agg(*action_counts())
    windows = panes.groupBy(
        F.window(F.window_time("window"), _interval(size), _interval(slide)), "visitor"
    ).agg(*[F.sum(c).alias(c) for c in COUNTERS])
    return _with_end(windows.where("visitor IS NOT NULL")).select("window_end", "visitor", *COUNTERS)
