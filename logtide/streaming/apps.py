"""Runnable streaming applications: source, job, sink and checkpoint wired together.

Each ``run_*`` function starts the application's queries on a source stream,
writes results to ``out`` and keeps progress and state under ``state``.
``trigger`` is a ``DataStreamWriter.trigger`` keyword dict: the default
processes everything available and stops (a backfill or a scheduled run);
``{"processingTime": "5 seconds"}`` keeps the job running.  Calling a
``run_*`` function again with the same folders resumes from the checkpoint.
They return the query, or the list of chained queries, to be awaited or stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..functions import decode
from ..operators.windows import MICROS, seconds
from ..plans.access_logs import rank_live_states
from ..plans.commerce import COUNTERS
from ..sources.streams import table_stream
from ..sources.tables import matching_paths, remove_own_folder
from . import jobs
from .activity_table import ActivityTable
from .carts import BATCH_SCHEMA as CART_BATCHES
from .carts import abandoned_cart_stream, closed_cart_batches
from .ip_sessions import BATCH_SCHEMA, closed_ip_batches, ip_session_feed
from .keyed_table import KeyedTable
from .outbox import publish_events
from .url_windows import PANE_SCHEMA, top_urls_of_changes, url_count_changes

AVAILABLE_NOW = {"availableNow": True}


def _run(writer: DataStreamWriter, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or AVAILABLE_NOW)).start()
    if (trigger or AVAILABLE_NOW) == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def run_word_counts(lines: DataFrame, out: str, state: str, size=1, delay=60, trigger=None) -> StreamingQuery:
    """Word counts per tumbling window of arrival time."""
    return _run(jobs.append_to_folder(jobs.word_counts_stream(lines, size, delay), out, f"{state}/counts"), trigger)


def _run_totals(spark, closed: DataFrame, schema: str, key: str, totals: dict, out: str, state: str, trigger):
    """Closed batches to ``<out>/batch_counts``, then the same rows with running totals to ``<out>/running``."""
    first = _run(jobs.append_to_folder(closed, f"{out}/batch_counts", f"{state}/counts"), trigger)
    counts = table_stream(spark, f"{out}/batch_counts", schema=schema)
    running = jobs.running_totals_stream(counts, key, totals)
    return [first, _run(jobs.append_to_folder(running, f"{out}/running", f"{state}/running"), trigger)]


def run_running_word_counts(
    spark: SparkSession, lines: DataFrame, out: str, state: str, batch=5, delay=60, trigger=None
) -> list[StreamingQuery]:
    """Per batch and word: its count, the total so far and the number of batches that held it so far."""
    closed = jobs.word_counts_stream(lines, batch, delay)
    totals = {"total": "n", "batches_seen": None}
    return _run_totals(spark, closed, jobs.WORD_COUNTS, "word", totals, out, state, trigger)


def run_visitor_running_totals(
    spark: SparkSession, messages: DataFrame, out: str, state: str, batch=10, delay=600, trigger=None
) -> list[StreamingQuery]:
    """Per batch and active visitor: the batch's activity and the visitor's totals since the stream began."""
    closed = jobs.visitor_activity_stream(messages, batch, batch, delay)
    totals = {f"total_{name}": name for name in COUNTERS}
    return _run_totals(spark, closed, jobs.VISITOR_COUNTS, "visitor", totals, out, state, trigger)


def run_activity_by_statement(messages: DataFrame, out: str, state: str, size=10, trigger=None) -> StreamingQuery:
    """Visitor activity by a SQL statement that runs on every micro-batch."""
    return _run(jobs.activity_by_statement(messages, out, state, size), trigger)


def activity_by_statement_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).groupBy("window_end", "visitor").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def run_folder_word_counts(lines: DataFrame, out: str, state: str, size=1, trigger=None) -> StreamingQuery:
    """Word counts of files dropped into a folder: exactly-once partial counts per micro-batch."""
    return _run(jobs.partial_word_counts(lines, out, state, size), trigger)


def folder_word_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return jobs.sum_partial_counts(spark.read.parquet(out))


def run_page_visitors(messages: DataFrame, out: str, state: str, size=10, trigger=None) -> StreamingQuery:
    """Page views per visitor of every micro-batch; however late a message comes, it counts."""
    return _run(jobs.partial_batches(messages, lambda lines: jobs.views_per_visitor(lines, size), out, state), trigger)


def page_visitors_result(spark: SparkSession, out: str) -> DataFrame:
    return jobs.sum_page_visitors(spark.read.parquet(out))


def run_visitor_activity(messages: DataFrame, out: str, state: str, slide=10, trigger=None) -> StreamingQuery:
    """Visitor activity per pane of every micro-batch; however late a message comes, it counts."""
    return _run(jobs.partial_batches(messages, lambda lines: jobs.activity_per_pane(lines, slide), out, state), trigger)


def visitor_activity_result(spark: SparkSession, out: str, size=300, slide=10) -> DataFrame:
    """Activity in sliding windows, from the panes that :func:`run_visitor_activity` stored."""
    return jobs.sum_activity(spark.read.parquet(out), size, slide)


def run_abandoned_carts(
    spark: SparkSession, messages: DataFrame, out: str, state: str, batch=10, gap="30 minutes", delay=600, trigger=None
) -> list[StreamingQuery]:
    """What visitors left in their carts, to ``<out>/carts`` once per session, after ``gap`` without an event."""
    closed = jobs.append_to_folder(closed_cart_batches(messages, batch, delay), f"{out}/batches", f"{state}/batches")
    first = _run(closed, trigger)
    carts = abandoned_cart_stream(table_stream(spark, f"{out}/batches", schema=CART_BATCHES), gap)
    return [first, _run(jobs.append_to_folder(carts, f"{out}/carts", f"{state}/carts"), trigger)]


def run_publish_events(
    messages: DataFrame, table: str, state: str, topic="logs_stream", partitions=8, trigger=None
) -> StreamingQuery:
    """Shop events to a new topic, stored as a table of messages."""
    return _run(publish_events(messages, table, state, topic, partitions), trigger)


def run_top_urls(lines: DataFrame, out: str, state: str, size=600, slide=10, k=10, delay=60, trigger=None) -> StreamingQuery:
    """The busiest urls of every sliding window, published to ``out`` as the window closes."""
    panes = jobs.url_panes_stream(jobs.showing_closed_panes(lines, slide, delay), slide, delay)
    return _run(jobs.ranked_windows_stream(panes, out, state, size, slide, k), trigger)


def run_url_windows(
    spark: SparkSession, lines: DataFrame, out: str, state: str, size=600, slide=10, delay=60, trigger=None
) -> list[StreamingQuery]:
    """Url counts of the sliding window, kept in state; their changes go to ``<out>/changes``."""
    panes = jobs.append_to_folder(jobs.url_panes_stream(lines, slide, delay), f"{out}/panes", f"{state}/panes")
    first = _run(panes, trigger)
    changes = url_count_changes(table_stream(spark, f"{out}/panes", schema=PANE_SCHEMA), size, slide)
    return [first, _run(jobs.append_to_folder(changes, f"{out}/changes", f"{state}/changes"), trigger)]


def url_windows_result(spark: SparkSession, out: str, size=600, slide=10, k=10) -> DataFrame:
    """The top urls of every closed window, idle urls listed at zero."""
    return top_urls_of_changes(spark.read.parquet(f"{out}/changes"), size, slide, k)


# --- stored tables --------------------------------------------------------------------


def run_word_totals_table(
    spark: SparkSession, batch_counts: DataFrame, table: str, state: str, trigger=None
) -> StreamingQuery:
    """Merge closed batch counts into the word-totals table (word, total, last_seen).

    Totals live in the query's state (update mode); each micro-batch merges
    only the words it changed.
    """
    totals = batch_counts.groupBy("word").agg(F.sum("n").alias("total"), F.max("window_end").alias("last_seen"))
    target = KeyedTable(spark, table, ("word",))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", state)
        .foreachBatch(lambda df, batch_id: target.write_batch(df, batch_id))
    )
    return _run(writer, trigger)


def word_totals_result(spark: SparkSession, table: str) -> DataFrame:
    return KeyedTable(spark, table, ("word",)).current().select("word", "total", "last_seen")


def run_word_snapshots(spark: SparkSession, batch_counts: DataFrame, snapshot: str, state: str, trigger=None) -> StreamingQuery:
    """After every micro-batch, replace the stored snapshot with the full batches-seen state.

    The snapshot carries its batch end (``as_of``, the newest closed batch).
    Writing the whole state is what the snapshot is for; it is one row per
    word ever seen, written by all tasks in parallel.  Each snapshot is a new
    version that becomes current once it is complete.  The one before stays for
    readers that have just opened it; older ones that this run wrote are removed.
    """
    seen = batch_counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("batches_seen"), F.max("window_end").alias("_last")
    )
    written: list[str] = []

    def write(df: DataFrame, batch_id: int) -> None:
        as_of = df.agg(F.max("_last")).first()[0]
        version = f"{snapshot}/batch={batch_id}"
        df.withColumn("as_of", F.lit(as_of).cast("timestamp")).select("as_of", "word", "batches_seen").write.mode("overwrite").parquet(version)
        written.append(version)
        while len(written) > 2:
            remove_own_folder(spark, written.pop(0))

    writer = seen.writeStream.outputMode("complete").option("checkpointLocation", state).foreachBatch(write)
    return _run(writer, trigger)


def latest_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """The newest complete snapshot written by :func:`run_word_snapshots`."""
    complete = matching_paths(spark, f"{snapshot}/batch=*/_SUCCESS")
    newest = max(int(path.rsplit("/", 2)[1].removeprefix("batch=")) for path in complete)
    return spark.read.parquet(f"{snapshot}/batch={newest}")


def run_visitor_activity_table(
    spark: SparkSession, messages: DataFrame, table: str, state: str, size=300, slide=10, delay=None, trigger=None
) -> StreamingQuery:
    """Merge each micro-batch's activity into a stored table with one row per window and visitor.

    Windows can change at any time, so no message is too late unless a ``delay`` is set.
    """
    unique = jobs.unique_message_stream(messages, delay)
    lines = unique.select("partition", "offset", "timestamp", decode(F.col("value")).alias("line"))
    target = ActivityTable(spark, table, size, slide)
    writer = lines.writeStream.option("checkpointLocation", state).foreachBatch(
        lambda df, batch_id: target.merge(jobs.activity_per_pane(df, slide), batch_id)
    )
    return _run(writer, trigger)


def visitor_activity_table(spark: SparkSession, table: str) -> DataFrame:
    return ActivityTable(spark, table).current()


# --- live ip sessions ---------------------------------------------------------------------


def run_ip_sessions(
    spark: SparkSession, lines: DataFrame, table: str, state: str, batch=5, gap="30 minutes", k=20,
    delay=60, trigger=None,
) -> list[StreamingQuery]:
    """Per-IP session state with idle expiry: a table of live IPs and the ``k`` busiest at every batch end.

    Closed batches go to ``<table>-batches`` and are merged into the table at
    ``table``; the ranking of each batch end is published once, as the batch
    closes, in ``<table>-top``.
    """
    closed = jobs.append_to_folder(closed_ip_batches(lines, batch, k, delay), f"{table}-batches", f"{state}/batches")
    first = _run(closed, trigger)
    feed = ip_session_feed(table_stream(spark, f"{table}-batches", schema=BATCH_SCHEMA), batch, gap, k)
    target = KeyedTable(spark, table, ("ip",), ("window_end",))

    def merge(changes: DataFrame, batch_id: int) -> None:
        target.write_batch(changes, batch_id, F.col("expired"))
        stored = spark.read.parquet(f"{table}/batch={batch_id}").where(~F.col("expired"))
        top = busiest_live_ips(target.current(before=batch_id), stored, batch, gap, k)
        if top is not None:
            top.write.mode("overwrite").parquet(f"{table}-top/batch={batch_id}")

    writer = feed.writeStream.outputMode("append").option("checkpointLocation", f"{state}/sessions").foreachBatch(merge)
    return [first, _run(writer, trigger)]


def busiest_live_ips(before: DataFrame, changes: DataFrame, batch=5, gap="30 minutes", k=20) -> DataFrame | None:
    """The ``k`` busiest live IPs at every batch end that ``changes`` adds to the table ``before``; None if it adds none."""
    newest = changes.agg(F.max(F.unix_micros("window_end"))).first()[0]
    if newest is None:
        return None
    columns = ["window_end", "ip", "session_start", "visits", "clickstream", F.col("last_seen").alias("_last_ts")]
    ranked_to = before.agg(F.max("window_end")).first()[0]
    # What was live before counts from the last ranked batch end on.
    carried = before.withColumn("window_end", F.lit(ranked_to).cast("timestamp")).select(*columns)
    states = changes.select(*columns).unionByName(carried)
    ranked = rank_live_states(states.drop("clickstream"), F.timestamp_micros(F.lit(newest)), batch, gap, k)
    if ranked_to is not None:
        ranked = ranked.where(F.col("window_end") > F.lit(ranked_to))
    clicks = states.select(
        F.col("ip").alias("_ip"), F.col("session_start").alias("_s"), F.col("visits").alias("_v"), "clickstream"
    )
    same = ranked["ip"].eqNullSafe(clicks["_ip"]) & (ranked["session_start"] == clicks["_s"]) & (ranked["visits"] == clicks["_v"])
    return ranked.join(clicks, same).select("window_end", "rank", "ip", "visits", "clickstream")


def live_ip_table(spark: SparkSession, table: str, gap="30 minutes", batch=5) -> DataFrame:
    """The stored table's live IPs after its latest batch end: ip, visits, clickstream, last_seen."""
    current = KeyedTable(spark, table, ("ip",), ("window_end",)).current()
    newest = F.broadcast(current.agg(F.max(F.unix_micros("window_end")).alias("_end")))
    live = F.unix_micros("last_seen") >= F.col("_end") - seconds(gap) * MICROS
    return current.join(newest, live).select("ip", "visits", "clickstream", "last_seen")


def ranked_live_ips(spark: SparkSession, table: str) -> DataFrame:
    """The busiest live IPs at every batch end, as published by :func:`run_ip_sessions`."""
    return spark.read.parquet(f"{table}-top").select("window_end", "rank", "ip", "visits", "clickstream")


def run_url_counts_event_time(lines: DataFrame, out: str, state: str, size=60, delay=600, trigger=None) -> StreamingQuery:
    return _run(jobs.append_to_folder(jobs.url_counts_event_time_stream(lines, size, delay), out, state), trigger)


def run_visitor_activity_event_time(
    messages: DataFrame, out: str, state: str, size=300, slide=10, delay=600, trigger=None
) -> StreamingQuery:
    stream = jobs.visitor_activity_event_time_stream(messages, size, slide, delay)
    return _run(jobs.append_to_folder(stream, out, state), trigger)
