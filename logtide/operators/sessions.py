"""Inactivity-gap sessions per key, built to survive hot keys.

A key's events, in time order, form one session until two consecutive events
are more than ``gap`` apart; a gap of exactly ``gap`` continues the session.

The usual formulation (``lag`` over a window partitioned by key) puts every
event of a key into one task, which fails when one key (a crawler IP, a busy
visitor) holds a large share of all rows.  Instead, events are summarised per
key and epoch-aligned *bucket* of length ``gap``: two events in the same bucket
are less than ``gap`` apart, so a session boundary can only fall between
buckets.  The summary (first and last time, count) is an ordinary aggregate
with map-side combining, and it holds at most one row per key per ``gap`` of
time, so the window that links buckets into sessions is bounded by the time
span of the data, never by the volume of a key.

Ordered "first k values of a session" lists use the same buckets: a
``row_number() <= k`` per (key, bucket), which Spark plans as a partial top-k
before the shuffle, then a second bounded top-k per session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import top_k
from .windows import MICROS, seconds, window_start_micros


@dataclass(frozen=True)
class GapSessions:
    """Sessions of ``events`` grouped by ``key`` and ordered by ``order`` (time first).

    ``events`` must have the key column, the timestamp column ``ts`` and the
    tie-breaking columns in ``order``.  Null keys form their own group.
    """

    events: DataFrame
    key: str
    ts: str
    order: tuple[str, ...]
    gap: int | str

    @property
    def gap_micros(self) -> int:
        return seconds(self.gap) * MICROS

    def bucketed(self) -> DataFrame:
        """The events with the ``_bucket`` of time that they lie in."""
        return self.events.withColumn("_bucket", window_start_micros(F.col(self.ts), self.gap))

    def bucket_summary(self, extra_aggs: list[Column] | None = None) -> DataFrame:
        """One row per (key, bucket): first and last time, event count and ``extra_aggs``."""
        ts = F.col(self.ts)
        return self.bucketed().groupBy(self.key, "_bucket").agg(
            F.min(ts).alias("_first_ts"),
            F.max(ts).alias("_last_ts"),
            F.count(F.lit(1)).alias("_n"),
            *(extra_aggs or []),
        )

    def link_buckets(self, summary: DataFrame) -> DataFrame:
        """Add ``session_start`` to each bucket row of ``summary``."""
        w = Window.partitionBy(self.key).orderBy("_bucket")
        prev_last = F.lag("_last_ts").over(w)
        gap_over = (F.unix_micros("_first_ts") - F.unix_micros(prev_last)) > F.lit(self.gap_micros)
        starts = summary.withColumn(
            "_starts", F.when(prev_last.isNull() | gap_over, F.col("_first_ts"))
        )
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return starts.withColumn(
            "session_start", F.last("_starts", ignorenulls=True).over(running)
        ).drop("_starts")

    def sessions(self, linked: DataFrame | None = None) -> DataFrame:
        """One row per session: key, session_start, session_end, visits."""
        linked = self.link_buckets(self.bucket_summary()) if linked is None else linked
        return linked.groupBy(self.key, "session_start").agg(
            F.max("_last_ts").alias("session_end"), F.sum("_n").alias("visits")
        )

    def first_values(self, value: str, k: int, linked: DataFrame | None = None) -> DataFrame:
        """Per session, ``value`` of its first ``k`` events in order: key, session_start, values."""
        linked = self.link_buckets(self.bucket_summary()) if linked is None else linked
        order = [F.col(self.ts)] + [F.col(c) for c in self.order]
        cand = top_k(
            self.bucketed().select(self.key, "_bucket", self.ts, *self.order, value),
            [self.key, "_bucket"],
            order,
            k,
            "_r",
        )
        mapping = linked.select(
            F.col(self.key).alias("_mkey"), F.col("_bucket").alias("_mbucket"), "session_start"
        )
        joined = cand.join(
            mapping,
            cand[self.key].eqNullSafe(mapping["_mkey"]) & (cand["_bucket"] == mapping["_mbucket"]),
        ).drop("_mkey", "_mbucket")
        ranked = top_k(joined, [self.key, "session_start"], order, k, "_r")
        return ordered_list(ranked, [self.key, "session_start"], "_r", value, "values")


def ordered_list(df: DataFrame, keys: list[str], rank: str, value: str, alias: str) -> DataFrame:
    """Group ``df`` by ``keys`` and list ``value`` in ``rank`` order (groups are small)."""
    pairs = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(pairs, lambda p: p["v"]).alias(alias))


def first_values_per_key(
    df: DataFrame, key: str, order: list[Column], value: str, k: int, alias: str
) -> DataFrame:
    """Per key, ``value`` of its first ``k`` rows by ``order``.

    The ``row_number() <= k`` filter is planned as a partial top-k on each map
    task, so at most ``k`` rows per key and task are shuffled, however hot the key.
    """
    ranked = top_k(df, [key], order, k, "_r")
    return ordered_list(ranked, [key], "_r", value, alias)
