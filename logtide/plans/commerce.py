"""Jobs over the shop-activity topic, timed by broker time.

Shop events are comma-separated producer lines of six fields (event time,
referrer, action, visitor, page, product), split with no quoting.  Lines with
any other field count are dropped; a message delivered twice counts once.
Each function takes ``(spark, base_dir)`` with the ``commerce_messages`` table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    COMMERCE_FIELDS,
    action_counts,
    commerce_columns,
    commerce_field_count,
    commerce_fields,
    producer_time,
)
from ..operators.sessions import GapSessions
from ..operators.spans import sliding_spans, step_end, top_spans, window_copies, windows_of_spans
from ..operators.windows import tumbling_aggregate
from ..sources.tables import TASK_MESSAGES, commerce_messages, message_lines, tasks_for, unique_messages

COUNTERS = ["sales", "cart_adds", "page_views", "events"]


def parse_events(lines: DataFrame) -> DataFrame:
    """Decoded lines to ``partition, offset, timestamp`` and the six text fields."""
    fields = commerce_fields(F.col("line"))
    return (
        lines.where(F.col("line").isNotNull())
        .select("partition", "offset", "timestamp", fields.alias("_f"))
        .where(F.size("_f") == 6)
        .select("partition", "offset", "timestamp", *commerce_columns(F.col("_f")))
    )


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_events(message_lines(commerce_messages(spark, base_dir)))


def parse_commerce_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per kept shop message with its six text fields."""
    return events(spark, base_dir)


def producer_line() -> Column:
    """A parsed event as a producer line: six fields, commas, one line feed.

    Null fields are written as empty strings so fields never shift.
    """
    fields = [F.coalesce(F.col(c), F.lit("")) for c in COMMERCE_FIELDS]
    return F.concat(F.concat_ws(",", *fields), F.lit("\n"))


def format_lines(parsed: DataFrame) -> DataFrame:
    """Parsed events back to producer lines."""
    return parsed.select("partition", "offset", producer_line().alias("line"))


def format_commerce_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept shop events rendered as producer lines, ready to publish."""
    return format_lines(events(spark, base_dir))


def dedupe_commerce_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each shop message once, all columns unchanged."""
    return unique_messages(commerce_messages(spark, base_dir))


def malformed_commerce_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages whose payload is null or does not split into six fields."""
    lines = message_lines(commerce_messages(spark, base_dir))
    counted = lines.withColumn("fields", commerce_field_count(F.col("line")).cast("int"))
    return counted.where(F.col("fields") != 6).select("partition", "offset", "timestamp", "line", "fields")


def commerce_event_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each kept event's own time, recovered from the 12-hour producer text."""
    e = events(spark, base_dir)
    return e.select(
        "partition", "offset", "timestamp", "event_ts",
        producer_time(F.col("event_ts"), F.col("timestamp")).alias("event_time"),
    )


def activity_spans(spark: SparkSession, base_dir: str, key: str, size, slide) -> DataFrame:
    """Action counts per key in sliding windows, as spans of windows with equal counts."""
    tasks = tasks_for(commerce_messages(spark, base_dir), TASK_MESSAGES)
    return sliding_spans(events(spark, base_dir), "timestamp", size, slide, key, action_counts(), COUNTERS, tasks)


def activity_sliding(spark: SparkSession, base_dir: str, key: str, size, slide) -> DataFrame:
    """Action counts per key and sliding window."""
    return windows_of_spans(activity_spans(spark, base_dir, key, size, slide), slide).select("window_end", key, *COUNTERS)


def visitor_activity(spark: SparkSession, base_dir: str, size: int | str = 300, slide: int | str = 10) -> DataFrame:
    """Per visitor and sliding window (default 300 s every 10 s): sales, cart adds, page views, events."""
    return activity_sliding(spark, base_dir, "visitor", size, slide)


def visitor_activity_per_batch(spark: SparkSession, base_dir: str, size: int | str = 10) -> DataFrame:
    """Per visitor and tumbling batch (default 10 s): the four activity counts."""
    return tumbling_aggregate(events(spark, base_dir), "timestamp", size, ["visitor"], action_counts())


def product_activity(spark: SparkSession, base_dir: str, size: int | str = 300, slide: int | str = 10) -> DataFrame:
    """Per product and sliding window: the four activity counts."""
    return activity_sliding(spark, base_dir, "product", size, slide)


def referrer_activity(spark: SparkSession, base_dir: str, size: int | str = 3600) -> DataFrame:
    """Per referrer and tumbling window (default one hour): the four activity counts."""
    return tumbling_aggregate(events(spark, base_dir), "timestamp", size, ["referrer"], action_counts())


def top_visitors_by_sales(
    spark: SparkSession, base_dir: str, size: int | str = 300, slide: int | str = 10, k: int = 10
) -> DataFrame:
    """Per sliding window, the k visitors with the most sales (ties: events, then visitor)."""
    spans = activity_spans(spark, base_dir, "visitor", size, slide).where(F.col("sales") > 0)
    order = F.struct((-F.col("sales")).alias("sales"), (-F.col("events")).alias("events"), "visitor")
    top = top_spans(spans.select("visitor", "sales", "events", "first", "last"), order, k, max(1, window_copies(size, slide) // 6))
    return top.select(step_end(F.col("step"), slide).alias("window_end"), "rank", "visitor", "sales", "events")


def visitor_sessions(spark: SparkSession, base_dir: str, gap: int | str = "30 minutes") -> DataFrame:
    """Each visitor's events split at gaps over ``gap``, with activity counts per session."""
    e = events(spark, base_dir)
    model = GapSessions(e, "visitor", "timestamp", ("partition", "offset"), gap)
    linked = model.link_buckets(model.bucket_summary(action_counts()))
    return linked.groupBy("visitor", "session_start").agg(
        F.max("_last_ts").alias("session_end"), *[F.sum(c).alias(c) for c in COUNTERS]
    ).select("visitor", "session_start", "session_end", *COUNTERS)


def visitor_activity_running_totals(spark: SparkSession, base_dir: str, size: int | str = 10) -> DataFrame:
    """Per batch and active visitor: batch sales and events plus running totals since the start."""
    per_batch = tumbling_aggregate(events(spark, base_dir), "timestamp", size, ["visitor"], action_counts())
    w = Window.partitionBy("visitor").orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select(
        "window_end",
        "visitor",
        "sales",
        "events",
        *[F.sum(c).over(w).alias(f"total_{c}") for c in COUNTERS],
    )


# Each kind of action counted per visitor and batch, over the view ``shop_events``.
ACTIVITY_STATEMENT = """
SELECT window_end, visitor,
  count_if(action = 'sale') AS sales,
  count_if(action = 'add_to_cart') AS cart_adds,
  count_if(action = 'page_view') AS page_views,
  count(1) AS events
FROM shop_events GROUP BY ALL"""


def activity_by_sql(events: DataFrame, size: int | str = 10) -> DataFrame:
    """The per-batch activity counts written as Spark SQL over a temporary view.

    The same statement can run on each micro-batch of a stream inside
    ``foreachBatch`` (``batch.sparkSession.sql``); here it runs on the table.
    """
    from ..operators.windows import window_end

    view = events.select(window_end(F.col("timestamp"), size).alias("window_end"), "visitor", "action")
    view.createOrReplaceTempView("shop_events")
    return events.sparkSession.sql(ACTIVITY_STATEMENT)


def visitor_activity_sql(spark: SparkSession, base_dir: str, size: int | str = 10) -> DataFrame:
    """Per visitor and batch activity computed by a SQL statement over a temporary view."""
    return activity_by_sql(events(spark, base_dir), size)


# --- reference SQL (DuckDB) ------------------------------------------------------------
#
# Over the view ``commerce_messages``: one row per (partition, offset), the
# payload decoded, split at every comma with trailing empty fields dropped,
# six fields kept, one trailing line feed removed from the product.

EVENTS_SQL = r"""
WITH msgs AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", decode(value) AS line
  FROM commerce_messages
), split AS (
  SELECT *, epoch_us("timestamp") AS _us,
    CASE WHEN line IS NULL THEN NULL
         WHEN line = '' THEN ['']
         WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS _f
  FROM msgs
), ev AS (
  SELECT partition, "offset", "timestamp", _us, _f[1] AS event_ts, _f[2] AS referrer, _f[3] AS action,
         _f[4] AS visitor, _f[5] AS page,
         CASE WHEN suffix(_f[6], chr(10)) THEN _f[6][1:-2] ELSE _f[6] END AS product
  FROM split WHERE len(_f) = 6
)
"""

_COUNTS_SQL = """count(*) FILTER (WHERE action = 'sale') AS sales,
  count(*) FILTER (WHERE action = 'add_to_cart') AS cart_adds,
  count(*) FILTER (WHERE action = 'page_view') AS page_views,
  count(*) AS events"""


def _wend(width_s: int) -> str:
    w = width_s * 1_000_000
    return f"make_timestamp(_us - (_us % {w}) + {w}) AT TIME ZONE 'UTC'"


PARSE_COMMERCE_EVENTS_SQL = EVENTS_SQL + """
SELECT partition, "offset", "timestamp", event_ts, referrer, action, visitor, page, product FROM ev"""

FORMAT_COMMERCE_LINES_SQL = EVENTS_SQL + r"""
SELECT partition, "offset",
  concat_ws(',', event_ts, referrer, action, visitor, page, product) || chr(10) AS line FROM ev"""

DEDUPE_COMMERCE_MESSAGES_SQL = """
SELECT DISTINCT ON (partition, "offset") "offset", partition, topic, "timestamp", timestamp_type, key, value
FROM commerce_messages"""

MALFORMED_COMMERCE_LINES_SQL = EVENTS_SQL + """
SELECT partition, "offset", "timestamp", line, coalesce(len(_f), 0)::INTEGER AS fields
FROM split WHERE line IS NULL OR len(_f) <> 6"""

COMMERCE_EVENT_TIMES_SQL = EVENTS_SQL + r"""
, parts AS (
  SELECT *, regexp_full_match(event_ts, '(\d{4}-\d{2}-\d{2}) (0[1-9]|1[0-2]):([0-5]\d):([0-5]\d)\.(\d{1,3})')
            AS _ok
  FROM ev
), readings AS (
  SELECT *,
    epoch_us(try_strptime(
      regexp_extract(event_ts, '^(\d{4}-\d{2}-\d{2}) ', 1) || ' '
      || lpad((regexp_extract(event_ts, ' (\d{2}):', 1)::INTEGER % 12)::VARCHAR, 2, '0')
      || regexp_extract(event_ts, ' \d{2}(:\d{2}:\d{2})\.', 1),
      '%Y-%m-%d %H:%M:%S')) + regexp_extract(event_ts, '\.(\d{1,3})$', 1)::BIGINT * 1000 AS _a
  FROM parts WHERE _ok
)
SELECT p.partition, p."offset", p."timestamp", p.event_ts,
  CASE WHEN r._a IS NULL THEN NULL
       WHEN abs(r._a + 43200000000 - p._us) < abs(r._a - p._us)
         THEN make_timestamp(r._a + 43200000000) AT TIME ZONE 'UTC'
       ELSE make_timestamp(r._a) AT TIME ZONE 'UTC' END AS event_time
FROM parts p LEFT JOIN readings r USING (partition, "offset")"""

_SLIDING_SQL = EVENTS_SQL + f"""
, spread AS (SELECT *, _us - (_us % 10000000) + 10000000 * (1 + i) AS _end FROM ev, range(30) r(i))
"""

VISITOR_ACTIVITY_SQL = _SLIDING_SQL + f"""
SELECT make_timestamp(_end) AT TIME ZONE 'UTC' AS window_end, visitor, {_COUNTS_SQL}
FROM spread GROUP BY ALL"""

PRODUCT_ACTIVITY_SQL = _SLIDING_SQL + f"""
SELECT make_timestamp(_end) AT TIME ZONE 'UTC' AS window_end, product, {_COUNTS_SQL}
FROM spread GROUP BY ALL"""

TOP_VISITORS_BY_SALES_SQL = _SLIDING_SQL + f"""
, act AS (
  SELECT make_timestamp(_end) AT TIME ZONE 'UTC' AS window_end, visitor, {_COUNTS_SQL}
  FROM spread GROUP BY ALL
)
SELECT window_end, rank::INTEGER AS rank, visitor, sales, events FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY sales DESC, events DESC, visitor) AS rank
  FROM act WHERE sales > 0
) WHERE rank <= 10"""

VISITOR_ACTIVITY_PER_BATCH_SQL = EVENTS_SQL + f"""
SELECT {_wend(10)} AS window_end, visitor, {_COUNTS_SQL} FROM ev GROUP BY ALL"""

REFERRER_ACTIVITY_SQL = EVENTS_SQL + f"""
SELECT {_wend(3600)} AS window_end, referrer, {_COUNTS_SQL} FROM ev GROUP BY ALL"""

VISITOR_SESSIONS_SQL = EVENTS_SQL + f"""
, lagged AS (
  SELECT *, lag(_us) OVER (PARTITION BY visitor ORDER BY "timestamp", partition, "offset") AS _prev FROM ev
), marked AS (
  SELECT *, sum(CASE WHEN _prev IS NULL OR _us - _prev > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY visitor ORDER BY "timestamp", partition, "offset") AS sid
  FROM lagged
)
SELECT visitor, min("timestamp") AS session_start, max("timestamp") AS session_end, {_COUNTS_SQL}
FROM marked GROUP BY visitor, sid"""

VISITOR_ACTIVITY_RUNNING_TOTALS_SQL = EVENTS_SQL + f"""
, b AS (SELECT {_wend(10)} AS window_end, visitor, {_COUNTS_SQL} FROM ev GROUP BY ALL)
SELECT window_end, visitor, sales, events,
  sum(sales) OVER w::BIGINT AS total_sales, sum(cart_adds) OVER w::BIGINT AS total_cart_adds,
  sum(page_views) OVER w::BIGINT AS total_page_views, sum(events) OVER w::BIGINT AS total_events
FROM b WINDOW w AS (PARTITION BY visitor ORDER BY window_end)"""

INGEST_COMMERCE_EVENTS_SQL = COMMERCE_EVENT_TIMES_SQL.replace(
    """SELECT p.partition, p."offset", p."timestamp", p.event_ts,""",
    """SELECT p.partition, p."offset", p."timestamp", CAST(p."timestamp" AS DATE) AS event_date, p.event_ts,""",
).replace(
    """       ELSE make_timestamp(r._a) AT TIME ZONE 'UTC' END AS event_time
FROM parts p""",
    """       ELSE make_timestamp(r._a) AT TIME ZONE 'UTC' END AS event_time,
  p.referrer, p.action, p.visitor, p.page, p.product
FROM parts p""",
)
