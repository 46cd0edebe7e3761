"""Reports on how visitors move through the site, come back and buy.

All group a visitor's events into visits at gaps of over 30 minutes, from
summaries of 30-minute buckets, so that the busiest visitor is no single task's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sessions import GapSessions
from ..operators.windows import utc_date
from .commerce import EVENTS_SQL, events
from .page_views import PAGE_VIEWS_SQL, views

POSITION = ("partition", "offset")


def page_transitions(spark: SparkSession, base_dir: str, gap: int | str = "30 minutes") -> DataFrame:
    """How often each page leads to each other page; null stands before a visit's first page and after its last."""
    visits = GapSessions(views(spark, base_dir), "visitor", "timestamp", POSITION, gap)
    order = F.struct("timestamp", *POSITION)
    within = Window.partitionBy("visitor", "_bucket").orderBy("timestamp", *POSITION)
    inner = (
        visits.bucketed()
        .select(F.lag("page").over(within).alias("from_page"), F.col("page").alias("to_page"), F.row_number().over(within).alias("nth"))
        .where("nth > 1")
        .groupBy("from_page", "to_page")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ends = [F.min_by("page", order).alias("first_page"), F.max_by("page", order).alias("last_page")]
    linked = visits.link_buckets(visits.bucket_summary(ends))
    along = Window.partitionBy("visitor", "session_start").orderBy("_bucket")
    last_of_visit = F.lead("last_page").over(along).isNull()
    steps = linked.select(
        F.struct(F.lag("last_page").over(along).alias("from_page"), F.col("first_page").alias("to_page")).alias("arrival"),
        F.when(last_of_visit, F.struct(F.col("last_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))).alias("exit"),
    )
    between = steps.select(F.explode(F.array_compact(F.array("arrival", "exit"))).alias("step")).select("step.*", F.lit(1).cast("long").alias("n"))
    return inner.unionByName(between).groupBy("from_page", "to_page").agg(F.sum("n").alias("n"))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the visitors first seen on each UTC day, how many and what share came on each later day."""
    days = views(spark, base_dir).select("visitor", utc_date(F.col("timestamp")).alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("visitor"))
    counted = (
        days.select("day", first_day.alias("first_day"))
        .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counted.withColumn("share", F.col("visitors") / everyone)


def sales_by_entry_referrer(spark: SparkSession, base_dir: str, gap: int | str = "30 minutes") -> DataFrame:
    """Per UTC day and referrer that began a session: sessions, those that bought, and their sales."""
    sessions = GapSessions(events(spark, base_dir), "visitor", "timestamp", POSITION, gap)
    summary = sessions.bucket_summary(
        [
            F.count_if(F.col("action") == "sale").alias("sales"),
            F.min_by("referrer", F.struct("timestamp", *POSITION)).alias("referrer"),
        ]
    )
    whole = sessions.link_buckets(summary).groupBy("visitor", "session_start").agg(
        F.sum("sales").alias("sales"), F.min_by("referrer", "_bucket").alias("referrer")
    )
    return whole.groupBy(utc_date(F.col("session_start")).alias("day"), "referrer").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("sales") > 0).alias("buying_sessions"), F.sum("sales").alias("sales")
    )


# --- reference SQL (DuckDB): every event placed in its visit by a window over all of a visitor's events ----


def _numbered_visits(rows: str) -> str:
    return f"""
, gaps AS (
  SELECT *, coalesce(_us - lag(_us) OVER (PARTITION BY visitor ORDER BY _us, partition, "offset") > 1800000000, true) AS _new
  FROM {rows}
), visits AS (
  SELECT *, sum(_new::INT) OVER (PARTITION BY visitor ORDER BY _us, partition, "offset" ROWS UNBOUNDED PRECEDING) AS _visit
  FROM gaps
)"""


PAGE_TRANSITIONS_SQL = PAGE_VIEWS_SQL + _numbered_visits("pv") + """
, steps AS (
  SELECT page, lag(page) OVER w AS before, lead(page) OVER w IS NULL AS leaves FROM visits
  WINDOW w AS (PARTITION BY visitor, _visit ORDER BY _us, partition, "offset")
)
SELECT from_page, to_page, count(*) AS n FROM (
  SELECT before AS from_page, page AS to_page FROM steps
  UNION ALL SELECT page, NULL FROM steps WHERE leaves
) GROUP BY ALL"""

VISITOR_RETENTION_SQL = PAGE_VIEWS_SQL + """
, days AS (SELECT DISTINCT visitor, make_timestamp(_us)::DATE AS day FROM pv)
, firsts AS (SELECT visitor, min(day) AS first_day FROM days GROUP BY visitor)
, sizes AS (SELECT first_day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS visitors, count(*) / any_value(n) AS share
FROM days JOIN firsts USING (visitor) JOIN sizes USING (first_day) GROUP BY first_day, days_later"""

SALES_BY_ENTRY_REFERRER_SQL = EVENTS_SQL + _numbered_visits("ev") + """
, sessions AS (
  SELECT make_timestamp(min(_us))::DATE AS day, count(*) FILTER (WHERE action = 'sale') AS sales,
         first(referrer ORDER BY _us, partition, "offset") AS referrer
  FROM visits GROUP BY visitor, _visit
)
SELECT day, referrer, count(*) AS sessions, count(*) FILTER (WHERE sales > 0) AS buying_sessions, sum(sales)::BIGINT AS sales
FROM sessions GROUP BY ALL"""
