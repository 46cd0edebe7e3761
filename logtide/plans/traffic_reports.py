"""Reports over access-log lines for those who run the web servers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import INVALID
from ..functions.split import split_fields
from ..operators.windows import tumbling_aggregate, utc_date
from ..session import materialize
from ..sources.tables import access_log_lines
from .access_logs import PARSED_ACCESS_LOG_SQL, parse_lines


def status_counts_per_minute(spark: SparkSession, base_dir: str, size: int | str = 60) -> DataFrame:
    """Lines per HTTP status and minute of arrival; lines that don't parse count under the invalid label."""
    parsed = parse_lines(access_log_lines(spark, base_dir))
    statuses = parsed.select("arrival_ts", F.coalesce("status", F.lit(INVALID)).alias("status"))
    return tumbling_aggregate(statuses, "arrival_ts", size, ["status"], [F.count(F.lit(1)).alias("n")])


def daily_traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and path (the url without its query string): requests, distinct ips, failures and bytes sent.

    A size that is not 1 to 12 digits, such as ``-``, adds nothing.
    """
    parsed = parse_lines(access_log_lines(spark, base_dir))
    size = F.when(F.col("bytes").rlike(r"\A[0-9]{1,12}\z"), F.col("bytes")).cast("long")
    failed = lambda digit: F.count_if(F.col("status").startswith(digit))
    return (
        parsed.select(
            utc_date(F.col("arrival_ts")).alias("day"),
            F.substring_index("url", "?", 1).alias("path"),
            "ip",
            "status",
            size.alias("sent"),
        )
        .groupBy("day", "path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("unique_ips"),
            failed("4").alias("client_errors"),
            failed("5").alias("server_errors"),
            F.coalesce(F.sum("sent"), F.lit(0)).alias("bytes_sent"),
        )
    )


def broken_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urls whose latest answer is 404, with the pages that link to them.

    Per url and referer: since when the url has answered nothing but 404, and
    the hits, distinct visitors and latest hit that came from there since then.
    Lines that don't parse or whose request isn't three tokens are left out.
    """
    parsed = parse_lines(access_log_lines(spark, base_dir))
    # Time and line as one number, which aggregates need not sort for.
    at = F.unix_micros("arrival_ts").cast("decimal(18,0)") * F.lit(Decimal(10**19)) + F.col("line_id")
    lines = parsed.where(F.col("is_valid") & (F.size(split_fields(F.col("request"), " ")) == 3)).select(
        "url", at.alias("at"), F.when(F.col("status") == "404", F.struct("referer", "ip", "arrival_ts", "line_id")).alias("missing")
    )
    # The log is parsed once; of the lines that were answered only one row per url is kept.
    seen = materialize(lines.groupBy("url", "missing").agg(F.max("at").alias("at"), F.count(F.lit(1)).alias("n")))
    answered = seen.where("missing IS NULL").select("url", F.col("at").alias("answered"))
    broken = (
        seen.where("missing IS NOT NULL")
        .join(answered, "url", "left")
        .where("answered IS NULL OR at > answered")
        .select("url", "missing.*", "n")
    )
    links = broken.groupBy("url", "referer").agg(
        F.sum("n").alias("hits"),
        F.count_distinct("ip").alias("visitors"),
        F.max("arrival_ts").alias("last_hit"),
    )
    since = broken.groupBy("url").agg(F.min("arrival_ts").alias("broken_since"))
    return links.join(since, "url").select("url", "referer", "broken_since", "hits", "visitors", "last_hit")


STATUS_COUNTS_PER_MINUTE_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT make_timestamp(_us - (_us % 60000000) + 60000000) AT TIME ZONE 'UTC' AS window_end,
       coalesce(status, 'InvalidLogFound') AS status, count(*) AS n
FROM parsed GROUP BY ALL"""

DAILY_TRAFFIC_REPORT_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT make_timestamp(_us)::DATE AS day, split_part(url, '?', 1) AS path, count(*) AS requests,
       count(DISTINCT ip) AS unique_ips,
       count(*) FILTER (WHERE status[1] = '4') AS client_errors,
       count(*) FILTER (WHERE status[1] = '5') AS server_errors,
       coalesce(sum(CASE WHEN regexp_full_match(bytes, '[0-9]{1,12}') THEN bytes::BIGINT END), 0)::BIGINT AS bytes_sent
FROM parsed GROUP BY ALL"""


BROKEN_LINKS_SQL = PARSED_ACCESS_LOG_SQL + """
, answers AS (
  SELECT *, bool_and(status = '404') OVER (
    PARTITION BY url ORDER BY arrival_ts, line_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS broken
  FROM parsed
  WHERE is_valid AND (url <> 'InvalidLogFound' OR regexp_full_match(request, '[^ ]* InvalidLogFound [^ ]+ *'))
)
SELECT url, referer, min(min(arrival_ts)) OVER (PARTITION BY url) AS broken_since, count(*) AS hits,
       count(DISTINCT ip) AS visitors, max(arrival_ts) AS last_hit
FROM answers WHERE broken GROUP BY url, referer"""
