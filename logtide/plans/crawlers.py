"""Client IPs that behave like crawlers rather than people.

People make few requests, to few pages, and sleep at night.  Each IP gets a
score from 0 to 1, the mean of three parts:

* volume: its requests against those of the median client; 100 times as many count fully;
* breadth: the same for the different urls it asked for;
* round the clock: in how many of the 24 hours of the day it was ever active.

An IP whose agents mostly call themselves a bot, crawler or spider gets the
share of those requests instead, if that is higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import INVALID
from ..operators.windows import MICROS
from ..sources.tables import access_log_lines
from .access_logs import PARSED_ACCESS_LOG_SQL, parse_lines

BOT_AGENT = "(?i)bot|crawl|spider"
# This many times the median client's requests or urls count fully.
MANY = 100


def suspected_crawlers(spark: SparkSession, base_dir: str, least_score: float = 0.75) -> DataFrame:
    """``ip, requests, urls, hours_of_day, bot_share, score`` of every IP that scores ``least_score`` or more.

    Requests are summed by IP and url first, so a crawler with a large share of
    the log is spread over many tasks.  Lines without a client IP are left out.
    """
    lines = parse_lines(access_log_lines(spark, base_dir)).where(F.col("ip").isNotNull() & (F.col("ip") != INVALID))
    hour = F.pmod(F.floor(F.unix_micros("arrival_ts") / (3600 * MICROS)), F.lit(24)).cast("int")
    # One bit for each hour of the day.
    by_url = lines.groupBy("ip", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("agent").rlike(BOT_AGENT)).alias("by_bots"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"),
    )
    clients = by_url.groupBy("ip").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("urls"),
        F.bit_count(F.bit_or("hours")).alias("hours_of_day"),
        (F.sum("by_bots") / F.sum("n")).alias("bot_share"),
    )
    usual = clients.agg(F.median("requests").alias("usual_requests"), F.median("urls").alias("usual_urls"))
    excess = lambda n, usual: F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.log10(F.col(n) / F.col(usual)) / F.log10(F.lit(MANY))))
    behaviour = (excess("requests", "usual_requests") + excess("urls", "usual_urls") + F.col("hours_of_day") / 24) / 3
    scored = clients.join(F.broadcast(usual)).withColumn("score", F.greatest("bot_share", behaviour))
    return scored.where(F.col("score") >= least_score).select("ip", "requests", "urls", "hours_of_day", "bot_share", "score")


# --- reference SQL (DuckDB) -----------------------------------------------------------------

SUSPECTED_CRAWLERS_SQL = PARSED_ACCESS_LOG_SQL + """
, clients AS (
  SELECT ip, count(*) AS requests, count(DISTINCT url) AS urls,
    count(DISTINCT epoch_us(arrival_ts) // 3600000000 % 24)::INTEGER AS hours_of_day,
    count(*) FILTER (WHERE regexp_matches(agent, '(?i)bot|crawl|spider')) / count(*) AS bot_share
  FROM parsed WHERE ip IS NOT NULL AND ip <> 'InvalidLogFound' GROUP BY ip
), scored AS (
  SELECT *, greatest(bot_share, (
      greatest(0, least(1, log10(requests / (SELECT median(requests) FROM clients)) / 2))
      + greatest(0, least(1, log10(urls / (SELECT median(urls) FROM clients)) / 2))
      + hours_of_day / 24) / 3) AS score
  FROM clients
)
SELECT ip, requests, urls, hours_of_day, bot_share, score FROM scored WHERE score >= 0.75"""
