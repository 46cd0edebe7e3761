"""Every job with a reference SQL statement returns exactly its rows (DuckDB oracle)."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows, spark_rows
from logtide.plans import access_logs as A
from logtide.plans import crawlers as K
from logtide.plans import traffic_reports as T


def test_incremental_top_urls_small(spark, small_dir):
    # The reference statement joins every window with every url seen so far,
    # so it is only run on the smallest tables.
    got = spark_rows(A.top_urls_incremental(spark, small_dir))
    assert diff(got, duckdb_rows(small_dir, A.TOP_URLS_INCREMENTAL_SQL)) is None


def test_crawlers_can_be_left_out_of_rankings(spark, small_dir):
    crawlers = K.suspected_crawlers(spark, small_dir)
    assert {"203.0.113.7", "198.51.100.23"} <= {r.ip for r in crawlers.collect()}
    by_all, by_people = A.top_urls(spark, small_dir), A.top_urls(spark, small_dir, without=crawlers)
    totals = [df.agg({"n": "sum"}).first()[0] for df in (by_all, by_people)]
    assert totals[1] < totals[0]


def test_mended_links_are_not_reported(spark, tmp_path):
    """Made-up log lines: one url recovers, one breaks again, one never worked."""
    answers = [("/a", "404"), ("/a", "200"), ("/b", "404"), ("/b", "200"), ("/b", "404"), ("/b", "404"), ("/c", "404")]
    line = '10.0.0.1 - - [01/Jan/2024:00:00:00 +0000] "GET {} HTTP/1.1" {} 0 "/from" "agent"'
    rows = [(i, line.format(url, status)) for i, (url, status) in enumerate(answers)]
    lines = spark.createDataFrame(rows, "line_id long, value string")
    lines.withColumn("arrival_ts", F.timestamp_seconds("line_id")).write.parquet(f"{tmp_path}/access_log_lines.parquet")
    got = T.broken_links(spark, str(tmp_path)).select("url", F.unix_seconds("broken_since"), "hits", "visitors").collect()
    assert sorted(map(tuple, got)) == [("/b", 4, 2, 1), ("/c", 6, 1, 1)]
