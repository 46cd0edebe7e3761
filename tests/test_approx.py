"""Sketch-based reports stay within their stated error against exact counts."""

import pytest
from pyspark.sql import functions as F

from logtide.plans import access_logs, words


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact + 1e-9


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_words_sliding(spark, request, folder):
    base = request.getfixturevalue(folder)
    est = {r["window_end"]: r for r in words.approx_distinct_words_sliding(spark, base).collect()}
    exact = words.sliding_word_counts(spark, base).groupBy("window_end").agg(
        F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for r in rows:
        assert est[r["window_end"]]["tokens"] == r["tokens"]
        assert _within(est[r["window_end"]]["distinct_words_est"], r["distinct"], 0.05)


def test_unique_ips_per_minute(spark, small_dir):
    est = {r["window_end"]: r for r in access_logs.approx_unique_ips_per_window(spark, small_dir).collect()}
    pairs = access_logs.ip_url_pairs(spark, small_dir)
    exact = pairs.groupBy(F.window("arrival_ts", "60 seconds").end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ip").alias("ips")
    )
    for r in exact.collect():
        assert est[r["window_end"]]["lines"] == r["lines"]
        assert _within(est[r["window_end"]]["unique_ips_est"], r["ips"], 0.05)
