"""Synthetic events, and products bought together by a visitor who bought very many."""

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from logtide.operators.prefix import BLOCK
from logtide.plans import clickstream, commerce, product_reports

START = dt.datetime(2026, 3, 1, 23, 59, 59, 995_000, tzinfo=dt.timezone.utc)
N = BLOCK * 3 + 17


def events(spark, seed=1, n=N):
    return clickstream.synthetic_events(spark, n, int(START.timestamp() * 1000), seed)


def test_events_do_not_depend_on_how_they_are_divided(spark):
    rows = sorted(events(spark).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(events(spark).collect()) == rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [r.event_id for r in rows] == list(range(N))
    # A shorter run is the beginning of a longer one.
    assert sorted(events(spark, n=100).collect()) == rows[:100]
    assert not {r.line for r in rows} & {r.line for r in events(spark, seed=2).collect()}
    assert events(spark, n=0).collect() == []


def test_values_are_drawn_evenly(spark):
    rows = sorted(events(spark).withColumn("ms", F.unix_millis("event_time")).collect())
    assert rows[0].ms == int(START.timestamp() * 1000) and rows[0].line.startswith("2026-03-01 11:59:59.995,")
    gaps = [b.ms - a.ms for a, b in itertools.pairwise(rows)]
    assert min(gaps) >= 0 and max(gaps) < 6000
    fields = [r.line[:-1].split(",") for r in rows]
    near = lambda n, m: abs(n - m) <= 6 * m**0.5 + 6
    assert all(near(n, N / 6) for n in Counter(g // 1000 for g in gaps).values())
    for column, values in ((1, 20), (3, 100), (4, 2000), (5, 200)):
        counts = Counter(f[column] for f in fields)
        assert len(counts) <= values and all(near(n, N / values) for n in counts.values())
    actions = Counter(f[2] for f in fields)
    assert near(actions["page_view"], N * 0.334) and near(actions["add_to_cart"], N * 0.333) and near(actions["sale"], N * 0.333)


def test_the_shop_jobs_read_synthetic_lines(spark, small_dir):
    made = clickstream.generate_clickstream(spark, small_dir, n=500, start=START)
    lines = made.select(F.lit(0).alias("partition"), F.col("event_id").alias("offset"), F.col("event_time").alias("timestamp"), "line", "event_time")
    parsed = commerce.parse_events(lines).select("offset", commerce.producer_time(F.col("event_ts"), F.col("timestamp")).alias("t"))
    assert parsed.join(lines, "offset").where("t = event_time").count() == 500
    assert clickstream.generate_clickstream(spark, small_dir).count() == commerce.dedupe_commerce_messages(spark, small_dir).count()


def test_pairs_of_a_visitor_who_bought_very_many_products(spark, tmp_path, monkeypatch):
    """Made-up sales: one visitor buys 40 products, which are paired in parts of about seven."""
    monkeypatch.setattr(product_reports, "BASKET_PART", 7)
    sales = [("ann", i) for i in range(40)] + [("bob", 1), ("bob", 2), ("bob", 2), ("cat", 1)]
    rows = [(0, i, START, f"x,r,sale,{v},p,{q:02d}\n".encode()) for i, (v, q) in enumerate(sales)]
    spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary").write.parquet(f"{tmp_path}/commerce_messages.parquet")
    got = {(r.product_a, r.product_b): (r.buyers_a, r.buyers_b, r.buyers_both, r.lift) for r in product_reports.products_also_bought(spark, str(tmp_path)).collect()}
    assert len(got) == 40 * 39 // 2
    assert got["01", "02"] == (3, 2, 2, 1.0) and got["03", "04"] == (1, 1, 1, 3.0)
