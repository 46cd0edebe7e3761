"""Window, running-state and session semantics on small hand-made inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logtide.operators.sessions import GapSessions
from logtide.operators.windows import sliding_aggregate
from logtide.plans import words

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=t), None, v) for i, (t, v) in enumerate(rows)],
        "line_id bigint, arrival_ts timestamp, file_path string, value string",
    )


TEXT = [(0, "a b a"), (1, "a  c "), (5, "b"), (6, ""), (7, "   "), (16, "a A")]


def _by_end(rows, *cols):
    out = {}
    for r in rows:
        end = int((r["window_end"].replace(tzinfo=UTC) - T0).total_seconds())
        out.setdefault(end, {})[r["word"]] = tuple(r[c] for c in cols)
    return out


def test_batch_counts_totals_and_presence(spark, monkeypatch):
    lines = _lines(spark, TEXT)
    monkeypatch.setattr(words, "text_lines", lambda spark, base: lines)
    running = _by_end(words.running_word_counts(spark, "unused").collect(), "n", "total")
    assert running[5] == {"a": (3, 3), "b": (1, 1), "c": (1, 1), "": (1, 1)}
    assert running[10] == {"b": (1, 2), "": (1, 2)}
    assert 15 not in running
    assert running[20] == {"a": (1, 4), "A": (1, 1)}
    seen = _by_end(words.word_batch_presence(spark, "unused").collect(), "batches_seen")
    assert seen[20] == {"a": (2,), "A": (1,)}
    assert seen[10] == {"b": (2,), "": (2,)}


def test_sliding_counts_keep_partial_windows(spark, monkeypatch):
    lines = _lines(spark, TEXT)
    monkeypatch.setattr(words, "text_lines", lambda spark, base: lines)
    got = _by_end(words.sliding_word_counts(spark, "unused").collect(), "n")
    assert got[25] == {"a": (1,), "b": (1,), "": (1,), "A": (1,)}
    assert max(got) == 35 and got[35] == {"a": (1,), "A": (1,)}
    assert got[5]["a"] == (3,)


def test_panes_equal_direct_windows(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/access_log_lines.parquet").withColumn("k", F.col("line_id") % 7)
    panes = sliding_aggregate(df, "arrival_ts", 600, 10, ["k"], [F.count(F.lit(1)).alias("n")], [F.sum("n").alias("n")])
    direct = df.groupBy(F.window("arrival_ts", "600 seconds", "10 seconds").end.alias("window_end"), "k").agg(
        F.count(F.lit(1)).alias("n")
    )
    assert sorted(panes.collect()) == sorted(direct.collect())


def _hits(spark, offsets):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=t), "10.0.0.9", f"/p{i + 1}") for i, t in enumerate(offsets)],
        "line_id bigint, arrival_ts timestamp, ip string, url string",
    )


def _sessions(spark, offsets):
    model = GapSessions(_hits(spark, offsets), "ip", "arrival_ts", ("line_id",), "30 minutes")
    linked = model.link_buckets(model.bucket_summary())
    sessions = sorted(model.sessions(linked).collect(), key=lambda r: r["session_start"])
    clicks = {r["session_start"]: r["values"] for r in model.first_values("url", 20, linked).collect()}
    return [(r["visits"], clicks[r["session_start"]]) for r in sessions]


def test_session_keeps_first_twenty_urls(spark):
    got = _sessions(spark, range(25))
    assert got == [(25, [f"/p{i}" for i in range(1, 21)])]


def test_gap_of_exactly_the_timeout_continues(spark):
    assert [v for v, _ in _sessions(spark, list(range(25)) + [24 + 1800])] == [26]
    got = _sessions(spark, list(range(25)) + [24 + 1801])
    assert [v for v, _ in got] == [25, 1]
    assert got[1][1] == ["/p26"]


def test_sessions_across_many_buckets(spark):
    # One hit every 29 minutes for a day: one session spanning ~50 buckets.
    offsets = [i * 29 * 60 for i in range(50)] + [50 * 29 * 60 + 3600]
    got = _sessions(spark, offsets)
    assert [v for v, _ in got] == [50, 1]
    assert got[0][1] == [f"/p{i}" for i in range(1, 21)]


def test_null_keys_are_one_group(spark):
    df = spark.createDataFrame(
        [(1, T0, None, "/a"), (2, T0 + dt.timedelta(seconds=1), None, "/b")],
        "line_id bigint, arrival_ts timestamp, ip string, url string",
    )
    model = GapSessions(df, "ip", "arrival_ts", ("line_id",), "30 minutes")
    rows = model.first_values("url", 20).collect()
    assert len(rows) == 1 and rows[0]["ip"] is None and rows[0]["values"] == ["/a", "/b"]


def test_live_ranking_equals_brute_force(spark):
    """Made-up sessions of one state each, many of them tied, one with no ip."""
    from logtide.plans.access_logs import rank_live_states

    rng = random.Random(4)
    states = [
        (T0 + dt.timedelta(seconds=5 * rng.randrange(1, 700)), f"ip{i:03}" if i else None, rng.choice([1, 1, 1, 2, 3, 9]))
        for i in range(150)
    ]
    rows = [(end, ip, end - dt.timedelta(seconds=3), n, end - dt.timedelta(seconds=2)) for end, ip, n in states]
    df = spark.createDataFrame(rows, "window_end timestamp, ip string, session_start timestamp, visits long, _last_ts timestamp")
    got = rank_live_states(df, F.lit(T0 + dt.timedelta(hours=1)), 5, "10 minutes", 3).collect()
    expected = set()
    for step in range(1, 721):
        now = T0 + dt.timedelta(seconds=5 * step)
        live = [(-n, ip is None, ip) for end, ip, n in states if end <= now <= end + dt.timedelta(seconds=598)]
        expected |= {(now, rank, ip, -n) for rank, (n, _, ip) in enumerate(sorted(live)[:3], 1)}
    assert {(r["window_end"].replace(tzinfo=UTC), r["rank"], r["ip"], r["visits"]) for r in got} == expected


def test_live_snapshots_of_an_empty_log(spark, tmp_path):
    from logtide.plans import access_logs

    spark.createDataFrame([], "line_id long, arrival_ts timestamp, value string").write.parquet(str(tmp_path / "access_log_lines.parquet"))
    for job in (access_logs.ip_state_as_of, access_logs.top_ips_by_visits, access_logs.traffic_monitor):
        assert job(spark, str(tmp_path)).count() == 0


def test_drop_invalid_leaves_out_the_label(spark, small_dir):
    from logtide.plans import access_logs

    kept = access_logs.top_urls(spark, small_dir, drop_invalid=True)
    assert kept.where(F.col("url") == "InvalidLogFound").count() == 0
    every = access_logs.url_counts_tumbling(spark, small_dir)
    valid = access_logs.url_counts_tumbling(spark, small_dir, drop_invalid=True)
    assert every.where(F.col("url") != "InvalidLogFound").exceptAll(valid).count() == 0
