"""Streaming jobs equal their table forms, across a stop and restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from logtide.plans import access_logs, commerce, product_reports, words
from logtide.sources.streams import folder_text_stream, table_stream
from logtide.streaming import apps, outbox


def _stage(spark, small_dir, table, ts, order, folder, close=True):
    """Yield after writing each of: first half, second half, closing heartbeat."""
    df = spark.read.parquet(f"{small_dir}/{table}.parquet")
    pos = F.col(order) if order else F.monotonically_increasing_id()
    ranked = df.withColumn("_pos", pos)
    cut = ranked.agg(F.percentile_approx("_pos", 0.5)).first()[0]
    parts = [ranked.where(F.col("_pos") <= cut).drop("_pos"), ranked.where(F.col("_pos") > cut).drop("_pos")]
    if close:
        # A made-up heartbeat row: null payload well after the last row.
        beat = [
            (F.col(ts) + F.expr("INTERVAL 30 DAYS" if ts == "timestamp" else "INTERVAL 1 DAY")).alias(ts) if f.name == ts
            else F.lit(-1).cast(f.dataType).alias(f.name) if f.name in ("partition", "offset", "line_id")
            else F.lit(0).alias(f.name) if f.name == "timestamp_type"
            else F.lit(None).cast(f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
        parts.append(df.agg(F.max(ts).alias(ts)).select(*beat))
    for part in parts:
        part.write.mode("append").parquet(folder)
        yield


def _same(a, b):
    return diff(spark_rows(a.select(*b.columns)), spark_rows(b))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_visitor_activity_stream_and_table(spark, request, folder, tmp_path):
    small_dir = request.getfixturevalue(folder)
    src = str(tmp_path / "in")
    for _ in _stage(spark, small_dir, "commerce_messages", "timestamp", None, src, close=False):
        apps.run_visitor_activity(table_stream(spark, src), str(tmp_path / "out"), str(tmp_path / "s1"))
        apps.run_visitor_activity_table(spark, table_stream(spark, src), str(tmp_path / "t"), str(tmp_path / "s2"))
    expected = commerce.visitor_activity(spark, small_dir)
    assert _same(apps.visitor_activity_result(spark, str(tmp_path / "out")), expected) is None
    assert _same(apps.visitor_activity_table(spark, str(tmp_path / "t")), expected) is None


MESSAGES = "partition int, offset long, topic string, timestamp timestamp, timestamp_type int, key binary, value binary"
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _messages(spark, rows, path):
    """Made-up messages ``(offset, seconds after START, line)`` appended to the topic at ``path``."""
    full = [(0, i, "t", START + dt.timedelta(seconds=s), 0, None, None if v is None else v.encode()) for i, s, v in rows]
    spark.createDataFrame(full, MESSAGES).coalesce(1).write.mode("append").parquet(path)


def _restart_each_time(spark, deliveries, path, run):
    for rows in deliveries:
        _messages(spark, rows, path)
        run(table_stream(spark, path))


def test_event_times_of_a_wrong_clock(spark, tmp_path):
    """Made-up events: one is dated years ahead, one comes after its window has closed; a heartbeat closes the rest."""
    def line(second, year=2026):
        return f"{year}-03-02 12:{second // 60:02d}:{second % 60:02d}.0,r,sale,ann,p,q\n"

    deliveries = [[(1, 5, line(5)), (2, 6, line(6, year=2031))], [(3, 200, line(200))], [(4, 201, line(7))], [(-1, 9_000, None)]]
    out = str(tmp_path / "out")
    run = lambda s: apps.run_visitor_activity_event_time(s, out, str(tmp_path / "s"), size=10, slide=10, delay=60)
    _restart_each_time(spark, deliveries, str(tmp_path / "in"), run)
    got = spark.read.parquet(out).select(F.unix_seconds("window_end").alias("end"), "visitor", "sales").collect()
    start = int(START.timestamp())
    assert sorted((r.end - start, r.visitor, r.sales) for r in got) == [(10, "ann", 1), (210, "ann", 1)]


def test_abandoned_carts_are_reported_once(spark, tmp_path):
    """Made-up visits: one spans a restart, one is continued after exactly 30 minutes, one ends with the topic."""
    line = "x,r,{},{},p,{}\n".format
    deliveries = [
        [(1, 0, line("add_to_cart", "ann", "tea")), (2, 5, line("add_to_cart", "ann", "mug")), (3, 6, line("sale", "bob", "tea"))],
        [(4, 1800, line("sale", "ann", "tea")), (5, 1801, line("add_to_cart", "ann", "mug")), (6, 1806, line("add_to_cart", "bob", "tea"))],
        [(7, 3602, line("page_view", "ann", "mug")), (7, 3602, line("page_view", "ann", "mug")), (8, 3603, line("add_to_cart", "ann", "pot"))],
        [(-1, 90_000, None)],
        [(-2, 180_000, None)],
    ]
    path, out = str(tmp_path / "commerce_messages.parquet"), str(tmp_path / "out")
    _restart_each_time(spark, deliveries, path, lambda s: apps.run_abandoned_carts(spark, s, out, str(tmp_path / "s"), delay=10))
    after = lambda t: int((t.replace(tzinfo=None) - START.replace(tzinfo=None)).total_seconds())
    got = sorted((r.visitor, after(r.session_start), r.product, r.cart_adds, after(r.last_added)) for r in spark.read.parquet(f"{out}/carts").collect())
    assert got == [("ann", 0, "mug", 2, 1801), ("ann", 3602, "pot", 1, 3603), ("bob", 6, "tea", 1, 1806)]
    assert _same(spark.read.parquet(f"{out}/carts"), product_reports.abandoned_carts(spark, str(tmp_path))) is None


def test_published_events_keep_their_offsets(spark, small_dir, tmp_path):
    """The topic is filled in two runs, the last batch is sent again, and the shop jobs read the new topic."""
    src, table = str(tmp_path / "in"), str(tmp_path / "commerce_messages.parquet")
    seen = {}
    for part, _ in enumerate(_stage(spark, small_dir, "commerce_messages", "timestamp", None, src, close=False)):
        apps.run_publish_events(table_stream(spark, src), table, str(tmp_path / f"state-{part}"))
        if part == 0:
            seen = {(r.source_partition, r.source_offset): (r.partition, r.offset) for r in outbox.published_messages(spark, table).collect()}
            # The first batch again, from a new checkpoint: it is there already.
            apps.run_publish_events(table_stream(spark, src), table, str(tmp_path / "again"))
            os.rename(tmp_path / "state-0", tmp_path / "state-1")
    rows = outbox.published_messages(spark, table).collect()
    places = {(r.source_partition, r.source_offset): (r.partition, r.offset) for r in rows}
    assert seen and seen.items() <= places.items() and len(places) == len(rows) == commerce.events(spark, small_dir).count()
    for partition in range(8):
        offsets = sorted(o for p, o in places.values() if p == partition)
        assert offsets == list(range(len(offsets)))
    assert {r.key for r in rows} == {None}
    assert _same(commerce.visitor_activity(spark, str(tmp_path)), commerce.visitor_activity(spark, small_dir)) is None


def test_running_word_counts_and_totals(spark, small_dir, tmp_path):
    src, out, state = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state")
    for _ in _stage(spark, small_dir, "text_lines", "arrival_ts", "line_id", src):
        apps.run_running_word_counts(spark, table_stream(spark, src), out, state)
        apps.run_word_totals_table(spark, table_stream(spark, f"{out}/batch_counts"), str(tmp_path / "t"), f"{state}/t")
    running = spark.read.parquet(f"{out}/running")
    assert _same(running, words.running_word_counts(spark, small_dir)) is None
    assert _same(running, words.word_batch_presence(spark, small_dir)) is None
    assert _same(apps.word_totals_result(spark, str(tmp_path / "t")), words.word_totals_table(spark, small_dir)) is None


def test_visitor_totals_and_statement_per_batch(spark, small_dir, tmp_path):
    src, totals, by_sql, state = (str(tmp_path / n) for n in ("in", "totals", "sql", "state"))
    for _ in _stage(spark, small_dir, "commerce_messages", "timestamp", None, src):
        apps.run_visitor_running_totals(spark, table_stream(spark, src), totals, state, delay="8 days")
        apps.run_activity_by_statement(table_stream(spark, src), by_sql, f"{state}-sql")
    expected = commerce.visitor_activity_running_totals(spark, small_dir)
    assert _same(spark.read.parquet(f"{totals}/running"), expected) is None
    assert _same(apps.activity_by_statement_result(spark, by_sql), commerce.visitor_activity_per_batch(spark, small_dir)) is None


def test_top_urls_stream(spark, small_dir, tmp_path):
    src, out, state = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state")
    for _ in _stage(spark, small_dir, "access_log_lines", "arrival_ts", "line_id", src):
        apps.run_top_urls(table_stream(spark, src), out, state)
    got = spark.read.parquet(out).select("window_end", "rank", "url", "n")
    assert _same(got, access_logs.top_urls(spark, small_dir)) is None


def test_url_windows_kept_in_state(spark, tmp_path):
    """Made-up lines with a restart after each delivery; a window is reported as soon as a later change is known."""
    line = '1.2.3.4 - - [02/Mar/2026:00:00:00 +0000] "GET {} HTTP/1.1" 200 5 "-" "x"'.format
    deliveries = [
        [(1, 0, "/a"), (2, 3, "/b"), (3, 12, "/a"), (4, 25, "/c")],
        [(5, 31, "/a"), (6, 33, "/a"), (7, 70, "/b")],
        [(8, 200, "/0"), (9, 201, "/c"), (10, 202, "/c")],
        [(11, 3_000, None)],
        [(12, 6_000, None)],
    ]
    src, out, state = (str(tmp_path / n) for n in ("access_log_lines.parquet", "out", "state"))
    for rows in deliveries:
        rows = [(i, START + dt.timedelta(seconds=s), url and line(url)) for i, s, url in rows]
        spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string").write.mode("append").parquet(src)
        apps.run_url_windows(spark, table_stream(spark, src), out, state, size=30, slide=10, delay=5)
    changes = spark.read.parquet(f"{out}/changes")
    # A pane changes a count at most twice: when it enters the window and when it leaves.
    panes = spark.read.parquet(f"{out}/panes").where("url IS NOT NULL").count()
    assert changes.count() == changes.select("url", "step").distinct().count() <= 2 * panes
    spark.read.parquet(src).where("value IS NOT NULL").write.parquet(str(tmp_path / "t" / "access_log_lines.parquet"))
    expected = access_logs.top_urls_incremental(spark, str(tmp_path / "t"), size=30, slide=10, k=3)
    assert _same(apps.url_windows_result(spark, out, size=30, slide=10, k=3), expected) is None


def test_ip_sessions_table_and_monitor(spark, small_dir, tmp_path):
    src, table, state = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "state")
    for _ in _stage(spark, small_dir, "access_log_lines", "arrival_ts", "line_id", src):
        apps.run_ip_sessions(spark, table_stream(spark, src), table, state)
    live = apps.live_ip_table(spark, table)
    assert _same(live, access_logs.ip_status_table_snapshot(spark, small_dir)) is None
    ranked = apps.ranked_live_ips(spark, table)
    assert _same(ranked, access_logs.traffic_monitor(spark, small_dir)) is None


def test_ip_sessions_of_a_batch_split_over_triggers(spark, tmp_path):
    """Made-up lines: one batch arrives in two deliveries, out of order, and a gap of over 30 minutes follows."""
    line = '1.2.3.4 - - [02/Mar/2026:00:00:00 +0000] "GET {} HTTP/1.1" 200 5 "-" "x"'
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    deliveries = [[(3, 3, "/c"), (1, 1, "/a")], [(2, 2, "/b"), (4, 4, "/d")], [(5, 1900, "/e")], [(-1, 9000, None)]]
    src, table, state = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "state")
    for rows in deliveries:
        rows = [(i, start + dt.timedelta(seconds=s), url and line.format(url)) for i, s, url in rows]
        spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string").write.mode("append").parquet(src)
        apps.run_ip_sessions(spark, table_stream(spark, src), table, state)
    feed = spark.read.parquet(table).where("NOT expired").orderBy("window_end").collect()
    assert [(r["visits"], r["clickstream"]) for r in feed] == [(4, ["/a", "/b", "/c", "/d"]), (1, ["/e"])]
    ends = [r["window_end"] for r in apps.ranked_live_ips(spark, table).collect()]
    assert len(ends) == len(set(ends)) == 361


def test_one_complete_snapshot_is_current(spark, tmp_path):
    """Made-up batch counts, with a restart after the third; a version that was never finished is not read."""
    src, snapshot = str(tmp_path / "in"), str(tmp_path / "snap")
    for i in range(4):
        rows = [(START + dt.timedelta(seconds=5 * i), w, 1) for w in ("a", f"w{i}")]
        spark.createDataFrame(rows, "window_end timestamp, word string, n long").coalesce(1).write.mode("append").parquet(src)
        if i >= 2:
            apps.run_word_snapshots(spark, table_stream(spark, src, files_per_trigger=1), snapshot, str(tmp_path / "s"))
    os.makedirs(f"{snapshot}/batch=99")
    got = {r.word: r.batches_seen for r in apps.latest_snapshot(spark, snapshot).collect()}
    assert got == {"a": 4, "w0": 1, "w1": 1, "w2": 1, "w3": 1}
    assert sorted(os.listdir(snapshot)) == ["batch=1", "batch=2", "batch=3", "batch=99"]


def test_folder_word_counts(spark, tmp_path):
    folder = tmp_path / "incoming"
    folder.mkdir()
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    # Made-up files: two dropped in the same second, one later; CR kept, empty line counted.
    files = [("f1.txt", t0, "a b a\nx\r\n"), ("f2.txt", t0 + 0.5, "a\n\n"), ("f3.txt", t0 + 7, "b  c \n")]
    for i, (name, stamp, text) in enumerate(files):
        path = folder / name
        path.write_text(text)
        os.utime(path, (stamp, stamp))
        if i in (1, 2):
            apps.run_folder_word_counts(folder_text_stream(spark, str(folder)), out, state)
    apps.run_folder_word_counts(folder_text_stream(spark, str(folder)), out, state)
    got = {(int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp() - t0), r["word"]): r["n"]
           for r in apps.folder_word_counts_result(spark, out).collect()}
    assert got == {(1, "a"): 3, (1, "b"): 1, (1, "x\r"): 1, (1, ""): 1, (8, "b"): 1, (8, ""): 1, (8, "c"): 1}


def test_many_new_files_are_looked_up_in_few_tasks(spark, tmp_path):
    # Files made up for this test.
    folder = tmp_path / "incoming"
    folder.mkdir()
    for i in range(150):
        (folder / f"{i}.txt").write_text("a b\n")
    out = str(tmp_path / "out")
    query = apps.run_folder_word_counts(folder_text_stream(spark, str(folder)), out, str(tmp_path / "state"))
    assert apps.folder_word_counts_result(spark, out).groupBy("word").sum("n").sort("word").collect() == [("a", 150), ("b", 150)]
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(query.runId) for stage in tracker.getJobInfo(job).stageIds]
    assert 32 < max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 100


@pytest.mark.parametrize("job", ["ingest_access_logs", "ingest_commerce_events", "ingest_page_views"])
def test_ingest_reruns_write_nothing_new(spark, small_dir, tmp_path, job):
    from logtide.plans import ingest

    first = getattr(ingest, job)(spark, small_dir).count()
    second = getattr(ingest, job)(spark, small_dir).count()
    assert first == second > 0


def test_event_time_counts_are_exact_when_nothing_is_late(spark, small_dir, tmp_path):
    from logtide.functions import request_time

    src, out, state = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state")
    for _ in _stage(spark, small_dir, "access_log_lines", "arrival_ts", "line_id", src):
        apps.run_url_counts_event_time(table_stream(spark, src), out, state, size=60, delay="12 hours")
    parsed = access_logs.parse_access_logs(spark, small_dir).where("is_valid")
    exact = parsed.select(request_time(F.col("date_time")).alias("t"), "url").where(F.col("t").isNotNull())
    exact = exact.groupBy(F.window("t", "60 seconds").end.alias("window_end"), "url").agg(F.count(F.lit(1)).alias("n"))
    assert _same(spark.read.parquet(out), exact) is None


def test_event_time_counts_drop_late_lines_and_ignore_future_times(spark, tmp_path):
    """Made-up lines: one claims a time a year ahead, and one comes an hour late in a later delivery."""
    line = '1.2.3.4 - - [02/Mar/{}:{} +0000] "GET {} HTTP/1.1" 200 5 "-" "x"'
    start = dt.datetime(2026, 3, 2, 2, tzinfo=dt.timezone.utc)
    deliveries = [
        [(1, 0, line.format(2026, "02:00:00", "/a")), (2, 1, line.format(2027, "02:00:00", "/future"))],
        [(3, 2, line.format(2026, "01:00:00", "/late")), (4, 3, line.format(2026, "02:00:03", "/a"))],
        [(-1, 9000, None)],
    ]
    src, out, state = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state")
    for rows in deliveries:
        rows = [(i, start + dt.timedelta(seconds=s), value) for i, s, value in rows]
        spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string").coalesce(1).write.mode("append").parquet(src)
        apps.run_url_counts_event_time(table_stream(spark, src), out, state)
    assert [(r["url"], r["n"]) for r in spark.read.parquet(out).collect()] == [("/a", 2)]


def test_console_preview_runs(spark, small_dir, tmp_path, capfd):
    from logtide.sources.streams import console_preview, run_available, table_file_stream

    lines = table_file_stream(spark, small_dir, "text_lines").select("line_id", "value")
    writer = console_preview(lines, rows=3).option("checkpointLocation", str(tmp_path / "state"))
    query = run_available(writer)
    assert query.lastProgress is not None and query.lastProgress["numInputRows"] > 0


def test_running_totals_order_rows_across_chunks():
    import numpy as np
    import pandas as pd

    from logtide.streaming.jobs import running_totals

    class State:
        exists, get = True, (100,)

        def update(self, value):
            self.get = value

    times = np.random.default_rng(1).permutation(30_000)
    rows = pd.DataFrame({"window_end": pd.to_datetime(times, unit="s"), "word": "a", "n": 1})
    state = State()
    got = pd.concat(running_totals({"total": "n"})(("a",), iter(np.array_split(rows, 3)), state)).sort_values("window_end")
    assert got["total"].tolist() == list(range(101, 30_101)) and state.get == (30_100,)


def test_ingest_keeps_every_message_of_several_files(spark, odd_dir, tmp_path):
    from logtide.streaming import ingest

    messages = spark.read.parquet(f"{odd_dir}/commerce_messages.parquet")
    src, main, bad, state = (str(tmp_path / n) for n in ("in", "main", "bad", "state"))
    for part in (*messages.randomSplit([0.5, 0.5], seed=3), messages.limit(50)):
        part.write.mode("append").parquet(src)
        ingest.run_ingest_commerce(table_stream(spark, src), main, bad, state)
    keys = lambda df: sorted(tuple(r) for r in df.select("partition", "offset").collect())
    stored, quarantined = keys(spark.read.parquet(main)), keys(spark.read.parquet(bad))
    malformed = commerce.malformed_commerce_lines(spark, odd_dir)
    assert quarantined == keys(malformed)
    assert sorted(stored + quarantined) == keys(messages.select("partition", "offset").distinct())


def test_ingest_reads_a_folder_and_writes_each_line_once(spark, small_dir, tmp_path):
    from logtide.plans import ingest

    lines = spark.read.parquet(f"{small_dir}/access_log_lines.parquet").limit(300)
    for _ in range(2):
        lines.repartition(2).write.mode("append").parquet(str(tmp_path / "access_log_lines.parquet"))
        got = ingest.ingest_access_logs(spark, str(tmp_path))
    assert got.count() == got.select("line_id").distinct().count() > 0


def test_incremental_urls_run_to_the_last_line(spark, tmp_path):
    """Made-up lines: the last one repeats an old url long after the last new one."""
    line = '1.2.3.4 - - [02/Mar/2026:00:00:00 +0000] "GET {} HTTP/1.1" 200 5 "-" "x"'
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [(i, start + dt.timedelta(seconds=s), line.format(u)) for i, (s, u) in enumerate([(1, "/a"), (2, "/b"), (3600, "/a")])]
    spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, value string").write.parquet(str(tmp_path / "access_log_lines.parquet"))
    got = access_logs.top_urls_incremental(spark, str(tmp_path)).groupBy("window_end").count().collect()
    assert len(got) == 420 and {r["count"] for r in got} == {2}
