"""What jobs hold and move must follow their input, not the number of windows it falls into."""

import pytest

from logtide.plans import access_logs, clickstream, commerce, traffic_reports, words
from logtide.sources import tables
from logtide.sources.streams import table_stream
from logtide.sources.tables import tasks_for
from logtide.streaming import apps, carts, outbox


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [words.sliding_word_counts, commerce.visitor_activity, commerce.product_activity, access_logs.ranked_urls_per_window]
)
def test_rows_are_spread_over_windows_last(spark, small_dir, job):
    after = _plan(job(spark, small_dir)).split("Generate")[0]
    assert not any(step in after for step in ("Exchange", "Aggregate", "Sort"))


@pytest.mark.parametrize("job", [words.top_words_sliding, commerce.top_visitors_by_sales])
def test_rankings_do_not_sum_up_single_windows(spark, small_dir, job):
    assert "Aggregate" not in _plan(job(spark, small_dir))


def test_synthetic_events_are_not_broadcast(spark):
    assert "Broadcast" not in _plan(clickstream.synthetic_events(spark, 100_000, 0))


def test_broken_links_parse_the_log_once(spark, small_dir):
    assert "FileScan" not in _plan(traffic_reports.broken_links(spark, small_dir))


@pytest.mark.parametrize("job", ["top_urls", "visitor_activity"])
def test_streams_keep_no_window_in_state(spark, small_dir, tmp_path, job):
    table = "access_log_lines" if job == "top_urls" else "commerce_messages"
    source, out, state = (str(tmp_path / name) for name in ("in", "out", "state"))
    spark.read.parquet(f"{small_dir}/{table}.parquet").limit(200).write.parquet(source)
    stream = table_stream(spark, source)
    if job == "top_urls":
        query = apps.run_top_urls(stream, out, state)
    else:
        query = apps.run_visitor_activity_table(spark, stream, out, state)
    held = [sum(op["numRowsTotal"] for op in progress["stateOperators"]) for progress in query.recentProgress]
    assert 0 < max(held) <= 200


def test_a_cart_that_is_still_open_gives_no_rows():
    import pandas as pd

    class State:
        exists = hasTimedOut = False

        def update(self, value):
            self.value = value

        def setTimeoutTimestamp(self, at):
            self.at = at

    row = {"first_us": 5, "last_us": 9, "products": ["p"], "sold": [False], "adds": [2], "added_us": [7]}
    state = State()
    assert list(carts.cart_tracker()(("v",), iter([pd.DataFrame([row])]), state)) == []
    assert state.value == (5, 9, ["p"], [2], [7])


def test_next_offsets_are_not_sorted_with_the_messages(spark):
    first = spark.createDataFrame([(0, 5), (1, 0)], "partition int, next long")
    rows = [(0, 3, n) for n in range(4)]
    messages = spark.createDataFrame(rows, "partition int, source_partition int, source_offset long")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for messages too large to broadcast
    try:
        placed, following = outbox.gapless_offsets(messages, first)
        assert "SortMergeJoin" not in _plan(placed) + _plan(following)
        assert sorted(r.offset for r in placed.collect()) == [5, 6, 7, 8]
        assert sorted(map(tuple, following.collect())) == [(0, 9), (1, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_tasks_grow_with_the_table(spark):
    least = spark.sparkContext.defaultParallelism
    assert [tasks_for(spark.range(n), 10) for n in (0, 15, 400)] == [least, least, 40]


def test_more_lines_are_dealt_to_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(words, "TASK_LINES", 10)
    lines = spark.read.parquet(f"{small_dir}/text_lines.parquet")
    spans = words.word_spans(lines, 20, 5)
    assert spans.rdd.getNumPartitions() == lines.count() // 10


def test_more_messages_are_told_apart_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_MESSAGES", 10)
    messages = spark.range(200).selectExpr("id % 2 AS partition", "id % 100 AS offset")
    unique = tables.unique_messages(messages)
    assert (unique.rdd.getNumPartitions(), unique.count()) == (20, 100)
