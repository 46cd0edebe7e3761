"""Physical plans keep the properties the jobs rely on at scale."""

from logtide.plans import access_logs, commerce, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(access_logs.top_urls(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_no_python_in_table_jobs(spark, small_dir):
    for df in (
        access_logs.traffic_monitor(spark, small_dir),
        commerce.visitor_activity(spark, small_dir),
        words.word_totals(spark, small_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_sliding_windows_do_not_replicate_raw_rows(spark, small_dir):
    # The pane form explodes pane aggregates, never raw lines: no Expand below
    # the first aggregation.
    plan = _plan(commerce.visitor_activity(spark, small_dir))
    assert "Expand" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = access_logs.url_counts_tumbling(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "line_id" not in plan.split("ReadSchema")[-1].split("\n")[0]
