"""Jobs over web-server access-log lines, timed by arrival.

Each public function takes ``(spark, base_dir)`` where ``base_dir`` holds the
``access_log_lines`` table, and returns a lazy DataFrame.  Parsing is pure
column expressions; every aggregate uses map-side partial aggregation, and
all per-key ordered work (clickstreams, sessions) is bounded per task so a
crawler IP holding a large share of the traffic does not land in one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import (
    INVALID,
    field,
    is_valid_line,
    request_time,
    url_of_request,
)
from ..functions.split import split_fields
from ..operators.prefix import running_smallest
from ..operators.ranking import top_k, top_k_overall
from ..operators.sessions import GapSessions, first_values_per_key
from ..operators.spans import count_spans, numbered_panes, ranked_windows, step_end, top_spans, window_copies
from ..operators.windows import (
    MICROS,
    seconds,
    shift,
    tumbling_aggregate,
    window_end,
    window_start_micros,
)
from ..session import materialize
from ..sources.tables import access_log_lines, tasks_for

FIELDS = ["ip", "client", "uid", "date_time", "request", "status", "bytes", "referer", "agent"]
SESSION_GAP = "30 minutes"
CLICKSTREAM_LENGTH = 20
# Lines that a task holds the url counts of.
TASK_LINES = 250_000


# --- parsing ---------------------------------------------------------------------


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw lines to ``is_valid``, the nine captured fields and ``url``.

    Unmatched lines get ``is_valid = false``, the invalid label as ip and url,
    and null for the other eight fields; an absent ip is null.
    """
    value = F.col("value")
    valid = is_valid_line(value)
    cols = [valid.alias("is_valid")]
    for name in FIELDS:
        col = field(value, name, valid)
        if name == "ip":
            col = F.when(valid, col).otherwise(F.lit(INVALID))
        cols.append(col.alias(name))
    request = field(value, "request", valid)
    cols.append(F.when(valid, url_of_request(request)).otherwise(F.lit(INVALID)).alias("url"))
    return lines.select("line_id", "arrival_ts", *cols)


def with_ip_url(lines: DataFrame) -> DataFrame:
    """``line_id, arrival_ts, ip, url`` for every line (nothing dropped)."""
    return parse_lines(lines).select("line_id", "arrival_ts", "ip", "url")


def with_url(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).select("line_id", "arrival_ts", "url")


def parse_access_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with its validity flag, nine text fields and requested url."""
    return parse_lines(access_log_lines(spark, base_dir))


def ip_url_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line reduced to (ip, url), bad lines labelled rather than dropped."""
    return with_ip_url(access_log_lines(spark, base_dir))


def access_log_request_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each matched line's own request time (UTC) and its arrival lag in seconds."""
    parsed = parse_lines(access_log_lines(spark, base_dir)).where("is_valid")
    rt = request_time(F.col("date_time"))
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("request_time")) / F.lit(float(MICROS))
    return parsed.select("line_id", "arrival_ts", rt.alias("request_time")).withColumn(
        "lag_seconds", lag.cast("double")
    )


# --- counts per window ---------------------------------------------------------------


def url_counts(urls: DataFrame, size: int | str) -> DataFrame:
    return tumbling_aggregate(urls, "arrival_ts", size, ["url"], [F.count(F.lit(1)).alias("n")])


def url_counts_tumbling(
    spark: SparkSession, base_dir: str, size: int | str = 5, drop_invalid: bool = False
) -> DataFrame:
    """Requests per url in tumbling windows (default 5 s)."""
    return url_counts(_urls(spark, base_dir, drop_invalid), size)


def _url_order() -> list[Column]:
    return [F.desc("n"), F.asc("url")]


def _urls(spark: SparkSession, base_dir: str, drop_invalid: bool, without: DataFrame | None = None) -> DataFrame:
    urls = with_ip_url(access_log_lines(spark, base_dir))
    if without is not None:
        urls = urls.join(without.select("ip"), "ip", "left_anti")
    urls = urls.drop("ip")
    return urls.where(F.col("url") != INVALID) if drop_invalid else urls


def url_panes(urls: DataFrame, slide: int | str) -> DataFrame:
    """``url, n, step``: requests per url in slide-sized panes, numbered by their ends."""
    return numbered_panes(url_counts(urls, slide), slide)


def _url_spans(panes: DataFrame, spark: SparkSession, base_dir: str, copies: int) -> DataFrame:
    return count_spans(panes, "url", copies, tasks_for(access_log_lines(spark, base_dir), TASK_LINES))


def busiest_urls(spans: DataFrame, size: int | str, slide: int | str, k: int) -> DataFrame:
    """``window_end, rank, url, n`` of the k most requested urls of every window that holds any, from spans of counts."""
    order = F.struct((-F.col("n")).alias("n"), "url")
    ranked = top_spans(spans, order, k, max(1, window_copies(size, slide) // 6))
    return ranked.select(step_end(F.col("step"), slide).alias("window_end"), "rank", "url", "n")


def top_urls(
    spark: SparkSession,
    base_dir: str,
    size: int | str = 600,
    slide: int | str = 10,
    k: int = 10,
    drop_invalid: bool = False,
    without: DataFrame | None = None,
) -> DataFrame:
    """The k most requested urls per sliding window.

    The invalid label counts like a url (it can rank first) unless
    ``drop_invalid`` leaves unusable lines out.  Lines of the IPs in ``without``
    (a column ``ip``, as of ``suspected_crawlers``) don't count.
    """
    panes = url_panes(_urls(spark, base_dir, drop_invalid, without), slide)
    return busiest_urls(_url_spans(panes, spark, base_dir, window_copies(size, slide)), size, slide, k)


def ranked_urls_per_window(
    spark: SparkSession, base_dir: str, size: int | str = 600, slide: int | str = 10, drop_invalid: bool = False
) -> DataFrame:
    """Every url of every sliding window with its rank in the window."""
    copies = window_copies(size, slide)
    spans = _url_spans(url_panes(_urls(spark, base_dir, drop_invalid), slide), spark, base_dir, copies)
    return ranked_windows(spans, _url_order(), slide, 4 * copies).select("window_end", "url", "n", "rank")


def top_urls_incremental(
    spark: SparkSession, base_dir: str, size: int | str = 600, slide: int | str = 10, k: int = 10
) -> DataFrame:
    """Top k urls per sliding window where urls seen earlier stay listed at zero.

    Every window from the first holding a line to the last is reported.
    """
    panes = materialize(url_panes(with_url(access_log_lines(spark, base_dir)), slide))
    first_seen = panes.groupBy("url").agg(F.min("step").alias("step"))
    top = busiest_urls(_url_spans(panes, spark, base_dir, window_copies(size, slide)), size, slide, k)
    return with_idle_urls(top, first_seen, slide, k)


def with_idle_urls(top: DataFrame, first_seen: DataFrame, slide: int | str, k: int) -> DataFrame:
    """``top`` (as of :func:`busiest_urls`) with idle urls wherever fewer than k are active.

    A window with fewer than k active urls is filled with the smallest urls (by
    code point) seen before its end that have no line in it, at ``n = 0``.
    Those come from a running "2k smallest urls seen so far" over the slide
    grid (:func:`running_smallest`); 2k suffice because fewer than k of them
    can be active in such a window.  ``first_seen`` has the ``url`` and ``step``
    of the first pane of every url.
    """
    slide_us = seconds(slide) * MICROS
    top = materialize(top)
    listed = top.groupBy((F.unix_micros("window_end") / F.lit(slide_us)).cast("bigint").alias("step")).agg(
        F.count(F.lit(1)).alias("_c"), F.collect_list("url").alias("_active")
    )
    first_step, last_step = listed.agg(F.min("step"), F.max("step")).first()
    if first_step is None:
        return top
    newcomers = top_k(first_seen, ["step"], [F.asc("url")], 2 * k, "_r").select("step", F.col("url").alias("value"))
    # Windows with fewer than k active urls, including empty ones inside the span.
    grid = top.sparkSession.range(first_step, last_step + 1).withColumnRenamed("id", "step")
    sparse = grid.join(listed, "step", "left").withColumn("_c", F.coalesce("_c", F.lit(0))).where(F.col("_c") < k)
    sparse = materialize(sparse)
    smallest = running_smallest(newcomers, first_step, last_step, 2 * k, sparse.select("step"))
    zeros = (
        sparse.join(smallest, "step")
        .select(
            "step",
            "_c",
            F.array_except("values", F.coalesce("_active", F.array().cast("array<string>"))).alias("_idle"),
        )
        .select("step", "_c", F.posexplode(F.slice("_idle", 1, F.lit(k) - F.col("_c"))).alias("_p", "url"))
    )
    zero_rows = zeros.select(
        F.timestamp_micros(F.col("step") * F.lit(slide_us)).alias("window_end"),
        (F.col("_c") + F.col("_p") + 1).cast("int").alias("rank"),
        "url",
        F.lit(0).cast("bigint").alias("n"),
    )
    return top.unionByName(zero_rows)


def unique_ips_per_url(spark: SparkSession, base_dir: str, size: int | str = 10) -> DataFrame:
    """Hits and exact distinct client ips per url and tumbling window (null ip not counted)."""
    pairs = with_ip_url(access_log_lines(spark, base_dir))
    return tumbling_aggregate(
        pairs,
        "arrival_ts",
        size,
        ["url"],
        [F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("unique_ips")],
    )


def ip_hits_per_window(spark: SparkSession, base_dir: str, size: int | str = 5) -> DataFrame:
    """Requests per client ip in tumbling windows; null ip is its own group."""
    pairs = with_ip_url(access_log_lines(spark, base_dir))
    return tumbling_aggregate(pairs, "arrival_ts", size, ["ip"], [F.count(F.lit(1)).alias("hits")])


# --- quarantine and data quality -----------------------------------------------------


def line_reason(value: Column) -> Column:
    """'unmatched', 'bad_request' or null for a usable line."""
    valid = is_valid_line(value)
    tokens = split_fields(field(value, "request", valid), " ")
    return F.when(~valid, F.lit("unmatched")).when(F.size(tokens) != 3, F.lit("bad_request"))


def invalid_access_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that do not parse or carry an unusable request, with the reason."""
    lines = access_log_lines(spark, base_dir)
    return lines.select("line_id", "arrival_ts", "value", line_reason(F.col("value")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def invalid_log_share(spark: SparkSession, base_dir: str, size: int | str = 60) -> DataFrame:
    """Per tumbling window: lines, unmatched lines, bad requests and the invalid share."""
    lines = access_log_lines(spark, base_dir).select(
        "arrival_ts", line_reason(F.col("value")).alias("reason")
    )
    counts = tumbling_aggregate(
        lines,
        "arrival_ts",
        size,
        [],
        [
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason") == "unmatched").alias("unmatched"),
            F.count_if(F.col("reason") == "bad_request").alias("bad_request"),
        ],
    )
    share = (F.col("unmatched") + F.col("bad_request")) / F.col("lines")
    return counts.withColumn("invalid_share", share.cast("double"))


# --- approximate reports ---------------------------------------------------------------


def approx_unique_ips_per_window(
    spark: SparkSession, base_dir: str, size: int | str = 60, lg_config_k: int = 14
) -> DataFrame:
    """Exact lines and HyperLogLog-estimated distinct ips per tumbling window.

    Sketches are fixed-size (2^lg_config_k registers) whatever the traffic, and
    merge across partial aggregates.
    """
    pairs = with_ip_url(access_log_lines(spark, base_dir))
    counts = tumbling_aggregate(
        pairs,
        "arrival_ts",
        size,
        [],
        [F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("ip", lg_config_k).alias("_sketch")],
    )
    return counts.select(
        "window_end", "lines", F.hll_sketch_estimate("_sketch").cast("double").alias("unique_ips_est")
    )


def approx_top_urls(
    spark: SparkSession, base_dir: str, size: int | str = 3600, share: float = 0.01
) -> DataFrame:
    """Urls holding at least ``share`` of a tumbling window's requests, with their counts.

    Counts come from one partially aggregated pass (exact, so well inside the
    report's error bound); the window totals are a second tiny aggregate of
    the same counts, joined back by window.
    """
    counts = url_counts(with_url(access_log_lines(spark, base_dir)), size).withColumnRenamed("n", "n_est")
    totals = counts.groupBy("window_end").agg(F.sum("n_est").alias("lines"))
    joined = counts.join(totals, "window_end")
    return joined.where(F.col("n_est") >= F.lit(share) * F.col("lines")).select(
        "window_end", "url", "n_est", "lines"
    )


# --- per-ip clickstreams and sessions ------------------------------------------------------


def _ip_events(spark: SparkSession, base_dir: str, as_of: Column | None = None) -> DataFrame:
    events = with_ip_url(access_log_lines(spark, base_dir))
    if as_of is not None:
        events = events.where(F.col("arrival_ts") < as_of)
    return events


def _parsed_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log's four narrow columns, stored for jobs that go over it for both counts and urls."""
    return materialize(_ip_events(spark, base_dir))


def _click_order() -> list[Column]:
    return [F.col("arrival_ts"), F.col("line_id")]


def ip_clickstreams(spark: SparkSession, base_dir: str, k: int = CLICKSTREAM_LENGTH) -> DataFrame:
    """Per ip over the whole log: visits, first and last arrival, first k urls."""
    events = _ip_events(spark, base_dir)
    stats = events.groupBy("ip").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    clicks = first_values_per_key(events, "ip", _click_order(), "url", k, "clickstream").withColumnRenamed(
        "ip", "_ip"
    )
    joined = stats.join(clicks, stats["ip"].eqNullSafe(clicks["_ip"]))
    return joined.select("ip", "visits", "first_seen", "last_seen", "clickstream")


def ip_session_model(events: DataFrame, gap: int | str = SESSION_GAP) -> GapSessions:
    return GapSessions(events, "ip", "arrival_ts", ("line_id",), gap)


def _add_clickstreams(model: GapSessions, linked: DataFrame, sessions: DataFrame, k: int) -> DataFrame:
    """``sessions`` with the first ``k`` urls of each."""
    clicks = model.first_values("url", k, linked).select(
        F.col("ip").alias("_ip"), F.col("session_start").alias("_start"), F.col("values").alias("clickstream")
    )
    same = sessions["ip"].eqNullSafe(clicks["_ip"]) & (sessions["session_start"] == clicks["_start"])
    return sessions.join(clicks, same).drop("_ip", "_start")


def ip_sessions(
    spark: SparkSession, base_dir: str, gap: int | str = SESSION_GAP, k: int = CLICKSTREAM_LENGTH
) -> DataFrame:
    """Each ip's requests split at gaps over ``gap``: start, end, visits, first k urls."""
    model = ip_session_model(_parsed_once(spark, base_dir), gap)
    linked = materialize(model.link_buckets(model.bucket_summary()))
    return _add_clickstreams(model, linked, model.sessions(linked), k).select(
        "ip", "session_start", "session_end", "visits", "clickstream"
    )


def _of_ips(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """The events of the ips in ``chosen``, a null ip included."""
    ips = chosen.select(F.col("ip").alias("_ip")).distinct()
    return events.join(ips, events["ip"].eqNullSafe(ips["_ip"]), "left_semi")


def _live_model(spark: SparkSession, base_dir: str, as_of: Column, gap) -> tuple[GapSessions, DataFrame, DataFrame]:
    """Sessions live at ``as_of``, with the model and linked buckets they come from.

    Only ips seen in the last ``gap`` can be live, so only their history is read into sessions.
    """
    horizon = shift(as_of, -seconds(gap))
    events = _ip_events(spark, base_dir, as_of)
    model = ip_session_model(_of_ips(events, events.where(F.col("arrival_ts") >= horizon)), gap)
    linked = materialize(model.link_buckets(model.bucket_summary()))
    return model, linked, model.sessions(linked).where(F.col("session_end") >= horizon)


def live_sessions(
    spark: SparkSession, base_dir: str, as_of, gap: int | str = SESSION_GAP, k: int = CLICKSTREAM_LENGTH
) -> DataFrame:
    """Sessions still live at ``as_of``: latest line at or after ``as_of - gap``."""
    as_of = _as_column(as_of)
    return _add_clickstreams(*_live_model(spark, base_dir, as_of, gap), k).select(
        as_of.alias("as_of"), "ip", "visits", "clickstream", F.col("session_end").alias("last_seen")
    )


def _as_column(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def _last_arrival_micros(spark: SparkSession, base_dir: str) -> int:
    """Epoch microseconds of the last arrival (one scalar brought to the driver); 0 for an empty log."""
    return access_log_lines(spark, base_dir).agg(F.max(F.unix_micros("arrival_ts"))).first()[0] or 0


def _micros_ts(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _just_after_last(spark: SparkSession, base_dir: str) -> Column:
    return _micros_ts(_last_arrival_micros(spark, base_dir) + MICROS)


def ip_state_as_of(spark: SparkSession, base_dir: str, as_of=None, gap: int | str = SESSION_GAP) -> DataFrame:
    """Every live ip session at ``as_of`` (default: one second after the last arrival)."""
    return live_sessions(spark, base_dir, _just_after_last(spark, base_dir) if as_of is None else as_of, gap)


def top_ips_by_visits(
    spark: SparkSession, base_dir: str, as_of=None, k: int = 20, gap: int | str = SESSION_GAP
) -> DataFrame:
    """The k live ip sessions with the most visits at ``as_of``."""
    as_of = _just_after_last(spark, base_dir) if as_of is None else _as_column(as_of)
    model, linked, live = _live_model(spark, base_dir, as_of, gap)
    top = materialize(top_k_overall(live, [F.desc("visits"), F.asc_nulls_last("ip")], k))
    # Urls are listed for the ranked ips alone.
    ranked_only = replace(model, events=_of_ips(model.events, top))
    return _add_clickstreams(ranked_only, linked, top, CLICKSTREAM_LENGTH).select("rank", "ip", "visits", "clickstream")


def last_batch_end_micros(spark: SparkSession, base_dir: str, batch: int | str) -> int:
    size = seconds(batch) * MICROS
    last = _last_arrival_micros(spark, base_dir)
    return last - last % size + size


def ip_status_table_snapshot(
    spark: SparkSession, base_dir: str, batch: int | str = 5, gap: int | str = SESSION_GAP
) -> DataFrame:
    """Live ip sessions after the last batch (the batch holding the last arrival)."""
    as_of = _micros_ts(last_batch_end_micros(spark, base_dir, batch))
    return live_sessions(spark, base_dir, as_of, gap).drop("as_of")


# --- per-batch session states ------------------------------------------------------------


def _session_batches(
    spark: SparkSession, base_dir: str, batch: int | str, gap: int | str, k: int
) -> tuple[DataFrame, DataFrame]:
    """Per (ip, batch with lines): running session visits; plus each session's first k urls.

    Built from per-(ip, batch) counts, so work per ip is bounded by the number
    of batches it is active in, not by its number of lines.
    """
    events = _parsed_once(spark, base_dir)
    model = ip_session_model(events, gap)
    per_batch = events.groupBy("ip", window_end(F.col("arrival_ts"), batch).alias("window_end")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("arrival_ts").alias("_first_ts"), F.max("arrival_ts").alias("_last_ts")
    )
    # A batch lies inside one gap-sized bucket, so the bucket summary is a
    # second, small aggregate of the batch rows rather than another pass over lines.
    per_batch = materialize(per_batch.withColumn("_bucket", window_start_micros(F.col("_first_ts"), gap)))
    summary = per_batch.groupBy("ip", "_bucket").agg(
        F.min("_first_ts").alias("_first_ts"), F.max("_last_ts").alias("_last_ts"), F.sum("_n").alias("_n")
    )
    linked = model.link_buckets(summary)
    mapping = linked.select(F.col("ip").alias("_mip"), F.col("_bucket").alias("_mb"), "session_start")
    joined = per_batch.join(
        mapping, per_batch["ip"].eqNullSafe(mapping["_mip"]) & (per_batch["_bucket"] == mapping["_mb"])
    ).drop("_mip", "_mb", "_bucket", "_first_ts")
    w = Window.partitionBy("ip", "session_start").orderBy("window_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = joined.withColumn("visits", F.sum("_n").over(w))
    clicks = model.first_values("url", k, linked).withColumnRenamed("values", "_clicks")
    return states, clicks


def _attach_clicks(states: DataFrame, clicks: DataFrame, k: int) -> DataFrame:
    c = clicks.withColumnRenamed("ip", "_cip").withColumnRenamed("session_start", "_cstart")
    joined = states.join(c, states["ip"].eqNullSafe(c["_cip"]) & (states["session_start"] == c["_cstart"]))
    prefix = F.slice("_clicks", 1, F.least(F.col("visits"), F.lit(k)).cast("int"))
    return joined.withColumn("clickstream", prefix).drop("_cip", "_cstart", "_clicks")


def ip_state_changes(
    spark: SparkSession,
    base_dir: str,
    batch: int | str = 5,
    gap: int | str = SESSION_GAP,
    k: int = CLICKSTREAM_LENGTH,
) -> DataFrame:
    """Per batch and ip with lines in it: the ip's session state after the batch."""
    states, clicks = _session_batches(spark, base_dir, batch, gap, k)
    batch_start = shift(F.col("window_end"), -seconds(batch))
    states = states.withColumn("is_new", F.col("session_start") >= batch_start)
    return _attach_clicks(states, clicks, k).select("window_end", "ip", "visits", "clickstream", "is_new")


def rank_live_states(states: DataFrame, last_t: Column, batch: int | str, gap: int | str, k: int) -> DataFrame:
    """Top ``k`` live sessions at every batch end from per-batch session states.

    ``states`` has one row per (ip, session, batch with lines): ``window_end``,
    ``ip``, ``session_start``, ``visits`` (so far) and ``_last_ts`` (latest line).
    A state holds from its batch end until the session's next batch, or until
    it expires ``gap`` after its latest line, capped at ``last_t``.  Most states
    hold few visits and never rank (see :func:`top_spans`).
    """
    batch_s, gap_s = seconds(batch), seconds(gap)
    batch_us = batch_s * MICROS
    w = Window.partitionBy("ip", "session_start").orderBy("window_end")
    nxt = F.lead("window_end").over(w)
    expires = F.unix_micros(shift(F.col("_last_ts"), gap_s))
    # Live at T while T - gap <= last line: the last such T on the batch grid.
    expiry = F.timestamp_micros(expires - F.pmod(expires, F.lit(batch_us)))
    until = F.least(F.coalesce(shift(nxt, -batch_s), expiry), expiry, last_t)
    step = lambda time: F.floor(F.unix_micros(time) / batch_us)
    spans = states.select("ip", "session_start", "visits", step("window_end").alias("first"), step(until).alias("last"))
    order = F.struct((-F.col("visits")).alias("visits"), F.col("ip").isNull().alias("no_ip"), "ip")
    ranked = top_spans(spans.where("last >= first"), order, k, max(1, gap_s // batch_s // 6))
    return ranked.select(
        F.timestamp_micros(F.col("step") * batch_us).alias("window_end"), "ip", "session_start", "visits", "rank"
    )


def traffic_monitor(
    spark: SparkSession,
    base_dir: str,
    batch: int | str = 5,
    gap: int | str = SESSION_GAP,
    k: int = 20,
    clicks: int = CLICKSTREAM_LENGTH,
) -> DataFrame:
    """At every batch end, the k live ip sessions with the most visits so far.

    A session's state changes only at batches holding its lines, so states are
    built from per-(ip, batch) counts and clickstreams are attached after
    ranking, never carried through the spread.
    """
    states, first = _session_batches(spark, base_dir, batch, gap, clicks)
    last_t = _micros_ts(last_batch_end_micros(spark, base_dir, batch))
    ranked = rank_live_states(states, last_t, batch, gap, k)
    return _attach_clicks(ranked, first, clicks).select("window_end", "rank", "ip", "visits", "clickstream")


# --- reference SQL (DuckDB) ------------------------------------------------------------
#
# Independent statements of what the jobs above return, over the raw table
# registered as a view named ``access_log_lines``.  The access-log form is
# spelled for RE2: Java's ``\S`` is ``[^ \t\n\x0B\f\r]`` and Java's ``.``
# excludes the line terminators \n \r U+0085 U+2028 U+2029.  The octet group
# is non-capturing so the nine fields are groups 1-9.

ACCESS_LOG_PATTERN_RE2 = (
    r'((?:\d{1,3}\.){3}\d{1,3})? ([^ \t\n\x0B\f\r]+) ([^ \t\n\x0B\f\r]+) '
    r'(\[[^\n\r\x{85}\x{2028}\x{2029}]+?\]) "([^\n\r\x{85}\x{2028}\x{2029}]*?)" (\d{3}) '
    r'([^ \t\n\x0B\f\r]+) "([^\n\r\x{85}\x{2028}\x{2029}]*?)" "([^\n\r\x{85}\x{2028}\x{2029}]*?)"'
)

_G = "regexp_extract(value, '^" + ACCESS_LOG_PATTERN_RE2 + "$', <N>)"

PARSED_ACCESS_LOG_SQL = (
    """
    WITH m AS (
      SELECT line_id, arrival_ts, value,
             coalesce(regexp_full_match(value, '"""
    + ACCESS_LOG_PATTERN_RE2
    + """'), false) AS is_valid
      FROM access_log_lines
    ), g AS (
      SELECT line_id, arrival_ts, is_valid,
        CASE WHEN is_valid THEN nullif("""
    + _G.replace("<N>", "1")
    + """, '') ELSE 'InvalidLogFound' END AS ip,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "2")
    + """ END AS client,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "3")
    + """ END AS uid,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "4")
    + """ END AS date_time,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "5")
    + """ END AS request,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "6")
    + """ END AS status,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "7")
    + """ END AS bytes,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "8")
    + """ END AS referer,
        CASE WHEN is_valid THEN """
    + _G.replace("<N>", "9")
    + """ END AS agent
      FROM m
    ), t AS (
      SELECT *,
        CASE WHEN request = '' THEN ['']
             WHEN regexp_replace(request, ' +$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(request, ' +$', ''), ' ') END AS _tok
      FROM g
    ), parsed AS (
      SELECT line_id, arrival_ts, is_valid, ip, client, uid, date_time, request, status, bytes,
             referer, agent,
             CASE WHEN is_valid AND len(_tok) = 3 THEN _tok[2] ELSE 'InvalidLogFound' END AS url,
             CASE WHEN NOT is_valid THEN 'unmatched'
                  WHEN len(_tok) <> 3 THEN 'bad_request' END AS reason,
             epoch_us(arrival_ts) AS _us
      FROM t
    )
    """
)


def _wend(us: str, width_s: int) -> str:
    w = width_s * 1_000_000
    return f"make_timestamp({us} - ({us} % {w}) + {w}) AT TIME ZONE 'UTC'"


PARSE_ACCESS_LOGS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT line_id, arrival_ts, is_valid, ip, client, uid, date_time, request, status, bytes, referer, agent, url
FROM parsed"""

IP_URL_PAIRS_SQL = PARSED_ACCESS_LOG_SQL + "SELECT line_id, arrival_ts, ip, url FROM parsed"

ACCESS_LOG_REQUEST_TIMES_SQL = PARSED_ACCESS_LOG_SQL + r"""
, rt AS (
  SELECT line_id, arrival_ts,
    CASE WHEN regexp_full_match(date_time, '\[\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]')
         THEN try_strptime(date_time, '[%d/%b/%Y:%H:%M:%S %z]') END AS request_time
  FROM parsed WHERE is_valid
)
SELECT line_id, arrival_ts, request_time,
       (epoch_us(arrival_ts) - epoch_us(request_time)) / 1e6 AS lag_seconds
FROM rt"""

URL_COUNTS_TUMBLING_SQL = PARSED_ACCESS_LOG_SQL + f"""
SELECT {_wend('_us', 5)} AS window_end, url, count(*) AS n FROM parsed GROUP BY ALL"""

_SLIDING_URL_COUNTS_SQL = PARSED_ACCESS_LOG_SQL + f"""
, windows AS (
  SELECT _us - (_us % 10000000) + 10000000 * (1 + i) AS _end, url
  FROM parsed, range(60) r(i)
), counts AS (
  SELECT make_timestamp(_end) AT TIME ZONE 'UTC' AS window_end, url, count(*) AS n
  FROM windows GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, url) AS rank FROM counts
)
"""

TOP_URLS_SQL = _SLIDING_URL_COUNTS_SQL + "SELECT window_end, rank, url, n FROM ranked WHERE rank <= 10"

RANKED_URLS_PER_WINDOW_SQL = _SLIDING_URL_COUNTS_SQL + "SELECT window_end, url, n, rank FROM ranked"

UNIQUE_IPS_PER_URL_SQL = PARSED_ACCESS_LOG_SQL + f"""
SELECT {_wend('_us', 10)} AS window_end, url, count(*) AS hits, count(DISTINCT ip) AS unique_ips
FROM parsed GROUP BY ALL"""

IP_HITS_PER_WINDOW_SQL = PARSED_ACCESS_LOG_SQL + f"""
SELECT {_wend('_us', 5)} AS window_end, ip, count(*) AS hits FROM parsed GROUP BY ALL"""

INVALID_ACCESS_LOG_LINES_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT p.line_id, p.arrival_ts, a.value, p.reason
FROM parsed p JOIN access_log_lines a USING (line_id) WHERE p.reason IS NOT NULL"""

INVALID_LOG_SHARE_SQL = PARSED_ACCESS_LOG_SQL + f"""
SELECT {_wend('_us', 60)} AS window_end, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE reason = 'bad_request') AS bad_request,
       (count(*) FILTER (WHERE reason IS NOT NULL))::DOUBLE / count(*) AS invalid_share
FROM parsed GROUP BY ALL"""

APPROX_TOP_URLS_EXACT_SQL = PARSED_ACCESS_LOG_SQL + f"""
, hourly AS (SELECT {_wend('_us', 3600)} AS window_end, url, count(*) AS n FROM parsed GROUP BY ALL),
  totals AS (SELECT window_end, sum(n) AS lines FROM hourly GROUP BY ALL)
SELECT window_end, url, n AS n_est, lines FROM hourly JOIN totals USING (window_end) WHERE n >= 0.01 * lines"""

IP_CLICKSTREAMS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT ip, count(*) AS visits, min(arrival_ts) AS first_seen, max(arrival_ts) AS last_seen,
       list(url ORDER BY arrival_ts, line_id)[1:20] AS clickstream
FROM parsed GROUP BY ip"""

_SESSION_LINES_SQL = PARSED_ACCESS_LOG_SQL + """
, lagged AS (
  SELECT *, lag(_us) OVER (PARTITION BY ip ORDER BY arrival_ts, line_id) AS _prev FROM parsed <FILTER>
), marked AS (
  SELECT *, sum(CASE WHEN _prev IS NULL OR _us - _prev > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY ip ORDER BY arrival_ts, line_id) AS sid
  FROM lagged
), sessions AS (
  SELECT ip, sid, min(arrival_ts) AS session_start, max(arrival_ts) AS session_end, count(*) AS visits,
         list(url ORDER BY arrival_ts, line_id)[1:20] AS clickstream, max(_us) AS _last_us
  FROM marked GROUP BY ip, sid
)
"""

IP_SESSIONS_SQL = _SESSION_LINES_SQL.replace("<FILTER>", "") + """
SELECT ip, session_start, session_end, visits, clickstream FROM sessions"""

_AS_OF_US = "(SELECT max(epoch_us(arrival_ts)) + 1000000 FROM access_log_lines)"

IP_STATE_AS_OF_SQL = _SESSION_LINES_SQL.replace("<FILTER>", f"WHERE _us < {_AS_OF_US}") + f"""
SELECT make_timestamp({_AS_OF_US}) AT TIME ZONE 'UTC' AS as_of, ip, visits, clickstream,
       session_end AS last_seen
FROM sessions WHERE _last_us >= {_AS_OF_US} - 1800000000"""

TOP_IPS_BY_VISITS_SQL = _SESSION_LINES_SQL.replace("<FILTER>", f"WHERE _us < {_AS_OF_US}") + f"""
SELECT row_number() OVER (ORDER BY visits DESC, ip ASC NULLS LAST)::INTEGER AS rank, ip, visits, clickstream
FROM sessions WHERE _last_us >= {_AS_OF_US} - 1800000000
ORDER BY visits DESC, ip ASC NULLS LAST LIMIT 20"""

_BATCH_STATES_SQL = _SESSION_LINES_SQL.replace("<FILTER>", "") + """
, per_batch AS (
  SELECT ip, sid, _us - (_us % 5000000) + 5000000 AS _t, count(*) AS n, max(_us) AS _last
  FROM marked GROUP BY ALL
), states AS (
  SELECT b.*, sum(n) OVER (PARTITION BY b.ip, b.sid ORDER BY _t) AS visits,
         epoch_us(s.session_start) AS _start_us, s.clickstream AS _clicks
  FROM per_batch b JOIN sessions s ON b.ip IS NOT DISTINCT FROM s.ip AND b.sid = s.sid
)
"""

IP_STATE_CHANGES_SQL = _BATCH_STATES_SQL + """
SELECT make_timestamp(_t) AT TIME ZONE 'UTC' AS window_end, ip, visits,
       _clicks[1:least(visits, 20)] AS clickstream, _start_us >= _t - 5000000 AS is_new
FROM states"""

TRAFFIC_MONITOR_SQL = _BATCH_STATES_SQL + """
, spans AS (
  SELECT ip, visits, _clicks, _t AS _from,
         least(coalesce(lead(_t) OVER (PARTITION BY ip, sid ORDER BY _t) - 5000000,
                        (_last + 1800000000) - ((_last + 1800000000) % 5000000)),
               (_last + 1800000000) - ((_last + 1800000000) % 5000000)) AS _until
  FROM states
), grid AS (
  SELECT t AS _t FROM range(
    (SELECT min(_t) FROM per_batch), (SELECT max(_t) FROM per_batch) + 1, 5000000) r(t)
), live AS (
  SELECT g._t, s.ip, s.visits, s._clicks FROM grid g JOIN spans s ON g._t BETWEEN s._from AND s._until
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _t ORDER BY visits DESC, ip ASC NULLS LAST) AS rank FROM live
)
SELECT make_timestamp(_t) AT TIME ZONE 'UTC' AS window_end, rank::INTEGER AS rank, ip, visits,
       _clicks[1:least(visits, 20)] AS clickstream
FROM ranked WHERE rank <= 20"""

_LAST_BATCH_END_US = (
    "(SELECT max(epoch_us(arrival_ts)) - (max(epoch_us(arrival_ts)) % 5000000) + 5000000 FROM access_log_lines)"
)

IP_STATUS_TABLE_SQL = _SESSION_LINES_SQL.replace("<FILTER>", "") + f"""
SELECT ip, visits, clickstream, session_end AS last_seen
FROM sessions WHERE _last_us >= {_LAST_BATCH_END_US} - 1800000000"""

INGEST_ACCESS_LOGS_SQL = PARSED_ACCESS_LOG_SQL + """
SELECT line_id, arrival_ts, CAST(arrival_ts AS DATE) AS arrival_date, ip, client, uid, date_time, request,
       status, bytes, referer, agent, url
FROM parsed WHERE is_valid"""

TOP_URLS_INCREMENTAL_SQL = PARSED_ACCESS_LOG_SQL + """
, steps AS (
  SELECT range AS step FROM range(
    (SELECT min(_us) - min(_us) % 10000000 + 10000000 FROM parsed),
    (SELECT max(_us) - max(_us) % 10000000 + 600000000 + 1 FROM parsed), 10000000)
), first_seen AS (SELECT url, min(_us) AS _f FROM parsed GROUP BY url
), counts AS (
  SELECT s.step, f.url, count(p.line_id) AS n
  FROM steps s JOIN first_seen f ON f._f < s.step
  LEFT JOIN parsed p ON p.url = f.url AND p._us >= s.step - 600000000 AND p._us < s.step
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY step ORDER BY n DESC, url) AS rank FROM counts
)
SELECT make_timestamp(step) AT TIME ZONE 'UTC' AS window_end, rank::INTEGER AS rank, url, n
FROM ranked WHERE rank <= 10"""
