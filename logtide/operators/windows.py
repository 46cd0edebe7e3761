"""Epoch-aligned time windows over a timestamp column.

Windows are ``[start, end)``, aligned to the Unix epoch and labelled by their
end (``window_end``).  Sliding windows are computed from *panes*: rows are
first aggregated per slide-sized tumbling pane (one pass over the raw rows,
with map-side partial aggregation), and only the much smaller pane results are
replicated into the ``size / slide`` windows that contain them.  The direct
form, ``F.window(ts, size, slide)``, would replicate every raw row
``size / slide`` times before aggregating.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000
# Length of a block of sliding windows, in window lengths.
BLOCK_WINDOWS = 16

_UNITS = {
    "second": 1,
    "seconds": 1,
    "sec": 1,
    "s": 1,
    "minute": 60,
    "minutes": 60,
    "min": 60,
    "hour": 3600,
    "hours": 3600,
    "h": 3600,
    "day": 86400,
    "days": 86400,
}


def seconds(duration: int | str) -> int:
    """Duration in whole seconds: an int, or text such as ``"10 seconds"``, ``"1 hour"``."""
    if isinstance(duration, int):
        return duration
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", str(duration))
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def window_start_micros(ts: Column, size: int | str) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts``, in epoch microseconds."""
    size_us = seconds(size) * MICROS
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(size_us))


def window_end(ts: Column, size: int | str) -> Column:
    """End of the epoch-aligned tumbling window ``[end - size, end)`` holding ``ts``."""
    return F.timestamp_micros(window_start_micros(ts, size) + F.lit(seconds(size) * MICROS))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    day_us = 86_400 * MICROS
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(day_us))) / F.lit(day_us)).cast("int"))


def shift(ts: Column, secs: int | Column) -> Column:
    """``ts`` moved by ``secs`` seconds (may be a column)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(MICROS).cast("bigint") * secs)


def tumbling_aggregate(
    df: DataFrame, ts: str, size: int | str, keys: list[str], aggs: list[Column]
) -> DataFrame:
    """One row per (window_end, keys) with rows in the window."""
    return df.groupBy(window_end(F.col(ts), size).alias("window_end"), *keys).agg(*aggs)


def sliding_aggregate(
    df: DataFrame,
    ts: str,
    size: int | str,
    slide: int | str,
    keys: list[str],
    pane_aggs: list[Column],
    rollup_aggs: list[Column],
) -> DataFrame:
    """Sliding-window aggregate via panes.

    ``pane_aggs`` aggregate raw rows per slide-sized pane; ``rollup_aggs``
    combine pane results (by their output names) into each window.  Every
    window with at least one row is returned, including partial windows at
    both ends of the data.
    """
    size_s, slide_s = seconds(size), seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    panes = tumbling_aggregate(df, ts, slide_s, keys, pane_aggs)
    return rollup_panes(panes, size_s, slide_s, keys, rollup_aggs)


def rollup_panes(
    panes: DataFrame, size: int | str, slide: int | str, keys: list[str], rollup_aggs: list[Column]
) -> DataFrame:
    """Combine pane rows (labelled ``window_end``) into the sliding windows containing them."""
    size_s, slide_s = seconds(size), seconds(slide)
    copies = size_s // slide_s
    if copies == 1:
        return panes.groupBy("window_end", *keys).agg(*rollup_aggs)
    # Windows are dealt into blocks of time.  Pane rows are clustered by key and
    # block once, so the copies below are summed inside each task and never
    # shuffled, and a hot key is spread over as many tasks as it has blocks.  A
    # pane whose windows reach into the next block goes to both.
    slide_us, block = slide_s * MICROS, BLOCK_WINDOWS * copies
    first = (F.unix_micros("window_end") / F.lit(slide_us)).cast("bigint")
    blocks = F.sequence(F.floor(first / block), F.floor((first + copies - 1) / block))
    dealt = panes.select("*", F.explode(blocks).alias("_block")).repartition(*keys, "_block")
    begin = F.col("_block") * block
    steps = F.sequence(F.greatest(first, begin), F.least(first + copies - 1, begin + block - 1))
    spread = dealt.select("*", F.explode(steps).alias("_step")).withColumn(
        "window_end", F.timestamp_micros(F.col("_step") * slide_us)
    )
    return spread.groupBy("_block", "window_end", *keys).agg(*rollup_aggs).drop("_block")


def sampled_window_end(ts: Column, every: int | str, length: int | str) -> Column:
    """Window end for windows ``[end - length, end)`` ending at multiples of ``every``.

    Rows outside every window (``length < every``) get null, so the windows
    sample the last ``length`` of each ``every`` interval.
    """
    every_s, length_s = seconds(every), seconds(length)
    end = window_end(ts, every_s)
    inside = F.unix_micros(ts) >= F.unix_micros(end) - F.lit(length_s * MICROS)
    return F.when(inside, end)
