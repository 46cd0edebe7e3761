"""Url counts of a sliding window kept in state: panes are added as they close and subtract themselves later.

Two chained queries.  The first counts each url's lines per slide-sized pane and
emits the pane once it is closed.  The second keeps every url's panes of the
current window in state.  A new pane adds to the url's count; when the window
has moved past a pane, a timer takes it out again.  Only changes of a count are
written, so no window is ever recounted, and a url whose panes have all left
stays known with a count of zero.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.spans import spans_of_changes
from ..operators.windows import MICROS, seconds
from ..plans.access_logs import busiest_urls, with_idle_urls

PANE_SCHEMA = "window_end timestamp, url string, n long"
CHANGE_SCHEMA = "url string, step long, n long"


def window_tracker(size: int | str, slide: int | str):
    """The ``applyInPandasWithState`` function that follows one url's count."""
    slide_s = seconds(slide)
    copies = seconds(size) // slide_s

    def track(key, chunks, state):
        if key[0] is None:
            return
        steps, counts = map(list, state.get) if state.exists else ([], [])
        total, changes = sum(counts), {}

        def leave(upto: int) -> None:
            """Takes out the panes that windows ending at ``upto`` no longer hold."""
            nonlocal total
            while steps and steps[0] + copies <= upto:
                total -= counts.pop(0)
                changes[steps.pop(0) + copies] = total

        if not state.hasTimedOut:
            for row in pd.concat(list(chunks)).sort_values("step").itertuples():
                leave(row.step)
                steps.append(int(row.step))
                counts.append(int(row.n))
                total += counts[-1]
                changes[steps[-1]] = total
        leave(state.getCurrentWatermarkMs() // (1000 * slide_s))
        state.update((steps, counts))
        if steps:
            state.setTimeoutTimestamp((steps[0] + copies) * slide_s * 1000)
        yield pd.DataFrame([(key[0], step, n) for step, n in changes.items()], columns=["url", "step", "n"])

    return track


def url_count_changes(panes: DataFrame, size: int | str = 600, slide: int | str = 10) -> DataFrame:
    """``url, step, n`` from closed panes: from the window that ends at ``step`` slides on, the url's count is ``n``."""
    step = (F.unix_micros("window_end") / F.lit(seconds(slide) * MICROS)).cast("bigint")
    timed = panes.withWatermark("window_end", "0 seconds").withColumn("step", step)
    return timed.groupBy("url").applyInPandasWithState(
        window_tracker(size, slide), CHANGE_SCHEMA, "steps array<long>, counts array<long>", "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def top_urls_of_changes(changes: DataFrame, size: int | str = 600, slide: int | str = 10, k: int = 10) -> DataFrame:
    """The k most requested urls of every closed window, idle ones at zero, from the changes written so far."""
    newest = changes.agg(F.max("step").alias("newest"))
    spans = spans_of_changes(changes, "url", newest)
    first_seen = changes.groupBy("url").agg(F.min("step").alias("step"))
    return with_idle_urls(busiest_urls(spans, size, slide, k), first_seen, slide, k)

