"""Visitor activity per sliding window as a stored table that batches of events are merged into.

An event changes every window that holds it.  Rather than keep all those windows
in state, the table keeps the counts per pane of time beside it
(``<path>-panes``), and its windows in stretches of time.  A batch writes anew,
from the panes, the stretches that its events reach into; readers take each
stretch from the newest batch that wrote it, so they never have to compare rows.

Every batch has its own folders, which it overwrites if it is replayed after a
failure: merging a batch twice changes nothing.  The list of its stretches
(``<path>-stretches``) is written last and makes its rows current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import MICROS, seconds
from ..plans.commerce import COUNTERS
from .jobs import sum_activity


@dataclass(frozen=True)
class ActivityTable:
    spark: SparkSession
    path: str
    size: int | str = 300
    slide: int | str = 10

    def _stretch(self, end: Column, ahead: int = 0) -> Column:
        """The number of the stretch, as long as a window, with the window that ends ``ahead`` seconds after ``end``."""
        return F.floor((F.unix_micros(end) + F.lit(ahead * MICROS)) / F.lit(seconds(self.size) * MICROS))

    def _reached(self) -> tuple[Column, Column]:
        """The stretches of the first and the last window that hold a pane."""
        end = F.col("window_end")
        return self._stretch(end), self._stretch(end, seconds(self.size) - seconds(self.slide))

    def merge(self, panes: DataFrame, batch_id: int) -> None:
        """Adds the counts of ``panes`` (``window_end, visitor`` and counters) as batch ``batch_id``."""
        panes.write.mode("overwrite").parquet(f"{self.path}-panes/batch={batch_id}")
        stored = self.spark.read.parquet(f"{self.path}-panes").where(F.col("batch") <= batch_id)
        added = stored.where(F.col("batch") == batch_id)
        stretches = added.select(F.explode(F.array(*self._reached())).alias("stretch")).distinct()
        # One number for each stretch of time, however many events it has.
        changed = [row.stretch for row in stretches.collect()]
        first, last = self._reached()
        near = stored.where(first.isin(changed) | last.isin(changed))
        windows = sum_activity(near, self.size, self.slide).where(self._stretch(F.col("window_end")).isin(changed))
        windows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        stretches.coalesce(1).write.mode("overwrite").parquet(f"{self.path}-stretches/batch={batch_id}")

    def current(self) -> DataFrame:
        """The table now: ``window_end, visitor`` and counters."""
        newest = self.spark.read.parquet(f"{self.path}-stretches").groupBy("stretch").agg(F.max("batch").alias("batch"))
        rows = self.spark.read.parquet(self.path).withColumn("stretch", self._stretch(F.col("window_end")))
        return rows.join(F.broadcast(newest), ["stretch", "batch"]).select("window_end", "visitor", *COUNTERS)
