"""Batch readers for the raw inputs and their message-queue form.

Every reader returns a lazy DataFrame over Parquet; Catalyst prunes columns
and pushes filters into the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import decode

ACCESS_LOG_LINES = "access_log_lines"
TEXT_LINES = "text_lines"
PAGE_VIEW_MESSAGES = "page_view_messages"
COMMERCE_MESSAGES = "commerce_messages"
# Messages that a task tells apart or counts.
TASK_MESSAGES = 250_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tasks_for(table: DataFrame, rows: int) -> int:
    """The number of tasks that get about ``rows`` rows of a stored table each; no fewer than run at once.

    Shuffles that are left to adaptive execution are cut by their compressed
    bytes, and sorted rows take many times that in memory.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, table.count() // rows)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever file system it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that ``pattern`` matches."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [status.getPath().toString() for status in found or []]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller itself has written in this run."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def access_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, arrival_ts, value``: one raw access-log line per row."""
    return read_table(spark, base_dir, ACCESS_LOG_LINES)


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, arrival_ts, file_path, value``: one line of free text per row."""
    return read_table(spark, base_dir, TEXT_LINES)


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per message: a (partition, offset) delivered twice is kept once.

    Repeated deliveries are identical rows, so any copy may be kept.  The
    shuffle is on (partition, offset), which spreads evenly however skewed the
    payloads are; columns the caller does not use are pruned before it.  It goes
    to as many tasks as the messages need, because a task sorts all that it gets.
    """
    dealt = messages.repartition(tasks_for(messages, TASK_MESSAGES), "partition", "offset")
    return dealt.dropDuplicates(["partition", "offset"])


def message_lines(messages: DataFrame) -> DataFrame:
    """Unique messages with the payload decoded: ``partition, offset, timestamp, line``."""
    return unique_messages(messages).select(
        "partition", "offset", "timestamp", decode(F.col("value")).alias("line")
    )


def page_view_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PAGE_VIEW_MESSAGES)


def commerce_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COMMERCE_MESSAGES)
