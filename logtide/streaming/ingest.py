"""Ingest raw inputs into typed, date-partitioned tables with a quarantine.

Each ingest is two append-only streaming queries over the same source: one
writes parsed rows into the main table (partitioned by UTC date), the other
writes rows that cannot be parsed, unchanged, into a quarantine table.  Both
use Spark's exactly-once file sink with their own checkpoint, so the source
progress is recorded, a restart resumes after the last committed batch, and
a rerun over input already read writes nothing.  Message topics are
de-duplicated on (partition, offset) within the watermark delay first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import commerce_field_count, decode, page_view_field_count, page_view_fields, producer_time
from ..operators.windows import utc_date
from ..plans.access_logs import parse_lines
from ..plans.commerce import parse_events
from .apps import _run
from .jobs import unique_message_stream

ACCESS_COLUMNS = [
    "line_id", "arrival_ts", "arrival_date", "ip", "client", "uid", "date_time", "request", "status",
    "bytes", "referer", "agent", "url",
]
COMMERCE_COLUMNS = [
    "partition", "offset", "timestamp", "event_date", "event_ts", "event_time", "referrer", "action",
    "visitor", "page", "product",
]
PAGE_VIEW_COLUMNS = ["partition", "offset", "timestamp", "view_date", "event_time", "visitor", "page"]


def _sink(df: DataFrame, folder: str, checkpoint: str, partition_by: str | None = None):
    writer = df.writeStream.format("parquet").outputMode("append").option("path", folder)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return writer.option("checkpointLocation", checkpoint)


def parsed_access_rows(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines).where("is_valid")
    return parsed.withColumn("arrival_date", utc_date(F.col("arrival_ts"))).select(*ACCESS_COLUMNS)


def unmatched_access_rows(lines: DataFrame) -> DataFrame:
    from ..functions import is_valid_line

    return lines.where(~is_valid_line(F.col("value"))).select("line_id", "arrival_ts", "value")


def run_ingest_access_logs(lines: DataFrame, table: str, quarantine: str, state: str, trigger=None) -> None:
    lines = lines.dropDuplicates(["line_id"])
    _run(_sink(parsed_access_rows(lines), table, f"{state}/main", "arrival_date"), trigger)
    _run(_sink(unmatched_access_rows(lines), quarantine, f"{state}/quarantine"), trigger)


def _message_lines(messages: DataFrame, delay) -> DataFrame:
    unique = unique_message_stream(messages, delay)
    return unique.select("partition", "offset", "timestamp", decode(F.col("value")).alias("line"))


def parsed_commerce_rows(lines: DataFrame) -> DataFrame:
    events = parse_events(lines)
    return events.select(
        "*",
        utc_date(F.col("timestamp")).alias("event_date"),
        producer_time(F.col("event_ts"), F.col("timestamp")).alias("event_time"),
    ).select(*COMMERCE_COLUMNS)


def malformed_commerce_rows(lines: DataFrame) -> DataFrame:
    counted = lines.withColumn("fields", commerce_field_count(F.col("line")).cast("int"))
    return counted.where(F.col("fields") != 6).select("partition", "offset", "timestamp", "line", "fields")


def run_ingest_commerce(messages: DataFrame, table: str, quarantine: str, state: str, delay=None, trigger=None) -> None:
    lines = _message_lines(messages, delay)
    _run(_sink(parsed_commerce_rows(lines), table, f"{state}/main", "event_date"), trigger)
    _run(_sink(malformed_commerce_rows(lines), quarantine, f"{state}/quarantine"), trigger)


# An ISO-8601 instant: date, 'T', time with optional fraction, and Z or an offset.
ISO_INSTANT = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def iso_instant(text: Column) -> Column:
    """``text`` read as an ISO-8601 instant; null for any other form."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def parsed_page_view_rows(lines: DataFrame) -> DataFrame:
    fields = page_view_fields(F.col("line"))
    kept = lines.where(F.col("line").isNotNull()).withColumn("_f", fields).where(F.size("_f") >= 4)
    return kept.select(
        "partition",
        "offset",
        "timestamp",
        utc_date(F.col("timestamp")).alias("view_date"),
        iso_instant(F.get("_f", 0)).alias("event_time"),
        F.get("_f", 1).alias("visitor"),
        F.get("_f", 3).alias("page"),
    )


def malformed_page_view_rows(lines: DataFrame) -> DataFrame:
    counted = lines.withColumn("fields", page_view_field_count(F.col("line")).cast("int"))
    return counted.where(F.col("line").isNull() | (F.col("fields") < 4)).select(
        "partition", "offset", "timestamp", "line", "fields"
    )


def run_ingest_page_views(messages: DataFrame, table: str, quarantine: str, state: str, delay=None, trigger=None) -> None:
    lines = _message_lines(messages, delay)
    _run(_sink(parsed_page_view_rows(lines), table, f"{state}/main", "view_date"), trigger)
    _run(_sink(malformed_page_view_rows(lines), quarantine, f"{state}/quarantine"), trigger)
