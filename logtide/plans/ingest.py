"""Ingest jobs over the stored topics and logs, runnable as plain calls.

Each function streams its table's file into the typed main table and the
quarantine under the session's shared working folder.  The folder is fixed
per job and input, so calling a function again resumes from its checkpoint
and writes nothing already written; the main table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources.streams import table_file_stream
from ..sources.tables import ACCESS_LOG_LINES, COMMERCE_MESSAGES, PAGE_VIEW_MESSAGES, table_path
from ..streaming import ingest


def _dirs(spark: SparkSession, job: str, base_dir: str, table: str) -> tuple[str, str, str]:
    root = job_dir(spark, job, table_path(base_dir, table))
    return f"{root}/table", f"{root}/quarantine", f"{root}/state"


def ingest_access_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched access-log lines as a table partitioned by arrival date; unmatched ones quarantined."""
    main, bad, state = _dirs(spark, "ingest_access_logs", base_dir, ACCESS_LOG_LINES)
    ingest.run_ingest_access_logs(table_file_stream(spark, base_dir, ACCESS_LOG_LINES), main, bad, state)
    return spark.read.parquet(main).select(*ingest.ACCESS_COLUMNS)


def ingest_commerce_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique shop events with recovered event time, partitioned by date; malformed lines quarantined."""
    main, bad, state = _dirs(spark, "ingest_commerce_events", base_dir, COMMERCE_MESSAGES)
    ingest.run_ingest_commerce(table_file_stream(spark, base_dir, COMMERCE_MESSAGES), main, bad, state)
    return spark.read.parquet(main).select(*ingest.COMMERCE_COLUMNS)


def ingest_page_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique parsed page views partitioned by date; malformed messages quarantined."""
    main, bad, state = _dirs(spark, "ingest_page_views", base_dir, PAGE_VIEW_MESSAGES)
    ingest.run_ingest_page_views(table_file_stream(spark, base_dir, PAGE_VIEW_MESSAGES), main, bad, state)
    return spark.read.parquet(main).select(*ingest.PAGE_VIEW_COLUMNS)
