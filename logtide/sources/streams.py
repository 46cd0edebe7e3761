"""Streaming sources and sinks.

Jobs read lines or queue messages as streaming DataFrames with the same
columns as the batch tables, so one set of column expressions serves both.

A row whose ``value`` is null advances event time without contributing to
any result; a source may send such rows as heartbeats so that windows close
while traffic is quiet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from .tables import table_path

# Tasks that look up the files of a micro-batch.
LISTING_TASKS = 100


def _file_stream(spark: SparkSession) -> DataStreamReader:
    """A reader of files whose micro-batches look up their files in at most ``LISTING_TASKS`` tasks.

    By default every new file gets a task of its own, up to 10,000, and each
    reports to the driver.  The limit is a setting of the session that must
    hold while the stream runs, so it stays set; a value set before is kept.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, LISTING_TASKS)
    return spark.readStream


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    files_per_trigger: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Parquet files of ``folder`` as a stream, oldest first.

    ``name`` restricts the stream to ``<name>*.parquet``.  The schema is taken
    from the files present; with a ``schema`` the folder may still be missing,
    as when the query that fills it starts at the same time.  Files already in
    the folder are read at the first start; the checkpoint makes each file
    count once across restarts.
    """
    pattern = f"{name}*.parquet" if name else "*.parquet"
    if schema:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    else:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = _file_stream(spark).schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def table_file_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table (``<base_dir>/<name>.parquet``, a file or a folder of files) replayed as a stream."""
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return _file_stream(spark).schema(schema).parquet(table_path(base_dir, name))
    return _file_stream(spark).schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def folder_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files dropped into ``folder`` (and its subfolders).

    Columns: ``arrival_ts`` (the file's modification time, shared by all its
    lines), ``file_path`` and ``value``.  Lines are cut at line feeds only, so
    a carriage return stays part of its line.  Files present at the first
    start are read too.
    """
    lines = (
        _file_stream(spark).format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return lines.select(
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("_metadata.file_path").alias("file_path"),
        "value",
    )


def folder_text_table(spark: SparkSession, folder: str) -> DataFrame:
    """The batch form of :func:`folder_text_stream`: every file of the folder once."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select(
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("_metadata.file_path").alias("file_path"),
        "value",
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket with their arrival time (not replayable; for live feeds)."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(F.col("timestamp").alias("arrival_ts"), "value")


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """A Kafka topic as ``key, value, topic, partition, offset, timestamp, timestampType``.

    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.withColumnRenamed("timestampType", "timestamp_type")


def kafka_sink(lines: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Publish a ``line`` column as keyless messages (streaming)."""
    return (
        lines.select(F.col("line").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as needed, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def console_preview(df: DataFrame, rows: int = 20, mode: str = "append") -> DataStreamWriter:
    """Print the first ``rows`` rows of every micro-batch (for inspecting a live stream).

    Use ``mode="complete"`` or ``"update"`` for aggregations without a watermark.
    """
    return df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", "false")
