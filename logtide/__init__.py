"""logtide: Spark jobs over access logs, text lines and message-queue topics.

``logtide.functions`` holds the column expressions that parse each line
format, ``logtide.operators`` the windowing, ranking and session building
blocks, ``logtide.plans`` one function per report (``(spark, base_dir)`` in,
DataFrame out), ``logtide.sources`` the batch and streaming readers and
writers, and ``logtide.streaming`` the Structured Streaming jobs, stored
tables and ingest.
"""

__version__ = "0.1.0"
