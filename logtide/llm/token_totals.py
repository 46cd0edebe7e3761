"""Token totals by source, language and tokenizer version, kept current by signed changes.

Nothing is ever recounted: a batch of changes adds the counts of documents that
came, subtracts those of documents that went, and does both for documents whose
text or count was revised.  A stored batch has two parts: its summed changes,
and then a commit record that names them.  A batch may be sent again after a
failure or by mistake, since only the first recorded attempt counts, and
half-written ones have no record.  From time to time the changes are folded into
stored totals; reading adds only what was committed since.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common, tokens

KEYS = ["source", "lang", "tokenizer_version"]
CHANGES = "source string, lang string, tokenizer_version string, documents long, tokens long"


def count_tokens(docs: DataFrame, version: str, tokenizer: str | None = None, text_col: str = "text") -> DataFrame:
    """``source, lang, tokenizer_version, documents, tokens`` per document of ``docs``.

    Null texts count as empty: one document, no tokens.  Repeated rows count
    each time, texts may be of any length, and an empty table gives no rows.  ``tokenizer`` is a
    rank file on every machine (default: in TOKENIZER_DIR).
    """
    path = tokenizer or common.tokenizer_file(tokens.BYTE_LEVEL)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.Encoder(path)
        for batch in batches:
            sizes = [len(encode(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("lang"), pa.array(sizes, pa.int64())], ["source", "lang", "tokens"]
            )

    rows = docs.select(F.col("source").cast("string"), F.col("lang").cast("string"), F.col(text_col).alias("text"))
    counted = rows.mapInArrow(count, "source string, lang string, tokens long")
    return counted.select("source", "lang", F.lit(version).alias("tokenizer_version"), F.lit(1).cast("long").alias("documents"), "tokens")


def signed_changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Summed changes of a batch from the counts of documents that came and of those that went.

    A revised document is in both: as it was in ``deleted``, as it is in
    ``inserted``.  Rows are summed before they are shuffled, so one source
    with most of the documents costs no more than any other.
    """
    sides = [(inserted, 1), (deleted, -1)]
    parts = [
        counts.select(*KEYS, *((F.col(c) * sign).alias(c) for c in ("documents", "tokens")))
        for counts, sign in sides
        if counts is not None
    ]
    if not parts:
        raise ValueError("a batch needs inserted or deleted counts")
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return both.groupBy(KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(store: str, batch: str, changes: DataFrame) -> None:
    """Adds a batch of changes to the store; a batch that is already there changes nothing."""
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    if not _read(spark, f"{store}/commits", "batch string").where(F.col("batch") == batch).isEmpty():
        return
    changes.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), "*").write.mode("append").parquet(f"{store}/changes")
    record = spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("at"))
    record.write.mode("append").parquet(f"{store}/commits")


def _unfolded(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The stored totals, and the committed changes that they lack; with both come the batches they hold."""
    folds = _read(spark, f"{store}/folds", "version long, batch string")
    newest = folds.agg(F.max("version")).first()[0]
    base = _read(spark, f"{store}/totals", f"version long, {CHANGES}").where(F.col("version") == F.lit(newest))
    folded = folds.where(F.col("version") == F.lit(newest)).select("batch")
    commits = _read(spark, f"{store}/commits", "batch string, attempt string, at timestamp")
    counted = commits.groupBy("batch").agg(F.min_by("attempt", F.struct("at", "attempt")).alias("attempt"))
    changes = _read(spark, f"{store}/changes", f"batch string, attempt string, {CHANGES}")
    return base.drop("version"), changes.join(counted.join(folded, "batch", "left_anti"), ["batch", "attempt"], "left_semi")


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current ``source, lang, tokenizer_version, documents, tokens``.

    A store without batches has no rows, and neither has a group whose
    documents are all gone.
    """
    base, changes = _unfolded(spark, store)
    return (
        base.unionByName(changes.select(base.columns))
        .groupBy(KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents <> 0 OR tokens <> 0")
    )


def fold_changes(spark: SparkSession, store: str) -> None:
    """Stores the current totals, so that later reads need not sum the changes behind them.

    The list of batches that the totals hold is written last: without it they
    don't count.  Only one process may fold a store at a time.
    """
    version = uuid.uuid1().time
    commits = common.materialize(_read(spark, f"{store}/commits", "batch string").select("batch").distinct())
    read_totals(spark, store).withColumn("version", F.lit(version)).write.mode("append").parquet(f"{store}/totals")
    commits.select(F.lit(version).alias("version"), "batch").coalesce(1).write.mode("append").parquet(f"{store}/folds")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, empty if nothing was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if found else spark.createDataFrame([], schema)
