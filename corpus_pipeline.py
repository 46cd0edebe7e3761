"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that stay, with the columns it was given; the last returns the packed pieces.
Ids may be missing or shared: stages tell documents apart by a key of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import common, exact_dedup, language, packing, repeats, simhash
from logtide.session import materialize, work_dir

KEY = "document_key"


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a whole number for each row, in the order of their ids.

    It is the id itself where every row has one of its own.  Otherwise the rows
    are numbered and stored, so that all readers see the same numbers.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    return materialize(docs.orderBy("doc_id", F.xxhash64("text")).withColumn(KEY, F.monotonically_increasing_id()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language: texts that are null, empty or without a letter.

    The classifier learns from the input's own labelled documents.
    """
    keyed = with_keys(docs)
    found = language.identify_languages(keyed, docs.where(~common.held_out(F.col("doc_id"))), id_col=KEY)
    rejected = found.where(F.col("lang_pred") == language.UNKNOWN).select(F.col("doc_id").alias(KEY))
    return keyed.join(rejected, KEY, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of texts that are equal but for the case of A-Z."""
    keyed = with_keys(docs)
    dropped = exact_dedup.exact_groups(keyed, id_col=KEY).where(~F.col("kept")).select(F.col("doc_id").alias(KEY))
    return keyed.join(dropped, KEY, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group with near fingerprints."""
    keyed = with_keys(docs)
    groups = simhash.near_duplicate_groups(keyed, words=3, max_bits=3, id_col=KEY)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(KEY))
    return keyed.join(dropped, KEY, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of 100 bytes or more that occur earlier out of the texts.

    A character that a cut leaves incomplete goes too, and null texts become empty.  Documents of which
    nothing is left are dropped.
    """
    cut = repeats.remove_repeats(with_keys(docs), length=100, as_text=True, carry=True, id_col=KEY)
    changed = F.col("n_removed") > 0
    made = {"text": F.col("kept"), "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("row.n_chars"))}
    return cut.where(~changed | (F.trim("kept") != "")).select(
        *((made[name] if name in made else F.col(f"row.{name}")).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in sequences of 1024 tokens.

    Places are found for the lengths alone; the ids are made again for the
    result, which is cheaper than carrying them through the packing.
    """
    keyed = with_keys(docs).withColumn("document", F.struct("doc_id", KEY))
    pieces = packing.token_pieces(keyed, id_col="document").select(
        F.col(f"doc_id.{KEY}").alias(KEY), "piece", "doc_id.doc_id", "start", "length", "ids"
    )
    places = packing.pack_pieces(pieces.select(KEY, "piece", "length"))
    return pieces.join(places.drop("length"), [KEY, "piece"]).select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written to the shared folder and read again."""
    docs = common.read_documents(spark, sf_dir)
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
