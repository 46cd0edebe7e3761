"""Helpers shared by the operators: reading, train/held-out split, packing, links to components."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

HELD_OUT_FOLDS = 5


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    fold = F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(HELD_OUT_FOLDS))
    return F.coalesce(fold == 0, F.lit(False))


def task_groups(spark: SparkSession) -> int:
    """How many groups to deal packed rows into: the session's shuffle width."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def pack(columns: list[np.ndarray]) -> bytes:
    """Equally long arrays as one compressed block; the first is stored as differences."""
    first = np.diff(columns[0], prepend=columns[0].dtype.type(0))
    raw = b"".join(np.ascontiguousarray(x).tobytes() for x in [first, *columns[1:]])
    return len(columns[0]).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(blocks: list[bytes], dtypes: list[str]) -> list[np.ndarray]:
    """The arrays of several blocks of :func:`pack`, one after another."""
    width, parts = sum(np.dtype(t).itemsize for t in dtypes), [[] for _ in dtypes]
    for block in blocks:
        n, at = int.from_bytes(block[:8], "little"), 0
        raw = pa.decompress(block[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
        for k, kind in enumerate(dtypes):
            values = np.frombuffer(raw, kind, n, at)
            parts[k].append(np.cumsum(values, dtype=kind) if k == 0 else values)
            at += values.nbytes
    return [np.concatenate(p) if p else np.empty(0, t) for p, t in zip(parts, dtypes)]


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``node, component`` (the smallest node reachable).

    ``links`` has columns ``a, b``; direction, repeats and self-links do not
    matter.  Alternates two star contractions until nothing moves: every node
    first hands its larger neighbours, then its smaller ones, to the smallest
    node it knows.  Each round is two joins on the link table, whose reliable
    checkpoint keeps the lineage short; a hub with very many neighbours is an
    ordinary skewed join key, which adaptive execution splits.
    """
    edges = _ordered(links.select("a", "b"))
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _ordered(moved.union(least))
