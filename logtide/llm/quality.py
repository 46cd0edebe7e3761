"""Quality scores from naive Bayes support vectors.

A block of text is described by which hashed byte n-grams it has, and by how
rich in different ones it is for its size, which tells text that says the same
word over and over.  Each indicator is scaled by the log ratio of its counts in
good and bad text, a linear hinge-loss model over the scaled indicators is
fitted by dual coordinate descent, and a logistic curve fitted on texts that the
model has not seen turns its margins into probabilities.  The blocks of a text
share one vote, in the counts and in the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common

BLOCK = 2048
BUCKETS = 1 << 14
# Levels of richness, for each of four block sizes.
LEVELS = 24
COLUMNS = BUCKETS + 4 * LEVELS
GOOD_FROM = 0.3


def indicators(blocks: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which n-grams of two and three bytes each block has, hashed to BUCKETS columns.

    The columns after those say that a block has fewer different n-grams than
    one, two, ... parts in LEVELS of its size.
    """
    found = np.zeros((len(blocks), COLUMNS), dtype=bool)
    b = blocks.astype(np.uint32)
    two = b[:, :-1] | b[:, 1:] << 8
    rows, places = np.arange(len(blocks))[:, None], np.arange(blocks.shape[1])
    for gram, length in ((two | 1 << 24, 2), (two[:, :-1] | b[:, 2:] << 16, 3)):
        column = (gram * np.uint32(2654435761)) >> np.uint32(32 - 14)
        column[places[: column.shape[1]] > sizes[:, None] - length] = 0
        found[rows, column] = True
    found[:, 0] = False
    level = found.sum(axis=1) * LEVELS // np.maximum(1, 2 * sizes)
    kind = np.digitize(sizes, [128, 512, 1536])
    below = np.arange(LEVELS) > level[:, None]
    found[rows, BUCKETS + kind[:, None] * LEVELS + np.arange(LEVELS)] = below & (sizes > 0)[:, None]
    return found


def as_blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into blocks, zero-padded: the blocks, their sizes, and each text's first block."""
    counts = np.array([max(1, -(-len(t) // BLOCK)) for t in texts], dtype=np.int64)
    first = np.cumsum(counts) - counts
    flat, sizes = np.zeros(counts.sum() * BLOCK, np.uint8), np.full(counts.sum(), BLOCK)
    for t, at, n in zip(texts, first, counts):
        flat[at * BLOCK : at * BLOCK + len(t)] = np.frombuffer(t, np.uint8)
        sizes[at + n - 1] = len(t) - (n - 1) * BLOCK
    return flat.reshape(-1, BLOCK), sizes, first


@dataclass
class QualityModel:
    """``weights`` already hold the log-count ratios; ``slope`` and ``shift`` shape the logistic curve."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Mean margin of each text's blocks."""
        blocks, sizes, first = as_blocks(texts)
        parts = []
        for k in range(0, len(blocks), 64):
            present = indicators(blocks[k : k + 64], sizes[k : k + 64]).astype(np.float32)
            parts.append(present @ self.weights / np.sqrt(np.maximum(1, present.sum(axis=1))) + self.bias)
        return np.add.reduceat(np.concatenate(parts), first) / np.diff(np.append(first, len(blocks)))

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -30, 30)))


def descend(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, epochs: int) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and bias by dual coordinate descent, one multiplier per example, up to its cost."""
    weights, bias, dual = np.zeros(COLUMNS), 0.0, np.zeros(len(rows))
    lengths = np.array([v @ v + 1 for v in values])
    rng = np.random.default_rng(11)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / lengths[i], 0.0), costs[i])
            if new != dual[i]:
                step, dual[i] = (new - dual[i]) * signs[i], new
                weights[rows[i]] += step * values[i]
                bias += step
    return weights, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton steps on smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, fit = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, x.T @ (p - target)), -2, 2)
    return float(fit[0]), float(fit[1])


def train(texts: list[bytes], good: list[bool], cost: float = 1.0, epochs: int = 12) -> QualityModel:
    """Fit on all blocks of four fifths of the texts and shape the curve on the rest."""
    good = np.array(good)
    if good.all() or not good.any():
        return QualityModel(np.zeros(COLUMNS, np.float32), 0.0, 0.0, 3.0 if good.all() else -3.0)
    apart = np.arange(len(texts)) % 5 == 0
    blocks, sizes, first = as_blocks([t for t, a in zip(texts, apart) if not a] or [b""])
    per_text = np.diff(np.append(first, len(blocks)))
    side, vote = np.repeat(good[~apart], per_text), np.repeat(1 / per_text, per_text)
    rows = [np.flatnonzero(indicators(blocks[k : k + 1], sizes[k : k + 1])[0]) for k in range(len(blocks))]
    counts = np.ones((2, COLUMNS))
    for r, g, share in zip(rows, side, vote):
        counts[int(g), r] += share
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    weights, bias = descend(rows, values, np.where(side, 1.0, -1.0), cost * vote, epochs)
    model = QualityModel((weights * ratio).astype(np.float32), bias)
    model.slope, model.shift = logistic_curve(model.margins([t for t, a in zip(texts, apart) if a]), good[apart])
    return model


def score_quality(
    docs: DataFrame, labelled: DataFrame, sample: int = 8000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Probability that each whole text is good: ``doc_id, score``.

    Learns from at most ``sample`` whole texts of ``labelled`` (columns
    ``text, quality`` with 1 for good, 0 for bad; rows without either are left
    out), drawn over the whole table by hash.  Null counts as empty, and empty
    texts get the score of a text without evidence.  A very long text is judged
    by all its blocks together, and repeated rows have equal scores.  With
    labels of one kind all texts are scored alike, without labels all get 0.5,
    and an empty table gives an empty one.
    """
    drawn = (
        labelled.where(F.col("text").isNotNull() & F.col("quality").isNotNull())
        .select(F.xxhash64("text").alias("draw"), "text", (F.col("quality") == 1).alias("good"))
        .orderBy("draw", "text", "good")
        .limit(sample)
        .collect()
    )
    model = train([r.text.encode() for r in drawn], [r.good for r in drawn]) if drawn else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [(t.as_py() or "").encode() for t in part.column("text")]
                scores = model.scores(texts) if model else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drawn_labels(labels: DataFrame, sample: int = 8000) -> DataFrame:
    """About ``sample`` rows of ``labels`` (all if there are fewer), drawn over the whole table by hash of ``doc_id``."""
    share = min(1.0, sample / max(1, labels.count()))
    return labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from a sample of the labelled ones that are not held out.

    The sample is drawn from the labels before they meet their texts, so the texts are never shuffled.
    """
    docs = common.read_documents(spark, base_dir)
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    usable = labels.where(F.col("quality").isNotNull() & ~common.held_out(F.col("doc_id")))
    # The sample's size is fixed, whatever the number of labels.
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn_labels(usable)), "doc_id")
    return score_quality(docs, labelled).select(
        "doc_id",
        common.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
