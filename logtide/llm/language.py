"""Language identification with a small convolutional network over bytes.

A text is cut into windows of ``WINDOW`` bytes.  Filters two, three and four
bytes wide slide over each window, the strongest answer of every filter is kept
(max pooling), and a softmax layer turns those into language probabilities.
The network is trained here, in numpy, on a bounded sample of labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import common

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
UNKNOWN = "und"
# Windows in one pass through the filters: keeps the working arrays in cache.
BATCH = 128
# Windows shown in training, at least.
SHOWN = 40_000


@dataclass
class ByteNet:
    """``filters[w][j]`` answers to byte ``j`` under a filter of width ``w``; ``out`` and ``bias`` form the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The strongest answer of every filter in every window, and where it was."""
        best, where = [], {}
        for width, table in self.filters.items():
            n = windows.shape[1] - width + 1
            answers = sum(table[j][windows[:, j : j + n]] for j in range(width))
            where[width] = answers.argmax(axis=1)
            best.append(np.take_along_axis(answers, where[width][:, None, :], axis=1)[:, 0, :])
        return np.concatenate(best, axis=1), where


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of WINDOW bytes, the last of each padded with zeros; and each text's first row."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    flat = np.zeros(first[-1] * WINDOW, dtype=np.uint8)
    for t, at in zip(texts, first):
        flat[at * WINDOW : at * WINDOW + len(t)] = np.frombuffer(t, np.uint8)
    return flat.reshape(-1, WINDOW), first[:-1]


def train(texts: list[bytes], labels: list[str], seed: int = 7) -> ByteNet:
    """Fit the network to all windows of the texts, by Adam on cross-entropy; gradients reach only the winning positions.

    Few windows are gone through more often.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    x, first = as_windows(texts)
    y = np.repeat([languages.index(v) for v in labels], np.diff(np.append(first, len(x))))
    net = ByteNet(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    params = [*net.filters.values(), net.out, net.bias]
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
    for _ in range(min(100, max(2, -(-SHOWN // len(x))))):
        order = rng.permutation(len(x))
        for rows in np.split(order, range(64, len(order), 64)):
            xb, yb = x[rows], y[rows]
            pooled, where = net.pooled(xb)
            active = np.maximum(pooled, 0)
            error = np.exp(log_softmax(active @ net.out + net.bias))
            error[np.arange(len(yb)), yb] -= 1
            error /= len(yb)
            back = (error @ net.out.T) * (pooled > 0)
            grads = []
            for k, (width, at) in enumerate(where.items()):
                part, grad = back[:, k * FILTERS : (k + 1) * FILTERS], np.zeros_like(net.filters[width])
                for j in range(width):
                    np.add.at(grad[j], (np.take_along_axis(xb, at + j, axis=1), np.arange(FILTERS)), part)
                grads.append(grad)
            grads += [active.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


class Predictor:
    """A trained network with its filters tabulated by byte pairs, so each width costs one or two look-ups a byte."""

    def __init__(self, net: ByteNet):
        self.net = net
        pairs = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, FILTERS)
        two, three, four = (net.filters[w] for w in WIDTHS)
        self.two, self.three, self.last = pairs(two[0], two[1]), pairs(three[0], three[1]), three[2]
        self.four, self.end = pairs(four[0], four[1]), pairs(four[2], four[3])

    def window_scores(self, windows: np.ndarray) -> np.ndarray:
        scores = []
        for k in range(0, len(windows), BATCH):
            x = windows[k : k + BATCH]
            pair = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
            three = self.three.take(pair[:, :-1], axis=0)
            three += self.last.take(x[:, 2:], axis=0)
            four = self.four.take(pair[:, :-2], axis=0)
            four += self.end.take(pair[:, 2:], axis=0)
            pooled = np.concatenate([self.two.take(pair, axis=0).max(axis=1), three.max(axis=1), four.max(axis=1)], axis=1)
            scores.append(log_softmax(np.maximum(pooled, 0) @ self.net.out + self.net.bias))
        return np.concatenate(scores)

    def __call__(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """Each text's language, and its share of the windows' mean evidence."""
        windows, first = as_windows(texts)
        total = np.add.reduceat(self.window_scores(windows), first, axis=0)
        mean = total / np.diff(np.append(first, len(windows)))[:, None]
        best = mean.argmax(axis=1)
        share = np.exp(log_softmax(mean)[np.arange(len(best)), best])
        return [self.net.languages[k] for k in best], share.astype(float).tolist()


def training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """``text, lang``: at most ``per_language`` different texts of each language, drawn by hash from all its texts.

    Copies of a text count once, so a language keeps its places however many
    of its rows are copies.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Hashes as evenly spread numbers from 0 to 1.
    drawn = known.select("text", "lang", (F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52)).alias("draw"))
    counts = drawn.select("lang", "draw").distinct().groupBy("lang").count().collect()
    # Four times as many as needed pass the first draw, so little is sorted however large the table is.
    shares = [F.when(F.col("lang") == r["lang"], F.lit(4.0 * per_language / r["count"])) for r in counts]
    few = drawn.where(F.col("draw") < F.coalesce(*shares, F.lit(0.0))).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return few.withColumn("n", place).where(F.col("n") <= per_language).select("text", "lang")


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", per_language: int = 1500
) -> DataFrame:
    """Predicted language of every whole text: ``doc_id, lang_pred, score``.

    The network learns from at most ``per_language`` different, whole texts of each
    language of ``labelled`` (columns ``text, lang``).  A text that is null,
    empty or without a letter is ``und`` with score 0, and so is every text
    if there is nothing to learn from.  A very long text is judged by all its
    windows together; of equally likely languages the first in order is
    given.  Repeated rows have equal results, and an empty table gives an empty one.
    """
    sample = sorted((r.text, r.lang) for r in training_sample(labelled, per_language).collect())
    net = train([t.encode() for t, _ in sample], [v for _, v in sample]) if sample else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = Predictor(net) if net else None
        for batch in batches:
            texts, letters = batch.column("text"), batch.column("letters").to_pylist()
            langs, scores = [UNKNOWN] * len(letters), [0.0] * len(letters)
            known = [i for i, has in enumerate(letters) if has and predictor]
            for k in range(0, len(known), 256):
                part = known[k : k + 256]
                for i, lang, score in zip(part, *predictor([texts[i].as_py().encode() for i in part])):
                    langs[i], scores[i] = lang, score
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def predict_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = common.read_documents(spark, base_dir)
    found = identify_languages(docs, docs.where(~common.held_out(F.col("doc_id"))))
    return found.select("doc_id", common.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
