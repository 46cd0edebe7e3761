"""Periodic stretches of words, such as a line repeated over and over, by a dictionary of basic factors.

The dictionary names, for every power of two, each stretch of that many words
that occurs more than once in its document.  Where a stretch occurs again within
twice its length, its occurrences form an arithmetic progression whose step is a
possible period.  Each proposal is extended to both sides by comparing names of
ever shorter stretches, and proposals that end up as the same run are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that are searched together.
BATCH_WORDS = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def name_repeats(keys: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal names for equal keys at the positions ``at``, and the progressions that they form.

    Names start at 1; a key that occurs once has name 0.  A progression is
    given by its first position and its step.
    """
    order = np.argsort(keys, kind="stable")
    keys, at = keys[order], at[order]
    change = np.ones(len(keys) + 1, dtype=bool)
    change[1:-1] = keys[1:] != keys[:-1]
    first, last = change[:-1], change[1:]
    names = np.zeros(size, dtype=np.int32)
    names[at] = np.where(first & last, 0, np.cumsum(first))
    step = np.where(last, 0, np.append(at[1:], 0) - at)
    head = step > 0
    head[1:] &= first[1:] | (step[1:] != step[:-1])
    return names, at[head], step[head]


def basic_factors(codes: np.ndarray, doc: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The names of all lengths, and the proposed places and periods.

    No stretch that crosses from one document into the next is named: its
    halves would have to meet at the border, so it occurs only once.
    """
    size, length = len(codes), 1
    keys, at = doc * (codes.max(initial=0) + 1) + codes, np.arange(size)
    levels, places, periods = [], [], []
    while len(at):
        names, place, period = name_repeats(keys, at, size)
        near = period <= 2 * length
        levels.append(names), places.append(place[near]), periods.append(period[near])
        at = np.flatnonzero(names[: max(size - length, 0)] * (names[length:] > 0))
        keys = names[at].astype(np.int64) * (size + 1) + names[at + length]
        length *= 2
    return levels, np.concatenate([at, *places]), np.concatenate([at, *periods])


def common_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
    """How many words agree from the positions ``a`` and ``b`` on (``way`` 1), or before them (-1)."""
    total = np.zeros(len(a), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        names, length = levels[level], 1 << level
        x, y = (a + total, b + total) if way > 0 else (a - total - length, b - total - length)
        inside = (x >= 0) & (y < len(names))
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        total += np.where(inside & (names[x] > 0) & (names[x] == names[y]), length, 0)
    return total


def periodic_runs(codes: np.ndarray, doc: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period."""
    levels, place, period = basic_factors(codes, doc)
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    # Neighbouring places with one period lie in the same run.
    new = np.ones(len(place), dtype=bool)
    new[1:] = (np.diff(period) != 0) | (np.diff(place) != 1)
    place, period = place[new], period[new]
    start = place - common_words(levels, place, place + period, -1)
    end = place + period + common_words(levels, place, place + period, 1)
    long = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # A multiple of a period gives the same stretch again.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(texts: list[list[bytes]], least: int, repeats: int) -> tuple[pa.Array, list[bytes]]:
    """The runs of each text, and the texts with only the first period of each run."""
    sizes = np.array([len(words) for words in texts])
    first = np.cumsum(sizes) - sizes
    numbers = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    start, end, period = periodic_runs(codes, np.repeat(np.arange(len(texts)), sizes), least, repeats)
    change = np.zeros(len(codes) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    owner = np.searchsorted(first, start, side="right") - 1
    rest = list(texts)
    for k in np.unique(owner):
        rest[k] = [texts[k][i] for i in np.flatnonzero(kept[first[k] : first[k] + sizes[k]])]
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start - first[owner], end - start, period)], ["start", "length", "period"]
    )
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), [b" ".join(words) for words in rest]


def collapse_runs(
    docs: DataFrame, least: int = 24, repeats: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Finds periodic stretches of words and keeps one period of each.

    Words are parted by ASCII white space.  A run is a stretch of at least
    ``least`` words and ``repeats`` (3 or more) times its smallest period that
    cannot be extended with that period.  Returns one row per input row:
    ``doc_id, n_words, runs`` (start, length and period in words, by start and
    period) and ``collapsed``, the words outside all repetitions, parted by one
    space.  Null and empty texts have no words, no runs and an empty rest.
    Repeated rows have equal results, and an empty table gives an empty one.
    Documents are independent, so nothing is shuffled; a very long text takes
    its task about 200 bytes of memory a word.
    """
    if repeats < 3:
        raise ValueError("repeats must be 3 or more")

    def rows(held: list[tuple[object, list[bytes]]], kind: pa.DataType) -> pa.RecordBatch:
        ids, texts = zip(*held)
        runs, rest = collapse(list(texts), least, repeats)
        columns = [pa.array(ids, kind), pa.array([len(t) for t in texts], pa.int64()), runs, pa.array(rest, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for doc, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                held.append((doc.as_py(), (text.as_py() or b"").split()))
                size += len(held[-1][1])
                if size >= BATCH_WORDS:
                    yield rows(held, batch.column("doc_id").type)
                    held, size = [], 0
            if held:
                yield rows(held, batch.column("doc_id").type)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(search, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest run of every document, and digests of all runs and of the collapsed text.

    The strongest run has the most repetitions; of equal ones the first, then
    that of the smallest period.
    """
    found = collapse_runs(docs, least=24, repeats=3)
    ranked = F.transform(
        "runs",
        lambda r: F.struct((r.length / r.period).alias("exponent"), (-r.start).alias("place"), (-r.period).alias("step"), r.alias("run")),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("best.run")
    return found.withColumn("best", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("1000 * best.run.length div best.run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
