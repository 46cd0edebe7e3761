"""Passages of benchmark items in documents, by Wu-Manber search for many strings at once.

Texts are reduced to lower-case words with one space between them, so a passage
is found however it is punctuated.  All strings of ten item words are looked for
together.  The search reads the eight bytes at the end of the shortest string's
length: a shift table says how far the next possible match is, and where it says
nothing the bucket of those eight bytes names the strings to compare directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from . import common

# Letters, digits and all bytes of non-ASCII characters make words; everything else parts them.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SPACE = 32
# Item text searched for in one pass, text searched at a time, and positions that one cursor covers.
PASS_BYTES, TEXT_BYTES, LANE = 4 << 20, 8 << 20, 4096
LONGEST_PREFIX = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
MATCHES = ArrayType(StructType().add("start", "integer").add("end", "integer").add("item", "string"))


class Words:
    """Texts as one row of bytes, in which spaces surround every word and a zero parts the texts."""

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"".join(b"\0 " + text.translate(FOLD) + b" " for text in texts) + bytes(8), np.uint8)
        keep = data != SPACE
        keep[1:] |= data[:-1] != SPACE
        self.data = data[keep]
        self.size = len(self.data) - 8
        self.spaces = np.flatnonzero(self.data == SPACE)
        self.first_space = np.searchsorted(self.spaces, np.flatnonzero(self.data[: self.size] == 0))
        self.n_words = np.diff(np.append(self.first_space, len(self.spaces))) - 1

    @property
    def eights(self) -> np.ndarray:
        """Eight bytes from each position on, as one number."""
        return np.ndarray(self.size, "<u8", self.data, strides=(1,))


class Strings:
    """The search tables of strings that have about the same length or more."""

    def __init__(self, words: Words, start: np.ndarray, length: np.ndarray, item: np.ndarray):
        self.least = min(int(length.min()), LONGEST_PREFIX)
        self.block = min(8, self.least)
        self.bits = np.uint64(64 - min(22, max(12, int(len(start)).bit_length() + 6)))
        self.shift = np.full(1 << (64 - int(self.bits)), self.least - self.block + 1, np.uint8)
        for back in range(self.least - self.block, -1, -1):
            self.shift[self.place(words.eights[start + self.least - self.block - back])] = back
        bucket = self.bucket(words, start)
        order = np.argsort(bucket, kind="stable")
        self.buckets, self.start, self.length, self.item = bucket[order], start[order], length[order], item[order]

    def place(self, eights: np.ndarray) -> np.ndarray:
        return (self.cut(eights, self.block) * MIX) >> self.bits

    @staticmethod
    def cut(eights: np.ndarray, size: int) -> np.ndarray:
        return eights << np.uint64(64 - 8 * size)

    def bucket(self, words: Words, at: np.ndarray) -> np.ndarray:
        """From the first and the last bytes of the part that all strings are long enough for."""
        first, last = words.eights[at], words.eights[at + self.least - self.block]
        return self.cut(first, self.block) * MIX + self.cut(last, self.block)

    def possible(self, words: Words) -> np.ndarray:
        """Positions that the shift table cannot rule out; many cursors move along the text together."""
        stop = words.size - self.least + 1
        at = np.arange(0, max(stop, 0), LANE)
        end, found = np.minimum(at + LANE, stop), [np.empty(0, np.int64)]
        while len(at):
            shift = self.shift[self.place(words.eights[at + self.least - self.block])]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < end
            if not inside.all():
                at, end = at[inside], end[inside]
        return np.concatenate(found)

    def find(self, words: Words, items: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: its position, and the number of the string."""
        at = self.possible(words)
        bucket = self.bucket(words, at)
        low, high = np.searchsorted(self.buckets, bucket), np.searchsorted(self.buckets, bucket, side="right")
        size = high - low
        at = np.repeat(at, size)
        string = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low, size)
        fits = at + self.length[string] <= words.size
        at, string = at[fits], string[fits]
        done, same = 0, []
        while len(at):
            left = self.length[string] - done
            # The last step of a string reads its last eight bytes, or all of a shorter one.
            step = np.where(left >= 8, done, np.maximum(done + left - 8, 0))
            differing = words.eights[at + step] ^ items.eights[self.start[string] + step]
            short = np.minimum(self.length[string], 8).astype(np.uint64)
            equal = (differing << (np.uint64(64) - short * np.uint64(8))) == 0
            ends = equal & (left <= 8)
            same.append((at[ends], string[ends]))
            at, string = at[equal & ~ends], string[equal & ~ends]
            done += 8
        return tuple(np.concatenate(x) for x in zip(*same)) if same else (at, string)


class Passages:
    """All runs of ``window`` words in some items; an item of fewer words is one string."""

    def __init__(self, names: list[str | None], texts: list[bytes], window: int):
        self.names, self.items = np.array(names, dtype=object), Words(texts)
        n = self.items.n_words
        count = np.where(n >= window, n - window + 1, np.minimum(n, 1))
        item = np.repeat(np.arange(len(n)), count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + self.items.first_space[item]
        start = self.items.spaces[at]
        length = self.items.spaces[at + np.minimum(window, n[item])] - start + 1
        # Short strings would allow only short shifts, so each doubling of the length has tables of its own.
        kind = np.minimum(np.log2(np.maximum(length, 1)).astype(int), int(np.log2(LONGEST_PREFIX)))
        self.tables = [Strings(self.items, start[kind == k], length[kind == k], item[kind == k]) for k in np.unique(kind)]

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Number of words of each text, and the stretches of words that items cover."""
        words = Words(texts)
        found = [(*(hits := table.find(words, self.items)), table) for table in self.tables]
        at = np.concatenate([np.empty(0, np.int64), *(a for a, _, _ in found)])
        last = np.concatenate([np.empty(0, np.int64), *(a + t.length[s] - 1 for a, s, t in found)])
        item = np.concatenate([np.empty(0, np.int64), *(t.item[s] for _, s, t in found)])
        start, end = np.searchsorted(words.spaces, at), np.searchsorted(words.spaces, last)
        doc = np.searchsorted(words.first_space, start, side="right") - 1
        order = np.lexsort((start, item, doc))
        doc, item, start, end = doc[order], item[order], start[order], end[order]
        # Overlapping strings of one item become one stretch.
        group = np.cumsum(np.append(0, (np.diff(doc) != 0) | (np.diff(item) != 0)))[: len(doc)] * (len(words.spaces) + 1)
        reach = np.maximum.accumulate(end + group)
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (start + group)[1:] > reach[:-1]
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(doc))[: len(heads)] - 1
        origin = words.first_space[doc[heads]]
        stretches = pa.StructArray.from_arrays(
            [
                pa.array(start[heads] - origin, pa.int32()),
                pa.array(reach[tails] - group[tails] - origin, pa.int32()),
                pa.array(self.names[item[heads]], pa.string()),
            ],
            ["start", "end", "item"],
        )
        offsets = np.searchsorted(doc[heads], np.arange(len(texts) + 1))
        return words.n_words, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), stretches)


def text_slices(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, as many at a time as make up ``TEXT_BYTES``; null is empty."""
    held, size = [], 0
    for text in column.cast(pa.binary()):
        body = text.as_py() or b""
        held.append(body)
        size += len(body)
        if size >= TEXT_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Which words of each document belong to a passage of a benchmark item.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one, regardless of case and punctuation.  Returns one row per input
    row: ``doc_id, n_words, n_hit`` (words inside any passage), ``item_ids`` (as
    strings, sorted as such) and ``passages`` (first word, word after the last,
    item).  Null and empty texts have no words and match nothing.  Rows that
    repeat an id or text each have their own result; items that share an id
    count as one, and an item without an id marks words but is not listed.
    An empty document table gives an empty result, an empty item table no hits.

    The item strings are broadcast.  Items of more than 4 MB of text are searched for in several passes,
    so no machine holds more than about one such part; the documents' texts are
    stored between passes.  A very long text is searched whole, by one task.
    """
    named = items.select(F.col(item_id_col).cast("string").alias("item"), F.encode(item_text_col, "UTF-8").alias("body"))
    size = named.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    for number in range(passes):
        part = named.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == number).collect()
        strings = Passages([r.item for r in part], [bytes(r.body or b"") for r in part], window)
        found = _search(found, docs.sparkSession.sparkContext.broadcast(strings), f"found{number}", number == passes - 1)
        if number < passes - 1:
            found = common.materialize(found)
    passages = F.flatten(F.array(*(f"found{number}" for number in range(passes))))
    covered = F.aggregate(
        F.array_sort("passages"),
        F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n")),
        lambda done, p: F.struct(
            F.greatest(done.reach, p.end).alias("reach"),
            (done.n + F.greatest(F.lit(0), p.end - F.greatest(p.start, done.reach))).alias("n"),
        ),
        lambda done: done.n.cast("long"),
    )
    names = F.array_sort(F.array_distinct(F.filter(F.col("passages.item"), lambda item: item.isNotNull())))
    return found.withColumn("passages", passages).select(
        "doc_id", "n_words", covered.alias("n_hit"), names.alias("item_ids"), "passages"
    )


def _search(docs: DataFrame, strings, name: str, last: bool) -> DataFrame:
    """Adds a column with the stretches found; the last pass counts words and gives up the texts."""
    kept = [c for c in docs.columns if c != "text" or not last]
    result = StructType([docs.schema[c] for c in kept]).add(name, MATCHES)
    if last:
        result.add("n_words", "long")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text")):
                n_words, matches = strings.value.search(texts)
                rows = batch.slice(at, len(texts))
                at += len(texts)
                counts = [pa.array(n_words, pa.int64())] if last else []
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), matches, *counts], result.names)

    return docs.mapInArrow(search, result)


def document_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each document repeats passages of ten words from the benchmark items."""
    items = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    found = find_passages(common.read_documents(spark, base_dir), items, window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
