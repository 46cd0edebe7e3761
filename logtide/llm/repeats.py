"""Removal of passages that repeat earlier text, by a depth-limited radix sort of suffixes.

A suffix is read only through its first ``length`` bytes, so suffixes that end
up in one group of the sort are exactly the repeated windows.  The sort goes by
most significant digit, and a suffix leaves it as soon as it is alone in its
group; what travels between machines is kept small by the choice of digits:

1. The *anchor*: of all 32-byte grams in the window, the one with the smallest
   hash.  Equal windows have equal anchors, and neighbouring windows mostly
   share one, so a whole run of them is sorted as a single entry.
2. The *run*: its first and last window, which together cover it.  Every run
   but the earliest of a group is repeated from end to end.
3. The *window* itself, for the earliest runs that may repeat in part: two
   digits, each an independent hash of all its ``length`` bytes.  Such a run
   shares its anchor with a different one, and also the bytes on one side of
   it, since every window reaches far beyond the anchor on one side or the other.

Digits are hashes: two runs count as equal when 128 bits agree, two windows
when 96 do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import common

GRAM = 32
FRONT = 64
# Bytes hashed at a time (the working arrays stay in cache) and entries gathered before they are dealt out.
BLOCK = 1 << 17
FLUSH = 2_000_000
BYTE_CODES, OTHER_CODES = np.random.default_rng(2024).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX, SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(31)
PLACE = np.uint64(BLOCK * 2 - 1)
REPEATED, OPEN = 0, 1
RUN_TYPES = ["i8", "i4", "u1", "u2", "u2", "u8", "u8"]
WINDOW_TYPES = ["i8", "i4", "u8", "u4"]


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring strings from the hashes of both."""
    x = left * MIX
    x ^= x >> SHIFT
    x += right
    x *= MIX
    return x


def gram_hashes(data: np.ndarray, longest: int, codes: np.ndarray = BYTE_CODES) -> dict[int, np.ndarray]:
    """For each power of two up to ``longest``, the hash of the string of that length at every position."""
    hashes, size = {1: codes[data]}, 1
    while size * 2 <= longest:
        hashes[size * 2] = join_hashes(hashes[size][:-size], hashes[size][size:])
        size *= 2
    return hashes


def span_hash(hashes: dict[int, np.ndarray], at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes at each of the positions ``at``."""
    total, done = None, 0
    for size in sorted(hashes, reverse=True):
        while length - done >= size:
            part = hashes[size][at + done]
            total, done = part if total is None else join_hashes(total, part), done + size
    return total


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def blocks(texts: Iterator[tuple[int, bytes]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of at least ``length`` bytes laid end to end: ``data, ids, starts, places``.

    A long text is cut into slices that overlap by one byte less than a
    window; ``places`` says where each slice lies in the block and ``starts``
    where in its text.
    """
    parts, ids, starts, places, filled = [], [], [], [], 0
    for doc, text in texts:
        for start in range(0, len(text) - length + 1, BLOCK // 2):
            part = text[start : start + BLOCK // 2 + length - 1]
            if filled + len(part) > BLOCK:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(ids), np.array(starts), np.array(places)
                parts, ids, starts, places, filled = [], [], [], [], 0
            parts.append(part), ids.append(doc), starts.append(start), places.append(filled)
            filled += len(part)
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(ids), np.array(starts), np.array(places)


def anchored_runs(data: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor.

    Returns each run's slice, first window, number of windows, the hints of its
    left and right side, its anchor digit and its run digit.
    """
    hashes = gram_hashes(data, min(FRONT, length))
    grams = hashes[GRAM]
    # The position in the low bits makes the leftmost of equal grams the anchor, so no run holds a window twice.
    anchor = sliding_min((grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    ends = np.append(places[1:], len(data)) - length + 1
    new = np.empty(len(anchor), dtype=bool)
    new[0], new[1:] = True, anchor[1:] != anchor[:-1]
    new[places] = True
    first = np.flatnonzero(new)
    owner = np.searchsorted(places, first, side="right") - 1
    count = np.minimum(np.append(first[1:], len(anchor)), ends[owner]) - first
    inside = count > 0
    first, owner, count = first[inside], owner[inside], count[inside]
    run = join_hashes(span_hash(hashes, first, length), span_hash(hashes, first + count - 1, length)) + count.astype(np.uint64)
    at = (anchor[first] & PLACE).astype(np.int64)
    reach = (length - GRAM + 1) // 2
    left = side_hint(hashes, at - reach, GRAM + reach, places[owner], ends[owner] + length - 1)
    right = side_hint(hashes, at, GRAM + reach, places[owner], ends[owner] + length - 1)
    return owner, first - places[owner], count, left, right, grams[at], run


def side_hint(hashes: dict[int, np.ndarray], at: np.ndarray, length: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Sixteen bits that are equal if the strings are, or 0 where the string would leave its text."""
    inside = (at >= start) & (at + length <= end)
    hint = (span_hash(hashes, np.where(inside, at, start), length) >> np.uint64(40)).astype(np.uint16)
    return np.where(inside, np.maximum(hint, 1), 0).astype(np.uint16)


def radix_groups(digits: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Groups of equal entries by most-significant-digit passes, after each pass.

    Yields for each digit an array with a group number for every entry, 0 for
    those alone in their group, which take no part in later passes.
    """
    group, tied = np.zeros(len(digits[0]), dtype=np.int64), np.arange(len(digits[0]))
    for digit in digits:
        order = tied[np.argsort(digit[tied], kind="stable")]
        order = order[np.argsort(group[order], kind="stable")] if group.any() else order
        change = np.ones(len(order) + 1, dtype=bool)
        change[1:-1] = (digit[order[1:]] != digit[order[:-1]]) | (group[order[1:]] != group[order[:-1]])
        group = np.zeros_like(group)
        group[order] = np.where(change[:-1] & change[1:], 0, np.cumsum(change[:-1]))
        tied = np.sort(order[group[order] > 0])
        yield group


def text_order(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Order by document and start, with one entry for each place: a repeated row is no earlier text."""
    order = np.lexsort((start, doc))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(doc[order]) != 0) | (np.diff(start[order]) != 0)
    return order[new]


def later_in_group(group: np.ndarray) -> np.ndarray:
    """True for every entry of a group but its first; entries are in text order."""
    later = np.zeros(len(group), dtype=bool)
    tied = np.flatnonzero(group)
    later[tied] = True
    later[tied[np.unique(group[tied], return_index=True)[1]]] = False
    return later


def deal(columns: list[np.ndarray], digits: list[np.ndarray], groups: int) -> Iterator[tuple[int, bytes]]:
    """Entries packed by destination, which the first digit decides.

    Of entries equal in every digit only the first needs comparing with other
    machines' entries.  The rest are known to repeat; they travel with digits
    of zero and are spread evenly, so a passage in very many documents fills
    no single destination.
    """
    order = text_order(columns[0], columns[1])
    columns, digits = [c[order] for c in columns], [d[order] for d in digits]
    *_, group = radix_groups(digits[::-1])
    later = later_in_group(group)
    to = np.where(later, np.arange(len(later)) % groups, (digits[0] >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
    digits = [np.where(later, d.dtype.type(0), d) for d in digits]
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(groups + 1))
    for k in np.flatnonzero(np.diff(cuts)):
        rows = order[cuts[k] : cuts[k + 1]]
        yield int(k), common.pack([c[rows] for c in [*columns, *digits]])


def dealt_batches(entries: Iterator[list[np.ndarray]], n_columns: int, groups: int) -> Iterator[pa.RecordBatch]:
    """Gathers entries and deals them out whenever enough have come together."""
    held, size = [], 0
    for part in entries:
        held.append(part)
        size += len(part[0])
        if size >= FLUSH:
            yield _dealt(held, n_columns, groups)
            held, size = [], 0
    if size:
        yield _dealt(held, n_columns, groups)


def _dealt(held: list[list[np.ndarray]], n_columns: int, groups: int) -> pa.RecordBatch:
    joined = [np.concatenate(x) for x in zip(*held)]
    rows = list(deal(joined[:n_columns], joined[n_columns:], groups))
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in rows], pa.int32()), pa.array([b for _, b in rows], pa.binary())], ["part", "entries"]
    )


def _marks(doc: np.ndarray, start: np.ndarray, count: np.ndarray, kind: np.ndarray | int) -> pa.Table:
    """Runs as ``doc_id, mark``: first window, number of windows and kind in one number."""
    mark = (start.astype(np.int64) << 9) | (count.astype(np.int64) << 1) | kind
    return pa.table({"doc_id": pa.array(doc, pa.int64()), "mark": pa.array(mark, pa.int64())})


def sort_runs(table: pa.Table) -> pa.Table:
    """Passes over the anchor and run digits: which runs repeat whole, and which may repeat in part."""
    doc, start, count, left, right, anchor, run = common.unpack(table.column("entries").to_pylist(), RUN_TYPES)
    known = (anchor == 0) & (run == 0)
    order = np.flatnonzero(~known)
    order = order[text_order(doc[order], start[order])]
    *_, group = radix_groups([anchor[order], run[order]])
    later = later_in_group(group)
    heads = order[~later]
    may_repeat = np.zeros(len(heads), dtype=bool)
    for hint in (left[heads], right[heads]):
        *_, shared = radix_groups([anchor[heads], hint])
        may_repeat |= (shared > 0) & (hint > 0)
    rows = np.concatenate([np.flatnonzero(known), order[later], heads[may_repeat]])
    kind = np.repeat([REPEATED, OPEN], [len(rows) - may_repeat.sum(), may_repeat.sum()])
    return _marks(doc[rows], start[rows], count[rows], kind)


def sort_windows(table: pa.Table) -> pa.Table:
    """The last passes, over single windows: every one but the earliest of its group is repeated."""
    doc, start, first_digit, second_digit = common.unpack(table.column("entries").to_pylist(), WINDOW_TYPES)
    known = (first_digit == 0) & (second_digit == 0)
    order = np.flatnonzero(~known)
    order = order[text_order(doc[order], start[order])]
    *_, group = radix_groups([first_digit[order], second_digit[order]])
    rows = np.concatenate([np.flatnonzero(known), order[later_in_group(group)]])
    rows = rows[np.lexsort((start[rows], doc[rows]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (np.diff(doc[rows]) != 0) | (np.diff(start[rows]) != 1)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(rows)))
    # A mark has room for 255 windows: longer stretches become several.
    pieces = -(-length // 255)
    at = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = start[rows[np.repeat(first, pieces)]] + at * 255
    return _marks(doc[rows[np.repeat(first, pieces)]], begin, np.minimum(255, np.repeat(length, pieces) - at * 255), REPEATED)


def repeated_spans(marks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of bytes that the marked windows cover."""
    marks = np.sort(marks)
    start, end = marks >> 9, (marks >> 9) + ((marks >> 1) & 255) - 1 + length
    reach = np.maximum.accumulate(end)
    new = np.ones(len(marks), dtype=bool)
    new[1:] = start[1:] > reach[:-1]
    return start[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(marks) - 1)]


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    as_text: bool = False,
    carry: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Texts without the passages that repeat earlier ones.

    Removes every byte covered by a string of ``length`` bytes (64 to 250)
    that also starts earlier: in a document with a smaller id, or earlier in
    the same one.  Repeats are judged on the input, not on what is left of it,
    and never reach across documents.  Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept`` with the remaining bytes as binary, since a cut may fall
    inside a character, or ``as_text`` without such broken characters.  With ``carry`` a column
    ``row`` brings along the input's other columns.  Null counts as empty; texts shorter than ``length``
    stay whole.  Ids are whole numbers and name one text each: rows that
    repeat an id and its text have the same result, for neither is earlier.
    """
    if not FRONT <= length <= 250:
        raise ValueError("length must be 64 to 250 bytes")
    groups = common.task_groups(docs.sparkSession) * 2
    others = [F.struct(*(c for c in docs.columns if c != text_col)).alias("row")] if carry else []
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("body"), *others
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[list[np.ndarray]]:
            texts = ((d.as_py(), t.as_py()) for b in batches for d, t in zip(b.column("doc_id"), b.column("body")) if d.is_valid)
            for data, ids, starts, places in blocks(texts, length):
                owner, at, count, *hints_and_digits = anchored_runs(data, places, length)
                yield [ids[owner], (starts[owner] + at).astype("i4"), count.astype("u1"), *hints_and_digits]

        yield from dealt_batches(entries(), 5, groups)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[list[np.ndarray]]:
            for b in batches:
                for doc, body, marks in zip(b.column("doc_id"), b.column("body"), b.column("marks")):
                    marks = marks.values.to_numpy() if marks.is_valid else np.empty(0, np.int64)
                    marks = np.sort(marks[(marks & 1) == OPEN])
                    if len(marks):
                        yield open_windows(doc.as_py(), np.frombuffer(body.as_buffer(), np.uint8), marks, length)

        yield from dealt_batches(entries(), 2, groups)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            results = [
                cut_text(body.as_py(), [m.values.to_numpy() for m in (one, two) if m.is_valid], length)
                for body, one, two in zip(b.column("body"), b.column("marks"), b.column("more"))
            ]
            columns = list(zip(*results)) or [[]] * 4
            if as_text and columns[3]:
                columns[3] = [kept.decode("utf-8", errors="ignore") for kept in columns[3]]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types)), *([b.column("row")] if carry else [])],
                result.names,
            )

    result = StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    result.add("kept", "string" if as_text else "binary")
    if carry:
        result.add(rows.schema["row"])
    dealt = "part int, entries binary"
    by_doc = lambda marks, name: marks.groupBy("doc_id").agg(F.collect_list("mark").alias(name))
    found = rows.select("doc_id", "body").mapInArrow(runs, dealt).groupBy("part").applyInArrow(sort_runs, "doc_id long, mark long")
    marked = common.materialize(by_doc(found, "marks"))
    # Both joins read one shuffle of the texts.
    texts = rows.repartition("doc_id").join(marked, "doc_id", "left")
    partly = texts.mapInArrow(windows, dealt).groupBy("part").applyInArrow(sort_windows, "doc_id long, mark long")
    return texts.join(by_doc(partly, "more"), "doc_id", "left").mapInArrow(cut, result)


def open_windows(doc: int, text: np.ndarray, marks: np.ndarray, length: int) -> list[np.ndarray]:
    """Every window of the marked runs: document, start, and its two digits."""
    start, count = marks >> 9, (marks >> 1) & 255
    size = count + length - 1
    place = np.cumsum(size) - size
    within = np.arange(size.sum()) - np.repeat(place, size)
    bytes_of_runs = text[np.repeat(start, size) + within]
    at = np.flatnonzero(within < np.repeat(count, size))
    where = np.repeat(start, size)[at] + within[at]
    first, second = (span_hash(gram_hashes(bytes_of_runs, FRONT, codes), at, length) for codes in (BYTE_CODES, OTHER_CODES))
    return [np.full(len(at), doc), where.astype("i4"), first, (second >> np.uint64(32)).astype("u4")]


def cut_text(body: bytes, marks: list[np.ndarray], length: int) -> tuple[int, int, int, bytes]:
    """Bytes of the text, bytes and spans removed, and what remains."""
    marks = np.concatenate(marks) if marks else np.empty(0, np.int64)
    marks = marks[(marks & 1) == REPEATED]
    if not len(marks):
        return len(body), 0, 0, body
    starts, ends = repeated_spans(marks, length)
    kept = b"".join(body[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(body)]))
    return len(body), len(body) - len(kept), len(starts), kept


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occur earlier."""
    found = remove_repeats(common.read_documents(spark, base_dir), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
