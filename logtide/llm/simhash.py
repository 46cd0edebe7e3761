"""Near-duplicate detection by SimHash fingerprints.

Fingerprints are mapped to the bit counts of their 2-bit segments.  The
Manhattan distance of two such count vectors never exceeds the number of
differing bits, so it is a cheap lower bound.  The count vectors are laid on a
grid: cut into ``max_bits + 3`` bands, two vectors within ``max_bits`` of each
other can differ in at most ``max_bits`` bands and so agree in every coordinate
of at least three, which makes one shared grid cell certain.  Inside a cell the
bound is applied first and the true bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common

SEED = 42
SHARED_BANDS = 3
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
PAIRS = np.uint64(0x5555555555555555)


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = (ends - [len(t) for t in tokens]).tolist()
    ends = ends.tolist()[min(words, len(tokens)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The bit count of each 2-bit segment in unary (0, 1, 11), in the segment's place.

    The Manhattan distance of two count vectors is then the number of bits in
    which their codes differ.
    """
    next_bit = prints >> np.uint64(1)
    return ((prints | next_bit) & PAIRS) | ((prints & next_bit & PAIRS) << np.uint64(1))


def grid_bands(max_bits: int) -> list[int]:
    """Masks that cut the 32 segments into bands, of which two near vectors share at least three."""
    edges = np.linspace(0, 32, max_bits + SHARED_BANDS + 1).round().astype(int)
    return [((1 << 2 * int(b)) - (1 << 2 * int(a))) for a, b in zip(edges, edges[1:])]


def near_in_cell(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of a cell's fingerprints which a chain of near ones connects.

    Grows one component at a time and takes every member out of the rest as it
    is reached, so a dense cell costs far less than its pairs and yields fewer
    links than members.
    """
    links, rest, counts = [], prints, segment_counts(prints)
    while len(rest) > 1:
        root, queue = rest[0], [rest[0]]
        rest, counts = rest[1:], counts[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.flatnonzero(np.bitwise_count(segment_counts(at) ^ counts) <= max_bits)
            near = near[np.bitwise_count(rest[near] ^ at) <= max_bits]
            if len(near):
                reached = rest[near]
                links += [(int(root), int(x)) for x in reached]
                queue += list(reached)
                stay = np.ones(len(rest), dtype=bool)
                stay[near] = False
                rest, counts = rest[stay], counts[stay]
    return links


def near_duplicate_groups(
    docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: ``doc_id, fingerprint, component_id``.

    A text is lower-cased (A-Z), cut at ASCII white space and read as shingles
    of ``words`` words; fewer words make one shingle, none (also null) the
    fingerprint zero, which links like any other.  Documents whose fingerprints
    differ in at most ``max_bits`` bits are linked, and ``component_id`` is the
    smallest id reachable over links.  Equal fingerprints are compared once.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint((t.as_py() or "").encode(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "print"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    marked = common.materialize(rows.mapInArrow(prints, f"doc_id {kind}, print long"))
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("least"))
    component = common.connected_components(near_links(distinct.select("print"), max_bits))
    roots = (
        distinct.join(component.withColumnRenamed("node", "print"), "print", "left")
        .select("print", F.coalesce("component", "print").alias("component"), "least")
    )
    ids = roots.groupBy("component").agg(F.min("least").alias("component_id"))
    of_print = roots.join(ids, "component").select("print", "component_id")
    return marked.join(of_print, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) that connect all near ones."""
    grids = [sum(chosen) for chosen in combinations(grid_bands(max_bits), SHARED_BANDS)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in grids]
    one, two, next_bit = F.lit(int(PAIRS)), F.col("print"), F.shiftrightunsigned("print", 1)
    counts = two.bitwiseOR(next_bit).bitwiseAND(one).bitwiseOR(
        F.shiftleft(two.bitwiseAND(next_bit).bitwiseAND(one), 1)
    )
    cells = (
        distinct.select("print", F.posexplode(F.array(*[counts.bitwiseAND(F.lit(m)) for m in signed])).alias("grid", "cell"))
        .groupBy("grid", "cell")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for cell in batch.column(0) for x in near_in_cell(cell.values.to_numpy().view(np.uint64), max_bits)]
            ends = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return cells.select("prints").mapInArrow(link, "a long, b long")


def simhash_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in at most three bits."""
    return near_duplicate_groups(common.read_documents(spark, base_dir))
