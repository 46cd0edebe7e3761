"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

Every leaf of the tree holds the merge rank of one adjacent pair and every
inner node the smaller of its two children, so the root names the leftmost pair
of lowest rank.  A merge changes at most three leaves and costs their paths to
the root, until the root says that no pair can be merged.  Many words are
encoded side by side, one tree each, with numpy doing the same step in all; a
very long word has its tree to itself.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common

WORD_LEVEL = "word_bpe_49k.json"
NOTHING = np.iinfo(np.int64).max
# Encoded pieces a task remembers before it starts afresh: bounds its memory, not its results.
REMEMBERED = 400_000
# Bytes from which a word is merged alone.
LONG_WORD = 128
# The separators that str.split() knows beyond Unicode white space.
SPLIT_ONLY_BY_PYTHON = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_names() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes white-space-free pieces of text with a word-level BPE file (lower case, word ends marked)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.inner = np.array([vocab[c] for c in byte_names()])
        self.last = np.array([vocab[c + end] for c in byte_names()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) + vocab[b] for a, b in merges])
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.rank_of = dict(zip(pairs.tolist(), range(len(merges))))
        self.known: dict[str, tuple[bytes, str]] = {}
        self.known_words: dict[str, tuple[bytes, str]] = {}

    def pieces(self, text: str) -> list[str]:
        """The text cut at white space and around special tokens."""
        parts = self.specials.split(text) if any(s in text for s in self.special) else [text]
        cut = WHITE_SPACE.split if SPLIT_ONLY_BY_PYTHON.search(text) else str.split
        return [piece for part in parts for piece in ([part] if part in self.special else cut(part)) if piece]

    def split_words(self, pieces: list[str]) -> list[str]:
        """The words of all pieces in order, with a line break after each piece."""
        text = unicodedata.normalize("NFC", "\n".join([*pieces, ""]))
        # Lower-casing is by character; str.lower() would choose the final form of a closing sigma.
        return self.words.findall(text.lower() if "Σ" not in text else "".join(c.lower() for c in text))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NOTHING if they don't merge."""
        key = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.rank[at], NOTHING)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merges every row of symbols (padded with -1 to a power of two) as far as it goes; -1 marks what is gone."""
        words, width = symbols.shape
        places = np.arange(width)
        follow, before = np.tile(places + 1, (words, 1)), np.tile(places - 1, (words, 1))
        keyed = lambda rank, at: np.where(rank == NOTHING, NOTHING, rank * width + at)
        tree = np.full((words, 2 * width), NOTHING)
        tree[:, width:-1] = keyed(self.ranks(symbols[:, :-1], symbols[:, 1:]), places[:-1])
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(row: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
            node = at + width
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.arange(words)
        while len(row := row[tree[row, 1] < NOTHING]):
            rank, at = np.divmod(tree[row, 1], width)
            gone = follow[row, at]
            after = follow[row, gone]
            symbols[row, at], symbols[row, gone] = self.merged[rank], -1
            follow[row, at] = after
            inside = after < width
            before[row[inside], after[inside]] = at[inside]
            put(row, gone, NOTHING)
            right = np.where(inside, symbols[row, np.minimum(after, width - 1)], -1)
            put(row, at, keyed(self.ranks(symbols[row, at], right), at))
            some = before[row, at] >= 0
            r, a = row[some], at[some]
            b = before[r, a]
            put(r, b, keyed(self.ranks(symbols[r, b], symbols[r, a]), b))
        return symbols

    def merge_alone(self, symbols: list[int]) -> list[int]:
        """The same for one long word: a changed leaf costs its path only as far up as a smallest pair changes."""
        size, width = len(symbols), 1 << (len(symbols) - 1).bit_length()
        follow, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merged, rank_of = self.merged.tolist(), self.rank_of

        def keyed(at: int, right: int) -> int:
            rank = rank_of.get((symbols[at] << 32) + symbols[right]) if right < size else None
            return NOTHING if rank is None else rank * width + at

        tree = [NOTHING] * width + [keyed(at, at + 1) for at in range(size)] + [NOTHING] * (width - size)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, value: int) -> None:
            node = at + width
            tree[node] = value
            while node > 1:
                other, node = tree[node ^ 1], node >> 1
                value = value if value < other else other
                if tree[node] == value:
                    return
                tree[node] = value

        while tree[1] < NOTHING:
            rank, at = divmod(tree[1], width)
            gone = follow[at]
            after = follow[at] = follow[gone]
            symbols[at], symbols[gone] = merged[rank], -1
            if after < size:
                before[after] = at
            put(gone, NOTHING)
            put(at, keyed(at, after))
            if before[at] >= 0:
                put(before[at], keyed(before[at], at))
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> Iterator[tuple[str, tuple[bytes, str]]]:
        """Each word with its ids and their names; words of similar length are merged together."""
        by_width = {}
        for word in words:
            data = word.encode()
            if len(data) >= LONG_WORD:
                codes = np.frombuffer(data, np.uint8)
                ids = self.merge_alone([*self.inner[codes[:-1]].tolist(), int(self.last[codes[-1]])])
                yield word, (np.array(ids, "<u4").tobytes(), " ".join([self.names[i] for i in ids]))
                continue
            by_width.setdefault(max(2, 1 << (len(data) - 1).bit_length()), []).append((word, data))
        for width, group in by_width.items():
            for k in range(0, len(group), step := max(1, (1 << 18) // width)):
                part = group[k : k + step]
                sizes = np.array([len(data) for _, data in part])[:, None]
                data = np.frombuffer(b"".join([d.ljust(width, b"\0") for _, d in part]), np.uint8).reshape(-1, width)
                places = np.arange(width)
                symbols = np.where(places < sizes - 1, self.inner[data], self.last[data])
                symbols = self.merge(np.where(places < sizes, symbols, -1))
                ids = symbols[symbols >= 0]
                ends = np.cumsum((symbols >= 0).sum(axis=1)).tolist()
                raw, names = ids.astype("<u4").tobytes(), [self.names[i] for i in ids.tolist()]
                for (word, _), a, b in zip(part, [0, *ends], ends):
                    yield word, (raw[4 * a : 4 * b], " ".join(names[a:b]))

    def learn(self, pieces: set[str]) -> None:
        """Encodes the pieces that are not remembered yet."""
        if len(self.known) > REMEMBERED:
            self.known, self.known_words = {}, {}
        if not self.known:
            self.known = {t: (np.array([i], "<u4").tobytes(), t) for t, i in self.special.items()}
        new = [p for p in pieces if p not in self.known]
        words = self.split_words(new)
        self.known_words.update(self.encode_words([w for w in {*words} - {"\n"} if w not in self.known_words]))
        piece, parts = iter(new), []
        for word in words:
            if word != "\n":
                parts.append(self.known_words[word])
                continue
            # Most pieces are one word, whose entry they share.
            self.known[next(piece)] = (
                parts[0] if len(parts) == 1 else (b"".join([i for i, _ in parts]), " ".join([t for _, t in parts]))
            )
            parts = []

    def __call__(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Every text's ids (little-endian, 32 bits each) and what they decode to."""
        split = [self.pieces(t) for t in texts]
        self.learn(set().union(*split))
        for pieces in split:
            known = [self.known[p] for p in pieces]
            yield b"".join([ids for ids, _ in known]), " ".join([text for ids, text in known if ids])


def encode_documents(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text, and their decoding: ``doc_id, ids, decoded``.

    ``ids`` is binary, four little-endian bytes an id.  The vocabulary folds
    case and white space, so ``decoded`` spells out its tokens, separated by
    spaces and with word ends marked.  Null counts as empty and gives no ids.
    The strings of special tokens are read as those tokens.  A word of any length is one word; repeated
    rows have equal results, and an empty table gives an empty one.  ``tokenizer`` is a
    word-level BPE file on every machine (default: in TOKENIZER_DIR).
    """
    path = tokenizer or common.tokenizer_file(WORD_LEVEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                part = batch.slice(at, 400)
                ids, decoded = zip(*encoder([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the decoded text."""
    found = encode_documents(common.read_documents(spark, base_dir))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
