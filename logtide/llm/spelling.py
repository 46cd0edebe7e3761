"""Spelling variants of words, by composing the vocabulary with a one-edit transducer.

Words that differ by one edit agree in their first or in their second half, so
the vocabulary is split by shared halves: each half leads to one state of the
vocabulary's acceptor, from which the other halves are read.  A task minimises
the acceptor below its states and runs it, the transducer (copy a letter;
replace, insert or delete one, once) and the acceptor again side by side, which
leads through exactly the pairs of words that are one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import common
from .exact_dedup import LOWER, UPPER

WORD = "[A-Za-zÀ-ÿ]+"
OUTPUT_ROWS = 50_000

# A state is whether a word may end there, and the next state for each letter.
State = tuple[bool, dict[str, int]]


def minimised(strings: list[str]) -> list[State]:
    """The smallest acceptor of sorted, distinct strings; the last state is the initial one.

    States are final once no later string can pass through them; states with
    equal continuations are stored once.
    """
    states, numbers = [], {}
    path, previous = [[False, {}]], ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, *arcs.items())
            if key not in numbers:
                numbers[key] = len(states)
                states.append((final, arcs))
            path[-1][1][previous[len(path) - 1]] = numbers[key]

    for string in strings:
        same = 0
        for a, b in zip(previous, string):
            if a != b:
                break
            same += 1
        close(same)
        path.extend([False, {}] for _ in range(len(string) - same))
        path[-1][0], previous = True, string
    close(0)
    return [*states, tuple(path[0])]


def one_edit_pairs(strings: list[str]) -> Iterator[tuple[str, str]]:
    """Every pair of sorted, distinct strings that are one edit apart, once; the shorter string comes first."""
    states = minimised(strings)
    # Both sides have read the same so far: one state, and what was read.
    copied = [(len(states) - 1, "")]
    while copied:
        here, read = copied.pop()
        final, arcs = states[here]
        # After the edit: both states, and what each side has read.
        edited = []
        letters = list(arcs.items())
        for k, (letter, after) in enumerate(letters):
            copied.append((after, read + letter))
            edited += [(after, other_after, read + letter, read + other) for other, other_after in letters[k + 1 :]]
            # Inserting one of several equal letters is counted at the last of them.
            inserted_final, inserted = states[after]
            if final and inserted_final:
                yield read, read + letter
            edited += [
                (arcs[x], inserted[x], read + x, read + letter + x) for x in arcs.keys() & inserted.keys() if x != letter
            ]
        while edited:
            left, right, a, b = edited.pop()
            (left_final, left_arcs), (right_final, right_arcs) = states[left], states[right]
            if left_final and right_final:
                yield a, b
            for x in left_arcs.keys() & right_arcs.keys():
                edited.append((left_arcs[x], right_arcs[x], a + x, b + x))


def near_in_group(first: bool, size: int, shared: str, members: list[tuple[str, int]]) -> Iterator[tuple[str, str, int]]:
    """Each word of a group with each word one edit away, and that word's count.

    The group's words have ``size`` letters or one more, and agree in their
    first half or, read backwards here, in their second.
    """
    rest_size, counts = size - len(shared), dict(members)
    for a, b in one_edit_pairs([rest for rest, _ in members]):
        # Longer words meet in a group of their own; words that agree in the first half too meet there.
        if len(a) != rest_size or (not first and b[1:] == a):
            continue
        one, other = (shared + a, shared + b) if first else (a[::-1] + shared, b[::-1] + shared)
        yield one, other, counts[b]
        yield other, one, counts[a]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: ``word, near, near_n``; takes distinct ``word, n``."""
    length = F.char_length("word")

    def member(first: bool, shorter: int):
        """The word among those that have its own length, or one letter less, at least."""
        size = length - shorter
        half = F.floor(size / 2).cast("int")
        start, end = F.substring("word", F.lit(1), half), F.substring("word", half + shorter + 1, size - half)
        rest = F.substring("word", half + 1, length) if first else F.reverse(F.substring("word", F.lit(1), half + shorter))
        return F.struct(
            F.lit(first).alias("first"), size.alias("size"), (start if first else end).alias("shared"), rest.alias("rest"), "n"
        )

    groups = ["first", "size", "shared"]
    members = words.select(F.inline(F.array(*(member(first, shorter) for first in (True, False) for shorter in (0, 1)))))
    dealt = members.repartition(*groups).sortWithinPartitions(*groups, "rest")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = []
        for (first, size, shared), group in groupby(rows, key=lambda row: row[:3]):
            group = [row[3:] for row in group]
            if len(group) > 1:
                for pair in near_in_group(first, size, shared, group):
                    found.append(pair)
                    if len(found) >= OUTPUT_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["word", "near", "near_n"])
                        found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["word", "near", "near_n"])

    return dealt.mapInArrow(pairs, "word string, near string, near_n bigint")


def count_words(docs: DataFrame, least_length: int, least_count: int, text_col: str = "text") -> DataFrame:
    """How often each long enough word occurs: ``word, n``."""
    found = docs.select(F.explode(F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(WORD), F.lit(0))).alias("word"))
    counts = found.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def spelling_variants(
    docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10, text_col: str = "text"
) -> DataFrame:
    """The words of the texts, each with the far more frequent word that it is probably a variant of.

    Words are runs of Latin letters in lower case (A-Z only) with at least
    ``least_length`` letters and ``least_count`` occurrences.  Two are near if
    they differ by one inserted, deleted or replaced letter.  A word's ``form``
    is its most frequent near word (of several, the first in code-point order),
    if that is at least ``ratio`` times as frequent; its ``root`` is where the
    forms lead in the end, or the word itself.  Returns ``word, form, root, n,
    n_near, form_n``, one row per word.  Null and empty texts have no words, a
    very long text is split like any other, repeated rows count each time, and an empty table gives
    an empty result.  ``ratio`` must be above 1, so that forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    words = common.materialize(count_words(docs, least_length, least_count, text_col))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    best_n = -F.col("best.rank")
    is_form = best_n >= ratio * F.col("n")
    found = common.materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, best_n).alias("form_n"),
        )
    )
    return found.join(roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def roots(found: DataFrame) -> DataFrame:
    """Where the forms of each word with a form lead: ``word, root``.  Each round doubles the steps taken."""
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = common.materialize(
            steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")
