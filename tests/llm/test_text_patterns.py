"""Benchmark passages, periodic runs and spelling variants against brute force, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import benchmark_passages, periodic_runs, spelling

ODD = [None, "", "   ", "12 % !!", "a", "É é", "x" * 5000, "\t\n", "one two", "one two"]
FIELDS = "doc_id long, text string, word string, runs string, passages string, n int"


@pytest.fixture(scope="module")
def rng():
    return np.random.default_rng(11)


def table(spark, texts, parts=3):
    """Extra columns bear names that the operators use themselves; ids may be missing."""
    rows = [(None if i == 4 else i, t, "extra", "extra", "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, FIELDS).repartition(parts)


def words_of(text):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(lower))


def passages_by_sets(texts, items, window):
    """Per text its words, those inside an item's passage, and the items."""
    strings = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            strings.setdefault(tuple(words[i : i + window]), set()).add(item)
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for size in {len(s) for s in strings}:
            for i in range(len(words) - size + 1):
                if (s := tuple(words[i : i + size])) in strings:
                    hit.update(range(i, i + size))
                    found |= strings[s]
        out.append((len(words), len(hit), sorted(x for x in found if x)))
    return sorted(out)


@pytest.mark.parametrize("pass_bytes", [4 << 20, 200])
def test_passages_match_a_search_by_sets(spark, rng, monkeypatch, pass_bytes):
    """Also when the items are searched for in several passes."""
    monkeypatch.setattr(benchmark_passages, "PASS_BYTES", pass_bytes)
    text = lambda n: " ".join(rng.choice(["to", "the", "Über", "sea", "hill", "q7", "river"], n))
    items = [(f"i{k}", text(n)) for k, n in enumerate([3, 9, 10, 11, 12, 30, 40])]
    items += [("one", "É"), ("none", "!!"), ("null", None), (None, text(12)), ("i5", items[5][1]), ("again", items[5][1])]
    texts = [*ODD, *(t for _, t in items), items[6][1].upper().replace(" ", " -- "), text(3000)]
    texts += [text(5) + ", " + items[k][1][4:] + " " + text(5) for k in range(7)] + [items[4][1] + items[5][1]]
    named = spark.createDataFrame(items, "item_id string, text string")
    got = benchmark_passages.find_passages(table(spark, texts), named).collect()
    assert sorted((r.n_words, r.n_hit, r.item_ids) for r in got) == passages_by_sets(texts, items, 10)
    for r in got:
        assert len({w for p in r.passages for w in range(p.start, p.end)}) == r.n_hit


def test_passages_without_items(spark):
    items = spark.createDataFrame([], "item_id string, text string")
    assert {r.n_hit for r in benchmark_passages.find_passages(table(spark, ODD), items).collect()} == {0}


def runs_by_comparison(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(least, repeats * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((*place, period) for place, period in found.items())


def test_runs_match_a_comparison_of_all_periods(spark, rng):
    texts = list(ODD)
    for _ in range(60):
        words = [str(w) for w in rng.integers(0, 1 + rng.integers(1, 4), rng.integers(1, 90))]
        unit, times = words[: rng.integers(1, 30)], rng.integers(2, 9)
        texts.append(" ".join(words + unit * times + unit[: rng.integers(0, len(unit))] + words))
    texts += ["a " * 24, "a " * 23, "a b " * 12, " ".join("abcdefgh" * 3), " ".join("abcdefgh" * 3)[:-2]]
    got = periodic_runs.collapse_runs(table(spark, texts), id_col="text", text_col="text").collect()
    assert len(got) == len(texts)
    for r in got:
        words = (r.doc_id or "").encode().split()
        want = runs_by_comparison(words, 24, 3)
        assert [tuple(x) for x in r.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_strongest_run(spark):
    """Two runs of four repetitions: the first counts."""
    text = " ".join([*"abcdefg" * 4, "x", *"hijklmn" * 4, "y", *"opqrstuvw" * 3])
    row = periodic_runs.run_digests(table(spark, [text, None])).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 0, 28, 7, 4000)
    assert (row[1].n_runs, row[1].start, row[1].exponent_milli) == (0, None, None)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_all_pairs(texts, least_length, least_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= least_length)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_variants_match_all_pairs(spark, rng):
    words = ["".join(rng.choice(list("abé"), n)) for n in rng.integers(5, 12, 400)] + ["a" * n for n in range(5, 14)]
    words += ["z" * 3000, "z" * 3001]
    texts = [" ".join(w for w in words for _ in range(int(10 ** rng.uniform(0, 2.5)))) for _ in range(2)]
    texts += [*ODD, "Straßen straßen STRASSEN strassen", "abababa" * 2]
    got = spelling.spelling_variants(table(spark, texts)).collect()
    assert sorted((w, form or "", *rest) for w, form, *rest in got) == variants_by_all_pairs(texts, 7, 2, 10)


def test_roots_follow_a_chain_of_forms(spark):
    """Each word is ten times as frequent as the one before."""
    chain = ["abcdefg", "abcdefh", "abcdeih", "abcjeih"]
    text = " ".join(w for k, w in enumerate(chain) for _ in range(2 * 10**k))
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(table(spark, [text])).collect()}
    assert got == {w: (chain[k + 1] if k < 3 else None, chain[3]) for k, w in enumerate(chain)}


def test_equal_continuations_are_one_state():
    assert len(spelling.minimised(sorted(a + b for a in "abc" for b in ("xy", "z")))) == 4


def test_empty_table_gives_empty_result(spark):
    docs = spark.createDataFrame([], FIELDS)
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    for found in (benchmark_passages.find_passages(docs, items), periodic_runs.run_digests(docs), spelling.spelling_variants(docs)):
        assert found.collect() == []
