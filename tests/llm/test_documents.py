"""Document operators on small made-up tables with null, empty, long, repeated and odd texts."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from logtide.llm import bpe, common, exact_dedup, language, packing, quality, repeats, sharding, simhash, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, link string, shard int"
LONG = "over the hills and far away the river runs to the sea " * 400
TEXTS = [None, "", "   ", "12 % !!", "a", "A", "É", "é", LONG, LONG.upper(), LONG + "x", "one two", "one two", "x" * 5000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Extra columns bear names that the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", None, None, "extra", "extra", 3) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return common.read_documents(spark, small_dir)


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_groups,
        simhash.near_duplicate_groups,
        repeats.remove_repeats,
        sharding.shard_documents,
        bpe.encode_documents,
        lambda docs: packing.pack_pieces(packing.token_pieces(docs)),
        lambda docs: language.identify_languages(docs, docs),
        lambda docs: quality.score_quality(docs, docs.withColumn("quality", F.lit(1))),
    ],
)
def test_empty_table_gives_empty_result(no_docs, operator):
    assert operator(no_docs).collect() == []


def remove_repeats_by_set(texts, length):
    """Bytes removed, spans and digest of the rest, by a set of all strings seen so far."""
    seen, out = set(), {}
    for doc, text in sorted(texts.items()):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            window = text[k : k + length]
            if window in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(window)
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out[doc] = (sum(gone), sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1])), hashlib.sha256(kept).hexdigest())
    return out



def check_repeats(docs):
    want = remove_repeats_by_set({r.doc_id: (r.text or "").encode() for r in docs.select("doc_id", "text").collect()}, 100)
    got = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want
    assert len(got) == len(want)


def test_repeats_on_odd_texts(odd_docs):
    check_repeats(odd_docs)


def test_repeats_with_periods_edits_and_exact_lengths(spark):
    rng = np.random.default_rng(1)
    base = [bytes(rng.integers(97, 100, 300, dtype=np.uint8)).decode() for _ in range(4)]
    texts = ["ab" * 200, "abc" * 60 + "x" + "abc" * 90, base[0], base[0][:150] + "Z" + base[0][151:], base[2] * 3, "é" * 120, "x" * 99, "x" * 100, "x" * 101]
    texts += [base[i % 4][i : i + 180] + base[(i + 1) % 4][50 - i :] for i in range(20)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))


def test_repeated_rows_are_not_earlier_text(spark):
    """Whether the rows meet in one task or in several, whole texts and parts of them are kept once per row."""
    rng = np.random.default_rng(5)
    a, b, c = (bytes(rng.integers(97, 123, 700, dtype=np.uint8)).decode() for _ in range(3))
    texts = {1: a, 2: b, 3: a[:300] + c, 4: b}
    want = remove_repeats_by_set({i: t.encode() for i, t in texts.items()}, 100)
    docs = spark.createDataFrame([*texts.items()] * 3, "doc_id long, text string")
    for parts in (1, 5):
        got = repeats.remove_repeats(docs.repartition(parts)).collect()
        assert sorted(r.doc_id for r in got) == sorted([*texts] * 3)
        assert all((r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) == want[r.doc_id] for r in got)


def test_windows_with_a_common_front_are_told_apart_by_either_digit(spark):
    """Made-up lines that share their first 64 bytes, as records with a long common header do."""
    texts = ["The same header opens every one of these records, see below for:" + f"{i:036d}" for i in range(100_000)]
    marks = np.array([(0 << 9) | (1 << 1) | repeats.OPEN])
    found = [repeats.open_windows(i, np.frombuffer(t.encode(), np.uint8), marks, 100) for i, t in enumerate(texts[:20_000])]
    assert len({int(first[0]) for _, _, first, _ in found}) == 20_000
    assert len({int(second[0]) for _, _, _, second in found}) > 19_990
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert repeats.remove_repeats(docs).where("n_removed > 0").isEmpty()


def test_repeats_on_documents(documents):
    check_repeats(documents)


def test_long_texts_are_cut_into_overlapping_blocks(spark, monkeypatch):
    text = bytes(np.random.default_rng(3).integers(0, 2, 3 * repeats.BLOCK, dtype=np.uint8) + 97)
    marks = [len(data) for data, *_ in repeats.blocks([(1, text)], 100)]
    assert max(marks) <= repeats.BLOCK
    starts = np.concatenate([s for _, _, s, _ in repeats.blocks([(1, text)], 100)])
    assert (np.diff(starts) == repeats.BLOCK // 2).all()


def test_exact_groups_match_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    want = con.sql(exact_dedup.EXACT_DEDUP_SQL).fetchall()
    got = [tuple(r) for r in exact_dedup.exact_dedup_documents(spark, small_dir).collect()]
    assert sorted(got) == sorted(want)


def test_exact_groups_of_odd_texts(odd_docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(odd_docs).collect()}
    assert got[0] == got[1][:2] + (False,) == (1, 2, False)
    assert got[4] == (5, 2, False) and got[5] == (5, 2, True)
    assert got[6] == (6, 1, True), "only A-Z are lower-cased"
    assert got[8] == (9, 2, False)
    first = {r.doc_id: r.keep_id for r in exact_dedup.exact_groups(odd_docs, keep="first").collect()}
    assert first[12] == 11 and first[1] == 0


def test_sorted_runs_merge_equal_digests_across_batches(spark):
    """A run in small pieces: the first entry of each digest stays, with the copies of all."""
    rows = [(1, b"a", 1, 9, 1), (1, b"a", 1, 7, 2), (1, b"a", 1, None, 1), (1, b"b", 1, 5, 1), (1, b"b", 2, 4, 1), (2, b"b", 2, 3, 4)]
    names = ["run", "digest", "n_bytes", "keep_id", "group_size"]
    # Spark marks columns that cannot be null.
    fields = [pa.field(n, pa.array(c).type, nullable=n == "keep_id") for n, c in zip(names, zip(*rows))]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], schema=pa.schema(fields))
    for size in (1, 2, 3, 6):
        merged = exact_dedup.merge_sorted(batch.slice(at, size) for at in range(0, 6, size))
        got = [tuple(r.values()) for m in merged for r in m.to_pylist()]
        assert got == [(1, b"a", 1, 9, 4), (1, b"b", 1, 5, 1), (1, b"b", 2, 4, 1), (2, b"b", 2, 3, 4)]
    assert list(exact_dedup.merge_sorted(iter([batch.slice(0, 0)]))) == []


def test_near_groups_match_all_pairs(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = sorted(simhash.near_duplicate_groups(docs).collect())
        prints = np.array([int(r.fingerprint, 16) for r in rows], dtype=np.uint64)
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
        label = np.array([r.doc_id for r in rows])
        while (new := np.where(near, label, label.max() + 1).min(axis=1)).tolist() != label.tolist():
            label = new
        assert label.tolist() == [r.component_id for r in rows]


def test_near_links_find_every_distance_up_to_three(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, 1 + i % 4, replace=False)) for i in range(300)]
    other = base ^ np.array(flips, dtype=np.uint64)
    prints = spark.createDataFrame([(int(x),) for x in np.concatenate([base, other]).view(np.int64)], "print long").distinct()
    links = {frozenset(r) for r in simhash.near_links(prints, 3).collect()}
    for i, (a, b) in enumerate(zip(base.view(np.int64).tolist(), other.view(np.int64).tolist())):
        assert (frozenset((a, b)) in links) == (i % 4 < 3)


def test_fingerprint_of_few_words():
    assert simhash.fingerprint(b" \t\n", 3) == 0
    assert simhash.fingerprint(b"One TWO", 3) == simhash.fingerprint(b"one\x0b two ", 3) != 0


def test_bpe_equals_the_tokenizers_library(spark, small_dir, odd_docs):
    path = common.tokenizer_file(bpe.WORD_LEVEL)
    library, encoder = Tokenizer.from_file(path), bpe.WordEncoder(path)
    texts = [t or "" for t in TEXTS] + [r.text or "" for r in common.read_documents(spark, small_dir).collect()]
    texts += ["it's DON'T we'll 12345 ½ ²", "ΑΣ Σ ΣΑΣ", "İstanbul ǅ ẞ", "e\u0301 ẛ̣", "a\x1cb\x1fc\x85d", "<|endoftext|>x<|startoftext|> <|endoftext |>", "日本語 한국어", "👩‍👩‍👧 🇩🇪"]
    for text, (ids, decoded) in zip(texts, encoder(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want, skip_special_tokens=False)
    assert {r.doc_id: len(r.ids) for r in bpe.encode_documents(odd_docs).collect()}[0] == 0


def test_very_long_words_equal_the_tokenizers_library():
    path = common.tokenizer_file(bpe.WORD_LEVEL)
    library, encoder = Tokenizer.from_file(path), bpe.WordEncoder(path)
    letters = np.random.default_rng(8).choice(list("abcdefghinorstué"), 80_000)
    texts = ["".join(letters), "a" * 3001, "é" * 3000 + "!", *("x" * n for n in range(bpe.LONG_WORD - 1, bpe.LONG_WORD + 2))]
    for text, (ids, _) in zip(texts, encoder(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_runs_of_one_character_are_encoded():
    library = Tokenizer.from_file(common.tokenizer_file("byte_bpe_50k.json"))
    encode = tokens.Encoder(common.tokenizer_file(tokens.BYTE_LEVEL))
    for text in (" " * 1_000_000 + "x", "a" * tokens.LONG_TEXT, "a" * (tokens.LONG_TEXT + 1), "!\n" * 300_000):
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(odd_docs, documents):
    library = Tokenizer.from_file(common.tokenizer_file("byte_bpe_50k.json"))
    for docs in (odd_docs, documents):
        rows = packing.pack_pieces(packing.token_pieces(docs)).collect()
        texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
        ids = {}
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            assert r.start == len(ids.setdefault(r.doc_id, []))
            ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert ids == {d: [*library.encode(t, add_special_tokens=False).ids, 2] for d, t in texts.items()}
        ends = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 1024
        # No two pieces of more than half the capacity fit together.
        least = max(sum(ends.values()) / 1024, sum(r.length > 512 for r in rows))
        assert len(ends) <= 1.02 * least + 1


def test_special_token_text_is_that_token():
    encode = tokens.Encoder(common.tokenizer_file(tokens.BYTE_LEVEL))
    assert encode("a<|endoftext|>").tolist()[-1] == 50256


def test_fullest_combination_is_optimal():
    assert packing.fullest_combination({7: 2, 5: 1, 3: 4}, 13) == {7: 1, 3: 2}
    assert packing.fullest_combination({9: 3}, 8) == {}


def test_language_on_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = common.read_documents(spark, base).select("doc_id", "lang")
    got = language.predict_languages(spark, base).join(docs, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97


def test_a_language_of_many_copies_is_learned(spark):
    """Made-up rows: half are copies of five texts in one language, all others differ."""
    rng = np.random.default_rng(9)
    text = lambda letters: " ".join("".join(rng.choice(list(letters), 6)) for _ in range(60))
    few = [text("abcdef") for _ in range(5)]
    rows = [(i, few[i % 5] if i % 2 else text("uvwxyz"), "one" if i % 2 else "other") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert docs.where("lang = 'one'").count() == 10_000
    drawn = language.training_sample(docs, per_language=50).collect()
    assert sorted(r.text for r in drawn if r.lang == "one") == sorted(few)
    assert sum(r.lang == "other" for r in drawn) == 50
    got = language.identify_languages(docs.limit(500), docs, per_language=50).join(docs, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.99


def test_network_output_equals_a_plain_loop():
    texts = [b"abc def" * 50, b"xyz", b"12 34 ab" * 40, b""]
    net = language.train(texts, ["a", "b", "c", "a"])
    langs, scores = language.Predictor(net)(texts)
    for text, lang, score in zip(texts, langs, scores):
        logs = []
        for at in range(0, max(1, len(text)), language.WINDOW):
            window = text[at : at + language.WINDOW].ljust(language.WINDOW, b"\0")
            pooled = [
                max(sum(table[j][window[i + j]][f] for j in range(width)) for i in range(len(window) - width + 1))
                for width, table in net.filters.items()
                for f in range(language.FILTERS)
            ]
            out = np.maximum(pooled, 0) @ net.out + net.bias
            logs.append(out - out.max() - np.log(np.exp(out - out.max()).sum()))
        mean = np.mean(logs, axis=0)
        assert net.languages[mean.argmax()] == lang
        assert np.isclose(np.exp(mean.max()) / np.exp(mean).sum(), score, atol=1e-4)


def test_language_of_texts_without_letters(odd_docs):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(odd_docs, odd_docs).collect()}
    assert [got[i] for i in range(4)] == [("und", 0.0)] * 4
    assert got[8][0] == "en"


def test_quality_on_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality")
    got = quality.document_quality(spark, base).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.97


def test_quality_fit_minimises_the_hinge_loss():
    """The dual's answer against plain subgradient steps on the loss itself."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 5))
    signs = np.where(x @ [1.0, -2.0, 0.5, 0.0, 1.0] + rng.normal(size=60) > 0, 1.0, -1.0)
    costs = rng.uniform(0.2, 1.0, size=60)
    columns = np.arange(5)
    weights, bias = quality.descend([columns] * 60, list(x), signs, costs, 400)
    loss = lambda w: w @ w / 2 + costs @ np.maximum(0, 1 - signs * (x @ w[:5] + w[5]))
    plain, best = np.zeros(6), np.inf
    for step in range(1, 20001):
        missed = signs * (x @ plain[:5] + plain[5]) < 1
        plain = plain - (plain - (costs * signs * missed) @ np.column_stack([x, np.ones(60)])) / step
        best = min(best, loss(plain))
    assert abs(loss(np.append(weights[:5], bias)) - best) < 0.01 * best


def test_quality_learns_from_every_block_of_a_text():
    """Texts that begin alike and differ only after their first blocks."""
    start = b"the same beginning of every text " * 130
    texts = [start + (b"clear and useful words " if k % 2 else b"zzz qqq !!! $$$ ") * (200 + k) for k in range(60)]
    model = quality.train(texts, [k % 2 == 1 for k in range(60)])
    scores = model.scores(texts)
    assert scores[1::2].min() > 0.5 > scores[::2].max()


def test_quality_of_odd_texts(odd_docs):
    labelled = odd_docs.withColumn("quality", F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 2).cast("int"))
    scores = [r.score for r in quality.score_quality(odd_docs, labelled).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)


def test_shards_are_even_and_keep_copies_together(spark):
    """A third of the rows are copies of one text, more than a shard holds; others come in pairs."""
    texts = [LONG if i % 3 == 0 else f"pair {i // 6} {i % 3}" for i in range(1203)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sharding.shard_documents(docs, shards=8).collect()
    slots, homes = {}, {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    pairs = [len(h) for t, h in homes.items() if t != LONG]
    assert np.mean(np.array(pairs) > 1) < 0.1


def test_groups_that_fit_stay_in_one_shard(spark):
    """All other documents are unique or come in threes; one group is more than two shards hold."""
    groups = {"quarter": 50, "half": 100, "nearly whole": 190, "third of all": 533}
    texts = [text for text, n in groups.items() for _ in range(n)] + [f"three {i // 3}" for i in range(150)]
    texts += [f"single {i}" for i in range(1600 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = sharding.shard_documents(docs, shards=8).collect()
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(homes.pop("third of all")) == 3
    assert {text: len(h) for text, h in homes.items() if len(h) > 1} == {}
    assert sorted((r.shard, r.slot) for r in rows) == [(k, slot) for k in range(8) for slot in range(200)]


def test_pipeline_keeps_documents_without_an_id_of_their_own(spark, tmp_path):
    """Made-up words: five texts lack an id or share one, one row is there twice, and two texts have no letters."""
    rng = np.random.default_rng(6)
    text = lambda: " ".join(bytes(rng.integers(97, 123, 6, dtype=np.uint8)).decode() for _ in range(80))
    rows = [(i, text()) for i in (None, None, None, 7, 7, 8, 9)]
    rows += [rows[5], (None, "12 % !!"), (9, "34 % !!")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encode = tokens.Encoder(common.tokenizer_file(tokens.BYTE_LEVEL))
    want = [(str(i), [*encode(t).tolist(), packing.SEPARATOR]) for i, t in rows[:7]]
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in packed) == sorted(want)
