"""Vector groups against all pairs, token totals under repeated and revised batches, and the whole pipeline."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtide.llm import common, token_totals, vectors


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(700, 16))
    data = np.concatenate([centres, centres[:200] + rng.normal(size=(200, 16)) * 0.1, centres[:1] + rng.normal(size=(150, 16)) * 0.05])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    # Made-up faults: none of these may link, and the repeated vector must.
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], rows[5][1], rows[5][1]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, copies int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.link_vectors(frame).collect()}
    sound = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i < 2000 or i > 2006}
    ids, unit = np.array(list(sound)), np.stack(list(sound.values()))
    near = unit @ unit.T >= 0.9
    label = ids.copy()
    while (new := np.where(near, label, 9999).min(axis=1)).tolist() != label.tolist():
        label = new
    want = {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
    want |= {2000 + i: (0, 2000 + i, True) for i in range(7)}
    assert got == want


def test_links_through_graphs_match_all_pairs(spark):
    """Enough vectors that every shard is searched by its graph: pairs, small groups and one group of hundreds."""
    rng = np.random.default_rng(4)
    alone = rng.normal(size=(10000, 24))
    near = lambda x, spread: x + rng.normal(size=x.shape) * spread
    data = np.concatenate([alone, near(alone[:1500], 0.2), near(alone[:300], 0.3), near(np.tile(alone[-1], (600, 1)), 0.15)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = sorted(vectors.link_vectors(frame.repartition(7)).collect())
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    wanted = linked.sum(axis=1) - 1
    assert len(got) == len(data)
    assert np.mean(np.array([r.n_links for r in got]) == wanted) > 0.999
    label = np.arange(len(data))
    while (new := np.where(linked, label, len(data)).min(axis=1)).tolist() != label.tolist():
        label = new
    assert np.mean(np.array([r.component_id for r in got]) == label) > 0.999


def test_link_found_from_one_end_counts_for_both(monkeypatch):
    """The second vector is made to find nothing itself."""
    found = vectors.find_links

    def half_blind(world, queries, least, beam):
        for rows, nodes, near in found(world, queries, least, beam):
            seeing = queries[rows, 1] > 0
            yield rows[seeing], nodes[seeing], near[seeing]

    unit = np.array([[1.0, 0.01], [1.0, -0.01]])
    monkeypatch.setattr(vectors, "find_links", half_blind)
    both = np.array([0, 1])
    blocks = [((2, 0, role), both, np.ones(2, np.int64), unit) for role in (0, 2)]
    rows = [r for batch in vectors._look_up_shard(iter(blocks), 0.9) for r in batch.to_pylist()]
    assert [(r["id"], r["links"]) for r in rows if r["links"]] == [(0, 1)]
    assert [(r["id"], r["linked_by"]) for r in rows if r["linked_by"]] == [(1, 1)]


def test_graph_finds_neighbours_over_several_levels():
    data = np.random.default_rng(2).normal(size=(6000, 24)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    world = vectors.SmallWorld(data)
    assert len(world.levels) == 1
    ids, _ = world.search(data[:500], 64)
    true = np.argsort(-(data[:500] @ data.T), axis=1)[:, :5]
    assert np.mean([len({*a} & {*b}) / 5 for a, b in zip(ids.tolist(), true.tolist())]) > 0.9


def test_no_vectors(spark):
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def totals(spark, store):
    return {(r.source, r.lang): (r.documents, r.tokens) for r in token_totals.read_totals(spark, store).collect()}


def test_totals_follow_changes_and_ignore_repeated_batches(spark, tmp_path):
    store = str(tmp_path / "totals")
    frame = lambda rows: token_totals.count_tokens(spark.createDataFrame(rows, "source string, lang string, text string"), "v1")
    assert totals(spark, store) == {}
    first = token_totals.signed_changes(inserted=frame([("a", "en", "one two"), ("a", "en", None), (None, None, "x")]))
    for _ in range(2):
        token_totals.commit_batch(store, "1", first)
        assert totals(spark, store) == {("a", "en"): (2, 2), (None, None): (1, 1)}
    revised = token_totals.signed_changes(inserted=frame([("a", "en", "one two three")]), deleted=frame([("a", "en", "one two"), (None, None, "x")]))
    token_totals.commit_batch(store, "2", revised)
    assert totals(spark, store) == {("a", "en"): (2, 3)}


def test_folded_totals_count_each_batch_once(spark, tmp_path):
    store = str(tmp_path / "totals")
    frame = lambda rows: token_totals.count_tokens(spark.createDataFrame(rows, "source string, lang string, text string"), "v1")
    one, two = (token_totals.signed_changes(inserted=frame([("a", None, text)])) for text in ("one", "one two"))
    token_totals.fold_changes(spark, store)
    for batch, changes, want in (("1", one, (1, 1)), ("2", two, (2, 3)), ("1", one, (2, 3))):
        token_totals.commit_batch(store, batch, changes)
        assert totals(spark, store) == {("a", None): want}
        token_totals.fold_changes(spark, store)
        assert totals(spark, store) == {("a", None): want}
    # Totals without their list of batches, as a fold that failed leaves them, don't count.
    spark.createDataFrame([(1 << 62, "a", None, "v1", 9, 9)], f"version long, {token_totals.CHANGES}").write.mode("append").parquet(f"{store}/totals")
    assert totals(spark, store) == {("a", None): (2, 3)}


def test_totals_of_no_documents(spark, tmp_path):
    none = token_totals.count_tokens(spark.createDataFrame([], "source string, lang string, text string"), "v1")
    token_totals.commit_batch(str(tmp_path / "t"), "1", token_totals.signed_changes(inserted=none))
    assert totals(spark, str(tmp_path / "t")) == {}


def test_half_written_batch_does_not_count(spark, tmp_path):
    store = str(tmp_path / "totals")
    row = ("1", "lost", "a", "en", "v1", 5, 50)
    spark.createDataFrame([row], f"batch string, attempt string, {token_totals.CHANGES}").write.parquet(f"{store}/changes")
    assert totals(spark, store) == {}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in common.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_pipeline_keeps_columns_and_drops_copies(spark, small_dir):
    docs = common.read_documents(spark, small_dir)
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, common.materialize(stage(spark, kept, small_dir))
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= before.count(), name
    assert kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert kept.select(F.lower("text")).distinct().count() == kept.count()
    packed = corpus_pipeline.pack_sequences(spark, kept, small_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, small_dir, stage):
    assert stage(spark, common.read_documents(spark, small_dir).limit(0), small_dir).isEmpty()
