"""Near-duplicate vectors by hierarchical navigable small-world graphs, one per shard.

Equal vectors are compared once.  The distinct ones are dealt into shards, each
task builds the graph of its shard, and every vector is looked up in every
shard.  First come some that are also compared with the whole shard: the beam
widens until the graph finds nearly all of their links.  A later look-up whose
beam comes back full of links may have missed some, so it is repeated with a
wider one.  A link that only one end has found counts for both, and cosines
close to the threshold are computed anew in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import common

SHARDS = 8
# More vectors than this in a shard, and there are more shards.
SHARD_ROWS = 1 << 17
NEIGHBOURS = 12
BEAM = 48
# One node in so many also stands on the next level; the top level has at most TOP and is scanned.
STEP, TOP = 16, 1024
QUERY_BLOCK = 1024
# Vectors compared with each whole shard, at most one in sixteen, and the share of their links the graph must find.
AUDITS, AUDIT_RECALL = 1024, 0.99
# Cosines held at a time.
ROOM = 1 << 22


def best_of(ids: np.ndarray, near: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` nearest of each row, nearest first."""
    if ids.shape[1] > keep:
        part = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
        ids, near = np.take_along_axis(ids, part, 1), np.take_along_axis(near, part, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)


def cosines(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Of every query with each of its own candidates."""
    return np.matmul(candidates, queries[:, :, None])[:, :, 0]


class SmallWorld:
    """A layered proximity graph over unit vectors, searched for many queries at a time."""

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > TOP:
            sizes.append(sizes[-1] // STEP)
        # The first nodes of one order make up every upper level, so levels are nested.
        self.top = order[: sizes[-1]]
        self.levels: list[np.ndarray] = []
        for size in sizes[-2::-1]:
            self._add_level(order[:size])

    def _add_level(self, nodes: np.ndarray) -> None:
        """Links the nodes in growing batches: each finds its neighbours among those already there."""
        graph = np.full((len(self.vectors), 2 * NEIGHBOURS), -1, dtype=np.int64)
        done = min(len(nodes), TOP // 2)
        near = self.vectors[nodes[:done]] @ self.vectors[nodes[:done]].T
        np.fill_diagonal(near, -2)
        self._link(graph, nodes[:done], *best_of(np.tile(nodes[:done], (done, 1)), near, 2 * BEAM))
        while done < len(nodes):
            new = nodes[done : done + min(done, QUERY_BLOCK)]
            entry = self._entries(self.vectors[new], within=nodes[:done])
            ids, near = self._walk(graph, self.vectors[new], entry, BEAM)
            fellow = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(fellow, -2)
            ids = np.concatenate([ids, np.tile(new, (len(new), 1))], axis=1)
            self._link(graph, new, *best_of(ids, np.concatenate([near, fellow], axis=1), 2 * BEAM))
            done += len(new)
        self.levels.append(graph)

    def _entries(self, queries: np.ndarray, within: np.ndarray | None = None) -> np.ndarray:
        """Nodes to start from: the nearest of the top level, then down through the finished levels."""
        top = self.top if within is None else self.top[: len(within)]
        ids, _ = best_of(np.tile(top, (len(queries), 1)), queries @ self.vectors[top].T, 4)
        for graph in self.levels:
            ids = self._walk(graph, queries, ids, 8)[0][:, :4]
        return ids

    def _link(self, graph: np.ndarray, nodes: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
        """Links nodes to chosen candidates, and those back to the nodes."""
        graph[nodes] = self._choose(ids, near, NEIGHBOURS)
        source, target = np.repeat(nodes, NEIGHBOURS), graph[nodes][:, :NEIGHBOURS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        # Backward links in rounds of one for each target, so that a batch can't overwrite its own.
        first = np.searchsorted(target, target)
        nth = np.arange(len(target)) - first
        hosts, counts = np.unique(target, return_counts=True)
        extra = np.full((len(hosts), counts.max(initial=0)), -1, dtype=np.int64)
        extra[np.searchsorted(hosts, target), nth] = source
        for k in range(0, len(hosts), QUERY_BLOCK):
            host = hosts[k : k + QUERY_BLOCK]
            ids = np.concatenate([graph[host], extra[k : k + QUERY_BLOCK]], axis=1)
            near = cosines(self.vectors[ids], self.vectors[host])
            near[ids < 0] = -3
            ids, near = best_of(ids, near, min(ids.shape[1], 2 * BEAM))
            near[:, 1:][ids[:, 1:] == ids[:, :-1]] = -3
            graph[host] = self._choose(ids, near, 2 * NEIGHBOURS)

    def _choose(self, ids: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """Neighbours in different directions first, then the nearest others, padded with -1.

        A candidate nearer to one already chosen than to the node itself lies
        in a direction that is covered; without this rule a dense cluster would
        link only to itself and never be found from outside.
        """
        among = np.matmul(self.vectors[ids], self.vectors[ids].transpose(0, 2, 1))
        chosen = np.zeros(ids.shape, dtype=bool)
        for k in range(ids.shape[1]):
            covered = (chosen[:, :k] & (among[:, k, :k] > near[:, k : k + 1])).any(axis=1)
            chosen[:, k] = ~covered & (near[:, k] > -2) & (chosen.sum(axis=1) < max(1, keep // 2))
        rank = np.where(chosen, near + 10, near)
        ids, rank = best_of(ids, rank, min(keep, ids.shape[1]))
        out = np.full((len(ids), 2 * NEIGHBOURS), -1, dtype=np.int64)
        out[:, : ids.shape[1]] = np.where(rank > -2, ids, -1)
        return out

    def _walk(self, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search from the entries: the beam's ids (-1 where short) and cosines, nearest first."""
        n, expand = len(queries), 4
        seen = np.zeros((n, len(self.vectors) + 1), dtype=bool)
        rows = np.arange(n)[:, None]
        near = cosines(self.vectors[entry], queries)
        near[entry < 0] = -3
        seen[rows, entry] = True
        pad = max(0, beam - entry.shape[1])
        ids = np.pad(entry, ((0, 0), (0, pad)), constant_values=-1)
        near = np.pad(near, ((0, 0), (0, pad)), constant_values=-3)
        ids, near = best_of(ids, near, beam)
        opened = ids < 0
        live = np.arange(n)
        while len(live):
            waiting = np.where(opened[live], -4, near[live])
            pick = np.argpartition(-waiting, min(expand, beam) - 1, axis=1)[:, :expand]
            usable = np.take_along_axis(waiting, pick, 1) > -4
            some = usable.any(axis=1)
            live, pick, usable = live[some], pick[some], usable[some]
            if not len(live):
                break
            opened[live[:, None], pick] = True
            found = np.where(usable[:, :, None], graph[ids[live[:, None], pick]], -1).reshape(len(live), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[live[:, None], found]] = -1
            seen[live[:, None], found] = True
            cosine = cosines(self.vectors[found], queries[live])
            cosine[found < 0] = -3
            all_ids = np.concatenate([ids[live], found], axis=1)
            all_near = np.concatenate([near[live], cosine], axis=1)
            all_open = np.concatenate([opened[live], found < 0], axis=1)
            part = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[live], near[live] = np.take_along_axis(all_ids, part, 1), np.take_along_axis(all_near, part, 1)
            opened[live] = np.take_along_axis(all_open, part, 1)
        return best_of(np.where(near > -3, ids, -1), near, beam)

    def reach(self, beam: int) -> int:
        """How many nodes a search returns: all, if so wide a beam would meet most of them anyway."""
        return beam if self.levels and 2 * NEIGHBOURS * beam < len(self.vectors) else len(self.vectors)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes of every query, nearest first; or all nodes in their own order."""
        if self.reach(beam) == len(self.vectors):
            return np.broadcast_to(np.arange(len(self.vectors)), (len(queries), len(self.vectors))), queries @ self.vectors.T
        entry = self._entries(queries) if len(self.levels) == 1 else self._descend(queries)
        return self._walk(self.levels[-1], queries, entry, beam)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        ids, _ = best_of(np.tile(self.top, (len(queries), 1)), queries @ self.vectors[self.top].T, 4)
        for graph in self.levels[:-1]:
            ids = self._walk(graph, queries, ids, 8)[0][:, :4]
        return ids


Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_links(world: SmallWorld, queries: np.ndarray, least: float, beam: int) -> Iterator[Links]:
    """Queries, nodes and cosines of ``least`` or more, in parts of bounded size; a query's links come together."""
    left = np.arange(len(queries))
    while len(left):
        full, step = [], max(1, ROOM // world.reach(beam))
        for k in range(0, len(left), step):
            part = left[k : k + step]
            ids, near = world.search(queries[part], beam)
            more = (near[:, -1] >= least) & (ids.shape[1] < len(world.vectors))
            row, place = np.nonzero((near >= least) & ~more[:, None])
            yield part[row], ids[row, place], near[row, place]
            full.append(part[more])
        left, beam = np.concatenate(full), beam * 2


def audited_beam(world: SmallWorld, queries: np.ndarray, least: float, beam: int, own: int = 0) -> int:
    """``beam``, or a wider one, by which the graph finds nearly all links of the queries.

    ``own`` of the queries are nodes themselves; that these find themselves proves nothing.
    """
    found = lambda width: sum(len(rows) for rows, _, _ in find_links(world, queries, least, width)) - own
    wanted = AUDIT_RECALL * found(len(world.vectors))
    while world.reach(beam) < len(world.vectors) and found(beam) < wanted:
        beam *= 2
    return beam


class Forest:
    """Keeps only links that join what was apart: as many as connect the same ids."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.setdefault(x, x)) != x:
            self.parent[x] = x = self.parent[up]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b


def link_vectors(
    vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Near-duplicate groups of vectors: ``vec_id, n_links, component_id, kept``, one row per input row.

    Vectors with a cosine of ``least`` or more are linked.  ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the row that bears it.  Vectors
    that are null, empty, zero or hold a null or non-finite component link with
    nothing, and neither do vectors of different length.  Ids are whole
    numbers.  Rows repeating an id and vector count as links of each other, and
    an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.forall("v", finite) & F.exists("v", lambda x: x != 0), F.lit(False))
    rows = common.materialize(rows.withColumn("v", F.when(sound, F.col("v"))))
    classes = common.materialize(
        rows.where("v IS NOT NULL").groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    n = classes.count()
    shards = max(SHARDS, -(-n // SHARD_ROWS))
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    size = F.size("v").alias("size")
    audited = F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(1 << 40)) < int(min(1 / 16, AUDITS / max(1, n)) * (1 << 40))
    dealt = classes.select("id", "copies", "v", size, own.alias("shard"), F.lit(0).alias("role")).union(
        classes.select("id", "copies", "v", size, every.alias("shard"), F.when(audited, 1).otherwise(2).alias("role"))
    )

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's own vectors come first and become its graph; then all vectors are looked up in it."""
        for _, blocks in groupby(_blocks(batches), key=lambda block: block[0][:2]):
            yield from _look_up_shard(blocks, least)

    found = common.materialize(
        dealt.repartitionById(shards, "shard")
        .sortWithinPartitions("size", "shard", "role", "id")
        .mapInArrow(look_up, "id long, links long, linked_by long, other long")
    )
    # A vector's links are found by itself and by the vectors at their other ends.
    links = found.groupBy("id").agg(F.greatest(F.sum("links"), F.sum("linked_by")).alias("links"))
    components = common.connected_components(found.where("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    of_class = (
        classes.join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(of_class, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"),
    )


Block = tuple[tuple[int, int, int], np.ndarray, np.ndarray, np.ndarray]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Rows in blocks of one vector size, shard and role: key, ids, copies, unit vectors."""
    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in ("size", "shard", "role")], axis=1)
        cuts = np.flatnonzero(np.any(np.diff(key, axis=0) != 0, axis=1)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(key)]):
            for at in range(a, b, QUERY_BLOCK):
                part = batch.slice(at, min(QUERY_BLOCK, b - at))
                v = part.column("v").flatten().to_numpy().reshape(part.num_rows, -1)
                # Scaled first, so that no square over- or underflows.
                v = v / np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                yield tuple(key[a].tolist()), part.column("id").to_numpy(), part.column("copies").to_numpy(), v


def _look_up_shard(blocks: Iterator[Block], least: float) -> Iterator[pa.RecordBatch]:
    own, world, beam, forest = [], None, BEAM, Forest()
    for (_, _, role), ids, copies, v in blocks:
        if role == 0:
            own.append((ids, copies, v))
            continue
        if not own:
            continue
        if world is None:
            own_ids, own_copies, exact = map(np.concatenate, zip(*own))
            world = SmallWorld(exact.astype(np.float32))
            # Of every node, one that is linked to it over any number of links.
            known, linked_by = np.arange(len(own_ids)), np.zeros(len(own_ids))
        queries = v.astype(np.float32)
        if role == 1:
            beam = audited_beam(world, queries, least, beam, np.isin(ids, own_ids).sum())
        links, joined = np.zeros(len(ids)), []
        for rows, nodes, near in find_links(world, queries, least - 1e-5, len(own_ids) if role == 1 else beam):
            sure = ids[rows] != own_ids[nodes]
            # The graph works in single precision.
            close = np.flatnonzero(near < least + 1e-5)
            for k in np.array_split(close, 1 + len(close) // QUERY_BLOCK):
                sure[k] &= np.einsum("kd,kd->k", v[rows[k]], exact[nodes[k]]) >= least
            rows, nodes = rows[sure], nodes[sure]
            if not len(rows):
                continue
            links += np.bincount(rows, weights=own_copies[nodes], minlength=len(ids))
            linked_by += np.bincount(nodes, weights=copies[rows], minlength=len(own_ids))
            # One link for each known group that a vector touches joins as much as all its links.
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(known[nodes], first), np.diff(first, append=len(rows)))
            apart = known[nodes] != lowest
            ends = np.concatenate([rows[first], rows[apart]]), np.concatenate([lowest[first], known[nodes[apart]]])
            np.minimum.at(known, nodes, lowest)
            joined += [(a, b) for a, b in zip(ids[ends[0]].tolist(), own_ids[ends[1]].tolist()) if forest.join(a, b)]
        some = np.flatnonzero(links)
        yield _found(ids[some], links=links[some])
        yield _found(np.array([a for a, _ in joined], np.int64), other=np.array([b for _, b in joined], np.int64))
    if world is not None:
        yield _found(own_ids, linked_by=linked_by)


def _found(ids: np.ndarray, **column: np.ndarray) -> pa.RecordBatch:
    """A batch of ids with one of the other columns, the rest being null."""
    empty = pa.nulls(len(ids), pa.int64())
    columns = {name: pa.array(values.astype(np.int64)) for name, values in column.items()}
    names = ["id", "links", "linked_by", "other"]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(columns.get(c, empty) for c in names[1:])], names)


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return link_vectors(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"), least=0.9)
