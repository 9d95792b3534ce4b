"""Nearest neighbours by inner product, with a navigable small-world graph for each shard.

Vectors are dealt to shards of bounded size. A shard's graph has levels, each over a random part of
the one below; a node is linked to near nodes that came before it, as if they had been inserted one
by one, in directions that differ. Graphs are flat arrays of neighbours. Queries go to every shard
in blocks, and the shards' nearest are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmeld.session import staged
from gridmeld.sources.tables import read_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 512
LINKS = 16
CANDIDATES = 64
EFFORT = 96  # nodes kept in view during a search


def _spread_links(near: np.ndarray, likeness: np.ndarray, points: np.ndarray, most: int) -> np.ndarray:
    """From each row's candidates, nearest first, keep those nearer to the node than to one kept before."""
    between = np.einsum("bid,bjd->bij", points[near], points[near])
    kept = np.zeros(near.shape, bool)
    valid = np.isfinite(likeness)
    for k in range(near.shape[1]):
        closer = np.where(kept, between[:, :, k], -np.inf).max(axis=1)
        kept[:, k] = valid[:, k] & (likeness[:, k] > closer) & (kept.sum(axis=1) < most)
    # Free places go to the nearest of the rest.
    order = np.argsort(np.where(kept, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.take_along_axis(np.where(valid, near, -1), order, axis=1)
    return np.pad(out, ((0, 0), (0, most - out.shape[1])), constant_values=-1).astype(np.int32)


def _level(points: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Neighbours of ``nodes`` (in order of insertion) as a flat array; -1 fills up."""
    here, n, size = points[nodes], len(nodes), min(CANDIDATES, len(nodes))
    forward = np.full((n, LINKS), -1, np.int32)
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        likeness = here[rows] @ here.T
        likeness[np.arange(n)[None, :] >= rows[:, None]] = -np.inf
        near = np.argpartition(-likeness, size - 1, axis=1)[:, :size]
        value = np.take_along_axis(likeness, near, axis=1)
        order = np.argsort(-value, axis=1, kind="stable")
        forward[rows] = _spread_links(np.take_along_axis(near, order, 1), np.take_along_axis(value, order, 1), here, LINKS)
    source, column = np.nonzero(forward >= 0)
    target = forward[source, column]
    ends = np.concatenate((source, target)), np.concatenate((target, source))
    value = np.einsum("ij,ij->i", here[ends[0]], here[ends[1]])
    order = np.lexsort((ends[1], -value, ends[0]))
    a, b, value = ends[0][order], ends[1][order], value[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    inside = place < CANDIDATES
    near, likeness = np.zeros((n, CANDIDATES), np.int64), np.full((n, CANDIDATES), -np.inf, np.float32)
    near[a[inside], place[inside]], likeness[a[inside], place[inside]] = b[inside], value[inside]
    links = np.concatenate([_spread_links(near[k : k + 256], likeness[k : k + 256], here, most) for k in range(0, n, 256)])
    return np.where(links >= 0, nodes[links], -1).astype(np.int32)


class Graph:
    """A hierarchical small-world graph over some vectors, as one array of neighbours per level."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.levels = levels or []
        if levels is None:
            length = (vectors.astype(float) ** 2).sum(axis=1)
            # One more component makes all lengths equal: then a larger inner product is a smaller distance.
            points = np.column_stack((vectors, np.sqrt(np.maximum(length.max() - length, 0)))).astype(np.float32)
            height = np.floor(-np.log(1 - np.random.default_rng(5).random(len(points))) / math.log(LINKS)).astype(int)
            height[0] = height.max()
            for k in range(height.max() + 1):
                nodes = np.flatnonzero(height >= k)
                links = np.full((len(points), 2 * LINKS), -1, np.int32)
                links[nodes] = _level(points, nodes, 2 * LINKS)
                self.levels.append(links)

    def search(self, query: np.ndarray, effort: int) -> np.ndarray:
        """Nodes of largest inner product with the query, best first. Node 0 is on every level."""
        start = 0
        for links in self.levels[:0:-1]:
            value, moved = self.vectors[start] @ query, True
            while moved:
                near = links[start][links[start] >= 0]
                likeness = self.vectors[near] @ query
                moved = len(near) > 0 and likeness.max() > value
                if moved:
                    start, value = int(near[likeness.argmax()]), likeness.max()
        seen = np.zeros(len(self.vectors), bool)
        seen[start] = True
        value = float(self.vectors[start] @ query)
        ahead, best = [(-value, start)], [(value, start)]
        while ahead:
            value, node = heapq.heappop(ahead)
            if len(best) >= effort and -value < best[0][0]:
                break
            near = self.levels[0][node]
            near = near[near >= 0]
            near = near[~seen[near]]
            seen[near] = True
            for value, node in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < effort or value > best[0][0]:
                    heapq.heappush(ahead, (-value, node))
                    heapq.heappush(best, (value, node))
                    if len(best) > effort:
                        heapq.heappop(best)
        return np.array([node for _, node in sorted(best, reverse=True)], np.int64)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["vector"]).astype("<f4")
    graph = Graph(vectors)
    return pd.DataFrame({
        "shard": rows["shard"].iloc[:1], "size": len(vectors), "ids": [rows["ids"].tolist()],
        "vectors": [vectors.tobytes()], "links": [[x.astype("<i4").tobytes() for x in graph.levels]],
    })


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, effort: int = EFFORT) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. A row is never its own neighbour, but a copy of it with
    another id may be. Null, empty and zero vectors, and those with a null or non-finite component,
    take no part; vectors only meet others of their length. Repeated rows count once. Equal vectors
    are one node of the graph, which keeps their ``k + 1`` smallest ids.
    """
    vector = F.col("embedding").cast("array<float>")
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = lambda df: df.select("vec_id", vector.alias("vector")).where(usable & F.exists("vector", lambda x: x != 0)).distinct()
    same = Window.partitionBy("vector").orderBy("vec_id")
    nodes = rows(vectors).withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    nodes = staged(nodes.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    n_shards = max(1, math.ceil(nodes.count() / SHARD_VECTORS))
    number = F.struct(F.size("vector").alias("length"), F.pmod(F.xxhash64("vector"), F.lit(n_shards)).alias("number"))
    graphs = staged(
        nodes.withColumn("shard", F.to_json(number)).groupBy("shard").applyInPandas(
            _build, "shard string, size int, ids array<array<long>>, vectors binary, links array<binary>"
        ),
        "vector-graphs",
    )
    asked = rows(queries).withColumnRenamed("vec_id", "query_id")
    n_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    blocks = (
        asked.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .select(F.to_json(F.struct("length", F.col("number").cast("long").alias("number"))).alias("shard"), "block", "queries")
    )

    def search(batches):
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.vectors, "<f4").reshape(row.size, -1)
                graph = Graph(points, [np.frombuffer(x, "<i4").reshape(row.size, -1) for x in row.links])
                out = []
                for query in row.queries:
                    asked = np.asarray(query["vector"], np.float32)
                    found = graph.search(asked, max(effort, k + 1))
                    exact = points[found].astype(float) @ asked.astype(float)
                    near = sorted((-s, i) for s, n in zip(exact, found) for i in row.ids[n] if i != query["query_id"])[:k]
                    out += [(query["query_id"], i, -s) for s, i in near]
                yield pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = blocks.repartition("shard", "block").join(graphs, "shard").mapInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
