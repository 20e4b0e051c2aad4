"""Approximate nearest neighbours over sharded, pruned proximity graphs.

Each shard of vectors gets a directed graph. New vectors search it greedily, and of
the vectors met on the way they keep diverse neighbours: one is dropped if a kept
one is clearly nearer to it than the new vector is. A query walks every shard's
graph with a beam of best candidates; the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import ready, stored
from ledgerline.llm.embedding_dedup import usable

#: Neighbours of a vector, width of the beam, and how much nearer is clearly nearer.
DEGREE, BEAM, SLACK = 24, 48, 1.2
#: Vectors of a table that has one shard, and the most that a shard may hold in a task's memory.
ONE_SHARD, MOST = 300, 100_000
#: Queries that one task walks through a shard's graph; each such block of queries gets its own copy of the index.
QUERIES = 50_000


class Graph:
    """Distinct vectors of one shard with their outgoing edges; -1 fills up short lists."""

    def __init__(self, x: np.ndarray, edges: np.ndarray, starts: np.ndarray) -> None:
        self.x, self.edges, self.starts = x, edges, starts
        self.norm = (x * x).sum(1)

    def _distance(self, q: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Squared distance of each query to its row of nodes."""
        return self.norm[node] - 2 * np.einsum("qnd,qd->qn", self.x[node], q) + (q * q).sum(1)[:, None]

    def search(self, q: np.ndarray, width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for each query, nearest first, and all nodes it went through."""
        width = max(width, len(self.starts))
        node = np.full((len(q), width), -1)
        far = np.full((len(q), width), np.inf, np.float32)
        node[:, : len(self.starts)] = self.starts
        far[:, : len(self.starts)] = self._distance(q, node[:, : len(self.starts)])
        done, path = np.zeros((len(q), width), bool), []
        while True:
            waiting = np.where(done, np.inf, far)
            best = waiting.argmin(1)
            rows = np.flatnonzero(waiting[np.arange(len(q)), best] < np.inf)
            if not len(rows):
                break
            done[rows, best[rows]] = True
            at = np.full(len(q), -1)
            at[rows] = node[rows, best[rows]]
            path.append(at)
            new = self.edges[at[rows]]
            distance = self._distance(q[rows], new).astype(np.float32)
            distance[(new < 0) | (new[:, :, None] == node[rows][:, None]).any(2)] = np.inf
            all_far = np.concatenate([far[rows], distance], 1)
            order = np.argsort(all_far, 1, kind="stable")[:, :width]
            far[rows] = np.take_along_axis(all_far, order, 1)
            node[rows] = np.take_along_axis(np.concatenate([node[rows], new], 1), order, 1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], np.zeros(new.shape, bool)], 1), order, 1)
            node[np.isinf(far)] = -1
        return node, np.stack(path, 1) if path else node[:, :0]

    def prune(self, own: np.ndarray, among: np.ndarray) -> None:
        """Choose diverse edges for nodes among candidates; -1 and repeats are passed over."""
        for part in range(0, len(own), 256):
            node, near = own[part:part + 256], np.sort(among[part:part + 256], 1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[near == node[:, None]] = -1
            far = np.where(near < 0, np.inf, self._distance(self.x[node], near))
            order = np.argsort(far, 1, kind="stable")
            near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
            edges, rows = np.full((len(node), DEGREE), -1), np.arange(len(node))
            for k in range(DEGREE):
                best = far.argmin(1)
                live = far[rows, best] < np.inf
                if not live.any():
                    break
                chosen = near[rows, best]
                edges[live, k] = chosen[live]
                apart = self._distance(self.x[chosen], near)
                far[(SLACK**2 * apart <= far) | (near == chosen[:, None])] = np.inf
            self.edges[node] = edges


def build(x: np.ndarray) -> Graph:
    """Insert the vectors in random order, in batches that double in size."""
    n = len(x)
    middle = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    graph = Graph(x.astype(np.float32), np.full((n, DEGREE), -1), np.array([middle]))
    order = np.random.default_rng(n).permutation(np.delete(np.arange(n), middle))
    at, size = 0, 1
    while at < len(order):
        new = order[at:at + size]
        found, path = graph.search(graph.x[new])
        graph.prune(new, np.concatenate([found, path], 1))
        to = graph.edges[new]
        back, source = to[to >= 0], np.repeat(new, (to >= 0).sum(1))
        by = np.argsort(back, kind="stable")
        back, source = back[by], source[by]
        nodes, first, count = np.unique(back, return_index=True, return_counts=True)
        more = np.full((len(nodes), count.max()), -1)
        more[np.repeat(np.arange(len(nodes)), count), np.arange(len(back)) - np.repeat(first, count)] = source
        graph.prune(nodes, np.concatenate([graph.edges[nodes], more], 1))
        at, size = at + size, min(2 * size, 512)
    _connect(graph)
    return graph


def _connect(graph: Graph) -> None:
    """Add starting points until a walk can reach every node."""
    reached, front = np.zeros(len(graph.x), bool), graph.starts
    while True:
        while len(front):
            reached[front] = True
            front = np.unique(graph.edges[front])
            front = front[(front >= 0) & ~reached[front]]
        left = np.flatnonzero(~reached)
        if not len(left):
            return
        front = left[:1]
        graph.starts = np.append(graph.starts, front)


def shard_count(vectors: int) -> int:
    """Shards for so many vectors: four times the vectors make twice the shards.

    Every query walks every shard, and a walk hardly gets longer as a shard grows, so
    larger shards keep the number of walks down. Beyond ``MOST`` vectors a shard, their
    number grows with the table.
    """
    return max(1, round((vectors / ONE_SHARD) ** 0.5), -(-vectors // MOST))


def build_index(vectors: DataFrame) -> DataFrame:
    """Graphs over all usable vectors: shard, vec_id, embedding, node, edges, start.

    Equal vectors of a shard share one node. Rows of one shard make up its graph.
    """
    ready(vectors.sparkSession)
    own = stored(usable(vectors), "vectors")
    shards = shard_count(own.count())

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        x, node = np.unique(np.array(rows["embedding"].tolist()), axis=0, return_inverse=True)
        graph, node = build(x), node.reshape(-1)
        return rows.assign(node=node, edges=list(graph.edges[node].astype(np.int32)), start=np.isin(node, graph.starts))

    return stored(own.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).groupBy("shard")
                  .applyInPandas(index, "shard int, vec_id long, embedding array<double>, node int, edges array<int>, start boolean"),
                  "vector-index")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest found for each query vector: query_id, rank, vec_id, score.

    The score is the Euclidean distance in double precision. A vector is not its
    own neighbour; ties go to the smaller vec_id. Queries with null, zero or
    non-finite vectors get no answer.
    """
    asked = stored(usable(queries), "queries")
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .crossJoin(F.broadcast(index.select(F.col("shard").alias("to")).distinct())))
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def walk(own: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        if own.empty or ask.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values(["node", "vec_id"])
        node, vec, x = own["node"].to_numpy(), own["vec_id"].to_numpy(), np.array(own["embedding"].tolist())
        first = np.flatnonzero(np.diff(node, prepend=-1))
        ends = np.append(first[1:], len(node))
        graph = Graph(x[first].astype(np.float32), np.array(own["edges"].iloc[first].tolist()),
                      np.flatnonzero(own["start"].to_numpy()[first]))
        out = []
        for part in range(0, len(ask), 500):
            some = ask.iloc[part:part + 500]
            q = np.array(some["embedding"].tolist())
            found, _ = graph.search(q.astype(np.float32))
            for own_id, vector, nodes in zip(some["vec_id"], q, found):
                # Copies of one vector are equally near, so its k + 1 smallest ids are enough.
                rows = np.concatenate([np.arange(first[j], min(ends[j], first[j] + k + 1)) for j in nodes[nodes >= 0]])
                rows = rows[vec[rows] != own_id]
                score = np.sqrt(((x[rows] - vector) ** 2).sum(1))
                best = np.lexsort((vec[rows], score))[:k]
                out.append(pd.DataFrame({"query_id": own_id, "vec_id": vec[rows[best]], "score": score[best]}))
        return pd.concat(out)

    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("to", "block")).applyInPandas(
        walk, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
