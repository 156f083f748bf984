"""Find the nearest vectors of many queries with vantage-point trees.

Vectors are dealt over shards, each with a tree of its own: a vantage point splits
its vectors into a nearer and a farther half, and so on down to small leaves. By
the triangle inequality a search may skip a half that can't hold anything nearer
than what it has found. A pruning factor above one skips more and may miss
neighbours; factor one is exact. Queries visit every shard in blocks, and the best
of all shards are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.frames import partitions_for

LEAF = 128
SHARD_VECTORS = 8_192
BLOCK_QUERIES = 1_024


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distance of every query to every vector, in double precision."""
    out = np.zeros((len(queries), len(vectors)))
    for k in range(queries.shape[1]):
        out += (queries[:, k, None] - vectors[None, :, k]) ** 2
    return np.sqrt(out)


class VantagePointTree:
    """A tree over the rows of a matrix; answers many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        to_first = distances(self.vectors[rows[:1]], self.vectors[rows])[0]
        vantage = rows[np.argmax(to_first)]  # one at the edge splits best
        away = distances(self.vectors[vantage][None], self.vectors[rows])[0]
        radius = float(np.median(away))
        near = away < radius
        if not near.any():  # half of them or more stand at one distance
            return rows if away.max() == radius else self._halves(vantage, rows, away, away <= radius)
        return self._halves(vantage, rows, away, near)

    def _halves(self, vantage: int, rows: np.ndarray, away: np.ndarray, near: np.ndarray):
        inner, outer = away[near], away[~near]
        bounds = (inner.min(), inner.max(), outer.min(), outer.max())
        return vantage, bounds, self._build(rows[near]), self._build(rows[~near])

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, pruning: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest rows with another id than the query's.

        Nearest first, ties to smaller ids; missing places have an infinite distance.
        """
        best = np.full((len(queries), k), np.inf)
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, asked, least = stack.pop()
            open_ = least * pruning <= best[asked, -1]
            asked = asked[open_]
            if not len(asked):
                continue
            if isinstance(node, np.ndarray):
                found = distances(queries[asked], self.vectors[node])
                found[query_ids[asked, None] == self.ids[node][None]] = np.inf
                found = np.concatenate([best[asked], found], 1)
                found_ids = np.broadcast_to(self.ids[node], (len(asked), len(node)))
                found_ids = np.concatenate([best_ids[asked], found_ids], 1)
                order = np.lexsort((found_ids, found))[:, :k]
                best[asked] = np.take_along_axis(found, order, 1)
                best_ids[asked] = np.take_along_axis(found_ids, order, 1)
                continue
            vantage, (a, b, c, d), inner, outer = node
            away = distances(queries[asked], self.vectors[vantage][None])[:, 0]
            to_inner = np.maximum(0, np.maximum(a - away, away - b)) * (1 - 1e-12)
            to_outer = np.maximum(0, np.maximum(c - away, away - d)) * (1 - 1e-12)
            first = to_inner <= to_outer
            # The last pushed is searched first: each query's nearer half before its other.
            stack += [
                (inner, asked[~first], to_inner[~first]),
                (outer, asked[first], to_outer[first]),
                (outer, asked[~first], to_outer[~first]),
                (inner, asked[first], to_inner[first]),
            ]
        return best_ids, best


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) whose vector has only finite components, not all of them 0."""
    vector = F.col("embedding").cast("array<double>")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return table.select(F.col("vec_id").cast("long"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", sound)
        & F.exists("embedding", lambda x: x != 0)
    )


def nearest_vectors(
    candidates: DataFrame, queries: DataFrame, k: int = 10, pruning: float = 1.0
) -> DataFrame:
    """The ``k`` nearest candidates of each query (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the distance. A query's own
    id is no candidate of it. Vectors of another length than the query's aren't
    either, nor are unusable ones. Of repeated rows with one id, the nearest counts.
    """
    candidates, queries = usable_vectors(candidates), usable_vectors(queries)
    shards = partitions_for(candidates.count(), SHARD_VECTORS)
    blocks = partitions_for(queries.count(), BLOCK_QUERIES)

    def dealt(table: DataFrame, parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(parts))
        return table.withColumn("part", part).withColumn("size", F.size("embedding"))

    def gather(batch: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(batch.embedding.to_list())
        row = [batch.part[0], batch["size"][0], batch.vec_id.to_list(), vectors.tobytes()]
        return pd.DataFrame([row], columns=["part", "size", "ids", "vectors"])

    packed = "part long, size int, ids array<long>, vectors binary"
    trees = dealt(candidates, shards).groupBy("part", "size").applyInPandas(gather, packed)
    asked = dealt(queries, blocks).groupBy("part", "size").applyInPandas(gather, packed)
    asked = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("part"),
        "size",
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, tree = None, None
        for batch in batches:
            for row in batch.itertuples():
                if key != (row.part, row.size):
                    key = row.part, row.size
                    ids = np.array(row.ids, np.int64)
                    vectors = np.frombuffer(row.vectors).reshape(len(ids), -1)
                    tree = VantagePointTree(ids, vectors)
                query_ids = np.array(row.query_ids, np.int64)
                queries = np.frombuffer(row.queries).reshape(len(query_ids), -1)
                found, away = tree.search(query_ids, queries, k, pruning)
                out = pd.DataFrame({
                    "query_id": np.repeat(query_ids, k), "vec_id": found.ravel(), "score": away.ravel()
                })
                yield out[np.isfinite(out.score)]

    pairs = trees.join(asked, ["part", "size"]).sortWithinPartitions("part", "size")
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_of_every_hundredth(embeddings: DataFrame) -> DataFrame:
    """The ten nearest vectors of each whose id is divisible by 100, exactly."""
    return nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 100 == 0))
