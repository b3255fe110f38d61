"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards of about ``shard_rows`` rows. A task builds the ball tree of its
shard and answers a block of queries by branch and bound: a ball with centre c and radius r
holds no score above q.c + r|q|, so nodes are visited from the highest bound down until the
bound falls below the k-th score found. Every query first searches one shard; the k-th score
from there is then shared with all other shards, which start from it and skip most nodes.

Vectors that are null, empty, or hold null or non-finite components take no part; vectors of
different length are never compared. Scores are exact as long as they fit 64 bits. Of equal vectors only the k + 1 smallest ids can be
among a result, so only these are kept. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.llm.shared import stored

LEAF = 64


def fixed_point(vector: Column, scale: int = 1024) -> Column:
    """Components times ``scale``, rounded down; null for vectors that take no part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class BallTree:
    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.ids, self.largest = ids.copy(), float(np.abs(vectors).max(initial=0))
        self.vectors, place = vectors.astype(np.float64), np.arange(len(ids))
        self.nodes: list[tuple[np.ndarray, float, int, int, int, int]] = []  # centre, radius, rows from, to, children
        waiting = [(0, len(ids), None, 0)]
        while waiting:
            start, end, parent, side = waiting.pop()
            own = self.vectors[start:end]
            centre = own.mean(0)
            away = np.sqrt(((own - centre) ** 2).sum(1))
            node = len(self.nodes)
            self.nodes.append([centre, float(away.max()), start, end, -1, -1])
            if parent is not None:
                self.nodes[parent][4 + side] = node
            if end - start > LEAF:
                one = own[away.argmax()]
                other = own[((own - one) ** 2).sum(1).argmax()]
                order = np.argsort(own @ (other - one), kind="stable")
                self.vectors[start:end], self.ids[start:end] = own[order], self.ids[start:end][order]
                place[start:end] = place[start:end][order]
                middle = (start + end) // 2
                waiting += [(start, middle, node, 0), (middle, end, node, 1)]
        self.whole = vectors[place]

    def search(self, query: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, -id) of at least ``least``, without the query's own id."""
        near = query.astype(np.float64)
        length = float(np.sqrt(near @ near))
        # Doubles hold every sum of products below 2^53 exactly and are faster than whole numbers.
        exact = len(query) * self.largest * float(np.abs(near).max()) < 2**53
        rows, asked = (self.vectors, near) if exact else (self.whole, query)
        slack = 1e-11 * len(query) ** 0.5 * self.largest * length + 1e-6
        bound = lambda n: float(self.nodes[n][0] @ near) + self.nodes[n][1] * length * (1 + 1e-9) + slack
        best: list[tuple[int, int]] = []
        queue = [(-bound(0), 0)]
        while queue and -queue[0][0] >= least:
            _, node = heapq.heappop(queue)
            _, _, start, end, left, right = self.nodes[node]
            if left >= 0:
                for child in (left, right):
                    if (b := bound(child)) >= least:
                        heapq.heappush(queue, (-b, child))
                continue
            scores = rows[start:end] @ asked
            for i in np.flatnonzero(scores >= least):
                if (vec := int(self.ids[start + i])) != own:
                    found = (int(scores[i]), -vec)
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return flat.reshape(len(column), -1)


def top_k(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: int = 1024,
    shard_rows: int = 20_000,
    query_rows: int = 2_000,
) -> DataFrame:
    """(query_id, rank, key, score): for each row that ``queries`` selects, its ``k`` best
    other rows by the inner product of the fixed-point vectors."""
    usable = stored(
        vectors.select(F.col(key).cast("long").alias("id"), queries.alias("asks"), fixed_point(F.col(vector), scale).alias("v")).where("v IS NOT NULL"),
        "vectors",
    )
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = rows // shard_rows + 1, asked // query_rows + 1
    alike = Window.partitionBy("v").orderBy("id")
    dealt = usable.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1).select(
        "id", "v", F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")
    )
    asks = usable.where("asks").select(
        F.col("id").alias("own"),
        F.col("v").alias("query"),
        F.size("v").alias("dims"),
        F.pmod(F.xxhash64("id"), F.lit(shards)).alias("home"),
        F.pmod(F.hash("id"), F.lit(blocks)).cast("int").alias("block"),
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(shard) and len(block):
            tree = BallTree(matrix(shard["v"]), shard["id"].to_numpy())
            for own, query, least in zip(block["own"].to_pylist(), matrix(block["query"]), block["least"].to_pylist()):
                for score, vec in tree.search(query, own, k, -np.inf if least is None else least):
                    out["query_id"].append(own)
                    out["id"].append(-vec)
                    out["score"].append(score)
        return pa.table({n: pa.array(v, pa.int64()) for n, v in out.items()})

    spread = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))))
    keys = ("dims", "shard", "block")

    def searched(asked: DataFrame) -> DataFrame:
        return spread.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")

    first = stored(searched(asks.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long"))), "nearest")
    reached = first.groupBy(F.col("query_id").alias("own")).agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    shared = asks.join(reached, "own", "left")
    others = shared.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).where("shard != home")
    found = first if shards == 1 else first.unionAll(searched(others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )
