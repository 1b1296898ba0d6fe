"""Exact top-k search by inner product.

Vectors are dealt into shards of bounded size, and each shard gets a ball tree.
Queries come in blocks. A block first searches one shard; the score of the k-th
match found there is then shared with all its other searches, which skip every
tree node whose upper bound is below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.session import fresh_dir

LEAF = 256
_TREE = "shard long, dim int, ids binary, points binary, nodes binary, centres binary"


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the points, nodes (start, end, left child or -1, radius) and the
    nodes' centres. A node's right child follows its left one."""
    order, nodes, centres = np.arange(len(points)), [], []
    todo = [(0, len(points), -1)]
    while todo:
        start, end, parent = todo.pop(0)
        if parent >= 0 and nodes[parent][2] < 0:
            nodes[parent][2] = len(nodes)
        own = points[order[start:end]]
        centre = own.mean(0)
        away = np.sqrt(((own - centre) ** 2).sum(1))
        nodes.append([start, end, -1, float(away.max())])
        centres.append(centre)
        if end - start > LEAF:
            far = own[away.argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            side = np.argsort(own @ (other - far), kind="stable")
            order[start:end] = order[start:end][side]
            half = (start + end) // 2
            todo += [(start, half, len(nodes) - 1), (half, end, len(nodes) - 1)]
    return order, np.array(nodes, float), np.array(centres)


def search(
    queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int, tree: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (-inf: none) of each query's k best points of a tree that
    score at least ``floor``, ties to the smaller id. ``own`` are the queries'
    ids, which do not match themselves."""
    ids, points, nodes, centres = tree
    top = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    reach = np.sqrt((queries**2).sum(1))
    # The slack covers rounding of centres and radii; scores themselves are exact.
    bound = lambda node, who: (queries[who] @ centres[node] + reach[who] * nodes[node, 3]) * (1 + 1e-9) + 1e-3 + abs(queries[who] @ centres[node]) * 1e-9
    todo = [(0, np.arange(len(queries)))]
    while todo:
        node, who = todo.pop()
        who = who[bound(node, who) >= np.maximum(floor, top[:, -1])[who]]
        if not len(who):
            continue
        start, end, left = nodes[node, :3].astype(int)
        if left >= 0:
            # The child that promises most to these queries comes next.
            children = sorted((left, left + 1), key=lambda c: bound(c, who).sum())
            todo += [(c, who) for c in children]
            continue
        scores = queries[who] @ points[start:end].T
        names = np.broadcast_to(ids[start:end], scores.shape)
        scores = np.where(names == own[who, None], -np.inf, scores)
        scores, names = np.hstack([top[who], scores]), np.hstack([found[who], names])
        best = np.lexsort((names, -scores))[:, :k]
        top[who], found[who] = np.take_along_axis(scores, best, 1), np.take_along_axis(names, best, 1)
    return found, top


def _integers(vectors: pd.Series, dim: int) -> np.ndarray:
    return np.floor(256 * np.stack(vectors.to_numpy()).astype(np.float64)).reshape(-1, dim)


def top_k(
    vectors: DataFrame, every: int = 50, k: int = 5, shard_rows: int = 16_384, query_rows: int = 2048
) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``every``, its k best other
    rows by the inner product of floor(256 * x).

    Vectors that are null, empty or hold null or non-finite components take no
    part; vectors of different lengths do not match. Repeated rows each count,
    though a row never matches its own id. Scores are exact while they stay
    below 2**53.
    """
    spark = vectors.sparkSession
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = vectors.select("vec_id", "embedding").where(usable).withColumn("dim", F.size("embedding"))
    shards = max(1, -(-rows.count() // shard_rows))

    def trees(part: pd.DataFrame) -> pd.DataFrame:
        dim = int(part["dim"].iloc[0])
        points = _integers(part["embedding"], dim)
        order, nodes, centres = build_tree(points)
        ids = part["vec_id"].to_numpy(np.int64)[order]
        parts = [x.tobytes() for x in (ids, points[order], nodes, centres)]
        return pd.DataFrame([[part["shard"].iloc[0], dim, *parts]], columns=[c.split()[0] for c in _TREE.split(", ")])

    folder = fresh_dir(spark, "ball-trees")
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    rows.select("*", shard).groupBy("dim", "shard").applyInPandas(trees, _TREE).write.parquet(folder)

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        dim = int(part["dim"].iloc[0])
        ids, points = part["vec_id"].to_numpy(np.int64), _integers(part["embedding"], dim)
        row = [part["block"].iloc[0], dim, ids.tobytes(), points.tobytes()]
        return pd.DataFrame([row], columns=["block", "dim", "queries", "targets"])

    asked = rows.where(F.col("vec_id") % every == 0)
    blocks = max(1, -(-asked.count() // query_rows))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")
    asked = asked.select("*", block).groupBy("dim", "block")
    queries = fresh_dir(spark, "query-blocks")
    asked.applyInPandas(packed, "block long, dim int, queries binary, targets binary").write.parquet(queries)
    asked, trees_ = spark.read.parquet(queries), spark.read.parquet(folder)

    def searches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples():
                own, targets = np.frombuffer(r.queries, np.int64), np.frombuffer(r.targets).reshape(-1, r.dim)
                tree = (
                    np.frombuffer(r.ids, np.int64),
                    np.frombuffer(r.points).reshape(-1, r.dim),
                    np.frombuffer(r.nodes).reshape(-1, 4),
                    np.frombuffer(r.centres).reshape(-1, r.dim),
                )
                floor = np.full(len(own), -np.inf) if r.floors is None else np.frombuffer(r.floors)
                ids, scores = search(targets, own, floor, k, tree)
                yield pd.DataFrame(
                    {
                        "block": r.block,
                        "dim": r.dim,
                        "row": np.repeat(np.arange(len(own)), k),
                        "query_id": np.repeat(own, k),
                        "vec_id": ids.ravel(),
                        "score": scores.ravel(),
                    }
                )

    found = "block long, dim int, row long, query_id long, vec_id long, score double"
    first = F.pmod(F.col("block"), F.lit(shards))
    # Each block meets each shard once: first one of them, then the others.
    start = asked.withColumn("shard", first).join(trees_, ["dim", "shard"]).withColumn("floors", F.lit(None).cast("binary"))
    seeds = fresh_dir(spark, "first-matches")
    start.mapInPandas(searches, found).write.parquet(seeds)
    seeds = spark.read.parquet(seeds)

    def floors(part: pd.DataFrame) -> pd.DataFrame:
        kth = part.groupby("row")["score"].min().sort_index().to_numpy(float)
        return pd.DataFrame([[part["block"].iloc[0], part["dim"].iloc[0], kth.tobytes()]], columns=["block", "dim", "floors"])

    shared = seeds.groupBy("block", "dim").applyInPandas(floors, "block long, dim int, floors binary")
    rest = (
        asked.join(shared, ["block", "dim"], "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        .where(~((F.col("shard") == first) & F.col("floors").isNotNull()))
        .join(trees_, ["dim", "shard"])
    )
    matches = rest.mapInPandas(searches, found).unionByName(seeds).where(F.col("score") > float("-inf"))
    best = Window.partitionBy("query_id", "dim", "block", "row").orderBy(F.desc("score"), "vec_id")
    return (
        matches.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )
