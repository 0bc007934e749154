"""Approximate nearest neighbours through learned partitions.

A bounded sample of vectors gives a neighbour graph, which is halved again and
again into parts of equal size that cut few neighbours apart.  A small
classifier learns the parts from the vectors alone.  It puts every row in its
likeliest part and sends each query to its likeliest few, where the
candidates are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import table, written

# Vectors the partitioning is fitted on at most, and of these in each part.
SAMPLE_VECTORS = 10_000
SAMPLE_PER_PART = 300
GRAPH_NEIGHBOURS = 10

# Share of the sample's neighbours that the searched parts must hold.
TARGET_RECALL = 0.97

# Rows and queries compared in one block.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048


@dataclass(frozen=True)
class Router:
    """The classifier's weights, one column per part, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    def likeliest(self, vectors: np.ndarray, parts: int) -> np.ndarray:
        return np.argsort(-(_with_one(vectors) @ self.weights), axis=1, kind="stable")[:, :parts]


def _with_one(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.hstack([unit, np.full((len(unit), 1), 0.1)])


def _nearest_in_sample(unit: np.ndarray, k: int) -> np.ndarray:
    rows = []
    for start in range(0, len(unit), 200):
        near = unit[start : start + 200] @ unit.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        rows.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(rows)


def balanced_parts(neighbours: np.ndarray, parts: int) -> np.ndarray:
    """Halve a neighbour graph until there are ``parts`` (a power of two) parts of equal size.

    Each halving smooths random values along the edges and cuts at their
    median, so that neighbours tend to stay on one side.
    """
    labels = np.zeros(len(neighbours), int)
    values = np.random.default_rng(5).normal(size=(len(neighbours), parts.bit_length()))
    for level in range(parts.bit_length() - 1):
        x = values[:, level]
        same = labels[neighbours] == labels[:, None]
        weight = same.sum(axis=1) + 1.0
        for _ in range(60):
            x = (x + (x[neighbours] * same).sum(axis=1)) / weight
            means = np.bincount(labels, x) / np.maximum(np.bincount(labels), 1)
            x = x - means[labels]
            x /= np.abs(x).max() + 1e-300
        order = np.lexsort((x, labels))
        size = np.bincount(labels)
        place = np.empty(len(x), int)
        place[order] = np.arange(len(x)) - np.repeat(np.cumsum(size) - size, size)
        labels = 2 * labels + (place >= size[labels] // 2)
    return labels


def fit_router(vectors: np.ndarray) -> Router:
    """Learn the parts from a sample of valid vectors."""
    parts = 1 << max(0, (len(vectors) // SAMPLE_PER_PART)).bit_length() - 1 if len(vectors) >= 2 * SAMPLE_PER_PART else 1
    inputs = _with_one(vectors) if len(vectors) else np.zeros((0, 1))
    if parts == 1:
        return Router(np.zeros((inputs.shape[1], 1)), 1)
    neighbours = _nearest_in_sample(inputs[:, :-1], GRAPH_NEIGHBOURS)
    target = np.eye(parts)[balanced_parts(neighbours, parts)]
    weights, pace, size = np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts)), np.zeros((inputs.shape[1], parts))
    for step in range(1, 301):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (chance / chance.sum(axis=1, keepdims=True) - target) / len(inputs) + 1e-5 * weights
        pace = 0.9 * pace + 0.1 * slope
        size = 0.99 * size + 0.01 * slope * slope
        weights -= 0.3 * (pace / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    order = np.argsort(-(inputs @ weights), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    needed = np.sort(np.take_along_axis(rank, order[neighbours[:, :5], 0], axis=1).ravel())
    return Router(weights, int(needed[int(TARGET_RECALL * (len(needed) - 1))]) + 1)


def _matrix(column) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def _fit_sample(batches):
    """Fit the router in the task that holds the sample; only its weights go on."""
    held = [(np.asarray(batch.column(0)), _matrix(batch.column(1))) for batch in batches if len(batch)]
    if held:
        ids, vectors = (np.concatenate(column) for column in zip(*held))
        router = fit_router(vectors[np.argsort(ids, kind="stable")])
        yield pa.record_batch({"weights": pa.array([router.weights.tolist()], pa.list_(pa.list_(pa.float64()))), "visits": pa.array([router.visits], pa.int32())})


def _best_in_block(k: int):
    def best(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, asked = np.asarray(rows["vec_id"]), np.asarray(queries["query_id"])
            a, b = _matrix(rows["vector"].combine_chunks()), _matrix(queries["query"].combine_chunks())
            a_size, b_size = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
            near = (b / b_size[:, None]) @ (a / a_size[:, None]).T
            for q, query in enumerate(asked):
                line = np.where(ids == query, -np.inf, near[q])
                least = np.partition(line, -k)[-k] if len(line) > k else -2.0
                close = np.flatnonzero(line >= max(least, -2.0) - 1e-9)
                score = (a[close] * b[q]).sum(axis=1) / (a_size[close] * b_size[q])
                for c in np.lexsort((ids[close], -score))[:k]:
                    found.append((query, ids[close[c]], score[c]))
        query, vec, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})

    return best


def valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null or zero, all components finite, and of the table's usual length."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull())
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0))


def nearest(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, of each row whose vec_id is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, ties going to the
    smaller vec_id.  Vectors without a direction take no part.  A query whose
    parts hold fewer than ``k`` others is compared with all rows.
    """
    rows = valid_vectors(embeddings)
    chosen = rows.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS)  # ids alone are sorted and sent
    sample = rows.join(F.broadcast(chosen), "vec_id", "left_semi").repartition(1)
    fitted = sample.mapInArrow(_fit_sample, "weights array<array<double>>, visits int").first()
    router = Router(np.array(fitted.weights), fitted.visits) if fitted else fit_router(np.zeros((0, 1)))
    parts = router.weights.shape[1]

    def route(batches):
        for batch in batches:
            order = router.likeliest(_matrix(batch.column(1)), parts).astype(np.int32) if len(batch) else np.zeros((0, parts), np.int32)
            lists = pa.ListArray.from_arrays((np.arange(len(order) + 1) * parts).astype(np.int32), order.ravel())
            yield pa.record_batch([batch.column(0), batch.column(1), lists], ["vec_id", "vector", "parts"])

    routed = written(rows.mapInArrow(route, "vec_id long, vector array<double>, parts array<int>"), "routed")
    index = routed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    queries = routed.where(F.col("vec_id") % every == 0)

    def search(queries: DataFrame, visits: int) -> DataFrame:
        asked = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.explode(F.slice("parts", 1, visits)).alias("part"))
        # A part's rows are copied once per block of its own queries, and not at all if it has none.
        sizes = (
            index.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
            .join(asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")), "part")
        )
        blocks = (
            index.join(F.broadcast(sizes), "part")
            .withColumn("row_block", F.pmod(F.xxhash64("vec_id"), "row_blocks").cast("int"))
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
            .drop("row_blocks", "query_blocks")
        )
        asked = (
            asked.join(F.broadcast(sizes), "part")
            .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)))
            .withColumn("query_block", F.pmod(F.xxhash64("query_id"), "query_blocks").cast("int"))
            .drop("row_blocks", "query_blocks")
        )
        block = ["part", "row_block", "query_block"]
        best = blocks.groupBy(*block).cogroup(asked.groupBy(*block)).applyInArrow(_best_in_block(k), "query_id long, vec_id long, score double")
        order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return best.select("query_id", order.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    found = written(search(queries, router.visits), "nearest")
    if router.visits == parts:
        return found
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = written(queries.join(full, "vec_id", "left_anti"), "short")
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(search(short, parts))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest(table(spark, tables_dir, "embeddings"))
