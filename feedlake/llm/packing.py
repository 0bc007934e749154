"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the histogram of lengths, at most one entry for each length, reaches the
driver.  There, patterns of a few lengths that fill a sequence exactly get
repeat counts by non-negative least squares; the counts are rounded, and what
is left over is packed best-fit, longest first, whole groups of equal
sequences at a time.  The documents then look up their place by their rank
among those of the same length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import table, written
from feedlake.llm.tokens import CHUNK_BYTES, tokenizer_definition, word_encoder
from feedlake.llm.words import chunks, utf8

# Second lengths tried for each first length of a pattern of three.
SECOND_LENGTHS = 48
LEAST_SQUARES_STEPS = 200


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of two and three present lengths that sum to the capacity, one per row, padded with 0."""
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram[:capacity])
    present = present[present > 0]
    pairs = np.stack([present, capacity - present, np.zeros_like(present)], axis=1)
    busiest = present[np.argsort(-histogram[present], kind="stable")]
    seconds = np.concatenate([busiest[: SECOND_LENGTHS // 2], present[:: max(1, len(present) // (SECOND_LENGTHS // 2))]])
    first, second = (x.ravel() for x in np.meshgrid(present, np.unique(seconds), indexing="ij"))
    triples = np.stack([first, second, capacity - first - second], axis=1)
    triples = triples[triples[:, 2] > 0]
    patterns = np.unique(np.sort(np.concatenate([pairs, triples]), axis=1), axis=0)
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeats whose lengths fit the histogram best, by accelerated projected gradient steps."""
    goal = histogram.astype(float)
    goal[0] = 0
    used = patterns > 0

    def lengths(x):
        return np.bincount(patterns.ravel(), (used * x[:, None]).ravel(), minlength=len(goal))

    per_length = np.maximum(np.bincount(patterns[used], minlength=len(goal)), 1)
    step = 1.0 / (3 * per_length[patterns] * used).max(axis=1)
    x = ahead = np.zeros(len(patterns))
    speed = 1.0
    for _ in range(LEAST_SQUARES_STEPS):
        missing = goal - lengths(ahead)
        better = np.maximum(ahead + step * (missing[patterns] * used).sum(axis=1), 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = np.maximum(better + (speed - 1) / faster * (better - x), 0)
        x, speed = better, faster
    return x


def best_fit(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Best-fit packing of a histogram, longest first: lengths of a sequence, and how many are alike."""
    capacity = len(histogram) - 1
    open_groups: list[list] = [[] for _ in range(capacity + 1)]
    filled = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        while left:
            room = length + int(np.argmax(filled[length:]))
            if not filled[room]:
                open_groups[capacity].append(([], left))
                filled[capacity] = True
                continue
            held, alike = open_groups[room].pop()
            each = min(room // length, left)
            taken = min(alike, left // each)
            if taken < alike:
                open_groups[room].append((held, alike - taken))
            filled[room] = bool(open_groups[room])
            open_groups[room - each * length].append((held + [length] * each, taken))
            filled[room - each * length] = True
            left -= each * taken
    return [(held, alike) for groups in open_groups for held, alike in groups if held]


def packing_plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where the documents of each length go: (length, first rank, last rank, first sequence, offset)."""
    left = histogram.astype(np.int64).copy()
    groups = [([len(histogram) - 1], int(left[-1]))] if left[-1] else []
    left[-1] = 0
    patterns = exact_patterns(histogram) if left.any() else np.empty((0, 3), int)
    if len(patterns):
        repeats = np.rint(repeat_counts(patterns, left)).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
            times = int(min(repeats[k], (left[lengths] // each).min()))
            if times:
                left[lengths] -= times * each
                groups.append((patterns[k][patterns[k] > 0].tolist(), times))
    plan, rank, sequence = [], np.zeros(len(histogram), np.int64), 0
    for lengths, alike in groups + best_fit(left):
        offset = 0
        for length in lengths:
            plan.append((length, int(rank[length]), int(rank[length]) + alike - 1, sequence, offset))
            rank[length] += alike
            offset += length
        sequence += alike
    return plan


def _small_batches(batches):
    """Batches (doc_id, text) of about CHUNK_BYTES of text, as a text's ids take more room than the text."""
    for batch in batches:
        for first, end in chunks(utf8(batch.column(1))[1], CHUNK_BYTES):
            yield batch.slice(first, end - first)


def _pieces(definition: str, capacity: int, end_id: int, with_ids: bool):
    """Cut each document's ids into pieces and rank them among the task's pieces of the same length."""

    def pieces(batches):
        encoder = word_encoder(definition)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in _small_batches(batches):
            rows, parts = [], []
            for row, ids in enumerate(encoder.encode(batch.column(1), end_id)):
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes()), seen[len(part)]))
                    seen[len(part)] += 1
                    if with_ids:
                        parts.append(part.astype(np.int32))
            row, piece, start, length, crc, rank = np.array(rows, np.int64).reshape(-1, 6).T
            columns = {"doc_id": batch.column(0).take(pa.array(row)), "piece": piece.astype(np.int32), "start": start, "length": length, "ids_crc32": crc}
            columns |= {"task": np.full(len(row), task, np.int32), "rank": rank}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(np.cumsum([0, *length]).astype(np.int32), np.concatenate([*parts, np.empty(0, np.int32)]))
            yield pa.record_batch(columns)

    return pieces


def pack_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """Every document's tokens, placed in sequences of at most ``capacity`` tokens.

    Each text is encoded with the tokenizer file and closed with ``end_id``;
    only longer documents are cut, into full pieces and a last one.  Returns
    one row per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id, offset, and with ``with_ids`` the ids.  A null or empty text
    is its end id alone; rows that repeat a doc_id are packed each by itself.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank long" + ", ids array<int>" * with_ids
    pieces = written(docs.mapInArrow(_pieces(tokenizer_definition(tokenizer), capacity, end_id, with_ids), schema), "pieces")
    counts = written(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    places = np.array(packing_plan(histogram), np.int64).reshape(-1, 5).T
    plan = docs.sparkSession.createDataFrame(pa.table([*places], ["length", "first", "last", "sequence", "offset"]))  # Arrow needs no more Python workers
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["length", "task"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    placed = ranked.join(F.broadcast(plan), "length").where("rank between first and last")
    sequence = (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", sequence, "offset", *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4,096."""
    return pack_documents(table(spark, tables_dir, "documents"), with_ids=False)
