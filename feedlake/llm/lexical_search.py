"""Exact ranked search by words, skipping blocks of the index that cannot hold a result.

1. Documents are reduced to the words that queries ask for, and words are
   ordered from rare to common.
2. Documents are clustered around a few of them.  Every word's posting list is
   cut, along the clusters, into blocks of similar documents.  A block stores
   the greatest weight that each word reaches in any of its documents.
3. Summed over a query's words, those maxima bound the score of every document
   in the block.  A document counts in the list of its rarest word of the
   query only, so the bound leaves out rarer words, and blocks of common words
   seldom pass it.
4. The blocks with the highest bounds give a first ranking.  All blocks whose
   bound reaches its last score are then scored in full, so nothing is missed.

The scheme follows Bruch et al., *Efficient Inverted Indexes for Approximate
Retrieval over Learned Sparse Representations*, 2024, without its
approximations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import table, written
from feedlake.llm.words import ALPHANUMERIC, LOWER, chunks, utf8, word_bounds, word_hashes

# Queries, and words of all of them, that are searched for together; they
# bound what is sent to every task.
QUERIES = 256
QUERY_WORDS = 1 << 16

# Documents that clusters form around.
PIVOTS = 64

# Documents of a block, and cells of the documents-by-words table that blocks are cut from at once.
BLOCK_DOCUMENTS = 32
TABLE_CELLS = 1 << 25

# Blocks that give a query's first ranking.
FIRST_BLOCKS = 16

# Unit of the stored maxima, rounded up: no weight is over 250 of them.
WEIGHT_UNIT = 4000

_VECTORS = "row long, doc_id long, n_words long, words binary, times binary"


@dataclass
class Queries:
    """A group of queries over one vocabulary."""

    ids: list[int]
    words: np.ndarray  # fingerprints of all words, sorted
    asked: np.ndarray  # queries by words: whether the query has the word


@dataclass
class Corpus:
    """What the weights depend on: the documents with words, all their words, and each word's weight and place from rare to common."""

    documents: int
    length: int
    weights: np.ndarray
    order: np.ndarray

    def impacts(self, times: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """How much a word counts that stands ``times`` times in a document of ``n_words`` words."""
        stretch = 50 + 50 * n_words * self.documents // self.length
        return 1_000_000_000 * times // (1000 * times + 20 * stretch)


def _words(column) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk of rows: its first row, the fingerprints of its words, and the words before each row."""
    data, offsets = utf8(column)
    for first, end in chunks(offsets):
        text = LOWER[data[offsets[first] : offsets[end]]]
        starts, ends, bounds = word_bounds(text, offsets[first : end + 1] - offsets[first], ALPHANUMERIC)
        yield first, word_hashes(text, starts, ends), bounds


def query_groups(queries: DataFrame, key: str) -> Iterator[Queries]:
    """The queries (``key`` and text) in groups of bounded size; those without words are left out."""

    def describe(batches):
        for batch in batches:
            words = [np.unique(found[a:b]).view(np.int64) for _, found, bounds in _words(batch.column(1)) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.list_(pa.int64()))], ["id", "words"])

    def group(members: list) -> Queries:
        own = [np.array(m.words, np.int64).view(np.uint64) for m in members]
        words = np.unique(np.concatenate(own))
        return Queries([m.id for m in members], words, np.array([np.isin(words, w) for w in own]))

    members, size = [], 0
    described = queries.select(F.col(key).cast("long"), "text").distinct().mapInArrow(describe, "id long, words array<long>")
    for query in described.where("size(words) > 0").toLocalIterator():
        if members and (len(members) == QUERIES or size + len(query.words) > QUERY_WORDS):
            yield group(members)
            members, size = [], 0
        members.append(query)
        size += len(query.words)
    if members:
        yield group(members)


def _vectors(words: np.ndarray):
    """Each document's length, and which of ``words`` it holds how many times."""

    def vectors(batches):
        for batch in batches:
            lengths, places, times = [], [], []
            for _, found, bounds in _words(batch.column(1)):
                at = np.minimum(np.searchsorted(words, found), len(words) - 1)
                known = words[at] == found
                for a, b in zip(bounds[:-1], bounds[1:]):
                    own, count = np.unique(at[a:b][known[a:b]], return_counts=True)
                    lengths.append(int(b - a))
                    places.append(own.astype(np.uint32).tobytes())
                    times.append(count.astype(np.uint32).tobytes())
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, pa.binary()), pa.array(times, pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "n_words", "words", "times"])

    return vectors


def _joined(column, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _entries(batch, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row in the batch, word and impact of every entry of the vectors."""
    sizes = np.array([len(w) // 4 for w in batch["words"].to_pylist()], np.int64)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, _joined(batch["words"], np.uint32), corpus.impacts(_joined(batch["times"], np.uint32).astype(np.int64), np.asarray(batch["n_words"])[rows])


def _corpus(vectors: DataFrame, size: int) -> Corpus:
    """Lengths and word frequencies of all documents."""

    def count(batches):
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(_joined(batch["words"], np.uint32), minlength=size)
        yield pa.record_batch({"word": np.flatnonzero(found), "n": found[found > 0]})

    documents, length = vectors.where("n_words > 0").agg(F.count("*"), F.sum("n_words")).first()
    counted = vectors.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(size, np.int64)
    frequency[counted["word"]] = counted["n"]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()]
    return Corpus(documents, length or 1, np.array(weights, np.int64), np.argsort(np.argsort(frequency, kind="stable"), kind="stable"))


def _clustered(vectors: DataFrame, corpus: Corpus) -> DataFrame:
    """Add the nearest of ``PIVOTS`` documents, chosen by a hash of their place."""
    chosen = vectors.where("length(words) > 0").orderBy(F.xxhash64("row"), "row").limit(PIVOTS).toArrow()
    pivots = np.zeros((len(corpus.weights), PIVOTS), np.float32)
    rows, words, impacts = _entries(chosen, corpus)
    pivots[words, rows] = impacts * corpus.weights[words]
    pivots /= np.maximum(np.linalg.norm(pivots, axis=0), 1)

    def nearest(batches):
        for batch in batches:
            near = np.zeros(batch.num_rows, np.int32)
            rows, words, impacts = _entries(batch, corpus)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            weight = (impacts * corpus.weights[words]).astype(np.float32)
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                near[k] = np.argmax(weight[a:b] @ pivots[words[a:b]])
            yield pa.record_batch([*batch.columns, pa.array(near)], [*batch.schema.names, "near"])

    return vectors.mapInArrow(nearest, f"{_VECTORS}, near int")


class _Lists:
    """For every word, the queries that have it and their words that are at least as common."""

    def __init__(self, queries: Queries, corpus: Corpus):
        self.asked, self.order, self.weights, self.known = queries.asked, corpus.order, corpus.weights, {}

    def __getitem__(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        if word not in self.known:
            has = np.flatnonzero(self.asked[:, word])
            self.known[word] = has, np.flatnonzero(self.asked[has].any(axis=0) & (self.order >= self.order[word]))
        return self.known[word]

    def bounds(self, word: int, maxima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries that have the word, and for each block (row of ``maxima``) and query the bound of its scores."""
        has, columns = self[word]
        weights = self.asked[np.ix_(has, columns)] * (self.weights[columns] * float(WEIGHT_UNIT))
        return has, maxima.astype(np.float64) @ weights.T


def _blocks(queries: Queries, corpus: Corpus):
    """Cut the posting lists of consecutive documents into blocks with their maxima."""

    def cut(rows: np.ndarray, places: np.ndarray, words: np.ndarray, impacts: np.ndarray, lists: _Lists) -> pa.RecordBatch:
        cells = np.zeros((len(rows), len(corpus.weights)), np.uint8)
        cells[places, words] = -(-impacts // WEIGHT_UNIT)
        by_word = np.lexsort((places, words))
        places, words = places[by_word], words[by_word]
        out = [], [], []
        ends = np.flatnonzero(np.append(words[1:] != words[:-1], True)) + 1
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            word = int(words[start])
            listed = places[start:end]
            table = cells[np.ix_(listed, lists[word][1])]
            at = range(0, len(listed), BLOCK_DOCUMENTS)
            out[0].extend([word] * len(at))
            out[1].extend(rows[listed[k : k + BLOCK_DOCUMENTS]].tobytes() for k in at)
            out[2].extend(maxima.tobytes() for maxima in np.maximum.reduceat(table, list(at), axis=0))
        return pa.record_batch([pa.array(out[0], pa.int64()), *(pa.array(o, pa.binary()) for o in out[1:])], ["word", "rows", "maxima"])

    def blocks(batches):
        lists = _Lists(queries, corpus)
        for batch in batches:
            step = max(BLOCK_DOCUMENTS, TABLE_CELLS // len(corpus.weights))
            for k in range(0, batch.num_rows, step):
                part = batch.slice(k, step)
                places, words, impacts = _entries(part, corpus)
                if len(words):
                    yield cut(np.asarray(part["row"]), places, words, impacts, lists)

    return blocks


def _bounded(batch, lists: _Lists, least: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, block and bound wherever a block's bound reaches the query's ``least`` score, or is above 0."""
    words, maxima = np.asarray(batch["word"]), batch["maxima"].to_pylist()
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for word, group in groupby(np.argsort(words, kind="stable").tolist(), words.__getitem__):
        group = list(group)
        has, bounds = lists.bounds(word, np.frombuffer(b"".join(maxima[k] for k in group), np.uint8).reshape(len(group), -1))
        block, query = np.nonzero(bounds > 0 if least is None else bounds >= least[has])
        found.append((has[query], np.array(group)[block], bounds[block, query]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _leading(queries: Queries, corpus: Corpus):
    """The blocks with each query's highest bounds in the task."""

    def leading(batches):
        lists, best = _Lists(queries, corpus), []
        for batch in batches:
            query, block, bound = _bounded(batch, lists, None)
            first = _first(query, bound)
            best.append(pd.DataFrame({"query": query[first], "bound": bound[first], "rows": batch["rows"].take(pa.array(block[first])).to_pylist()}))
            best = [pd.concat(best, ignore_index=True)]
            best = [best[0].iloc[_first(best[0]["query"].to_numpy(), best[0]["bound"].to_numpy())]]
        for found in best:
            rows = pa.array([np.frombuffer(r, np.int64) for r in found["rows"]], pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(found["query"], pa.int32()), pa.array(found["bound"], pa.float64()), rows], ["query", "bound", "rows"])

    return leading


def _reaching(queries: Queries, corpus: Corpus, least: np.ndarray):
    """The documents of all blocks whose bound reaches the ``least`` score of a query, with these queries."""

    def reaching(batches):
        lists = _Lists(queries, corpus)
        for batch in batches:
            query, block, _ = _bounded(batch, lists, least)
            sizes = np.array([len(rows) // 8 for rows in batch["rows"].to_pylist()], np.int64)
            rows, place = np.unique(_joined(batch["rows"], np.int64), return_inverse=True)
            starts, taken = np.cumsum(sizes) - sizes, sizes[block]
            at = np.arange(taken.sum()) + np.repeat(starts[block] - np.cumsum(taken) + taken, taken)
            asked = np.zeros((len(rows), len(queries.ids)), bool)
            asked[place[at], np.repeat(query, taken)] = True
            counts = asked.sum(axis=1)
            lists_of = pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), np.nonzero(asked)[1].astype(np.int32))
            yield pa.record_batch([pa.array(rows), lists_of], ["row", "queries"]).filter(pa.array(counts > 0))

    return reaching


def _first(query: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Places of the ``FIRST_BLOCKS`` highest bounds of each query."""
    order = np.lexsort((-bound, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < FIRST_BLOCKS]


def _scores(queries: Queries, corpus: Corpus):
    """The score of every document for the queries listed with it."""

    def scores(batches):
        for batch in batches:
            rows, words, impacts = _entries(batch, corpus)
            bounds = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            parts = impacts * corpus.weights[words]
            sizes, found = [], []
            for k, asking in enumerate(batch["queries"]):
                asking = np.asarray(asking.values)
                own = slice(bounds[k], bounds[k + 1])
                sizes.append(len(asking))
                found.append((asking, queries.asked[np.ix_(asking, words[own])] @ parts[own]))
            if found:
                query, score = (np.concatenate(x) for x in zip(*found))
                doc_id = batch["doc_id"].take(pa.array(np.repeat(np.arange(batch.num_rows), sizes)))
                yield pa.record_batch([pa.array(query, pa.int32()), doc_id, pa.array(score, pa.int64())], ["query", "doc_id", "score"])

    return scores


def _ranked(asking: DataFrame, vectors: DataFrame, queries: Queries, corpus: Corpus, limit: int) -> DataFrame:
    """Score the documents (row) for the queries listed with them, and rank them for each query."""
    asking = asking.groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("queries"))).alias("queries"))
    scored = vectors.join(asking, "row").mapInArrow(_scores(queries, corpus), "query int, doc_id long, score long").where("score > 0")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return scored.withColumn("rank", rank).where(F.col("rank") <= limit)


def _search(docs: DataFrame, queries: Queries, limit: int) -> DataFrame:
    vectors = docs.mapInArrow(_vectors(queries.words), "doc_id long, n_words long, words binary, times binary")
    vectors = written(vectors.select(F.monotonically_increasing_id().alias("row"), "*"), "vectors")
    corpus = _corpus(vectors, len(queries.words))
    order = ["near", "row"]
    near = _clustered(vectors, corpus).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = written(near.mapInArrow(_blocks(queries, corpus), "word long, rows binary, maxima binary"), "blocks")

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound")))
    first = blocks.mapInArrow(_leading(queries, corpus), "query int, bound double, rows array<long>").withColumn("place", place).where(F.col("place") <= FIRST_BLOCKS)
    first = first.select(F.explode("rows").alias("row"), F.array("query").alias("queries"))
    last = _ranked(first, vectors, queries, corpus, limit).where(F.col("rank") == limit).select("query", "score").toPandas()
    least = np.ones(len(queries.ids))
    least[last["query"]] = last["score"]

    ranked = _ranked(blocks.mapInArrow(_reaching(queries, corpus, least), "row long, queries array<int>"), vectors, queries, corpus, limit)
    return ranked.select(F.array(*map(F.lit, queries.ids))[F.col("query")].alias("id"), "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, key: str, limit: int = 50) -> DataFrame:
    """The ``limit`` best documents for each query, best first, equal scores by doc_id.

    Words are runs of ASCII letters and digits and of characters above U+007F,
    with A-Z in lower case.  ``queries`` has the column ``key`` and a text.
    Returns ``key``, rank, doc_id and score; only scores above 0 count.

    Each word of the query adds its weight, which falls with the number of
    documents that hold it, times its occurrences in the document, damped and
    set against the document's length.  All documents with words count.

    A null or empty text matches nothing.  Rows that repeat a doc_id are
    ranked each by its own text; repeated queries are answered once.  Words are
    compared by 64-bit fingerprints.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    answers = [_search(docs, group, limit) for group in query_groups(queries, key)]
    nothing = docs.sparkSession.createDataFrame([], "id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, answers, nothing).withColumnRenamed("id", key)


def documents_for_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), "item_id")
