"""Documents linked by the Jaccard similarity of their word n-grams, without loss.

The overlap of two documents is an entry of the product of the sparse
document-by-n-gram matrix with its transpose.  Only blocks that can hold a
pair over the limit are multiplied:

1. A fixed-size table of n-gram frequencies, counted over all texts, orders
   every document's n-grams from rare to common.
2. Similar sets must share one of their first n - ceil(limit * n) + 1 n-grams
   in that order.  Documents that do are compared by how their n-grams spread
   over a number of bins, which bounds their overlap from above; those that
   may still be similar form a block.
3. Each block is multiplied, in tiles if it is large, accumulating overlap
   counts; pairs below the bound that follows from their sizes are discarded.

Documents with equal sets are represented by one of them throughout, and a
tile reports which documents hang together, not every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.hot_keys import join_counted
from feedlake.llm.staging import table, written
from feedlake.llm.words import LOWER, NOT_SPACE, chunks, shingle_hashes, utf8, word_bounds, word_hashes

# Cells of the frequency table (2 MB when shipped); a larger corpus fills the
# cells in proportion, which leaves the order of common and rare n-grams.
FREQUENCY_BITS = 18

# Documents on each side of a tile, and documents with a common n-gram that are
# compared with each other at once; of a longer list, every two parts are.
TILE_DOCUMENTS = 1024
LIST_DOCUMENTS = 4096

# N-grams on each side of a tile, so that long documents do not fill a task's memory.
TILE_NGRAMS = 1 << 20

# Bins over which the n-grams of a document are counted, and those for sets of
# ``LONG_SET`` n-grams or more, whose overlap fewer bins would not bound well.
BINS = 128
LONG_BINS = 512
LONG_SET = 2500


def _shingles(column, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each chunk of rows: its first row, all n-gram fingerprints, and their bounds by row."""
    data, offsets = utf8(column)
    for first, end in chunks(offsets):
        text = LOWER[data[offsets[first] : offsets[end]]]
        starts, ends, words = word_bounds(text, offsets[first : end + 1] - offsets[first], NOT_SPACE)
        yield first, *shingle_hashes(word_hashes(text, starts, ends), words, length)


def _sets(column, length: int) -> Iterator[np.ndarray]:
    """Each row's distinct n-gram fingerprints, sorted."""
    for _, grams, bounds in _shingles(column, length):
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(grams[start:end])


def _cell(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def gram_frequencies(docs: DataFrame, length: int) -> np.ndarray:
    """How often the n-grams of each cell occur in all texts."""

    def count(batches):
        cells = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, grams, _ in _shingles(batch.column(0), length):
                cells += np.bincount(_cell(grams), minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.record_batch({"cell": used, "n": cells[used]})

    counted = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    cells = np.zeros(1 << FREQUENCY_BITS, np.int64)
    cells[counted["cell"]] = counted["n"]
    return cells


def _spread(grams: np.ndarray, bins: int) -> bytes:
    return np.minimum(np.bincount((grams % np.uint64(bins)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def _folded(spread: bytes) -> np.ndarray:
    """A spread over ``BINS`` bins."""
    return np.minimum(np.frombuffer(spread, np.uint8).reshape(-1, BINS).sum(axis=0, dtype=np.int16), 255)


def _describe(frequencies: np.ndarray, length: int, percent: int) -> Callable:
    """Each document's set size, a fingerprint of the set, its spread, and the n-grams that a similar set must touch."""

    def describe(batches):
        for batch in batches:
            sizes, keys, spreads, firsts = [], [], [], []
            for grams in _sets(batch.column(1), length):
                sizes.append(len(grams))
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()))
                spreads.append(_spread(grams, LONG_BINS if 100 * len(grams) >= percent * LONG_SET else BINS))
                need = len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0
                firsts.append(grams[np.argsort(frequencies[_cell(grams)], kind="stable")[:need]].view(np.int64))
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate([*firsts, np.empty(0, np.int64)]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(spreads, pa.binary()), lists]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "set_key", "spread", "firsts"])

    return describe


def _shared(percent: int) -> Callable:
    """Leave out documents that no other one of the n-gram is close to in size; rows come sorted by n-gram and size.

    Similar sets differ in size by a bounded share, and the next smaller or
    larger set is the closest.  A batch's first and last rows always stay.
    """

    def shared(batches):
        for batch in batches:
            gram, size = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            close = (gram[1:] == gram[:-1]) & (100 * size[:-1] >= percent * size[1:])
            yield batch.filter(pa.array(np.concatenate([[True], close]) | np.concatenate([close, [True]])))

    return shared


def may_link(spreads: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that a chain of possible links leads to.

    Bins differ by at most the n-grams that only one of two sets has, so the
    differences bound the overlap from above.
    """
    labels = np.arange(len(sizes))
    rest, reached = labels, []
    while len(rest):
        if not reached:
            first, reached = rest[0], [(spreads[0], sizes[0])]
            rest, spreads, sizes = rest[1:], spreads[1:], sizes[1:]
        spread, size = reached.pop()
        both = sizes + size
        overlap = (both - np.abs(spreads - spread).sum(axis=1)) // 2
        linked = 100 * overlap >= percent * (both - overlap)
        if linked.any():
            labels[rest[linked]] = first
            reached += zip(spreads[linked], sizes[linked])
            rest, spreads, sizes = rest[~linked], spreads[~linked], sizes[~linked]
    return labels


def _join(labels: np.ndarray, row: int, linked: np.ndarray) -> None:
    if len(linked):
        joined = np.unique(labels[linked])
        labels[row] = joined[0]
        if len(joined) > 1:
            labels[np.isin(labels, joined[1:])] = joined[0]


def _compared(rows: list[tuple], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges between documents of one n-gram that may be similar; rows are n-gram, set size, document and spread.

    Similar sets are both near ``LONG_SET`` or above, and compared by many
    bins, or both below it, and compared by few.
    """
    for long in (False, True):
        own = [row for row in rows if (100 * row[1] >= percent * LONG_SET if long else row[1] < LONG_SET)]
        if len(own) > 1:
            spreads = np.array([np.frombuffer(row[3], np.uint8) if long else _folded(row[3]) for row in own], np.int16)
            docs = np.array([row[2] for row in own])
            labels = may_link(spreads, np.array([row[1] for row in own]), percent)
            linked = labels != np.arange(len(labels))
            yield _edges(0, np.full(linked.sum(), rows[0][0]), docs[linked], docs[labels[linked]])


def _rows(batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))


def _candidates(percent: int) -> Callable:
    """Edges between documents of one n-gram that may be similar; rows come sorted by n-gram.

    Rows of kind 1 hold an n-gram and how many documents of it the task met:
    for lists too long to compare at once, and for the task's first and last
    list, which may go on in the task before or after.
    """

    def candidates(batches):
        last = None
        for at, (gram, group) in enumerate(groupby(_rows(batches), itemgetter(0))):
            rows = list(islice(group, LIST_DOCUMENTS))
            n = len(rows) + sum(1 for _ in group)
            if 1 < n <= LIST_DOCUMENTS:
                yield from _compared(rows, percent)
            last = _edges(1, [gram], [n], [n])
            if at == 0 or n > LIST_DOCUMENTS:
                yield last
                last = None
        if last is not None:
            yield last

    return candidates


def _tile_candidates(percent: int) -> Callable:
    """The same edges for lists dealt out in tiles; rows come sorted by n-gram and tile."""

    def candidates(batches):
        for _, group in groupby(_rows(batches), itemgetter(0, 4, 5)):
            yield from _compared(list(group), percent)

    return candidates


def _tiled(members: DataFrame, parts: Column) -> DataFrame:
    """Deal each group of documents into ``parts``, and each part into a tile with every part.

    A tile is named by its row and column, so any two documents of a group meet in one.
    """
    dealt = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt.withColumn("row", F.least("own", "other")).withColumn("column", F.greatest("own", "other")).drop("own", "other")


def _edges(kind: int, gram, a, b) -> pa.RecordBatch:
    return pa.record_batch([pa.array([kind] * len(a), pa.int32()), *(pa.array(x, pa.int64()) for x in (gram, a, b))], ["kind", "gram", "a", "b"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that a chain of links leads to, from the overlap counts of all pairs."""
    sizes = np.array([len(x) for x in sets])
    labels = np.arange(len(sets))
    rows = np.repeat(labels, sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows, columns = rows[counts[columns] > 1], columns[counts[columns] > 1]
    by_column = rows[np.argsort(columns, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(columns, minlength=len(counts)))])
    of_row = np.searchsorted(rows, np.arange(len(sets) + 1))
    for row in range(1, len(sets)):
        own = columns[of_row[row] : of_row[row + 1]]
        lengths = starts[own + 1] - starts[own]
        at = np.arange(lengths.sum()) + np.repeat(starts[own] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if len(own) else np.empty(0, int)
        overlap = np.bincount(by_column[at], minlength=len(sets))[:row]
        linked = np.flatnonzero(100 * overlap >= percent * (sizes[:row] + sizes[row] - overlap))
        _join(labels, row, linked)
    return labels


def _multiply(length: int, percent: int) -> Callable:
    """Multiply one tile after another; rows come sorted by tile."""

    def finish(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        labels = linked_groups(sets, percent) if len(sets) > 1 else np.zeros(len(sets), int)
        ids = np.array(ids, np.int64)
        linked = labels != np.arange(len(labels))
        return pa.record_batch({"a": ids[linked], "b": ids[labels[linked]]})

    def multiply(batches):
        tile, ids, sets = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(4)))
            for (*key, doc_id), grams in zip(keys, _sets(batch.column(4), length)):
                if key != tile:
                    if len(ids) > 1:
                        yield finish(ids, sets)
                    tile, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(grams)
        if len(ids) > 1:
            yield finish(ids, sets)

    return multiply


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct word n-grams and the component its links put it in.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  Two documents link when their sets of ``length``-word n-grams
    have a Jaccard similarity of ``percent`` / 100 or more; a text with fewer
    words has its whole sequence as its only n-gram.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to.

    A null or empty text has no n-grams and links with nothing.  Rows that
    repeat a doc_id count as one document; rows without one are returned with
    a null component.  N-grams are compared by 64-bit fingerprints.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = written(
        docs.mapInArrow(_describe(gram_frequencies(docs, length), length, percent), "doc_id long, n_shingles long, set_key binary, spread binary, firsts array<long>"),
        "sets",
    )
    filled = described.where("n_shingles > 0")
    classes = written(filled.groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n")), "classes")

    chosen = filled.join(classes.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    postings = chosen.select(F.explode("firsts").alias("gram"), F.col("n_shingles").alias("size"), "doc_id")
    by_gram = ["gram", "size", "doc_id"]
    shared = written(postings.repartitionByRange(*by_gram).sortWithinPartitions(*by_gram).mapInArrow(_shared(percent), postings.schema), "shared")
    spreads = filled.where("doc_id is not null").select("doc_id", "spread")
    edges = "kind int, gram long, a long, b long"
    found = written(
        shared.join(spreads, "doc_id").select(*by_gram, "spread").repartitionByRange(*by_gram).sortWithinPartitions(*by_gram).mapInArrow(_candidates(percent), edges), "candidates"
    )
    unfinished = found.where("kind = 1").groupBy("gram").agg(F.sum("a").alias("n"), F.count("*").alias("tasks")).where(f"tasks > 1 or n > {LIST_DOCUMENTS}")
    long_lists = shared.join(written(unfinished.drop("tasks"), "long-lists"), "gram").join(spreads, "doc_id")
    tile = ["gram", "row", "column"]
    dealt = _tiled(long_lists, F.ceil(F.col("n") / max(1, LIST_DOCUMENTS // 2))).select(*by_gram, "spread", "row", "column")
    across = dealt.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(_tile_candidates(percent), edges)
    blocks = written(connected_components(found.where("kind = 0").union(across).select("a", "b")), "blocks").withColumnRenamed("id", "doc_id")

    blocks = blocks.join(chosen.groupBy("doc_id").agg(F.max("n_shingles").alias("size")), "doc_id")
    sized = blocks.groupBy("component").agg(F.count("*").alias("n"), F.sum("size").alias("grams")).where("n > 1")
    parts = F.greatest(F.ceil(F.col("n") / TILE_DOCUMENTS), F.ceil(F.col("grams") / TILE_NGRAMS))
    tiled = _tiled(docs.join(blocks.join(sized, "component"), "doc_id"), parts).select("component", "row", "column", "doc_id", "text")
    links = (
        tiled.repartition("component", "row", "column")
        .sortWithinPartitions("component", "row", "column")
        .mapInArrow(_multiply(length, percent), "a long, b long")
    )
    components = connected_components(links).withColumnRenamed("id", "class_id")
    labels = classes.join(components, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component_id"), "n")
    columns = ["doc_id", "n_shingles", "component_id"]
    alone = described.where("n_shingles = 0").withColumn("component_id", F.col("doc_id")).select(columns)
    return join_counted(filled.select("doc_id", "n_shingles", "set_key"), written(labels, "labels"), "set_key").select(columns).union(alone)


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: the smallest doc_id of each component stays."""
    groups = near_duplicates(docs, length, percent)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word n-grams."""
    return near_duplicates(table(spark, tables_dir, "documents"), length=4, percent=85)
