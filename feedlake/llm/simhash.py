"""Near duplicates by SimHash: fingerprints within a few bits of each other, none missed.

A fingerprint holds the majority of each bit over the hashes of all word
n-grams.  Every bit position has a vector of ``bits + 1`` binary coordinates,
and for every non-zero vector v there is a mask of the positions whose vector
has an odd overlap with v.  Any ``bits`` positions leave some v that overlaps
none of their vectors, so two fingerprints that differ only there are equal
under that mask (Pagh, *CoveringLSH*, 2018).  One table for each mask thus
brings every close pair together.  A bucket that many fingerprints share is
covered once more on the positions its mask leaves out, after which so few
are free that no bucket can be large.

Documents with equal fingerprints are represented by one, and a table reports
which fingerprints hang together, not every pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.hot_keys import join_counted
from feedlake.llm.staging import table, written
from feedlake.llm.words import LOWER

FINGERPRINT_BITS = 64
SEED = 42

WORD = re.compile(rb"[^\x20\x09-\x0D]+")

# Words of a text that are handled at once.
PIECE_WORDS = 1 << 16

# Fingerprints of a bucket that are compared with each other without being dealt out again.
BUCKET_FINGERPRINTS = 4096


def _ngrams(text: str, length: int) -> Iterator[list[bytes]]:
    """All runs of ``length`` lower-case words joined by spaces, in pieces; of fewer words, the whole sequence."""
    found = (word[0] for word in WORD.finditer(text.encode().translate(bytes(LOWER))))
    words = list(islice(found, PIECE_WORDS))
    if 0 < len(words) < length:
        yield [b" ".join(words)]
    while len(words) >= length:
        yield [b" ".join(run) for run in zip(*(words[k:] for k in range(length)))]
        words = words[len(words) - length + 1 :] + list(islice(found, PIECE_WORDS))


def fingerprint(text: str | None, length: int = 3) -> int:
    """The SimHash of the word n-grams, repeats included; 0 without words."""
    ones, total = np.zeros(FINGERPRINT_BITS, np.uint64), 0
    for ngrams in _ngrams(text or "", length):
        hashes = np.array([xxhash.xxh64_intdigest(ngram, SEED) for ngram in ngrams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, FINGERPRINT_BITS).sum(axis=0)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def covering_masks(positions: list[int], bits: int) -> list[int]:
    """Masks over the bit positions, of which at least one misses any ``bits`` of them."""
    vectors = range(1, 2 ** (bits + 1))
    own = [vectors[k % len(vectors)] for k in range(len(positions))]
    return [sum(1 << p for p, u in zip(positions, own) if (u & v).bit_count() % 2) for v in vectors]


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v - (v >> 63 << 64)).cast("long") for v in values))


def linked_fingerprints(values: np.ndarray, bits: int) -> np.ndarray:
    """For each value, the first one that a chain of links leads to."""
    labels = np.arange(len(values))
    rest, reached = labels, []
    while len(rest):
        if not reached:
            first, reached, rest = rest[0], [rest[0]], rest[1:]
        near = np.bitwise_count(values[rest] ^ values[reached.pop()]) <= bits
        labels[rest[near]] = first
        reached += rest[near].tolist()
        rest = rest[~near]
    return labels


def _edges(bits: int):
    def edges(batches):
        for batch in batches:
            ends = [], []
            for bucket in batch.column(0):
                values = np.asarray(bucket.values)
                labels = linked_fingerprints(values.view(np.uint64), bits)
                linked = labels != np.arange(len(labels))
                ends[0].append(values[linked])
                ends[1].append(values[labels[linked]])
            yield pa.record_batch([pa.array(np.concatenate([*end, np.empty(0, np.int64)])) for end in ends], ["a", "b"])

    return edges


def close_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Edges (a, b) that connect all distinct values of ``fingerprint`` within ``bits`` bits of each other."""
    everywhere = range(FINGERPRINT_BITS)
    masks = covering_masks(list(everywhere), bits)
    finer = [[mask | more for more in covering_masks([p for p in everywhere if not mask >> p & 1], bits)] for mask in masks]
    dealt = prints.select("fingerprint", F.posexplode(_longs(masks)).alias("number", "mask"))
    dealt = dealt.select("fingerprint", "number", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    buckets = written(dealt.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    shared = dealt.join(buckets, ["mask", "key"])
    large = shared.where(F.col("n") > BUCKET_FINGERPRINTS)
    large = large.select("fingerprint", F.explode(F.array(*map(_longs, finer))[F.col("number")]).alias("mask"))
    large = large.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    together = shared.where(F.col("n") <= BUCKET_FINGERPRINTS).select("fingerprint", "mask", "key").unionByName(large)
    together = together.groupBy("mask", "key").agg(F.collect_set("fingerprint").alias("together"))
    return together.select("together").where("size(together) > 1").mapInArrow(_edges(bits), "a long, b long")


def simhash_groups(docs: DataFrame, length: int = 3, bits: int = 3) -> DataFrame:
    """Each document's fingerprint and the component that links of up to ``bits`` differing bits put it in.

    Words are runs of characters other than the space and U+0009 to U+000D,
    with A-Z in lower case.  Returns doc_id, fingerprint (long) and
    component_id, the smallest doc_id that links lead to.

    A null or empty text has the fingerprint 0 and links like any other.  Rows
    that repeat a doc_id are compared each by its own text; a row without one
    is returned too, and its component is null only if no member has one.
    """

    def describe(batches):
        for batch in batches:
            values = [fingerprint(text.as_py(), length) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    prints = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, fingerprint long"), "fingerprints")
    classes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "classes")
    components = connected_components(close_fingerprints(classes, bits)).withColumnRenamed("id", "fingerprint")
    linked = classes.join(components, "fingerprint")
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    alone = classes.join(components, "fingerprint", "left_anti").withColumnRenamed("first", "component_id")
    found = linked.join(lowest, "component").select("fingerprint", "component_id", "n").unionByName(alone)
    return join_counted(prints, written(found, "components"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def documents_by_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits or fewer."""
    groups = simhash_groups(table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
