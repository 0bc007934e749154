"""Removal of passages that also stand elsewhere in the corpus.

A window of consecutive words is removed when its word sequence starts at any
other place too.  Equal windows hold the same smallest fingerprint among their
short word runs, so the corpus is first reduced to these anchors.  Only
windows whose anchor may occur twice are counted, and the repeated ones are
joined back to their documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.staging import table
from feedlake.llm.words import NOT_SPACE, chunks, run_hashes, utf8, word_bounds, word_hashes

# Words of the short runs that anchors are chosen from.  Longer runs let fewer
# windows through that share a common line but not the whole window.
ANCHOR_WORDS = 24

# Bits of the filter that says which anchors may repeat (8 MB).  A larger
# corpus fills it, which lets more windows through to be counted.
FILTER_BITS = 26


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """The minimum or maximum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _windows(column, length: int):
    """For each chunk of rows: its first row, word bounds by row, anchor candidates, and each window's fingerprint, anchor and row."""
    data, offsets = utf8(column)
    runs = length - min(ANCHOR_WORDS, length) + 1
    for first, end in chunks(offsets):
        text = data[offsets[first] : offsets[end]]
        starts, ends, bounds = word_bounds(text, offsets[first : end + 1] - offsets[first], NOT_SPACE)
        if len(starts) < length:
            continue
        words = word_hashes(text, starts, ends)
        short = run_hashes(words, min(ANCHOR_WORDS, length))
        row = np.repeat(np.arange(end - first), np.diff(bounds))
        whole = row[: len(words) - length + 1] == row[length - 1 :]
        yield first, bounds, row, short, run_hashes(words, length), _sliding(short, runs, np.minimum), whole, runs


def _anchors(length: int):
    """Every place that is the anchor of a window, by its leading 32 bits, counted within the batch."""

    def anchors(batches):
        for batch in batches:
            for _, _, _, short, _, lowest, whole, runs in _windows(batch.column(0), length):
                serving = np.concatenate([np.zeros(runs - 1, np.uint64), np.where(whole, lowest, np.uint64(0)), np.zeros(runs - 1, np.uint64)])
                chosen = short[_sliding(serving, runs, np.maximum) == short]
                values, counts = np.unique((chosen >> np.uint64(32)).astype(np.uint32), return_counts=True)
                yield pa.record_batch({"anchor": values.view(np.int32), "n": counts.astype(np.int32)})

    return anchors


def _suspects(may_repeat: np.ndarray, length: int):
    """Windows whose anchor may stand at two places."""

    def suspects(batches):
        for batch in batches:
            keys = np.asarray(batch.column(0))
            for first, bounds, row, _, window, lowest, whole, _ in _windows(batch.column(1), length):
                cell = (lowest >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                at = np.flatnonzero(whole & ((may_repeat[cell >> 6] >> (cell & 63)) & 1).astype(bool))
                yield pa.record_batch({"window": window[at].view(np.int64), "document": keys[first + row[at]], "at": (at - bounds[row[at]]).astype(np.int32)})

    return suspects


def _without(length: int):
    def without(batches):
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode().split()
                removed = np.zeros(len(words) + 1, np.int64)
                if places.is_valid:
                    at = np.asarray(places.values)
                    np.add.at(removed, at, 1)
                    np.add.at(removed, at + length, -1)
                gone = np.cumsum(removed)[:-1] > 0
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words)
                rows.append((len(words), int(gone.sum()), kept.decode()))
            total, gone, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return without


def remove_repeated_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Each document without the words of any ``length``-word window that also starts elsewhere.

    Words are runs of characters other than the space and U+0009 to U+000D,
    unchanged; another place may be in the same document or in a row that
    repeats it.  All windows are judged on the input.  Returns doc_id,
    n_words, n_removed and kept (the words that stay, joined by one space).
    A null or empty text, or one shorter than a window, loses nothing.
    Windows are compared by 64-bit fingerprints.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("document"))
    anchors = docs.select("text").mapInArrow(_anchors(length), "anchor int, n int").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    cell = F.shiftrightunsigned("anchor", 32 - FILTER_BITS)
    bits = anchors.groupBy(F.shiftright(cell, 6).alias("slot")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {32 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
    may_repeat = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    may_repeat[bits["slot"]] = bits["bits"]
    suspects = docs.select("document", "text").mapInArrow(_suspects(may_repeat, length), "window long, document long, at int")
    repeated = suspects.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select(F.col("window").alias("repeated"))
    places = suspects.join(repeated, F.col("window") == F.col("repeated"), "left_semi").groupBy("document").agg(F.collect_set("at").alias("places"))
    return docs.join(places, "document", "left").select("doc_id", "text", "places").mapInArrow(_without(length), "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a fingerprint of what stays."""
    kept = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
