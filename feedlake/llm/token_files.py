"""Token ids in compressed files, coded with a static range asymmetric numeral system.

One table of id frequencies, counted over all documents, serves every block.
A block holds whole documents and is coded by many interleaved states, so a
reader decodes them side by side.  Blocks are independent; within one,
checkpoints let a reader start further in, and a checksum covers its ids.

A block's bytes are little-endian: the header ``BLOCK``, the checkpoints (for
each the offset of its next word, then all states), and the coded 32-bit words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import new_folder, table, written
from feedlake.llm.tokens import tokenizer_definition, word_encoder

# Magic, format version, ids, states, steps between checkpoints, checksum of the ids.
BLOCK = struct.Struct("<4sIIIII")
MAGIC = b"TOKB"

# Frequencies are scaled to this many bits, and states stay between 2^31 and 2^63.
SCALE_BITS = 18
LOWEST = np.uint64(1 << 31)

BLOCK_IDS = 1 << 18
STATES = 1024
CHECKPOINT_STEPS = 128


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2^SCALE_BITS, at least 1 for every id that occurs."""
    total, room = counts.sum(), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    used = counts > 0
    if used.sum() > room:
        raise ValueError(f"{used.sum()} distinct ids don't fit a table of {room}")
    scaled = np.where(used, 1 + np.floor(counts * ((room - used.sum()) / total)), 0).astype(np.int64)
    scaled[np.argmax(scaled)] += room - scaled.sum()
    return scaled


def encode_block(ids: np.ndarray, frequencies: np.ndarray) -> bytes:
    """One block of ids in the file format."""
    below = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
    often = frequencies.astype(np.uint64)
    states = max(1, min(STATES, len(ids) // 64))
    steps = -(-len(ids) // states)
    x = np.full(states, LOWEST, np.uint64)
    words, marks = [np.empty(0, np.uint32)] * steps, []
    for step in range(steps - 1, -1, -1):
        now = ids[step * states : (step + 1) * states]
        f, head = often[now], x[: len(now)]
        full = head >= f << np.uint64(63 - SCALE_BITS)
        words[step] = head[full].astype(np.uint32)
        head = np.where(full, head >> np.uint64(32), head)
        whole = head // f
        x[: len(now)] = (whole << np.uint64(SCALE_BITS)) + (head - whole * f) + below[now]
        if step % CHECKPOINT_STEPS == 0:
            marks.append((step, x.copy()))
    before = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    points = b"".join(struct.pack("<I", before[step]) + state.astype("<u8").tobytes() for step, state in reversed(marks))
    head = BLOCK.pack(MAGIC, 1, len(ids), states, CHECKPOINT_STEPS, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + points + np.concatenate([*words, np.empty(0, np.uint32)]).astype("<u4").tobytes()


def decode_block(data: bytes, frequencies: np.ndarray, symbols: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """The block's ids from a checkpoint on; all of them are checked against the checksum."""
    magic, version, count, states, every, crc = BLOCK.unpack_from(data)
    if magic != MAGIC or version != 1:
        raise ValueError("not a block of token ids")
    steps = -(-count // states)
    points = -(-steps // every)
    size = 4 + 8 * states
    at = BLOCK.size + points * size
    words = np.frombuffer(data, "<u4", offset=at).astype(np.uint64)
    if not count:
        return np.empty(0, np.uint32)
    here = BLOCK.size + checkpoint * size
    (word,) = struct.unpack_from("<I", data, here)
    x = np.frombuffer(data, "<u8", states, here + 4).astype(np.uint64)
    below, often = (np.cumsum(frequencies) - frequencies).astype(np.uint64), frequencies.astype(np.uint64)
    out = np.empty(count - checkpoint * every * states, np.uint32)
    for step in range(checkpoint * every, steps):
        active = min(states, count - step * states)
        head = x[:active]
        slot = head & np.uint64((1 << SCALE_BITS) - 1)
        now = symbols[slot]
        head = often[now] * (head >> np.uint64(SCALE_BITS)) + slot - below[now]
        low = np.flatnonzero(head < LOWEST)
        head[low] = (head[low] << np.uint64(32)) | words[word : word + len(low)]
        word += len(low)
        x[:active] = head
        start = (step - checkpoint * every) * states
        out[start : start + active] = now
    if not checkpoint and zlib.crc32(out.astype("<u4").tobytes()) != crc:
        raise ValueError("a block of token ids doesn't match its checksum")
    return out


def _blocks(definition: str, end_id: int):
    """Gather sorted documents into blocks of about BLOCK_IDS ids."""

    def block(part: int, within: int, held: list) -> pa.RecordBatch:
        ids = np.concatenate([ids for _, ids in held]).astype("<u4")
        columns = {
            "part": pa.array([part], pa.int32()), "within": pa.array([within], pa.int64()), "n_tokens": pa.array([len(ids)], pa.int64()),
            "doc_ids": pa.array([[d for d, _ in held]], pa.list_(pa.int64())), "lengths": pa.array([[len(i) for _, i in held]], pa.list_(pa.int64())),
            "ids": pa.array([ids.tobytes()], pa.binary()),
        }
        return pa.record_batch(columns)

    def blocks(batches):
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        held, size, within = [], 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1), end_id)):
                held.append((doc_id, ids.copy()))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block(part, within, held)
                    held, size, within = [], 0, within + size
        if held:
            yield block(part, within, held)

    return blocks


def _count_ids(batches):
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            more = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
            counts = np.pad(counts, (0, max(0, len(more) - len(counts))))
            counts[: len(more)] += more
    used = np.flatnonzero(counts)
    yield pa.record_batch({"id": used, "n": counts[used]})


def write_token_files(docs: DataFrame, path: str, end_id: int = 1, tokenizer: str | None = None) -> None:
    """Encode all texts, in ascending doc_id order, into token files under ``path``.

    Each document is closed with ``end_id``; a null or empty text is that id
    alone.  Rows without doc_id come first; rows that repeat one follow each
    other.  ``path`` gets two tables: frequencies (the shared table) and
    blocks (each with its first token's place, its documents and its bytes).
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part int, within long, n_tokens long, doc_ids array<long>, lengths array<long>, ids binary"
    blocks = written(rows.mapInArrow(_blocks(tokenizer_definition(tokenizer), end_id), schema), "tokens")
    counted = blocks.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    frequencies = scaled_frequencies(counts)

    def encode(batches):
        word_encoder.cache_clear()  # this worker may still hold the words it met while tokenising
        for batch in batches:
            for row in range(len(batch)):
                one = batch.slice(row, 1)
                coded = encode_block(np.frombuffer(one.column("ids")[0].as_py(), "<u4"), frequencies)
                yield pa.record_batch([*(one.column(c) for c in ("part", "start", "doc_ids", "lengths")), pa.array([coded], pa.binary())], ["part", "start", "doc_ids", "lengths", "data"])

    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("base"))
    placed = blocks.join(F.broadcast(parts), "part")  # one row per partition
    placed = placed.select("part", (F.col("base") + F.col("within")).alias("start"), "doc_ids", "lengths", "ids")
    placed.mapInArrow(encode, "part int, start long, doc_ids array<long>, lengths array<long>, data binary").write.parquet(f"{path}/blocks")
    docs.sparkSession.createDataFrame([(i, int(f)) for i, f in enumerate(frequencies) if f], "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode token files: doc_id, start (ids of all documents before it) and ids, end id included."""
    stored = spark.read.schema("id long, frequency long").parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(stored["id"].max()) + 1 if len(stored) else 1, np.int64)
    frequencies[stored["id"]] = stored["frequency"]

    def decode(batches):
        symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        for batch in batches:
            for start, doc_ids, lengths, data in zip(*batch.columns):
                ids = decode_block(data.as_py(), frequencies, symbols).astype(np.int32)
                bounds = np.concatenate([[0], np.cumsum(np.asarray(lengths.values))])
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
                yield pa.record_batch([doc_ids.values, pa.array(bounds[:-1] + start.as_py()), lists], ["doc_id", "start", "ids"])

    blocks = spark.read.schema("start long, doc_ids array<long>, lengths array<long>, data binary").parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids array<int>")


def _digest(batches):
    for batch in batches:
        ids = batch.column(2)
        values, bounds = np.asarray(ids.flatten()).astype("<u4"), np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths()))]).astype(int)
        crcs = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.diff(bounds)), pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and report what a reader finds there."""
    path = new_folder(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
