"""Secrets in text, also where they are hidden under layers of encoding.

Each text is scanned, then decoded and scanned again, until nothing new comes
out.  URL and Unicode escapes are undone in place, so a key and its value stay
together, and a secret is reported where its characters stand in the original
text.  A secret inside base64 is reported at the whole encoded piece.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.staging import table

# Kinds in the order they are listed at one place: pattern, the group that is measured, its least length.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
ORDER = {kind: at for at, kind in enumerate(KINDS)}

# Escapes that are undone in place: runs of percent escapes, and Unicode escapes.
ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u([0-9A-Fa-f]{4})")

# Base64 in one line, and over several; line ends may be escaped themselves.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
LINE_END = r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
WRAPPED = re.compile(rf"[A-Za-z0-9+/_-]{{16,}}(?:{LINE_END}[A-Za-z0-9+/_-]+)+={{0,2}}")
LINE = re.compile(r"(?:(?<=\\n)|(?<![A-Za-z0-9+/_\\-]))[A-Za-z0-9+/_-]+={0,2}")

# The fewest ASCII characters in a row that a secret or another layer needs: "token=" and a value of eight.
READABLE = re.compile(rb"[\t-\r\x20-\x7E]{14}")

# Compressed bytes that are unpacked at a time, few enough for any ratio, and
# bytes and characters that are gathered from them before they are scanned.
STEP_BYTES = 256
CHUNK_BYTES = 1 << 16
PART_CHARACTERS = 1 << 20

# Places where no secret, escape or encoded piece goes on: a long text may be cut behind them.
CUT = re.compile(r"[,;(){}\[\]<>!?|&@#$*~^`]|\n\n|\n[A-Za-z0-9.]{1,15}\n|\x20[A-Za-z0-9.]+\x20(?=[A-Za-z0-9])")


def scan(text: str) -> list[tuple[str, int, int]]:
    """Secrets that stand openly in a text: kind, start and end."""
    found = []
    for kind, (pattern, group, least) in KINDS.items():
        if kind != "access" or "AKIA" in text:
            found += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return found


def _members(chunks: Iterable[bytes], new: Callable) -> Iterator[bytes]:
    """What a compressed stream holds, through all its members; at damaged bytes it ends."""
    codec, out = new(), bytearray()
    for data in (chunk[at : at + STEP_BYTES] for chunk in chunks for at in range(0, len(chunk), STEP_BYTES)):
        while data:
            codec = codec or new()
            try:
                out += codec.decompress(data)
            except (zlib.error, zstandard.ZstdError):
                if out:
                    yield bytes(out)
                return
            data = b""
            if codec.eof:
                data, codec = codec.unused_data.lstrip(b"\0"), None
        if len(out) >= CHUNK_BYTES:
            yield bytes(out)
            out.clear()
    if out:
        yield bytes(out)


def _compression(data: bytes) -> Callable | None:
    """What makes a decompressor for these bytes, if they carry the mark of one and it can read them."""
    new = None
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        new = lambda: zlib.decompressobj(47)
    elif data[:4] == b"\x28\xb5\x2f\xfd":
        new = lambda: zstandard.ZstdDecompressor().decompressobj()
    return new if new and next(_members([data], new), None) else None


def _unpacked(data: bytes) -> Iterator[bytes] | None:
    """The bytes with every compression undone, chunk by chunk; None if there is none."""
    chunks, first = None, data
    while new := _compression(first):
        inner = _members(chunks or [data], new)
        before, first = first, next(inner)
        chunks = chain([first], inner)
        if before.startswith(first):  # a stream that unpacks to itself
            break
    return chunks


def _in_parts(chunks: Iterable[bytes]) -> Iterator[str]:
    """The text of a stream in parts that no secret or encoded piece reaches across."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    held, size = [], 0
    for chunk in chunks:
        text = decoder.decode(chunk)
        if size >= PART_CHARACTERS and (cut := CUT.search(text)):
            yield "".join([*held, text[: cut.end()]])
            held, size, text = [], 0, text[cut.end() :]
        held.append(text)
        size += len(text)
    yield "".join([*held, decoder.decode(b"", True)])


def _decoded_base64(piece: str) -> Iterator[str]:
    """What a piece of base64 may say, as it stands and unpacked, in parts if it is long.

    Bytes that are no text are replaced.  Text in UTF-16 or UTF-32 also comes
    without its zero bytes, which leaves its ASCII characters.
    """
    body = piece.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]  # one letter alone stands for no byte
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    plain = [data] if READABLE.search(data.replace(b"\0", b"")) else None
    for chunks in (plain, _unpacked(data)):
        for part in _in_parts(chunks) if chunks is not None else ():
            yield part
            if "\0" in part:
                yield part.replace("\0", "")


def unescaped(text: str) -> tuple[str, np.ndarray]:
    """The text with its escapes undone, and where each of its characters, and the end, stood before."""
    parts, places, at = [], [], 0
    for m in ESCAPE.finditer(text):
        if m[1]:
            plain, widths = chr(int(m[1], 16)), [6]
        else:
            plain = bytes.fromhex(m[0].replace("%", "")).decode(errors="surrogateescape")
            widths = [3 * len(c.encode(errors="surrogateescape")) for c in plain]
        parts += text[at : m.start()], plain
        places += np.arange(at, m.start()), m.start() + np.cumsum([0, *widths[:-1]])
        at = m.end()
    return "".join([*parts, text[at:]]), np.concatenate([*places, np.arange(at, len(text) + 1)])


def _wrapped_blocks(text: str) -> Iterator[list[tuple[int, int]]]:
    """Lines that may be one piece of base64: all of one width, but for a shorter first and last one.

    A word of ordinary text before or after looks like such a line, so each
    block also comes without them.
    """
    for m in WRAPPED.finditer(text):
        lines = [line.span() for line in LINE.finditer(text, *m.span())]
        widths = [end - start for start, end in lines]
        first = 0
        while first < len(lines) - 1:
            body = first + (widths[first] < widths[first + 1])
            last = body
            while last + 1 < len(lines) and widths[last + 1] == widths[body]:
                last += 1
            tail = last + (last + 1 < len(lines) and widths[last + 1] < widths[body])
            for start in {first, body}:
                for end in {last, tail}:
                    if end > start:
                        yield lines[start : end + 1]
            first = max(last, first + 1)


def layers(text: str, place: Callable[[int, int], tuple[int, int]]) -> Iterator[tuple[str, Callable[[int, int], tuple[int, int]]]]:
    """What a text decodes to; ``place`` gives the original span of a span, and comes with each layer anew."""
    if ("%" in text or "\\u" in text) and ESCAPE.search(text):
        plain, places = unescaped(text)
        yield plain, lambda start, end: place(int(places[start]), int(places[end]))
    pieces = [(*m.span(), m[0]) for m in BASE64.finditer(text)]
    pieces += [(lines[0][0], lines[-1][1], "".join(text[a:b] for a, b in lines)) for lines in _wrapped_blocks(text)]
    for start, end, piece in pieces:
        whole = place(start, end)
        for plain in _decoded_base64(piece):
            yield plain, lambda _start, _end, whole=whole: whole


def find_hidden(text: str) -> list[tuple[str, int, int]]:
    """Secrets under encodings, at any depth; a layer that was seen before is not opened again."""
    found, seen = set(), {(hash(text), len(text), 0, len(text))}
    work = [layers(text, lambda start, end: (start, end))]
    while work:
        plain, place = next(work[-1], (None, None))
        if plain is None:
            work.pop()
        elif (key := (hash(plain), len(plain), *place(0, len(plain)))) not in seen:
            seen.add(key)
            found.update((kind, *place(start, end)) for kind, start, end in scan(plain))
            work.append(layers(plain, place))
    return sorted(found)


def _listed(spans) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(set(spans), key=lambda s: (s[1], ORDER[s[0]], s[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every document's secrets, by kind and place.

    Returns doc_id, n_assign, n_access and n_hex (those that stand openly),
    base_sha256 (of their list) and spans (all, hidden ones included), each
    as kind:start:end in characters with the end excluded.  A null or empty
    text has none.  One row per input row.
    """

    def find(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                text = text or ""
                open_ = scan(text)
                hidden = find_hidden(text)
                kinds = [k for k, _, _ in open_]
                rows.append((*(kinds.count(k) for k in KINDS), hashlib.sha256(_listed(open_).encode()).hexdigest(), _listed(open_ + hidden)))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document."""
    return find_secrets(table(spark, tables_dir, "documents"))
