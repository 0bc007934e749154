"""Token ids of whole text columns, with the tokenizers library.

Running text repeats its words, so each worker encodes a distinct word once
and then copies its ids.  The text is cut only where the tokenizer cuts it
too: at ASCII white space, and between an ASCII letter and an ASCII
punctuation mark other than the apostrophe.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from feedlake.llm.words import LOWER, chunks, utf8, word_hashes

# Bytes of text handled together, and distinct words a worker remembers.
CHUNK_BYTES = 1 << 21
REMEMBERED_WORDS = 1_000_000

_SPACE, _LETTER, _MARK, _OTHER = 0, 1, 2, 4
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"]] = _MARK


def _byte_letters() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 characters stand for themselves, other bytes follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder:
    """Encodes text columns with one tokenizer whose words don't depend on their neighbours."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.known = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.again = np.empty(0, bool)
        self.ids = np.empty(0, np.uint32)

    def _ids_of(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known words at ``place``, one word after another, and the ids before each word."""
        count = self.count[place]
        before = np.concatenate([[0], np.cumsum(count)])
        return self.ids[np.arange(before[-1]) + np.repeat(self.first[place] - before[:-1], count)], before

    def _make_room(self) -> None:
        """Forget the words that came in one chunk only since the last time; most words of a large corpus do."""
        kept = np.flatnonzero(self.again)
        if len(kept) > REMEMBERED_WORDS // 2:
            kept = kept[:0]
        self.ids, before = self._ids_of(kept)
        self.known, self.first, self.count = self.known[kept], before[:-1], self.count[kept]
        self.again = np.zeros(len(kept), bool)

    def _encode_word(self, word: str) -> list[int]:
        lower = "".join(c.lower() for c in word)
        if lower.isalpha() and unicodedata.is_normalized("NFC", lower):
            return [t.id for t in self.tokenizer.model.tokenize(lower.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self._encode_word(w) for w in words]
        count = np.array([len(x) for x in ids], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.again = np.concatenate([self.again, np.zeros(len(hashes), bool)])[order]

    def _chunk(self, text: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        text = LOWER[text]
        kinds = _KINDS[text]
        cut = np.zeros(len(text) + 1, bool)
        cut[offsets] = True
        cut[1:-1] |= (kinds[1:] ^ kinds[:-1]) == (_LETTER ^ _MARK)
        cut[1:-1] |= (kinds[1:] == _SPACE) | (kinds[:-1] == _SPACE)
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        word = kinds[starts] != _SPACE if len(starts) else np.empty(0, bool)
        starts, ends = starts[word], ends[word]
        hashes, at, back = np.unique(word_hashes(text, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > REMEMBERED_WORDS:
            self._make_room()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool) if not len(self.known) else self.known[np.minimum(place, len(self.known) - 1)] != hashes
        self.again[place[~new]] = True
        if new.any():
            data = text.tobytes()
            self._learn(hashes[new], [data[a:b].decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            place = np.searchsorted(self.known, hashes)
        ids, before = self._ids_of(place[back])
        bounds = before[np.searchsorted(starts, offsets)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def encode(self, column, end_id: int) -> Iterator[np.ndarray]:
        """Each text's ids with ``end_id`` behind them; null counts as empty."""
        data, offsets = utf8(column)
        for first, end in chunks(offsets, CHUNK_BYTES):
            text = data[offsets[first] : offsets[end]]
            raw = text.tobytes()
            if any(s in raw for s in self.special):  # these strings are tokens of their own wherever they stand
                for row in range(first, end):
                    whole = data[offsets[row] : offsets[row + 1]].tobytes().decode()
                    yield np.array([*self.tokenizer.encode(whole, add_special_tokens=False).ids, end_id], np.uint32)
                continue
            ids, bounds = self._chunk(text, offsets[first : end + 1] - offsets[first], end_id)
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield ids[a:b]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    return WordEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the word tokenizer in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
