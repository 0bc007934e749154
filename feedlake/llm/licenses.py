"""License notices in text, by templates with optional and replaceable regions.

Each template is compiled into an automaton over words that accepts a notice
only if its mandatory wording matches exactly.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.license_texts import DENIALS, TEMPLATES
from feedlake.llm.staging import table
from feedlake.llm.words import ALPHANUMERIC, LOWER, chunks, utf8, word_bounds, word_hashes

# Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text: str) -> list[str]:
    """Letters and digits in runs, A-Z in lower case; everything beyond ASCII belongs to words."""
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


class Template:
    """An automaton over words that accepts a notice only if all its mandatory wording is there.

    Each state has words that lead on, perhaps a step for any word but some,
    and states that are reached without a word.
    """

    def __init__(self, markup: str) -> None:
        self.steps: list[dict[str, int]] = [{}]
        self.refused: list[set[str] | None] = [None]
        self.skips: list[set[int]] = [set()]
        opened: list[int] = []
        for part in re.findall(r"\[|\]|<[^>]+>|[^\[\]<]+", markup):
            here = len(self.steps) - 1
            if part == "[":
                opened.append(here)
            elif part == "]":
                self.skips[opened.pop()].add(here)
            elif part.startswith("<not "):
                self._extend(set(words_of(part)[1:]))
            elif part[0] == "<":
                for _ in range(int(part[1:-1])):
                    self._extend(set())
                for state in range(here, len(self.steps) - 1):
                    self.skips[state].add(len(self.steps) - 1)
            else:
                for word in words_of(part):
                    self.steps[-1][word] = len(self.steps)
                    self._extend(None)
        self.start = tuple(words_of(re.split(r"[\[<]", markup, maxsplit=1)[0])[:2])

    def _extend(self, refused: set[str] | None) -> None:
        self.refused[-1] = refused
        self.steps.append({})
        self.refused.append(None)
        self.skips.append(set())

    def _closure(self, states: set[int]) -> set[int]:
        work = list(states)
        while work:
            for state in self.skips[work.pop()] - states:
                states.add(state)
                work.append(state)
        return states

    def accepts(self, words: list[str], at: int) -> bool:
        """Whether the notice stands at word ``at``, and isn't denied just before it."""
        if not DENIALS.isdisjoint(words[max(0, at - 3) : at]):
            return False
        states, last = self._closure({0}), len(self.steps) - 1
        while last not in states and states and at <= len(words):
            word = words[at] if at < len(words) else ""
            known = {self.steps[s][word] for s in states if word in self.steps[s]}
            other = {s + 1 for s in states if self.refused[s] is not None and word not in self.refused[s]}
            states = self._closure(known | other)
            at += 1
        return last in states


_COMPILED = [(label, Template(markup)) for label, all_ in TEMPLATES.items() for markup in all_]
_SPLIT = [(phrase.split(), label) for phrase, label in PHRASES.items()]


def scan_words(words: list[str]) -> tuple[int, int | None, int | None, set[str], set[str], float]:
    """Places and labels of phrases, labels of matching templates, and the score."""
    places, named, noticed = [], set(), set()
    for at, pair in enumerate(zip(words, words[1:])):
        for phrase, label in _SPLIT:
            if pair[0] == phrase[0] and words[at : at + len(phrase)] == phrase:
                places.append(at)
                named.add(label)
        for label, template in _COMPILED:
            if template.start == pair and template.accepts(words, at):
                noticed.add(label)
    score = 1.0 if noticed else 0.5 if named else 0.0
    return len(places), min(places, default=None), max(places, default=None), named, named | noticed, score


def _starts() -> list[tuple[np.uint64, np.uint64]]:
    """Fingerprints of the first two words of every phrase and template."""
    pairs = sorted({tuple(p[:2]) for p, _ in _SPLIT} | {t.start for _, t in _COMPILED})
    data = np.frombuffer(" ".join(w for p in pairs for w in p).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]), ALPHANUMERIC)
    hashes = word_hashes(data, starts, ends)
    return list(zip(hashes[::2], hashes[1::2]))


def _scan(batches):
    pairs = _starts()
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        rows = []
        for first, end in chunks(offsets):
            text = LOWER[data[offsets[first] : offsets[end]]]
            starts, ends, bounds = word_bounds(text, offsets[first : end + 1] - offsets[first], ALPHANUMERIC)
            hashes = word_hashes(text, starts, ends)
            begins = np.zeros(len(hashes) + 1, bool)
            for one, two in pairs:
                begins[: max(0, len(hashes) - 1)] |= (hashes[:-1] == one) & (hashes[1:] == two)
            seen = np.concatenate([[0], np.cumsum(begins)])
            for row, n in enumerate(np.diff(bounds).tolist()):
                if seen[bounds[row + 1]] == seen[bounds[row]]:
                    rows.append((n, 0, None, None, "", "", 0.0))
                    continue
                places, low, high, named, labels, score = scan_words(words_of(batch.column(1)[first + row].as_py()))
                rows.append((n, places, low, high, ",".join(sorted(named)), ",".join(sorted(labels)), score))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*rows) if rows else [()] * 7
        yield pa.record_batch(
            [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )


def find_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each document names or grants.

    Returns doc_id, n_words, n_base (places of the naming phrases), first_word
    and last_word (their smallest and largest start in words, from 0),
    base_labels (of these phrases), labels (of phrases and notices) and score:
    1 with a full notice, 0.5 with a name alone, else 0.  A null or empty text
    has no words and no labels.  One row per input row.
    """
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, schema)


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return find_licenses(table(spark, tables_dir, "documents"))
