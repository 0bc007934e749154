"""Toxicity by compression distance: which of two zstandard dictionaries shortens a text more.

One dictionary holds ordinary text, the other the same text and, in front of
it, the passages that set toxic texts apart.  A window of words that only
ordinary text explains compresses alike with both; one with a toxic passage
comes out shorter with the second.  The savings of a document's windows are
turned into a probability by a small calibrated model.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.staging import table

# Labelled documents that the classifier is fitted on at most.  Of a long one
# it learns from this many excerpts, spread over the whole text.
TOXIC_SAMPLE = 1500
ORDINARY_SAMPLE = 6000
EXCERPTS = 20
EXCERPT_CHARACTERS = 1000

WINDOW_WORDS = 8
DICTIONARY_BYTES = 16_384

# Lengths of the word beginnings that are compared between toxic and ordinary text.
BEGINNING_BYTES = (4, 5, 6, 7)
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries' contents and the calibration from window savings to a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=17, hash_log=15, search_log=6, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_dict_id=False, write_checksum=False,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


class _Distance:
    """Features of a text: its largest window savings and how common savings are."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.ordinary, self.toxic = _compressor(ordinary).compress, _compressor(toxic + ordinary).compress

    def features(self, text: str | None) -> list[float]:
        words = (text or "").encode().lower().split()
        savings = [0, 0, 0]
        for at in range(0, len(words), WINDOW_WORDS):
            window = b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "
            saved = len(self.ordinary(window)) - len(self.toxic(window))
            if saved > 0:
                savings.append(saved)
        savings.sort()
        windows = math.log1p(len(words) / WINDOW_WORDS)
        large = sum(s >= 4 for s in savings)
        return [1.0, min(savings[-1], 12), min(savings[-2], 12), min(savings[-3], 12), math.log1p(large), windows]


def _toxic_passages(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Words whose beginnings mark toxic texts: far more common there, in many different surroundings.

    Beginnings catch a stem with all its endings.  A passage that copies of
    one document share always has the same neighbours, so it doesn't count as
    toxic wording however often it was copied.
    """

    def beginnings(word: bytes) -> list[bytes]:
        return [word[:n] for n in BEGINNING_BYTES if len(word) >= n]

    usual = Counter(b for t in ordinary for b in {b for w in set(t.encode().lower().split()) for b in beginnings(w)})
    around, seen = defaultdict(set), Counter()
    for text in toxic:
        words = [b"", *text.encode().lower().split(), b""]
        seen.update({b for w in set(words) for b in beginnings(w)})
        for before, word, after in zip(words, words[1:], words[2:]):
            for beginning in beginnings(word):
                around[beginning].add((before, after))
    least = max(3, len(toxic) // 40)
    marked = {b for b, a in around.items() if len(a) >= least and seen[b] / len(toxic) > 12 * (usual[b] + 0.5) / len(ordinary)}
    words = Counter(w for t in toxic for w in set(t.encode().lower().split()) if marked.intersection(beginnings(w)))
    return sorted(words, key=lambda w: (words[w], w))


def _calibrate(features: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (importance * (p - labels)) + 0.1 * weights
        bend = (features * (importance * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def fit_toxicity(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Fit the dictionaries on one half of the texts and the calibration on the other.

    ``toxic_share`` is the share of toxic texts where the model will be used.
    Without examples of both classes every score is that share.
    """
    share = min(max(toxic_share, 1e-3), 1 - 1e-3)
    prior = (math.log(share / (1 - share)), 0.0, 0.0, 0.0, 0.0, 0.0)
    learn_toxic, learn_ordinary = toxic[::2], ordinary[::2]
    passages = _toxic_passages(learn_toxic, learn_ordinary) if learn_toxic and learn_ordinary else []
    if not passages or len(toxic) < 2 or len(ordinary) < 2:
        return ToxicityModel(b"ordinary", b" ", prior)
    samples = [" ".join(w[at : at + WINDOW_WORDS]).encode() for t in learn_ordinary for w in [t.lower().split()] for at in range(0, len(w), WINDOW_WORDS)]
    try:
        usual = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them as they are
        usual = b" ".join(samples)[:DICTIONARY_BYTES]
    model = ToxicityModel(usual, b" " + b" ".join(passages)[-DICTIONARY_BYTES:] + b" ", prior)
    distance = _Distance(model.ordinary, model.toxic)
    held = [(t, 1) for t in toxic[1::2]] + [(t, 0) for t in ordinary[1::2]]
    labels = np.array([y for _, y in held])
    importance = np.where(labels == 1, share / max(1, labels.sum()), (1 - share) / max(1, (1 - labels).sum())) * len(labels)
    weights = _calibrate(np.array([distance.features(t) for t, _ in held]), labels, importance)
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _excerpts(text: Column) -> Column:
    """The text itself, or evenly spread excerpts of one that is longer than all of them together."""
    last = F.length(text) - EXCERPT_CHARACTERS
    starts = F.sequence(F.lit(0), F.lit(EXCERPTS - 1))
    parts = F.transform(starts, lambda k: F.substring(text, (k * last / (EXCERPTS - 1)).cast("int") + 1, F.lit(EXCERPT_CHARACTERS)))
    return F.when(F.length(text) <= EXCERPTS * EXCERPT_CHARACTERS, text).otherwise(F.concat_ws(" ", parts))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    usable = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    counts = dict(usable.groupBy("toxic").count().collect())
    chosen = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for kind, size in ((0, ORDINARY_SAMPLE), (1, TOXIC_SAMPLE))]
    rows = (
        docs.where("text is not null")
        .select("doc_id", "text")
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        .select("doc_id", _excerpts(F.col("text")).alias("text"), "toxic")
        .collect()
    )
    rows.sort(key=lambda r: (zlib.crc32(str(r.doc_id).encode()), r.doc_id))
    total = sum(counts.values())
    return fit_toxicity([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0], counts.get(1, 0) / total if total else 0.0)


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to their probabilities of being toxic."""
    distance, weights = _Distance(model.ordinary, model.toxic), np.array(model.weights)

    def score(texts: pa.Array) -> np.ndarray:
        features = np.array([distance.features(t.as_py()) for t in texts]).reshape(-1, len(weights))
        return 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each document's probability of being toxic, from its whole text.

    Returns doc_id and score, one row per input row.  A null or empty text
    has no window and gets the score of a text without any savings.
    """

    def score(batches):
        probability = _scorer(model)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(probability(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, each row judged by its own text.

    A null or empty text has no toxic passage: it scores like any text without
    savings and stays, unless nearly all labelled documents are toxic.
    """
    model, text = learn_toxicity(docs, labels), docs.columns.index("text")

    def keep(batches):
        probability = _scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(probability(batch.column(text)) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity and mark those to reject."""
    docs = table(spark, tables_dir, "documents")
    scores = score_toxicity(docs, learn_toxicity(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
