"""Lexicon-based article sentiment (Taboada et al., Computational Linguistics 37(2), 2011).

1. Text is title and description joined by a space, lower-cased.
2. Tokens are maximal runs of Unicode letters and ASCII apostrophes.
3. A hit is a token that is a lexicon word.
4. An intensifier right before a hit multiplies its polarity and
   subjectivity by the intensifier's factor.
5. A negator right before the hit, or before its intensifier, multiplies
   polarity by -0.5.
6. Each hit is clamped to polarity [-1, 1] and subjectivity [0, 1]; the
   scores are the means over hits, and text without hits scores (0.0, 0.0).

The word list is a table ``(word, kind, polarity, subjectivity, factor)`` with
kinds ``word``, ``intensifier`` and ``negator``, so users can replace it.  A
small list is inlined into the plan as literal maps: scoring is then one
projection over array expressions, with no shuffle and no Python, and works
unchanged in streams.  A long list stays a table: the tokens, with those before
them, are joined to it, so neither the plan nor a task holds the list.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedlake.functions import article_text

TOKEN_PATTERN = r"[\p{L}']+"
NEGATION = -0.5


@dataclass(frozen=True)
class Lexicon:
    """A sentiment word list: hits, intensifiers with factors, and negators."""

    words: dict[str, tuple[float, float]]
    intensifiers: dict[str, float]
    negators: frozenset[str]

    @classmethod
    def from_rows(cls, rows) -> "Lexicon":
        words: dict[str, tuple[float, float]] = {}
        intensifiers: dict[str, float] = {}
        negators: set[str] = set()
        for r in rows:
            word, kind = r["word"], r["kind"]
            if word is None or kind is None:
                continue
            if kind == "word":
                words[word] = (float(r["polarity"] or 0.0), float(r["subjectivity"] or 0.0))
            elif kind == "intensifier":
                intensifiers[word] = float(r["factor"] if r["factor"] is not None else 1.0)
            elif kind == "negator":
                negators.add(word)
        return cls(words, intensifiers, frozenset(negators))

    @property
    def size(self) -> int:
        return len(self.words) + len(self.intensifiers) + len(self.negators)


def load_lexicon(lexicon: DataFrame) -> Lexicon:
    """Read a word-list table, a dictionary that doesn't grow with the texts."""
    return Lexicon.from_rows(lexicon.select("word", "kind", "polarity", "subjectivity", "factor").collect())


def _literal_map(entries: dict) -> Column:
    if not entries:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in entries]), F.array(*[F.lit(float(v)) for v in entries.values()])
    )


def tokenize(text: Column) -> Column:
    """Lower-cased tokens: maximal runs of Unicode letters and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _score_inline(tokens: Column, lex: Lexicon) -> Column:
    pol = _literal_map({w: p for w, (p, _) in lex.words.items()})
    subj = _literal_map({w: s for w, (_, s) in lex.words.items()})
    factor = _literal_map(lex.intensifiers)
    negators = F.array(*[F.lit(w) for w in sorted(lex.negators)]) if lex.negators else F.array().cast("array<string>")

    def hit(tok: Column, i: Column) -> Column:
        prev = F.get(tokens, i - 1)
        prev2 = F.get(tokens, i - 2)
        boost = F.try_element_at(factor, prev)
        scale = F.coalesce(boost, F.lit(1.0))
        negated = F.coalesce(F.array_contains(negators, prev), F.lit(False)) | (
            boost.isNotNull() & F.coalesce(F.array_contains(negators, prev2), F.lit(False))
        )
        p = F.try_element_at(pol, tok) * scale * F.when(negated, F.lit(NEGATION)).otherwise(F.lit(1.0))
        s = F.try_element_at(subj, tok) * scale
        return F.when(
            F.try_element_at(pol, tok).isNotNull(),
            F.struct(
                F.greatest(F.lit(-1.0), F.least(F.lit(1.0), p)).alias("p"),
                F.greatest(F.lit(0.0), F.least(F.lit(1.0), s)).alias("s"),
            ),
        )

    hits = F.filter(F.transform(tokens, hit), lambda h: h.isNotNull())
    zero = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("n"))
    total = F.aggregate(
        hits,
        zero,
        lambda acc, h: F.struct(
            (acc["p"] + h["p"]).alias("p"), (acc["s"] + h["s"]).alias("s"), (acc["n"] + 1).alias("n")
        ),
    )
    n = total["n"]
    scores = F.struct(
        F.when(n > 0, total["p"] / n).otherwise(F.lit(0.0)).alias("polarity"),
        F.when(n > 0, total["s"] / n).otherwise(F.lit(0.0)).alias("subjectivity"),
    )
    # A hash-set overlap test first: text without any lexicon word skips the
    # per-token pass and scores zero.
    words = F.array(*[F.lit(w) for w in lex.words]) if lex.words else F.array().cast("array<string>")
    none = F.struct(F.lit(0.0).alias("polarity"), F.lit(0.0).alias("subjectivity"))
    return F.when(F.coalesce(F.arrays_overlap(tokens, words), F.lit(False)), scores).otherwise(none)


def score_text_python(text: str | None, lex: Lexicon) -> tuple[float, float]:
    """The same scoring rule in plain Python, for word lists too large to inline."""
    if not text:
        return 0.0, 0.0
    tokens = regex.findall(r"[\p{L}']+", text.lower())
    total_p = total_s = 0.0
    n = 0
    for i, tok in enumerate(tokens):
        if tok not in lex.words:
            continue
        p, s = lex.words[tok]
        prev = tokens[i - 1] if i >= 1 else None
        prev2 = tokens[i - 2] if i >= 2 else None
        boost = lex.intensifiers.get(prev) if prev is not None else None
        scale = boost if boost is not None else 1.0
        negated = (prev in lex.negators) or (boost is not None and prev2 in lex.negators)
        p = p * scale * (NEGATION if negated else 1.0)
        s = s * scale
        total_p += max(-1.0, min(1.0, p))
        total_s += max(0.0, min(1.0, s))
        n += 1
    if n == 0:
        return 0.0, 0.0
    return total_p / n, total_s / n


def _score_broadcast(text: Column, lex: Lexicon, spark) -> Column:
    shared = spark.sparkContext.broadcast(lex)

    @pandas_udf("struct<polarity: double, subjectivity: double>")
    def score(texts: pd.Series) -> pd.DataFrame:
        lx = shared.value
        pairs = [score_text_python(t, lx) for t in texts]
        return pd.DataFrame(pairs, columns=["polarity", "subjectivity"])

    return score(text)


def sentiment_scores(df: DataFrame, text: Column, lex: Lexicon, name: str = "sentiment", method: str = "expressions") -> DataFrame:
    """``df`` with a ``struct<polarity, subjectivity>`` column ``name`` scoring ``text``.

    The text is tokenized once into its own column first: the per-token pass
    reads its neighbours from that column, and an expression referenced
    inside a higher-order function would otherwise be evaluated again for
    every token.

    ``method`` is ``"expressions"`` (the word list is part of the plan, good
    for hundreds of words) or ``"python"`` (a hash lookup in Python workers,
    good for a long list); both give the same scores.
    """
    if method == "python":
        return df.withColumn(name, _score_broadcast(text, lex, df.sparkSession))
    tokenized = df.withColumn("__tokens", tokenize(text))
    return tokenized.withColumn(name, _score_inline(F.col("__tokens"), lex)).drop("__tokens")


def scored_texts(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity and subjectivity of each ``text`` with hits, by joining its tokens to the word list.

    ``texts`` has a unique ``text_key`` for each text.  Texts without hits are
    left out.  A word that the list repeats counts once.
    """
    tokens = F.col("tokens")
    placed = F.transform(tokens, lambda t, i: F.struct(i.alias("at"), t.alias("token"), F.get(tokens, i - 1).alias("before"), F.get(tokens, i - 2).alias("earlier")))
    placed = texts.select("text_key", tokenize(F.col("text")).alias("tokens")).select("text_key", F.inline(placed))

    def entries(kind: str, *columns: Column) -> DataFrame:
        return lexicon.where((F.col("kind") == kind) & F.col("word").isNotNull()).dropDuplicates(["word"]).select(*columns)

    words = entries("word", F.col("word").alias("token"), F.coalesce("polarity", F.lit(0.0)).alias("p"), F.coalesce("subjectivity", F.lit(0.0)).alias("s"))
    boosts = entries("intensifier", F.col("word").alias("before"), F.coalesce("factor", F.lit(1.0)).alias("factor"))
    negators = entries("negator", F.col("word").alias("negator"))
    hits = placed.join(words, "token").join(boosts, "before", "left")
    hits = hits.join(negators.withColumnRenamed("negator", "n1"), F.col("before") == F.col("n1"), "left")
    hits = hits.join(negators.withColumnRenamed("negator", "n2"), (F.col("earlier") == F.col("n2")) & F.col("factor").isNotNull(), "left")
    scale = F.coalesce("factor", F.lit(1.0))
    sign = F.when(F.col("n1").isNotNull() | F.col("n2").isNotNull(), F.lit(NEGATION)).otherwise(F.lit(1.0))
    p = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("p") * scale * sign))
    s = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("s") * scale))
    # Added up in the order of the text, so that both methods give equal sums.
    found = hits.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("at", p.alias("p"), s.alias("s")))).alias("hits"))

    def mean(field: str) -> Column:
        return F.aggregate("hits", F.lit(0.0), lambda total, hit: total + hit[field]) / F.size("hits")

    return found.select("text_key", mean("p").alias("polarity"), mean("s").alias("subjectivity"))


def _score_joined(df: DataFrame, lexicon: DataFrame, text: Column) -> DataFrame:
    """Score every distinct text once and give all its rows the result; texts are told apart by their digest."""
    keyed = df.withColumn("text_key", F.md5(text))
    texts = keyed.groupBy("text_key").agg(F.first(text).alias("text"))
    scores = scored_texts(texts, lexicon).select("text_key", F.struct("polarity", "subjectivity").alias("text_score"))
    out = keyed.join(scores, "text_key", "left")
    parts = {f"sentiment_{part}": F.coalesce(F.col(f"text_score.{part}"), F.lit(0.0)) for part in ("polarity", "subjectivity")}
    return out.withColumns(parts).drop("text_key", "text_score")


def score_sentiment(
    df: DataFrame, lexicon: DataFrame | Lexicon, text: Column | None = None, method: str = "expressions"
) -> DataFrame:
    """Replace ``sentiment_polarity`` and ``sentiment_subjectivity`` with lexicon scores.

    ``method`` is that of ``sentiment_scores``, or ``"join"`` for a word list
    of any length: ``lexicon`` is then a table.  A join serves batches, not streams.
    """
    if method == "join":
        return _score_joined(df, lexicon, text if text is not None else article_text("title", "description"))
    lex = lexicon if isinstance(lexicon, Lexicon) else load_lexicon(lexicon)
    text = text if text is not None else article_text("title", "description")
    scored = sentiment_scores(df, text, lex, "__score", method)
    out = scored.withColumn("sentiment_polarity", F.col("__score.polarity")).withColumn(
        "sentiment_subjectivity", F.col("__score.subjectivity")
    )
    return out.drop("__score")
