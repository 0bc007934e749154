"""The dataset manifest, SimHash groups and word search against brute force on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlake.llm import lexical_search, manifest, simhash

SCHEMA = "doc_id long, text string, source string, row string, part string, fingerprint string, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_of(texts):
    return [(k, t, (None, "big", "big", "b", "é")[k % 5 if k % 3 else 1], "x", None, "clash", 7) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    """Random texts of common and rare words with near copies, repeated texts and odd ones."""
    rng = random.Random(11)
    words = [f"Word{k}" if k % 4 else f"mot-é{k}" for k in range(300)]
    out = [" ".join(words[min(299, int(rng.expovariate(0.02)))] for _ in range(rng.choice([1, 2, 3, 60, 400]))) for _ in range(90)]
    for k in range(10):
        near = out[k + 30].split()
        near[len(near) // 2] = "changed"
        out += [out[k], " ".join(near), out[k + 30].upper()]
    return [None, "", " \n\x0b", "one", "one two", "İ ß", "a " * 5000, *out]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(rows_of(texts), SCHEMA).repartition(5).cache()


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(nodes, fanout):
    """The root of the nodes and, for each of them, the hashes left and right of its path."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + fanout, len(nodes))) for a in range(0, len(nodes), fanout)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [digest(*nodes[run.start : run.stop]) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_equals_a_tree_built_in_memory(docs, texts, fanout):
    leaves = docs.withColumn("leaf", manifest.leaf_digest("doc_id", "text")).withColumn("changed", F.sha2("leaf", 256))
    proven = manifest.merkle_proofs(leaves, "source", ["doc_id"], "leaf", fanout)
    assert proven.columns == [*leaves.columns, "subroot", "root", "path"]
    folded = proven.select("*", manifest.folded_root(F.col("leaf"), F.col("path")).alias("kept"), manifest.folded_root(F.col("changed"), F.col("path")).alias("spoilt"))
    got = {r.doc_id: r for r in folded.collect()}
    parts = defaultdict(list)
    for k, text, source, *_ in rows_of(texts):
        field = "-" if text is None else f"{len(text.encode())}:{text}"
        parts[source].append((k, digest(f"{len(str(k))}:{k}", field)))
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: brute_tree([leaf for _, leaf in parts[s]], fanout) for s in order}
    root, above = brute_tree([trees[s][0] for s in order], fanout)
    for source, over in zip(order, above):
        for (k, leaf), path in zip(parts[source], trees[source][1]):
            row = got.pop(k)
            assert (row.leaf, row.subroot, row.root, row.kept) == (leaf, trees[source][0], root, root)
            assert [tuple(step) for step in row.path] == path + over and row.spoilt != root
    assert not got


def test_manifest_of_repeated_rows_and_one_row(spark, docs):
    twice = docs.union(docs).withColumn("leaf", manifest.leaf_digest("doc_id", "text"))
    proven = manifest.merkle_proofs(twice, "source", ["doc_id"], "leaf")
    assert proven.where(manifest.folded_root(F.col("leaf"), F.col("path")) == F.col("root")).count() == twice.count()
    alone = manifest.merkle_proofs(twice.limit(1), "source", ["doc_id"], "leaf").first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []


def test_covering_masks_meet_every_close_pair():
    masks = simhash.covering_masks(list(range(64)), 2)
    for positions in itertools.combinations(range(64), 2):
        differing = sum(1 << p for p in positions)
        assert any(not mask & differing for mask in masks)


def brute_fingerprint(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(words[k : k + length]) for k in range(max(1, len(words) - length + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket", [1, 4096])
def test_simhash_groups_equal_all_pairs(spark, docs, texts, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET_FINGERPRINTS", bucket)
    monkeypatch.setattr(simhash, "PIECE_WORDS", 7)
    prints = [brute_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    odd = spark.createDataFrame(rows_of(texts), SCHEMA).where("doc_id = 50").withColumn("doc_id", F.lit(None).cast("long"))
    rows = simhash.simhash_groups(docs.union(odd)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        k = 50 if row.doc_id is None else row.doc_id
        assert (row.fingerprint % 2**64, row.component_id) == (prints[k], label[k])


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_ranking(texts, query, limit):
    counts = [Counter(terms(t)) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    total, every = sum(n > 0 for n in lengths), sum(lengths)
    scores = []
    for k, (count, n) in enumerate(zip(counts, lengths)):
        stretch = 50 + 50 * n * total // every
        score = 0
        for word in set(terms(query)) & set(count):
            weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(word in c for c in counts) + 1)))
            score += weight * (1_000_000_000 * count[word] // (1000 * count[word] + 20 * stretch))
        if score > 0:
            scores.append((-score, k))
    return [(rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:limit], 1)]


@pytest.mark.parametrize("settings", [{}, {"BLOCK_DOCUMENTS": 2, "FIRST_BLOCKS": 2, "QUERIES": 3, "TABLE_CELLS": 1000, "PIVOTS": 4}])
def test_word_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(lexical_search, name, value)
    asked = [None, "", "nothing like it", "word1 word2, word3; WORD250 mot-é40", texts[60], texts[61], "word1", "changed"]
    queries = spark.createDataFrame([*enumerate(asked), (3, asked[3])], "item long, text string")
    got = defaultdict(list)
    for row in lexical_search.search_documents(docs, queries, "item", limit=7).orderBy("item", "rank").collect():
        got[row.item].append((row.rank, row.doc_id, row.score))
    assert got == {k: want for k, q in enumerate(asked) if (want := brute_ranking(texts, q, 7))}


def test_empty_tables_give_empty_results(spark, docs):
    empty = docs.limit(0)
    assert manifest.merkle_proofs(empty.withColumn("leaf", F.lit("")), "source", ["doc_id"], "leaf").count() == 0
    assert simhash.simhash_groups(empty).count() == 0
    queries = docs.select(F.col("doc_id").alias("item"), "text")
    assert lexical_search.search_documents(empty, queries, "item").count() == 0
    assert lexical_search.search_documents(docs, queries.limit(0), "item").count() == 0
