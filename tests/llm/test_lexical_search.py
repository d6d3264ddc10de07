"""Ranked search against scores of all pairs, over several shards, and odd rows."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from halfstar.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def _all_pairs(documents, items, k):
    counts = {d: Counter(_terms(text)) for d, text in documents}
    n, words = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    for item, text in items:
        scores = []
        for d, own in counts.items():
            length = 50 + 50 * own.total() * n // words
            score = sum(floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in {*_terms(text)} if own[t])
            scores += [(-score, d)] if score else []
        yield from ((item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("shard", [7, 1_000])
def test_ranks_are_those_of_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 2)
    monkeypatch.setattr(lexical_search, "CHUNK", 10)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 9)
    random = np.random.default_rng(2)
    words = [*"abcdefgh", "Élan", "élan", "x_y", "42", "Ünder-", "the"]
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(random.choice(words, n, p=share / share.sum()))
    documents = [(i, text(int(random.integers(0, 40)))) for i in range(300)]
    documents += [(i, documents[5][1]) for i in range(300, 340)] + [(340, None), (341, "?!"), (342, "A" * 50 + " a" * 500)]  # ties, and texts without terms
    items = [(i, text(int(random.integers(1, 6)))) for i in range(20)] + [(20, None), (21, "unheard"), (22, "a A a, élan")]
    found = lexical_search.rank_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect())) == sorted(_all_pairs(documents, items, 10))


def test_odd_rows(spark):
    documents = spark.createDataFrame([(1, "red fox", 0), (1, "red fox", 0), (None, "red", 0), (2, "", 0), (3, "grey", 0)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(7, "red", 1.0), (7, "Grey", 1.0), (None, "fox", 1.0), (8, "", 1.0)], "item_id long, text string, score double")
    found = lexical_search.rank_documents(documents, items).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [(7, 1, 3), (7, 2, 1), (7, 3, 1)]
    assert lexical_search.rank_documents(documents.limit(0), items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_whole_table(spark, data_root, folder):
    read = lambda name, key: [(r[0], r[1]) for r in spark.read.parquet(f"{data_root}/{folder}/{name}.parquet").select(key, "text").collect()]
    found = lexical_search.benchmark_matches(spark, f"{data_root}/{folder}")
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    items = read("benchmark", "item_id")
    if len({*items}) == len(items) and all(i is not None for i, _ in items):
        assert sorted(map(tuple, found.collect())) == sorted(_all_pairs(read("documents", "doc_id"), items, 50))
