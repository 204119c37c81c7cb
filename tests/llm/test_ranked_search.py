"""Ranked search against scores computed pair by pair, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickertape.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def _plain(items, docs, k=10):
    bags = [(i, Counter(_terms(text))) for i, text in docs]
    count = sum(1 for _, bag in bags if bag)
    length = sum(bag.total() for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    found = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            damping = 10 + 90 * bag.total() * count // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping))
                        for t in set(_terms(text)) if bag[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _words(rng, n):
    return " ".join(f"{rng.choice(['w', 'W', 'é', 'x-'])}{int(rng.paretovariate(0.6)) % 3000}" for _ in range(n))


@pytest.mark.parametrize("cells", [4_000_000, 2_000])
def test_ranking_matches_pairwise_scores(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    rng = random.Random(4)
    docs = [(i * 37 % 997, _words(rng, rng.choice([1, 5, 30, 200]))) for i in range(500)]
    docs += [(2000 + i, docs[7][1]) for i in range(15)] + [(3000, None), (3001, ""), (3002, "-. \n"), (None, docs[3][1]), (5, docs[5][1])]
    items = [(i, _words(rng, 12)) for i in range(50)] + [(50, docs[7][1]), (51, None), (52, "?!"), (53, "nowhere to be found")]
    got = ranked_search.rank_documents(spark.createDataFrame(items, "item_id long, text string"),
                                       spark.createDataFrame(docs, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, got)) == _plain(items, docs)


@pytest.mark.parametrize("kind", [np.float64, np.int64])
def test_the_trees_lose_no_document_of_the_best(kind):
    rng = np.random.default_rng(2)
    weights = (rng.integers(1, 9000, (70, 40)) * (rng.random((70, 40)) < 0.1)).astype(kind)
    rows = (rng.integers(1, 900_000, (3000, 40)) * (rng.random((3000, 40)) < 0.05)).astype(kind)
    search = ranked_search.Search(weights, 5)
    for at in range(0, 3000, 1100):
        search.see(np.arange(at, min(at + 1100, 3000)), rows[at:at + 1100])
    got = sorted(zip(*map(np.ndarray.tolist, search.found())))
    wanted = []
    for query, scores in enumerate((weights @ rows.T).astype(np.int64)):
        best = np.lexsort((np.arange(3000), -scores))[:5]
        wanted += [(query, int(doc), int(scores[doc])) for doc in best if scores[doc]]
    assert got == sorted(wanted)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(none, docs).count() == 0
    assert ranked_search.rank_documents(some, docs.limit(0)).count() == 0
