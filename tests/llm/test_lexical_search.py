import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from paysentry.llm import lexical_search as L


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_hand(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    filled = [(doc_id, c) for doc_id, c in counts if c]
    total = sum(sum(c.values()) for _, c in filled)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in filled:
            m = 100 - 90 + 90 * sum(c.values()) * len(filled) // total
            score = 0
            for term in set(terms(text)) & set(c):
                df = sum(term in other for _, other in filled)
                score += math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,queries", [(12_000_000, 1000), (40, 2)])
def test_ranking_matches_brute_force(spark, corpus, monkeypatch, block, queries):
    # Made-up texts over few words, so that many scores tie.
    monkeypatch.setattr(L, "BLOCK_IMPACTS", block)
    monkeypatch.setattr(L, "QUERY_BLOCK", queries)
    monkeypatch.setattr(L, "FIRST_STEP", 1)
    rng = random.Random(2)
    rows = [(100 + i, " ".join(rng.choices(["Fox", "fox", "dog", "é1", "x_y", "the", "the", "rare" + str(i % 9)], k=rng.randrange(1, 9)))) for i in range(150)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    items = [(1, "The FOX, the dog & é1"), (2, None), (3, "nothing-like-it"), (4, "rare3 rare4"), (5, "y the"), (6, "over the lazy dog"), (6, "over the lazy dog")]
    got = L.rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7).collect()
    assert sorted(map(tuple, got)) == ranked_by_hand([tuple(r) for r in docs.collect()], items[:-1], 7)


def test_search_stops_early_and_misses_nothing():
    rng = np.random.default_rng(3)
    impacts = (rng.pareto(1.0, (4, 3000)) * 100).astype(np.int64)
    best = L.Best(5)
    scored = L.search_block([np.argsort(-row, kind="stable") for row in impacts], impacts, np.arange(3000), best)
    total = impacts.sum(axis=0)
    assert best.doc_ids.tolist() == np.lexsort((np.arange(3000), -total))[:5].tolist()
    assert scored < 1000


def test_empty_tables(spark, corpus, no_rows):
    items = spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert L.rank_documents(no_rows, items).collect() == []
    assert L.rank_documents(corpus, items.where("false")).collect() == []
