"""Ranked search against scores of all documents; the texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from assocnet.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    docs = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df, out = Counter(w for _, c in docs for w in c), []
    for item, text in items:
        scores = []
        for i, c in docs:
            m, score = 10 + 90 * sum(c.values()) * n_docs // total, 0
            for w in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                score += weight * (10**9 * c[w] // (1000 * c[w] + 8 * m))
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_docs", [512, ranking.SHARD_DOCS])
def test_results_equal_scores_of_all_documents(spark, monkeypatch, shard_docs):
    monkeypatch.setattr(ranking, "SHARD_TERMS", shard_docs * 20)
    r = random.Random(5)
    words = [f"Wort{k}é" if k % 7 else f"w{k}" for k in range(300)]
    text = lambda n: " - ".join(words[min(299, int(r.expovariate(0.02)))] for _ in range(n))
    docs = [(k, text(r.choice([1, 5, 20, 60]))) for k in range(1500)]
    docs += [(2000 + k, docs[7][1]) for k in range(20)] + [(3000, None), (3001, " .,"), (3002, "w0 " * 70_000)]
    items = [(k, text(r.choice([1, 3, 12, 40]))) for k in range(40)] + [(50, None), (51, "unknown"), (52, docs[7][1])]
    table = spark.createDataFrame([(i, t, "", 0) for i, t in docs], "doc_id long, text string, term string, df long").repartition(2)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, weight long")
    for k in (1, 10):
        got = ranking.search(ranking.build_index(table), queries, k).collect()
        assert sorted(map(tuple, got)) == plain(docs, items, k)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranking.search(ranking.build_index(docs.limit(0)), queries).collect() == []
    assert ranking.search(ranking.build_index(docs), queries.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in ranking.search(ranking.build_index(docs), queries).collect()] == [("x", 1, 1)]
