"""Spelling variants against a comparison of all pairs; the words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from assocnet.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(texts, min_count=3, ratio=2):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 5)
    n = {w: k for w, k in n.items() if k >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: f for w, f in form.items() if n[f] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n}


def test_variants_equal_all_pairs(spark):
    r = random.Random(3)
    for letters, most in (("ab", 9), ("aeé÷ntr", 8)):
        texts = [None, "", " 12 ", f"{'x' * 5000} " * 3, "Ärger ärger Ärger ärger"]
        base = ["".join(r.choice(letters) for _ in range(r.randint(4, most))) for _ in range(120)]
        for w in base * 2:
            at = r.randrange(len(w))
            for v in (w, w[:at] + w[at + 1 :], w[:at] + "n" + w[at:], w[:at] + "a" + w[at + 1 :]):
                texts.append(f"{v.capitalize()}, " * r.choice([1, 2, 3, 7, 15, 40]))
        docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n long")
        got = spelling.group_spellings(docs).collect()
        assert {r.word: tuple(r)[1:] for r in got} == plain(texts) and len(got) == len({r.word for r in got})


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).collect() == []


def test_word_lists_are_not_broadcast(spark):
    words = spelling.stored(spark.range(50).selectExpr("concat('word', char(65 + id)) AS word", "id + 3 AS n"), "words")
    plan = spelling.near_words(words)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
