"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from dockstats.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n_docs // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("k", "block"), [(3, 4_000_000), (20, 300)])
def test_equals_scoring_all(spark, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rng = random.Random(k)
    words = [f"{w}{n}" for n in range(40) for w in ("Dock", "éTé", "x")]
    text = lambda n: " - ".join(words[min(int(rng.expovariate(0.05)), 119)] for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(300)] + [(400 + i, "same same Text") for i in range(30)]
    docs += [(500, None), (501, ""), (502, "?!"), (503, text(4000)), (None, text(9))]
    items = [(f"q{i}", text(rng.randint(1, 30))) for i in range(25)] + [("tie", "same, SAME text"), ("none", "absent"), ("null", None), ("empty", "")]
    d = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, size int, query string").repartition(5)
    q = spark.createDataFrame([(i, t, 1) for i, t in [*items, items[0]]], "item_id string, text string, doc_id int")
    found = lexical_search.ranked_search(d, q, k)
    assert sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in found.collect()) == brute(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0
