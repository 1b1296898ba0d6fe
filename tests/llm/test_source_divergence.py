"""Differences between sources against counting every term of every source."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dockstats.llm import source_divergence


def brute(docs, least_docs, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang in {g[0] for g in counts}:
        kept = [t for t, n in holders[lang].items() if n >= least_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s, c in groups.items():
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if c[t] and p[s][t] > q[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(rows, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "kept"), [(20_000, 300_000), (7, 20)])
def test_equals_counting_all(spark, monkeypatch, block, kept):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(source_divergence, "KEPT_TERMS", kept)
    rng = random.Random(block)
    names = [a + b for a in ("Wort", "été", "bike", "\U0001f6b2", "￮") for b in "abcdefgh"]
    text = lambda shift: "7".join(names[(shift + int(rng.expovariate(0.15))) % 40] for _ in range(rng.randint(0, 25)))
    docs = [(text(3 * s), lang, f"s{s}") for lang in ("en", "fr") for s in range(5) for _ in range(12)]
    docs += [(text(9), "en", "s0") for _ in range(60)] + [(None, "en", "silent"), ("", None, "a"), ("word", None, None), (text(1), "one", "alone")]
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, source string, count int, term int").repartition(4)
    found = source_divergence.source_divergence(rows, least_docs=6, top_terms=8)
    columns = ("lang", "source", "part", "item", "value", "rank")
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == brute(docs, 6, 8)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert source_divergence.source_divergence(docs).count() == 0
