"""Repeated passages against comparing every window."""

import hashlib
import random
import re

import pytest

from dockstats.llm import passages


def brute(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, w in words:
        for s in range(len(w) - window + 1):
            key = tuple(w[s : s + window])
            least[key] = min(i, least.get(key, i))
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - window + 1):
            if least[tuple(w[s : s + window])] < i:
                gone |= {*range(s, s + window)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize(("window", "busy"), [(50, 1000), (12, 3), (5, 0)])
def test_equals_brute_force(spark, monkeypatch, window, busy):
    monkeypatch.setattr(passages, "BUSY", busy)
    monkeypatch.setattr(passages, "BUCKET_CHARS", 5000)
    rng = random.Random(window)
    text = lambda n: [rng.choice("a b c dé É\x1c ü\xa0x".split(" ")) + str(rng.randint(0, 30)) for _ in range(n)]
    common, base = text(window + 9), text(150)
    rows = [(i, " ".join(text(rng.randint(0, 60)) + common + text(rng.randint(0, 60)))) for i in range(40)]
    rows += [(100 + i, "\t".join(base[: rng.randint(0, 150)] + ["x"] + base[rng.randint(0, 150) :])) for i in range(30)]
    rows += [(200 + i, "  ".join(base)) for i in range(5)] + [(300, " ".join(text(window - 1)))] * 2 + [(301, "same " * 200), (302, "same " * 90)]
    rows += [(400, None), (401, ""), (402, " \n"), (303, " ".join(common)), (303, " ".join(common))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, low int").repartition(4)
    assert sorted(map(tuple, passages.drop_repeated_passages(docs, window).collect())) == brute(rows, window)
    assert passages.drop_repeated_passages(docs.limit(0), window).count() == 0


def test_batches_with_and_without_busy_windows(spark, monkeypatch):
    monkeypatch.setattr(passages, "BUSY", 3)
    monkeypatch.setattr(passages, "BUCKET_CHARS", 20)
    words = lambda name, n=30: " ".join(f"{name}{k}" for k in range(n))
    rows = [(i, f"{words('busy')} {words(f'own{i}x')}") for i in range(6)]
    rows += [(10, f"{words('quiet')} {words('busy')}"), (11, f"{words('quiet')} {words('else')}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "1")
    try:
        assert sorted(map(tuple, passages.drop_repeated_passages(docs, 12).collect())) == brute(rows, 12)
    finally:
        spark.conf.set(size, before)
