"""Near-duplicate groups against comparing every pair."""

import random
import re

import numpy as np
import pytest

from dockstats.llm import near_duplicates
from dockstats.llm.components import components


def brute(rows, n, percent):
    sets = []
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()))
    group = {i: i for i, _ in rows}
    root = lambda i: i if group[i] == i else root(group[i])
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                group[y] = x
    return sorted((i, len(s), root(i)) for i, s in sets)


@pytest.mark.parametrize(("n", "percent", "busy"), [(4, 85, 200), (5, 80, 4), (2, 85, 1)])
def test_equals_brute_force(spark, monkeypatch, n, percent, busy):
    monkeypatch.setattr(near_duplicates, "BUSY", busy)
    rng = random.Random(n)
    word = lambda: rng.choice("ab É cd é X".split()) + str(rng.randint(0, 99))
    rows = []
    for size in (5, 9, 20, 60, 61, 200):
        base, passage = [word() for _ in range(size)], [word() for _ in range(size)]
        for k in range(22):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 20))):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 1)] = [word()] * rng.randint(0, 2)
            base = text if k % 3 == 0 else base  # chains of small changes
            rows.append(" ".join(text + passage * (k % 5 == 4)))
        rows += [" ".join([word() for _ in range(size // 2)] + passage) for _ in range(6)]
    rows += [None, "", " ", "one", "ONE", "one two", "x " * 500, "x " * 900] + rows[:5]
    rng.shuffle(rows)
    rows = [(7 * i + 3, t) for i, t in enumerate(rows)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n long").repartition(4)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs, n, percent).collect())) == brute(rows, n, percent)


def test_common_passages_bring_no_pairs_together(spark):
    words = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(0, words("centre"))] + [(i, f"{words('common')} {words(f'own{i}x')}") for i in range(1, 41)]
    crowd = spark.createDataFrame([(1, i, i, len(rows)) for i, _ in rows], "key long, doc_id long, component long, n long")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates._crowd_pairs(crowd, docs, 4, 85).count() == 0


def test_empty_table_and_long_chain(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    chain = [*range(40)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:], strict=False), (50, 50), (61, 60), (60, 61)], "a long, b long")
    assert sorted(map(tuple, components(links).collect())) == [(i, 0) for i in range(40)] + [(60, 60), (61, 60)]


def test_sketches_tell_long_sets_apart():
    """Only sets that the sketches let through travel whole, so those of long texts must be as sharp."""
    rng = np.random.default_rng(3)
    for size in (100, 3_000, 40_000):
        a, other = rng.integers(0, 2**63, size, np.uint64), rng.integers(0, 2**63, size, np.uint64)
        bits = lambda s: int(np.bitwise_count(s.view(np.uint64)).sum())
        for share, alike in ((0.95, True), (0.6, False)):
            kept = int(size * share)
            x, y = near_duplicates.sketch(a), near_duplicates.sketch(np.concatenate([a[:kept], other[kept:]]))
            assert (180 * bits(x ^ y) <= 20 * 2 * size) == alike
        shorter, longer = near_duplicates.sketch(a[: size // 2 + 1]), near_duplicates.sketch(a)
        while len(longer) > len(shorter):
            longer = longer[: len(longer) // 2] ^ longer[len(longer) // 2 :]
        assert bits(shorter ^ longer) <= size - size // 2 - 1
