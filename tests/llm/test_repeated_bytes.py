"""Repeated byte strings against comparing every window."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from dockstats.llm import repeated_bytes
from dockstats.llm.suffixes import sorted_windows


def brute(rows, window):
    texts = [(i, (t or "").encode()) for i, t in rows]
    order = lambda i: float("inf") if i is None else i
    least = {}
    for i, t in texts:
        for s in range(len(t) - window + 1):
            least[t[s : s + window]] = min(order(i), least.get(t[s : s + window], float("inf")))
    out = []
    for i, t in texts:
        gone = [False] * len(t)
        for s in range(len(t) - window + 1):
            if least[t[s : s + window]] < order(i):
                gone[s : s + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=lambda r: (order(r[0]), r))


def odd_rows(rng):
    words = [rng.choice(["an", "bée", "ü", "of the", "longer"]) + str(rng.randint(0, 9)) for _ in range(60)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    common, base = text(15), text(80)
    rows = [(i, text(rng.randint(0, 20)) + common + text(rng.randint(0, 20))) for i in range(30)]
    rows += [(100 + i, base[: rng.randint(0, 400)] + "#" + base[rng.randint(0, 400) :]) for i in range(20)]
    rows += [(200, base), (200, base), (201, base), (300, "a" * 900), (301, "b" + "a" * 400), (302, "ab" * 300), (303, "ba" * 90)]
    return rows + [(400, None), (401, ""), (402, "short"), (None, common), (None, "z" * 70), (2**60 + 1, common), (-5, common[3:])]


@pytest.mark.parametrize(("window", "block", "sorted_bytes"), [(50, 2_000_000, 8_000_000), (50, 1500, 500), (16, 3000, 8_000_000)])
def test_equals_brute_force(spark, monkeypatch, window, block, sorted_bytes):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", block)
    monkeypatch.setattr(repeated_bytes, "MARKED_BYTES", 2 * block)
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", sorted_bytes)
    rows = odd_rows(random.Random(window + block))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, block int").repartition(3)
    found = [(*r[:4], bytes(r[4])) for r in repeated_bytes.drop_repeated_bytes(docs, window).collect()]
    assert sorted(found, key=lambda r: (float("inf") if r[0] is None else r[0], r[1:])) == brute(rows, window)


def test_only_windows_that_may_be_repeated_are_sent():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    common = text(200)
    tables = [pa.table({"doc_id": [2 * i, 2 * i + 1], "text": [text(5000), text(3000) + common], "block": [i, i]}) for i in range(2)]
    answers = repeated_bytes._answer(pa.concat_tables([repeated_bytes._ask(t, 50, 1) for t in tables]))
    for i, table in enumerate(tables):
        block = repeated_bytes.cut(table, answers.filter(pc.equal(answers["block"], i)), 50, 4, 1)
        assert 151 <= block.counts.sum() < 200 and set(block.piece_ids()) == {2 * i + 1}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_bytes.drop_repeated_bytes(docs).count() == 0


def test_windows_are_sorted_and_grouped():
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.integers(97, 99, 400), np.full(200, 97), rng.integers(97, 99, 50)]).astype(np.uint8)
    starts = np.arange(len(data) - 20 + 1)
    order, group = sorted_windows(data, starts, 20)
    windows = [data[s : s + 20].tobytes() for s in order]
    assert sorted(order) == list(starts) and windows == sorted(windows)
    assert list(group) == list(np.cumsum([False] + [a != b for a, b in zip(windows, windows[1:])]))
