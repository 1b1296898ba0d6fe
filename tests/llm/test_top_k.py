"""Top-k search against scoring every pair."""

import math
import random

import numpy as np
import pytest

from dockstats.llm.top_k import top_k


def brute(rows, every, k):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in good if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 300, "query_rows": 7}])
def test_equals_brute_force(spark, sizes):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, 0.25, 1.5, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(1500)]
    rows += [(i, rows[10][1]) for i in range(2000, 2400)]
    rows += [(5000, None), (5050, []), (5100, [1.0, None]), (5150, [math.nan] * 6), (5200, [math.inf] * 6), (5250, [1.0]), (5251, [2.0])]
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, score int")
    assert sorted(map(tuple, top_k(table, **sizes).collect())) == brute(rows, 50, 5)
    assert top_k(table.limit(0)).count() == 0
    assert top_k(table.where("vec_id = 50")).count() == 0
