"""The toxicity field and the quality classifier.

The texts are made up: harmless stand-in words play the toxic ones."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest

from dockstats.llm import chain, quality, toxicity

PLAIN = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def tables(spark):
    rng, docs, labels = random.Random(3), [], []
    for i in range(600):
        words = [rng.choice(PLAIN) for _ in range(rng.randint(5, 60))]
        toxic = i % 4 == 0
        if toxic:
            words[2:2] = [rng.choice(["grumbix", "Snarfle"])] * 2
        text = " ".join(words) if i % 3 else " ||| ".join(words)
        docs.append((i, text, "x"))
        labels.append((i, int(i % 3 != 0), int(toxic), "x"))
    docs += [(1000, None, None), (1001, "", ""), (1001, "", ""), (1002, "w1 " * 30_000 + "grumbix", "x")]
    labels += [(1000, None, None, None), (5000, 1, 1, "x")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(4),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string"),
    )


def test_marginals_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = [1, 4, 0, 7, 2]
    emission, moves = np.exp(rng.normal(size=sum(lengths))), np.exp(rng.normal(size=(2, 2)))
    starts = np.cumsum([0, *lengths])[:-1]
    ahead, back = chain.forward_backward(emission, np.unique(starts), moves)
    got = ahead * back / (1 + ahead * back)
    for s, n in zip(starts, lengths, strict=True):
        total, one = 0.0, np.zeros(n)
        for path in itertools.product((0, 1), repeat=n):
            p = np.prod([emission[s + i] ** x for i, x in enumerate(path)])
            p *= np.prod([moves[a, b] for a, b in itertools.pairwise(path)])
            total, one = total + p, one + p * np.array(path)
        assert np.allclose(got[s : s + n], one / total) or n == 0


def test_long_chains_keep_their_marginals():
    emission, moves = np.full(5000, 0.3), np.array([[1.0, 0.2], [0.5, 2.0]])
    ahead, back = chain.forward_backward(emission, np.array([0, 700]), moves)
    x = 0.0
    for i in range(5000):
        x = emission[i] if i in (0, 700) else emission[i] * (moves[0, 1] + moves[1, 1] * x) / (moves[0, 0] + moves[1, 0] * x)
        assert np.isclose(ahead[i], x)


def accuracy(scored, labels, label):
    rows = scored.join(labels.select("doc_id", label), "doc_id").where(f"held_out and {label} is not null").collect()
    assert len(rows) > 50
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_toxicity(tables):
    docs, labels = tables
    scored = toxicity.toxicity_scores(docs, labels)
    assert accuracy(scored, labels, "toxic") > 0.97
    rows = {r.doc_id: r for r in scored.collect()}
    assert scored.count() == docs.count() and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[1000].spans == rows[1001].spans == [] and rows[1002].predicted == 1
    text = {r.doc_id: r.text for r in docs.collect()}
    found = {text[0][s.start : s.end] for s in rows[0].spans}
    assert found and all(set(f.replace("|", "").split()) <= {"grumbix", "Snarfle"} for f in found)


def test_training_holds_little_beside_the_words(spark):
    rng = random.Random(4)
    texts = [(" ".join(rng.choices([*PLAIN, "grumbix"] if i % 2 else PLAIN, k=1000)), i % 2) for i in range(400)]
    sample = spark.createDataFrame(texts, "text string, label int")
    tracemalloc.start()
    try:
        toxicity.train_toxicity(sample, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200 * 400_000  # bytes for each word


def test_quality(tables):
    docs, labels = tables
    scored = quality.quality_scores(docs, labels)
    assert accuracy(scored, labels, "quality") > 0.95
    assert scored.count() == docs.count() and scored.where("score between 0 and 1").count() == docs.count()


@pytest.mark.parametrize("scores", [toxicity.toxicity_scores, quality.quality_scores])
def test_empty_tables(tables, scores):
    docs, labels = tables
    assert scores(docs.limit(0), labels).count() == 0
    assert scores(docs, labels.limit(0)).count() == docs.count()
