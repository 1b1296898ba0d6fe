"""Quality classifier: logistic regression over hashed word n-grams.

Words and runs of marks, and pairs of neighbours, are hashed into a fixed number
of weights. Training follows the regularised leader (FTRL-proximal) over a
bounded sample; a score is a sparse dot product, spread over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dockstats.llm.labelled import fold, labelled_sample
from dockstats.llm.rows import map_documents
from dockstats.llm.words import MARKS, WordValues, code, slices, sums

BITS = 18


@dataclass(frozen=True)
class Quality:
    """Weights of a trained model; its size does not depend on the data."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pd.Series, codes: WordValues) -> np.ndarray:
        """The likelihood of label 1 for each text; null counts as empty."""
        out = [np.zeros(0)]
        for part in slices(texts):
            grams, starts = _grams(part, codes)
            out.append(sums(self.weights[grams], starts) / np.sqrt(np.maximum(1, np.diff(starts))))
        return _sigmoid(self.bias + np.concatenate(out))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _grams(texts: pd.Series, codes: WordValues) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all n-grams, and where each text's begin. A text of n
    words has n words and n pairs, the last with the end of the text."""
    words, starts = codes.of([MARKS.findall(t) if t else [] for t in texts], np.uint64)
    after = np.append(words[1:], np.uint64(0))
    after[starts[1:][starts[1:] > 0] - 1] = 0
    pairs = (words * np.uint64(0x9E3779B97F4A7C15) + after) * np.uint64(0xD6E8FEB86659FD93)
    both = np.stack([words, pairs], 1).ravel() >> np.uint64(64 - BITS)
    return both.astype(np.int32), starts * 2


def train_quality(
    sample: DataFrame, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1
) -> Quality:
    """Fit the model to ``text`` and ``label`` of a bounded sample.

    Tasks hash the texts; only n-gram numbers and counts come back. Without
    any rows the model scores 0.5 everywhere.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordValues(code)
        for b in batches:
            grams, starts = _grams(b["text"], codes)
            each = [np.unique(grams[i:j], return_counts=True) for i, j in zip(starts, starts[1:], strict=False)]
            yield pd.DataFrame(
                {
                    "label": b["label"],
                    "grams": [g.astype(np.int32).tobytes() for g, _ in each],
                    "counts": [c.astype(np.int32).tobytes() for _, c in each],
                }
            )

    rows = sample.mapInPandas(hashed, "label int, grams binary, counts binary").toPandas()
    rows = rows.sort_values(["grams", "label"]).sample(frac=1, random_state=1)
    data = [
        (y, np.frombuffer(g, np.int32), np.frombuffer(c, np.int32).astype(float))
        for y, g, c in zip(rows["label"], rows["grams"], rows["counts"], strict=True)
    ]
    # The last weight is the bias, which every text has once.
    z, n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def leader(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * l1 - z[i]
        return np.where(np.abs(z[i]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for y, grams, counts in data:
            i = np.append(grams, 2**BITS)
            x = np.append(counts / np.sqrt(max(1.0, counts.sum())), 1.0)
            w = leader(i)
            g = (_sigmoid(w @ x) - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = leader(np.arange(2**BITS + 1))
    return Quality(w[:-1].astype(np.float32), float(w[-1]))


def score_quality(docs: DataFrame, model: Quality) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, texts read whole."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordValues(code)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"], "score": shared.value.scores(b["text"], codes)})

    return map_documents(docs, score, "score double")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, rows: int = 8000) -> DataFrame:
    """Score every document with a model that has not seen the held-out fold.

    At most ``rows`` labelled documents of the other folds are used to train.
    """
    known = labels.where(fold(labels["doc_id"], folds) != held_out)
    model = train_quality(labelled_sample(docs, known, "quality", rows))
    scored = score_quality(docs, model)
    return scored.selectExpr(
        "doc_id",
        f"crc32(cast(doc_id as string)) % {folds} = {held_out} as held_out",
        "score",
        "cast(score >= 0.5 as int) as predicted",
    )
