"""Toxic spans by a linear-chain conditional random field.

The field has two states per word, plain and toxic. Its training words are
labelled from document labels: in a toxic document, the words that are far
likelier in toxic than in clean documents are toxic, all others plain.
Forward-backward marginals then give each word's probability, and they add up to
a document's score and to the offsets of the offending spans.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats.llm.chain import forward_backward
from dockstats.llm.labelled import fold, labelled_sample
from dockstats.llm.rows import map_documents
from dockstats.llm.words import LETTERS, WordValues, code, slices

BITS = 18
#: Words that training works on at a time, or one text if it is longer.
PASS_WORDS = 50_000
_SPAN = "array<struct<start:bigint,end:bigint,score:double>>"


def _words(text: str | None) -> list[str]:
    """The words in lower case, as many as LETTERS finds in the text itself."""
    low = (text or "").lower()
    if len(low) == len(text or ""):
        return LETTERS.findall(low)
    return [w.lower() for w in LETTERS.findall(text)]


def _features(word: str) -> tuple[int, int, int]:
    """Weight numbers of the word, its beginning and its ending."""
    return tuple(code(f) >> (64 - BITS) for f in (word, f"^{word[:4]}", f"{word[-4:]}$"))


@dataclass(frozen=True)
class ToxicField:
    """Weights of a trained field; its size does not depend on the data."""

    weights: np.ndarray
    moves: np.ndarray

    def emission(self, word: str) -> float:
        score = sum(self.weights.item(f) for f in _features(word)) + self.weights.item(-1)
        return exp(min(30.0, max(-30.0, score)))

    def marginals(self, texts: pd.Series, emissions: WordValues) -> Iterator[np.ndarray]:
        """For each text the probability that each of its words is toxic."""
        for part in slices(texts):
            values, starts = emissions.of([_words(t) for t in part], np.float64)
            ahead, back = forward_backward(values, starts[:-1], self.moves)
            yield from np.split(ahead * back / (1 + ahead * back), starts[1:-1])


def label_words(words: list[np.ndarray], toxic: np.ndarray, least: int = 3, ratio: float = 20.0) -> list[np.ndarray]:
    """Which words are toxic: those of toxic documents that at least ``least``
    of them hold and that are ``ratio`` times likelier in them than elsewhere."""
    held = [np.unique(w) for w in words]
    names, inverse = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_inverse=True)
    is_toxic = np.repeat(toxic, [len(h) for h in held]).astype(bool)
    inside = np.bincount(inverse[is_toxic], minlength=len(names))
    outside = np.bincount(inverse[~is_toxic], minlength=len(names))
    share = (inside / max(1, toxic.sum())) / ((outside + 0.5) / max(1, (1 - toxic).sum()))
    bad = names[(inside >= least) & (inside >= 0.02 * toxic.sum()) & (share >= ratio)]
    return [np.isin(w, bad) & bool(t) for w, t in zip(words, toxic, strict=True)]


def train_toxicity(sample: DataFrame, rounds: int = 15, rate: float = 0.5, l2: float = 1e-6) -> ToxicField:
    """Fit the field to ``text`` and ``label`` of a bounded sample by
    likelihood ascent with per-weight steps. Without toxic documents every
    word is plain."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordValues(_features)
        for b in batches:
            lists = [[known[w] for w in _words(t)] for t in b["text"]]
            yield pd.DataFrame({"label": b["label"], "words": [np.array(x, np.int32).tobytes() for x in lists]})

    rows = sample.mapInPandas(hashed, "label int, words binary").toPandas()
    rows = rows[rows["words"].str.len() > 0].sort_values(["words", "label"])
    texts = [np.frombuffer(w, np.int32).reshape(-1, 3) for w in rows["words"]]
    weights = np.zeros(2**BITS + 1)
    weights[-1] = -4.0
    moves = np.zeros((2, 2))
    if not texts:
        return ToxicField(weights, np.exp(moves))
    truth = np.concatenate(label_words([t[:, 0] for t in texts], rows["label"].to_numpy())).astype(float)
    used, at = np.unique(np.concatenate(texts), return_inverse=True)
    at = at.reshape(-1, 3)
    starts = np.cumsum([0, *(len(t) for t in texts)])[:-1]
    within = np.ones(len(truth), bool)
    within[starts] = False
    inner = np.flatnonzero(within)
    seen = np.bincount(2 * truth[inner - 1].astype(int) + truth[inner].astype(int), minlength=4).reshape(2, 2)
    # Whole texts, some at a time: the arrays of a pass are many times the words.
    cuts = np.append(starts[np.flatnonzero(np.diff(starts // PASS_WORDS, prepend=-1))], len(truth))
    w, bias, steps, bias_step, move_steps = np.zeros(len(used)), -4.0, np.zeros(len(used)), 0.0, np.zeros((2, 2))
    miss = np.empty(len(truth))
    for _ in range(rounds):
        factor, expected = np.exp(moves), np.zeros(4)
        for start, end in itertools.pairwise(cuts.tolist()):
            emission = np.exp(np.clip(w[at[start:end]].sum(1) + bias, -30, 30))
            ahead, back = forward_backward(emission, np.flatnonzero(~within[start:end]), factor)
            odds = ahead * back
            miss[start:end] = truth[start:end] - odds / (1 + odds)
            i = np.flatnonzero(within[start:end])
            a, e, b = ahead[i - 1], emission[i], back[i]
            pair = np.stack([factor[0, 0] + 0 * a, factor[0, 1] * e * b, factor[1, 0] * a, factor[1, 1] * a * e * b])
            expected += (pair / pair.sum(0)).sum(1)
        slope = sum(np.bincount(at[:, k], miss, len(used)) for k in range(3)) - l2 * len(truth) * w
        steps += slope**2
        w += rate * slope / np.sqrt(steps + 1e-9)
        bias_step += miss.sum() ** 2
        bias += rate * miss.sum() / np.sqrt(bias_step + 1e-9)
        slope = seen - expected.reshape(2, 2)
        move_steps += slope**2
        moves = np.clip(moves + 0.2 * rate * slope / np.sqrt(move_steps + 1e-9), -4, 4)
    weights[used], weights[-1] = w, bias
    return ToxicField(weights, np.exp(moves))


def score_toxicity(docs: DataFrame, field: ToxicField, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every row, texts read whole.

    The score is the probability that any of the words that stand out (with a
    marginal of at least 0.05) is toxic. ``spans`` holds the code-point offsets
    of neighbouring words with marginals of at least ``least``. Null and empty
    texts have score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        emissions = WordValues(shared.value.emission)
        for b in batches:
            each = list(shared.value.marginals(b["text"], emissions))
            yield pd.DataFrame(
                {
                    "doc_id": b["doc_id"],
                    "score": [_document_score(m) for m in each],
                    "spans": [_spans(t, m, least) for t, m in zip(b["text"], each, strict=True)],
                }
            )

    return map_documents(docs, score, f"score double, spans {_SPAN}")


def _document_score(marginals: np.ndarray) -> float:
    return float(1 - np.prod(1 - marginals[marginals >= 0.05]))


def _spans(text: str | None, marginals: np.ndarray, least: float) -> list[dict]:
    bad = marginals >= least
    if not bad.any():
        return []
    out: list[dict] = []
    for i, m in enumerate(LETTERS.finditer(text)):
        if i < len(bad) and bad[i]:
            if i and bad[i - 1] and out:
                out[-1] |= {"end": m.end(), "score": max(out[-1]["score"], float(marginals[i]))}
            else:
                out.append({"start": m.start(), "end": m.end(), "score": float(marginals[i])})
    return out


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0, rows: int = 2000) -> DataFrame:
    """Score every document with a field that has not seen the held-out fold.

    At most ``rows`` labelled documents of the other folds are used to train.
    """
    known = labels.where(fold(labels["doc_id"], folds) != held_out)
    field = train_toxicity(labelled_sample(docs, known, "toxic", rows))
    return score_toxicity(docs, field).selectExpr(
        "doc_id",
        f"crc32(cast(doc_id as string)) % {folds} = {held_out} as held_out",
        "score",
        "cast(score >= 0.5 as int) as predicted",
        "spans",
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, rows: int = 2000, limit: float = 0.5) -> DataFrame:
    """The rows whose score is below ``limit``, unchanged, after training on at
    most ``rows`` of the labelled documents among them."""
    field = train_toxicity(labelled_sample(docs, labels, "toxic", rows))
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        emissions = WordValues(shared.value.emission)
        for texts in batches:
            yield pd.Series([_document_score(m) for m in shared.value.marginals(texts, emissions)], dtype=float)

    return docs.where(score("text") < limit)
