"""Marginals of two-state chains for many texts at once.

The state odds of a chain follow x' = (a x + b) / (c x + d), and such steps
compose like 2x2 matrices. All chains are laid end to end and cut into blocks of
equal length: the blocks' steps are composed side by side, the blocks are then
linked, and the odds follow side by side again. Long texts cost no more per word
than short ones.
"""

from __future__ import annotations

import numpy as np


def odds_along(steps: np.ndarray) -> np.ndarray:
    """Odds after each step; ``steps`` holds a, b, c and d in four rows. The
    first step must not depend on what came before (a = c = 0)."""
    n = steps.shape[1]
    length = 64
    blocks = -(-n // length)
    padded = np.repeat([[1.0], [0.0], [0.0], [1.0]], blocks * length, axis=1)
    padded[:, :n] = steps
    # One block per column, so that each step reads a whole row.
    a, b, c, d = np.ascontiguousarray(padded.reshape(4, blocks, length).transpose(0, 2, 1))
    whole = np.repeat([[1.0], [0.0], [0.0], [1.0]], blocks, axis=1)
    for i in range(length):
        p, q, r, s = whole
        whole = np.stack([a[i] * p + b[i] * r, a[i] * q + b[i] * s, c[i] * p + d[i] * r, c[i] * q + d[i] * s])
        whole /= whole.max(axis=0)
    entry, x = np.empty(blocks), 1.0
    for k, (p, q, r, s) in enumerate(whole.T.tolist()):
        entry[k], x = x, (p * x + q) / (r * x + s)
    out, x = np.empty((length, blocks)), entry
    for i in range(length):
        out[i] = x = (a[i] * x + b[i]) / (c[i] * x + d[i])
    return out.T.ravel()[:n]


def forward_backward(emission: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward odds and backward odds of state 1 at every word.

    ``emission`` is exp(score of state 1 - score of state 0) per word, ``starts``
    the first word of each chain, ``moves[i, j]`` the factor for going from i to
    j. The marginal odds of a word are the product of both results.
    """
    n, first = len(emission), starts[starts < len(emission)]
    if not n:
        return np.zeros(0), np.zeros(0)
    one, none = np.ones(n), np.zeros(n)
    ahead = np.stack([emission * moves[1, 1], emission * moves[0, 1], one * moves[1, 0], one * moves[0, 0]])
    ahead[:, first] = np.stack([none, emission, none, one])[:, first]
    after = np.append(emission[1:], 1.0)
    back = np.stack([after * moves[1, 1], one * moves[1, 0], after * moves[0, 1], one * moves[0, 0]])
    last = np.append(first[1:], n) - 1
    back[:, last] = np.array([[0.0], [1.0], [0.0], [1.0]])
    return odds_along(ahead), odds_along(back[:, ::-1])[::-1]
