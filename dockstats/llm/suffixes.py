"""Sort the fixed-length windows of a byte string by hashes of its prefixes."""

from __future__ import annotations

from itertools import count

import numpy as np

WORD = 8


def big_endian_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; places near the end are padded."""
    words = np.zeros(len(data), np.uint64)
    padded = np.concatenate([data, np.zeros(WORD, np.uint8)]).astype(np.uint64)
    for k in range(WORD):
        words = (words << np.uint64(8)) | padded[k : k + len(data)]
    return words


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which those of all substrings follow."""

    def __init__(self, data: np.ndarray, window: int, seed: int):
        base = int(np.random.default_rng(seed).integers(1 << 40, 1 << 62)) * 2 + 1
        power = lambda b, n: np.multiply.accumulate(np.append(np.uint64(1), np.full(n, b, np.uint64)))
        total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power(pow(base, -1, 1 << 64), len(data))[1:], dtype=np.uint64)
        self.prefix = np.concatenate([[np.uint64(0)], total]) * power(base, len(data))
        self.powers, self.window, self.data = power(base, window), window, data

    def follows(self, a: np.ndarray, b: np.ndarray, if_equal: np.ndarray) -> np.ndarray:
        """Whether the window at ``a`` comes after that at ``b``, whose first eight
        bytes are equal; ``if_equal`` answers for equal windows."""
        apart = self.prefix[a] - self.prefix[b]
        same = lambda i, n: self.prefix[a[i] + n] - self.prefix[b[i] + n] == apart[i] * self.powers[n]
        out = if_equal.copy()
        left = np.flatnonzero(~same(slice(None), self.window))
        # Binary search for the length of the common extension.
        common = np.full(len(left), WORD)
        step = 1 << (self.window - WORD).bit_length()
        while step := step >> 1:
            longer = np.minimum(common + step, self.window)
            common = np.where(same(left, longer), longer, common)
        common = np.minimum(common, self.window - 1)
        out[left] = self.data[a[left] + common] > self.data[b[left] + common]
        return out


def _merge_sorted(starts: np.ndarray, words: np.ndarray, hashes: PrefixHashes) -> np.ndarray:
    """Windows in order: by their first word, then merged within equal first words."""
    starts = starts[np.argsort(words[starts], kind="stable")]
    first = words[starts]
    new = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
    size = np.diff(np.append(new, len(starts)))
    begin, end = np.repeat(new, size), np.repeat(new + size, size)
    width, at = 1, np.arange(len(starts))
    while len(at := at[end[at] - begin[at] > width]):
        place = at - begin[at]
        run = place // width
        other = begin[at] + (run ^ 1) * width
        stop = np.minimum(other + width, end[at])
        merging = other < end[at]
        at_, run_, low, high = at[merging], run[merging], other[merging], stop[merging]
        late = run_ % 2 == 1
        # How many windows of the neighbouring run come before each window.
        open_ = np.arange(len(at_))
        low_, high_ = low.copy(), high.copy()
        while len(open_):
            middle = (low_[open_] + high_[open_]) // 2
            after = hashes.follows(starts[at_[open_]], starts[middle], late[open_])
            low_[open_] = np.where(after, middle + 1, low_[open_])
            high_[open_] = np.where(after, high_[open_], middle)
            open_ = open_[low_[open_] < high_[open_]]
        target = begin[at_] + (run_ // 2) * 2 * width + place[merging] % width + low_ - low
        moved = starts.copy()
        moved[target] = starts[at_]
        starts, width = moved, width * 2
    return starts


def sorted_windows(data: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The given window starts in the order of their bytes, and the number of each
    window's group of equal ones.

    The order rests on hashes and is then checked byte by byte; should hashes have
    collided, the work is done again with another base.
    """
    if window < WORD:
        raise ValueError(f"windows need at least {WORD} bytes")
    words = big_endian_words(data)
    for seed in count():
        order = _merge_sorted(starts, words, PrefixHashes(data, window, seed))
        equal, rising = np.ones(max(0, len(order) - 1), bool), np.zeros(max(0, len(order) - 1), bool)
        for offset in [*range(0, window - WORD, WORD), window - WORD]:
            word = words[order + offset]
            rising |= equal & (word[:-1] < word[1:])
            equal &= word[:-1] == word[1:]
        if (equal | rising).all():
            return order, np.cumsum(np.append(False, ~equal))[: len(order)]
