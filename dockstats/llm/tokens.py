"""Token ids of whole texts, with each distinct word tokenised once per process."""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterable
from functools import cache

import numpy as np

#: Most distinct words whose ids a process keeps; beyond it, it starts afresh.
KEPT_WORDS = 500_000

# str.split() also splits at these four, which are no white space to a tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Letters that have one lower-case form and never combine with marks after them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$#&%]*)")


class TextTokens:
    """Token ids by a tokenizer file that lower-cases, drops white space and parts
    letters from other characters before it looks for tokens.

    Such a tokenizer never joins characters across white space, so a text's ids
    are those of its words in a row, and a word's are those of its letters and of
    the marks after them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # For lower-case letters alone, without the steps that leave them as they are.
        self.letters = Tokenizer.from_str(json.dumps(json.loads(self.tokenizer.to_str()) | {"normalizer": None}))
        # They are tokenised together, a line each: one call is faster than one for each.
        lines = [pre_tokenizers.Split("\n", "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(lines)
        (self.line_end,) = self.letters.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; none
        for a null text."""
        out = []
        for text in texts:
            text = text or ""
            words = re.split(r"[ \t\n\r]+", text) if any(c in text for c in _SEPARATORS) else text.split()
            if new := {*words}.difference(self.known):
                if len(self.known) > KEPT_WORDS:
                    self.known.clear()
                    new = {*words}
                self._learn(new)
            out.append(b"".join(map(self.known.__getitem__, words)))
        return out

    def _learn(self, words: set[str]) -> None:
        if len(self.parts) > KEPT_WORDS:
            self.parts.clear()
        plain = {w: (m[1].lower(), m[2]) for w in words if (m := _PLAIN.fullmatch(w))}
        letters = {a for a, _ in plain.values()}.difference(self.parts)
        marks = {b for _, b in plain.values()}.difference(self.parts)
        self._encode_lines(letters)
        self._encode(self.tokenizer, marks, self.parts)
        self._encode(self.tokenizer, words.difference(plain), self.known)
        for word, (a, b) in plain.items():
            self.known[word] = self.parts[a] + self.parts[b]

    def _encode_lines(self, letters: set[str]) -> None:
        ordered = list(letters)
        (e,) = self.letters.encode_batch_fast(["".join([f"{a}\n" for a in ordered])], add_special_tokens=False)
        ids = np.array(e.ids, "<u4")
        data, start = ids.tobytes(), 0
        for a, end in zip(ordered, (4 * np.flatnonzero(ids == self.line_end)).tolist(), strict=True):
            self.parts[a] = data[start:end]
            start = end + 4

    @staticmethod
    def _encode(tokenizer, words: set[str], into: dict[str, bytes]) -> None:
        ordered = list(words)
        for word, e in zip(ordered, tokenizer.encode_batch_fast(ordered, add_special_tokens=False), strict=True):
            ids = array("I", e.ids)
            if sys.byteorder == "big":
                ids.byteswap()
            into[word] = ids.tobytes()


@cache
def text_tokens(path: str) -> TextTokens:
    """The process's own tokenizer for a file, which keeps what it has learnt."""
    return TextTokens(path)
