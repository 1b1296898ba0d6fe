"""Split texts into lower-case terms, a whole text at a time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_SPACE, _A, _Z = 32, 65, 90


def term_splitter(digits: bool) -> Callable[[str | None], list[bytes]]:
    """A function from a text to its terms, as UTF-8.

    A term is a longest run of ASCII letters, characters beyond ASCII and, with
    ``digits``, ASCII digits. Only A-Z are lower-cased. A null text has no terms.
    """
    codes = np.arange(256)
    upper = (codes >= _A) & (codes <= _Z)
    kept = upper | ((codes >= 97) & (codes <= 122)) | (codes >= 128)
    if digits:
        kept |= (codes >= 48) & (codes <= 57)
    table = np.where(kept, np.where(upper, codes + 32, codes), _SPACE).astype(np.uint8).tobytes()
    return lambda text: text.encode("utf-8", "surrogatepass").translate(table).split() if text else []
