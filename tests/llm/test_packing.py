"""Packing: every piece once, no gaps, and few sequences."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dockstats.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def first_fit(lengths, size):
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(rooms) if r >= n), None)
        if at is None:
            rooms.append(size - n)
        else:
            rooms[at] -= n
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_combinations_hold_each_piece_once(seed):
    rng = random.Random(seed)
    size = rng.choice([10, 64, 500])
    top = rng.choice([1, 40, 3000])
    histogram = {rng.randint(1, size): rng.randint(1, top) for _ in range(rng.choice([1, 5, 200]))}
    found, sequences = Counter(), 0
    for items, uses in packing.combine(histogram, size):
        assert sum(items) <= size and uses > 0
        sequences += uses
        for n in items:
            found[n] += uses
    assert found == histogram
    if sum(histogram.values()) < 20_000:
        assert sequences <= first_fit([*Counter(histogram).elements()], size) * 1.01 + 1
    assert packing.combine({}, size) == []


def test_the_linear_program_places_most_pieces():
    rng = random.Random(1)
    histogram = Counter(rng.randint(1100, 1799) for _ in range(20_000))
    left = np.bincount([*histogram.elements()], minlength=4097)
    placed = sum(len(items) * uses for items, uses in packing.program(left, 4096))
    assert placed >= 0.9 * 20_000 and placed + left.sum() == 20_000
    # A hard mix: only the shorter pieces fit three to a sequence.
    assert sum(uses for _, uses in packing.combine(histogram, 4096)) <= 7616


def test_documents(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    words = ["the", "The,", "naïve", "don't", "x\x1cy", "a b", "<|endoftext|>", "12", "é", "ΑΣ", "日本", "?!"]
    texts = [None, "", " \n", "the " * 9000] + [" ".join(rng.choices(words, k=rng.randint(1, 700))) for _ in range(300)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(4, texts[4], 0)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece long").repartition(5)
    out = packing.pack_documents(docs, TOKENIZER, 1024).collect()
    plain, ids = Tokenizer.from_file(TOKENIZER), {}
    for i, t in enumerate(texts):
        ids[i] = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
    assert sum(r.length for r in out) == sum(len(ids[i]) for i, _, _ in rows)
    sequences = defaultdict(list)
    for r in out:
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.start == 1024 * r.piece
        sequences[r.sequence_id].append((r.offset, r.length))
    for s in sequences.values():
        s.sort()
        assert [o for o, _ in s] == [sum(n for _, n in s[:i]) for i in range(len(s))]
        assert sum(n for _, n in s) <= 1024
    assert len(sequences) <= first_fit([r.length for r in out], 1024)
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
