"""Training-order shards: a permutation, an exact round trip, and reads from the middle."""

import os
import random
import zlib

import numpy as np
import pytest

from dockstats.llm import token_shards
from dockstats.llm.tokens import TextTokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 65, 10_007])
def test_every_slot_is_taken_once(n):
    slots = token_shards.permute(np.arange(n), n, 7)
    assert sorted(slots) == [*range(n)]
    if n > 60:
        assert (slots != np.arange(n)).mean() > 0.9
        assert (slots != token_shards.permute(np.arange(n), n, 8)).mean() > 0.9


def test_shards_hold_every_token(spark, scratch):
    rng = random.Random(1)
    texts = [None, "", "long " * 3000] + [" ".join(rng.choices(["ab", "c-d", "é"], k=rng.randint(0, 90))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot long")
    sizes = {"length": 16, "per_shard": 8}
    index = token_shards.write_shards(docs.repartition(3), TOKENIZER, f"{scratch}/a", key=5, **sizes).collect()
    whole = token_shards.read_from(spark, f"{scratch}/a", 0, 10**6, **sizes)
    assert sorted(r.slot for r in index) == [*range(len(whole))]
    assert {r.shard for r in index} == {r.slot // 8 for r in index} and all(r.offset == r.slot % 8 * 32 for r in index)
    assert all(r.ids_crc32 == zlib.crc32(whole[r.slot].tobytes()) for r in index)
    expected = np.concatenate([np.frombuffer(b, "<u4") for b in TextTokens(TOKENIZER).ids(texts)])
    counts, padded = np.bincount(expected, minlength=50_000), np.bincount(whole.ravel(), minlength=50_000)
    assert (np.delete(counts, 1) == np.delete(padded, 1)).all()
    assert {d for r in index for d in r.doc_ids} == {*range(len(texts))}
    assert (token_shards.read_from(spark, f"{scratch}/a", 13, 20, **sizes) == whole[13:33]).all()
    assert token_shards.write_shards(docs.limit(0), TOKENIZER, f"{scratch}/b").count() == 0
