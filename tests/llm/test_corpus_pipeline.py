"""The corpus pipeline stage by stage, on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from dockstats.llm import packing, pii, quality, toxicity
from dockstats.llm.queries import word_tokenizer

BIG = 2**60 + 1  # pandas would round it beside a null id
# Columns that share names with those the stages add for themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, contaminated string, score string"


def _words(rng, n):
    return " ".join("".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice("aeiou") + rng.choice("klmnrs") for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, root = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    passage, long_text = _words(rng, 40), _words(rng, 300)
    texts = [(i, _words(rng, 60)) for i in range(60)]
    # "vilewort" stands for an insult.
    texts += [(i, f"{_words(rng, 20)} you vilewort {_words(rng, 20)} vilewort {_words(rng, 9)}") for i in range(100, 160)]
    texts += [
        (200, long_text),
        (201, long_text + " more"),
        (202, long_text),
        (300, f"{_words(rng, 30)} {passage} {_words(rng, 30)}"),
        (400, "Write to jo.doe@example.org about " + _words(rng, 30)),
        (500, ""),
        (501, None),
        (502, "Ünïcödé \U0001f6b2 " * 3000),
        (600, "one repeated row " + _words(rng, 20)),
    ]
    texts += [texts[-1], (None, _words(rng, 50)), (None, None), (BIG, _words(rng, 50))]
    rows = [(i, t, None, "made up", None if t is None else len(t), "x", "y", "z") for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 100), int(i >= 100)) for i, _ in texts if i is not None and i < 150] + [(None, 1, 1), (7, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def _ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_each_stage_drops_only_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    everything = _ids(docs)
    less = lambda gone: [i for i in everything if i not in gone]
    toxic = set(range(100, 160))
    assert _ids(corpus_pipeline.drop_toxic(spark, docs, corpus)) == less(toxic)
    assert _ids(corpus_pipeline.drop_near_duplicates(spark, docs, corpus)) == less({201, 202})
    assert _ids(corpus_pipeline.drop_contaminated(spark, docs, corpus)) == less({300})
    masked = corpus_pipeline.mask_personal_data(spark, docs, corpus)
    assert _ids(masked) == everything
    assert masked.where("doc_id = 400").first().text.startswith("Write to <email> about")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, corpus).schema.simpleString() == docs.schema.simpleString()
    packed = corpus_pipeline.run(spark, corpus)
    assert sorted({*_ids(packed)}, key=str) == sorted({*less(toxic | {201, 202, 300})}, key=str)


def test_empty_table(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).count() == 0


def test_large_ids_beside_null_ids(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("doc_id is null or doc_id > 1000").select("doc_id", "text")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    whole = spark.read.parquet(f"{corpus}/documents.parquet")
    known = toxicity.toxicity_scores(whole, labels), quality.quality_scores(whole, labels)
    for result in (pii.pii_report(docs), packing.pack_documents(docs, word_tokenizer()), *known):
        assert BIG in _ids(result) and None in _ids(result)
