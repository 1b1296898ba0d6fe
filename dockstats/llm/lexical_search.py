"""Rank documents for query texts by the terms they share, exactly.

Each task keeps the postings of the query terms for its documents and answers one
query term by term, rarest first. A document gets an accumulator when a term meets
it. Once the terms still to come cannot lift a new document to the k-th best partial
score, no accumulators are added; those there are updated to the end, so their
scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.llm.terms import term_splitter
from dockstats.session import fresh_dir

#: Bytes of query texts that are looked up at a time; a longer text goes alone.
BLOCK_BYTES = 4_000_000


class Corpus(NamedTuple):
    """What scores need to know about all documents."""

    documents: int  #: with at least one term
    terms: int  #: of all documents, with repeats
    holders: np.ndarray  #: documents that hold each query term

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(n) + 1))) for n in self.holders], np.int64)

    def length_factor(self, terms: np.ndarray) -> np.ndarray:
        return 100 - 25 + (25 * terms * self.documents) // max(self.terms, 1)


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which of the numbered terms occur how often."""
    split = term_splitter(digits=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, starts, terms, times = [], [0], [], []
            for text in batch.column("text"):
                words = split(text.as_py())
                found = Counter(filter(None, map(numbers.get, words)))
                sizes.append(len(words))
                terms.extend(found)
                times.extend(found.values())
                starts.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "size", "terms", "times"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id long, size long, terms array<int>, times array<int>")


class Postings:
    """The postings of some documents by term, with what each adds to a score of weight 1."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        self.ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        factor = corpus.length_factor(batch.column("size").to_numpy())
        lists = batch.column("terms")
        terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        order = np.argsort(terms, kind="stable")
        self.doc = doc[order]
        self.gain = (1_000_000_000 * times // (1000 * times + 12 * factor[doc]))[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(corpus.holders) + 1))
        self.most = np.zeros(len(corpus.holders), np.int64)
        held = np.flatnonzero(np.diff(self.starts))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.starts[held])

    def scores(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> np.ndarray:
        """Scores by document for terms in order of rarity; 0 for documents that
        cannot be among the ``k`` best or score below ``floor``."""
        scores = np.zeros(len(self.ids), np.int64)
        bounds = weights * self.most[terms]
        ahead = np.cumsum(bounds[::-1])[::-1]
        growing = True
        for term, weight, left in zip(terms, weights, ahead, strict=True):
            # The k-th partial score is at most what the terms so far could give.
            if growing and left < max(floor, ahead[0] - left):
                growing = left >= max(floor, _kth(scores, k))
            place = slice(self.starts[term], self.starts[term + 1])
            docs, gains = self.doc[place], self.gain[place]
            if not growing:
                known = scores[docs] > 0
                docs, gains = docs[known], gains[known]
            scores[docs] += weight * gains
        return scores


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0, equal ones by id."""
    near = np.flatnonzero(scores >= max(1, _kth(scores, k)))
    near = near[np.lexsort((ids[near], -scores[near]))[:k]]
    return ids[near], scores[near]


def _search(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], corpus: Corpus, k: int) -> DataFrame:
    """``query`` (its place in the list), ``doc_id`` and ``score``: each task's best."""
    weights = corpus.weights()
    ordered = []
    for terms, repeats in queries:
        rare = np.lexsort((terms, corpus.holders[terms]))
        ordered.append((terms[rare], (repeats * weights[terms])[rare]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not ordered:
            return
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ordered)
        for batch in batches:
            part = Postings(batch, corpus)
            for q, (terms, gains) in enumerate(ordered):
                ids, scores = best[q]
                found = part.scores(terms, gains, k, _kth(scores, k))
                best[q] = _best(np.concatenate([ids, part.ids]), np.concatenate([scores, found]), k)
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        columns = [query, *(np.concatenate([b[i] for b in best]) for i in (0, 1))]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return index.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each text of ``items``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; documents
    without a term of the item have no score and are left out, equal scores go by
    ``doc_id``. Null and empty texts match nothing. Repeated rows of ``items``
    count once; texts that share an id each get a ranking. Documents with a null id
    count in the statistics but are not ranked. Queries are taken in blocks of
    about BLOCK_BYTES, so any number of them can be asked.
    """
    texts = items.select("item_id", F.col("text").cast("string").alias("text")).where("text <> ''").distinct()
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("text"), F.lit(count))
    found = None
    for i in range(count):
        rows = _ranked_block(docs, texts.where(block == i), k)
        found = rows if found is None else found.unionByName(rows)
    return found


def _ranked_block(docs: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    spark, split = docs.sparkSession, term_splitter(digits=True)
    asked = texts.collect()
    counts = [Counter(split(r["text"])) for r in asked]
    # From 1: a number is then never false.
    numbers = {term: n for n, term in enumerate(sorted(set().union(*counts)), 1)}
    postings(docs, numbers).write.parquet(folder := fresh_dir(spark, "postings"))
    index = spark.read.parquet(folder)

    holders = np.zeros(len(numbers) + 1, np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    n_docs, n_terms = index.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    queries = [(np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counts]
    best = _search(index.where("doc_id is not null"), queries, Corpus(n_docs, n_terms, holders), k)

    names = spark.createDataFrame([(q, r["item_id"]) for q, r in enumerate(asked)], texts.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
