"""How the wording of each source differs from that of the others in its language.

Every group (a source within a language) gives each kept term a smoothed share of
its words, in billionths. Two groups are as far apart as the sum of the differences
of their shares. To find it, each group's counts lie in sorted arrays, cut into
blocks of the vocabulary. Every pair of groups is one task per block: a sparse merge
finds the terms both have, and terms that one or both lack are priced from counts
alone.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstats.llm.terms import term_splitter
from dockstats.session import fresh_dir

SHARE = 1_000_000_000
SMOOTHING = 5
#: Terms whose counts a task keeps before it hands them on.
KEPT_TERMS = 300_000
#: Terms of a language per block, about.
BLOCK_TERMS = 20_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``count`` and ``docs`` (documents that hold
    the term), summed within tasks only: a term can have several rows."""
    split = term_splitter(digits=False)
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])

    def rows(counts: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            n, held = len(found), holders[lang, source]
            yield pa.record_batch(
                [
                    pa.array([lang] * n, pa.string()),
                    pa.array([source] * n, pa.string()),
                    pa.array(list(found), pa.binary()).cast(pa.string()),
                    pa.array(list(found.values()), pa.int64()),
                    pa.array([held[t] for t in found], pa.int64()),
                ],
                schema=schema,
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for text, lang, source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = split(text)
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
                if sum(map(len, counts.values())) > KEPT_TERMS:
                    yield from rows(counts, holders)
                    counts.clear(), holders.clear()
        yield from rows(counts, holders)

    return _groups_and_text(docs).mapInArrow(count, "lang string, source string, term string, count long, docs long")


def _groups_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's words, in whole billionths."""
    wide = lambda c: c.cast("decimal(28,0)")
    part = F.lit(SHARE).cast("decimal(10,0)") * wide(count + SMOOTHING)
    return F.lit(1).cast("long") + F.call_function("div", part, wide(total) + wide(terms) * SMOOTHING)


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """As ``share``, for totals up to 9e15: three steps of a thousand keep whole
    numbers within 64 bits."""
    whole = total + SMOOTHING * terms
    out, rest = np.divmod(counts.astype(np.int64) + SMOOTHING, whole)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + more
    return out + 1


def merged_difference(a: tuple, b: tuple, size: int, terms: int) -> int:
    """Summed difference of two groups' shares over a block of ``size`` terms.

    ``a`` and ``b`` are (sorted term ids, counts, the group's total). The ids of
    the shorter list are looked up in the longer one by jumps of halving length,
    so a small group costs little beside a large one.
    """
    if len(a[0]) > len(b[0]):
        a, b = b, a
    own, other = shares(a[1], a[2], terms), shares(b[1], b[2], terms)
    none_a, none_b = (int(shares(np.zeros(1), g[2], terms)[0]) for g in (a, b))
    at = np.searchsorted(b[0], a[0])
    both = at < len(b[0])
    both[both] = b[0][at[both]] == a[0][both]
    shared = at[both]
    only_other = np.ones(len(b[0]), bool)
    only_other[shared] = False
    absent = size - len(a[0]) - len(b[0]) + len(shared)
    return int(
        np.abs(own[both] - other[shared]).sum()
        + np.abs(own[~both] - none_b).sum()
        + np.abs(other[only_other] - none_a).sum()
        + absent * abs(none_a - none_b)
    )


def _merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = {name: batch.column(name) for name in ("a_ids", "a_counts", "b_ids", "b_counts")}
        part = lambda name, i: lists[name][i].values.to_numpy(zero_copy_only=False)
        a_total, b_total, size, terms = (batch.column(c).to_pylist() for c in ("a_total", "b_total", "size", "terms"))
        values = [
            merged_difference(
                (part("a_ids", i), part("a_counts", i), a_total[i]), (part("b_ids", i), part("b_counts", i), b_total[i]), size[i], terms[i]
            )
            for i in range(batch.num_rows)
        ]
        yield pa.record_batch([batch.column("lang"), batch.column("a"), batch.column("b"), pa.array(values, pa.int64())], names=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Which sources of a language differ most in wording, and by which terms.

    A language keeps the terms that at least ``least_docs`` of its documents hold.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: for
    part ``pair`` every other source of the language with the summed difference;
    for part ``term`` the ``top_terms`` terms of the source whose share is most
    above that of the whole language. Null texts, languages and sources count as
    empty strings. Sources without kept terms take part; an empty table gives none.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        df.write.parquet(folder := fresh_dir(spark, label))
        return spark.read.parquet(folder)

    # Dealt by term once; the steps by source and by term need no further shuffle.
    by_term = term_counts(docs).repartition("lang", "term")
    by_source = by_term.groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    held = F.sum("docs").over(Window.partitionBy("lang", "term"))
    kept = stored(by_source.withColumn("held", held).where(F.col("held") >= least_docs).select("lang", "term", "source", "count"), "term-counts")

    whole = kept.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    groups = stored(
        _groups_and_text(docs)
        .select("lang", "source")
        .distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0),
        "source-groups",
    )

    above = share(F.col("count"), F.col("total"), F.col("terms")) - share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    terms = (
        kept.join(whole, ["lang", "term"])
        .join(groups, ["lang", "source"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
        .where("value > 0")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    pairs = _pair_differences(kept, groups).select(
        "lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("side"), "value"
    )
    pairs = pairs.select("lang", "side.source", F.lit("pair").alias("part"), "side.item", "value").withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(terms)


def _pair_differences(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``a``, ``b`` and ``value`` of every two sources of a language."""
    # A block of a language holds about BLOCK_TERMS terms, numbered in order.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS)).alias("blocks")
    ids = (
        kept.select("lang", "term")
        .distinct()
        .join(groups.select("lang", "terms", blocks).distinct(), "lang")
        .withColumn("block", F.pmod(F.xxhash64("term"), F.col("blocks")))
        .withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))
        .select("lang", "term", "block", "id")
    )
    entries = F.sort_array(F.collect_list(F.struct("id", "count")))
    lists = kept.join(ids, ["lang", "term"]).groupBy("lang", "source", "block").agg(entries.alias("entries"))
    sizes = ids.groupBy("lang", "block").agg(F.count("*").alias("size"))
    # Every source has a list for every block, an empty one if need be.
    none = F.array().cast("array<struct<id:int,count:bigint>>")
    lists = (
        groups.join(sizes, "lang")
        .join(lists, ["lang", "source", "block"], "left")
        .withColumn("entries", F.coalesce("entries", none))
        .select("lang", "block", "size", "terms", "source", "total", F.col("entries.id").alias("ids"), F.col("entries.count").alias("counts"))
    )
    side = lambda s: lists.select("lang", "block", *(F.col(c).alias(f"{s}_{c}") for c in ("ids", "counts", "total")), F.col("source").alias(s))
    both = side("a").join(side("b").join(sizes, ["lang", "block"]), ["lang", "block"]).where("a < b")
    both = both.join(groups.select("lang", "terms").distinct(), "lang")
    merged = both.mapInArrow(_merge_pairs, "lang string, a string, b string, value long")
    # Languages that keep no term have no lists; their sources are equally worded.
    names = groups.select("lang", "source")
    every = names.withColumnRenamed("source", "a").join(names.withColumnRenamed("source", "b"), "lang").where("a < b").withColumn("value", F.lit(0).cast("long"))
    return merged.unionByName(every).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
