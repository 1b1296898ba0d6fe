"""Link documents whose sets of word n-grams are alike, by parity sketches.

The n-grams of a set are hashed into sections, and each section keeps the XOR of
its n-grams' hashes: an n-gram that only one of two sets has changes one section,
so sections that differ never outnumber the n-grams that differ. Alike sets of a
size band differ in so few n-grams that some sections must be equal. Sets that
share a section are candidates, and their exact similarity decides.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.llm.components import components
from dockstats.llm.passages import rolling
from dockstats.llm.rows import map_documents
from dockstats.llm.words import spaced_words
from dockstats.session import fresh_dir

BAND = 1.6  # ratio of the sizes in a band; at least 1 / similarity
#: A section value that more sets share is busy.
BUSY = 10
#: Words of 64 bits in the shortest sketch.
SKETCH_WORDS = 32


def ngram_sets(texts: pd.Series, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, in lower case (A-Z only); of a
    shorter text its words as one; of a text without words none."""
    for words, starts in spaced_words(texts, lower=True):
        grams = rolling(words, n)
        for start, end in itertools.pairwise(starts.tolist()):
            if end - start >= n:
                yield np.unique(grams[start : end - n + 1])
            else:
                length = end - start  # shorter texts must not meet n-grams of others
                yield rolling(words[start:end], length)[: min(1, length)] ^ np.uint64(0xA5A5A5A5 + length)


def band_edge(band: int) -> int:
    """The smallest size in a band."""
    edge = 1
    for _ in range(band):
        edge = max(edge + 1, int(np.ceil(edge * BAND)))
    return edge


_EDGES = np.array([band_edge(b) for b in range(64)])


def sections(grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's sections, and for each how many of its band's sections two
    alike sets surely share. Pairs meet in the band of the larger set."""
    own = int(np.searchsorted(_EDGES, len(grams), "right")) - 1
    largest = len(grams) * 100 // percent
    keys, sure = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in range(own, int(np.searchsorted(_EDGES, largest, "right"))):
        most = 2 * (100 - percent) * min(int(_EDGES[band + 1]) - 1, 10**15) // (100 + percent)
        if not most:
            continue  # in this band only equal sets are alike
        extra = 2 + most // 8
        count = most + extra
        section = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(count)
        order = np.argsort(section)
        first = np.flatnonzero(np.diff(section[order].astype(np.int64), prepend=-1))
        parity = np.zeros(count, np.uint64)
        parity[section[order][first].astype(np.int64)] = np.bitwise_xor.reduceat(grams[order], first)
        place = np.arange(count, dtype=np.uint64) * np.uint64(64) + np.uint64(band)
        keys.append((parity ^ (parity >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + place * np.uint64(0xBF58476D1CE4E5B9))
        sure.append(np.full(count, extra))
    return np.concatenate(keys), np.concatenate(sure)


def sketch(grams: np.ndarray) -> np.ndarray:
    """Bit parities of a set, in words of 64. Two or more bits an n-gram, so that
    sets of any size that are not alike differ in too many; a power of two, so that
    folding a sketch in half gives the next shorter one."""
    bits = 64 * SKETCH_WORDS
    while bits < 2 * len(grams):
        bits *= 2
    ones = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((ones % 2).astype(np.uint8)).view(np.int64)


def set_summaries(docs: DataFrame, n: int) -> DataFrame:
    """Per document the size of its set, the set's identity, and a short sketch:
    bit parities whose distance never exceeds the number of n-grams that differ."""

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, grams in zip(b["doc_id"], ngram_sets(b["text"], n), strict=True):
                rows.append((doc_id, len(grams), xxhash.xxh128_hexdigest(grams.tobytes()), sketch(grams)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "sketch"])

    return map_documents(_texts(docs), summaries, "n_shingles long, same string, sketch array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def _stored_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """``doc_id`` and ``grams`` of the documents named, kept in the shared folder."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            grams = [g.view(np.int64) for g in ngram_sets(b["text"], n)]
            yield pd.DataFrame({"doc_id": b["doc_id"], "grams": grams})

    found = _texts(docs).join(ids.distinct(), "doc_id").dropDuplicates(["doc_id"]).mapInPandas(sets, "doc_id long, grams array<long>")
    found.write.parquet(folder := fresh_dir(docs.sparkSession, "ngram-sets"))
    return docs.sparkSession.read.parquet(folder)


def _close(pairs: DataFrame, sums: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that may be alike by size and sketch, kept in the
    shared folder. The longer of two sketches is folded to the other's length."""
    fold = "if(size({0}) > size({1}), zip_with(slice({0}, 1, size({1})), slice({0}, size({1}) + 1, size({1})), (x, y) -> x ^ y), {0})"
    folded = f"zip_with({fold.format('sa', 'sb')}, {fold.format('sb', 'sa')}, (x, y) -> bit_count(x ^ y))"
    side = lambda c: sums.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"n{c}"), F.col("sketch").alias(f"s{c}"))
    near = (
        pairs.distinct()
        .join(side("a"), "a")
        .join(side("b"), "b")
        .where(f"least(na, nb) * 100 >= {percent} * greatest(na, nb)")
        .where(f"{100 + percent} * aggregate({folded}, 0, (t, x) -> t + x) <= {100 - percent} * (na + nb)")
        .select("a", "b", "na", "nb")
    )
    near.write.parquet(folder := fresh_dir(pairs.sparkSession, "near-pairs"))
    return pairs.sparkSession.read.parquet(folder)


def _alike(near: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of ``near`` whose sets are alike, kept in the shared folder."""
    grams = _stored_sets(docs, near.select(F.explode(F.array("a", "b")).alias("doc_id")), n)
    both = "size(array_intersect(ga, gb))"
    alike = (
        near.join(grams.select(F.col("doc_id").alias("a"), F.col("grams").alias("ga")), "a")
        .join(grams.select(F.col("doc_id").alias("b"), F.col("grams").alias("gb")), "b")
        .where(f"{100 + percent} * {both} >= {percent} * (na + nb)")
        .select("a", "b")
    )
    alike.write.parquet(folder := fresh_dir(docs.sparkSession, "links"))
    return docs.sparkSession.read.parquet(folder)


def _crowd_pairs(crowd: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that may be alike among sets that share a busy section.

    ``crowd`` has ``key``, ``doc_id``, ``component`` and ``n``, the sets that share
    the key. Each set is compared with the most typical one of its section, the
    centre. Two sets near the centre are linked through it. A set far from it can
    only be like one that differs from the centre in the same n-grams, about half
    of them or more, so sets meet on the n-grams that set them apart: first those
    that fewest others there have, so that common passages bring no pairs together.
    """
    weight = crowd.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    typical = F.max(F.struct("weight", (-F.col("doc_id")).alias("minus_id")))
    heads = crowd.join(weight, "doc_id").groupBy("key").agg(typical.alias("head"))
    # The head of a section gives way to the most typical set that it meets itself.
    tops = crowd.join(heads, "key").groupBy("doc_id").agg((-F.max("head")["minus_id"]).alias("centre"))
    centres = heads.select("key", (-F.col("head")["minus_id"]).alias("doc_id")).join(tops, "doc_id").select("key", "centre")
    members = crowd.join(centres, "key").where("doc_id <> centre").select("centre", "doc_id", "component").distinct()
    members.write.parquet(folder := fresh_dir(docs.sparkSession, "crowds"))
    members = docs.sparkSession.read.parquet(folder)
    grams = _stored_sets(docs, members.select(F.explode(F.array("centre", "doc_id")).alias("doc_id")), n)
    whole, part = 100 + percent, 100 - percent
    needed = f"greatest({{}}, cast(ceil(m - size * {part} / {percent}) AS int))"
    apart = (
        members.join(grams, "doc_id")
        .join(grams.select(F.col("doc_id").alias("centre"), F.col("grams").alias("core")), "centre")
        .selectExpr(
            "centre", "doc_id", "component", "size(grams) AS size", "size(core) AS core_size",
            "concat(array_except(grams, core), array_except(core, grams)) AS apart",
        )
        .selectExpr("*", "size(apart) AS m", f"{whole} * size(apart) > {part} * (size + core_size) AS far")
    )
    apart.write.parquet(folder := fresh_dir(docs.sparkSession, "apart"))
    apart = docs.sparkSession.read.parquet(folder)
    # Each set's n-grams that others there have too, the rarest first.
    held = apart.select("centre", "doc_id", F.explode("apart").alias("gram"))
    held = held.withColumn("sets", F.count("*").over(Window.partitionBy("centre", "gram"))).where("sets > 1")
    common = held.groupBy("centre", "doc_id").agg(F.sort_array(F.collect_list(F.struct("sets", "gram")))["gram"].alias("common"))
    apart.drop("apart").join(common, ["centre", "doc_id"]).write.parquet(folder := fresh_dir(docs.sparkSession, "common-ngrams"))
    common = docs.sparkSession.read.parquet(folder)

    def meeting(rows: DataFrame, least: str, name: str) -> DataFrame:
        """The n-grams of which alike sets share one, if they share ``least`` in all,
        each with the number of those from it on."""
        return rows.selectExpr(
            "centre", f"doc_id AS {name}", f"component AS c{name}", f"size AS n{name}", f"m AS m{name}", "size(common) AS held",
            f"posexplode(slice(common, 1, greatest(0, size(common) - {needed.format(least)} + 1))) AS (place, gram)",
        ).withColumn(f"r{name}", F.expr("held - place")).drop("held", "place")

    far = meeting(common.where("far"), "1", "x")
    every = meeting(common, f"cast(floor(m * {percent} / {whole}) AS int) + 1", "y")
    enough = f"{2 * whole} * least(rx, ry) >= {whole} * (mx + my) - {part} * (nx + ny)"
    met = far.join(every, ["centre", "gram"]).where(f"cx <> cy and {enough}").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return met.unionByName(apart.where("not far").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their n-gram sets share at least ``percent``
    (63 or more) in a hundred of their union; a component is named by its smallest
    id. Texts without words are linked with nothing. Rows that repeat an id count
    as copies if their texts are alike. No link between different sets is lost:
    each set is first compared with the id that comes first in most of its shared
    sections, and then those that share a section and are still apart with each other. Rows with a
    null id stay alone.
    """
    spark = docs.sparkSession
    set_summaries(docs, n).write.parquet(folder := fresh_dir(spark, "set-summaries"))
    sums = spark.read.parquet(folder)
    # Equal sets are one from here on, named by their smallest id.
    first = sums.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("first_id"))
    copies = sums.join(first, "same").where("doc_id > first_id").select("doc_id", "first_id")
    copies.write.parquet(folder := fresh_dir(spark, "copies"))
    copies = spark.read.parquet(folder)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = list(ngram_sets(b["text"], n))
            for at in range(0, len(sets), 500):
                each = [sections(g, percent) for g in sets[at : at + 500]]
                doc = np.repeat(b["doc_id"].to_numpy()[at : at + 500], [len(k) for k, _ in each])
                key = np.concatenate([k for k, _ in each]).view(np.int64)
                yield pd.DataFrame({"key": key, "doc_id": doc, "sure": np.concatenate([s for _, s in each]).astype(np.int32)})

    alone = _texts(docs).where("doc_id is not null").join(copies, "doc_id", "left_anti")
    same_key = Window.partitionBy("key")
    shared = (
        alone.mapInPandas(keys, "key long, doc_id long, sure int")
        .select("*", F.min("doc_id").over(same_key).alias("pivot"), F.count("*").over(same_key).alias("n"))
        .where("n > 1")
    )
    shared.write.parquet(folder := fresh_dir(spark, "shared-sections"))
    shared = spark.read.parquet(folder)
    # Alike sets share at least `sure` sections. Busy ones only matter to sets
    # that have so many of them; all other links show in a quiet section too.
    busy = shared.where(f"n > {BUSY}")
    needed = busy.groupBy("doc_id", "sure").count().where("count >= sure").select("doc_id", "sure")
    shared = shared.where(f"n <= {BUSY}").unionByName(busy.join(needed, ["doc_id", "sure"], "left_semi"))
    shares = shared.where("doc_id > pivot").groupBy(F.col("doc_id").alias("b"), "pivot").count()
    stars = shares.groupBy("b").agg(F.max_by("pivot", F.struct("count", -F.col("pivot"))).alias("a"))
    links = _alike(_close(stars, sums, percent), docs, n, percent)
    groups = components(links)

    # What is still apart from its section's largest group meets all others there,
    # in a busy section only those that differ from its centre in the same way.
    placed = shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "key", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")
    )
    sizes = placed.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    main = main.where("groups > 1").select("key", "main")
    mixed = placed.join(main, "key")
    crowd = _crowd_pairs(mixed.where(f"n > {BUSY}"), docs, n, percent)
    mixed = mixed.where(f"n <= {BUSY}")
    apart = mixed.where("component <> main").select("key", F.col("doc_id").alias("x"), F.col("component").alias("cx"))
    others = mixed.select("key", F.col("doc_id").alias("y"), F.col("component").alias("cy"), "main")
    rest = apart.join(others, "key").where("cx <> cy and (cy = main or x < y)").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    more = _alike(_close(rest.unionByName(crowd), sums, percent), docs, n, percent)
    same = copies.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    groups = components(links.unionByName(more).unionByName(same)).withColumnRenamed("id", "doc_id")
    return sums.join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
