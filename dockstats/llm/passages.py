"""Remove passages that repeat across documents.

A window is a fixed number of consecutive words. Its minimiser is the smallest
hash of the short runs of words inside it, so equal windows have equal minimisers,
and neighbouring windows mostly share theirs. Neighbours that do travel as one
packed string (a super-k-mer) to the bucket of their minimiser, where sorting the
windows shows which occur in several documents. Only windows whose minimiser
occurs in several documents travel at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats.llm.rows import map_documents
from dockstats.llm.words import spaced_words
from dockstats.session import fresh_dir

RUN = 8  # words whose hash is a candidate for the minimiser
CODE_BYTES = 5  # of each word in a packed string
#: A minimiser in more documents than this has its windows compared one by one,
#: spread over all tasks, instead of in its bucket.
BUSY = 1000
BUCKET_CHARS = 500_000
SALTS = 32


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def _codes(texts: pd.Series) -> Iterator[np.ndarray]:
    """The words' hashes of each text."""
    for words, starts in spaced_words(texts):
        yield from np.split(words, starts[1:-1])


def rolling(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes from each place on; the last places, which
    have fewer, hold values without meaning."""
    out, done, power = np.zeros(len(codes), np.uint64), 0, codes.copy()
    for bit in range(length.bit_length()):
        step = 1 << bit
        if length & step:
            out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + _ahead(power, done))
            done += step
        power = _mix(power * np.uint64(0xD6E8FEB86659FD93) + _ahead(power, step))
    return out


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def minimisers(codes: np.ndarray, window: int) -> np.ndarray:
    """The minimiser of the window that starts at each place of one or more
    texts laid end to end; windows across a border are the caller's to drop."""
    low, span = rolling(codes, min(RUN, window)), window - min(RUN, window) + 1
    have = 1
    while have < span:
        step = min(have, span - have)
        low, have = np.minimum(low, _ahead(low, step)), have + step
    return low


def packed_runs(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each super-k-mer of a text."""
    low = minimisers(codes, window)[: max(0, len(codes) - window + 1)]
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1])) if len(low) else np.zeros(0, int)
    return low[first], first, np.diff(np.append(first, len(low)))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def word_digests(docs: DataFrame, window: int) -> DataFrame:
    """Per document its word count, the digest of its words, and its minimisers."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text, codes in zip(b["doc_id"], b["text"], _codes(b["text"]), strict=True):
                words = split_words(text)
                low, _, _ = packed_runs(codes, window)
                rows.append((doc_id, len(words), hashlib.sha256(b" ".join(words)).hexdigest(), np.unique(low).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "sha256", "lows"])

    return map_documents(_texts(docs), digests, "n_words long, sha256 string, lows array<long>")


def repeated_ranges(docs: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """Word ranges (``doc_id``, ``start``, ``end``) covered by windows that also
    start in a document with a smaller id. ``shared`` lists for each document the
    minimisers worth a look, quiet and busy ones apart."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, words, quiet, busy in zip(b["doc_id"], _codes(b["text"]), b["quiet"], b["busy"], strict=True):
                low, first, count = packed_runs(words, window)
                packed = words.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES].tobytes()
                signed = low.view(np.int64)
                for i in np.flatnonzero(np.isin(signed, quiet)):
                    end = first[i] + count[i] + window - 1
                    rows.append((doc_id, signed[i], False, first[i], packed[first[i] * CODE_BYTES : end * CODE_BYTES]))
                for i in np.flatnonzero(np.isin(signed, busy)):
                    for at in range(first[i], first[i] + count[i]):
                        own = packed[at * CODE_BYTES : (at + window) * CODE_BYTES]
                        rows.append((doc_id, signed[i], True, at, hashlib.blake2b(own, digest_size=16).digest()))
            # No nulls beside the minimisers: pandas would round them to floats.
            yield pd.DataFrame(rows, columns=["doc_id", "low", "busy", "start", "words"])

    size = window * CODE_BYTES

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        """Sort the bucket's windows; of equal ones, all but the smallest
        document's repeat."""
        counts = (bucket["words"].str.len().to_numpy() - size) // CODE_BYTES + 1
        every = np.concatenate(
            [
                np.lib.stride_tricks.sliding_window_view(np.frombuffer(w, np.uint8), size)[::CODE_BYTES]
                for w in bucket["words"]
            ]
        )
        _, which = np.unique(np.ascontiguousarray(every).view(f"V{size}").ravel(), return_inverse=True)
        doc = np.repeat(bucket["doc_id"].to_numpy(np.int64), counts)
        start = np.repeat(bucket["start"].to_numpy(np.int64) - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(len(doc))
        least = np.full(which.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, doc)
        again = doc > least[which]
        return _joined(doc[again], start[again], window)

    found = fresh_dir(docs.sparkSession, "packed-windows")
    with_text = _texts(docs).join(shared, "doc_id")
    with_text.mapInPandas(pack, "doc_id long, low long, busy boolean, start long, words binary").write.parquet(found)
    packed = docs.sparkSession.read.parquet(found)
    buckets = docs.agg(F.ceil(F.sum(F.length("text").cast("long")) / BUCKET_CHARS)).first()[0] or 1
    ranges = "doc_id long, start long, end long"
    quiet = (
        packed.where("not busy")
        .groupBy(F.pmod(F.xxhash64("low"), F.lit(buckets)))
        .applyInPandas(compare, ranges)
    )
    # The copies of one window are spread over SALTS tasks as they look up its smallest document.
    busy = packed.where("busy").withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)))
    least = busy.groupBy("words").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    one_by_one = busy.join(least, ["words", "salt"]).where("doc_id > least").select("doc_id", "start", (F.col("start") + window).alias("end"))
    return quiet.unionByName(one_by_one)


def _joined(doc: np.ndarray, start: np.ndarray, window: int) -> pd.DataFrame:
    """Ranges of neighbouring windows as one."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)) if len(doc) else np.zeros(0, bool)
    last = np.append(np.flatnonzero(new)[1:], len(doc)) - 1 if len(doc) else np.zeros(0, int)
    return pd.DataFrame({"doc_id": doc[new], "start": start[new], "end": start[last] + window})


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document what is left without passages that smaller ids also have.

    Every word covered by a window of ``window`` words that also starts in a
    document with a smaller ``doc_id`` goes. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by one
    space. Null texts have no words; a window repeated within one document only
    stays. Rows with a null id are kept whole.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "word-digests")
    word_digests(docs, window).write.parquet(folder)
    every = spark.read.parquet(folder)
    # Whole copies need no comparing: the smallest id keeps all, the others lose all.
    first = every.groupBy("sha256").agg(F.min("doc_id").alias("first_id"))
    known = every.join(first, "sha256").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
    lows = known.where("not copy").select("doc_id", F.explode("lows").alias("low"))
    spread = lows.groupBy("low").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    pick = lambda busy: F.collect_set(F.when((F.col("n") > BUSY) == F.lit(busy), F.col("low")))
    shared = (
        lows.join(spread.where("a < b").select("low", "n"), "low")
        .groupBy("doc_id")
        .agg(pick(False).alias("quiet"), pick(True).alias("busy"))
    )
    ranges = repeated_ranges(docs, shared, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text, removed in zip(b["doc_id"], b["text"], b["ranges"], strict=True):
                words = split_words(text)
                edges = np.zeros(len(words) + 1, int)
                for r in removed:
                    edges[r["start"]] += 1
                    edges[r["end"]] -= 1
                gone = np.cumsum(edges)[:-1] > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
                whole = hashlib.sha256(b" ".join(words)).hexdigest()
                rows.append((doc_id, whole, int(gone.sum()), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "sha256", "removed", "kept"])

    trimmed = _texts(docs).join(ranges, "doc_id").mapInPandas(trim, "doc_id long, sha256 string, removed long, kept string")
    all_gone = F.col("copy") & (F.col("n_words") >= window)
    return (
        known.join(trimmed.dropDuplicates(["doc_id", "sha256"]), ["doc_id", "sha256"], "left")
        .select(
            "doc_id",
            "n_words",
            F.when(all_gone, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
            F.when(all_gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"),
        )
    )
