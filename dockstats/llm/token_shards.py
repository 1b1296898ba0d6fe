"""Write token sequences in training order, in shards of fixed stride.

A keyed Feistel permutation gives every sequence a slot in the global order, so
the order is random but needs no sort key in storage and is the same for the same
key. A shard holds a fixed number of slots, each of the same number of bytes:
reading on from any slot means opening one shard at a known offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstats.llm.tokens import text_tokens
from dockstats.session import fresh_dir

ROUNDS = 4


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of sequences ``index`` in a permutation of 0 to n - 1.

    The network permutes the next power of four; a value beyond n - 1 walks
    along its cycle until it is back in range.
    """
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64((key + i * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        return (left << half) | right

    out = network(index.astype(np.uint64))
    while len(beyond := np.flatnonzero(out >= n)):
        out[beyond] = network(out[beyond])
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Documents end to end, each closed by ``end_id``, cut into sequences of
    ``length`` tokens. Each task's last sequence is filled up with ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task, nth = text_tokens(tokenizer), TaskContext.get().partitionId(), 0
        buffer, inside = b"", []  # what is not cut yet, and whose tokens it holds

        def row(part: bytes) -> tuple:
            ids = np.frombuffer(part, "<u4").astype("<u2").tobytes()
            return task, nth, inside, ids, zlib.crc32(ids)

        columns = ["task", "nth", "doc_ids", "ids", "ids_crc32"]
        for b in batches:
            rows = []
            for doc_id, ids in zip(b["doc_id"].tolist(), tokens.ids(b["text"]), strict=True):
                buffer, inside, at = buffer + ids + end, [*inside, doc_id], 0
                while len(buffer) - at >= 4 * length:
                    rows.append(row(buffer[at : at + 4 * length]))
                    at, nth = at + 4 * length, nth + 1
                    inside = [doc_id] if at < len(buffer) else []
                buffer = buffer[at:]
            yield pd.DataFrame(rows, columns=columns)
        if buffer:
            yield pd.DataFrame([row(buffer + end * (length - len(buffer) // 4))], columns=columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Ids travel as text: pandas would round large ones beside a null.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        cut, "task int, nth long, doc_ids array<string>, ids binary, ids_crc32 long"
    )
    return rows.withColumn("doc_ids", F.col("doc_ids").cast(f"array<{kind}>"))


def write_shards(
    docs: DataFrame,
    tokenizer: str,
    folder: str,
    key: int = 0,
    length: int = 2048,
    per_shard: int = 1024,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents' tokens to ``folder`` in training order.

    Each row of the written table is a shard: its number, its count of sequences
    and their ids, 16 bits each, end to end. The tokenizer's ids must be below
    65,536. Returns a row per sequence: its slot, shard and byte offset there, a
    checksum, and the documents in it. Null texts are empty documents.
    """
    spark = docs.sparkSession
    staged = fresh_dir(spark, "sequences")
    cut_sequences(docs, tokenizer, length, end_id).write.parquet(staged)
    cut = spark.read.parquet(staged)
    # One row for each task that cut sequences.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = cut.groupBy("task").count().select("task", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    # Stored, so that its size is known and the join leaves the tokens in place.
    tasks.write.parquet(counted := fresh_dir(spark, "sequence-counts"))
    tasks = spark.read.parquet(counted)
    total = tasks.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    placed = cut.join(tasks, "task").withColumn("slot", slot(F.col("first") + F.col("nth")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = -(-total // per_shard)
    tasks_out = max(1, min(shards, 10_000))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts = None, []
        for b in batches:
            for number, ids in zip(b["shard"].tolist(), b["ids"], strict=True):
                if number != shard and parts:
                    yield pd.DataFrame({"shard": [shard], "sequences": [len(parts)], "ids": [b"".join(parts)]})
                    parts = []
                shard = number
                parts.append(ids)
        if parts:
            yield pd.DataFrame({"shard": [shard], "sequences": [len(parts)], "ids": [b"".join(parts)]})

    (
        placed.select("slot", "shard", "ids")
        .repartitionById(tasks_out, F.floor(F.col("shard") * tasks_out / max(1, shards)).cast("int"))
        .sortWithinPartitions("slot")
        .mapInPandas(join, "shard long, sequences long, ids binary")
        .write.parquet(folder)
    )
    offset = (F.col("slot") % per_shard * length * 2).alias("offset")
    return placed.select("slot", "shard", offset, "ids_crc32", "doc_ids")


def read_from(
    spark: SparkSession, folder: str, slot: int = 0, sequences: int = 1024, length: int = 2048, per_shard: int = 1024
) -> np.ndarray:
    """Up to ``sequences`` rows of token ids from ``slot`` on, at most as many as
    the driver can hold; reads only the shards that hold them."""
    last = slot + sequences - 1
    wanted = spark.read.parquet(folder).where(F.col("shard").between(slot // per_shard, last // per_shard))
    stride = 2 * length
    part = F.expr(f"substring(ids, greatest(0, {slot} - shard * {per_shard}) * {stride} + 1)").alias("ids")
    found = b"".join(bytes(r.ids) for r in wanted.select("shard", part).orderBy("shard").collect())
    return np.frombuffer(found, "<u2").reshape(-1, length)[:sequences]
