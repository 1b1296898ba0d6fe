"""Turn the landing zone's many small files into one history table.

Files landed twice are left out, bad lines set apart, and the rest is stored by
contract and day in few files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockstats.functions.stamps import parse_stamp, utc_date
from dockstats.operators import quality
from dockstats.session import fresh_dir
from dockstats.sources.landing import typed_lines
from dockstats.sources.store import Store, read_results, write_results
from dockstats.sources.tables import read_table

HISTORY, QUARANTINE, COPIES = "history", "quarantine", "copies"


def landed_copies(lines: DataFrame) -> DataFrame:
    """Files that hold the same lines as an earlier one: ``file_name``, ``copy_of``.

    A file's fingerprint combines the hashes of its different lines in a way that
    does not depend on their order, so no file is gathered in one place.
    """
    hashes = [F.xxhash64(F.lit(seed), "line_no", "contract", "line").alias(f"h{seed}") for seed in (1, 2)]
    each = lines.select("file_name", "arrived_at", *hashes).groupBy("file_name", "h1", "h2").agg(F.min("arrived_at").alias("arrived_at"))
    files = each.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.count("*").alias("lines")
    )
    alike = Window.partitionBy("h1", "h2", "lines").orderBy("arrived_at", "file_name")
    return files.select("file_name", F.first("file_name").over(alike).alias("copy_of")).where("file_name <> copy_of")


def compact_lines(lines: DataFrame, store: Store) -> None:
    """Write the history table, the quarantined lines with their reason, and the
    list of dropped copies. A second run over the same lines changes nothing."""
    write_results(landed_copies(lines), store, COPIES)
    copies = read_results(lines.sparkSession, store, COPIES)
    kept = lines.join(copies.select("file_name"), "file_name", "left_anti")
    checked = quality.with_line_reason(kept).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = checked.where("reason is not null")
        write_results(bad.select("file_name", "line_no", "contract", "reason", "line"), store, QUARANTINE)
        rows = typed_lines(checked.where("reason is null"), keep=["contract", "file_name", "line_no"])
        dated = rows.withColumn("day", utc_date(parse_stamp("collection_timestamp")))
        # One task per contract and day, or several where there is much to write.
        dated.hint("rebalance", "contract", "day").write.mode("overwrite").partitionBy("contract", "day").parquet(f"{store.root}/{HISTORY}")
    finally:
        checked.unpersist()


def read_history(spark: SparkSession, store: Store) -> DataFrame:
    """The history table. Contracts stay text, also those that look like numbers."""
    path = f"{store.root}/{HISTORY}"
    fields = [f for f in spark.read.parquet(path).schema if f.name not in ("contract", "day")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    history = spark.read.schema(f"{schema}, contract string, day date").parquet(path)
    first = ["contract", "day", "file_name", "line_no"]
    return history.select(*first, *(c for c in history.columns if c not in first))


def compact_landing(spark: SparkSession, root: str) -> DataFrame:
    """Compact the landing zone into a new store; the history table."""
    store = Store(fresh_dir(spark, "compacted"))
    compact_lines(read_table(spark, root, "landed_lines"), store)
    return read_history(spark, store)
