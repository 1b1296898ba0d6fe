"""Streams of landed files, and jobs that Spark's own watermark and state can do.

Landed JSON-lines files are read as a file stream, oldest first. Window averages
whose late limit follows the order of files are in ``file_windows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dockstats import schemas
from dockstats.functions.json_fields import parse_json
from dockstats.operators.windows import flatten_window, window_stats
from dockstats.sources.landing import landed_contract, landed_file_name, non_blank, parse_snapshot_lines

# Files older than this relative to the newest one are still read: history
# replays span days and the default (7 days) would silently skip files.
_MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landed lines as a stream: ``contract``, ``file_name``, ``arrived_at``, ``line``.

    Files are taken in modification-time order, ``max_files_per_trigger`` per
    micro-batch (``None``: all available).
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.text(root.rstrip("/"))
    return raw.select(
        landed_contract().alias("contract"),
        landed_file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def snapshot_stream(lines: DataFrame) -> DataFrame:
    """Typed snapshots of a stream of landed lines (blank lines give none)."""
    return parse_snapshot_lines(lines, keep=["contract", "file_name"])


def finalized_window_stats(events: DataFrame, delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Watermarked window averages of cleaned events (batch or stream)."""
    return flatten_window(window_stats(events.withWatermark("ts", delay)))


_SHUFFLE = "spark.sql.shuffle.partitions"


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core, at most the session's
    shuffle partitions.  A stream keeps this number for the life of its
    checkpoint, and every micro-batch touches every state partition."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(cores, int(spark.conf.get(_SHUFFLE))))


def start_stateful(writer: DataStreamWriter, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a stream whose checkpoint, if new, gets ``partitions`` state
    partitions. On a cluster whose executors have not all registered, name them."""
    # A query copies the session's settings when it starts.
    before = spark.conf.get(_SHUFFLE)
    spark.conf.set(_SHUFFLE, str(partitions or state_partitions(spark)))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE, before)


def run_to_end(df: DataFrame, results_path: str, checkpoint: str, output_mode: str = "append",
               fmt: str = "parquet", partitions: int | None = None) -> None:
    """Run a streaming DataFrame over everything available now, then stop.

    Output goes to ``results_path`` (a table with an exactly-once commit log);
    offsets and state live in ``checkpoint``.  Calling it again on the same
    checkpoint resumes where the last run stopped.
    """
    spark = df.sparkSession
    writer = (
        df.writeStream.outputMode(output_mode)
        .format(fmt)
        .option("path", results_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    start_stateful(writer, spark, partitions).awaitTermination()


def run_ingest_counts(spark: SparkSession, landing_root: str, results_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Count the rows of every file landed since the last run, per contract and
    raw stamp. Each micro-batch writes its own counts to a folder named by its
    number, which a retry replaces; :func:`read_ingest_counts` adds them up."""
    lines = landing_stream(spark, landing_root, max_files_per_trigger).where(non_blank(F.col("line")))
    stamp = F.variant_get(parse_json(F.col("line")), "$.collection_timestamp", "variant")
    text = F.when(F.schema_of_variant(stamp) == "STRING", F.variant_get(stamp, "$", "string"))

    def count(batch: DataFrame, number: int) -> None:
        counts = batch.groupBy("contract", "collection_timestamp").agg(F.count("*").alias("rows"))
        counts.write.mode("overwrite").parquet(f"{results_path}/batch={number}")

    (
        lines.select("contract", text.alias("collection_timestamp"))
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def read_ingest_counts(spark: SparkSession, results_path: str) -> DataFrame:
    """Rows per contract and raw stamp over all files counted so far."""
    counts = spark.read.parquet(results_path)
    return counts.groupBy("contract", "collection_timestamp").agg(F.sum("rows").alias("rows"))
