"""Window averages of landed files, with lateness decided file by file.

Files count in the order they arrived. A (row, window) pair of file k is late when
the window ends at or before the greatest event time of files 1 to k-2 less the
delay. A micro-batch takes many files at once and gives each its own late limit, so
results depend neither on how files fall into micro-batches nor on restarts.

The caller's checkpoint holds the offsets, the sums of open windows and the event
times that the next file's limit needs. A window is appended to the caller's result
table once, when no later file can change it. Windows that have ended but may still
change stand in a small table of their own, which each micro-batch replaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.operators.clean import clean_events
from dockstats.operators.lateness import DEFAULT_CHUNK_SECONDS, two_files_before
from dockstats.operators.windows import flatten_window
from dockstats.sources.landing import typed_lines
from dockstats.sources.store import Store, read_batches, read_results, write_batch, write_results
from dockstats.streaming.window_stream import landing_stream

KEYS = ["window", "stationcode", "name"]
SUMS = ["bikes", "n_bikes", "stands", "n_stands"]
#: Added to the name of a result table for the windows that may still change.
PROVISIONAL = "_provisional"
SLOT_SECONDS = 300  # a slide: all times of a slot lie in the same windows


@dataclass
class StreamReport:
    """What a run did; ``dropped_late`` counts every late (row, window) pair."""

    batches: int = 0
    input_rows: int = 0
    dropped_late: int = 0


def _slots(lines: DataFrame) -> DataFrame:
    """Sums per file, five-minute slot and station. Rows without a valid time
    keep their file in the order of arrival. Lines are dealt out by file before they
    are parsed, the dearest step, as a table of lines may be read by few tasks."""
    lines = lines.repartition("file_name", "arrived_at")
    events = clean_events(typed_lines(lines, keep=["file_name", "arrived_at"]), ["file_name", "arrived_at"])
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / SLOT_SECONDS) * SLOT_SECONDS)
    return events.groupBy("file_name", "arrived_at", slot.alias("slot"), "stationcode", "name").agg(
        F.count("*").alias("rows"),
        F.max("ts").alias("last_ts"),
        F.sum("available_bikes").alias("bikes"),
        F.count("available_bikes").alias("n_bikes"),
        F.sum("available_bike_stands").alias("stands"),
        F.count("available_bike_stands").alias("n_stands"),
    )


def _late_limits(files: DataFrame, delay: str) -> DataFrame:
    """Adds ``late_before``, and ``newest`` for the last file. ``files`` has the files
    of one micro-batch (``place`` 0) and up to two rows for all before them."""
    hour = F.floor(F.unix_seconds("arrived_at") / DEFAULT_CHUNK_SECONDS)
    chunk = F.when(F.col("place") == 0, hour).otherwise(F.col("place") - 2**40)
    files = two_files_before(files.withColumn("chunk", chunk), "last_ts")
    return files.withColumn("late_before", F.col("before") - F.expr(f"INTERVAL {delay}")).drop("before", "chunk")


def _averages(sums: DataFrame) -> DataFrame:
    return flatten_window(
        sums.select(
            *KEYS,
            (F.col("bikes") / F.nullif("n_bikes", F.lit(0))).alias("avg_available_bikes"),
            (F.col("stands") / F.nullif("n_stands", F.lit(0))).alias("avg_available_stands"),
        )
    )


def _apply(batch: DataFrame, number: int, store: Store, table: str, state: str, delay: str, report: StreamReport) -> None:
    spark = batch.sparkSession
    own, last = f"{state}/{number % 2}", f"{state}/{(number + 1) % 2}"
    _slots(batch).write.mode("overwrite").parquet(f"{own}/slots")
    slots = spark.read.parquet(f"{own}/slots")
    files = slots.groupBy("file_name", "arrived_at").agg(F.max("last_ts").alias("last_ts")).withColumn("place", F.lit(0))
    if number:
        earlier = spark.read.parquet(f"{last}/files").groupBy("newest").agg(F.max("last_ts").alias("last_ts"))
        earlier = earlier.withColumn("place", F.when(F.col("newest"), -1).otherwise(-2)).drop("newest")
        files = files.unionByName(earlier, allowMissingColumns=True)
    _late_limits(files, delay).write.mode("overwrite").parquet(f"{own}/files")
    files = spark.read.parquet(f"{own}/files")

    pairs = (
        slots.where("slot is not null")
        .join(files.where("place = 0").select("file_name", "arrived_at", "late_before"), ["file_name", "arrived_at"])
        .withColumn("window", F.window("slot", schemas.WINDOW_SIZE, schemas.WINDOW_SLIDE))
        .withColumn("late", F.coalesce(F.col("window.end") <= F.col("late_before"), F.lit(False)))
    )
    sums = pairs.where("not late").select(*KEYS, *SUMS)
    if number:
        sums = sums.unionByName(spark.read.parquet(f"{last}/windows").where("not closed").select(*KEYS, *SUMS))
    # No later file can add to windows that end by the limit of the next one.
    wait = F.expr(f"INTERVAL {delay}")
    next_limit = files.where("not newest").select(F.max("last_ts") - wait).scalar()
    closed = F.coalesce(F.col("window.end") <= next_limit, F.lit(False))
    sums = sums.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]).withColumn("closed", closed)
    sums.write.mode("overwrite").parquet(f"{own}/windows")

    sums = spark.read.parquet(f"{own}/windows")
    ended = F.col("window.end") <= files.select(F.max("last_ts") - wait).scalar()
    write_results(_averages(sums.where(~F.col("closed") & ended)), store, table + PROVISIONAL)
    write_batch(_averages(sums.where("closed")), store, table, number, ["window_start", "stationcode", "name"])

    report.batches += 1
    report.input_rows += slots.agg(F.sum("rows")).first()[0] or 0
    report.dropped_late += pairs.where("late").agg(F.sum("rows")).first()[0] or 0


def start_window_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    store: Store,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    delay: str = schemas.WATERMARK_DELAY,
    **trigger,
) -> tuple[StreamingQuery, StreamReport]:
    """Start the job and return the running query with a report that it keeps
    current. ``landing`` is the root of a landing zone, or a stream of landed lines
    with their ``file_name``, ``arrived_at`` and ``line``. A landing zone has a small
    file per poll, which takes longer to open than to read; a history of many is
    streamed faster from a table of lines. Each micro-batch of such a stream must hold
    whole landed files, none older than those before. ``trigger`` is that of a Spark stream, such as
    ``processingTime="1 minute"``; without one it runs until it is stopped."""
    report = StreamReport()
    state = f"{checkpoint.rstrip('/')}/windows"
    lines = landing_stream(spark, landing, max_files_per_trigger) if isinstance(landing, str) else landing
    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, number: _apply(batch, number, store, table, state, delay, report))
    return (writer.trigger(**trigger) if trigger else writer).start(), report


def run_window_stream(
    spark: SparkSession,
    landing: str | DataFrame,
    store: Store,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    delay: str = schemas.WATERMARK_DELAY,
) -> StreamReport:
    """Take every landed file there is now, then stop. Another call with the same
    checkpoint goes on from there."""
    query, report = start_window_stream(
        spark, landing, store, table, checkpoint, max_files_per_trigger, delay, availableNow=True
    )
    query.awaitTermination()
    return report


def read_windows(spark: SparkSession, store: Store, table: str) -> DataFrame:
    """Every ended window once: those appended for good, and those that only the
    newest file ended, to which the next file may still add."""
    return read_batches(spark, store, table).unionByName(read_results(spark, store, table + PROVISIONAL))
