"""What a file-per-micro-batch stream keeps and drops, computed in batch.

The stream job reads one landed file per micro-batch, in (arrived_at,
file_name) order.  Batch k drops a (row, window) pair as late when the window
ends at or before W(k-2), where W(j) is the greatest event time over batches
1..j minus the watermark delay (Spark filters late rows with the watermark of
the previous batch, which itself was computed from the batches before it).
Only windows ending at or before the final watermark are ever emitted.

Replaying years of files through a stream one file at a time is the slow way
to learn what it would have written; this module derives the same result as
a declarative batch plan.  The only ordered step is a prefix maximum over the
file list, done in two levels (within an arrival-time chunk, then across the
chunk summaries), so no single task holds the whole file list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats import schemas
from dockstats.operators.windows import flatten_window, measures
from dockstats.session import shared_dir

DEFAULT_CHUNK_SECONDS = 3600


def _interval(delay: str):
    return F.expr(f"INTERVAL {delay}")


def two_files_before(files: DataFrame, time: str) -> DataFrame:
    """Adds ``before``, the greatest ``time`` of the files up to the last but one
    before each file, and ``newest`` for the last file of all. Files count by
    ``chunk``, then ``arrived_at`` and ``file_name``."""
    columns = files.columns
    in_chunk = Window.partitionBy("chunk").orderBy("arrived_at", "file_name")
    files = (
        files.withColumn("j", F.row_number().over(in_chunk))
        .withColumn("to_j_minus_2", F.max(time).over(in_chunk.rowsBetween(Window.unboundedPreceding, -2)))
        .withColumn("_last", F.col("j") == F.count(F.lit(1)).over(Window.partitionBy("chunk")))
    )
    chunks = files.groupBy("chunk").agg(
        F.max(time).alias("cmax"),
        F.max(F.when(~F.col("_last"), F.col(time))).alias("cmax_but_last"),
    )
    # One row per non-empty arrival chunk: its size follows the time span
    # covered, not the data volume.
    order = Window.orderBy("chunk")
    chunks = chunks.withColumn("P", F.max("cmax").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    chunks = chunks.withColumn("Q", F.greatest(F.lag("P", 1).over(order), F.lag("cmax_but_last", 1).over(order)))
    chunks = chunks.withColumn("_final", F.lead("chunk").over(order).isNull())
    joined = files.join(chunks.select("chunk", "P", "Q", "_final"), "chunk")
    # Greatest time over files 1..k-2: within the chunk for j >= 3, the chunk
    # prefix for j = 2, and the prefix without the last earlier file for j = 1.
    through_k_minus_2 = (
        F.when(F.col("j") >= 3, F.greatest("P", "to_j_minus_2"))
        .when(F.col("j") == 2, F.col("P"))
        .otherwise(F.col("Q"))
    )
    return joined.select(*columns, through_k_minus_2.alias("before"), (F.col("_last") & F.col("_final")).alias("newest"))


def file_watermarks(
    events: DataFrame,
    delay: str = schemas.WATERMARK_DELAY,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """One row per landed file: ``file_name``, ``arrived_at``, ``rows``,
    ``null_ts_rows``, ``max_ts`` and ``late_before`` = W(k-2) for its batch k
    (null while nothing can be late).  Runs one job to checkpoint the per-file
    summary; the rest stays lazy."""
    files = events.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts_rows"),
        F.max("ts").alias("fmax"),
    )
    # One row per file, used three times below: checkpoint it (to the
    # session's checkpoint folder) so the event table is scanned once for it.
    shared_dir(events.sparkSession)
    files = files.checkpoint(eager=True)
    chunk = F.floor(F.unix_seconds("arrived_at") / F.lit(chunk_seconds))
    return two_files_before(files.withColumn("chunk", chunk), "fmax").select(
        "file_name",
        "arrived_at",
        "rows",
        "null_ts_rows",
        F.col("fmax").alias("max_ts"),
        (F.col("before") - _interval(delay)).alias("late_before"),
    )


def window_pairs(events: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Every (row, window) pair of rows with a valid ``ts``, flagged ``late``."""
    marks = watermarks.select("file_name", "late_before")
    pairs = (
        events.where(F.col("ts").isNotNull())
        .join(marks, "file_name")
        .withColumn("window", F.window("ts", schemas.WINDOW_SIZE, schemas.WINDOW_SLIDE))
    )
    late = F.coalesce(F.col("window.end") <= F.col("late_before"), F.lit(False))
    return pairs.withColumn("late", late)


def late_row_report(events: DataFrame, delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Per landed file: rows, rows with null ``ts`` and pairs dropped as late."""
    marks = file_watermarks(events, delay)
    late = (
        window_pairs(events, marks)
        .groupBy("file_name")
        .agg(F.count(F.when(F.col("late"), 1)).alias("late_pairs"))
    )
    return marks.join(late, "file_name", "left").select(
        "file_name",
        "arrived_at",
        "rows",
        "null_ts_rows",
        F.coalesce("late_pairs", F.lit(0)).cast("bigint").alias("late_pairs"),
    )


def replayed_window_stats(
    events: DataFrame, keys: list[str] | None = None, delay: str = schemas.WATERMARK_DELAY
) -> DataFrame:
    """The windows a file-per-micro-batch stream appends: kept pairs only,
    windows closed by the final watermark."""
    keys = list(keys or [])
    marks = file_watermarks(events, delay)
    kept = window_pairs(events, marks).where(~F.col("late"))
    # A window has few readings of a station, so adding them up where they are scanned
    # saves little and would hold most windows of a large file in one task.
    group = ["window", *keys, "stationcode", "name"]
    stats = flatten_window(kept.repartition(*group).groupBy(*group).agg(*measures()))
    # The final watermark comes from the per-file maxima, whose aggregation
    # the plan already computes (its exchange is reused), not from a rescan.
    final = marks.select((F.max("max_ts") - _interval(delay)).alias("w"))
    return stats.where(F.col("window_end") <= final.scalar())
