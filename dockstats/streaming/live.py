"""The live chain: polls are landed as they come, and closed windows join a result store.

The collector writes through Spark's file sink, whose log makes the snapshots of a
micro-batch visible together. Polls come in the order of time, so no snapshot is late
however they fall into micro-batches, and Spark's own watermark closes the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.operators.clean import clean_events
from dockstats.sources.feed import classify_payloads, stamped_snapshots
from dockstats.sources.store import Store, write_batch
from dockstats.streaming.window_stream import finalized_window_stats, start_stateful


def start_collector(polls: DataFrame, landing_root: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Land the snapshots of a stream of polls (``contract``, ``collected_at``,
    ``payload``) under ``contract=<contract>/``, each poll exactly once.

    ``polls`` may be the ``stationfeed`` source, which asks the feed once per
    trigger, or a stream of recorded responses. Bodies that are not arrays give no
    snapshot. Without a ``trigger`` it goes on as fast as it can.
    """
    writer = (
        stamped_snapshots(classify_payloads(polls))
        .writeStream.format("json")
        .partitionBy("contract")
        .option("path", landing_root)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_live_windows(
    spark: SparkSession,
    landing_root: str,
    store: Store,
    table: str,
    checkpoint: str,
    delay: str = schemas.WATERMARK_DELAY,
    partitions: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Append each closed window once to ``table`` of the store, until stopped.

    ``landing_root`` is where a collector that has been started lands its
    snapshots. The job goes on from its checkpoint when it is started again. Windows
    that close in the last moments before a stop are stored once more polls come.
    ``partitions`` is the number of state partitions, which a checkpoint keeps for life.
    """
    landed = spark.readStream.schema(schemas.LANDED_SNAPSHOT).json(landing_root)
    windows = finalized_window_stats(clean_events(landed), delay)
    key = ["window_start", "stationcode", "name"]
    writer = windows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: write_batch(batch, store, table, number, key)
    )
    return start_stateful(writer.trigger(**trigger) if trigger else writer, spark, partitions)
