"""Queries and the ingest job over recorded feed responses (``feed_payloads``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from dockstats.operators import stats
from dockstats.session import fresh_dir
from dockstats.sources import feed
from dockstats.sources.landing import land_snapshots, read_landed_json
from dockstats.sources.store import Store, read_results, write_results
from dockstats.sources.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def explode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per element of every array body, unstamped."""
    return feed.explode_payloads(_payloads(spark, root))


def rejected_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Bodies that cannot be landed and why."""
    return feed.rejected_payloads(_payloads(spark, root))


REJECTED_PAYLOADS_SQL = """
SELECT contract, collected_at,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN NOT coalesce(json_valid(payload), false) THEN 'invalid_json'
            ELSE 'not_array' END AS reason,
       CAST(length(payload) AS INTEGER) AS body_chars
FROM feed_payloads
WHERE payload IS NULL OR NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'ARRAY'"""


def stamp_polls(spark: SparkSession, root: str) -> DataFrame:
    """The stamp of every recorded poll."""
    return feed.stamp_polls(_payloads(spark, root))


STAMP_POLLS_SQL = """
SELECT DISTINCT contract, collected_at,
       strftime(timezone('UTC', collected_at), '%Y%m%d_%H%M%S') AS collection_timestamp
FROM feed_payloads"""


def feed_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Station statistics straight from the recorded responses."""
    return stats.station_stats(feed.explode_payloads(_payloads(spark, root)))


@dataclass(frozen=True)
class IngestResult:
    landing_root: str
    store: Store
    rejects_table: str = "rejected_payloads"
    counts_table: str = "ingest_counts"


def ingest_payloads(payloads: DataFrame, landing_root: str, store: Store) -> IngestResult:
    """The collector's work for a set of polls, as one distributed job.

    Rejected bodies (null, invalid JSON, not an array) are appended to the
    reject table with their reason; every array element becomes a stamped
    snapshot appended as JSON lines under ``contract=<contract>/``; the row
    count of each landed poll is appended to the count table.  Nothing is
    de-duplicated, so a rerun appends the same rows again.
    """
    # Three outputs read the same parsed bodies: parse once and keep the
    # classified polls for the length of the job (spilling to disk as needed;
    # lost blocks are recomputed from the polls).
    classified = feed.classify_payloads(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_results(feed.rejections(classified), store, "rejected_payloads", "append")
        snapshots = feed.stamped_snapshots(classified)
        land_snapshots(snapshots, landing_root)
        write_results(stats.ingest_counts(snapshots), store, "ingest_counts", "append")
    finally:
        classified.unpersist()
    return IngestResult(landing_root, store)


def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Replay the recorded responses into a new landing root; the landed rows
    read back under the declared schema."""
    base = fresh_dir(spark, "feed-ingest")
    result = ingest_payloads(_payloads(spark, root), f"{base}/landing", Store(f"{base}/store"))
    return read_landed_json(spark, result.landing_root)


def feed_ingest_report(spark: SparkSession, result: IngestResult) -> DataFrame:
    """Row counts of the landed polls of an ingest run."""
    return read_results(spark, result.store, result.counts_table)
