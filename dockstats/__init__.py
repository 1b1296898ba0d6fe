"""Spark-native analytics for bike-share station availability.

Station snapshots (one row per station and poll) are landed as JSON lines,
aggregated in batch into per-station and network statistics, averaged over
sliding event-time windows in Structured Streaming, and turned into the
dashboard's analysis tables.  Every public function is a plain
``DataFrame -> DataFrame`` transformation or an I/O edge that takes its paths
as arguments; nothing creates a session on import.
"""

__all__ = ["schemas"]
