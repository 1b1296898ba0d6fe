"""Sliding event-time windows: 10 minutes long, every 5 minutes.

Windows are half-open and aligned to the epoch, so every timestamp falls in
exactly two of them.  The same function serves batch and streaming input:
Catalyst expands each row into its two windows and aggregates them with a
partial (map-side) aggregate before the shuffle; on a stream the state per
key is a running sum and count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats import schemas

def measures() -> list:
    """Mean bikes and mean free docks, ignoring nulls."""
    return [
        F.avg("available_bikes").alias("avg_available_bikes"),
        F.avg("available_bike_stands").alias("avg_available_stands"),
    ]


def window_stats(
    events: DataFrame,
    keys: list[str] | None = None,
    size: str = schemas.WINDOW_SIZE,
    slide: str = schemas.WINDOW_SLIDE,
) -> DataFrame:
    """Per (window, ``keys``, stationcode, name) mean bikes and free docks of
    cleaned events (see ``clean_events``); rows with null ``ts`` drop out."""
    keys = list(keys or [])
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(F.window("ts", size, slide).alias("window"), *keys, "stationcode", "name")
        .agg(*measures())
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end``."""
    if "window" not in df.columns:
        return df
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def window_stats_flat(events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """:func:`window_stats` with the window split into start and end."""
    return flatten_window(window_stats(events, keys))


def closed_windows(windows: DataFrame, events: DataFrame, delay: str = schemas.WATERMARK_DELAY) -> DataFrame:
    """Windows a watermark of ``max(ts) - delay`` has closed, for a whole table
    read at once.  The maximum is a scalar subquery, not a join."""
    cut = events.where(F.col("ts").isNotNull()).select(
        (F.max("ts") - F.expr(f"INTERVAL {delay}")).alias("w")
    )
    return windows.where(F.col("window_end") <= cut.scalar())
