"""Reading the project's Parquet tables from a root folder."""

from pyspark.sql import DataFrame, SparkSession

TABLES = ("station_snapshots", "landed_lines", "feed_payloads", "window_documents", "events")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a DataFrame (lazy; filters and projections
    reach the Parquet scan)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
