"""Cleaning projections: rename, flatten the position, type the event time.

Neither projection drops a row: closed stations, repeats and all-null rows
all flow on to the statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockstats.functions.stamps import parse_stamp


def clean_snapshots(df: DataFrame) -> DataFrame:
    """The batch job's eleven columns."""
    return df.select(
        F.col("number").alias("stationcode"),
        F.col("name"),
        F.col("contract_name"),
        F.col("bike_stands").try_cast("int").alias("capacity"),
        F.col("available_bikes"),
        F.col("available_bike_stands"),
        F.col("status"),
        F.col("position.lat").alias("lat"),
        F.col("position.lng").alias("lon"),
        F.col("last_update"),
        F.col("collection_timestamp"),
    )


def clean_events(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The stream job's eight columns with ``ts`` parsed from the stamp (UTC).

    ``extra`` carries more columns through, such as ``contract``.
    """
    return df.select(
        F.col("number").alias("stationcode"),
        F.col("name"),
        F.col("bike_stands").alias("capacity"),
        F.col("available_bikes"),
        F.col("available_bike_stands"),
        F.col("position.lat").alias("lat"),
        F.col("position.lng").alias("lon"),
        parse_stamp("collection_timestamp").alias("ts"),
        *(extra or []),
    )


def preview_columns(df: DataFrame) -> DataFrame:
    """The collector's preview projection."""
    return df.select("number", "name", "available_bikes", "bike_stands")
