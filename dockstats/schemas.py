"""Declared schemas of the feed, the landing zone and the result tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POSITION = StructType(
    [StructField("lat", DoubleType(), True), StructField("lng", DoubleType(), True)]
)

# One station entry of a feed response, as landed (every field nullable).
SNAPSHOT = StructType(
    [
        StructField("number", IntegerType(), True),
        StructField("contract_name", StringType(), True),
        StructField("name", StringType(), True),
        StructField("address", StringType(), True),
        StructField("bike_stands", IntegerType(), True),
        StructField("available_bike_stands", IntegerType(), True),
        StructField("available_bikes", IntegerType(), True),
        StructField("status", StringType(), True),
        StructField("last_update", LongType(), True),
        StructField("collection_timestamp", StringType(), True),
        StructField("position", POSITION, True),
    ]
)

SNAPSHOT_FIELDS = [f.name for f in SNAPSHOT.fields]

# The landing zone adds the partition folder ``contract=<city>``.
LANDED_SNAPSHOT = StructType(SNAPSHOT.fields + [StructField("contract", StringType(), True)])

STATION_STATS = StructType(
    [
        StructField("stationcode", IntegerType(), True),
        StructField("name", StringType(), True),
        StructField("max_capacity", IntegerType(), True),
        StructField("avg_available_bikes", DoubleType(), True),
        StructField("avg_available_stands", DoubleType(), True),
    ]
)

WINDOW_STATS = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("stationcode", IntegerType(), True),
        StructField("name", StringType(), True),
        StructField("avg_available_bikes", DoubleType(), True),
        StructField("avg_available_stands", DoubleType(), True),
    ]
)

# Window parameters of the stream job: 10-minute windows every 5 minutes,
# closed by a 10-minute watermark.
WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "10 minutes"
STAMP_PATTERN = "yyyyMMdd_HHmmss"
