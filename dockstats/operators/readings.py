"""What the readings of each station say over time: its latest state, the versions
of its name and capacity, its outages, and statistics that count a poll once.

A station is a (contract, code). Where a poll lists it several times, one row is
chosen by comparing columns in a fixed order, null below every value, so neither
repeats nor the arrival order of files change a result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.functions.stamps import parse_stamp

STATION = ["contract", "stationcode"]


def known_readings(snapshots: DataFrame) -> DataFrame:
    """Snapshots with a station code and a valid time ``ts``."""
    stamped = snapshots.withColumn("ts", parse_stamp("collection_timestamp")).withColumnRenamed("number", "stationcode")
    return stamped.where("ts is not null and stationcode is not null")


def _one_reading(known: DataFrame, *order) -> DataFrame:
    """The greatest ``row`` of ``order`` per station and time. Nearly every reading
    is a group of its own, so they are dealt out first: comparing whole rows sorts
    them, and a task that scans large files would hold far more than its share."""
    return known.repartition(*STATION, "ts").groupBy(*STATION, "ts").agg(F.max(F.struct(*order)).alias("row"))


def current_state(snapshots: DataFrame) -> DataFrame:
    """The latest row of every station, and how many seconds it lies behind the
    newest poll of its contract."""
    order = ["ts", "last_update", "available_bikes", F.col("available_bike_stands").alias("available_stands")]
    order += [F.col("bike_stands").alias("capacity"), "name", "status", F.col("position.lat").alias("lat"), F.col("position.lng").alias("lon")]
    known = known_readings(snapshots)
    # Comparing whole rows sorts them, so only those at a station's last time are compared.
    last = known.groupBy(*STATION).agg(F.max("ts").alias("last"))
    last = last.select(F.col("contract").alias("of_contract"), F.col("stationcode").alias("of_station"), "last")
    known = known.join(F.broadcast(last), F.expr("contract <=> of_contract and stationcode = of_station and ts = last"))
    latest = known.groupBy(*STATION).agg(F.max(F.struct(*order)).alias("row")).select(*STATION, "row.*")
    newest = F.max("ts").over(Window.partitionBy("contract"))
    behind = F.unix_seconds(newest) - F.unix_seconds("ts")
    columns = ["name", "status", "capacity", "available_bikes", "available_stands", "lat", "lon", "last_update", "ts"]
    return latest.select(*STATION, *columns, behind.alias("behind_seconds"))


def station_versions(snapshots: DataFrame) -> DataFrame:
    """Dated versions of each station's name and capacity, without gaps or overlaps.

    A name or capacity that comes back later opens a new version; the last version
    of a station has no end.
    """
    known = known_readings(snapshots).where("name is not null and bike_stands is not null")
    readings = _one_reading(known, "last_update", "name", F.col("bike_stands").alias("capacity")).select(*STATION, "ts", "row.name", "row.capacity")
    in_time = Window.partitionBy(*STATION).orderBy("ts")
    same = F.lag("name").over(in_time).eqNullSafe(F.col("name")) & F.lag("capacity").over(in_time).eqNullSafe(F.col("capacity"))
    return (
        readings.withColumn("same", same)
        .where("not same")
        .select(
            *STATION,
            F.row_number().over(in_time).alias("version"),
            "name",
            "capacity",
            F.col("ts").alias("valid_from"),
            F.lead("ts").over(in_time).alias("valid_to"),
        )
    )


def station_outages(snapshots: DataFrame) -> DataFrame:
    """Periods in which an open station had no bike (``empty``) or no free dock (``full``).

    An outage lasts until the next reading that has a count and shows no outage;
    readings without a count and missed polls do not end it.
    """
    readings = _one_reading(known_readings(snapshots), "last_update", "available_bikes", "available_bike_stands", "status")
    kinds = F.array(
        F.struct(F.lit("empty").alias("kind"), F.col("row.available_bikes").alias("left")),
        F.struct(F.lit("full").alias("kind"), F.col("row.available_bike_stands").alias("left")),
    )
    is_open = F.coalesce(F.lower("row.status") != "closed", F.lit(True))
    counted = readings.select(*STATION, "ts", is_open.alias("open"), F.inline(kinds)).where("left is not null")
    key = [*STATION, "kind"]
    in_time = Window.partitionBy(*key).orderBy("ts")
    # Readings of one outage have the same number of other readings before them.
    out = F.col("open") & (F.col("left") == 0)
    runs = counted.select(
        *key, "ts", out.alias("out"), F.lead("ts").over(in_time).alias("next"), F.sum((~out).cast("int")).over(in_time).alias("before")
    )
    return (
        runs.where("out")
        .groupBy(*key, "before")
        .agg(F.min("ts").alias("start_ts"), F.max_by("next", "ts").alias("end_ts"), F.count("*").alias("readings"))
        .drop("before")
    )


def collapsed_station_stats(snapshots: DataFrame) -> DataFrame:
    """Station statistics in which repeats within a poll count once.

    Rows equal in contract, stamp, code and name are repeats; the one with the
    latest update stays. Rows without a code or stamp all stay. ``kept_rows`` and
    ``collapsed_rows`` add up to the rows given.
    """
    # Rows that cannot be repeats get a number of their own.
    alone = F.when(F.col("number").isNull() | F.col("collection_timestamp").isNull(), F.monotonically_increasing_id())
    row = F.max(F.struct("last_update", "available_bikes", "available_bike_stands", "bike_stands")).alias("row")
    polls = (
        snapshots.withColumn("alone", alone)
        .groupBy("contract", "collection_timestamp", "number", "name", "alone")
        .agg(row, F.count("*").alias("rows"))
    )
    return polls.groupBy("contract", F.col("number").alias("stationcode"), "name").agg(
        F.max("row.bike_stands").alias("max_capacity"),
        F.avg("row.available_bikes").alias("avg_available_bikes"),
        F.avg("row.available_bike_stands").alias("avg_available_stands"),
        F.count("*").alias("kept_rows"),
        (F.sum("rows") - F.count("*")).alias("collapsed_rows"),
    )
