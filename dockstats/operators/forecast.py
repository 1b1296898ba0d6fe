"""Forecast each station's bikes one hour ahead.

The change to come is a linear function of what was known before the hour: how far
the station is from its usual level and from yesterday's, how it usually changes at
this hour, and how it has just changed. All stations share the weights.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.operators.readings import STATION, known_readings
from dockstats.session import fresh_dir

SIGNS = ["to_mean", "to_yesterday", "usual_change", "last_change"]


def hourly_levels(snapshots: DataFrame) -> DataFrame:
    """Mean bikes of every station and hour; ``hour`` counts hours since the epoch."""
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    return known_readings(snapshots).where("available_bikes is not null").groupBy(*STATION, hour).agg(F.avg("available_bikes").alias("level"))


def with_signs(levels: DataFrame) -> DataFrame:
    """Adds ``previous``, the level an hour before, and the signs of a change, all
    from earlier hours only. Hours without a level before them go."""
    in_time = Window.partitionBy(*STATION).orderBy("hour")
    at = lambda hours: F.max("level").over(in_time.rangeBetween(-hours, -hours))
    before = levels.select(
        "*",
        at(1).alias("previous"),
        at(2).alias("earlier"),
        at(24).alias("yesterday"),
        F.avg("level").over(in_time.rangeBetween(Window.unboundedPreceding, -1)).alias("mean"),
    ).where("previous is not null")
    same_hour = Window.partitionBy(*STATION, F.col("hour") % 24).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    signs = {
        "to_mean": F.col("mean") - F.col("previous"),
        "to_yesterday": F.col("yesterday") - F.col("previous"),
        "usual_change": F.avg(F.col("level") - F.col("previous")).over(same_hour),
        "last_change": F.col("previous") - F.col("earlier"),
    }
    return before.select(*STATION, "hour", "level", "previous", *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in signs.items()])


def availability_forecast(snapshots: DataFrame) -> DataFrame:
    """``previous``, ``actual`` and ``predicted`` bikes of every station for the last
    quarter of the recorded hours, as a test, and for the hour to come.

    The weights are fitted on the hours before that quarter. Without such hours the
    forecast is the previous level.
    """
    spark = snapshots.sparkSession
    hourly_levels(snapshots).write.parquet(folder := fresh_dir(spark, "levels"))
    levels = spark.read.parquet(folder)
    first, last = levels.agg(F.min("hour"), F.max("hour")).first()
    last = last or 0
    split = last - (last - (first or 0) + 1) // 4
    coming = levels.where(F.col("hour") == last).select(*STATION, (F.col("hour") + 1).alias("hour"), F.lit(None).cast("double").alias("level"))
    with_signs(levels.unionByName(coming)).write.parquet(folder := fresh_dir(spark, "signs"))
    rows = VectorAssembler(inputCols=SIGNS, outputCol="signs").transform(spark.read.parquet(folder))
    known = rows.where((F.col("hour") <= split) & F.col("level").isNotNull()).withColumn("moved", F.col("level") - F.col("previous"))
    targets = rows.where(F.col("hour") > split)
    if known.isEmpty():
        forecast = targets.withColumn("change", F.lit(0.0))
    else:
        model = LinearRegression(featuresCol="signs", labelCol="moved", predictionCol="change", loss="huber", regParam=0.001)
        forecast = model.fit(known).transform(targets)
    return forecast.select(
        *STATION,
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "previous",
        F.col("level").alias("actual"),
        F.greatest(F.lit(0.0), F.col("previous") + F.col("change")).alias("predicted"),
    )
