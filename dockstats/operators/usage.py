"""Group stations by the shape of their day with k-means.

Profiles stay distributed: a pass is one aggregation, and only the centres, a few
rows of 24 numbers, come to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstats.operators.readings import STATION, known_readings
from dockstats.session import fresh_dir

HOURS = range(24)
Centre = list[float]


def day_profiles(snapshots: DataFrame) -> DataFrame:
    """``profile``: a station's mean share of bikes among bikes and free docks in each
    UTC hour of the day. Stations without a value for every hour are left out."""
    total = F.col("available_bikes").cast("long") + F.col("available_bike_stands")
    rows = known_readings(snapshots).where(total > 0).select(
        *STATION, (F.col("available_bikes") / total).alias("share"), (F.floor(F.unix_seconds("ts") / 3600) % 24).alias("hour")
    )
    means = [F.avg(F.when(F.col("hour") == h, F.col("share"))) for h in HOURS]
    return rows.groupBy(*STATION).agg(F.array(*means).alias("profile")).where("not exists(profile, x -> x is null)")


def _distance(profile: Column, centre: Column) -> Column:
    squares = F.zip_with(profile, centre, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _assigned(profiles: DataFrame, centres: list[Centre]) -> DataFrame:
    """Adds ``near``: the distance to the nearest centre and its number."""
    each = [F.struct(_distance(F.col("profile"), F.lit(c)).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)]
    return profiles.withColumn("near", F.array_min(F.array(*each)))


def find_centres(profiles: DataFrame, k: int, passes: int = 200) -> list[Centre]:
    """Centres that are the means of the profiles nearest to them.

    Each start centre is the profile farthest from those before it. A centre that
    loses all its profiles moves to the profile farthest from its own centre, so
    there are ``k`` of them unless fewer profiles differ.
    """
    farthest = F.max(F.struct("near.distance", "profile")).alias("far")
    first = profiles.agg(F.min("profile")).first()[0]
    centres = [first] if first else []
    while centres and len(centres) < k:
        far = _assigned(profiles, centres).agg(farthest).first().far
        if not far.distance:
            break
        centres.append(far.profile)
    for _ in range(passes if centres else 0):
        means = F.array(*[F.avg(F.col("profile")[h]) for h in HOURS]).alias("mean")
        groups = _assigned(profiles, centres).groupBy("near.cluster").agg(means, farthest).collect()
        moved = {g.cluster: g.mean for g in groups}
        spare = sorted((g.far for g in groups), reverse=True)
        for i in range(len(centres)):
            if i not in moved:
                moved[i] = spare.pop(0).profile
        shift = max(abs(a - b) for i, c in enumerate(centres) for a, b in zip(c, moved[i], strict=True))
        centres = [moved[i] for i in range(len(centres))]
        if shift < 1e-9:
            break
    return centres


def station_usage_clusters(snapshots: DataFrame, k: int = 4) -> DataFrame:
    """``cluster`` of every station with a full profile, and its ``distance`` to the
    cluster's centre."""
    spark = snapshots.sparkSession
    day_profiles(snapshots).write.parquet(folder := fresh_dir(spark, "profiles"))
    profiles = spark.read.parquet(folder)
    centres = find_centres(profiles, k)
    if not centres:
        return profiles.select(*STATION, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    return _assigned(profiles, centres).select(*STATION, "near.cluster", "near.distance")
