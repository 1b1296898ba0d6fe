"""Forecasts and groups of stations: what must hold on the test tables, and odd inputs."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockstats.functions.stamps import parse_stamp
from dockstats.operators.forecast import availability_forecast
from dockstats.operators.usage import day_profiles, station_usage_clusters
from tests.conftest import data_root


@pytest.fixture(scope="module")
def snapshots(spark):
    return spark.read.parquet(f"{data_root('sf0.01')}/station_snapshots.parquet")


def test_forecast_beats_the_previous_level(snapshots):
    rows = availability_forecast(snapshots).collect()
    assert len({r[:3] for r in rows}) == len(rows)
    assert all(r.predicted >= 0 and not math.isnan(r.predicted) for r in rows)
    assert {r.hour_start for r in rows if r.actual is None} == {max(r.hour_start for r in rows)}
    tested = [r for r in rows if r.actual is not None]
    error = lambda name: sum(abs(r[name] - r.actual) for r in tested) / len(tested)
    assert error("predicted") < error("previous")


def test_forecast_uses_nothing_from_its_hour_or_later(spark, snapshots):
    before = {r[:3]: r for r in availability_forecast(snapshots).collect()}
    hours = sorted({key[2] for key in before})
    changed_from = hours[len(hours) // 2]
    later = F.coalesce(F.unix_seconds(parse_stamp("collection_timestamp")) >= changed_from.timestamp(), F.lit(False))
    changed = snapshots.withColumn("available_bikes", F.when(later & F.col("available_bikes").isNotNull(), 77).otherwise(F.col("available_bikes")))
    after = {r[:3]: r for r in availability_forecast(changed).collect()}
    assert after.keys() == before.keys()
    for key, row in before.items():
        if key[2] <= changed_from:
            assert after[key].predicted == pytest.approx(row.predicted, abs=1e-9)


def test_stations_lie_nearest_to_the_mean_of_their_group(spark, snapshots):
    profiles = {r[:2]: r.profile for r in day_profiles(snapshots).collect()}
    rows = station_usage_clusters(snapshots).collect()
    assert {r[:2] for r in rows} == profiles.keys() and len(rows) == len(profiles)
    groups = defaultdict(list)
    for r in rows:
        groups[r.cluster].append(profiles[r[:2]])
    assert groups.keys() == {0, 1, 2, 3}
    centres = {c: [sum(x) / len(x) for x in zip(*p, strict=True)] for c, p in groups.items()}
    for r in rows:
        assert r.distance == pytest.approx(math.dist(profiles[r[:2]], centres[r.cluster]), abs=1e-6)
        assert all(math.dist(profiles[r[:2]], c) > r.distance - 1e-6 for c in centres.values())


def test_few_or_no_stations(spark, snapshots):
    none = snapshots.where("false")
    assert availability_forecast(none).count() == station_usage_clusters(none).count() == 0
    one = snapshots.where("number = 1").limit(1)
    assert station_usage_clusters(one).count() == 0
    # Made-up stations: three share one profile, one differs.
    day = spark.range(24).select(F.format_string("20240101_%02d0000", "id").alias("collection_timestamp"))
    made = day.crossJoin(spark.createDataFrame([(1, 5), (2, 5), (3, 5), (4, 9)], "number int, available_bikes int"))
    made = made.withColumn("contract", F.lit("A")).withColumn("available_bike_stands", F.lit(5))
    got = {r.stationcode: r.cluster for r in station_usage_clusters(made).collect()}
    assert got[1] == got[2] == got[3] != got[4]
