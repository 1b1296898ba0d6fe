"""Dashboard views over a small window table with shared names, a null
name, a null average and one station alone in its hour."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dockstats.operators import views


def _utc(h, m):
    return datetime(2024, 1, 1, h, m, tzinfo=timezone.utc)


ROWS = [
    (_utc(10, 0), 1, "A", "4.0", "6.0"),
    (_utc(10, 5), 1, "A", "7.5", "2.5"),
    (_utc(11, 0), 1, "A", "2.0", "8.0"),
    (_utc(10, 0), 2, "B", "10.0", "10.0"),
    (_utc(10, 0), 3, "B", "1.0", "9.0"),
    (_utc(10, 5), 4, None, "3.25", "1.0"),
    (_utc(12, 0), 5, "C", None, "5.0"),
]


@pytest.fixture()
def frame(spark):
    docs = spark.createDataFrame(
        [(f"id{i}", s, c, n, b, st) for i, (s, c, n, b, st) in enumerate(ROWS)],
        "_id string, start timestamp, stationcode int, name string, "
        "avg_available_bikes string, avg_available_stands string",
    )
    end = F.col("start") + F.expr("INTERVAL 10 MINUTES")
    docs = docs.select("_id", F.struct(F.col("start"), end.alias("end")).alias("window"),
                       "stationcode", "name", "avg_available_bikes", "avg_available_stands")
    return views.window_frame(docs)


def test_names(frame):
    assert [r.name for r in views.station_names(frame).collect()] == ["A", "B", "C"]


def test_kpis_all(frame):
    r = views.kpis(frame).first()
    assert (r.stations, r.bikes_total, r.stands_total) == (5, 27, 41)
    assert r.bike_share == pytest.approx(27.75 / (27.75 + 41.5))
    assert r.bike_share_label == "40.1%"


def test_kpis_one_station_and_unknown(frame):
    r = views.kpis(views.filter_station(frame, "C")).first()
    assert (r.stations, r.bikes_total, r.stands_total, r.bike_share, r.bike_share_label) == (1, 0, 5, 0.0, "0.0%")
    r = views.kpis(views.filter_station(frame, "nobody")).first()
    assert (r.stations, r.bikes_total, r.stands_total, r.bike_share, r.bike_share_label) == (0, 0, 0, None, None)


def test_series(frame):
    rows = views.availability_series(frame).collect()
    assert [(r.avg_available_bikes, r.avg_available_stands) for r in rows[:3]] == [
        pytest.approx((5.0, 25 / 3)), pytest.approx((5.375, 1.75)), pytest.approx((2.0, 8.0))]
    assert rows[3].avg_available_bikes is None and rows[3].avg_available_stands == 5.0


def test_ranking_orders_nulls_last(frame):
    got = [(r.rank, r.name, r.avg_available_bikes) for r in views.top_stations(frame).collect()]
    assert got == [(1, "B", 5.5), (2, "A", pytest.approx(4.5)), (3, "C", None)]


def test_long_form_keeps_null_values(frame):
    got = {(r.name, r.metric): r.value for r in views.availability_long(frame).collect()}
    assert got == {
        ("A", "avg_available_bikes"): pytest.approx(4.5),
        ("A", "avg_available_stands"): pytest.approx(5.5),
        ("B", "avg_available_bikes"): 5.5,
        ("B", "avg_available_stands"): 9.5,
        ("C", "avg_available_bikes"): None,
        ("C", "avg_available_stands"): 5.0,
    }


def test_hourly_profile(frame):
    rows = {r.name: r.asDict() for r in views.hourly_profile(frame).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["h10"] == pytest.approx(5.75) and rows["A"]["h11"] == 2.0
    assert rows["B"]["h10"] == 5.5
    assert all(rows["A"][f"h{h:02d}"] is None for h in range(24) if h not in (10, 11))


def test_ties_break_on_name(spark):
    docs = spark.createDataFrame(
        [("Zed", 3.0), ("Abe", 3.0), ("Mid", 4.0)], "name string, avg_available_bikes double"
    ).withColumn("avg_available_stands", F.lit(1.0))
    got = [r.name for r in views.top_stations(docs).collect()]
    assert got == ["Mid", "Abe", "Zed"]


def test_empty_frame_gives_zero_totals(frame):
    r = views.kpis(frame.limit(0)).first()
    assert (r.stations, r.bikes_total, r.stands_total, r.bike_share) == (0, 0, 0, None)
