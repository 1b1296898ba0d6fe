"""Properties: results do not depend on partitioning, every valid row lands
in exactly two windows, and stamps parse exactly like a strict reading."""

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockstats.functions.stamps import format_stamp, parse_stamp
from dockstats.operators import clean, stats, views, windows
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _snapshots(spark):
    return spark.read.parquet(f"{data_root('odd')}/station_snapshots.parquet")


def test_statistics_do_not_depend_on_partitioning(spark):
    snaps = _snapshots(spark)
    for n in (1, 3, 17):
        shuffled = snaps.repartition(n, F.rand(seed=n))
        assert_same_rows(spark_rows(stats.station_stats(shuffled)), spark_rows(stats.station_stats(snaps)))
        a = windows.window_stats_flat(clean.clean_events(shuffled))
        b = windows.window_stats_flat(clean.clean_events(snaps))
        assert_same_rows(spark_rows(a), spark_rows(b))
        assert_same_rows(spark_rows(views.top_stations(a)), spark_rows(views.top_stations(b)), ordered=True)


def test_each_valid_row_falls_in_two_windows(spark):
    events = clean.clean_events(_snapshots(spark)).where(F.col("ts").isNotNull())
    pairs = events.select(F.window("ts", "10 minutes", "5 minutes").alias("w"), "ts")
    assert pairs.count() == 2 * events.count()
    assert pairs.where((F.col("ts") < F.col("w.start")) | (F.col("ts") >= F.col("w.end"))).count() == 0


stamp_text = st.one_of(
    st.from_regex(r"\A[0-9]{8}_[0-9]{6}\Z"),
    st.datetimes(min_value=datetime(1970, 1, 1), max_value=datetime(2100, 1, 1)).map(
        lambda d: d.strftime("%Y%m%d_%H%M%S")
    ),
    st.text(max_size=20),
)


def _strict(s):
    import re

    if s is None or not re.fullmatch(r"[0-9]{8}_[0-9]{6}", s):
        return None
    try:
        d = datetime.strptime(s, "%Y%m%d_%H%M%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return int(d.timestamp()) * 1_000_000


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), stamp_text), min_size=1, max_size=40))
def test_stamp_parsing_matches_a_strict_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_stamp("s"))).collect()]
    assert got == [_strict(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.datetimes(min_value=datetime(1970, 1, 1), max_value=datetime(2100, 1, 1),
                             timezones=st.just(timezone.utc)), min_size=1, max_size=30))
def test_stamp_round_trip(spark, instants):
    df = spark.createDataFrame([(d,) for d in instants], "t timestamp")
    out = df.select(format_stamp("t").alias("s"), F.unix_micros("t").alias("u")).select(
        "s", "u", F.unix_micros(parse_stamp("s")).alias("back")
    ).collect()
    for r, d in zip(out, instants):
        assert r.s == d.strftime("%Y%m%d_%H%M%S")
        assert r.back == (r.u // 1_000_000) * 1_000_000
