"""The live chain from polls to stored windows. Stations and polls are made up."""

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from dockstats.sources.feed_source import StationFeedSource
from dockstats.sources.landing import read_landed_json
from dockstats.sources.store import Store, read_batches, write_batch
from dockstats.streaming.live import start_collector, start_live_windows

START = datetime(2024, 1, 1, 10, 2, tzinfo=timezone.utc)
POLLS = "contract string, collected_at timestamp, payload string"


def _poll(i):
    stations = [
        {"number": 1, "name": "A", "available_bikes": i, "available_bike_stands": 20 - i},
        {"number": None, "name": "a", "available_bikes": None, "available_bike_stands": 3},
    ]
    body = json.dumps(stations if i % 5 else {"error": "no such contract"})
    return ("Alpha", START + timedelta(minutes=4 * i), body)


def _expected(polls):
    groups, newest = defaultdict(list), None
    for _, at, body in polls:
        for s in body if isinstance(body := json.loads(body), list) else []:
            newest = at
            slot = int(at.timestamp()) // 300 * 300
            for start in (slot - 300, slot):
                groups[start, s["number"], s["name"]].append((s["available_bikes"], s["available_bike_stands"]))
    mean = lambda values: sum(v) / len(v) if (v := [x for x in values if x is not None]) else None
    return {
        (*key, mean(b for b, _ in rows), mean(d for _, d in rows))
        for key, rows in groups.items()
        if key[0] + 600 <= newest.timestamp() - 600
    }


def test_polls_that_come_while_the_stream_runs(spark, scratch):
    polls, landing, recorded = [_poll(i) for i in range(14)], f"{scratch}/landing", f"{scratch}/polls"
    store, query = Store(f"{scratch}/store"), None
    for part in (polls[:3], polls[3:4], polls[4:8], polls[8:]):
        spark.createDataFrame(part, POLLS).coalesce(1).write.mode("append").parquet(recorded)
        stream = spark.readStream.schema(POLLS).parquet(recorded)
        start_collector(stream, landing, f"{scratch}/collector", availableNow=True).awaitTermination()
        if query is None or len(part) == 4:  # the stream is stopped and goes on from its checkpoint
            if query is not None:
                query.stop()
            query = start_live_windows(spark, landing, store, "windows", f"{scratch}/windows", partitions=2)
        query.processAllAvailable()
        assert query.isActive
    query.stop()
    rows = read_batches(spark, store, "windows").withColumn("window_start", F.unix_seconds("window_start")).drop("window_end")
    rows = [tuple(r) for r in rows.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected(polls)


def test_feed_source_as_a_stream(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/Alpha.json", "w") as fh:
        fh.write(_poll(1)[2])
    spark.dataSource.register(StationFeedSource)
    polls = spark.readStream.format("stationfeed").option("url", f"file://{scratch}/feed/{{contract}}.json").option("contracts", "Alpha")
    query = start_collector(polls.load(), f"{scratch}/landing", f"{scratch}/collector", processingTime="1 second")
    while query.isActive and len(query.recentProgress) < 3:
        query.awaitTermination(1)
    query.stop()
    landed = read_landed_json(spark, f"{scratch}/landing").groupBy("number", "collection_timestamp").count().collect()
    assert len(landed) >= 4 and {r.number for r in landed} == {1, None}


def test_a_retried_batch_replaces_its_rows(spark, scratch):
    store = Store(scratch)
    for number in (0, 1, 1):
        write_batch(spark.range(number, number + 2), store, "numbers", number, ["id"])
    assert sorted(r.id for r in read_batches(spark, store, "numbers").collect()) == [0, 1, 1, 2]
