"""The feed data source, replaying recorded responses from files."""

import json
import os

import pytest

from dockstats.plans.feed import ingest_payloads
from dockstats.sources.feed import redact
from dockstats.sources.feed_source import StationFeedSource
from dockstats.sources.landing import read_landed_json
from dockstats.sources.store import Store, read_results


def _record(folder, contract, body):
    with open(os.path.join(folder, f"{contract}.json"), "w", encoding="utf-8") as fh:
        fh.write(body)


def test_one_poll_per_contract_then_ingest(spark, scratch):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    # Made-up stations for the test.
    _record(feed_dir, "Alpha", json.dumps([{"number": 1, "name": "00001 - ÉCOLE", "bike_stands": 10,
                                            "available_bikes": 3, "available_bike_stands": 7},
                                           {"number": "2", "name": "00002 - QUAI "}]))
    _record(feed_dir, "Beta", json.dumps({"error": "Specified contract does not exist"}))
    spark.dataSource.register(StationFeedSource)
    polls = (spark.read.format("stationfeed")
             .option("url", "file://" + feed_dir + "/{contract}.json")
             .option("contracts", "Alpha,Beta").load())
    assert sorted(r.contract for r in polls.collect()) == ["Alpha", "Beta"]

    result = ingest_payloads(polls, os.path.join(scratch, "landing"), Store(os.path.join(scratch, "store")))
    landed = read_landed_json(spark, result.landing_root).collect()
    assert sorted(((r.number, r.name) for r in landed), key=lambda t: t[1]) == [(1, "00001 - ÉCOLE"), (None, "00002 - QUAI ")]
    assert len({r.collection_timestamp for r in landed}) == 1
    rejects = read_results(spark, result.store, result.rejects_table).collect()
    assert [(r.contract, r.reason) for r in rejects] == [("Beta", "not_array")]
    counts = read_results(spark, result.store, result.counts_table).collect()
    assert [(r.contract, r.rows) for r in counts] == [("Alpha", 2)]

    ingest_payloads(polls.where("contract = 'Alpha'"), result.landing_root, result.store)
    assert read_landed_json(spark, result.landing_root).count() == 4


def test_failed_poll_hides_the_key(spark, scratch):
    # A made-up key, placed in the path so that the error message carries it.
    key = "k3y-made-up-for-the-test"
    spark.dataSource.register(StationFeedSource)
    polls = (spark.read.format("stationfeed")
             .option("url", "file://" + scratch + "/missing-" + key + "-{contract}.json")
             .option("contracts", "Alpha").option("api_key", key).load())
    with pytest.raises(Exception) as err:
        polls.collect()
    assert "feed request for Alpha failed" in str(err.value)
    assert key not in str(err.value)


def test_redact_removes_url_keys():
    # The key below is made up for the test.
    msg = "404 for url https://feed.example/stations?apiKey=abc123&contract=X"
    assert "abc123" not in redact(msg)
    assert redact("token abc123 leaked", "abc123") == "token *** leaked"
