"""Typing of landed lines and feed bodies against a plain-Python statement
of the rules, over whole tables (every line and every body)."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockstats import schemas
from dockstats.plans import feed, landing
from tests import typing_rules as ref
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _table(sf, name):
    return pq.read_table(f"{data_root(sf)}/{name}.parquet").to_pylist()


def _expected_snapshot(t):
    return tuple(t[f] for f in ref.ORDER)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_read_landed_snapshots(spark, sf):
    lines = _table(sf, "landed_lines")
    expected = [
        (r["contract"], r["file_name"], r["line_no"], *_expected_snapshot(ref.typed(ref.parse(r["line"]))))
        for r in lines
        if r["line"].strip(" \t\r\n\f\v") != ""
    ]
    got = spark_rows(landing.read_landed_snapshots(spark, data_root(sf)))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_invalid_landed_lines(spark, sf):
    lines = _table(sf, "landed_lines")
    expected = []
    for r in lines:
        reason = ref.line_reason(r["line"])
        if reason is not None:
            expected.append((r["file_name"], r["line_no"], r["contract"], reason, r["line"]))
    got = spark_rows(landing.invalid_landed_lines(spark, data_root(sf)))
    assert_same_rows(got, expected)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_payload_rejection_and_explode(spark, sf):
    payloads = _table(sf, "feed_payloads")
    got_rejected = [r[2] for r in spark_rows(feed.rejected_payloads(spark, data_root(sf)))]
    expected_rejected = [ref.payload_reason(p["payload"]) for p in payloads if ref.payload_reason(p["payload"])]
    assert sorted(got_rejected) == sorted(expected_rejected)

    expected = []
    for p in payloads:
        if ref.payload_reason(p["payload"]) is None:
            for i, e in enumerate(ref.parse(p["payload"]), start=1):
                expected.append((p["contract"], i, *_expected_snapshot(ref.typed(e))))
    got = spark_rows(feed.explode_payloads(spark, data_root(sf)).drop("collected_at"))
    assert_same_rows(got, expected)


def test_feed_ingest_stamps_and_lands_every_element(spark):
    root = data_root("sf0.001")
    exploded = feed.explode_payloads(spark, root)
    stamped = exploded.withColumn(
        "collection_timestamp", F.date_format(F.to_utc_timestamp("collected_at", "America/New_York"), "yyyyMMdd_HHmmss")
    )
    expected = spark_rows(stamped.select(*schemas.SNAPSHOT_FIELDS, "contract"))
    got = spark_rows(feed.feed_ingest(spark, root))
    assert_same_rows(got, expected)


def test_dirty_lines_made_up_for_the_test(spark):
    # Made-up lines: a quoted number, a broken object, a number for a string,
    # an impossible stamp and a blank line.
    lines = spark.createDataFrame(
        [
            ("c=X/f", 1, "X", '{"number":"7","name":"a","collection_timestamp":"20240101_100000"}'),
            ("c=X/f", 2, "X", '{"number":1,'),
            ("c=X/f", 3, "X", '{"number":2,"name":12,"collection_timestamp":"20240101_100000"}'),
            ("c=X/f", 4, "X", '{"number":3,"collection_timestamp":"20240230_100000"}'),
            ("c=X/f", 5, "X", "   "),
            ("c=X/f", 6, "X", '{"number":4,"position":{"lat":1,"lng":"2"},"collection_timestamp":"20240101_100000"}'),
        ],
        "file_name string, line_no int, contract string, line string",
    )
    rows = {r.line_no: r for r in landing.landed_snapshots(lines).collect()}
    assert set(rows) == {1, 2, 3, 4, 6}
    assert rows[1].number is None and rows[1].name == "a"
    assert all(rows[2][f] is None for f in ref.ORDER)
    assert rows[3].number == 2 and rows[3].name is None
    assert rows[6].position.lat == 1.0 and rows[6].position.lng is None
    from dockstats.operators.quality import invalid_landed_lines

    reasons = {r.line_no: r.reason for r in invalid_landed_lines(lines).collect()}
    assert reasons == {1: "type_mismatch", 2: "malformed", 3: "type_mismatch", 4: "bad_stamp", 5: "malformed",
                       6: "type_mismatch"}
