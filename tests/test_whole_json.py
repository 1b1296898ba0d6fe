"""Only text that is exactly one JSON value counts, and folder names keep their form.

The lines and bodies are made up for the tests."""

import os

import pytest

from dockstats import session
from dockstats.operators.quality import invalid_landed_lines
from dockstats.operators.stats import daily_turnover
from dockstats.sources import feed, landing
from dockstats.streaming.window_stream import snapshot_stream

GOOD = ['{"number": 7}', ' {"number": 7} ']
BROKEN = ['{"number": 7} x', '{"number": 7}{"number": 8}', '{"number": 7},"<end>"', '{"number": 7}],["x"', '{"number": 7', "x"]


@pytest.mark.parametrize("parse", [landing.parse_snapshot_lines, snapshot_stream])
def test_lines(spark, parse):
    lines = spark.createDataFrame([("c", "f", x) for x in GOOD + BROKEN], "contract string, file_name string, line string")
    assert [r.number for r in parse(lines).collect()] == [7, 7] + [None] * len(BROKEN)


def test_quarantine(spark):
    rows = [("c", "f", i, x) for i, x in enumerate(BROKEN)]
    lines = spark.createDataFrame(rows, "contract string, file_name string, line_no int, line string")
    assert {r.reason for r in invalid_landed_lines(lines).collect()} == {"malformed"}
    assert invalid_landed_lines(lines).count() == len(BROKEN)


def test_bodies(spark):
    bodies = ["[]", '[{"number": 1}]', '[{"number": 1}] oops', "[1][2]", "{}", None]
    polls = spark.createDataFrame([("c", None, b) for b in bodies], "contract string, collected_at timestamp, payload string")
    reasons = [r.reason for r in feed.classify_payloads(polls).collect()]
    assert reasons == [None, None, "invalid_json", "invalid_json", "not_array", "null"]


def test_folder_names_stay_text(spark, scratch):
    os.makedirs(f"{scratch}/contract=0075")
    with open(f"{scratch}/contract=0075/a.json", "w") as f:
        f.write(GOOD[0] + "\n")
    assert [r.contract for r in landing.read_landed_snapshots(spark, scratch).collect()] == ["0075"]


def test_turnover_has_no_station_without_a_code(spark):
    rows = [("c", None, 3), ("c", 1, 3)]
    events = spark.createDataFrame(rows, "contract string, stationcode int, available_bikes int").selectExpr("*", "timestamp'2024-01-01' as ts")
    assert [r.stationcode for r in daily_turnover(events).collect()] == [1]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
