"""The stream job over six landed files: a row on a
window boundary, a row sharing a window, a watermark move, a wholly late row,
a row that loses one window and keeps the other, and still-open windows."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dockstats.operators import clean, lateness
from dockstats.sources.landing import read_landed_snapshots
from dockstats.sources.store import Store, read_batches
from dockstats.streaming.file_windows import read_windows, run_window_stream, start_window_stream
from dockstats.streaming.window_stream import finalized_window_stats, landing_stream, run_to_end, snapshot_stream

FILES = [
    [("10:00", 1, 4, 6), ("10:00", 2, 10, 10)],
    [("10:07", 1, 8, 2)],
    [("10:30", 1, 2, 8)],
    [("10:31", 1, 6, 4)],
    [("10:01", 1, 99, 99), ("10:17", 2, 1, 19)],
    [("11:00", 1, 5, 5)],
]

EXPECTED = {
    ("09:55", 1): (4, 6),
    ("09:55", 2): (10, 10),
    ("10:00", 1): (6, 4),
    ("10:00", 2): (10, 10),
    ("10:05", 1): (8, 2),
    ("10:15", 2): (1, 19),
    ("10:25", 1): (4, 6),
    ("10:30", 1): (4, 6),
}


def _write(root, index):
    folder = os.path.join(root, "contract=Test")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:02d}.json")
    with open(path, "w") as fh:
        for hhmm, station, bikes, stands in FILES[index]:
            stamp = "20240101_" + hhmm.replace(":", "") + "00"
            fh.write(json.dumps({"number": station, "name": f"S{station}", "available_bikes": bikes,
                                 "available_bike_stands": stands, "collection_timestamp": stamp}) + "\n")
    t = datetime(2024, 1, 1, 12, index, tzinfo=timezone.utc).timestamp()
    os.utime(path, (t, t))


def _result(spark, windows):
    rows = windows.select(
        F.date_format(F.to_utc_timestamp("window_start", spark.conf.get("spark.sql.session.timeZone")), "HH:mm"),
        "stationcode", "avg_available_bikes", "avg_available_stands").collect()
    return rows


def _as_dict(rows):
    out = {}
    for r in rows:
        key = (r[0], r[1])
        assert key not in out, f"window {key} written twice"
        out[key] = (r[2], r[3])
    return out


@pytest.mark.parametrize("files", [1, 2, 1000])
def test_results_do_not_depend_on_files_per_batch(spark, scratch, files):
    landing = os.path.join(scratch, "landing")
    for i in range(len(FILES)):
        _write(landing, i)
    report = run_window_stream(spark, landing, Store(scratch), "windows", os.path.join(scratch, "ck"), files)
    assert _as_dict(_result(spark, read_windows(spark, Store(scratch), "windows"))) == EXPECTED
    assert report.dropped_late == 3


def test_restart_writes_each_window_once(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for i in range(3):
        _write(landing, i)
    run_window_stream(spark, landing, Store(out), "windows", ck)
    for i in range(3, len(FILES)):
        _write(landing, i)
    run_window_stream(spark, landing, Store(out), "windows", ck)
    before = _result(spark, read_windows(spark, Store(out), "windows"))
    again = run_window_stream(spark, landing, Store(out), "windows", ck)
    assert again.input_rows == 0
    after = _result(spark, read_windows(spark, Store(out), "windows"))
    assert len(after) == len(before)
    assert _as_dict(after) == EXPECTED


def test_late_row_in_the_first_file_after_a_restart(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for i in range(len(FILES)):
        _write(landing, i)
        run_window_stream(spark, landing, Store(out), "windows", ck)
    assert _as_dict(_result(spark, read_windows(spark, Store(out), "windows"))) == EXPECTED
    # The result table itself holds no window twice, and only final averages.
    final = _as_dict(_result(spark, read_batches(spark, Store(out), "windows")))
    assert final and final.items() <= EXPECTED.items()


def test_recorded_lines_stream_like_landed_files(spark, scratch):
    """A history of landed files, each run adding several of them in one table of lines."""
    recording, ck = os.path.join(scratch, "recording"), os.path.join(scratch, "ck")
    dropped = 0
    for indexes in ([0, 1, 2], [3], [4, 5]):
        rows = []
        for i in indexes:
            for hhmm, station, bikes, stands in FILES[i]:
                line = {"number": station, "name": f"S{station}", "available_bikes": bikes, "available_bike_stands": stands,
                        "collection_timestamp": f"20240101_{hhmm.replace(':', '')}00"}
                rows.append((f"contract=Test/{i}.json", datetime(2024, 1, 1, 12, i, tzinfo=timezone.utc), json.dumps(line)))
        lines = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, line string")
        lines.write.mode("append").parquet(recording)
        stream = spark.readStream.schema(lines.schema).parquet(recording)
        dropped += run_window_stream(spark, stream, Store(scratch), "windows", ck).dropped_late
    assert _as_dict(_result(spark, read_windows(spark, Store(scratch), "windows"))) == EXPECTED
    assert dropped == 3


def test_stream_runs_until_stopped(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    _write(landing, 0)
    query, report = start_window_stream(spark, landing, Store(out), "windows", ck, processingTime="1 second")
    query.processAllAvailable()
    for i in range(1, len(FILES)):
        _write(landing, i)
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    assert report.dropped_late == 3
    assert _as_dict(_result(spark, read_windows(spark, Store(out), "windows"))) == EXPECTED


def test_batch_replay_gives_the_same_windows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    for i in range(len(FILES)):
        _write(landing, i)
    snaps = read_landed_snapshots(spark, landing).withColumn(
        "arrived_at", F.to_timestamp(F.concat(F.lit("2024-01-01 12:"), F.regexp_extract("file_name", r"part-(\d+)", 1),
                                              F.lit(":00")))
    )
    events = clean.clean_events(snaps, ["file_name", "arrived_at"])
    out = os.path.join(scratch, "replay")
    lateness.replayed_window_stats(events).write.parquet(out)
    assert _as_dict(_result(spark, spark.read.parquet(out))) == EXPECTED
    report = {r.file_name.split("/")[-1]: r.late_pairs for r in lateness.late_row_report(events).collect()}
    assert report["part-04.json"] == 3 and sum(report.values()) == 3


@pytest.mark.parametrize("chunk_seconds", [1, 60, 3600])
def test_file_watermarks_do_not_depend_on_chunking(spark, chunk_seconds):
    def micros(d):
        return int(d.timestamp() * 1_000_000)

    rows = [(f"f{i:02d}", datetime(2024, 1, 1, 0, i // 3, tzinfo=timezone.utc),
             datetime(2024, 1, 1, 1, (i * 7) % 60, tzinfo=timezone.utc)) for i in range(40)]
    events = spark.createDataFrame(rows, "file_name string, arrived_at timestamp, ts timestamp")
    marks = lateness.file_watermarks(events, chunk_seconds=chunk_seconds)
    got = {r[0]: r[1] for r in marks.select("file_name", F.unix_micros("late_before")).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    running = []
    for k, (name, _, ts) in enumerate(ordered, start=1):
        running.append(micros(ts) if not running else max(running[-1], micros(ts)))
        expected = None if k <= 2 else running[k - 3] - 600_000_000
        assert got[name] == expected, (k, name)


def test_new_stream_takes_one_state_partition_per_core(spark, scratch):
    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for i in range(2):
        _write(landing, i)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        events = clean.clean_events(snapshot_stream(landing_stream(spark, landing)))
        run_to_end(finalized_window_stats(events), out, ck)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    with open(os.path.join(ck, "offsets", "0")) as fh:
        meta = json.loads(fh.read().splitlines()[1])
    cores = spark.sparkContext.defaultParallelism
    assert meta["conf"]["spark.sql.shuffle.partitions"] == str(min(cores, 200))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_ingest_counts_survive_a_restart(spark, scratch):
    from dockstats.streaming.window_stream import read_ingest_counts, run_ingest_counts

    landing, out, ck = (os.path.join(scratch, p) for p in ("landing", "out", "ck"))
    for i in range(3):
        _write(landing, i)
    run_ingest_counts(spark, landing, out, ck)
    for i in range(3, len(FILES)):
        _write(landing, i)
    run_ingest_counts(spark, landing, out, ck)
    run_ingest_counts(spark, landing, out, ck)
    got = {(r.contract, r.collection_timestamp): r.rows for r in read_ingest_counts(spark, out).collect()}
    expected = {}
    for rows in FILES:
        for hhmm, *_ in rows:
            key = ("Test", "20240101_" + hhmm.replace(":", "") + "00")
            expected[key] = expected.get(key, 0) + 1
    assert got == expected


def test_folder_names_with_special_characters(spark, scratch):
    from dockstats.sources.landing import land_snapshots, read_landed_snapshots

    # Made-up contract names with characters that folder names escape.
    names = ["a b+c:ü%", "Corabrück", "x=y"]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "contract string, number int")
    for f in ("contract_name", "name", "address", "status", "collection_timestamp"):
        rows = rows.withColumn(f, F.lit(None).cast("string"))
    for f in ("bike_stands", "available_bike_stands", "available_bikes"):
        rows = rows.withColumn(f, F.lit(None).cast("int"))
    rows = rows.withColumn("last_update", F.lit(None).cast("bigint")).withColumn(
        "position", F.lit(None).cast("struct<lat:double,lng:double>"))
    root = os.path.join(scratch, "landing")
    land_snapshots(rows, root)
    batch = {r.number: (r.contract, r.file_name) for r in read_landed_snapshots(spark, root).collect()}
    assert {n: c for n, (c, _) in batch.items()} == dict(enumerate(names))
    for _, f in batch.values():
        assert os.path.exists(os.path.join(root, f))
    out = os.path.join(scratch, "out")
    q = (landing_stream(spark, root, None).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {(r.contract, r.file_name) for r in spark.read.parquet(out).collect()}
    assert streamed == set(batch.values())
