"""Per-station statistics kept current by merging newly landed files.

The stored table holds, per (stationcode, name), the largest capacity and the
sums and counts behind both averages, so merging a run of new files is one
aggregation of the new rows plus one null-safe full outer join with the
stored table.  Each run writes a new numbered version holding the merged
statistics and the cumulative list of applied files, then a commit marker;
readers take the newest committed version.  A stop before the marker leaves
the previous version current, so a rerun neither loses nor double-counts a
file, and files already listed are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["stationcode", "name"]
_STATE_COLS = ["max_capacity", "bikes_sum", "bikes_n", "stands_sum", "stands_n"]
_MARKER = "_COMMITTED"


def _partial(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(F.col("number").alias("stationcode"), "name").agg(
        F.max("bike_stands").alias("max_capacity"),
        F.sum("available_bikes").cast("bigint").alias("bikes_sum"),
        F.count("available_bikes").alias("bikes_n"),
        F.sum("available_bike_stands").cast("bigint").alias("stands_sum"),
        F.count("available_bike_stands").alias("stands_n"),
    )


def merge_state(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``stored`` by (stationcode, name), nulls as keys."""
    a, b = stored.alias("a"), delta.alias("b")
    cond = (F.col("a.stationcode").eqNullSafe(F.col("b.stationcode"))) & (
        F.col("a.name").eqNullSafe(F.col("b.name"))
    )
    joined = a.join(b, cond, "full_outer")
    in_a = F.col("a._present").isNotNull()

    def key(c):
        return F.when(in_a, F.col(f"a.{c}")).otherwise(F.col(f"b.{c}")).alias(c)

    def add(c):
        return (F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).alias(c)

    return joined.select(
        key("stationcode"),
        key("name"),
        F.greatest(F.col("a.max_capacity"), F.col("b.max_capacity")).alias("max_capacity"),
        add("bikes_sum"),
        add("bikes_n"),
        add("stands_sum"),
        add("stands_n"),
    )


def finish(state: DataFrame) -> DataFrame:
    """Stored sums and counts -> the station statistics table."""
    return state.select(
        *KEYS,
        "max_capacity",
        F.when(F.col("bikes_n") > 0, F.col("bikes_sum") / F.col("bikes_n")).alias("avg_available_bikes"),
        F.when(F.col("stands_n") > 0, F.col("stands_sum") / F.col("stands_n")).alias("avg_available_stands"),
    )


class StationStatsTable:
    """A versioned station statistics table under ``root`` (local or shared
    filesystem)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def _versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _MARKER)):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def _path(self, version: int, part: str) -> str:
        return f"{self.root}/v={version:08d}/{part}"

    def state(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self._path(v, "state"))

    def applied_files(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(self._path(v, "files"))

    def read(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return finish(state)

    def apply(self, snapshots: DataFrame) -> int:
        """Merge the rows of files not applied yet; returns the new version
        (or the current one when every file was already applied)."""
        current = self.current_version()
        files = snapshots.select("file_name").distinct()
        stored_files = self.applied_files()
        if stored_files is not None:
            snapshots = snapshots.join(stored_files, "file_name", "left_anti")
            files = files.join(stored_files, "file_name", "left_anti")
        new_files = files.cache()
        try:
            if new_files.isEmpty() and current is not None:
                return current
            delta = _partial(snapshots)
            stored = self.state()
            merged = delta if stored is None else merge_state(stored.withColumn("_present", F.lit(True)), delta)
            version = 0 if current is None else current + 1
            merged.write.mode("overwrite").parquet(self._path(version, "state"))
            all_files = new_files if stored_files is None else stored_files.unionByName(new_files)
            all_files.write.mode("overwrite").parquet(self._path(version, "files"))
        finally:
            new_files.unpersist()
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={version:08d}/{_MARKER}"), True).close()
        return version

