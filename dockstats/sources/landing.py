"""The JSON-lines landing zone: one folder ``contract=<city>`` per feed.

Lines are typed under the declared snapshot schema (never an inferred one):
a missing field, JSON null or a value of the wrong JSON type gives null for
that field only, a line that is not a JSON object gives a row whose feed
fields are all null, and a blank line gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstats import schemas
from dockstats.functions.json_fields import parse_json, typed_fields


def non_blank(line: Column) -> Column:
    """Lines holding more than white space."""
    return F.trim(line, F.lit(" \t\r\n\f\u000b")) != F.lit("")


def parse_snapshot_lines(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One typed snapshot per non-blank line of ``line_col``.

    ``keep`` names columns carried through (for example contract, file_name).
    """
    return typed_lines(df.where(non_blank(F.col(line_col))), line_col, keep)


def typed_lines(df: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One typed snapshot per line; of a blank line all fields are null."""
    keep = keep or []
    parsed = df.select(*keep, parse_json(F.col(line_col)).alias("_v"))
    return parsed.select(*keep, *typed_fields(F.col("_v"), schemas.SNAPSHOT))


def _percent_decode(c: Column) -> Column:
    """Decode %XX escapes, keeping a literal '+' (which form decoding would
    turn into a space)."""
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def landed_file_name() -> Column:
    """The landed file's path below the landing root, as stored on disk
    (``contract=<folder>/<file>``), from the file metadata of a scan."""
    path = _percent_decode(F.col("_metadata.file_path"))
    return F.regexp_extract(path, r"(contract=[^/]*/[^/]*)$", 1)


def landed_contract() -> Column:
    """The contract named by the landed file's folder: the folder name with
    Spark's escaping of special characters undone."""
    return _percent_decode(F.regexp_extract(landed_file_name(), r"^contract=([^/]*)/", 1))


def read_landing_text(spark: SparkSession, root: str) -> DataFrame:
    """The landing zone's raw lines with ``contract``, ``file_name`` (relative
    to the root) and ``line``."""
    root = root.rstrip("/")
    # A declared type keeps folder names such as 0075 as they are.
    df = spark.read.schema("value string, contract string").option("basePath", root).text(root)
    return df.select(
        "contract",
        landed_file_name().alias("file_name"),
        F.col("value").alias("line"),
    )


def read_landed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed snapshots of every landed file under ``root``."""
    return parse_snapshot_lines(read_landing_text(spark, root), keep=["contract", "file_name"])


def land_snapshots(df: DataFrame, root: str) -> None:
    """Append snapshots as JSON lines under ``<root>/contract=<contract>/``.

    The write appends (never overwrites) and does not de-duplicate; each task
    writes its own files per contract it holds, so no shuffle is spent on layout
    and a hot contract is spread over many tasks. Files are compressed, as JSON
    repeats its field names in every line, and kept short enough to be read by
    many tasks.
    """
    cols = schemas.SNAPSHOT_FIELDS + ["contract"]
    (
        df.select(*cols)
        .write.mode("append")
        .partitionBy("contract")
        .option("ignoreNullFields", "true")
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 1_000_000)
        .json(root)
    )


def read_landed_json(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing root written by :func:`land_snapshots` with Spark's JSON
    reader under the declared schema; ``contract`` comes from the folder."""
    return spark.read.schema(schemas.LANDED_SNAPSHOT).json(root)
