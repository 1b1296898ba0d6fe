"""Validation reports over the landed and stored data.

Every report is one or two grouped aggregations with map-side partial
aggregation; none collects a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockstats import schemas
from dockstats.functions.json_fields import parse_json
from dockstats.functions.stamps import parse_stamp, utc_date
from dockstats.sources.landing import non_blank

SNAPSHOT_IDENTITY = [
    "contract",
    "collection_timestamp",
    "number",
    "name",
    "bike_stands",
    "available_bike_stands",
    "available_bikes",
    "status",
    "last_update",
]


def repeated_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows occurring more than once for the same poll, with the
    number of copies and of distinct files holding them."""
    return (
        snapshots.groupBy(*SNAPSHOT_IDENTITY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
        .where(F.col("copies") >= 2)
    )


def station_identity_report(snapshots: DataFrame) -> DataFrame:
    """Codes appearing under several names within a contract.

    First one row per (contract_name, number, name) with its stamp range,
    then per code the names' count and sorted list; the second step sees only
    distinct names, so a hot station never gathers its rows.
    """
    per_name = (
        snapshots.where(
            F.col("contract_name").isNotNull() & F.col("number").isNotNull() & F.col("name").isNotNull()
        )
        .select("contract_name", "number", "name", parse_stamp("collection_timestamp").alias("ts"))
        .groupBy("contract_name", "number", "name")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    return (
        per_name.groupBy("contract_name", "number")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.sort_array(F.collect_list("name")).alias("name_list"),
            F.min("first_ts").alias("first_seen_ts"),
            F.max("last_ts").alias("last_seen_ts"),
        )
        .where(F.col("names") >= 2)
    )


def stamp_validation(snapshots: DataFrame) -> DataFrame:
    """Each distinct stamp text with its parsed time (null if malformed) and rows."""
    return (
        snapshots.groupBy("collection_timestamp")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("collection_timestamp", parse_stamp("collection_timestamp").alias("ts"), "rows")
    )


def repeated_window_documents(documents: DataFrame) -> DataFrame:
    """Window results stored more than once for the same window and station:
    copies, and distinct (bikes, stands) text pairs among them."""
    keys = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("stationcode"),
        F.col("name"),
    ]
    pairs = documents.groupBy(*keys, "avg_available_bikes", "avg_available_stands").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        pairs.groupBy("window_start", "window_end", "stationcode", "name")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
    )


def approx_daily_stations(documents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct station codes per UTC day of the window start
    (HyperLogLog++; ``rsd`` is the relative standard deviation)."""
    return (
        documents.where(F.col("window").isNotNull() & F.col("stationcode").isNotNull())
        .groupBy(utc_date(F.col("window.start")).alias("day"))
        .agg(F.approx_count_distinct("stationcode", rsd).cast("double").alias("stations_estimate"))
    )


REASON_MALFORMED = "malformed"
REASON_TYPE = "type_mismatch"
REASON_STAMP = "bad_stamp"

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _number(t: Column) -> Column:
    return t.isin(_INTEGER_TYPES) | t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def _present(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit("VOID"))


def _reason_from_types(t: Column, line: Column) -> Column:
    """The first failing check, given the struct of per-field JSON types."""
    wrong = []
    for f in schemas.SNAPSHOT.fields:
        ty = t[f"t_{f.name}"]
        kind = f.dataType.simpleString()
        if kind in ("int", "bigint"):
            ok = ty.isin(_INTEGER_TYPES) & t[f"r_{f.name}"]
        elif kind == "string":
            ok = ty == F.lit("STRING")
        else:
            leaves_ok = [~_present(t[f"t_position_{leaf}"]) | _number(t[f"t_position_{leaf}"]) for leaf in ("lat", "lng")]
            ok = ty.startswith("OBJECT<") & leaves_ok[0] & leaves_ok[1]
        wrong.append(_present(ty) & ~F.coalesce(ok, F.lit(False)))
    any_wrong = wrong[0]
    for w in wrong[1:]:
        any_wrong = any_wrong | w
    is_object = F.coalesce(t["top"].startswith("OBJECT<"), F.lit(False))
    stamp_ok = (t["t_collection_timestamp"] == F.lit("STRING")) & parse_stamp(t["stamp"]).isNotNull()
    return (
        F.when(~non_blank(line) | ~is_object, F.lit(REASON_MALFORMED))
        .when(any_wrong, F.lit(REASON_TYPE))
        .when(~F.coalesce(stamp_ok, F.lit(False)), F.lit(REASON_STAMP))
    )


def _types_of(v: Column) -> Column:
    """Struct of the JSON type name of every declared field (and position
    leaf), the in-range flags of the integer fields and the stamp text."""
    parts = [F.schema_of_variant(F.variant_get(v, f"$.{f.name}", "variant")).alias(f"t_{f.name}")
             for f in schemas.SNAPSHOT.fields]
    parts += [F.schema_of_variant(F.variant_get(v, f"$.position.{leaf}", "variant")).alias(f"t_position_{leaf}")
              for leaf in ("lat", "lng")]
    parts += [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).isNotNull().alias(f"r_{f.name}")
              for f in schemas.SNAPSHOT.fields if f.dataType.simpleString() in ("int", "bigint")]
    parts += [F.variant_get(v, "$.collection_timestamp", "string").alias("stamp"),
              F.schema_of_variant(v).alias("top")]
    return F.struct(*parts)


def line_reason(line: Column) -> Column:
    """The first failing check of a landed line, or null when it is clean.

    The line is parsed once and each field's type derived once: both are
    bound as lambda arguments, so the expression stays one parse per
    evaluation even where the optimizer copies it into a pushed-down filter.
    """
    return F.transform(
        F.array(parse_json(line)),
        lambda v: F.transform(F.array(_types_of(v)), lambda t: _reason_from_types(t, line))[0],
    )[0]


def with_line_reason(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason`` (null for clean lines) to every landed line."""
    return lines.withColumn("reason", line_reason(F.col(line_col)))


def invalid_landed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines failing a check, with the first failing reason."""
    return (
        with_line_reason(lines)
        .where(F.col("reason").isNotNull())
        .select("file_name", "line_no", "contract", "reason", "line")
    )


def valid_landed_lines(lines: DataFrame) -> DataFrame:
    """The complement of :func:`invalid_landed_lines`."""
    return with_line_reason(lines).where(F.col("reason").isNull()).drop("reason")
