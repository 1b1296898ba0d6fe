"""Dashboard analysis tables over window statistics.

Each view is a distributed aggregation over the flattened window table
(``window_start``, ``window_end``, ``stationcode``, ``name`` and the two
averages); ranked and "first n" views end in a sort directly followed by a
limit, which Spark plans as a distributed top-k without a global sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockstats.functions.coerce import decimal_text_to_double
from dockstats.functions.stamps import utc_hour

BIKES = "avg_available_bikes"
STANDS = "avg_available_stands"
HOURS = list(range(24))


def window_frame(documents: DataFrame) -> DataFrame:
    """Stored window documents -> flat analysis rows: store id dropped, window
    split, averages coerced to double (bad text is null), UTC hour added."""
    return documents.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.col("stationcode"),
        F.col("name"),
        decimal_text_to_double(BIKES).alias(BIKES),
        decimal_text_to_double(STANDS).alias(STANDS),
        utc_hour(F.col("window.start")).alias("hour"),
    )


def filter_station(frame: DataFrame, name: str | None = None) -> DataFrame:
    """Rows of one station name (exact, case-sensitive); ``None`` keeps all."""
    if name is None:
        return frame
    return frame.where(F.col("name") == F.lit(name))


def named_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("name").isNotNull())


def station_names(frame: DataFrame) -> DataFrame:
    """Distinct non-null names in code-point order (for the station picker)."""
    return named_rows(frame).select("name").distinct().orderBy("name")


def kpis(frame: DataFrame) -> DataFrame:
    """One row: distinct stations, summed averages and the bike share.

    All figures come from a single aggregation.  Totals add every window ever
    stored, so they are not current stock.
    """
    b = F.coalesce(F.sum(BIKES), F.lit(0.0))
    s = F.coalesce(F.sum(STANDS), F.lit(0.0))
    agg = frame.agg(
        F.count_distinct("stationcode").alias("stations"),
        b.alias("_b"),
        s.alias("_s"),
    )
    share = F.when((F.col("_b") + F.col("_s")) != 0, F.col("_b") / (F.col("_b") + F.col("_s")))
    return agg.select(
        F.col("stations").cast("bigint").alias("stations"),
        F.round("_b", 6).cast("bigint").alias("bikes_total"),
        F.round("_s", 6).cast("bigint").alias("stands_total"),
        share.alias("bike_share"),
    ).withColumn(
        "bike_share_label",
        F.when(
            F.col("bike_share").isNotNull(),
            F.format_string("%.1f%%", F.bround(F.col("bike_share") * 100, 1)),
        ),
    )


def availability_series(frame: DataFrame) -> DataFrame:
    """Per window start, the unweighted means of both averages, in time order."""
    return (
        frame.where(F.col("window_start").isNotNull())
        .groupBy("window_start")
        .agg(F.avg(BIKES).alias(BIKES), F.avg(STANDS).alias(STANDS))
        .orderBy("window_start")
    )


def station_means(frame: DataFrame) -> DataFrame:
    """Per name alone (codes sharing a name merge), unweighted means."""
    return named_rows(frame).groupBy("name").agg(F.avg(BIKES).alias(BIKES), F.avg(STANDS).alias(STANDS))


def top_stations(frame: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the highest mean bike average (rounded to 6
    decimals for ranking), nulls last, ties by name; ranked 1..k."""
    means = station_means(frame).select("name", BIKES)
    order = [F.desc_nulls_last(F.round(BIKES, 6)), F.asc("name")]
    top = means.orderBy(*order).limit(k)
    # The window sees at most k rows: the limit above is a distributed top-k.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "name", BIKES)


def first_by_name(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows by name in code-point order (not a ranking)."""
    return df.orderBy("name").limit(n)


def availability_long(frame: DataFrame, n: int | None = 20) -> DataFrame:
    """Long form of the station means: one row per name and metric for the
    first ``n`` names (``None``: every name); null means stay as rows."""
    means = station_means(frame)
    if n is not None:
        means = first_by_name(means, n)
    return means.unpivot("name", [BIKES, STANDS], "metric", "value")


def hourly_profile(frame: DataFrame, n: int | None = 15, hours: list[int] | None = HOURS) -> DataFrame:
    """Mean bike average by name and UTC hour of the window start, all days
    pooled, as columns ``h00``..``h23``; names without a usable row vanish.

    One aggregation with a conditional mean per hour: a single shuffle by
    name, partially aggregated map-side.  ``hours=None`` discovers the hours
    present (an extra job).  ``n`` keeps the first names in code-point order.
    """
    hour = F.col("hour") if "hour" in frame.columns else utc_hour("window_start").alias("hour")
    usable = frame.where(
        F.col("name").isNotNull() & F.col("window_start").isNotNull() & F.col(BIKES).isNotNull()
    ).select("name", hour, BIKES)
    if hours is None:
        hours = sorted(r["hour"] for r in usable.select("hour").distinct().collect())
    profile = usable.groupBy("name").agg(
        *[F.avg(F.when(F.col("hour") == h, F.col(BIKES))).alias(f"h{h:02d}") for h in hours]
    )
    if n is not None:
        profile = first_by_name(profile, n)
    return profile


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a total order (nulls first)."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


WINDOW_PREVIEW_ORDER = ["window_start", "window_end", "stationcode", "name", BIKES, STANDS]


def window_preview(frame: DataFrame, n: int = 500) -> DataFrame:
    """The raw-rows table under the charts."""
    return preview(frame, n, WINDOW_PREVIEW_ORDER)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
