"""Dashboard queries over the stored window documents (``window_documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstats.operators import quality, views
from dockstats.plans import _sql
from dockstats.session import fresh_dir
from dockstats.sources.store import Store, read_results, write_results
from dockstats.sources.tables import read_table


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "window_documents")


def _frame(spark: SparkSession, root: str) -> DataFrame:
    return views.window_frame(_documents(spark, root))


def window_frame(spark: SparkSession, root: str) -> DataFrame:
    """The flat analysis table of the stored windows."""
    return _frame(spark, root)


WINDOW_FRAME_SQL = f"SELECT * FROM {_sql.FRAME} f"


def filter_station(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Analysis rows of one station name; ``None`` keeps every row."""
    return views.filter_station(_frame(spark, root), name)


FILTER_STATION_SQL = WINDOW_FRAME_SQL


def station_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-null names, for the station picker."""
    return views.station_names(_frame(spark, root))


STATION_NAMES_SQL = "SELECT DISTINCT name FROM window_documents WHERE name IS NOT NULL ORDER BY name"


def kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over all stored windows."""
    return views.kpis(_frame(spark, root))


KPIS_SQL = _sql.kpis(_sql.FRAME)


def first_station_name(frame: DataFrame) -> DataFrame:
    """A one-row, one-column frame holding the first name in code-point order."""
    return frame.where(F.col("name").isNotNull()).select(F.min("name").alias("name"))


def kpis_one_station(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Headline figures for one station name.  Without a name, the first
    station of the picker (smallest name) is shown, as a scalar subquery."""
    frame = _frame(spark, root)
    if name is not None:
        return views.kpis(views.filter_station(frame, name))
    chosen = first_station_name(frame).scalar()
    return views.kpis(frame.where(F.col("name") == chosen))


KPIS_ONE_STATION_SQL = _sql.kpis(
    f"(SELECT * FROM {_sql.FRAME} f WHERE name = (SELECT min(name) FROM window_documents))"
)


def availability_series(spark: SparkSession, root: str) -> DataFrame:
    """Network means per window start."""
    return views.availability_series(_frame(spark, root))


AVAILABILITY_SERIES_SQL = _sql.availability_series(_sql.FRAME)


def station_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted means per station name."""
    return views.station_means(_frame(spark, root))


STATION_MEANS_SQL = _sql.station_means(_sql.FRAME)


def top_stations(spark: SparkSession, root: str) -> DataFrame:
    """The ten names with the highest mean bike average."""
    return views.top_stations(_frame(spark, root))


TOP_STATIONS_SQL = _sql.top_stations(_sql.FRAME)


def availability_long(spark: SparkSession, root: str) -> DataFrame:
    """Long-form means of the first twenty names."""
    return views.availability_long(_frame(spark, root), n=20)


AVAILABILITY_LONG_SQL = _sql.availability_long(_sql.FRAME, 20)


def availability_long_all_names(spark: SparkSession, root: str) -> DataFrame:
    """Long-form means of every name."""
    return views.availability_long(_frame(spark, root), n=None)


AVAILABILITY_LONG_ALL_NAMES_SQL = _sql.availability_long(_sql.FRAME, None)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day heatmap of the first fifteen names."""
    return views.hourly_profile(_frame(spark, root), n=15)


HOURLY_PROFILE_SQL = _sql.hourly_profile(_sql.FRAME, 15)


def hourly_profile_all_names(spark: SparkSession, root: str) -> DataFrame:
    """Hour-of-day heatmap of every name."""
    return views.hourly_profile(_frame(spark, root), n=None)


HOURLY_PROFILE_ALL_NAMES_SQL = _sql.hourly_profile(_sql.FRAME, None)


def window_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first 500 analysis rows in a fixed order."""
    return views.window_preview(_frame(spark, root))


WINDOW_PREVIEW_SQL = f"""
SELECT * FROM {_sql.FRAME} f
ORDER BY window_start NULLS FIRST, window_end NULLS FIRST, stationcode NULLS FIRST, name NULLS FIRST,
         avg_available_bikes NULLS FIRST, avg_available_stands NULLS FIRST
LIMIT 500"""


def repeated_window_documents(spark: SparkSession, root: str) -> DataFrame:
    """Window results stored more than once."""
    return quality.repeated_window_documents(_documents(spark, root))


REPEATED_WINDOW_DOCUMENTS_SQL = """
SELECT "window"."start" AS window_start, "window"."end" AS window_end, stationcode, name,
       count(*) AS copies,
       count(DISTINCT struct_pack(b := avg_available_bikes, s := avg_available_stands)) AS variants
FROM window_documents
GROUP BY "window"."start", "window"."end", stationcode, name
HAVING count(*) >= 2"""


def approx_daily_stations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stations per UTC day."""
    return quality.approx_daily_stations(_documents(spark, root))


# Exact counts: the estimate must lie within 5% of them.
EXACT_DAILY_STATIONS_SQL = """
SELECT CAST(timezone('UTC', "window"."start") AS DATE) AS day,
       CAST(count(DISTINCT stationcode) AS DOUBLE) AS stations_estimate
FROM window_documents
WHERE "window" IS NOT NULL AND stationcode IS NOT NULL
GROUP BY 1"""


DASHBOARD_VIEWS = (
    "station_names",
    "kpis",
    "availability_series",
    "top_stations",
    "availability_long",
    "hourly_profile",
    "window_preview",
)


def refresh_dashboard(frame: DataFrame, store_root: str, name: str | None = None) -> DataFrame:
    """Recompute every dashboard view into ``store_root/<view>``.

    The analysis frame is written once and every view reads that table, so
    the source documents are scanned once and each view's lineage starts at a
    stored table.  The station list is taken before the station filter; the
    other views see only the chosen name (``None``: all stations).  Returns
    one row per view with its row count and location.
    """
    spark = frame.sparkSession
    store = Store(store_root)
    write_results(frame, store, "window_frame", "overwrite")
    stored = read_results(spark, store, "window_frame")
    chosen = views.filter_station(stored, name)
    built = {
        "station_names": views.station_names(stored),
        "kpis": views.kpis(chosen),
        "availability_series": views.availability_series(chosen),
        "top_stations": views.top_stations(chosen),
        "availability_long": views.availability_long(chosen, n=20),
        "hourly_profile": views.hourly_profile(chosen, n=15),
        "window_preview": views.window_preview(chosen),
    }
    for view in DASHBOARD_VIEWS:
        write_results(built[view], store, view, "overwrite")
    return views.union_all(
        [
            read_results(spark, store, v).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(v).alias("view"), "rows", F.lit(f"{store.root.rstrip('/')}/{v}").alias("path")
            )
            for v in DASHBOARD_VIEWS
        ]
    )


def dashboard_refresh(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Refresh every view from the stored documents into a new store."""
    return refresh_dashboard(_frame(spark, root), fresh_dir(spark, "dashboard"), name)
