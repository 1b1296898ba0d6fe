"""SQL fragments shared by the DuckDB statements of the queries."""

# Stamp text -> naive UTC timestamp, null unless a real yyyyMMdd_HHmmss.
STAMP_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}_[0-9]{{6}}') AND substr({c}, 14, 2) < '60' "
    "THEN try_strptime({c}, '%Y%m%d_%H%M%S') END"
)

# Stored average text -> double, null unless a plain decimal number.
DECIMAL = (
    "CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST({c} AS DOUBLE) END"
)


def stamp_ts(c: str) -> str:
    return STAMP_TS.format(c=c)


def decimal(c: str) -> str:
    return DECIMAL.format(c=c)


# Every row of snapshots with a valid stamp, paired with its two windows.
def window_pairs(source: str) -> str:
    return f"""
    (SELECT p.*, make_timestamp(CAST((floor(epoch(p.ts) / 300) * 300 - o.off) AS BIGINT) * 1000000) AS window_start,
            make_timestamp(CAST((floor(epoch(p.ts) / 300) * 300 - o.off + 600) AS BIGINT) * 1000000) AS window_end
     FROM (SELECT *, {stamp_ts('collection_timestamp')} AS ts FROM {source}) p,
          (VALUES (0), (300)) o(off)
     WHERE p.ts IS NOT NULL)"""


def window_stats(source: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""
    SELECT window_start, window_end, {k}number AS stationcode, name,
           avg(available_bikes) AS avg_available_bikes,
           avg(available_bike_stands) AS avg_available_stands
    FROM {window_pairs(source)}
    GROUP BY window_start, window_end, {k}number, name"""


# The flattened window table over the stored documents.
FRAME = f"""
    (SELECT "window"."start" AS window_start, "window"."end" AS window_end, stationcode, name,
            {decimal('avg_available_bikes')} AS avg_available_bikes,
            {decimal('avg_available_stands')} AS avg_available_stands,
            CAST(hour(timezone('UTC', "window"."start")) AS INTEGER) AS hour
     FROM window_documents)"""


def kpis(frame: str) -> str:
    return f"""
    WITH a AS (SELECT count(DISTINCT stationcode) AS stations,
                      coalesce(sum(avg_available_bikes), 0.0) AS b,
                      coalesce(sum(avg_available_stands), 0.0) AS s FROM {frame})
    SELECT CAST(stations AS BIGINT) AS stations,
           CAST(trunc(round(b, 6)) AS BIGINT) AS bikes_total,
           CAST(trunc(round(s, 6)) AS BIGINT) AS stands_total,
           CASE WHEN b + s <> 0 THEN b / (b + s) END AS bike_share,
           CASE WHEN b + s <> 0 THEN printf('%.1f%%', round_even(100 * b / (b + s), 1)) END AS bike_share_label
    FROM a"""


def station_means(frame: str) -> str:
    return f"""
    SELECT name, avg(avg_available_bikes) AS avg_available_bikes,
           avg(avg_available_stands) AS avg_available_stands
    FROM {frame} WHERE name IS NOT NULL GROUP BY name"""


def top_stations(frame: str, k: int = 10) -> str:
    return f"""
    SELECT CAST(row_number() OVER (ORDER BY round(avg_available_bikes, 6) DESC NULLS LAST, name) AS INTEGER) AS rank,
           name, avg_available_bikes
    FROM ({station_means(frame)}) m
    ORDER BY rank LIMIT {k}"""


def hourly_profile(frame: str, n: int | None) -> str:
    cols = ",\n           ".join(
        f"avg(CASE WHEN hour = {h} THEN avg_available_bikes END) AS h{h:02d}" for h in range(24)
    )
    limit = f"ORDER BY name LIMIT {n}" if n is not None else ""
    return f"""
    SELECT name,
           {cols}
    FROM {frame}
    WHERE name IS NOT NULL AND window_start IS NOT NULL AND avg_available_bikes IS NOT NULL
    GROUP BY name {limit}"""


def availability_series(frame: str) -> str:
    return f"""
    SELECT window_start, avg(avg_available_bikes) AS avg_available_bikes,
           avg(avg_available_stands) AS avg_available_stands
    FROM {frame} WHERE window_start IS NOT NULL
    GROUP BY window_start ORDER BY window_start"""


def availability_long(frame: str, n: int | None) -> str:
    limit = f"ORDER BY name LIMIT {n}" if n is not None else ""
    return f"""
    WITH m AS (SELECT * FROM ({station_means(frame)}) x {limit})
    SELECT name, 'avg_available_bikes' AS metric, avg_available_bikes AS value FROM m
    UNION ALL
    SELECT name, 'avg_available_stands' AS metric, avg_available_stands AS value FROM m"""
