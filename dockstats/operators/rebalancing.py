"""Which bikes to drive from overfull to underfilled stations, nearest pairs first."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
#: Takers that a giver looks up at a time.
NEAREST = 32


def distance_m(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distances in whole metres, a row for each station of ``a``."""
    lat_a, lon_a, lat_b, lon_b = (np.radians(s[c].to_numpy(float)) for s in (a, b) for c in ("lat", "lon"))
    lat_a, lon_a = lat_a[:, None], lon_a[:, None]
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return np.rint(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(half, 1)))).astype(np.int64)


def _plan_city(stations: pd.DataFrame) -> pd.DataFrame:
    """Serve pairs in order without holding them all: each giver waits with the
    nearest taker that it has not served, and looks for more once it needs them."""
    stations = stations.sort_values("stationcode", kind="stable")
    givers, takers = stations[stations["surplus"] > 0], stations[stations["surplus"] < 0]
    left, need = givers["surplus"].to_numpy(copy=True), -takers["surplus"].to_numpy()
    near: list[list[int]] = [[] for _ in left]
    waiting: list[tuple[int, int, int]] = []

    def wait(g: int) -> None:
        while need.any():
            while near[g]:
                metres, t = divmod(near[g].pop(), len(need))
                if need[t]:
                    heapq.heappush(waiting, (metres, g, t))
                    return
            among = np.flatnonzero(need)
            # Distance, then code: takers are in the order of their codes.
            keys = distance_m(givers.iloc[[g]], takers.iloc[among])[0] * len(need) + among
            near[g] = np.sort(np.partition(keys, min(NEAREST, len(keys)) - 1)[:NEAREST])[::-1].tolist()

    for g in range(len(left)):
        wait(g)
    codes_from, codes_to = givers["stationcode"].to_numpy(), takers["stationcode"].to_numpy()
    moves = []
    while waiting:
        metres, g, t = heapq.heappop(waiting)
        if bikes := min(left[g], need[t]):
            left[g] -= bikes
            need[t] -= bikes
            moves.append((codes_from[g], codes_to[t], bikes, metres))
        if left[g]:
            wait(g)
    plan = pd.DataFrame(moves, columns=["from_code", "to_code", "bikes", "distance_m"])
    plan.insert(0, "contract", stations["contract"].iloc[0])
    return plan


def rebalancing_plan(state: DataFrame) -> DataFrame:
    """Moves that bring stations to half of their bikes and free docks.

    ``state`` has a row per station, as from ``current_state``. Closed stations and
    those without counts or position take no part. Pairs of a city are served by
    distance, then codes; each moves what both sides still allow. A city is planned
    in one task: its input is a row per station, however many readings there were,
    and its memory grows with the stations, not with their pairs.
    """
    usable = state.where(
        "coalesce(lower(status) <> 'closed', true) and available_bikes is not null and available_stands is not null "
        "and lat is not null and lon is not null and not (lat = 0 and lon = 0)"
    )
    surplus = F.expr("available_bikes - (cast(available_bikes as long) + available_stands) div 2").alias("surplus")
    return (
        usable.select("contract", "stationcode", "lat", "lon", surplus)
        .where("surplus <> 0")
        .groupBy("contract")
        .applyInPandas(_plan_city, "contract string, from_code int, to_code int, bikes long, distance_m long")
    )
