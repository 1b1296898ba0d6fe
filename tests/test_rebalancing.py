"""The rebalancing plan against serving all pairs one by one. Stations are made up."""

import math
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd

from dockstats.operators.rebalancing import _plan_city, rebalancing_plan


def metres(a, b):
    p, q = math.radians(a["lat"]), math.radians(b["lat"])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b["lon"] - a["lon"]) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(h)))


def test_equals_serving_pairs_in_order(spark):
    rng = random.Random(5)
    place = lambda: (45 + rng.randint(0, 9) / 100, 4 + rng.randint(0, 9) / 100)
    names = ["contract", "stationcode", "status", "available_bikes", "available_stands", "lat", "lon"]
    rows = [(c, i, rng.choice(["OPEN", "Closed", None]), rng.randint(0, 20), rng.randint(0, 20), *place()) for c in ("A", "B", None) for i in range(60)]
    rows += [("A", 100, "OPEN", None, 3, 45.0, 4.0), ("A", 101, "OPEN", 30, 0, 0.0, 0.0), ("A", 102, "OPEN", 30, 0, None, 4.0), ("C", 1, "OPEN", 9, 0, 1.0, 1.0)]
    cities = defaultdict(list)
    for r in (dict(zip(names, r)) for r in rows):
        if (r["status"] or "").lower() != "closed" and None not in (r["available_bikes"], r["lat"]) and (r["lat"], r["lon"]) != (0, 0):
            cities[r["contract"]].append(r)
    expected = set()
    for city, stations in cities.items():
        spare = {s["stationcode"]: s["available_bikes"] - (s["available_bikes"] + s["available_stands"]) // 2 for s in stations}
        pairs = [(metres(a, b), a["stationcode"], b["stationcode"]) for a in stations for b in stations if spare[a["stationcode"]] > 0 > spare[b["stationcode"]]]
        for far, a, b in sorted(pairs):
            if (bikes := min(spare[a], -spare[b])) > 0:
                spare[a] -= bikes
                spare[b] += bikes
                expected.add((city, a, b, bikes, far))
    schema = "contract string, stationcode int, status string, available_bikes int, available_stands int, lat double, lon double"
    assert {tuple(r) for r in rebalancing_plan(spark.createDataFrame(rows, schema)).collect()} == expected
    assert rebalancing_plan(spark.createDataFrame([], schema)).count() == 0


def test_large_city_does_not_hold_all_pairs():
    rng, n = np.random.default_rng(1), 3000
    surplus = np.where(np.arange(n) % 2, 1, -1) * rng.integers(1, 9, n)
    city = pd.DataFrame({"contract": "A", "stationcode": np.arange(n), "lat": rng.uniform(45, 46, n), "lon": rng.uniform(4, 5, n), "surplus": surplus})
    tracemalloc.start()
    try:
        plan = _plan_city(city)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert plan["bikes"].sum() == min(surplus[surplus > 0].sum(), -surplus[surplus < 0].sum())
    assert peak < 8 * (n // 2) ** 2  # one number for each pair
