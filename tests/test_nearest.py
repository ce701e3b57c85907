"""The grid k-nearest join equals scoring every pair, at poles, the date line, ties and unknowns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from procurelens.functions.geo import haversine_km
from procurelens.operators.nearest import nearest_k


def _brute(spark, points, sites, k):
    p = spark.createDataFrame(points, "zip string, lat double, lon double")
    s = spark.createDataFrame(sites, "station_id string, lat double, lon double")
    pairs = p.alias("p").crossJoin(s.alias("s")).select(
        "zip", "station_id", haversine_km(F.col("p.lat"), F.col("p.lon"), F.col("s.lat"), F.col("s.lon")).alias("d"))
    best = pairs.groupBy("zip", "station_id").agg(F.min("d").alias("d")).collect()
    out = {}
    for r in best:
        out.setdefault(r.zip, []).append((r.d is None, r.d if r.d is not None else 0.0, r.station_id))
    return {z: [(sid, d) for (isnull, d, sid) in sorted(v)[:k]] for z, v in out.items()}


def _grid(spark, points, sites, k):
    p = spark.createDataFrame(points, "zip string, lat double, lon double")
    s = spark.createDataFrame(sites, "station_id string, lat double, lon double")
    out = {}
    for r in nearest_k(p, s, k=k).orderBy("zip", "rank").collect():
        out.setdefault(r.zip, []).append((r.station_id, 0.0 if r.dist_km is None else r.dist_km))
    return out


def _same(a, b):
    assert a.keys() == b.keys()
    for z in a:
        assert [s for s, _ in a[z]] == [s for s, _ in b[z]], z
        assert all(abs(x - y) < 1e-6 for (_, x), (_, y) in zip(a[z], b[z]))


def test_random_points_with_edge_cases(spark):
    rng = random.Random(7)
    sites = [(f"S{i:04d}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(300)]
    sites += [("P0001", 90.0, 0.0), ("P0002", -90.0, 10.0), ("D0001", 10.0, 179.99), ("D0002", 10.0, -179.99),
              ("T0002", 45.0, 45.0), ("T0001", 45.0, 45.0), ("T0003", 45.0, 45.0), ("J0001", None, 3.0)]
    points = [(f"Z{i:03d}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(120)]
    points += [("NPOLE", 89.9, 120.0), ("DATEL", 10.0, -179.995), ("TIES", 45.0, 45.0), ("NOLOC", None, None),
               ("TWICE", 0.0, 0.0), ("TWICE", 45.0, 44.99), ("HALF", None, 1.0), ("HALF", 10.0, 179.0)]
    for k in (1, 3):
        _same(_grid(spark, points, sites, k), _brute(spark, points, sites, k))


def test_few_sites_and_only_unknown_sites(spark):
    points = [("A", 0.0, 0.0), ("B", None, None)]
    _same(_grid(spark, points, [("S2", 1.0, 1.0), ("S1", None, 2.0)], 3),
          _brute(spark, points, [("S2", 1.0, 1.0), ("S1", None, 2.0)], 3))
    _same(_grid(spark, points, [("S2", None, 1.0), ("S1", None, 2.0)], 1),
          _brute(spark, points, [("S2", None, 1.0), ("S1", None, 2.0)], 1))


def test_dense_cluster_of_identical_sites(spark):
    sites = [(f"H{i:05d}", 40.0, -75.0) for i in range(2000)] + [("Z9", 41.0, -75.0)]
    points = [("near", 40.1, -75.0), ("far", -33.0, 151.0)]
    _same(_grid(spark, points, sites, 3), _brute(spark, points, sites, 3))


def test_crowded_sites_are_met_a_few_at_a_time(spark, monkeypatch):
    """Nearly all sites lie in one small region, as stations do; a point there meets a small part of them."""
    from procurelens.operators import nearest

    met = []
    top_k = nearest._top_k
    monkeypatch.setattr(nearest, "_top_k", lambda df, keys, k: (met.append(df.count()), top_k(df, keys, k))[1])
    rng = random.Random(3)
    sites = [(f"S{i:04d}", rng.uniform(40, 42), rng.uniform(-100, -97)) for i in range(3000)] + [("FAR", -40.0, 100.0)]
    points = [(f"Z{i:02d}", rng.uniform(40.2, 41.8), rng.uniform(-99.8, -97.2)) for i in range(40)]
    _same(_grid(spark, points, sites, 3), _brute(spark, points, sites, 3))
    assert max(met) < 40 * 3000 / 10


def test_nearest_on_day_equals_all_pairs(spark):
    import random

    from pyspark.sql import functions as F

    from procurelens.functions.geo import haversine_km
    from procurelens.operators.nearest import nearest_on_day
    draw = random.Random(8)
    place = lambda: (round(draw.uniform(-90, 90), 3), round(draw.uniform(-180, 180), 3))
    stations = {f"s{i}": place() for i in range(60)} | {"t1": (10.0, 10.0), "t2": (10.0, 10.0)}
    # On day 5 a single station reports, on day 6 none.
    sites = [(s, d, *at) for s, at in stations.items() for d in range(5) if draw.random() < 0.3] + [("s7", 5, *stations["s7"])]
    points = [(f"z{i % 25}", d, *place()) for i in range(30) for d in range(6)]
    p = spark.createDataFrame(points, "_key string, _day int, _lat double, _lon double")
    s = spark.createDataFrame(sites, "_site string, _day int, _slat double, _slon double")
    pairs = p.join(s, "_day").withColumn("dist", haversine_km(F.col("_lat"), F.col("_lon"), F.col("_slat"), F.col("_slon")))
    expected = pairs.groupBy("_key", "_day").agg(F.min(F.struct("dist", "_site")).alias("b")).select("_key", "_day", "b._site", "b.dist")
    assert sorted(map(tuple, nearest_on_day(p, s, len(stations)).collect())) == sorted(map(tuple, expected.collect()))


def test_only_days_without_a_report_nearby_meet_all_stations(spark, tmp_path, monkeypatch):
    import datetime as dt

    from procurelens.plans import geography
    day = lambda d: dt.date(2024, 1, 1 + d)
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    places = {f"S{i:02d}": 0.1 * i for i in range(1, 21)}
    write([(s, str(lat), "0.0") for s, lat in places.items()], "station_id string, latitude string, longitude string", "station_index")
    # Every station reports on day 0, all but the nearest on day 1, only the farthest on day 2, and none on day 3.
    reports = [(s, day(d), 10.0 + d + n) for s in places for d in range(3) for n in (0, 0.5)
               if d == 0 or d == 1 and s != "S01" or d == 2 and s == "S20"]
    write([*reports, ("S01", day(1), None)], "station_id string, observation_date date, tmax double", "weather_daily")
    zips = spark.createDataFrame([("00001", 0.0, 0.0)], "zip string, zip_lat double, zip_lon double")
    monkeypatch.setattr(geography.S, "supplier_geocode", lambda *_: zips)
    asked = []
    search = geography.nearest_on_day
    monkeypatch.setattr(geography, "nearest_on_day", lambda points, *rest: (asked.append(points.count()), search(points, *rest))[1])
    days = spark.createDataFrame([("00001", day(d)) for d in (0, 0, 1, 2, 3)] + [("99999", day(0))], "zip string, wx_date date")
    got = {r.wx_date: (r.station_id, r.high_temp) for r in geography.nearest_report(spark, str(tmp_path), days).collect()}
    assert got == {day(0): ("S01", 10.5), day(1): ("S02", 11.5), day(2): ("S20", 12.5)}
    assert asked == [1]
