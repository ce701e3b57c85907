"""Exact k-nearest-neighbour join on the sphere, without scoring all pairs.

Points and sites are placed on the unit sphere and bucketed into cubes of
side ``s``. A point meets only the sites in the 27 cubes around its own, an
equi-join on the cube key. Any site whose straight-line (chord) distance to
the point is at most ``s`` lies in those cubes, so when a point's k-th best
candidate is within chord ``s`` its answer is exact, ties included. Points
not settled at one cube size retry with a cube four times larger; the last
size covers the whole sphere, so every point is settled. The first size fits
the places where sites crowd, so that a point there meets a few dozen of them. Distances use the
haversine formula exactly as reported; the cubes only choose candidates.

Ordering: distance ascending, then site id ascending. Sites with unknown
coordinates have a NULL distance and rank after all others; a point with
unknown coordinates ranks every site by id alone.

Sites sharing exact coordinates are first reduced to the k smallest ids per
coordinate: the others can never enter a top k, and a pile of sites at one
spot cannot swamp a cube.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelens.functions.geo import chord_of_km, haversine_km, unit_vector
from procurelens.operators.sizing import DEFAULT_BROADCAST_ROWS
from procurelens.session import shared_dir

GROWTH = 4.0
# Points one task searches for. A task sorts what its points meet, so this bounds its memory.
POINTS_PER_TASK = 2000
# Cube sizes tried for the first round: 2, 1, 1/2, ... down to about 200 m.
_HALVINGS = 16
_SAFETY = 1.0 - 1e-9
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _cube(col, s):
    return F.floor(col / F.lit(s)).cast("long")


def _top_k(df: DataFrame, keys: list[str], k: int, dist: str = "dist", site: str = "_site") -> DataFrame:
    """Rows ranked 1..k per key group by (dist asc nulls last, site asc)."""
    w = Window.partitionBy(*keys).orderBy(F.col(dist).asc_nulls_last(), F.col(site).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _first_size(known: DataFrame, k: int, n_known: int) -> float:
    """The largest cube side at which a site shares its cube with about 4 k sites on average.

    Sites are often crowded into a small part of the sphere. A size that fits
    an even spread would make every point there meet most of all sites.
    """
    cubes = F.array(*[F.struct(F.lit(i).alias("halvings"), *[_cube(F.col(c), 2.0 / 2 ** i).alias(c) for c in ("_sx", "_sy", "_sz")])
                      for i in range(_HALVINGS)])
    crowds = known.select(F.explode(cubes).alias("c")).groupBy("c").agg(F.count(F.lit(1)).cast("double").alias("n")) \
        .groupBy("c.halvings").agg((F.sum(F.col("n") * F.col("n")) / n_known).alias("together"))
    fits = [r.halvings for r in crowds.where(F.col("together") <= 4 * k).collect()]
    return 2.0 / 2 ** min(fits, default=_HALVINGS - 1)


def _id_array(ids: list) -> Column:
    if not ids:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(i) for i in ids])


def nearest_k(points: DataFrame, sites: DataFrame, k: int = 1, key: str = "zip",
              site_key: str = "station_id", lat: str = "lat", lon: str = "lon",
              site_lat: str = "lat", site_lon: str = "lon") -> DataFrame:
    """The k nearest sites of every point key: ``key, rank, site_key, dist_km``.

    ``points`` may hold several rows per key (the smallest distance over them
    counts) and NULL coordinates; ``sites`` holds every candidate site, with
    NULL coordinates where they are unknown.
    """
    shared_dir(points.sparkSession)
    # Both inputs are read once and kept in the shared checkpoint folder:
    # every round below reuses them without recomputing their lineage.
    pts = points.select(F.col(key).alias("_key"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon")) \
        .distinct().checkpoint(eager=True)
    all_sites = sites.select(F.col(site_key).alias("_site"), F.col(site_lat).alias("_slat"),
                             F.col(site_lon).alias("_slon")).checkpoint(eager=True)
    known = all_sites.where(F.col("_slat").isNotNull() & F.col("_slon").isNotNull())
    w = Window.partitionBy("_slat", "_slon").orderBy("_site")
    known = known.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")
    sx, sy, sz = unit_vector(F.col("_slat"), F.col("_slon"))
    known = known.select("_site", "_slat", "_slon", sx.alias("_sx"), sy.alias("_sy"), sz.alias("_sz")) \
        .checkpoint(eager=True)
    n_known = known.count()

    located = pts.where(F.col("_lat").isNotNull() & F.col("_lon").isNotNull())
    found = None
    if n_known > 0:
        found = _grid_rounds(located, known, k, min(k, n_known), n_known)

    # Points short of k sites take NULL-distance sites by id: unknown-coordinate
    # sites for points with a location, any site for points without one.
    unknown = F.col("_slat").isNull() | F.col("_slon").isNull()
    firsts = (all_sites.where(unknown).select("_site").orderBy("_site").limit(k).withColumn("_unknown", F.lit(True))
              .unionByName(all_sites.select("_site").orderBy("_site").limit(k).withColumn("_unknown", F.lit(False)))
              .collect())
    unknown_ids = sorted(r["_site"] for r in firsts if r["_unknown"])
    any_ids = sorted(r["_site"] for r in firsts if not r["_unknown"])
    has_loc = pts.groupBy("_key").agg(F.max(F.col("_lat").isNotNull() & F.col("_lon").isNotNull()).alias("_has_loc"))
    if found is not None:
        best = found.groupBy("_key", "_site").agg(F.min("dist").alias("dist"))
        ranked = _top_k(best, ["_key"], k)
        counts = ranked.groupBy("_key").agg(F.count(F.lit(1)).alias("_m"))
    else:
        ranked = None
        counts = None
    info = has_loc if counts is None else has_loc.join(counts, "_key", "left")
    info = info.withColumn("_m", F.coalesce(F.col("_m") if counts is not None else F.lit(0), F.lit(0)))
    fill = (info.where(F.col("_m") < k)
            .select("_key", "_m", F.posexplode(F.when(F.col("_has_loc") & F.lit(n_known > 0), _id_array(unknown_ids))
                                               .otherwise(_id_array(any_ids))).alias("_j", "_site"))
            .select("_key", (F.col("_m") + F.col("_j") + 1).cast("int").alias("rank"), "_site",
                    F.lit(None).cast("double").alias("dist"))
            .where(F.col("rank") <= k))
    parts = [fill] if ranked is None else [ranked.select("_key", F.col("rank").cast("int"), "_site", "dist"), fill]
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select(F.col("_key").alias(key), "rank", F.col("_site").alias(site_key),
                      F.col("dist").alias("dist_km"))


def nearest_on_day(points: DataFrame, sites: DataFrame, n_places: int) -> DataFrame:
    """The nearest site of every point among those present on the point's day: ``_key, _day, _site, dist``.

    ``points`` has ``_key, _day, _lat, _lon`` and only days on which some site
    is present; ``sites`` has ``_site, _day, _slat, _slon``, all located.
    ``n_places``, the number of sites on all days, sets the first cube size.
    The day is part of the join key, so a point meets only sites around it
    that are present, and each round takes only points not yet settled.
    """
    sx, sy, sz = unit_vector(F.col("_slat"), F.col("_slon"))
    known = sites.groupBy("_day", "_slat", "_slon").agg(F.min("_site").alias("_site")) \
        .select("_day", "_site", "_slat", "_slon", sx.alias("_sx"), sy.alias("_sy"), sz.alias("_sz")).checkpoint(eager=True)
    keyed = points.select(F.struct("_key", "_day").alias("_key"), "_day", "_lat", "_lon").distinct()
    found = _grid_rounds(keyed, known, 1, 1, n_places, ["_day"], known.count())
    best = found.groupBy("_key").agg(F.min(F.struct("dist", "_site")).alias("best"))
    return best.select("_key._key", "_key._day", "best._site", "best.dist")


def _grid_rounds(located: DataFrame, known: DataFrame, k: int, k_eff: int, n_known: int, within: list[str] | None = None,
                 n_rows: int | None = None) -> DataFrame:
    """Top-k candidates per located point row, settled round by round.

    Points meet only sites that agree in the columns ``within``; ``n_rows`` is
    the number of rows of ``known`` where it differs from the number of sites.
    """
    within = within or []
    px, py, pz = unit_vector(F.col("_lat"), F.col("_lon"))
    tasks = max(located.sparkSession.sparkContext.defaultParallelism, math.ceil(located.count() / POINTS_PER_TASK))
    pending = located.select("_key", *within, "_lat", "_lon", px.alias("_px"), py.alias("_py"), pz.alias("_pz")) \
        .repartition(tasks, "_key", "_lat", "_lon")
    s = min(2.0, 2.0 * math.sqrt(4.0 * math.pi * k / n_known)) if within else _first_size(known, k, n_known)
    offsets = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(c).alias("c"))
                        for a, b, c in _OFFSETS])
    settled = []
    while True:
        last = s >= 2.0
        cells = pending.select("*", F.explode(offsets).alias("_o")).select(
            "_key", *within, "_lat", "_lon",
            (_cube(F.col("_px"), s) + F.col("_o.a")).alias("_cx"),
            (_cube(F.col("_py"), s) + F.col("_o.b")).alias("_cy"),
            (_cube(F.col("_pz"), s) + F.col("_o.c")).alias("_cz"))
        site_cells = known.select("_site", *within, "_slat", "_slon", _cube(F.col("_sx"), s).alias("_cx"),
                                  _cube(F.col("_sy"), s).alias("_cy"), _cube(F.col("_sz"), s).alias("_cz"))
        sides = F.broadcast(site_cells) if (n_rows or n_known) <= DEFAULT_BROADCAST_ROWS else site_cells
        cand = cells.join(sides, [*within, "_cx", "_cy", "_cz"]).select(
            "_key", "_lat", "_lon", "_site",
            haversine_km(F.col("_lat"), F.col("_lon"), F.col("_slat"), F.col("_slon")).alias("dist"))
        top = _top_k(cand, ["_key", "_lat", "_lon"], k)
        pw = Window.partitionBy("_key", "_lat", "_lon")
        top = top.withColumn("_cnt", F.count(F.lit(1)).over(pw)).withColumn("_far", F.max("dist").over(pw))
        ok = (F.col("_cnt") >= k_eff) & (chord_of_km(F.col("_far")) <= F.lit(s * _SAFETY))
        if last:
            settled.append(top.select("_key", "_lat", "_lon", "_site", "dist"))
            break
        top = top.withColumn("_ok", F.min(ok).over(pw)).checkpoint(eager=True)
        done = top.where(F.col("_ok"))
        settled.append(done.select("_key", "_lat", "_lon", "_site", "dist"))
        pending = pending.join(done.select("_key", "_lat", "_lon").distinct(), ["_key", "_lat", "_lon"], "left_anti")
        if pending.limit(1).count() == 0:
            break
        s = min(2.0, s * GROWTH)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
