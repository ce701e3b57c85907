"""The ZIP code tabulation area gazetteer: one tab-separated file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.functions import values as V
from procurelens.sources.tables import spread

# Gazetteer header names, bound by name ignoring case.
GAZETTEER_FIELDS = ["GEOID", "ALAND", "AWATER", "ALAND_SQMI", "AWATER_SQMI", "INTPTLAT", "INTPTLONG"]
GAZETTEER_SCHEMA = (
    "zcta5 string, geoid string, land_area_m2 bigint, water_area_m2 bigint, land_area_sqmi double, "
    "water_area_sqmi double, centroid_lat double, centroid_lon double, total_area_sqmi double"
)


class MalformedGazetteer(ValueError):
    pass


def header_positions(lines: DataFrame) -> dict[str, int]:
    """0-based position of each known field in the header line (one row read by the driver)."""
    first = lines.where(F.col("line_no") == 1).select("line").first()
    if first is None:
        raise MalformedGazetteer("gazetteer has no header line")
    names = [n.strip().upper() for n in first["line"].split("\t")]
    missing = [f for f in GAZETTEER_FIELDS if f not in names]
    if missing:
        raise MalformedGazetteer(f"gazetteer header lacks {missing}")
    return {f: names.index(f) for f in GAZETTEER_FIELDS}


def _whole_or_null(c):
    return c.isNull() | V.is_valid_whole(c)


def _number_or_null(c):
    return c.isNull() | V.is_number(c)


def load_gazetteer(lines: DataFrame) -> DataFrame:
    """Typed gazetteer rows; a malformed area value fails the whole load.

    The check is part of the ``zcta5`` and ``geoid`` values, which every use
    of the table reads, so no query can skip it. Lines are split once into a
    column per field with ``split_part``, a plain scan that stays cheap wherever
the optimizer repeats it.
    """
    pos = header_positions(lines)
    body = spread(lines.where((F.col("line_no") > 1) & (V.trim_whitespace(F.col("line")) != "")))
    tab = F.lit("\t")
    fields = body.select("line_no", *[
        V.null_if_token(V.trim_whitespace(F.split_part(F.col("line"), tab, F.lit(i + 1)))).alias(k)
        for k, i in pos.items()])
    f = {k: F.col(k) for k in pos}
    valid = (_whole_or_null(f["ALAND"]) & _whole_or_null(f["AWATER"])
             & _number_or_null(f["ALAND_SQMI"]) & _number_or_null(f["AWATER_SQMI"]))
    failure = F.raise_error(F.concat(F.lit("malformed gazetteer area value on line "),
                                     F.col("line_no").cast("string")))
    checked = fields.withColumn("_geoid", F.when(valid, f["GEOID"]).otherwise(failure))
    land_sqmi = f["ALAND_SQMI"].try_cast("double")
    water_sqmi = f["AWATER_SQMI"].try_cast("double")
    return checked.select(
        F.col("_geoid").alias("zcta5"),
        F.col("_geoid").alias("geoid"),
        f["ALAND"].try_cast("bigint").alias("land_area_m2"),
        f["AWATER"].try_cast("bigint").alias("water_area_m2"),
        land_sqmi.alias("land_area_sqmi"),
        water_sqmi.alias("water_area_sqmi"),
        F.when(V.is_number(f["INTPTLAT"]), f["INTPTLAT"].try_cast("double")).alias("centroid_lat"),
        F.when(V.is_number(f["INTPTLONG"]), f["INTPTLONG"].try_cast("double")).alias("centroid_lon"),
        (land_sqmi + water_sqmi).alias("total_area_sqmi"),
    )
