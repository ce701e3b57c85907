"""Shared weather tables whose column names vary between providers.

The station index and the daily series are found by name; the date and
daily-high columns are found among candidate names in priority order.
A missing table or a role without a candidate column fails the job rather
than binding an arbitrary column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Candidate column names per role, in priority order.
DATE_CANDIDATES = ("DATE", "OBSERVATION_DATE", "DAY", "OBS_DATE")
HIGH_CANDIDATES = ("TMAX", "MAX_TEMP", "DAILY_MAX_TEMPERATURE", "TMAX_F", "TMAX_C")
WEATHER_ROLES = {"date": DATE_CANDIDATES, "high": HIGH_CANDIDATES}


class MissingWeatherSource(LookupError):
    pass


def pick_column(columns: list[str], candidates) -> str:
    """First candidate present, compared ignoring case, spelled as in the table."""
    by_upper = {c.upper(): c for c in columns}
    for cand in candidates:
        if cand.upper() in by_upper:
            return by_upper[cand.upper()]
    raise MissingWeatherSource(f"none of {list(candidates)} among columns {columns}")


def bind_columns(df: DataFrame, roles: dict = WEATHER_ROLES) -> dict[str, str]:
    return {role: pick_column(df.columns, cands) for role, cands in roles.items()}


def column_binding(spark, df: DataFrame, roles: dict = WEATHER_ROLES) -> DataFrame:
    """One row per role with the column chosen for it."""
    bound = bind_columns(df, roles)
    return spark.createDataFrame([(r, c) for r, c in bound.items()], "role string, column_name string")


def conformed_series(df: DataFrame, station_col: str = "station_id") -> DataFrame:
    """``station_id, wx_date, high`` from a daily series, columns found by candidates."""
    bound = bind_columns(df)
    return df.select(F.col(station_col).alias("station_id"),
                     F.col(bound["date"]).cast("date").alias("wx_date"),
                     F.col(bound["high"]).alias("high"))
